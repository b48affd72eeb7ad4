"""Helpers for grouping linked records: skewed bucket splitting, in-task union-find and connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize, materialize_with_metrics


def assign_comparison_cells(
    member: Column, bucket_size: Column, cell_size: int
) -> Column:
    """Return the comparison cell ids for a member of a bucket with `bucket_size` members.

    A bucket of at most `cell_size` members is a single cell. A larger one is hash-partitioned into blocks of half a
    cell, and each pair of blocks forms a cell. Any two members therefore share at least one cell, and no task
    receives much more than `cell_size` members.
    """
    num_blocks = ceil(bucket_size * 2 / cell_size)
    block = pmod(xxhash64(member), num_blocks)
    other_blocks = array_remove(sequence(lit(0), num_blocks - 1), block)
    cells = transform(
        other_blocks,
        lambda other: least(block, other) * num_blocks + greatest(block, other),
    )
    return when(bucket_size <= cell_size, array(lit(0))).otherwise(cells)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. `roots` maps each node to the smallest node in its component."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list `(node, other)` with its `component_id`, the smallest reachable node.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours, until no edges remain.
    Nodes are initially ranked by id, which collapses stars and cliques immediately, and then by a reseeded hash,
    which shrinks any graph by a constant factor in expectation. Iterations use only aggregates with map-side
    combining and splittable joins, so node degree is unbounded. Each result is materialized, so losing an executor
    costs at most one iteration.
    """
    contractions = []
    edges, num_edges = _simplify_links(edges)
    while num_edges:
        contractions.append(
            materialize(_select_representatives(edges, len(contractions) // 2))
        )
        for _ in range(2):
            edges = lookup_join(edges, contractions[-1], "node").selectExpr(
                "other AS node", "leader AS other"
            )
        edges, num_edges = _simplify_links(edges)
    if not contractions:
        return edges.toDF("node", "component_id")

    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined = lookup_join(
            contraction, labels.toDF("leader", "last"), "leader", "left"
        )
        labels = joined.selectExpr("node", "ifnull(last, leader) AS leader")
    labels = materialize(labels) if contractions else labels
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component_id"))
    return lookup_join(labels, component_ids, "leader").select("node", "component_id")


def _simplify_links(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical = edges.filter("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    unique_edges, metrics = materialize_with_metrics(
        canonical.distinct(), links="count(*)"
    )
    return unique_edges, metrics["links"]


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_rank_key(node_col: str) -> Column:
        rank = xxhash64(node_col, lit(seed)) if seed else col(node_col)
        return struct(rank.alias("rank"), col(node_col).alias("id"))

    min_endpoint = least(build_rank_key("node"), build_rank_key("other"))
    endpoints = edges.select(
        explode(array("node", "other")).alias("end"), min_endpoint.alias("first")
    )
    return endpoints.groupBy(col("end").alias("node")).agg(
        min_by("first.id", "first.rank").alias("leader")
    )
