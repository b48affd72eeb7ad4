"""Count links in large, dense clusters of near-duplicate vectors without comparing their members pairwise.

By the triangle inequality, all vectors within half the threshold angle of a centroid are linked to each other. They
form the core of a dense cluster (the `crowd` column). Only vectors within 1.5 times the threshold angle of the
centroid can link to a core member, so only those few candidates are compared with the core.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr

from clickrank.core.arrays import nonzero_indices, to_arrow_array
from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize
from clickrank.llm.linking import union_components
from clickrank.llm.unit_vectors import SKETCH_ERROR, unit_matrix, join_unit_vectors
from clickrank.session import get_parallelism

LINKS_SCHEMA = "node bigint, links bigint, other bigint"


def link_summary(nodes: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarize links between rows as each linked `node`, its number of `links` and its component root (`other`)."""
    ids = nodes["node"].to_numpy()
    copies = nodes["copies"].to_numpy()
    roots = np.arange(len(nodes))
    link_counts = (
        np.bincount(left, copies[right], len(ids))
        + np.bincount(right, copies[left], len(ids))
    ).astype(np.int64)
    union_components(roots, left, right)
    return pa.table({"node": ids, "links": link_counts, "other": ids[roots]}).filter(
        link_counts > 0
    )


def dense_cluster_thresholds(threshold: float) -> tuple[float, float]:
    """Return the minimum sketch-to-centroid cosine similarities for core members and for candidates to link to them."""
    angle = math.acos(threshold)
    return (
        math.cos(angle / 2) + SKETCH_ERROR,
        math.cos(min(1.5 * angle, math.pi)) - SKETCH_ERROR,
    )


def dense_cluster_links(
    assignments: DataFrame,
    nodes: DataFrame,
    embeddings: DataFrame,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return the `link_summary` of all links with an endpoint in a dense cluster's core.

    `assignments` holds `(node, crowd, is_core)` rows for the nodes in or near dense clusters. A node in multiple
    cores is assigned to the one with the smallest `crowd`.
    """

    def compare_cell(cell: pa.Table) -> pa.Table:
        return _links_with_core(cell, threshold)

    node_clusters = assignments.groupBy("node").agg(
        expr("min(crowd) FILTER (WHERE is_core) AS core"),
        collect_set("crowd").alias("crowds"),
    )
    node_clusters = materialize(
        join_unit_vectors(
            node_clusters.join(nodes.select("node", "copies"), "node"), embeddings
        )
    )
    members = node_clusters.filter("core IS NOT NULL")
    core_stats = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("other")
    )
    intra_core_links = lookup_join(members, core_stats, "core").selectExpr(
        "node", "total - copies AS links", "other"
    )

    memberships = node_clusters.selectExpr("*", "explode(crowds) AS crowd").selectExpr(
        "*", "core <=> crowd AS is_member"
    )
    grid_sizes = memberships.groupBy("crowd").agg(
        expr(f"ceil(count_if(is_member) / {block_size:d}) AS rows"),
        expr(f"ceil(count_if(NOT is_member) / {block_size:d}) AS columns"),
    )
    cells = lookup_join(
        memberships, grid_sizes.filter("rows > 0 AND columns > 0"), "crowd"
    )
    for axis, condition in (("row", "is_member"), ("column", "NOT is_member")):
        blocks_expr = f"if({condition}, array(pmod(xxhash64(node), {axis}s)), sequence(0L, {axis}s - 1))"
        cells = cells.withColumn(axis, explode(expr(blocks_expr)))
    cell_keys = ("crowd", "row", "column")
    grouped = cells.repartition(
        get_parallelism(nodes.sparkSession), *cell_keys
    ).groupBy(*cell_keys)
    return intra_core_links.union(grouped.applyInArrow(compare_cell, LINKS_SCHEMA))


def _links_with_core(cell: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = unit_matrix(cell["unit"])
    is_member = cell["is_member"].to_numpy()
    members = np.flatnonzero(is_member)
    candidates = np.flatnonzero(~is_member)
    is_linked = unit_vectors[members] @ unit_vectors[candidates].T >= threshold
    # Avoid double counting: if two nodes are candidates for each other's core, only the earlier core counts the link.
    member_clusters = to_arrow_array(cell["crowds"]).take(members)
    candidate_cores = to_arrow_array(cell["core"]).take(candidates)
    for earlier_core in pc.unique(
        candidate_cores.filter(pc.less(candidate_cores, cell["crowd"][0]))
    ):
        already_compared = member_clusters.value_parent_indices().filter(
            pc.equal(member_clusters.flatten(), earlier_core)
        )
        is_linked[
            np.ix_(
                already_compared.to_numpy(),
                np.flatnonzero(
                    pc.equal(candidate_cores, earlier_core).fill_null(False)
                ),
            )
        ] = False
    rows, columns = nonzero_indices(is_linked)
    return link_summary(cell, members[rows], candidates[columns])
