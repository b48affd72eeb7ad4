"""Partition unit vectors into overlapping clusters, each small enough for a single task."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from clickrank.core.arrays import nonzero_indices
from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.scratch import materialize, materialize_with_metrics
from clickrank.llm.linking import assign_comparison_cells
from clickrank.llm.loose_crowds import LOOSE_CLUSTER_MARKER
from clickrank.llm.proximity_graph import cluster_centres
from clickrank.llm.unit_vectors import sketch_matrix
from clickrank.llm.vector_crowds import dense_cluster_thresholds

_MAX_CENTRES = 128
# Approximate number of vectors used to fit the centroids of one split, and assigned by each task.
_SAMPLE_SIZE = 8192
# A cluster that retains more than this fraction of its parent's vectors is too dense to split by clustering.
_DENSE_FRACTION = 0.8
# A dense cluster of up to this many shards is split into comparison cells, with a replication factor below twice this.
_MAX_DENSE_SHARDS = 4

_FITTED_SCHEMA = "shard string, size bigint, centres binary, crowds binary"
_ASSIGNED_SCHEMA = (
    "node bigint, sketch binary, split_from bigint, shard string, is_core boolean"
)


def assign_overlapping_shards(
    nodes: DataFrame, shard_size: int, overlap: int, threshold: float
) -> tuple[DataFrame, DataFrame | None]:
    """Assign `(node, scope, sketch)` vectors to overlapping shards. Shards and dense clusters never span scopes.

    A scope with more than `shard_size` vectors is split recursively with k-means, assigning each vector to its
    `overlap` nearest centroids. The core of a near-duplicate cluster that would fill half a shard is extracted.
    Other clusters that k-means cannot split are partitioned into comparison cells that cover every pair of vectors.
    A cluster that would need too many cells is kept whole, tagged by name for `loose_crowds`, and gets no
    proximity graph.

    Returns:
        `(node, shard)` rows for all vectors outside cores, and `(node, crowd, is_core)` rows for the vectors in or
        near dense clusters, or None if there are no such clusters.
    """
    core_threshold, candidate_threshold = dense_cluster_thresholds(threshold)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        size = sample["size"][0].as_py()
        unit_vectors = sketch_matrix(sample.sort_by("node")["sketch"], np.float64)
        centroids = cluster_centres(
            unit_vectors,
            min(math.ceil(2 * overlap * size / shard_size), _MAX_CENTRES),
            threshold,
        )
        dense_centroids = centroids[
            (unit_vectors @ centroids.T >= core_threshold).mean(axis=0) * size
            > shard_size / 2
        ]
        centroids = centroids if len(centroids) > overlap else centroids[:1]
        model = {
            "size": [size],
            "centres": [centroids.tobytes()],
            "crowds": [dense_centroids.tobytes()],
        }
        return pa.table({"shard": sample["shard"][:1], **model})

    def assign_clusters(vectors: pa.Table, model: pa.Table) -> pa.Table:
        unit_vectors = sketch_matrix(vectors["sketch"], np.float64)
        flat_centroids = (
            np.frombuffer(model[name][0].as_py()) for name in ("centres", "crowds")
        )
        centroid_sims, dense_sims = (
            unit_vectors @ flat.reshape(-1, unit_vectors.shape[1]).T
            for flat in flat_centroids
        )
        non_core = np.flatnonzero((dense_sims < core_threshold).all(axis=1))
        nearest = np.argsort(-centroid_sims[non_core], axis=1, kind="stable")[
            :, :overlap
        ]
        clustered = _assign_to_subshards(
            vectors,
            np.repeat(non_core, nearest.shape[1]),
            nearest.ravel(),
            [None] * nearest.size,
        )
        candidates, dense_ids = nonzero_indices(dense_sims >= candidate_threshold)
        return pa.concat_tables(
            [
                clustered,
                _assign_to_subshards(
                    vectors,
                    candidates,
                    dense_ids,
                    dense_sims[candidates, dense_ids] >= core_threshold,
                ),
            ]
        )

    pending = nodes.selectExpr(
        "node", "sketch", "scope AS shard", "bigint(NULL) AS split_from"
    )
    is_split_expr = f"size > {shard_size:d} AND ifnull(size <= {_DENSE_FRACTION} * split_from, true) AS is_split"
    n_chunks = ceil(col("size") / _SAMPLE_SIZE)
    leaf_dfs, dense_dfs = [], []
    while True:
        shard_counts = pending.groupBy("shard", "split_from").agg(
            count("*").alias("size")
        )
        sizes, metrics = materialize_with_metrics(
            shard_counts.selectExpr("shard", "size", is_split_expr),
            splits="count_if(is_split)",
        )
        unsplit = lookup_join(pending, sizes.filter("NOT is_split"), "shard")
        leaf_dfs.append(
            unsplit.select(
                "node", explode(_leaf_shard_names(shard_size)).alias("shard")
            )
        )
        if not metrics["splits"]:
            break
        oversized = lookup_join(pending, sizes.filter("is_split"), "shard")
        oversized = oversized.withColumn(
            "chunk", pmod(xxhash64("node", "shard"), n_chunks)
        )
        models = materialize(
            oversized.filter("chunk = 0")
            .groupBy("shard")
            .applyInArrow(fit_centroids, _FITTED_SCHEMA)
        )
        models = models.withColumn("chunk", explode(sequence(lit(0), n_chunks - 1)))
        cogrouped = oversized.groupBy("shard", "chunk").cogroup(
            models.groupBy("shard", "chunk")
        )
        assigned, metrics = materialize_with_metrics(
            cogrouped.applyInArrow(assign_clusters, _ASSIGNED_SCHEMA),
            in_cores="count_if(is_core)",
        )
        pending = assigned.filter("is_core IS NULL")
        if metrics["in_cores"]:
            dense_dfs.append(
                assigned.filter("is_core IS NOT NULL").selectExpr(
                    "node", "shard AS crowd", "is_core"
                )
            )
    if not dense_dfs:
        return union_by_name(leaf_dfs), None
    return union_by_name(leaf_dfs).join(
        union_by_name(dense_dfs).filter("is_core"), "node", "left_anti"
    ), union_by_name(dense_dfs)


def _leaf_shard_names(shard_size: int) -> Column:
    """Return the shard names for a `node` whose cluster (`shard`, with `size` vectors) is not split any further."""
    cells = assign_comparison_cells(col("node"), col("size"), shard_size)
    cell_shards = transform(cells, lambda cell: concat_ws("#", "shard", cell))
    loose_cluster_shard = array(concat(lit(LOOSE_CLUSTER_MARKER), "shard"))
    return when(col("size") <= _MAX_DENSE_SHARDS * shard_size, cell_shards).otherwise(
        loose_cluster_shard
    )


def _assign_to_subshards(
    vectors: pa.Table,
    row_indices: np.ndarray,
    cluster_ids: np.ndarray,
    is_core: np.ndarray | list[None],
) -> pa.Table:
    """Select the given rows and assign each to a subshard named `<shard>/<cluster id>`."""
    selected = vectors.take(row_indices)
    subshard_names = pc.binary_join_element_wise(
        selected["shard"], pa.array(cluster_ids).cast(pa.string()), "/"
    )
    projected = selected.select(["node", "sketch", "size"]).rename_columns(
        {"size": "split_from"}
    )
    return projected.append_column("shard", subshard_names).append_column(
        "is_core", pa.array(is_core, pa.bool_())
    )
