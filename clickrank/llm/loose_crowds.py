"""Exact link search in loose vector clusters, which are too spread out to be fully linked and too dense to split.

All pairwise distances in such a cluster are close to the link threshold, so neither a neighbour graph nor the
triangle inequality can prune comparisons, and links must be counted by brute force. This is done with matrix
multiplication over large tiles. Each tile returns link counts and a spanning forest, never the individual pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode

from clickrank.core.arrays import index_chunks, nonzero_indices, to_arrow_array
from clickrank.core.joins import lookup_join
from clickrank.llm.linking import union_components
from clickrank.llm.unit_vectors import unit_bytes, unit_matrix
from clickrank.llm.vector_crowds import LINKS_SCHEMA
from clickrank.session import get_parallelism

# Shard name prefix that marks a loose cluster. It sorts first, so no graph shard counts the cluster's pairs.
LOOSE_CLUSTER_MARKER = "!"

# Target number of vector elements per block (one side of a tile), and the minimum dimension used for sizing.
_BLOCK_NUMBERS, _LEAST_NUMBERS = 1 << 21, 64
_ROWS_PER_BATCH = 64


def is_loose(shard_col: str = "shard") -> Column:
    """Return whether the shard named in `shard_col` is a loose cluster."""
    return col(shard_col).startswith(LOOSE_CLUSTER_MARKER)


def earlier_shard_membership(shard: pa.Table) -> np.ndarray:
    """Return a 0/1 matrix of each node's membership in the `shards` whose names sort before this shard's."""
    memberships = to_arrow_array(shard["shards"])
    is_earlier = pc.less(memberships.flatten(), shard["shard"][0])
    shard_names = memberships.flatten().filter(is_earlier).dictionary_encode()
    matrix = np.zeros((len(shard), len(shard_names.dictionary)), np.float32)
    matrix[
        memberships.value_parent_indices().filter(is_earlier).to_numpy(),
        shard_names.indices.to_numpy(),
    ] = 1
    return matrix


def loose_cluster_links(
    memberships: DataFrame,
    nodes: DataFrame,
    embeddings: DataFrame,
    threshold: float,
    block_elements: int = _BLOCK_NUMBERS,
) -> DataFrame:
    """Return the exact `link_summary` of all links whose endpoints share a loose cluster in their `shards`.

    Each cluster is hash-partitioned into blocks, and every block forms a tile with itself and with each later block.
    """

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _links_in_tile(
            tile.sort_by([("block", "ascending"), ("node", "ascending")]), threshold
        )

    members = memberships.withColumn("shard", explode("shards")).filter(is_loose())
    cluster_sizes = members.groupBy("shard").agg(count("*").alias("size"))
    vectors = members.join(nodes.select("node", "copies"), "node").join(
        embeddings.select("node", "embedding"), "node"
    )
    blocks_expr = f"ceil(size * greatest(size(embedding), {_LEAST_NUMBERS}) / {block_elements:d}) AS blocks"
    blocked = lookup_join(vectors, cluster_sizes, "shard").selectExpr(
        "*", blocks_expr, "pmod(xxhash64(node), blocks) AS block"
    )
    replicated = blocked.selectExpr(
        "* EXCEPT (size, blocks)", "explode(sequence(0L, blocks - 1)) AS met"
    )
    tiled = replicated.selectExpr(
        "* EXCEPT (met)", "least(block, met) AS low", "greatest(block, met) AS high"
    )
    tile_keys = "shard", "low", "high"
    return (
        tiled.repartition(get_parallelism(memberships.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_blocks, LINKS_SCHEMA)
    )


def _links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Summarize the links between blocks `low` and `high`. The rows of `low` must come first."""
    ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy().astype(float)
    unit_vectors = unit_matrix(
        pa.chunked_array([unit_bytes(to_arrow_array(tile["embedding"]))])
    )
    earlier_shards = earlier_shard_membership(tile)
    blocks = tile["block"].to_numpy()
    link_counts = np.zeros(len(tile))
    roots = np.arange(len(tile))
    high_start = blocks.searchsorted(tile["high"][0].as_py())
    for rows in index_chunks(
        blocks.searchsorted(tile["low"][0].as_py(), "right"), _ROWS_PER_BATCH
    ):
        start = max(high_start, rows[0])
        is_linked = unit_vectors[rows] @ unit_vectors[start:].T >= threshold
        if start == rows[0]:
            is_linked[:, : len(rows)] &= rows[:, None] < rows
        if earlier_shards.shape[1]:
            is_linked &= earlier_shards[rows] @ earlier_shards[start:].T == 0
        adjacency = is_linked.astype(float)
        link_counts[rows] += adjacency @ copies[start:]
        link_counts[start:] += copies[rows] @ adjacency
        left, right = nonzero_indices(is_linked & (roots[rows, None] != roots[start:]))
        union_components(roots, rows[left], start + right)
    return pa.table(
        {"node": ids, "links": link_counts.astype(np.int64), "other": ids[roots]}
    ).filter(link_counts > 0)
