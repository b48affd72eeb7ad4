"""Near-duplicate vector detection by searching a nearest-neighbour graph built with robust pruning.

1. Collapse vectors with the same direction and label into one node.
2. Cluster the nodes into overlapping shards and build a graph per shard.
3. Merge each node's adjacency lists across shards, and replicate its closest in-range neighbours into its shards.
4. Search the merged graph for every node in each of its shards, and verify the candidates in double precision.
   Also verify every in-range edge whose endpoints share no shard.
5. Audit recall by comparing a sample of nodes with all nodes. If recall is too low, retry with larger search
   parameters, and fail if it stays below the required level.

Vectors are shuffled as single-precision sketches; only nodes with a candidate join their original for verification.
A pair is counted in the first shard that contains both nodes, so shards return counts and spanning forests, and the
full list of pairs is never shuffled. Clusters of near-duplicates too large for a shard ("crowds") are counted
exactly: dense clusters by `vector_crowds` and loose clusters by `loose_crowds`.
"""

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from clickrank.core.arrays import (
    index_chunks,
    lookup_indices,
    nonzero_indices,
    to_arrow_array,
)
from clickrank.core.joins import add_membership_flag, lookup_join, union_by_name
from clickrank.core.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)
from clickrank.llm import proximity_graph
from clickrank.llm.batches import offsets_from_lengths, to_binary_array, to_byte_buffer
from clickrank.llm.corpus import deduplicate_by_id
from clickrank.llm.linking import connected_components
from clickrank.llm.loose_crowds import (
    earlier_shard_membership,
    is_loose,
    loose_cluster_links,
)
from clickrank.llm.unit_vectors import (
    normalize_embedding,
    sketch_matrix,
    unit_bytes,
    unit_matrix,
    join_unit_vectors,
)
from clickrank.llm.vector_crowds import LINKS_SCHEMA, dense_cluster_links, link_summary
from clickrank.llm.vector_shards import assign_overlapping_shards
from clickrank.session import get_parallelism

# The search traverses vectors up to this far below the cosine threshold, which also covers sketch rounding error.
_SLACK = 0.02
# Number of closest in-range neighbours to replicate into each of a node's shards.
_GUESTS = 2
# Every id divisible by this is audited, so that the audit sample grows with the table.
_AUDIT_EVERY = 100
# Approximate number of audited nodes and same-scope vectors that one audit task compares.
_PROBES_PER_BLOCK = 8192
_VECTORS_PER_BLOCK = 8192


@dataclass(frozen=True)
class GraphSettings:
    """Tuning parameters for the graph search and the recall audit.

    Attributes:
        shard_size: approximate maximum nodes per graph. Replicated neighbours can triple this during the search.
        overlap: number of clusters each node is assigned to in a split.
        degree: maximum neighbours per node in one shard. The search follows twice as many, closest first, after merging.
        width: beam width of the greedy search.
        audit_size: number of nodes sampled by hash for brute-force comparison, in addition to every hundredth id.
        min_recall: target recall on the audited links, overall and per node, with and without oversized clusters.
        attempts: maximum number of searches before warning. Each retry increases overlap, degree and width.
        required_recall: if the last attempt's recall is below this, raise an error instead of a warning.
    """

    shard_size: int = 1024
    overlap: int = 2
    degree: int = 16
    width: int = 16
    audit_size: int = 2000
    min_recall: float = 0.95
    attempts: int = 3
    required_recall: float = 0.9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link `(vec_id, embedding, label)` rows with the same label and a cosine similarity of at least `threshold`.

    There are no false positives. A row has no links if its label is null, or if its vector is null, empty, zero, or
    contains a null or non-finite value. Vectors of different dimensions never link. Identical vectors all link with
    each other. Rows with a null id are dropped and duplicate ids count once (`deduplicate_by_id`). Other columns are
    ignored, and empty input gives empty output.

    Returns:
        One row per vector: `vec_id`, `n_links`, `component_id` (the smallest id in its connected component), `kept`
        (whether that id is its own) and `audited_recall` (the same on all rows; null if no audited vector has a
        true link).

    Raises:
        RuntimeError: if the audited recall of the last attempt is below `settings.required_recall`.
    """
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    rows = deduplicate_by_id(rows, "vec_id", "embedding")
    scope = "concat(size(embedding), ':', hex(string(label))) AS scope"
    originals = rows.selectExpr("vec_id AS node", scope, "embedding")
    unit_vector, sketch = (
        normalize_embedding(col("embedding"), dtype)
        for dtype in (np.float64, np.float32)
    )
    direction_hash = unhex(sha2(concat(col("scope").cast("binary"), unit_vector), 256))
    vectors = materialize(
        originals.select(
            "node", "scope", sketch.alias("sketch"), direction_hash.alias("direction")
        )
    )
    by_direction = vectors.filter("direction IS NOT NULL").groupBy(
        "direction", "scope", "sketch"
    )
    is_probe = expr(f"any(node % {_AUDIT_EVERY} = 0) AS is_probe")
    nodes = materialize(
        by_direction.agg(
            F.min("node").alias("node"), count("*").alias("copies"), is_probe
        )
    )
    nodes, probes = nodes.drop("is_probe"), nodes.filter("is_probe")

    for _ in range(settings.attempts):
        links = materialize_with_cleanup(
            nodes.sparkSession,
            partial(_search_shards, nodes, originals, threshold, settings),
        )
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        cores = links.filter("in_crowd")
        recall = audit_recall(
            nodes,
            originals,
            link_counts,
            threshold,
            settings.audit_size,
            probes,
            cores,
            settings.min_recall,
        )
        if recall is None or recall >= settings.min_recall:
            break
        settings = replace(
            settings,
            overlap=settings.overlap + 1,
            degree=settings.degree * 2,
            width=settings.width * 2,
        )
    else:
        message = f"The graph search found only {recall:.1%} of the audited links."
        if recall < settings.required_recall:
            raise RuntimeError(f"{message} Allow more attempts or larger shards.")
        warnings.warn(message, stacklevel=2)

    components = connected_components(links.select("node", "other"))
    node_results = nodes.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    node_results = node_results.selectExpr(
        "direction",
        "ifnull(links, 0) + copies - 1 AS links",
        "ifnull(component_id, node) AS smallest",
    )
    return lookup_join(vectors, node_results, "direction", "left").selectExpr(
        "node AS vec_id",
        "ifnull(links, 0) AS n_links",
        "ifnull(smallest, node) AS component_id",
        "ifnull(smallest, node) = node AS kept",
        f"double({'NULL' if recall is None else f'{recall}D'}) AS audited_recall",
    )


def audit_recall(
    nodes: DataFrame,
    originals: DataFrame,
    link_counts: DataFrame,
    threshold: float,
    audit_size: int,
    probes: DataFrame | None = None,
    cores: DataFrame | None = None,
    min_recall: float = GraphSettings.min_recall,
) -> float | None:
    """Return the link recall on `audit_size` sampled nodes plus all `probes`, or None if they have no true links.

    The result is the lower of the overall recall and the mean per-node recall. The many links of `cores` are counted
    exactly and could mask search misses, so the other nodes' recall also counts if it is below `min_recall`.
    """
    columns = "node", "scope", "copies"
    presampled = nodes.filter(
        pmod(xxhash64("node"), lit(nodes.count() + 1)) < 2 * audit_size
    )
    sample = presampled.select(*columns).orderBy(xxhash64("node")).limit(audit_size)
    if probes is not None:
        sample = sample.union(probes.select(*columns)).distinct()
    sample, metrics = materialize_with_metrics(sample, size="count(*)")
    if not metrics["size"]:
        return None
    tile_counts = _count_in_range(sample, nodes, originals, threshold)
    expected = (
        tile_counts.join(sample, "node")
        .groupBy("node")
        .agg(expr("sum(in_range) - max(copies) AS due"))
    )
    comparison = expected.filter("due > 0").join(link_counts, "node", "left").fillna(0)
    comparison = add_membership_flag(
        comparison, nodes.limit(0) if cores is None else cores, "node", "is_core"
    )
    recall_exprs = (
        f"sum(links) {clause} / sum(due) {clause}, avg(links / due) {clause}"
        for clause in ("", "FILTER (WHERE NOT is_core)")
    )
    overall, non_core = comparison.selectExpr(
        *(f"least({pair})" for pair in recall_exprs)
    ).first()
    return (
        overall
        if non_core is None or non_core >= min_recall
        else min(overall, non_core)
    )


def _count_in_range(
    sample: DataFrame, nodes: DataFrame, originals: DataFrame, threshold: float
) -> DataFrame:
    """Count the vectors `in_range` of each sampled `node` by brute force, with one partial count per tile.

    Each scope is tiled into a grid with a row per block of sampled nodes and a column per block of vectors.
    """

    def count_matches(probes: pa.Table, vectors: pa.Table) -> pa.Table:
        counts = np.zeros(len(probes), np.int64)
        valid_vectors = unit_bytes(to_arrow_array(vectors["embedding"])).drop_null()
        if len(probes) and len(valid_vectors):
            queries = unit_matrix(probes["unit"])
            unit_vectors = unit_matrix(pa.chunked_array([valid_vectors]))
            for rows in index_chunks(len(queries)):
                counts[rows] = (queries[rows] @ unit_vectors.T >= threshold).sum(axis=1)
        return pa.table({"node": probes["node"], "in_range": counts}).filter(counts > 0)

    heights = sample.groupBy("scope").agg(
        expr(f"ceil(count(*) / {_PROBES_PER_BLOCK}) AS rows")
    )
    widths = nodes.groupBy("scope").agg(
        expr(f"ceil(sum(copies) / {_VECTORS_PER_BLOCK}) AS columns")
    )
    grids = materialize(heights.join(widths, "scope"))
    tile_keys = ("scope", "row", "column")

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicated_axis: str, *value_columns: str
    ) -> GroupedData:
        axis_exprs = {
            hash_axis: f"pmod(xxhash64(node, '{hash_axis}'), {hash_axis}s) AS {hash_axis}",
            replicated_axis: f"explode(sequence(0L, {replicated_axis}s - 1)) AS {replicated_axis}",
        }
        replicated = lookup_join(df, grids, "scope").selectExpr(
            "scope", axis_exprs["row"], axis_exprs["column"], *value_columns
        )
        return replicated.repartition(
            get_parallelism(df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)

    probes = group_by_tile(
        join_unit_vectors(sample, originals), "row", "column", "node", "unit"
    )
    vectors = group_by_tile(originals, "column", "row", "embedding")
    return probes.cogroup(vectors).applyInArrow(
        count_matches, "node bigint, in_range bigint"
    )


def _search_shards(
    nodes: DataFrame, originals: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per shard and linked node: `node`, its `links` count, a connected `other` and `in_crowd`."""
    num_partitions = get_parallelism(nodes.sparkSession)

    def apply_per_shard(
        df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        def process_shard(shard: pa.Table) -> pa.Table:
            return func(shard.sort_by("node"), threshold, settings)

        # Shards are small but compute-heavy, so their partitions must not be coalesced.
        return (
            df.repartition(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, schema)
        )

    members, dense_members = assign_overlapping_shards(
        nodes, settings.shard_size, settings.overlap, threshold
    )
    members, metrics = materialize_with_metrics(
        members.withColumn("is_loose", is_loose()), loose="count_if(is_loose)"
    )
    graph_members = members.filter("NOT is_loose").drop("is_loose")
    adjacency = apply_per_shard(
        graph_members.join(nodes.select("node", "sketch"), "node"),
        _adjacency_lists,
        "node bigint, edges array<struct<cosine: float, other: bigint>>",
    )
    merged_edges = expr(
        "array_distinct(sort_array(flatten(collect_list(edges)), false)) AS edges"
    )
    is_candidate = f"edge.cosine >= {threshold - _SLACK}D"
    retained_edges = f"filter(edges, (edge, at) -> at < {2 * settings.degree:d} OR {is_candidate}) AS edges"
    graph = materialize(
        adjacency.groupBy("node").agg(merged_edges).selectExpr("node", retained_edges)
    )

    closest_edges = f"filter(slice(edges, 1, {_GUESTS}), edge -> {is_candidate})"
    replicas = graph.selectExpr(
        "node", f"explode({closest_edges}.other) AS guest"
    ).join(graph_members, "node")
    assignments = members.select("node", "shard").union(
        replicas.select("guest", "shard")
    )
    assignments = materialize(
        assignments.groupBy("node").agg(collect_set("shard").alias("shards"))
    )
    neighbours = f"slice(edges.other, 1, {2 * settings.degree:d}) AS neighbours"
    search_input = assignments.join(
        nodes.select("node", "sketch", "copies"), "node"
    ).join(graph, "node")
    search_input = search_input.selectExpr(
        "* EXCEPT (edges)", neighbours, "explode(shards) AS shard"
    ).filter(~is_loose())
    candidates = apply_per_shard(
        search_input,
        _candidates,
        "shard string, node bigint, copies bigint, partners binary",
    )
    links = apply_per_shard(
        materialize(candidates).join(originals.drop("scope"), "node"),
        _verified_links,
        LINKS_SCHEMA,
    )
    edges = graph.selectExpr(
        "node", f"explode(filter(edges, edge -> {is_candidate}).other) AS other"
    )
    links = links.union(
        cross_shard_links(edges, assignments, nodes, originals, threshold)
    )
    cluster_members = []
    if dense_members is not None:
        links = links.union(
            dense_cluster_links(
                dense_members, nodes, originals, threshold, settings.shard_size
            )
        )
        cluster_members.append(dense_members.filter("is_core"))
    if metrics["loose"]:
        links = links.union(
            loose_cluster_links(assignments, nodes, originals, threshold)
        )
        cluster_members.append(members.filter("is_loose"))
    if not cluster_members:
        return links.withColumn("in_crowd", lit(False))
    return add_membership_flag(
        links, union_by_name(cluster_members), "node", "in_crowd"
    )


def cross_shard_links(
    edges: DataFrame,
    assignments: DataFrame,
    nodes: DataFrame,
    originals: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the `link_summary` of `(node, other)` edges that meet `threshold` and whose endpoints share no shard."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["a_end"].field("embedding").value_lengths()
            for length in lengths.unique():
                endpoints = pa.Table.from_struct_array(
                    pa.concat_arrays(batch.filter(pc.equal(lengths, length)).columns)
                )
                unit_vectors = unit_matrix(
                    pa.chunked_array(
                        [unit_bytes(to_arrow_array(endpoints["embedding"]))]
                    )
                )
                left, right = np.arange(len(endpoints)).reshape(2, -1)
                verified = (
                    proximity_graph.pair_cosines(unit_vectors, left, right) >= threshold
                )
                yield from link_summary(
                    endpoints, left[verified], right[verified]
                ).to_batches()

    pairs = edges.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    ).distinct()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            assignments.selectExpr(f"node AS {side}", f"shards AS {side}_shards"),
            side,
        )
    pairs = materialize(
        pairs.filter("NOT arrays_overlap(a_shards, b_shards)").select("a", "b")
    )
    endpoint_nodes = nodes.join(
        pairs.selectExpr("explode(array(a, b)) AS node"), "node", "left_semi"
    ).select("node", "copies")
    vectors = materialize(endpoint_nodes).join(
        originals.select("node", "embedding"), "node"
    )
    for side in "ab":
        side_vectors = vectors.selectExpr(
            f"node AS {side}", f"struct(node, copies, embedding) AS {side}_end"
        )
        pairs = lookup_join(pairs, side_vectors, side)
    return pairs.select("a_end", "b_end").mapInArrow(verify_pairs, LINKS_SCHEMA)


def _adjacency_lists(
    shard: pa.Table, threshold: float, settings: GraphSettings
) -> pa.Table:
    ids = shard["node"].to_numpy()
    unit_vectors = sketch_matrix(shard["sketch"])
    entry_points = proximity_graph.medoids(unit_vectors, threshold)
    graph = proximity_graph.build_graph(
        unit_vectors, entry_points, settings.degree, settings.width
    )
    sources, positions = nonzero_indices(graph < len(ids))
    targets = graph[sources, positions]
    cosines = proximity_graph.pair_cosines(unit_vectors, sources, targets)
    offsets = offsets_from_lengths((graph < len(ids)).sum(axis=1))
    edges = pa.StructArray.from_arrays([cosines, ids[targets]], ["cosine", "other"])
    return pa.table({"node": ids, "edges": pa.ListArray.from_arrays(offsets, edges)})


def _candidates(shard: pa.Table, threshold: float, settings: GraphSettings) -> pa.Table:
    """Return the nodes in at least one candidate pair. `partners` is a bitmap over those nodes, in id order."""
    ids = shard["node"].to_numpy()
    unit_vectors = sketch_matrix(shard["sketch"])
    num_nodes = len(shard)
    neighbours = to_arrow_array(shard["neighbours"])
    sources = neighbours.value_parent_indices().to_numpy()
    targets = lookup_indices(neighbours.flatten(), pa.array(ids))
    graph = proximity_graph.neighbour_matrix(
        sources[targets >= 0], targets[targets >= 0], num_nodes, 2 * settings.degree
    )
    entry_points = proximity_graph.medoids(unit_vectors, threshold)
    matches = proximity_graph.range_search(
        unit_vectors, graph, entry_points, settings.width, threshold - _SLACK
    )

    earlier_shards = earlier_shard_membership(shard)
    pairs = np.triu(matches | matches.T, 1) & (earlier_shards @ earlier_shards.T == 0)
    paired_rows = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
    bitmaps = np.packbits(pairs[np.ix_(paired_rows, paired_rows)], axis=1)
    partners = to_binary_array(
        bitmaps.ravel(), np.arange(len(paired_rows) + 1) * bitmaps.shape[1]
    ).cast(pa.binary())
    return (
        shard.select(["shard", "node", "copies"])
        .take(paired_rows)
        .append_column("partners", partners)
    )


def _verified_links(
    shard: pa.Table, threshold: float, settings: GraphSettings
) -> pa.Table:
    unit_vectors = unit_matrix(
        pa.chunked_array([unit_bytes(to_arrow_array(shard["embedding"]))])
    )
    bitmaps = to_byte_buffer(to_arrow_array(shard["partners"]))[0].reshape(
        len(shard), -1
    )
    left, right = nonzero_indices(np.unpackbits(bitmaps, axis=1))
    verified = proximity_graph.pair_cosines(unit_vectors, left, right) >= threshold
    return link_summary(shard, left[verified], right[verified])
