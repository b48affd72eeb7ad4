"""Tests for graph-based near-duplicate vector search, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import embedding_dedup, proximity_graph, queries
from clickrank.llm.embedding_dedup import (
    GraphSettings,
    audit_recall,
    find_near_duplicate_vectors,
)
from clickrank.llm.loose_crowds import (
    LOOSE_CLUSTER_MARKER,
    is_loose,
    loose_cluster_links,
)
from clickrank.llm.unit_vectors import SKETCH_ERROR, sketch_matrix, unit_bytes
from clickrank.llm.vector_crowds import dense_cluster_thresholds, dense_cluster_links
from clickrank.llm.vector_shards import assign_overlapping_shards
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import find_connected_components, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
# Noise ranges around a cluster's centre that put most, almost none, or some of its vectors in the core, respectively.
MIXED = (0.02, 0.2)
LOOSE = (0.22, 0.3)
CORED = (0.16, 0.3)


def generate_vectors_with_duplicates(
    seed: int,
    cluster_size: int,
    spread: tuple[float, float] = MIXED,
    dimensions: int = 32,
) -> np.ndarray:
    """Generate unit vectors: 900 unrelated, 300 noisy duplicates around the threshold, and one near-duplicate cluster."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(900, dimensions))
    noise = rng.normal(size=(300, dimensions)) * rng.uniform(0, 0.45, (300, 1))
    near_duplicates = base[rng.integers(0, 150, 300)] + noise
    noise_scales = rng.uniform(*spread, (cluster_size, 1))
    vectors = np.vstack(
        [
            base,
            near_duplicates,
            base[-1] + noise_scales * rng.normal(size=(cluster_size, dimensions)),
        ]
    )
    return rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def build_adjacency_matrix(unit_vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def find_near_duplicates(
    spark, vectors: np.ndarray, labels: np.ndarray, settings: GraphSettings
):
    df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    return find_near_duplicate_vectors(df, 0.93, settings).toArrow().sort_by("vec_id")


@pytest.mark.parametrize(
    "crowd, spread",
    [(90, MIXED), (600, MIXED), (600, LOOSE), (1000, LOOSE), (1500, CORED)],
)
def test_search_has_high_recall_and_no_false_positives(spark, crowd, spread):
    vectors = generate_vectors_with_duplicates(0, crowd, spread)
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    adjacency = build_adjacency_matrix(vectors, labels)
    result = find_near_duplicates(
        spark, vectors, labels, GraphSettings(shard_size=200, attempts=1)
    )
    counts = result["n_links"].to_numpy()
    components = result["component_id"].to_numpy()
    assert (counts <= adjacency.sum(axis=1)).all() and counts.sum() % 2 == 0
    recall = min(
        counts.sum() / adjacency.sum(),
        (counts / np.maximum(adjacency.sum(axis=1), 1))[adjacency.any(axis=1)].mean(),
    )
    assert recall >= 0.95 and math.isclose(result["audited_recall"][0].as_py(), recall)
    true_components = np.array(
        list(
            find_connected_components(
                range(len(vectors)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    assert (true_components[components] == true_components).all() and (
        components == true_components
    ).mean() > 0.98


def test_low_recall_search_retries_warns_or_raises(spark):
    vectors = generate_vectors_with_duplicates(1, 0)
    labels = np.zeros(len(vectors), int)
    low_recall_params = {"shard_size": 400, "overlap": 1, "degree": 6, "width": 6}
    with pytest.warns(UserWarning, match="audited links"):
        find_near_duplicates(
            spark,
            vectors,
            labels,
            GraphSettings(**low_recall_params, attempts=1, required_recall=0),
        )
    with pytest.raises(RuntimeError, match="more attempts"):
        find_near_duplicates(
            spark,
            vectors,
            labels,
            GraphSettings(shard_size=400, overlap=1, degree=2, width=2, attempts=1),
        )
    result = find_near_duplicates(
        spark, vectors, labels, GraphSettings(**low_recall_params)
    )
    assert (
        result["n_links"].to_numpy().sum()
        >= 0.95 * build_adjacency_matrix(vectors, labels).sum()
    )


def create_nodes_df(spark, unit_vectors: np.ndarray):
    rows = [
        (node, "all", vector.astype(np.float32).tobytes(), 1)
        for node, vector in enumerate(unit_vectors)
    ]
    return table(spark, rows, "node bigint, scope string, sketch binary, copies bigint")


def test_shard_size_is_bounded_with_large_loose_cluster(spark):
    vectors = generate_vectors_with_duplicates(2, 600, LOOSE)
    assignments, cluster_members = assign_overlapping_shards(
        create_nodes_df(spark, vectors), 200, 2, 0.93
    )
    assignments = assignments.toPandas()
    assert cluster_members is None and assignments.groupby("shard").size().max() < 260
    assert (
        assignments["node"].nunique() == len(vectors)
        and assignments.groupby("node").size().min() >= 2
    )


def test_dense_cluster_is_excluded_from_shards(spark):
    assignments, cluster_members = assign_overlapping_shards(
        create_nodes_df(
            spark, generate_vectors_with_duplicates(3, 20_000, (0.02, 0.1))
        ),
        1024,
        2,
        0.93,
    )
    assert (
        assignments.count() <= 2 * 1200
        and 20_000
        <= cluster_members.where("is_core").count()
        <= cluster_members.count()
        < 20_010
    )


def test_shard_assignments_scale_linearly_with_loose_cluster_size(spark):
    assignment_counts = []
    for cluster_size in (2000, 8000):
        assignments, cluster_members = assign_overlapping_shards(
            create_nodes_df(
                spark, generate_vectors_with_duplicates(7, cluster_size, LOOSE)
            ),
            200,
            2,
            0.93,
        )
        num_core_nodes = (
            0
            if cluster_members is None
            else cluster_members.where("is_core").select("node").distinct().count()
        )
        assignments = assignments.withColumn("loose", is_loose()).toPandas()
        assert (
            assignments["node"].nunique() + num_core_nodes == 1200 + cluster_size
            and assignments["loose"].sum() >= cluster_size
        )
        assert assignments[~assignments["loose"]].groupby("shard").size().max() < 260
        assignment_counts.append(len(assignments))
    assert assignment_counts[1] < 5 * assignment_counts[0]


@pytest.mark.parametrize("block_numbers", [64 * 8, 64 * 90, 1 << 21])
def test_overlapping_loose_clusters_count_each_link_once_for_any_block_size(
    spark, block_numbers
):
    rng = np.random.default_rng(8)
    shard_names = np.array(
        [f"{LOOSE_CLUSTER_MARKER}a", f"{LOOSE_CLUSTER_MARKER}b", "graph"]
    )
    angles = np.radians(rng.uniform(0, 40, 200) + 90 * rng.integers(0, 3, 200))
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    duplicate_counts = rng.integers(1, 4, 200)
    in_shard = rng.random((200, 3)) < (0.7, 0.3, 0.5)
    assignments = table(
        spark,
        enumerate(shard_names[mask].tolist() for mask in in_shard),
        "node bigint, shards array<string>",
    )
    nodes = table(
        spark, enumerate(duplicate_counts.tolist()), "node bigint, copies bigint"
    )
    embeddings = table(
        spark, enumerate((3 * vectors).tolist()), "node bigint, embedding array<double>"
    )
    result = loose_cluster_links(
        assignments, nodes, embeddings, 0.93, block_numbers
    ).toPandas()
    adjacency = build_adjacency_matrix(vectors, np.zeros(200)) & (
        in_shard[:, :2] @ in_shard[:, :2].T
    )
    assert np.array_equal(
        np.bincount(result["node"], result["links"], 200), adjacency @ duplicate_counts
    )
    components = find_connected_components(
        range(200), result[["node", "other"]].values.tolist()
    )
    assert components == find_connected_components(
        range(200), np.argwhere(adjacency).tolist()
    )


def test_overlapping_dense_clusters_count_each_link_once(spark):
    angles = np.radians(np.random.default_rng(4).uniform(0, 90, 300))
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    centre_similarities = np.cos(angles[:, None] - np.radians([30, 35, 55]))
    in_core, in_neighbourhood = (
        centre_similarities >= threshold for threshold in dense_cluster_thresholds(0.93)
    )
    rows = [
        (node, str(cluster), bool(in_core[node, cluster]))
        for node, cluster in np.argwhere(in_neighbourhood).tolist()
    ]
    cluster_members = table(spark, rows, "node bigint, crowd string, is_core boolean")
    embeddings = table(
        spark, enumerate(vectors.tolist()), "node bigint, embedding array<double>"
    )
    result = (
        dense_cluster_links(
            cluster_members,
            create_nodes_df(spark, vectors),
            embeddings,
            0.93,
            block_size=40,
        )
        .groupBy("node")
        .sum("links")
    )
    adjacency = build_adjacency_matrix(vectors, np.zeros(300)) & (
        in_core.any(axis=1)[:, None] | in_core.any(axis=1)
    )
    assert_rows(
        result,
        [
            (node, count)
            for node, count in enumerate(adjacency.sum(axis=1).tolist())
            if count
        ],
    )


@pytest.mark.parametrize("dimensions", [2, 64, 5000])
def test_sketch_error_is_within_bound(dimensions):
    vectors = np.random.default_rng(5).standard_cauchy((200, dimensions))
    sketches = sketch_matrix(
        pa.chunked_array([unit_bytes(pa.array(list(vectors)), np.float32)]), np.float64
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.linalg.norm(sketches - unit_vectors, axis=1).max() < SKETCH_ERROR


def test_audit_counts_duplicates_of_neighbours_but_not_of_query_vector(spark):
    vectors = [[1.0, 0.0]] * 3 + [[1.0, 0.1]] * 2 + [[0.0, 1.0]] * 2 + [[0.0, 0.0]]
    rows = [(node, "all", vector) for node, vector in enumerate(vectors)]
    embeddings = table(spark, rows, "node bigint, scope string, embedding array<float>")
    nodes = table(
        spark,
        [(0, "all", 3), (3, "all", 2), (5, "all", 2)],
        "node bigint, scope string, copies bigint",
    )
    one_way_links = table(spark, [(0, 2)], "node bigint, links bigint")
    assert audit_recall(nodes, embeddings, one_way_links, 0.93, audit_size=10) == 2 / 5


@pytest.mark.parametrize("block", [2, 25])
def test_audit_counts_each_link_once_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "_PROBES_PER_BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_BLOCK", block)
    angles = np.random.default_rng(6).uniform(0, 2, 60)
    labels = np.arange(60) % 3 // 2
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    rows = [
        *zip(range(60), map(str, labels), vectors.tolist()),
        (60, "0", [0.0, 0.0]),
        (61, None, None),
    ]
    embeddings = table(
        spark, rows, "node bigint, scope string, embedding array<double>"
    )
    nodes = embeddings.where("node < 60").selectExpr("node", "scope", "1L AS copies")
    true_link_counts = table(
        spark,
        enumerate(build_adjacency_matrix(vectors, labels).sum(axis=1).tolist()),
        "node bigint, links bigint",
    )
    assert audit_recall(nodes, embeddings, true_link_counts, 0.93, audit_size=60) == 1


def test_cross_shard_edge_is_verified_and_counted_once(spark):
    angles = np.radians([0, 5, 10, 22])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    embeddings = table(
        spark, enumerate(vectors.tolist()), "node bigint, embedding array<double>"
    )
    assignments = table(
        spark,
        enumerate([["a"], ["a", "b"], ["b"], ["c"]]),
        "node bigint, shards array<string>",
    )
    edges = table(spark, [(0, 1), (0, 2), (2, 0), (0, 3)], "node bigint, other bigint")
    result = embedding_dedup.cross_shard_links(
        edges, assignments, create_nodes_df(spark, vectors), embeddings, 0.93
    )
    assert_rows(result, [(0, 1, 0), (2, 1, 0)])


def test_dense_cluster_does_not_mask_false_negatives_in_audit(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_PROBES_PER_BLOCK", 60)
    angles = np.radians([*np.linspace(0, 5, 100), 90, 91])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    rows = [(node, "all", vector) for node, vector in enumerate(vectors.tolist())]
    nodes = create_nodes_df(spark, vectors)
    embeddings = table(
        spark, rows, "node bigint, scope string, embedding array<double>"
    )
    cluster_links = table(
        spark, [(node, 99) for node in range(100)], "node bigint, links bigint"
    )
    assert (
        audit_recall(
            nodes, embeddings, cluster_links, 0.93, audit_size=200, cores=cluster_links
        )
        == 0
    )


@pytest.mark.parametrize("linked_id, recall", [(300, 1.0), (301, None)])
def test_audit_samples_every_hundredth_id_and_recall_is_null_without_sampled_links(
    spark, linked_id, recall
):
    rows = [
        (0, [0.0, 1.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1.0, 0.1], 0),
        (linked_id, [1.0, 0.1], 0),
    ]
    result = find_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), settings=GraphSettings(audit_size=0)
    )
    assert_rows(
        result.select("n_links", "audited_recall"), [(0, recall), *[(2, recall)] * 3]
    )


def test_pruning_keeps_one_candidate_per_direction():
    angles = np.radians([0, 30, 31, 32, -50])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = proximity_graph.robust_prune(
        vectors, np.array([0]), np.array([[3, 0, 2, 1, 1, 4, 5]]), degree=3
    )
    assert neighbours.tolist() == [[1, 4, 5]]


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    linked = [
        (1, [1.0, 0.0], 0),
        (2, [1e300, -0.0], 0),
        (3, [1e-310, 0.0], 0),
        (4, make_unit_vector(0.93 + 1e-12), 0),
    ]
    mismatched = [
        ([1.0, 0.0], 1),
        (make_unit_vector(0.93 - 1e-12), 1),
        ([1.0, 0.0, 0.0], 0),
        ([1.0] * 5000, 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    invalid_duplicates = [
        *((vector, 0) for vector in invalid_vectors),
        ([1.0, 0.0], None),
    ] * 2
    isolated = [
        (vec_id, *row) for vec_id, row in enumerate(mismatched + invalid_duplicates, 5)
    ]
    df = with_conflicting_columns(
        table(
            spark,
            [*linked, *isolated, linked[0], (None, [1.0, 0.0], 0)],
            VECTORS_SCHEMA,
        )
    )
    expected = [(row[0], 3, 1, row[0] == 1, 1.0) for row in linked] + [
        (row[0], 0, row[0], True, 1.0) for row in isolated
    ]
    assert_rows(find_near_duplicate_vectors(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)))


def test_query_matches_brute_force(spark, small_dir):
    embeddings = (
        queries.read_table(spark, small_dir, "embeddings").toArrow().sort_by("vec_id")
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    adjacency = build_adjacency_matrix(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        embeddings["label"].to_numpy(),
    )
    result = queries.embedding_groups(spark, small_dir).select("vec_id", "n_links")
    assert_rows(
        result, zip(embeddings["vec_id"].to_pylist(), adjacency.sum(axis=1).tolist())
    )


def test_cross_shard_edges_support_mixed_vector_dimensions(spark):
    vectors = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.1]),
        (3, [0.0, 1.0, 0.0]),
        (4, [0.0, 1.0, 0.1]),
        (5, [1.0, 0.0, 0.0]),
    ]
    embeddings = table(spark, vectors, "node bigint, embedding array<double>")
    nodes = embeddings.selectExpr(
        "node", "1L AS copies", "array(string(node)) AS shards"
    )
    edges = table(spark, [(1, 2), (3, 4), (4, 5)], "node bigint, other bigint")
    result = embedding_dedup.cross_shard_links(edges, nodes, nodes, embeddings, 0.93)
    assert_rows(result.select("node", "links"), [(node, 1) for node in (1, 2, 3, 4)])


def test_query_finds_injected_near_duplicates(spark, tmp_path):
    vectors = generate_vectors_with_duplicates(5, 0)[:400]
    labels = np.arange(len(vectors)) % 2
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    table(spark, rows, VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    adjacency = build_adjacency_matrix(vectors, labels)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert adjacency.sum() > 30
    assert_rows(
        queries.embedding_groups(spark, str(tmp_path)).drop("audited_recall"),
        [
            (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
            for vec_id, component_id in components.items()
        ],
    )
