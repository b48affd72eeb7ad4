"""Tests for SimHash fingerprints, Golay keys and connected components against their definitions."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from clickrank.llm import golay, queries
from clickrank.llm.linking import connected_components
from clickrank.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    find_near_duplicate_groups,
)
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_random_text,
    find_connected_components,
    table,
    with_conflicting_columns,
)


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_any_three_bit_errors_are_tolerated_by_some_key_kind():
    assert sum(width for _, width in golay.PARTS) == 64
    for errors in (
        counts
        for counts in product(range(4), repeat=4)
        if sum(counts) <= golay.MAX_DISTANCE
    ):
        assert any(
            all(count <= tolerance for count, tolerance in zip(errors, kind))
            for kind in golay.KEY_KINDS
        )


def test_segment_has_one_or_six_indices():
    counts = (golay.nearby_indices(np.arange(1 << 14)) >= 0).sum(axis=1)
    assert set(counts) == {1, 6} and (counts == 6).mean() == 1771 / 2048


@pytest.mark.parametrize(
    "value", [0, 2**64 - 1, *(random.Random(seed).getrandbits(64) for seed in range(4))]
)
def test_values_within_hamming_distance_three_share_a_key(value):
    masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    row_indices, keys = golay.fuzzy_keys(
        (np.array(masks, np.uint64) ^ np.uint64(value)).view(np.int64)
    )
    assert len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        masks
    )


def test_unrelated_values_rarely_share_a_key():
    _, keys = golay.fuzzy_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 5000))
    assert len(keys) - len(np.unique(keys)) < 20


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(0)
    base_words = generate_random_text(rng, 400).split()
    variants = [
        " ".join(
            word.upper() if rng.random() > 0.004 else "other" for word in base_words
        )
        for _ in range(80)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                *variants,
                "a b c d",
                "a b " * 9,
                generate_random_text(rng, 100_000),
            ],
            -5,
        )
    )
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    groups = cluster_fingerprints(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 10
    docs = with_conflicting_columns(
        table(spark, [*texts.items(), (7, texts[7]), (None, "unnamed")])
    )
    assert_rows(
        find_near_duplicate_groups(docs),
        [
            (doc_id, to_signed_int64(fingerprints[doc_id]), groups[doc_id])
            for doc_id in texts
        ],
    )


@pytest.mark.parametrize("distance, cell_size", [(3, 2048), (3, 24), (1, 24)])
def test_splitting_skewed_buckets_preserves_connectivity_without_emitting_all_pairs(
    spark, distance, cell_size
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 16)
    variants = {
        centre ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.25)
        for _ in range(250)
    }
    fingerprints = dict(enumerate(variants))
    nodes = table(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node bigint, fingerprint bigint",
    )
    edges = rows_of(fingerprint_links(nodes, distance, cell_size))
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        fingerprints, distance
    )
    assert len(edges) < 3 * len(fingerprints)


def test_estimated_bucket_sizes_preserve_connectivity_and_keys_are_shuffled_once(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    variants = {centre ^ rng.getrandbits(18) << 46 for _ in range(700)}
    fingerprints = dict(enumerate(variants))
    nodes = table(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node bigint, fingerprint bigint",
    )
    edges = fingerprint_links(nodes, 3, cell_size=256)
    groups = cluster_fingerprints(fingerprints)
    assert (
        edges._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(key")
        == 1
    )
    assert (
        1 < len(set(groups.values())) < len(fingerprints)
        and find_connected_components(fingerprints, rows_of(edges)) == groups
    )


def test_connected_components_of_paths_stars_and_loops(spark):
    shuffled = random.Random(2).sample(range(1000, 1150), 150)
    edges = [(node, node + 1) for node in range(100)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(900, leaf) for leaf in range(500, 800)] + [(-1, -2), (-2, -1), (-2, -2)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        connected_components(table(spark, edges, "node bigint, other bigint")),
        expected.items(),
    )


def test_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: simhash(row.text)
        for row in queries.read_table(spark, small_dir, "documents").collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in cluster_fingerprints(fingerprints).items()
    ]
    assert_rows(queries.simhash_groups(spark, small_dir), expected)


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A  B C"),
        (1, "A  B C"),
        (4, None),
        (3, " "),
        (None, "d"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    assert_rows(
        drop_near_duplicates(docs),
        [(1, "A  B C", *CONFLICTING_COLUMNS), (3, " ", *CONFLICTING_COLUMNS)],
    )


def test_empty_input_returns_no_rows_and_unsupported_distance_raises(spark):
    assert not rows_of(find_near_duplicate_groups(table(spark, [])))
    with pytest.raises(ValueError):
        find_near_duplicate_groups(table(spark, []), max_distance=4)
