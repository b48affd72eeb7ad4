"""Tests for rendezvous hashing: key distribution, rebalancing, slot assignment and shard files."""

import math
import zlib

import pytest
import xxhash

from clickrank.llm import queries
from clickrank.llm.sharding import (
    assign_shards,
    equal_weights,
    moves,
    shard_manifest,
    write_shards,
)
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    with_conflicting_columns,
)


def select_shard(key: int | None, weights: dict[int, float]) -> int:
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    hashes = {
        shard: xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        for shard in weights
    }
    return min(
        weights,
        key=lambda shard: -math.log((hashes[shard] + 0.5) / 2**52) / weights[shard],
    )


def build_expected_manifest(
    rows: list[tuple], weights: dict[int, float]
) -> list[tuple]:
    records = [
        (key, len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
        for key, text in rows
    ]
    next_slot = dict.fromkeys(weights, 0)
    manifest = []
    for record in sorted(
        records, key=lambda record: (record[0] is not None, record[0] or 0, record[1:])
    ):
        shard = select_shard(record[0], weights)
        manifest.append((*record, shard, next_slot[shard]))
        next_slot[shard] += 1
    return manifest


@pytest.fixture
def keys(spark):
    return spark.range(30_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = dict(
        assign_shards(keys, {0: 1, 1: 2, 2: 0, 7: 3}).groupBy("shard").count().collect()
    )
    assert counts == pytest.approx({0: 5000, 1: 10_000, 7: 15_000}, rel=0.04)


def test_rebalancing_only_moves_keys_to_or_from_changed_shard(keys):
    scale_out_moves = rows_of(moves(keys, equal_weights(9), equal_weights(10)))
    assert {row[2] for row in scale_out_moves} == {9} and len(
        scale_out_moves
    ) == pytest.approx(3000, rel=0.08)
    reweight_moves = rows_of(
        moves(keys, equal_weights(9), {**equal_weights(9), 4: 0.5})
    )
    assert {row[1] for row in reweight_moves} == {4}


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        (3, "other"),
        (-9, "é" * 1_000_000),
        *[(5, "hot")] * 300,
    ]
    weights = {0: 1.0, 1: 2.5, 2: 1e-3}
    assert_rows(
        shard_manifest(with_conflicting_columns(table(spark, rows)), weights),
        build_expected_manifest(rows, weights),
    )
    assert not rows_of(shard_manifest(table(spark, []), weights))


def test_query_matches_brute_force_without_python_udfs(spark, small_dir):
    rows = rows_of(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    result = queries.document_shards(spark, small_dir)
    expected = build_expected_manifest(rows, equal_weights(24))
    assert_rows(
        result,
        [
            (*row[:3], "key", *row[3:], select_shard(row[0], equal_weights(25)))
            for row in expected
        ],
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_writes_rows_to_assigned_shards(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    write_shards(table(spark, rows), str(tmp_path / "shards"), equal_weights(3))
    expected = [(*row, select_shard(row[0], equal_weights(3))) for row in rows]
    assert_rows(spark.read.parquet(str(tmp_path / "shards")), expected)


@pytest.mark.parametrize(
    "weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}, {0: math.inf}]
)
def test_rejects_invalid_weights(keys, weights):
    with pytest.raises(ValueError):
        assign_shards(keys, weights)
