"""Tests for exact deduplication within a batch, across batches and on batch replay."""

from hashlib import sha256

import pytest

from clickrank.llm import queries, queries_sql
from clickrank.llm.exact_dedup import DigestIndex, drop_exact_duplicates, unseen
from tests.comparing import assert_matches_sql, assert_rows, rows_of
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    get_physical_plan,
    table,
    with_conflicting_columns,
)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_query_matches_reference_sql(spark, odd_dir):
    assert_matches_sql(
        queries.exact_copies(spark, odd_dir), odd_dir, queries_sql.EXACT_DUPLICATES
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, "ab"),
        (3, "a\tb"),
        (2, "a b"),
        (4, "a b"),
        (5, None),
        (6, ""),
        (7, "\r\n"),
        (8, long_text),
        (9, long_text + "y"),
    ]
    duplicate_and_null_id_rows = [(2, "a b"), (4, None), (None, "a  b")]
    result = DigestIndex(spark).add(
        with_conflicting_columns(table(spark, rows + duplicate_and_null_id_rows))
    )
    assert_rows(
        result,
        [(doc_id, 2, 3, doc_id == 2, digest("ab")) for doc_id in (1, 2, 3)]
        + [(doc_id, 7, 3, doc_id == 7, digest("")) for doc_id in (5, 6, 7)]
        + [
            (doc_id, doc_id, 1, True, digest(text))
            for doc_id, text in rows
            if doc_id in (4, 8, 9)
        ],
    )


def test_index_persists_and_batch_replay_is_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    DigestIndex(spark, index_dir, buckets=4).add(
        table(spark, [(10, "old"), (11, "older")])
    )
    second_batch = table(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        index = DigestIndex(spark.newSession(), index_dir, buckets=9)
        assert index.buckets == 4
        assert_rows(
            index.add(second_batch).select("doc_id", "keep_id", "kept"),
            [(1, 10, False), (2, 2, True), (3, 2, False)],
        )
        assert_rows(
            spark.read.parquet(index_dir).select("keep_id"), [(2,), (10,), (11,)]
        )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("digest_index")
    ]


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(table(spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)]))
    digests_per_file = [
        spark.read.parquet(str(path)).toArrow()["digest"].to_pylist()
        for path in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    with index.table() as table_name:
        plan = get_physical_plan(
            unseen(table(spark, [(b"x",)], "digest binary"), spark.table(table_name))
        )
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize("buckets, files", [(None, 2), (5, 5)])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, buckets, files
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for start_id in (0, 100):
        index.add(
            table(
                spark,
                [
                    (doc_id, f"text {doc_id}")
                    for doc_id in range(start_id, start_id + 100)
                ],
            )
        )
    entries = rows_of(spark.read.parquet(index.folder))
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), buckets)
        assert len(list(tmp_path.glob("compact/*.parquet"))) == files
    assert (
        rows_of(spark.read.parquet(compacted_index.folder))
        == rows_of(spark.read.parquet(index.folder))
        == entries
    )
    result = compacted_index.add(table(spark, [(500, "text 107"), (501, "new")]))
    assert_rows(result.select("doc_id", "keep_id"), [(500, 107), (501, 501)])


def test_deduplication_preserves_all_columns(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (None, "b")])
    )
    assert_rows(
        drop_exact_duplicates(docs),
        [(1, "a", *CONFLICTING_COLUMNS), (3, None, *CONFLICTING_COLUMNS)],
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(DigestIndex(spark).add(table(spark, [])))
