"""Test that a page lookup reads a single bucket and returns the same rows as a full table scan."""

from pathlib import Path

import duckdb

from clickrank.jobs import publishing
from clickrank.sources.buckets import BucketLayout
from clickrank.sources.tables import get_table_path
from tests.comparing import assert_rows


def test_page_lookup_reads_one_bucket_with_bloom_filter(spark, small_dir, tmp_path):
    dump_path = get_table_path(small_dir, "click_dump")
    entries = publishing.history_pages(
        spark, dump=dump_path, form="parquet", output=str(tmp_path), buckets=8
    ).rows.collect()
    assert len(list(tmp_path.glob("history_pages/bucket=*"))) > 4
    for user in [*sorted({entry.user_id for entry in entries})[:3], -77]:
        page_df = publishing.read_history_page(spark, str(tmp_path), user)
        assert page_df.collect() == sorted(
            entry for entry in entries if entry.user_id == user
        )
        assert len({Path(path).parent for path in page_df.inputFiles()}) == 1
        assert (
            f"EqualTo(user_id,{user})"
            in page_df._jdf.queryExecution().executedPlan().toString()
        )
    probe = (
        f"parquet_bloom_probe('{tmp_path}/history_pages/*/*.parquet', 'user_id', -77)"
    )
    assert duckdb.sql(
        f"SELECT bool_and(bloom_filter_excludes) FROM {probe}"
    ).fetchall() == [(True,)]


def test_lookup_handles_special_character_keys_and_missing_buckets(
    spark, frame, tmp_path
):
    rows = [(key, 1) for key in ("", "é/..", "𠀀", "a=b")]
    layout = BucketLayout("key", 1000)
    path = str(tmp_path / "table")
    layout.writer(frame(rows, "key string, value bigint")).parquet(path)
    assert_rows(
        layout.find(
            spark, [path], "key string, value bigint", [key for key, _ in rows[:3]]
        ),
        rows[:3],
    )
    assert_rows(layout.find(spark, [path], "key string, value bigint", ["absent"]), [])
