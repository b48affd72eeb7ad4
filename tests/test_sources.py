"""Test file, table and database sources for round trips, idempotency and failure recovery."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from clickrank.core import scratch, storage
from clickrank.defaults import DAY
from clickrank.sources import files, replay, tables
from clickrank.sources.daily_log import DailyLog
from clickrank.sources.incremental import ChangeLog
from tests.comparing import assert_rows, rows_of
from tests.failures import Stop, fail_once
from tests.odd_tables import EDGE_CASE_TEXTS, numbered


def test_numbered_format_round_trips_arbitrary_text(spark, frame, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "长" * 100_000, "\x00", "﻿mark", None]
    rows = numbered((None, -1, 2**62, text, text, text) for text in texts)
    assert files.DUMP.write(
        frame(rows, "click_dump"), str(tmp_path / "dump"), "numbered"
    ) == len(rows)
    assert_rows(files.DUMP.read(spark, str(tmp_path / "dump"), "numbered"), rows)


def test_plain_lines_are_numbered_in_file_order_across_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 1024)
    for name, numbers in {
        "a.csv": range(1, 30),
        "b.csv": range(30, 400),
        "c.csv": range(400, 450),
    }.items():
        (tmp_path / name).write_text(
            "".join(f"{number},word,{number}.0\n" for number in numbers)
        )
    assert_rows(
        files.CORPUS.read(spark, str(tmp_path)),
        [(line, line, "word", line) for line in range(1, 450)],
    )


def test_plain_dump_disables_quoting_and_reads_malformed_fields_as_null(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    (tmp_path / "dump.tsv").write_text('1\t2\t3\t"open\t b\\ \tdate\nx\t2\t3\t\tbody\n')
    expected = [
        (1, 1, 2, 3, '"open', " b\\ ", "date"),
        (2, None, 2, 3, None, "body", None),
    ]
    assert_rows(files.DUMP.read(spark, str(tmp_path)), expected)


def test_read_log_scan_raises_on_missing_read_time(spark, tmp_path):
    (tmp_path / "log.csv").write_text("1,2,3\n1,2,\n")
    with pytest.raises(Exception, match="no readable read_time"):
        files.READ_LOG.scan(spark, str(tmp_path)).collect()


def test_batches_contain_every_row_once_and_in_order(frame):
    batches = replay.split_into_batches(
        frame([(i // 2,) for i in range(60)], "arrival bigint"), "arrival"
    )
    assert len(batches) == 3
    assert [row for batch_df in batches for row in sorted(rows_of(batch_df))] == [
        (i // 2,) for i in range(60)
    ]


def test_change_log_upserts_and_ignores_duplicate_or_uncommitted_batches(
    spark, frame, tmp_path
):
    schema = "key bigint, total bigint"
    table = ChangeLog(spark, str(tmp_path), schema, ["key"])
    for batch_id, rows in [
        (0, [(1, 5), (2, 5)]),
        (1, [(1, 0), (3, 1)]),
        (1, [(3, 100)]),
        (2, [(1, 2), (2, 6)]),
    ]:
        table.write(batch_id, frame(rows, schema))
    assert spark.read.parquet(str(tmp_path)).count() == 6
    (tmp_path / "batch=3").mkdir()
    (tmp_path / "batch=3" / "part-0.parquet").write_text(
        "cut short, made up for the test"
    )

    assert_rows(table.read(), [(1, 2), (2, 6), (3, 1)])
    assert_rows(table.read(before=2), [(1, 0), (2, 5), (3, 1)])
    table.append(frame([(2, 0)], schema))
    assert_rows(table.read(), [(1, 2), (2, 0), (3, 1)])
    assert_rows(
        table.rows_of(frame([(2,), (2,), (3,), (4,), (None,)], "key bigint")),
        [(2, 0), (3, 1)],
    )


def test_loop_retains_scratch_dirs_for_last_two_iterations_only(spark):
    with scratch.scope():
        scratch_dirs = [scratch.create_scratch_dir(spark, "before")]
        for iteration in scratch.iterate_with_cleanup():
            scratch_dirs.append(scratch.create_scratch_dir(spark, "round"))
            if iteration == 3:
                break
        assert [storage.exists(spark, path) for path in scratch_dirs] == [
            True,
            False,
            False,
            True,
            True,
        ]
    assert not any(storage.exists(spark, path) for path in scratch_dirs)


def test_daily_merge_rewrites_only_changed_partitions_and_recovers_from_failure(
    spark, frame, tmp_path, monkeypatch
):
    log = DailyLog(spark, str(tmp_path / "reads"))
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)

    def list_partition_files(day: object = "*") -> set[Path]:
        return set((tmp_path / "reads").glob(f"read_day={day}/*.parquet"))

    log.merge(frame([(5, 1, 1, 0), (6, 1, 1, 0), (7, 1, 2, DAY)], "read_log"))
    first_day_files = list_partition_files(first_day)
    late_df = frame([(9, 1, 1, 0), (2, 1, 2, DAY), (8, 2, 2, DAY)], "read_log")
    fail_once(monkeypatch, tables, "replace_partitions")
    with pytest.raises(Stop):
        log.merge(late_df)
    log.merge(frame([], "read_log"))
    assert_rows(
        log.read(),
        [
            (1, 1, 0, first_day, 5),
            (1, 2, DAY, second_day, 2),
            (2, 2, DAY, second_day, 8),
        ],
    )
    assert list_partition_files(first_day) == first_day_files

    files_before = list_partition_files()
    log.merge(late_df)
    assert list_partition_files() == files_before
    assert sorted(Path(batch_dir).name for batch_dir in log.superseded()) == [
        "batch=0",
        "batch=1",
        "batch=2",
    ]


def test_scratch_dirs_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    outer_dir = scratch.create_scratch_dir(spark, "kept")
    with scratch.scope():
        scoped_dir = scratch.create_scratch_dir(spark, "passing")
        assert os.path.dirname(scoped_dir) == checkpoint_dir and os.path.isdir(
            scoped_dir
        )
    assert os.path.isdir(outer_dir) and not os.path.exists(scoped_dir)


def test_materialize_with_cleanup_deletes_intermediate_results(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("id * 2 AS double")

    assert_rows(scratch.materialize_with_cleanup(spark, build), [(0,), (2,), (4,)])
    assert not any(
        storage.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
