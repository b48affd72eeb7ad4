"""Test the streaming join of reads and recommendations against a brute-force all-pairs reference."""

import random
from collections import defaultdict
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clickrank.defaults import DAY, UTC_OFFSET
from clickrank.sources.incremental import AppendTable
from clickrank.streaming.hit_rate import compute_daily_hits, stream_live_hit_rate
from tests.comparing import assert_rows
from tests.failures import fail_once
from tests.test_streaming import FileStreamSource

EVENT_SCHEMA = "user_id bigint, news_id bigint, read_time bigint"


def events(seed: int, count: int) -> list[tuple]:
    """Generate four days of time-ordered events around the epoch, many on or next to a time bucket boundary."""
    rng = random.Random(seed)
    times = (
        rng.randrange(-2 * DAY, 2 * DAY, 900) + rng.choice([0, 0, 1, 899])
        for _ in range(count)
    )
    return [
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(3), time - UTC_OFFSET)
        for time in sorted(times)
    ]


def brute_force(
    reads: list[tuple], recommendations: list[tuple], window_seconds: int = 1800
) -> list[tuple]:
    flags_by_day = defaultdict(list)
    for user, article, time in reads:
        recommended = [
            rec_article
            for rec_user, rec_article, rec_time in recommendations
            if rec_user == user and 0 <= time - rec_time <= window_seconds
        ]
        flags_by_day[date(1970, 1, 1) + timedelta((time + UTC_OFFSET) // DAY)].append(
            (1, bool(recommended), article in recommended)
        )
    totals = [
        (day, *map(sum, zip(*rows))) for day, rows in sorted(flags_by_day.items())
    ]
    return [(*row, row[3] / row[2] if row[2] else None) for row in totals]


@pytest.mark.parametrize("open_seconds", [1, 1800])
def test_time_bucketed_join_matches_brute_force(frame, open_seconds):
    reads = events(1, 1500)
    recommendations = events(2, 1500)[:1000]
    actual_df = compute_daily_hits(
        frame(reads, EVENT_SCHEMA),
        frame(recommendations * 2, EVENT_SCHEMA),
        open_seconds,
        0,
    )
    assert_rows(actual_df, brute_force(reads, recommendations, open_seconds))


def test_daily_output_waits_for_slower_stream_and_state_is_evicted(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    reads = events(3, 800)
    recommendations = events(4, 800)
    for name in ("reads", "offers"):
        (tmp_path / name).mkdir()
    read_source = FileStreamSource(tmp_path / "reads")
    rec_source = FileStreamSource(tmp_path / "offers")
    inboxes = {
        "dump_inbox": str(read_source.folder),
        "recommendations_inbox": str(rec_source.folder),
    }
    job = partial(
        stream_live_hit_rate,
        spark,
        **inboxes,
        output=str(read_source.output),
        lateness_seconds=3 * 3600
    )

    def count_state_rows() -> int:
        state_reader = spark.read.format("statestore").option(
            "path", str(read_source.output / "checkpoint")
        )
        return sum(
            state_reader.load(operatorId=operator_id).count() for operator_id in (2, 3)
        )

    read_source.add(
        [(*read, "title", "text", "date") for read in reads]
        + [(*reads[0], "", "text", "date")],
        separator="\t",
    )
    rec_source.add(
        [
            (user, time, article)
            for user, article, time in recommendations[:295] + recommendations[299:300]
        ]
        + [(0, 0, "")]
    )
    assert_rows(job().rows, brute_force(reads, recommendations)[:1])
    state_rows_before = count_state_rows()

    # The first few rows arrive late, but within the allowed lateness.
    rec_source.add(
        [(user, time, article) for user, article, time in recommendations[295:]]
    )
    fail_once(monkeypatch, AppendTable, "write", after=True)
    with pytest.raises(StreamingQueryException, match="stopped at write"):
        job()
    assert_rows(job(ended=True).rows, brute_force(reads, recommendations))
    assert state_rows_before > 500 and count_state_rows() < 10


def test_state_row_count_does_not_grow_with_traffic(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 1)
    reads, recommendations = (
        [(user, user % num_articles, user * num_articles % 1800) for user in range(600)]
        for num_articles in (7, 3)
    )
    for name in ("reads", "offers"):
        (tmp_path / name).mkdir()
    read_source = FileStreamSource(tmp_path / "reads")
    rec_source = FileStreamSource(tmp_path / "offers")
    inboxes = {
        "dump_inbox": str(read_source.folder),
        "recommendations_inbox": str(rec_source.folder),
    }
    job = partial(
        stream_live_hit_rate, spark, **inboxes, output=str(read_source.output)
    )
    read_source.add(
        [(*read, "title", "text", "date") for read in reads * 2], separator="\t"
    )
    rec_source.add([(user, time, article) for user, article, time in recommendations])

    assert job().rows.isEmpty()
    state_reader = spark.read.format("statestore").option(
        "path", str(read_source.output / "checkpoint")
    )
    assert (
        0
        < sum(
            state_reader.load(operatorId=operator_id).count() for operator_id in (2, 3)
        )
        < 100
    )
    assert_rows(job(ended=True).rows, brute_force(reads * 2, recommendations))
