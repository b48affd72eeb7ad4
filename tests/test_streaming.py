"""Test streaming jobs with late data, redelivered events and mid-batch failures."""

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickrank.core import joins
from clickrank.defaults import DAY
from clickrank.plans import streams, streams_sql
from clickrank.sources.incremental import AppendTable
from clickrank.streaming import closed_days, reading, site
from clickrank.streaming.event_clock import EventClock
from tests.comparing import assert_rows, rows_of, run_sql
from tests.failures import fail_once
from tests.odd_tables import build_arrow_table, numbered, read_table_rows, write_table


class FileStreamSource:
    """An input directory that receives one file per micro-batch, plus the arguments for a job that reads it."""

    def __init__(self, root: Path):
        self.folder = root / "inbox"
        self.output = root / "output"
        self.folder.mkdir()
        self.arguments = {
            "inbox": str(self.folder),
            "output": str(self.output),
            "files_per_batch": 1,
        }

    def add(
        self, rows: list[tuple], table: str | None = None, separator: str = ","
    ) -> None:
        """Write rows as Parquet with the schema of input `table`, or as delimited text if no table is given."""
        file_index = len(os.listdir(self.folder))
        path = self.folder / f"delivery-{file_index}"
        if table:
            pq.write_table(build_arrow_table(rows, table)[0], path)
        else:
            path.write_text(
                "".join(separator.join(map(str, row)) + "\n" for row in rows)
            )
        os.utime(path, (1e9 + file_index, 1e9 + file_index))


@pytest.fixture
def inbox(tmp_path) -> FileStreamSource:
    return FileStreamSource(tmp_path)


@pytest.fixture
def with_a_stop(monkeypatch):
    """Return a runner that fails a job right after it writes its second batch to a table, then restarts it."""

    def run_with_restart(job, table_name: str):
        def should_fail(table: AppendTable, batch_id: int, _) -> bool:
            return batch_id == 1 and table.path.endswith(table_name)

        fail_once(monkeypatch, AppendTable, "write", should_fail, after=True)
        with pytest.raises(StreamingQueryException, match="stopped at write"):
            job()
        return job()

    return run_with_restart


def may(day: int) -> datetime:
    return datetime(2017, 5, day, 23, 59, 59, 999999)


def test_late_reads_retract_superseded_transitions(spark, inbox, with_a_stop):
    rng = random.Random(9)
    reads = numbered(
        (rng.choice([1, 1, 2, 3, 4]), rng.randrange(12), rng.randrange(25))
        for _ in range(90)
    )
    reads_by_arrival = sorted(
        reads, key=lambda read: read[3] + rng.choice([0, 0, 3, 8, 30]) * rng.random()
    )
    for start, stop in pairwise([0, 25, 50, 54, 80, 90]):
        inbox.add(reads_by_arrival[start:stop])
    sorted_reads = sorted(reads, key=lambda read: (read[1], read[3], read[0]))
    transition_counts = Counter(
        (a[2], b[2]) for a, b in pairwise(sorted_reads) if a[1] == b[1]
    )
    result = with_a_stop(
        partial(reading.stream_transitions, spark, **inbox.arguments), "steps"
    )
    assert_rows(
        result.rows, [(*pair, count) for pair, count in transition_counts.items()]
    )
    followed_reads_df = spark.read.parquet(str(inbox.output / "followed_reads")).drop(
        "next_time", "batch"
    )
    assert_rows(
        followed_reads_df, [a for a, b in pairwise(sorted_reads) if a[1] == b[1]]
    )


def test_late_reads_update_past_hot_list(spark, inbox, with_a_stop):
    inbox.add([(1, article, 0) for article in (7, 7, 8, 8, 9)])
    inbox.add([(1, 5, 30 * DAY), (2, 9, 0)])
    inbox.add([(3, 9, 0)])
    result = with_a_stop(
        partial(reading.stream_hot_list, spark, **inbox.arguments), "hot_lists"
    )
    assert_rows(
        result.rows,
        [
            (date(1970, 1, 1), 1, 9, 3),
            (date(1970, 1, 1), 2, 7, 2),
            (date(1970, 1, 31), 1, 5, 1),
        ],
    )


def test_clears_recommendations_when_user_has_no_candidates(
    spark, inbox, tmp_path, with_a_stop
):
    vectors_path = write_table(
        tmp_path, "article_vectors", [(1, 0, [3.0, 0.0]), (2, None, [0.0, 4.0])]
    )
    inbox.add([(1, 1, 10), (2, 1, DAY)])
    inbox.add([(1, 99, 9 * DAY), (2, 2, 5)])
    job = partial(
        reading.stream_content_top_five,
        spark,
        **inbox.arguments,
        vectors=vectors_path,
        vector_size=2,
    )
    assert_rows(with_a_stop(job, "lists").rows, [(2, 1, DAY, 1, 0.4)])


def test_late_row_with_lower_line_number_becomes_first_version(
    spark, inbox, with_a_stop
):
    inbox.add(
        [(5, 1, 7, 50, "second", "b", "date"), (6, 1, 7, 60, "", "c", "date")],
        separator="\t",
    )
    inbox.add([(2, 1, 7, 70, "first", "a", "date")], separator="\t")
    inbox.add([(3, 1, 7, 60, "between", "d", "date")], separator="\t")
    result = with_a_stop(
        partial(reading.stream_dump_articles, spark, **inbox.arguments), "articles"
    )
    assert_rows(result.rows, [(7, "first", "a", "second", 3, 50, 70)])
    assert_rows(
        spark.read.parquet(str(inbox.output / "texts")).select("batch", "body"),
        [(0, "b"), (1, "a")],
    )
    quarantine_df = spark.read.parquet(str(inbox.output / "quarantine"))
    assert_rows(quarantine_df.select("line_no", "reason"), [(6, "missing_news_title")])


@pytest.mark.parametrize("redelivery_window", [None, "3 days"])
def test_each_event_is_ingested_or_quarantined_exactly_once(
    spark, inbox, tmp_path, with_a_stop, redelivery_window
):
    lookup_paths = {
        "users": write_table(tmp_path, "site_users", [(1,)]),
        "articles": write_table(
            tmp_path, "site_news", [("7", "", may(1), "", "", "", "url")]
        ),
    }
    first = (1, 1, "7", may(20))
    second = (2, 1, "7", may(1))
    unknown_user_event = (3, None, "7", may(20))
    inbox.add([first, first, unknown_user_event], "site_reads")
    inbox.add([first, second, (4, 1, " 7", may(20)), (5, 1, "7", None)], "site_reads")
    inbox.add([second, unknown_user_event], "site_reads")
    job = partial(
        site.stream_collect_reads,
        spark,
        **inbox.arguments,
        **lookup_paths,
        redelivery_window=redelivery_window,
    )
    assert_rows(
        with_a_stop(job, "quarantine").rows,
        [(*first, 1495324799, "url"), (*second, 1493683199, "url")],
    )
    quarantine_df = spark.read.parquet(str(inbox.output / "quarantine")).select(
        "event_id", "reason"
    )
    assert_rows(
        quarantine_df,
        [(3, "unknown_user"), (4, "unknown_article"), (5, "missing_time")],
    )


@pytest.mark.parametrize("redelivery_window", [None, "3 days"])
def test_deduplicates_redelivered_events_across_batches(
    spark, inbox, with_a_stop, redelivery_window
):
    first = (1, 1, "7", may(20))
    second = (2, None, "7", may(20))
    other = (3, 1, "8", may(1))
    inbox.add([first, other, (4, 1, "", may(1)), (5, 1, "7", None)], "site_reads")
    inbox.add([first, second, second], "site_reads")
    inbox.add([second, other], "site_reads")
    job = partial(
        site.stream_daily_popularity,
        spark,
        **inbox.arguments,
        redelivery_window=redelivery_window,
    )
    assert_rows(
        with_a_stop(job, "day_counts").rows,
        [("7", date(2017, 5, 20), 2, 1), ("8", date(2017, 5, 1), 1, 0)],
    )
    day_counts_df = spark.read.parquet(str(inbox.output / "day_counts")).select(
        "batch", "news_id"
    )
    assert_rows(day_counts_df, [(0, "7"), (0, "8"), (1, "7")])


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_user_profiles_resume_after_failure(
    spark, inbox, tmp_path, with_a_stop, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    vectors_path = write_table(
        tmp_path,
        "article_vectors",
        [(1, 0, [3.0, 0.0]), (2, None, [0.0, 6.0]), (3, 0, None)],
    )
    inbox.add([(1, 1, 50), (2, 2, 10), (3, 3, 10)])
    inbox.add([(1, 2, 20), (1, 3, 99)])
    inbox.add([(1, 1, 50)])
    job = partial(
        reading.stream_user_profiles,
        spark,
        **inbox.arguments,
        vectors=vectors_path,
        vector_size=2,
    )
    assert_rows(
        with_a_stop(job, "profiles").rows,
        [(1, 3, 50, [2.0, 2.0]), (2, 1, 10, [0.0, 6.0])],
    )


def test_late_or_redelivered_event_does_not_overwrite_newer_recommendations(
    spark, inbox, tmp_path, with_a_stop
):
    bodies = {
        "1": "apple",
        "2": "apple",
        "3": "pear",
        "4": "pear",
        "5": "nothing known",
    }
    articles = [
        (news_id, "", may(1), body, "t", "", "") for news_id, body in bodies.items()
    ]
    lookup_paths = {
        "articles": write_table(tmp_path, "site_news", articles),
        "lexicon": write_table(
            tmp_path, "lexicon", [("apple", 1, "n"), ("pear", 1, "n")]
        ),
        "stop_words": write_table(tmp_path, "stop_words", []),
    }
    redelivered_event = (5, 1, "1", may(2))
    inbox.add(
        [redelivered_event, (6, 2, "1", may(2)), (7, 3, "2", may(2))], "site_reads"
    )
    inbox.add([(8, 1, "3", may(3)), (9, 2, "5", may(3))], "site_reads")
    inbox.add(
        [
            redelivered_event,
            (4, 1, "2", may(3)),
            (10, 1, "2", may(1)),
            (11, 3, "unknown", may(9)),
        ],
        "site_reads",
    )
    result = with_a_stop(
        partial(
            site.stream_similar_to_latest, spark, **inbox.arguments, **lookup_paths
        ),
        "lists",
    )
    assert_rows(result.rows, [(1, 1, "3", "4", 1.0), (3, 1, "2", "1", 1.0)])


def test_day_is_emitted_once_and_not_closed_by_future_dated_events(
    spark, inbox, with_a_stop
):
    def make_day_events(day: int) -> list[tuple]:
        return [(100 * day + i, 1, "8", may(day)) for i in range(3)]

    on_time_event = (1, 1, "7", may(1))
    late_event = (6, 1, "7", may(1))
    misdated_event = (3, 1, "7", datetime(2018, 1, 1))
    inbox.add(
        [on_time_event, *make_day_events(2), *[misdated_event] * 5, (9, 1, "", may(1))],
        "site_reads",
    )
    inbox.add([(2, 1, "7", datetime(2999, 1, 1))], "site_reads")
    inbox.add(make_day_events(3), "site_reads")
    inbox.add(
        [on_time_event, (4, None, "7", may(1)), *make_day_events(4)], "site_reads"
    )
    inbox.add([late_event, (7, 1, "7", may(2))], "site_reads")
    inbox.add([late_event, late_event], "site_reads")
    result = with_a_stop(
        partial(closed_days.stream_closed_day_counts, spark, **inbox.arguments),
        "day_counts",
    )
    first_day = date(2017, 5, 1)
    second_day = date(2017, 5, 2)
    assert_rows(
        result.rows,
        [("7", first_day, 2, 1), ("7", second_day, 1, 0), ("8", second_day, 3, 0)],
    )
    quarantine_df = spark.read.parquet(str(inbox.output / "set_aside"))
    assert_rows(
        quarantine_df.select("event_id", "reason"), [(2, "misdated"), (6, "late")]
    )
    state_reader = spark.read.format("statestore").option(
        "path", str(inbox.output / "checkpoint")
    )
    assert sorted(
        state_reader.load(operatorId=operator_id).count() for operator_id in range(3)
    ) == [0, 1, 7]


def test_days_closed_by_ingestion_time_match_batch_counts_of_on_time_events(
    spark, medium_dir, inbox
):
    deliveries = sorted(
        read_table_rows(medium_dir, "site_deliveries"), key=lambda row: (row[1], row[0])
    )
    late_event_watermark, eviction_watermark, accepted_events, late_ids = (
        date(1970, 1, 1),
        date(1970, 1, 1),
        set(),
        set(),
    )
    for batch in batched(deliveries, len(deliveries) // 5 + 1):
        inbox.add(list(batch), "site_deliveries")
        for _, ingestion_time, event_id, user, article, event_time in (
            row for row in batch if row[4] and row[5]
        ):
            if (
                late_event_watermark
                < event_time.date()
                <= ingestion_time.date() + timedelta(7)
            ):
                accepted_events.add(
                    (event_id, user is None, article, event_time.date())
                )
            else:
                late_ids.add((event_id,))
        late_event_watermark, eviction_watermark = eviction_watermark, batch[-1][
            1
        ].date() - timedelta(2)
    finalized_events = [
        event for event in accepted_events if event[3] <= eviction_watermark
    ]
    read_counts = Counter(event[2:] for event in finalized_events)
    anonymous_counts = Counter(event[2:] for event in finalized_events if event[1])
    result = closed_days.stream_closed_day_counts(
        spark, **inbox.arguments, with_receipts=True
    )
    assert_rows(
        result.rows,
        [(*key, count, anonymous_counts[key]) for key, count in read_counts.items()],
    )
    assert_rows(
        closed_days.get_quarantine_table(spark, str(inbox.output))
        .read()
        .select("event_id"),
        late_ids,
    )


def test_bursts_of_misdated_events_do_not_advance_watermark(spark, inbox, configure):
    configure("spark.sql.shuffle.partitions", 1)
    valid_events = [
        (100 * day + i, 1, "7", may(day)) for day in range(1, 9) for i in range(20)
    ]
    far_future_events = [
        (-i, 1, "7", datetime(2020 + 79 * (i % 2), 1, 1)) for i in range(1, 101)
    ]
    near_future_events = [(i, 1, "7", may(9)) for i in range(3)]
    for events in (
        far_future_events[:6],
        valid_events[:80],
        far_future_events,
        near_future_events * 9,
        valid_events[80:],
    ):
        inbox.add(events, "site_reads")
    result = closed_days.stream_closed_day_counts(spark, **inbox.arguments)
    assert_rows(result.rows, [("7", date(2017, 5, day), 20, 0) for day in range(1, 7)])
    quarantine_df = closed_days.get_quarantine_table(spark, str(inbox.output)).read()
    assert_rows(
        quarantine_df, [(*event, "misdated") for event in far_future_events[::2]]
    )


@pytest.mark.parametrize(
    "today, events, expected",
    [
        (None, {900: 3}, None),
        (None, {900: 500, 901: 500}, None),
        (None, {5: 9, 100: 30, 101: 30, 102: 30, 900: 40}, 102),
        (102, {101: 30, 102: 30, 900: 5000, 901: 5000, 902: 5000}, 102),
        (102, {101: 30, 102: 30, 108: 5}, 102),
        (102, {101: 3, 102: 3, 103: 2}, 102),
        (102, {101: 30, 102: 30, 105: 30}, 105),
        (102, dict.fromkeys(range(101, 130), 30), 109),
    ],
)
def test_event_clock_ignores_outliers_and_advances_in_bounded_steps(
    today, events, expected
):
    assert (
        EventClock(grace_days=1, max_lead_days=7, witnesses=3).advanced(
            today, pd.Series(events)
        )
        == expected
    )


@pytest.mark.parametrize(
    "chosen, suffix", [(None, ".changelog"), ("HDFSBackedStateStoreProvider", ".delta")]
)
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, inbox, chosen, suffix
):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    provider = chosen and f"org.apache.spark.sql.execution.streaming.state.{chosen}"
    if provider:
        session.conf.set(conf_key, provider)
    inbox.add([(1, 1, "7", may(1))], "site_reads")
    site.stream_daily_popularity(session, **inbox.arguments)
    assert {path.suffix for path in inbox.output.glob("checkpoint/state/*/*/1.*")} - {
        ".crc",
        ".zip",
    } == {suffix}
    assert session.conf.get(conf_key, None) == provider


@pytest.mark.parametrize(
    "query", [streams.stream_closed_day_counts, streams.stream_delivered_day_counts]
)
def test_replayed_closed_day_counts_match_sql_within_tolerance(
    spark, medium_dir, query
):
    closed_counts = {row[:2]: row[2] for row in rows_of(query(spark, medium_dir))}
    last_day = max(day for _, day in closed_counts)
    daily_counts = rows_of(run_sql(medium_dir, streams_sql.STREAM_DAILY_POPULARITY))
    expected_total = sum(reads for _, day, reads, _ in daily_counts if day <= last_day)
    assert last_day >= date(2017, 5, 28) and sum(
        closed_counts.values()
    ) == pytest.approx(expected_total, rel=0.05)
