"""Compute final daily read counts from click events with unreliable client timestamps.

Days are closed based on the collector's ingestion timestamps or, without them, a quorum-based event clock. Spark's
global watermark is the minimum of a query's watermarks, so a dedicated branch emits the days to close and outlier
timestamps cannot advance the watermark past it. Spark buffers open days' events in state and emits each day once.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from clickrank.core.joins import union_by_name
from clickrank.core.ranking import first_row_per_group
from clickrank.defaults import DAY
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.session import run_concurrently
from clickrank.sources import tables
from clickrank.sources.incremental import AppendTable
from clickrank.streaming.event_clock import EventClock
from clickrank.streaming.runner import run_stream, source_options

_DAY_COUNTS_SCHEMA = "news_id string, read_day date, day_reads bigint, anonymous bigint"
# Spark's watermark begins at the epoch.
_INITIAL_CLOSED_DAY = {"read_day": date(1970, 1, 1)}


def stream_closed_day_counts(
    spark: SparkSession,
    *,
    inbox: str,
    output: str,
    with_receipts: bool = False,
    grace_days: int = 1,
    max_lead_days: int = 7,
    witnesses: int = 3,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Append each UTC day's read counts to `day_counts` exactly once, one batch after its grace period ends.

    If `with_receipts` is set, the input is the collector's log, which has a `received_at` timestamp per delivery.
    Otherwise the current day is estimated from the events: advancing it requires 10% of them and at least `witnesses`
    events, and is limited to `max_lead_days` per batch. An event is misdated if it is more than `max_lead_days` ahead
    of `received_at`, or of the current date when there are no ingestion timestamps. It is late if it is delivered or
    redelivered after its day was closed. Both kinds are deduplicated and quarantined in `set_aside`. Each batch of
    `closed_through` records the last finalized day.
    """
    counts_table = AppendTable(spark, f"{output}/day_counts", _DAY_COUNTS_SCHEMA)
    progress_table = AppendTable(
        spark, f"{output}/closed_through", "read_day date, closing_next date"
    )
    quarantine_table = get_quarantine_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_progress = (
            progress_table.batch(batch_id - 1)
            if batch_id
            else tables.from_rows(spark, [_INITIAL_CLOSED_DAY], progress_table.schema)
        )
        is_late = col("read_day") <= prev_progress.agg(F.max("read_day")).scalar()
        reason = when(col("is_misdated"), "misdated").when(is_late, "late")
        rejected_df = (
            batch_df.filter("kind = 'event'")
            .withColumn("reason", reason)
            .filter("reason IS NOT NULL")
        )
        deduplicated_df = first_row_per_group(
            rejected_df, ["event_id"], "received_at, read_time"
        )
        progress_updates = batch_df.selectExpr(
            "if(kind = 'closing', read_day, NULL)", "if(kind = 'over', read_day, NULL)"
        )
        progress = prev_progress.selectExpr(
            "greatest(read_day, closing_next) AS read_day", "closing_next"
        ).union(progress_updates)
        run_concurrently(
            spark,
            partial(
                quarantine_table.write,
                batch_id,
                deduplicated_df.join(
                    quarantine_table.read(before=batch_id), "event_id", "left_anti"
                ),
            ),
            partial(counts_table.write, batch_id, batch_df.filter("kind = 'count'")),
            partial(
                progress_table.write,
                batch_id,
                progress.agg(*(F.max(name).alias(name) for name in progress.columns)),
            ),
        )

    schema = tables.SCHEMAS["site_deliveries" if with_receipts else "site_reads"]
    raw_events = (
        spark.readStream.schema(schema)
        .options(**source_options(files_per_batch))
        .parquet(inbox)
    )
    if not with_receipts:
        raw_events = raw_events.selectExpr(
            "*", "convert_timezone('UTC', localtimestamp()) AS received_at"
        )
    events = raw_events.filter("read_time IS NOT NULL AND news_id != ''").selectExpr(
        "*",
        "date(read_time) AS read_day",
        f"(read_day > date(received_at) + {max_lead_days:d}) IS TRUE AS is_misdated",
    )
    valid_events = events.filter("NOT is_misdated")
    branches = {"count": _aggregate_final_counts(valid_events), "event": events}
    if with_receipts:
        closable_days = raw_events.selectExpr(
            f"date(received_at) - {grace_days + 1:d} AS read_day"
        ).dropna()
        branches["closing"] = _emit_after_watermark(closable_days)
    else:
        branches["over"] = _with_watermark(
            EventClock(grace_days, max_lead_days, witnesses).days_over(valid_events)
        )
    run_stream(
        union_by_name(
            df.withColumn("kind", lit(kind)) for kind, df in branches.items()
        ),
        process_batch,
        output,
        follow,
    )
    return finalize_job(
        counts_table.read(),
        output,
        batches=progress_table.next_batch(),
        set_aside=quarantine_table.read().count(),
    )


def get_quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of late and misdated events under `output`, each with its rejection `reason`."""
    return AppendTable(
        spark, f"{output}/set_aside", f"{tables.SCHEMAS['site_reads']}, reason string"
    )


def _with_watermark(df: DataFrame) -> DataFrame:
    timestamped_df = df.withColumn(
        "midnight", expr(f"timestamp_seconds(unix_date(read_day) * {DAY}L)")
    )
    return timestamped_df.withWatermark("midnight", "0 seconds")


def _emit_after_watermark(df: DataFrame) -> DataFrame:
    """Deduplicate the rows of each `read_day` and emit them once the watermark reaches that day's `midnight`."""
    return _with_watermark(df).groupBy(*df.columns, "midnight").count().drop("count")


def _aggregate_final_counts(events: DataFrame) -> DataFrame:
    deduplicated_df = _emit_after_watermark(
        events.selectExpr(
            "read_day", "event_id", "news_id", "user_id IS NULL AS is_anonymous"
        )
    )
    grouped = deduplicated_df.groupBy("midnight", "read_day", "news_id")
    return grouped.agg(
        expr("count(*) AS day_reads"), expr("count_if(is_anonymous) AS anonymous")
    )
