"""Compute the live hit rate with a stream-stream join of reads and the recommendations in their attribution window.

Events are grouped into tumbling windows as long as the attribution window, so a read can only match recommendations
from its own window or the previous one. A state row costs far more than the event it holds, so each window's events
are sharded by key and each stream keeps one row per window and shard. After the join, a single pass in key and time
order matches each read to the latest preceding recommendation. More traffic increases row size, not row count.

Both streams have a watermark. Spark uses the earlier one and evicts a window's state once that watermark passes it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    struct,
    window_time,
)

from clickrank.core import storage
from clickrank.defaults import DAY, UTC_OFFSET
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators.dump import READ_COLUMNS, validate_rows
from clickrank.sources import files, tables
from clickrank.sources.files import FileFormat
from clickrank.sources.incremental import AppendTable
from clickrank.streaming.runner import run_stream, source_options

ATTRIBUTION_WINDOW_SECONDS = 1800
NUM_SHARDS = 32

_EVENT_SCHEMA = "user_id bigint, news_id bigint, read_time bigint"
_DAILY_METRICS_SCHEMA = (
    "read_day date, day_reads bigint, evaluated bigint, hits bigint, hit_rate double"
)
_KEY = ["user_id", "is_of_article", "article"]
# Watermarks begin at the epoch, so shift event times forward to put every valid local date after it.
_EPOCH_SHIFT_DAYS = date(1970, 1, 1).toordinal()
_EPOCH_SHIFT_SECONDS = _EPOCH_SHIFT_DAYS * DAY + UTC_OFFSET
_VALID_TIME_RANGE = range(
    DAY - _EPOCH_SHIFT_SECONDS, (date.max.toordinal() + 1) * DAY - _EPOCH_SHIFT_SECONDS
)


def stream_live_hit_rate(
    spark: SparkSession,
    *,
    dump_inbox: str,
    recommendations_inbox: str,
    output: str,
    form: FileFormat = "plain",
    recommendations_form: FileFormat = "plain",
    open_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
    lateness_seconds: int = 600,
    lanes: int = NUM_SHARDS,
    ended: bool = False,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Append each day's hit rate to `day_hits` exactly once, after both streams' watermarks have passed that day.

    A read is evaluated if its user received any recommendation in the `open_seconds` up to the read, and is a hit if
    one of those was for its article. Rows may arrive up to `lateness_seconds` out of order within their stream; later
    rows may be dropped. Incomplete rows and out-of-range timestamps are ignored. Set `ended` when no more input is
    expected, to flush the remaining days once the inboxes are drained. Each window's events are sharded across
    `lanes` state rows, so increase it above roughly ten million events per `open_seconds`.
    """
    if open_seconds < 1 or DAY % open_seconds:
        raise ValueError(
            "The time for which a recommendation stays open must divide a day."
        )
    if lanes < 1:
        raise ValueError("There must be at least one lane.")
    storage.check_or_save_settings(
        spark, f"{output}/run", {"open_seconds": open_seconds, "lanes": lanes}
    )
    metrics_table = AppendTable(spark, f"{output}/day_hits", _DAILY_METRICS_SCHEMA)
    sentinel_table = AppendTable(spark, f"{output}/end", _EVENT_SCHEMA)
    storage.ensure_dir(spark, sentinel_table.path)

    def run_query() -> None:
        options = source_options(files_per_batch)
        sentinel_stream = (
            spark.readStream.schema(_EVENT_SCHEMA)
            .options(**source_options(None))
            .parquet(sentinel_table.path)
        )
        reads = validate_rows(
            files.DUMP.stream(spark, dump_inbox, form, **options)
        ).accepted
        recs = files.RECOMMENDATIONS.stream(
            spark, recommendations_inbox, recommendations_form, **options
        ).dropna()
        has_valid_time = col("read_time").between(
            _VALID_TIME_RANGE[0], _VALID_TIME_RANGE[-1]
        )
        reads, recs = (
            df.filter(has_valid_time).select(*READ_COLUMNS).union(sentinel_stream)
            for df in (reads, recs)
        )
        daily_metrics = compute_daily_hits(
            reads, recs, open_seconds, lateness_seconds, lanes
        )
        run_stream(
            daily_metrics,
            lambda batch_df, batch_id: metrics_table.write(batch_id, batch_df),
            output,
            follow,
        )

    run_query()
    if ended:
        # An out-of-range sentinel event in each stream advances the watermark past all days. Its own day is never emitted.
        sentinel = {
            "user_id": 0,
            "news_id": 0,
            "read_time": _VALID_TIME_RANGE.stop + lateness_seconds + 2 * DAY,
        }
        sentinel_table.write(0, tables.from_rows(spark, [sentinel], _EVENT_SCHEMA))
        run_query()
    return finalize_job(
        metrics_table.read(), output, batches=metrics_table.next_batch()
    )


def _hit_metrics_sql(events_expr: str, open_seconds: int) -> str:
    """Build SQL for `day_reads, evaluated, hits` over an event array. Recommendations precede reads on timestamp ties."""
    same_key = " AND ".join(f"so_far.offer.{name} = one.{name}" for name in _KEY)
    is_attributed = (
        f"{same_key} AND one.read_time - so_far.offer.read_time <= {open_seconds:d}"
    )
    initial_expr = f"struct(get({events_expr}, -1) AS offer, 0L AS day_reads, 0L AS evaluated, 0L AS hits)"
    merge_expr = (
        "struct(if(one.is_read, so_far.offer, one) AS offer, "
        "so_far.day_reads + if(one.is_read AND NOT one.is_of_article, 1, 0) AS day_reads, "
        f"so_far.evaluated + if(one.is_read AND NOT one.is_of_article AND {is_attributed}, 1, 0) AS evaluated, "
        f"so_far.hits + if(one.is_read AND one.is_of_article AND {is_attributed}, 1, 0) AS hits)"
    )
    return f"aggregate(sort_array({events_expr}), {initial_expr}, (so_far, one) -> {merge_expr})"


def compute_daily_hits(
    reads: DataFrame,
    recs: DataFrame,
    open_seconds: int,
    lateness_seconds: int,
    lanes: int = NUM_SHARDS,
) -> DataFrame:
    """Compute daily hit metrics from two streaming or two batch DataFrames of `user_id, news_id, read_time`."""

    def group_by_window_and_shard(events: DataFrame, time_col: str, delay_seconds: int):
        # Emit each event twice: keyed by user, and keyed by user and article.
        keyed_df = events.selectExpr(
            "*", "stack(2, false, 0L, true, news_id) AS (is_of_article, article)"
        )
        shard_expr = f"pmod(xxhash64({', '.join(_KEY)}), {lanes:d}) AS lane"
        timestamped_df = keyed_df.selectExpr(
            "*",
            shard_expr,
            f"timestamp_seconds({time_col} + {_EPOCH_SHIFT_SECONDS}) AS event_time",
        )
        window = F.window("event_time", f"{open_seconds:d} seconds")
        return timestamped_df.withWatermark(
            "event_time", f"{delay_seconds:d} seconds"
        ).groupBy(window, "lane")

    read_struct, rec_struct = (
        struct(*_KEY, "read_time", lit(is_read).alias("is_read"))
        for is_read in (True, False)
    )
    windowed_reads = group_by_window_and_shard(
        reads, "read_time", lateness_seconds
    ).agg(collect_list(read_struct).alias("reads"))
    rec_endpoints = recs.selectExpr(
        "*", f"explode(array(read_time, read_time + {open_seconds:d})) AS edge"
    )
    windowed_recs = group_by_window_and_shard(
        rec_endpoints, "edge", lateness_seconds + open_seconds
    ).agg(collect_set(rec_struct).alias("offers"))
    metrics_expr = _hit_metrics_sql(
        "concat(reads, ifnull(offers, array()))", open_seconds
    )
    window_metrics = windowed_reads.join(
        windowed_recs, ["window", "lane"], "left"
    ).selectExpr("window", f"inline(array({metrics_expr}))")
    daily_metrics = window_metrics.groupBy(
        F.window(window_time("window"), "1 day")
    ).agg(*(F.sum(name).alias(name) for name in ("day_reads", "evaluated", "hits")))
    read_day_expr = f"date_from_unix_date(int(unix_seconds(window.start) div {DAY} - {_EPOCH_SHIFT_DAYS})) AS read_day"
    return daily_metrics.selectExpr(
        read_day_expr,
        "day_reads",
        "evaluated",
        "hits",
        "try_divide(hits, evaluated) AS hit_rate",
    )
