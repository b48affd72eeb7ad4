"""Streaming jobs over the site's click events, which arrive as Parquet files with at-least-once delivery.

Each job watches the `inbox` directory, writes its tables and checkpoint to `output`, and resumes from
that checkpoint on restart.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr

from clickrank.core.joins import add_membership_flag, lookup_join, stream_lookup_join
from clickrank.core.ranking import explode_picks
from clickrank.core.scratch import materialize
from clickrank.core.screening import Screened
from clickrank.functions.times import epoch_seconds
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators import similarity
from clickrank.session import run_concurrently
from clickrank.sources import tables
from clickrank.sources.incremental import AppendTable, ChangeLog
from clickrank.streaming.runner import run_stream, source_options

_EVENT_SCHEMA = tables.SCHEMAS["site_reads"]


def _read_event_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None
) -> DataFrame:
    return (
        spark.readStream.schema(_EVENT_SCHEMA)
        .options(**source_options(files_per_batch))
        .parquet(inbox)
    )


def _deduplicate_events(events: DataFrame, redelivery_window: str | None) -> DataFrame:
    """Deduplicate events by `event_id`, emitting each in the micro-batch where it first arrives.

    Only the ID is kept in state: indefinitely, or for `redelivery_window` (e.g. `3 days`) after delivery.
    """
    if redelivery_window is None:
        return events.dropDuplicates(["event_id"])
    watermarked = events.withColumn("delivered_at", current_timestamp()).withWatermark(
        "delivered_at", redelivery_window
    )
    return watermarked.dropDuplicatesWithinWatermark(["event_id"]).drop("delivered_at")


def stream_collect_reads(
    spark: SparkSession,
    *,
    inbox: str,
    users: str,
    articles: str,
    output: str,
    redelivery_window: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Deduplicate events, then append valid ones to `records` and the rest to `quarantine`.

    A valid event has a read time, a known user and a known article.
    Set `redelivery_window` (e.g. `3 days`) to bound the state, provided events are never redelivered later than that.
    """
    known_users = tables.read_with_schema(spark, users, "site_users")
    urls = tables.read_with_schema(spark, articles, "site_news").select(
        "news_id", "url"
    )
    records = AppendTable(
        spark, f"{output}/records", f"{_EVENT_SCHEMA}, read_ts bigint, url string"
    )
    quarantine = AppendTable(
        spark, f"{output}/quarantine", f"{_EVENT_SCHEMA}, reason string"
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        enriched = lookup_join(
            add_membership_flag(events, known_users, "user_id", "has_user"),
            urls,
            "news_id",
            "left",
        )
        reject_rules = {
            "missing_time": "read_time IS NULL",
            "unknown_user": "NOT has_user",
            "unknown_article": "url IS NULL",
        }
        validated = Screened(
            enriched.withColumn("read_ts", epoch_seconds(col("read_time"))),
            reject_rules,
        )
        run_concurrently(
            spark,
            partial(records.write, batch_id, validated.accepted),
            partial(quarantine.write, batch_id, validated.rejected),
        )

    run_stream(
        _deduplicate_events(
            _read_event_stream(spark, inbox, files_per_batch), redelivery_window
        ),
        process_batch,
        output,
        follow,
    )
    return finalize_job(records.read(), output, batches=records.next_batch())


def stream_daily_popularity(
    spark: SparkSession,
    *,
    inbox: str,
    output: str,
    redelivery_window: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Maintain read counts per article and UTC day in the `day_counts` table, including arbitrarily late events.

    Set `redelivery_window` (e.g. `3 days`) to bound the state, provided events are never redelivered later than that.
    """
    valid_events = _read_event_stream(spark, inbox, files_per_batch).filter(
        "read_time IS NOT NULL AND news_id != ''"
    )
    grouped = _deduplicate_events(valid_events, redelivery_window).groupBy(
        "news_id", expr("date(read_time) AS read_day")
    )
    totals = grouped.agg(
        expr("count(*) AS day_reads"), expr("count_if(user_id IS NULL) AS anonymous")
    )
    day_counts = ChangeLog(
        spark, f"{output}/day_counts", totals.schema, ["news_id", "read_day"]
    )
    run_stream(
        totals,
        lambda updates, batch_id: day_counts.write(batch_id, updates),
        output,
        follow,
        mode="update",
    )
    return finalize_job(day_counts.read(), output, batches=day_counts.next_batch())


def stream_similar_to_latest(
    spark: SparkSession,
    *,
    inbox: str,
    articles: str,
    lexicon: str,
    stop_words: str,
    output: str,
    list_length: int = similarity.NEIGHBOURS,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Maintain the `lists` table of the articles whose text is most similar to each user's latest read.

    Nearest neighbours are precomputed at startup, so each click needs only one lookup.
    """
    word_lists = tables.read_with_schema(
        spark, lexicon, "lexicon"
    ), tables.read_with_schema(spark, stop_words, "stop_words")
    text_features = similarity.Wording.of(
        tables.read_with_schema(spark, articles, "site_news"), *word_lists
    )
    neighbours = materialize(
        similarity.neighbour_lists(text_features.weighted(), list_length).toDF(
            "read_news_id", "picks"
        )
    )
    schema = (
        "user_id bigint, read_time timestamp_ntz, event_id bigint, read_news_id string, "
        "picks array<struct<news_id: string, score: double>>"
    )
    recommendations = ChangeLog(spark, f"{output}/lists", schema, ["user_id"])

    def upsert_recommendations(users: DataFrame, batch_id: int) -> None:
        recommendations.write(
            batch_id,
            lookup_join(
                users.select("user_id", "latest.*"), neighbours, "read_news_id", "left"
            ),
        )

    events = _read_event_stream(spark, inbox, files_per_batch).dropna()
    matched_events = stream_lookup_join(
        events,
        text_features.articles.select("news_id"),
        "news_id",
        "octet_length(news_id) + 32",
    )
    latest_reads = matched_events.groupBy("user_id").agg(
        expr("max(struct(read_time, event_id, news_id AS read_news_id)) AS latest")
    )
    run_stream(latest_reads, upsert_recommendations, output, follow, mode="update")
    ranked = explode_picks(recommendations.read(), "similarity")
    ranked = ranked.select("user_id", "rank", "read_news_id", "news_id", "similarity")
    return finalize_job(ranked, output, batches=recommendations.next_batch())
