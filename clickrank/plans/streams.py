"""Queries that replay a full table through a streaming job and return its final output table."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from clickrank.core.scratch import create_scratch_dir
from clickrank.plans import inputs
from clickrank.sources import files, replay
from clickrank.sources.tables import load, get_table_path
from clickrank.streaming import closed_days, hit_rate, reading, site

_ARRIVAL = "ifnull(read_time, 0) AS arrival"


def stream_collect_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's valid click events, deduplicated."""
    users_path = get_table_path(data_dir, "site_users")
    articles_path = get_table_path(data_dir, "site_news")
    return site.stream_collect_reads(
        spark,
        **inputs.prepare_event_replay(spark, data_dir),
        users=users_path,
        articles=articles_path,
    ).rows


def stream_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the site's reads per article and day."""
    return site.stream_daily_popularity(
        spark, **inputs.prepare_event_replay(spark, data_dir)
    ).rows


def stream_closed_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the site's reads per article in each closed daily window, dropping events that arrive too late."""
    return closed_days.stream_closed_day_counts(
        spark, **inputs.prepare_event_replay(spark, data_dir)
    ).rows


def stream_delivered_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads per article from the collector's delivery log, closing daily windows by ingestion time."""
    replay_kwargs = inputs.prepare_event_replay(
        spark, data_dir, "site_deliveries", arrival="received_at"
    )
    return closed_days.stream_closed_day_counts(
        spark, **replay_kwargs, with_receipts=True
    ).rows


def stream_similar_to_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by text similarity to each site user's latest read."""
    return site.stream_similar_to_latest(
        spark,
        **inputs.prepare_event_replay(spark, data_dir),
        articles=get_table_path(data_dir, "site_news"),
        lexicon=get_table_path(data_dir, "lexicon"),
        stop_words=get_table_path(data_dir, "stop_words"),
    ).rows


def stream_dump_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article in the click dump with its original text, latest title and read statistics."""
    return reading.stream_dump_articles(
        spark, **inputs.prepare_record_replay(spark, data_dir, "click_dump", files.DUMP)
    ).rows


def stream_hot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most read articles per day in the read log."""
    return reading.stream_hot_list(spark, **_prepare_log_replay(spark, data_dir)).rows


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean article vector over the full read log."""
    vectors_path = get_table_path(data_dir, "article_vectors")
    return reading.stream_user_profiles(
        spark, **_prepare_log_replay(spark, data_dir), vectors=vectors_path
    ).rows


def stream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count article-to-article transitions over the full read log."""
    return reading.stream_transitions(
        spark, **_prepare_log_replay(spark, data_dir)
    ).rows


def stream_content_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five content-based recommendations as of their latest read."""
    vectors_path = get_table_path(data_dir, "article_vectors")
    return reading.stream_content_top_five(
        spark, **_prepare_log_replay(spark, data_dir), vectors=vectors_path
    ).rows


def stream_live_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily hit rate, where a hit is a read recommended to the user in the preceding 30 minutes."""
    scratch_dirs = {
        name: create_scratch_dir(spark, name)
        for name in ("dump_inbox", "recommendations_inbox", "output")
    }
    source_dfs = (
        load(spark, data_dir, name).selectExpr("*", _ARRIVAL)
        for name in ("click_dump", "served_recs")
    )
    batches = list(
        zip_longest(*(replay.split_into_batches(df, "arrival") for df in source_dfs))
    )
    # Run the job after each input batch: a micro-batch that picked up only some of its files would be out of order.
    for batch_number, (reads_df, recommendations_df) in enumerate(batches, 1):
        if reads_df is not None:
            files.DUMP.write(
                reads_df, f"{scratch_dirs['dump_inbox']}/{batch_number}", "numbered"
            )
        if recommendations_df is not None:
            files.RECOMMENDATIONS.write(
                recommendations_df,
                f"{scratch_dirs['recommendations_inbox']}/{batch_number}",
            )
        result = hit_rate.stream_live_hit_rate(
            spark, **scratch_dirs, form="numbered", ended=batch_number == len(batches)
        )
    return result.rows


def _prepare_log_replay(spark: SparkSession, data_dir: str) -> dict:
    return inputs.prepare_record_replay(spark, data_dir, "read_log", files.READ_LOG)
