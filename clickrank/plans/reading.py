"""Reading behaviour queries: popularity, sequences, cohorts and sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.core.scratch import materialize
from clickrank.jobs.readership import summarise_readers
from clickrank.operators import dump, popularity, reads, sketches, transitions
from clickrank.plans import inputs
from clickrank.sources import tables
from clickrank.sources.tables import load, get_table_path


def article_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's train reads, test reads, new-user reads and distinct readers."""
    return popularity.count_reads_by_period(load(spark, data_dir, "read_log"))


def daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads per article and day, with the previous day's count and the running total."""
    return popularity.compute_daily_trend(load(spark, data_dir, "read_log"))


def hot_list_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test day's two most-read articles, which are used in the next day's slates."""
    return popularity.get_daily_top_k(
        popularity.count_daily_reads(inputs.split_log(spark, data_dir).test)
    )


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article-to-article transition probabilities from consecutive reads in the train period."""
    return transitions.step_probabilities(
        transitions.in_sequence(inputs.split_log(spark, data_dir).train)
    )


def previous_read_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each external recommender request to the user's most recent earlier read."""
    complete_rows = dump.filter_complete_rows(load(spark, data_dir, "click_dump"))
    return reads.get_previous_reads(load(spark, data_dir, "served_recs"), complete_rows)


def reading_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's full reading history into one row."""
    return reads.build_histories(load(spark, data_dir, "read_log"))


def reading_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's full reading history into pages of 100 reads to bound row size for heavy users."""
    return reads.history_pages(load(spark, data_dir, "read_log"))


def user_cohorts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign users to the `old`, `new` or `train_only` cohort and write their IDs to `users`, partitioned by cohort."""
    output_dir = inputs.resolve_output_dir(spark, output)
    cohorts = tables.replace(
        reads.assign_cohorts(load(spark, data_dir, "read_log")), f"{output_dir}/cohorts"
    )
    user_ids = cohorts.select("cohort", col("user_id").cast("string"))
    user_ids.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("cohort").text(f"{output_dir}/users")
    return cohorts


def click_times_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collect each returning user's test click times into a JSON array and write JSON Lines to `click_times`."""
    click_times = materialize(reads.click_times(inputs.split_log(spark, data_dir).test))
    click_times.write.mode("overwrite").json(
        f"{inputs.resolve_output_dir(spark, output)}/click_times"
    )
    return click_times


def approx_article_readers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct readers per article from the `reader_sketches` table."""
    log_path = get_table_path(data_dir, "read_log")
    output_dir = inputs.resolve_output_dir(spark, output)
    return sketches.estimate_daily_readers(
        summarise_readers(spark, log=log_path, form="parquet", output=output_dir).rows
    )


def approx_hot_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (articles with at least 1% of a day's reads) in bounded memory."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "read_log"))


def approx_read_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of article age at read time, for tuning the freshness window."""
    return sketches.estimate_age_quantiles(
        load(spark, data_dir, "read_log"), load(spark, data_dir, "article_vectors")
    )
