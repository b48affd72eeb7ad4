"""Queries that load the web application's tables and build its pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickrank.core.joins import add_membership_flag, union_by_name
from clickrank.jobs import end_to_end, loading, publishing
from clickrank.jobs.loading import ARTICLE_TABLES, RECORD_TABLES, AppDatabase
from clickrank.operators.corpus import filter_by_side
from clickrank.operators.dump import complete_reads, filter_complete_rows
from clickrank.plans import inputs
from clickrank.session import run_concurrently
from clickrank.sources import files
from clickrank.sources.tables import load, get_table_path


def load_news_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the dump into the train and test article tables and return their union."""
    database = AppDatabase(spark, inputs.resolve_output_dir(spark, output))
    database.load_articles(filter_complete_rows(load(spark, data_dir, "click_dump")))
    article_dfs = (
        database[name].read().select(lit(side).alias("side"), "*")
        for side, name in ARTICLE_TABLES.items()
    )
    return union_by_name(article_dfs)


def load_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the dump's train users into the site's user table and return it with inserted users flagged."""
    database = AppDatabase(spark, inputs.resolve_output_dir(spark, output))
    database["users"].write(0, load(spark, data_dir, "site_users"))
    new_users = database.load_users(
        filter_by_side(
            filter_complete_rows(load(spark, data_dir, "click_dump")), "train"
        )
    )
    return add_membership_flag(database["users"].read(), new_users, "user_id", "added")


def load_read_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and return the history and click record tables, with sequential ids and local display times."""
    database = AppDatabase(spark, inputs.resolve_output_dir(spark, output))
    reads = complete_reads(load(spark, data_dir, "click_dump"))
    database.load_users(filter_by_side(reads, "train"))
    run_concurrently(
        spark,
        *(
            partial(database.load_records, side, reads, check_articles=False)
            for side in RECORD_TABLES
        ),
    )
    record_dfs = (
        database[name].read().select(lit(name).alias("table_name"), "*")
        for name in RECORD_TABLES.values()
    )
    return union_by_name(record_dfs).drop("line_no")


def load_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the external recommender's file and return each distinct row with its load outcome."""
    recommendations = files.RECOMMENDATIONS.scan(
        spark, inputs.recommendation_files(spark, data_dir)
    )
    test_rows = filter_by_side(
        filter_complete_rows(load(spark, data_dir, "click_dump")), "test"
    )
    database = AppDatabase(spark, inputs.resolve_output_dir(spark, output))
    return database.load_recommendations(
        recommendations, load(spark, data_dir, "site_users"), test_rows
    )


def load_app_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full load and return the loaded and rejected row counts for each of the application's six tables."""
    dump, recommendations = run_concurrently(
        spark,
        partial(inputs.dump_files, spark, data_dir),
        partial(inputs.recommendation_files, spark, data_dir),
    )
    return loading.load_app_database(
        spark,
        dump=dump,
        form="numbered",
        recommendations=recommendations,
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def dump_to_served_slates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the raw dump and return the application's recommendation table."""
    output_dir = inputs.resolve_output_dir(spark, output)
    # Input paths must be stable across restarts, so the stop word file is stored in the run's output directory.
    files.write_list(
        load(spark, data_dir, "stop_words"), "word", f"{output_dir}/stop_words"
    )
    return end_to_end.dump_to_served_slates(
        spark,
        dump=get_table_path(data_dir, "click_dump"),
        form="parquet",
        lexicon=get_table_path(data_dir, "lexicon"),
        stop_words=f"{output_dir}/stop_words",
        output=output_dir,
    ).rows


def front_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the front page listing for each publication day."""
    articles_path = get_table_path(data_dir, "site_news")
    return publishing.front_pages(
        spark, articles=articles_path, output=inputs.resolve_output_dir(spark, output)
    ).rows


def history_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the reading history page for each user."""
    dump_path = get_table_path(data_dir, "click_dump")
    return publishing.history_pages(
        spark,
        dump=dump_path,
        form="parquet",
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def recommendation_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the recommendation page for each user and click time in the external recommender's file."""
    return publishing.recommendation_pages(
        spark,
        dump=get_table_path(data_dir, "click_dump"),
        recommendations=get_table_path(data_dir, "served_recs"),
        form="parquet",
        recommendations_form="parquet",
        output=inputs.resolve_output_dir(spark, output),
    ).rows
