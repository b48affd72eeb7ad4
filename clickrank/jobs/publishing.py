"""Jobs that publish and look up the web application's pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.core import storage
from clickrank.defaults import SPLIT_TIME
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators import pages
from clickrank.operators.dump import filter_complete_rows
from clickrank.session import get_parallelism
from clickrank.sources import files, tables
from clickrank.sources.buckets import BucketLayout, read_all
from clickrank.sources.files import FileFormat


def front_pages(
    spark: SparkSession, *, articles: str, output: str, day: date | None = None
) -> JobResult:
    """Overwrite `front_pages`, partitioned by publication day. If `day` is set, overwrite only that partition."""
    news = tables.read_with_schema(spark, articles, "site_news")
    if day is not None:
        news = news.filter(col("pub_date").cast("date") == day)
    listings = pages.front_listings(news)
    stored = tables.replace_partitions(
        listings, f"{output}/front_pages", "pub_day", keep_others=day is not None
    )
    return finalize_job(stored, output)


def _write_bucketed_by_user(
    entries: DataFrame, path: str, buckets: int | None
) -> DataFrame:
    spark = entries.sparkSession
    layout = {
        "buckets": buckets or get_parallelism(spark),
        "columns": entries.schema.toDDL(),
    }
    BucketLayout("user_id", layout["buckets"]).writer(entries).mode(
        "overwrite"
    ).parquet(path)
    storage.write_json(spark, f"{path}/_layout.json", layout)
    return read_all(spark, [path], entries.schema)


def _read_user_rows(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    layout = storage.read_json(spark, f"{path}/_layout.json")
    return BucketLayout("user_id", layout["buckets"]).find(
        spark, [path], layout["columns"], [user_id]
    )


def history_pages(
    spark: SparkSession,
    *,
    dump: str,
    output: str,
    form: FileFormat = "plain",
    split_time: int = SPLIT_TIME,
    buckets: int | None = None,
) -> JobResult:
    """Overwrite the `history_pages` table with each user's ordered training reads and their article text.

    Rows are bucketed by user, so a lookup scans a single bucket. `buckets` defaults to one per shuffle partition.
    """
    entries = pages.history_entries(
        filter_complete_rows(files.DUMP.read(spark, dump, form), split_time)
    )
    return finalize_job(
        _write_bucketed_by_user(entries, f"{output}/history_pages", buckets), output
    )


def recommendation_pages(
    spark: SparkSession,
    *,
    dump: str,
    recommendations: str,
    output: str,
    form: FileFormat = "plain",
    recommendations_form: FileFormat = "plain",
    split_time: int = SPLIT_TIME,
    buckets: int | None = None,
) -> JobResult:
    """Overwrite the `recommendation_pages` table with each request's articles and their text, oldest first.

    Rows are bucketed by user, so a lookup scans a single bucket. `buckets` defaults to one per shuffle partition.
    """
    recommendation_rows = files.RECOMMENDATIONS.scan(
        spark, recommendations, recommendations_form
    )
    entries = pages.recommendation_entries(
        recommendation_rows,
        filter_complete_rows(files.DUMP.read(spark, dump, form), split_time),
    )
    return finalize_job(
        _write_bucketed_by_user(entries, f"{output}/recommendation_pages", buckets),
        output,
    )


def read_history_page(
    spark: SparkSession, published_dir: str, user_id: int
) -> DataFrame:
    """Read one user's page from the output directory of `history_pages`."""
    return _read_user_rows(spark, f"{published_dir}/history_pages", user_id).orderBy(
        "entry_no"
    )


def read_recommendation_page(
    spark: SparkSession, published_dir: str, user_id: int, read_time: int
) -> DataFrame:
    """Read one request's page from the output directory of `recommendation_pages`."""
    user_rows = _read_user_rows(spark, f"{published_dir}/recommendation_pages", user_id)
    return user_rows.filter(col("read_time") == read_time).orderBy("entry_no")


def look_up_page(
    spark: SparkSession,
    *,
    published: str,
    user_id: int,
    output: str,
    read_time: int | None = None,
) -> JobResult:
    """Write a user's history, or their recommendations at `read_time` if given, to `page` as JSON Lines.

    `published` is the output directory of `history-pages` or `recommendation-pages`.
    """
    if read_time is None:
        page = read_history_page(spark, published, user_id)
    else:
        page = read_recommendation_page(spark, published, user_id, read_time)
    page.write.mode("overwrite").json(f"{output}/page")
    return finalize_job(page, output, entries=page.count())
