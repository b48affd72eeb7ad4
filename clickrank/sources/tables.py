"""Parquet I/O for input tables, each stored as `NAME.parquet` in one directory, and for job outputs."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "click_dump": (
        "line_no bigint, user_id bigint, news_id bigint, read_time bigint, "
        "news_title string, news_content string, news_publi_time string"
    ),
    "served_recs": "user_id bigint, read_time bigint, news_id bigint",
    "read_log": "line_no bigint, user_id bigint, news_id bigint, read_time bigint",
    "news_corpus": "line_no bigint, side string, news_id bigint, words string, pub_time bigint",
    "article_vectors": "news_id bigint, pub_time bigint, vec array<double>",
    "text_lines": "line_no bigint, kind string, line_text string",
    "crawl_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "site_news": (
        "news_id string, title string, pub_date timestamp_ntz, body string, topic string, img_href string, url string"
    ),
    "site_users": "user_id bigint",
    "site_reads": "event_id bigint, user_id bigint, news_id string, read_time timestamp_ntz",
    "site_deliveries": (
        "delivery_no bigint, received_at timestamp_ntz, "
        "event_id bigint, user_id bigint, news_id string, read_time timestamp_ntz"
    ),
    "lexicon": "word string, freq bigint, tag string",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of the table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return read_with_schema(spark, get_table_path(data_dir, name), name)


def from_rows(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, as a local relation that needs no Spark task to read."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from the query plan."""
    return from_rows(spark, [], schema)


def replace(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, column: str, keep_others: bool
) -> DataFrame:
    """Overwrite the Parquet table at `path`, partitioned by `column`, and read it back.

    `keep_others` enables dynamic partition overwrite, which preserves partitions absent from `rows`.
    Rebalancing produces well-sized files and splits skewed partitions across tasks.
    """
    writer = rows.hint("rebalance", column).write.mode("overwrite").partitionBy(column)
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    ).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
