"""Jobs that load the web application's tables. Loads are idempotent: they only append missing rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickrank.core.joins import add_membership_flag
from clickrank.core.ordered import add_row_number
from clickrank.core.screening import Screened
from clickrank.defaults import SPLIT_TIME
from clickrank.functions.times import local_time
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators.corpus import filter_by_side
from clickrank.operators.dump import (
    READ_COLUMNS,
    build_article_tables,
    complete_reads,
    filter_complete_rows,
)
from clickrank.operators.reads import filter_by_users
from clickrank.session import run_concurrently
from clickrank.sources import files, tables
from clickrank.sources.database import Database
from clickrank.sources.files import FileFormat
from clickrank.sources.incremental import AppendTable

_ARTICLE_SCHEMA = "news_id bigint, title string, pub_date timestamp_ntz, body string"
_RECORD_SCHEMA = "record_id bigint, user_id bigint, news_id bigint, read_ts bigint, local_time timestamp_ntz, line_no bigint"

# Listed in dependency order: each table references only earlier ones.
SCHEMAS = {
    "news": _ARTICLE_SCHEMA,
    "test_news": _ARTICLE_SCHEMA,
    "users": "user_id bigint",
    "records": _RECORD_SCHEMA,
    "click_records": _RECORD_SCHEMA,
    "recommendations": "user_id bigint, read_ts bigint, news_id bigint, local_time timestamp_ntz",
}
PRIMARY_KEYS = {
    "news": ["news_id"],
    "test_news": ["news_id"],
    "users": ["user_id"],
    "records": ["record_id"],
    "click_records": ["record_id"],
    "recommendations": ["user_id", "read_ts", "news_id"],
}
ARTICLE_TABLES = {"train": "news", "test": "test_news"}
RECORD_TABLES = {"train": "records", "test": "click_records"}


class AppDatabase:
    """A directory containing the application's six tables and the rows quarantined by the latest load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.refused: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/{name}", SCHEMAS[name])

    def load_articles(self, rows: DataFrame) -> None:
        """Append new train and test articles from the dump's complete rows."""
        all_articles = build_article_tables(rows).materialized()

        def load_split(split: str, name: str) -> None:
            split_articles = Screened(
                filter_by_side(all_articles.rows, split), all_articles.faults
            )
            self[name].append_missing(
                self._admit(name, split_articles), PRIMARY_KEYS[name]
            )

        run_concurrently(
            self.spark,
            *(
                partial(load_split, split, name)
                for split, name in ARTICLE_TABLES.items()
            ),
        )

    def load_users(self, users: DataFrame) -> DataFrame:
        """Append and return the distinct `user_id` values that are not yet in the table."""
        return self["users"].append_missing(
            users.select("user_id").distinct(), PRIMARY_KEYS["users"]
        )

    def load_records(
        self, split: str, rows: DataFrame, check_articles: bool = True
    ) -> None:
        """Append one split's new reads by loaded users. Record IDs continue from the table's maximum, in line order."""
        name = RECORD_TABLES[split]
        reads = filter_by_side(rows, split).select("line_no", *READ_COLUMNS)
        reads = filter_by_users(reads, self["users"].read())
        if check_articles:
            flagged = add_membership_flag(
                reads, self[ARTICLE_TABLES[split]].read(), "news_id", "is_known"
            )
            reads = self._admit(
                name, Screened(flagged, {"unknown_article": "NOT is_known"})
            )
        timestamped = reads.withColumns(
            {"read_ts": col("read_time"), "local_time": local_time()}
        )
        new_records = self[name].missing(
            timestamped, ["line_no", "user_id", "news_id", "read_ts"]
        )
        max_id = self[name].read().agg(F.max("record_id")).first()[0] or 0
        numbered = add_row_number(new_records, [], ["line_no"], "position")
        self[name].append(numbered.withColumn("record_id", col("position") + max_id))

    def load_recommendations(
        self, recommendations: DataFrame, users: DataFrame, articles: DataFrame
    ) -> DataFrame:
        """Append new rows that match both `users` and `articles`. Return all distinct rows with their load outcome."""
        deduplicated = recommendations.groupBy(
            "user_id", col("read_time").alias("read_ts"), "news_id"
        ).agg(F.count("*").alias("copies"))
        flagged = add_membership_flag(
            add_membership_flag(deduplicated, users, "user_id", "has_user"),
            articles,
            "news_id",
            "has_article",
        )
        rejection_rules = {
            "incomplete": "user_id IS NULL OR read_ts IS NULL OR news_id IS NULL",
            "unknown_user": "NOT has_user",
            "unknown_article": "NOT has_article",
        }
        validated = Screened(
            flagged.withColumn("local_time", local_time("read_ts")), rejection_rules
        ).materialized()
        table = self["recommendations"]
        table.append_missing(
            self._admit("recommendations", validated), PRIMARY_KEYS["recommendations"]
        )
        return validated.judged.selectExpr(
            *table.schema.names, "copies", "ifnull(reason, 'loaded') AS outcome"
        )

    def _admit(self, name: str, validated: Screened) -> DataFrame:
        self.refused[name] = tables.replace(
            validated.rejected, f"{self.path}/quarantine/{name}"
        )
        return validated.accepted


def load_app_database(
    spark: SparkSession,
    *,
    dump: str,
    recommendations: str,
    output: str,
    form: FileFormat = "plain",
    split_time: int = SPLIT_TIME,
) -> JobResult:
    """Load articles, users, read records and a recommendation CSV (user, time, article) into `output`.

    Users and articles are written first, and rows that reference them are validated against the stored
    tables. An interrupted run therefore leaves no orphaned rows, and a restart loads the remainder.
    """
    database = AppDatabase(spark, output)
    rows = files.DUMP.read(spark, dump, form)
    _, reads = run_concurrently(
        spark,
        partial(database.load_articles, filter_complete_rows(rows, split_time)),
        partial(complete_reads, rows, split_time),
    )
    database.load_users(filter_by_side(reads, "train"))
    recommendation_rows = files.RECOMMENDATIONS.scan(spark, recommendations)
    run_concurrently(
        spark,
        *(partial(database.load_records, split, reads) for split in RECORD_TABLES),
        partial(
            database.load_recommendations,
            recommendation_rows,
            database["users"].read(),
            database["test_news"].read(),
        ),
    )

    def count_rows(name: str) -> dict:
        rejected_count = (
            database.refused[name].count() if name in database.refused else 0
        )
        return {
            "table_name": name,
            "loaded": database[name].read().count(),
            "rejected": rejected_count,
        }

    row_counts = list(
        run_concurrently(spark, *(partial(count_rows, name) for name in SCHEMAS))
    )
    summary = tables.from_rows(
        spark, row_counts, "table_name string, loaded bigint, rejected bigint"
    )
    return finalize_job(summary, output, tables=row_counts)


def export_app_database(
    spark: SparkSession,
    *,
    loaded: str,
    jdbc_url: str,
    output: str,
    jdbc_properties: str | None = None,
    connections: int = Database.connections,
) -> JobResult:
    """Export the `load-app-database` tables in `loaded` to a relational database, appending only missing rows.

    Users and articles are exported first so the database can enforce foreign keys. `jdbc_properties` is the path to a
    JSON file of connection properties such as user and password. Rows the database rejects are written to `refused`.
    """
    source = AppDatabase(spark, loaded)
    target = Database.at(spark, jdbc_url, jdbc_properties, connections)
    row_counts = {}
    for name, schema in SCHEMAS.items():
        target.create_if_absent(name, schema, PRIMARY_KEYS[name])
        rejected = target.append_missing(
            name,
            source[name].read(),
            PRIMARY_KEYS[name],
            split_on=PRIMARY_KEYS[name][0],
        )
        tables.replace(rejected, f"{output}/refused/{name}")
        row_counts[name] = target.read(name, split_on=PRIMARY_KEYS[name][0]).count()
    summary = (
        {"table_name": name, "stored": count} for name, count in row_counts.items()
    )
    return finalize_job(
        tables.from_rows(spark, summary, "table_name string, stored bigint"),
        output,
        **row_counts,
    )
