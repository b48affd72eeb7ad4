"""Data quality reports on records lost in preprocessing and modelling. Review them before trusting a hit rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, min_by, struct

from clickrank.core.joins import add_membership_flag, lookup_join
from clickrank.defaults import FRESH_WINDOW, SPLIT_TIME
from clickrank.functions.times import age, read_day
from clickrank.operators.dump import (
    READ_COLUMNS,
    is_missing,
    validate_rows,
    split_label,
)
from clickrank.operators.profiles import Catalogue


def profile_dump(dump: DataFrame, split_time: int = SPLIT_TIME) -> DataFrame:
    """Count rows and missing values per split, plus distinct values and duplicates among the accepted rows."""

    def count_distinct_accepted(*columns: str) -> str:
        return f"count(DISTINCT {', '.join(columns)}) FILTER (WHERE reason IS NULL)"

    metrics = {
        "total_rows": "count(*)",
        "missing_ids": f"count_if({is_missing('user_id', 'news_id')})",
        "missing_text": f"count_if({is_missing('news_title', 'news_content')})",
        "missing_date": f"count_if({is_missing('news_publi_time')})",
        "accepted": "count_if(reason IS NULL)",
        "users": count_distinct_accepted("user_id"),
        "articles": count_distinct_accepted("news_id"),
        "titles": count_distinct_accepted("news_title"),
        "repeats": f"count_if(reason IS NULL) - {count_distinct_accepted(*READ_COLUMNS)}",
    }
    by_split = validate_rows(dump).judged.groupBy(split_label(split_time).alias("side"))
    return by_split.agg(*(expr(f"{sql} AS {name}") for name, sql in metrics.items()))


def find_articles_without_headline(complete_rows: DataFrame) -> DataFrame:
    """Find articles in the dump's complete rows whose titles all first appeared under another article ID."""
    versions = complete_rows.groupBy(
        "side", "news_id", col("news_title").alias("title")
    ).agg(F.min("line_no").alias("line_no"), count("*").alias("reads"))
    canonical_ids = versions.groupBy("side", "title").agg(
        min_by("news_id", "line_no").alias("kept_id")
    )
    articles = (
        lookup_join(versions, canonical_ids, ["side", "title"])
        .groupBy("side", "news_id")
        .agg(
            min_by(struct("title", "kept_id"), "line_no").alias("first"),
            F.sum("reads").alias("lost_reads"),
            bool_or(col("kept_id") == col("news_id")).alias("owns_one"),
        )
    )
    return articles.filter(~col("owns_one")).select(
        "side", "news_id", "first.*", "lost_reads"
    )


def unusable_reads(
    reads: DataFrame,
    corpus: DataFrame,
    catalogue: Catalogue,
    split_time: int = SPLIT_TIME,
    window: int = FRESH_WINDOW,
) -> DataFrame:
    """Count daily reads whose article is missing its text, vector or date, or is outside the freshness window."""
    flagged_reads = add_membership_flag(
        reads.withColumn("side", split_label(split_time)),
        corpus,
        ["side", "news_id"],
        "has_text",
    )
    article_metadata = catalogue.articles.selectExpr(
        "news_id", "pub_time", "vec IS NOT NULL AS has_vector"
    )
    by_day = (
        lookup_join(flagged_reads, article_metadata, "news_id", "left")
        .withColumn("age", age())
        .groupBy(read_day())
    )
    return by_day.agg(
        expr("count(*) AS day_reads"),
        expr("count_if(NOT has_text) AS no_text"),
        expr("count_if(has_vector IS NOT TRUE) AS no_vector"),
        expr("count_if(age IS NULL) AS no_date"),
        expr("count_if(age <= 0) AS too_early"),
        expr(f"count_if(age >= {window}) AS too_old"),
    )
