"""Jobs that maintain the site's word index and serve single-user recommendations. Inputs are Parquet tables."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from clickrank.core.scratch import scope
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators import live
from clickrank.operators.live_index import LiveIndex
from clickrank.sources import tables


def append_to_word_index(
    spark: SparkSession,
    *,
    articles: str,
    lexicon: str,
    stop_words: str,
    output: str,
    buckets: int | None = None,
) -> JobResult:
    """Append new articles to the word index at `output`. Only articles that are not yet indexed are tokenized.

    The first run creates the index and fixes its word lists and number of `buckets`. The job is idempotent.
    """
    word_lists = tables.read_with_schema(
        spark, lexicon, "lexicon"
    ), tables.read_with_schema(spark, stop_words, "stop_words")
    index = LiveIndex.open_or_create(output, *word_lists, buckets)
    added = index.append(
        tables.read_with_schema(spark, articles, "site_news"), *word_lists
    )
    return finalize_job(
        index.table("articles"), output, added=added, appends=len(index.appends())
    )


def compact_word_index(
    spark: SparkSession,
    *,
    index: str,
    output: str,
    buckets: int | None = None,
    withdrawn: str | None = None,
) -> JobResult:
    """Compact all appends of a word index into a single append at `output`, optionally with more `buckets`.

    Articles whose `news_id` is in the `withdrawn` table are dropped, and can then be appended again with new text.
    """
    withdrawn_ids = (
        None
        if withdrawn is None
        else spark.read.parquet(withdrawn).selectExpr("string(news_id) AS news_id")
    )
    articles = (
        LiveIndex(spark, index)
        .compacted(output, buckets, withdrawn_ids)
        .table("articles")
    )
    return finalize_job(articles, output, articles=articles.count())


def recommend_from_word_index(
    spark: SparkSession,
    *,
    index: str,
    reads: str,
    user_id: int,
    output: str,
    budget: int = live.BUDGET,
    exclude_read: bool = False,
    distinct: bool = False,
) -> JobResult:
    """Compute one user's `similar-to-read` recommendations from the word index, without reading any article text.

    Overwrites the `recommendations` table, and overwrites `lists` with a JSON array of the recommended ids.
    """
    user_reads = tables.read_with_schema(spark, reads, "site_reads").filter(
        col("user_id") == user_id
    )
    with scope():
        closest = LiveIndex(spark, index).closest_to_each(
            user_reads, budget, exclude_read
        )
        recommendations = tables.replace(
            closest.selectExpr(f"{user_id:d}L AS user_id", "*"),
            f"{output}/recommendations",
        )
    live.id_lists(recommendations, distinct).write.mode("overwrite").json(
        f"{output}/lists"
    )
    return finalize_job(
        recommendations, output, recommendations=recommendations.count()
    )
