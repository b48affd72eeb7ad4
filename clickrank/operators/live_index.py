"""A persistent inverted index of the site's articles, used to serve a single user without scanning article text.

Each append writes a new immutable folder of three Parquet tables, which becomes visible once it is complete:

articles  `news_id, topic`, bucketed by id
postings  `topic, word, news_id`, bucketed by topic
counts    `topic, word, holders`, bucketed by topic

Every article is also indexed under an empty-string sentinel, so articles without words are included and the
sentinel's document frequency (`holders`) is the topic's article count. The index stores counts rather than
weights because counts are additive across appends and across a user's topics.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    when,
)

from clickrank.core import storage
from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.ranking import first_row_per_group, top_k
from clickrank.core.scratch import materialize, materialize_with_metrics, scope
from clickrank.defaults import SCORE_DECIMALS
from clickrank.operators.live import BUDGET
from clickrank.operators.segmentation import with_word_sets
from clickrank.session import run_concurrently, get_parallelism
from clickrank.sources import tables
from clickrank.sources.buckets import BucketLayout, read_all

# The first column of each table is its bucketing key.
_TABLES = {
    "articles": "news_id string, topic string",
    "postings": "topic string, word string, news_id string",
    "counts": "topic string, word string, holders bigint",
}
_CLOSEST = "read_news_id string, rank int, news_id string, similarity double"
# Use point lookups for up to this many ids, and a join for more.
_NAMED_IDS = 256


class LiveIndex:
    """An index stored in `folder` that later sessions can extend. Supports one writer at a time and many readers."""

    def __init__(self, spark: SparkSession, folder: str):
        if not storage.is_write_complete(spark, f"{folder}/layout"):
            raise ValueError(f"{folder} holds no word index.")
        self.spark, self.folder = spark, folder
        self._layout = storage.read_json(spark, f"{folder}/layout/settings.json")

    @classmethod
    def open_or_create(
        cls,
        folder: str,
        lexicon: DataFrame,
        stop_words: DataFrame,
        buckets: int | None = None,
    ) -> "LiveIndex":
        """Open the index, or create an empty one for these word lists, by default with one bucket per shuffle task."""
        spark = lexicon.sparkSession
        if not storage.is_write_complete(spark, f"{folder}/layout"):
            layout = {
                "buckets": buckets or get_parallelism(spark),
                "word_lists": _fingerprint(lexicon, stop_words),
            }
            storage.check_or_save_settings(spark, f"{folder}/layout", layout)
        return cls(spark, folder)

    def append(
        self, site_news: DataFrame, lexicon: DataFrame, stop_words: DataFrame
    ) -> int:
        """Tokenize and add articles whose ids are not yet indexed, and return the number added.

        Indexed articles are immutable, so appends are idempotent and safe to retry after an interruption. New rows
        are deduplicated by id, keeping the first by topic and body. Raises `ValueError` if the word lists differ
        from those the index was built with.
        """
        if _fingerprint(lexicon, stop_words) != self._layout["word_lists"]:
            raise ValueError(
                f"{self.folder} was cut by other word lists; build a new index for these."
            )
        new_articles = site_news.select("news_id", "topic", "body").join(
            self.table("articles"), "news_id", "left_anti"
        )
        deduplicated = first_row_per_group(
            new_articles.repartition(get_parallelism(self.spark), "news_id"),
            ["news_id"],
            "topic, body",
        )
        with scope():
            tokenized = with_word_sets(
                deduplicated, "news_id", col("body"), lexicon, stop_words
            ).drop("body")
            tokenized, metrics = materialize_with_metrics(
                tokenized, articles="count(*)"
            )
            if metrics["articles"]:
                self._store(
                    tokenized.selectExpr(
                        "topic", "explode(array_append(words, '')) AS word", "news_id"
                    )
                )
        return metrics["articles"]

    def compacted(
        self,
        folder: str,
        buckets: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> "LiveIndex":
        """Return a copy in a new `folder` with all appends compacted into one, to restore lookup performance.

        Articles whose `news_id` is in `withdrawn` are excluded from the copy and its counts, so corrected versions
        can be appended later.
        """
        storage.check_or_save_settings(
            self.spark,
            f"{folder}/layout",
            self._layout | {"buckets": buckets or self._layout["buckets"]},
        )
        target = LiveIndex(self.spark, folder)
        postings = self.table("postings")
        if withdrawn is not None:
            if (
                not target.table("articles")
                .join(withdrawn, "news_id", "left_semi")
                .isEmpty()
            ):
                raise ValueError(
                    f"{folder} already holds withdrawn articles; choose a new folder."
                )
            postings = postings.join(withdrawn, "news_id", "left_anti")
        target._store(postings.join(target.table("articles"), "news_id", "left_anti"))
        return target

    def table(
        self, name: str, keys: list[str] | None = None, appends: list[str] | None = None
    ) -> DataFrame:
        """Read one of the three tables across `appends` (all by default), optionally filtered to a few `keys`."""
        paths = [
            f"{self.folder}/{append}/{name}"
            for append in (self.appends() if appends is None else appends)
        ]
        if keys is None:
            return read_all(self.spark, paths, _TABLES[name])
        return self._buckets(name).find(self.spark, paths, _TABLES[name], keys)

    def appends(self) -> list[str]:
        """Return the folder names of the completed appends."""
        return sorted(storage.list_completed_dirs(self.spark, self.folder, "append-"))

    def entries(self) -> DataFrame:
        """Return each posting with its topic's article count and its per-topic and global document frequencies."""
        read_table = partial(self.table, appends=self.appends())
        topic_doc_freqs = materialize(
            read_table("counts")
            .groupBy("topic", "word")
            .agg(F.sum("holders").alias("topic_df"))
        )
        topic_sizes = topic_doc_freqs.filter("word = ''").selectExpr(
            "topic", "topic_df AS topic_articles"
        )
        global_doc_freqs = (
            topic_doc_freqs.filter("word != ''")
            .groupBy("word")
            .agg(F.sum("topic_df").alias("df"))
        )
        counts = lookup_join(
            lookup_join(topic_doc_freqs, global_doc_freqs, "word"), topic_sizes, "topic"
        )
        joined = lookup_join(read_table("postings"), counts, ["topic", "word"])
        return joined.select(
            "news_id", "word", "topic", "topic_articles", "topic_df", "df"
        )

    def closest_to_each(
        self, reads: DataFrame, budget: int = BUDGET, exclude_read: bool = False
    ) -> DataFrame:
        """Return the results of `live.closest_to_each_read` for one user who read the `news_id` values in `reads`.

        Only the buckets for the user's articles and topics are scanned, from a snapshot taken at the start of the
        call. Ids missing from the index are ignored.
        """
        read_table = partial(self.table, appends=self.appends())
        distinct_ids = reads.select("news_id").dropna().distinct()
        lookup_ids = [row.news_id for row in distinct_ids.take(_NAMED_IDS + 1)]
        indexed_reads = (
            read_table("articles", lookup_ids)
            if len(lookup_ids) <= _NAMED_IDS
            else read_table("articles").join(distinct_ids, "news_id")
        )
        read_articles = indexed_reads.take(budget + 1)
        if not 0 < len(read_articles) <= budget:
            return tables.empty(self.spark, _CLOSEST)
        read_ids = [row.news_id for row in read_articles]
        topics = sorted({row.topic for row in read_articles})
        postings = read_table("postings", topics)
        is_read = col("news_id").isin(read_ids)

        # Articles the user has read are counted twice in the user's corpus.
        corpus = union_by_name(
            [
                read_table("counts", topics),
                postings.filter(is_read).selectExpr("*", "1L AS holders"),
            ]
        )
        word_stats = corpus.groupBy("word").agg(
            F.sum("holders").alias("df"), collect_set("news_id").alias("read_ids")
        )
        word_stats, metrics = materialize_with_metrics(word_stats, articles="max(df)")
        squared_idf = expr(
            f"if(word = '', 0D, pow(ln((1 + {metrics['articles']}L) / (1 + df)) + 1, 2))"
        )
        dot_product_exprs = (
            F.sum(when(array_contains("read_ids", news_id), squared_idf).otherwise(0.0))
            for news_id in read_ids
        )
        dot_products = array(*dot_product_exprs).alias("products")
        article_sums = (
            lookup_join(postings, word_stats, "word")
            .groupBy("news_id")
            .agg(F.sum(squared_idf).alias("square"), dot_products)
        )

        read_stats = arrays_zip(
            lit(read_ids),
            lit(word_stats.agg(dot_products).first().products),
            "products",
        )
        pairs = article_sums.select(
            "news_id",
            "square",
            inline(read_stats).alias("read_news_id", "read_square", "product"),
        )
        cosine = f"round(ifnull(try_divide(product, sqrt(square * read_square)), 0), {SCORE_DECIMALS}) AS similarity"
        scored = (pairs.filter(~is_read) if exclude_read else pairs).selectExpr(
            "read_news_id", "news_id", cosine
        )
        ranked = top_k(
            scored,
            ["read_news_id"],
            "similarity DESC, news_id",
            budget // len(read_articles),
        )
        return ranked.select("read_news_id", "rank", "news_id", "similarity")

    def _buckets(self, name: str) -> BucketLayout:
        return BucketLayout(_TABLES[name].split()[0], self._layout["buckets"])

    def _store(self, postings: DataFrame) -> None:
        folder = f"{self.folder}/append-{uuid.uuid4().hex}"

        def write_table(name: str, df: DataFrame, *sort_columns: str) -> None:
            self._buckets(name).writer(df, *sort_columns).parquet(f"{folder}/{name}")

        run_concurrently(
            self.spark,
            partial(write_table, "articles", postings.filter("word = ''").drop("word")),
            partial(write_table, "postings", postings, "word"),
            partial(
                write_table,
                "counts",
                postings.groupBy("topic", "word").agg(count("*").alias("holders")),
            ),
        )
        storage.mark_finished(self.spark, folder)


def _fingerprint(lexicon: DataFrame, stop_words: DataFrame) -> int:
    """Return an order-independent hash of the lexicon entries and stop words that determine tokenization."""
    hashes = lexicon.selectExpr("xxhash64(0, word, tag) AS entry").union(
        stop_words.selectExpr("xxhash64(trim(word))")
    )
    return hashes.distinct().selectExpr("ifnull(bit_xor(entry), 0)").first()[0]
