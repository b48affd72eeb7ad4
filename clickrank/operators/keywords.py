"""Keyword recommender that matches users to articles by the overlap of their top TF-IDF words."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from clickrank.core.arrays import index_chunks
from clickrank.core.joins import add_membership_flag, lookup_join
from clickrank.core.leaders import TopKAccumulator
from clickrank.core.ranking import limit_duplicate_articles, collect_sorted_list, top_k
from clickrank.core.scratch import materialize, materialize_with_metrics
from clickrank.core.tiles import TileSize, Tiling
from clickrank.core.word_index import WordIndex, number_words
from clickrank.defaults import SCORE_DECIMALS
from clickrank.functions.text import split_words
from clickrank.operators.tfidf import compute_plain_weights
from clickrank.session import run_concurrently, get_parallelism

ARTICLE_KEYWORDS = 20
USER_KEYWORDS = 10
RECOMMENDATIONS = 20

# Keywords that appear in more articles than this are treated as common and matched in tiles instead of by a join.
MAX_JOIN_FAN_OUT = 256

_TILE_SIZE = TileSize(queries=16_384, articles=16_384)
_KEYWORD_ORDER = "weight DESC, word"
_KEYWORD_SET = ["rare_words", "terms"]


def extract_article_keywords(
    articles: DataFrame, k: int = ARTICLE_KEYWORDS
) -> DataFrame:
    """Return `side, news_id, rank, word, weight` for each article's top `k` words, with TF-IDF computed per split."""
    weights = compute_plain_weights(
        articles, ["news_id"], split_words(col("words")), ["side"]
    ).selectExpr(
        "side", "news_id", "term AS word", f"round(weight, {SCORE_DECIMALS}) AS weight"
    )
    return top_k(weights, ["news_id", "side"], _KEYWORD_ORDER, k).select(
        "side", "news_id", "rank", "word", "weight"
    )


def extract_user_keywords(
    reads: DataFrame, keywords: DataFrame, k: int = USER_KEYWORDS
) -> DataFrame:
    """Return `user_id, rank, word, weight` for the top `k` keywords across each user's reads.

    Keywords are not deduplicated, so a word may occupy several ranks. With reads ranked by their top keyword, each
    higher-ranked read takes at least one slot, so only `k` reads are needed, each with one keyword fewer than the last.
    """
    top_keywords = keywords.filter("rank = 1").select("news_id", "word", "weight")
    ranked_reads = top_k(
        lookup_join(reads, top_keywords, "news_id"),
        ["user_id"],
        _KEYWORD_ORDER,
        k,
        "place",
    )
    eligible_keywords = keywords.filter(f"rank <= {k}").select(
        "news_id", "rank", "word", "weight"
    )
    candidates = lookup_join(
        ranked_reads.select("user_id", "news_id", "place"), eligible_keywords, "news_id"
    ).filter(f"place + rank <= {k + 1}")
    return top_k(candidates.drop("rank"), ["user_id"], _KEYWORD_ORDER, k).select(
        "user_id", "rank", "word", "weight"
    )


def _score_tile_overlap(queries: pa.Table, articles: pa.Table, k: int) -> pa.Table:
    _, (query_terms, article_terms) = number_words(queries, articles)
    index = WordIndex(article_terms)
    accumulator = TopKAccumulator(np.full(len(query_terms), k), decimals=0)
    for rows in index_chunks(len(query_terms), index.rows_at_once):
        accumulator.offer(
            rows, np.arange(index.size), index.products(query_terms.take(rows))
        )
    return queries.select(["terms"]).append_column(
        "picks", accumulator.picks(articles["news_id"])
    )


def _top_k_by_common_words(users: DataFrame, articles: DataFrame, k: int) -> DataFrame:
    """Return `user_id, offers`: the top `k` articles by common `terms` only, computed once per distinct term set."""
    queries = users.select("terms").distinct()
    eligible_articles = limit_duplicate_articles(
        articles.filter("size(terms) > 0").select("news_id", "terms"), ["terms"], k
    )
    by_word = (
        df.selectExpr("*", "explode(terms) AS cell")
        for df in (queries, eligible_articles)
    )
    tiling = Tiling(*by_word, ["terms"], _TILE_SIZE)
    candidates = (
        tiling.candidates(partial(_score_tile_overlap, k=k), ["terms"])
        .selectExpr("terms", "inline(picks)")
        .distinct()
    )
    top_by_terms = top_k(candidates, ["terms"], "score DESC, news_id", k).groupBy(
        "terms"
    )
    candidate_lists = top_by_terms.agg(
        expr("collect_list(struct(news_id, int(score) AS common, 0 AS rare)) AS offers")
    )
    return lookup_join(
        users.filter("size(terms) > 0"), candidate_lists.hint("merge"), "terms"
    ).select("user_id", "offers")


def recommend(
    user_keywords: DataFrame,
    article_keywords: DataFrame,
    k: int = RECOMMENDATIONS,
    max_fan_out: int = MAX_JOIN_FAN_OUT,
) -> DataFrame:
    """Return `user_id, rank, news_id, overlap` for the top `k` articles by distinct shared keywords, ties by lower id.

    Every article that shares a rare word with a user is a candidate. Any other article can only be in the user's
    top `k` if it is in the top `k` by common words alone. The result is therefore exact, and each user has at most
    `max_fan_out` candidates per keyword, plus `k`. Users with identical keyword sets share one search.
    """
    spark = user_keywords.sparkSession
    common_words = (
        article_keywords.groupBy("word").count().filter(f"count > {max_fan_out}")
    )

    def build_keyword_sets(keywords: DataFrame, key: str) -> tuple[DataFrame, dict]:
        grouped = lookup_join(keywords, common_words, "word", "left").groupBy(key)
        rare_words = expr(
            "sort_array(collect_set(word) FILTER (WHERE count IS NULL)) AS rare_words"
        )
        terms = expr(
            "sort_array(collect_set(word) FILTER (WHERE count IS NOT NULL)) AS terms"
        )
        return materialize_with_metrics(
            grouped.agg(rare_words, terms), common_words="sum(size(terms))"
        )

    (users, user_metrics), (articles, _) = run_concurrently(
        spark,
        partial(build_keyword_sets, user_keywords, "user_id"),
        partial(build_keyword_sets, article_keywords, "news_id"),
    )
    representative_users = materialize(
        users.groupBy(*_KEYWORD_SET).agg(F.min("user_id").alias("user_id"))
    )
    recs = (
        _rank_by_overlap(
            representative_users, articles, k, bool(user_metrics["common_words"])
        )
        .join(representative_users, "user_id")
        .drop("user_id")
    )
    return lookup_join(users, recs.hint("merge"), _KEYWORD_SET).selectExpr(
        "user_id", "inline(entries)"
    )


def _rank_by_overlap(
    users: DataFrame, articles: DataFrame, k: int, with_common_words: bool
) -> DataFrame:
    """Return each user's ranked articles as `user_id, entries`. Both inputs must have `rare_words` and `terms`."""
    postings = articles.selectExpr(
        "explode(rare_words) AS word", "struct(news_id, terms) AS holder"
    ).groupBy("word")
    postings = postings.agg(expr("collect_list(holder) AS holders")).hint("merge")
    common_overlap = (
        "if(size(terms) = 0, 0, size(array_intersect(terms, holder.terms)))"
    )
    candidates = lookup_join(
        users.selectExpr("user_id", "terms", "explode(rare_words) AS word"),
        postings,
        "word",
    ).selectExpr(
        "user_id",
        f"transform(holders, holder -> struct(holder.news_id, {common_overlap} AS common, 1 AS rare)) AS offers",
    )
    if with_common_words:
        candidates = candidates.union(_top_k_by_common_words(users, articles, k))

    pairs = candidates.repartition(
        get_parallelism(users.sparkSession), "user_id"
    ).selectExpr("user_id", "inline(offers)")
    overlaps = pairs.groupBy("user_id", "news_id").agg(
        expr("int(sum(rare) + max(common)) AS overlap")
    )
    top_by_user = top_k(overlaps, ["user_id"], "overlap DESC, news_id", k).groupBy(
        "user_id"
    )
    return top_by_user.agg(
        collect_sorted_list(["rank"], "struct(rank, news_id, overlap)").alias("entries")
    )


def mark_read(recs: DataFrame, reads: DataFrame) -> DataFrame:
    """Add `was_read`, which is true if the user and recommended article appear together in `reads`."""
    labelled_recs = add_membership_flag(recs, reads, ["user_id", "news_id"], "was_read")
    return labelled_recs.select(*recs.columns, "was_read")


def true_positives(labelled_recs: DataFrame, reads: DataFrame) -> DataFrame:
    """Compute `user_id, true_positives, precision, recall` from the output of `mark_read`."""
    hit_counts = labelled_recs.groupBy("user_id").agg(
        expr("count_if(was_read) AS hits"), expr("count(*) AS listed")
    )
    relevant_counts = reads.groupBy("user_id").agg(
        expr("count(DISTINCT news_id) AS relevant")
    )
    return hit_counts.join(relevant_counts, "user_id").selectExpr(
        "user_id",
        "hits AS true_positives",
        "hits / listed AS precision",
        "hits / relevant AS recall",
    )
