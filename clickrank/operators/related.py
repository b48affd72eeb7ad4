"""Find pairs of closely related articles across all topics without an all-pairs comparison.

Each text gets a weighted MinHash sketch: words are sampled using the same hash in every text, and words with higher
weights are more likely to be selected. Near-duplicates select the same words in at least one band and so share a
bucket. Large buckets are scored by matrix multiplication.

All other pairs come from the threshold join, which scores only texts that share enough of their rare words. A pair
is shuffled or stored only if it is related, and never with its texts.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from clickrank.core.arrays import index_chunks, nonzero_indices
from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize
from clickrank.core.tiles import TileSize, Tiling
from clickrank.core.word_index import WordIndex, number_words
from clickrank.defaults import SCORE_DECIMALS
from clickrank.operators.similarity import Wording
from clickrank.operators.threshold_join import CandidatePairs, WordVectors
from clickrank.session import get_parallelism

THRESHOLD = 0.3

# Words sampled per sketch, divided among its bands. Texts that differ in two words match in one of the three bands.
SKETCH_WORDS, _BANDS = 20, 3
# Exponent applied to word weights when sampling. Rare words are seldom shared by accident.
_RARITY_BIAS = 6
# Buckets with more texts than this count as large, and their candidate pairs are never enumerated.
_LARGEST_BUCKET = 8

_COPIES_PER_PART = 512


def _keys(texts: DataFrame, sketch_words: int) -> DataFrame:
    """Return `news_id, band, key`, hashing the sampled words of each band that has enough words."""
    words_per_band = math.ceil(sketch_words / _BANDS)
    priority_expr = (
        f"-ln(xxhash64(term) / pow(2, 64) + 0.5D) / pow(weight, {_RARITY_BIAS})"
    )
    ranked_expr = f"sort_array(zip_with(terms, weights, (term, weight) -> struct({priority_expr}, xxhash64(term) AS word)))"
    sketches = texts.selectExpr("news_id", f"{ranked_expr}.word AS words")
    bands = sketches.selectExpr("*", f"explode(sequence(0, {_BANDS - 1})) AS band")
    bands = bands.withColumn(
        "words", expr(f"filter(words, word -> pmod(word, {_BANDS}) = band)")
    )
    key_expr = f"xxhash64(slice(words, 1, {words_per_band})) AS key"
    return bands.filter(f"size(words) >= {words_per_band}").selectExpr(
        "news_id", "band", key_expr
    )


def candidates(
    texts: DataFrame, threshold: float, sketch_words: int
) -> tuple[CandidatePairs, DataFrame]:
    """Return the candidate pairs that share no large bucket, and the members (`cell, news_id`) of large buckets.

    Near-duplicates share most of their keys, so large buckets with the same minimum `news_id` are merged. This
    usually avoids scoring the same group once per key.
    """
    keys = materialize(_keys(texts, sketch_words))
    buckets = keys.groupBy("band", "key").agg(
        expr("count(*) AS size"), expr("min(news_id) AS cell")
    )
    members = materialize(
        lookup_join(keys, buckets.filter(f"size > {_LARGEST_BUCKET}"), ["band", "key"])
    )
    band_keys = members.groupBy("news_id").agg(
        expr("map_from_entries(collect_list(struct(band, key))) AS keys")
    )
    groups_expr = (
        f"transform(sequence(0, {_BANDS - 1}), band -> ifnull(keys[band], 0)) AS groups"
    )
    grouped = texts.join(band_keys, "news_id", "left").selectExpr(
        "news_id AS text", "terms", "weights", groups_expr
    )
    # Texts with no words in common are never related, regardless of the threshold.
    pairs = WordVectors.of_weighted(materialize(grouped)).candidates(
        max(threshold, 10**-SCORE_DECIMALS)
    )
    return pairs, members.select("cell", "news_id").distinct()


def _find_tile_pairs(
    queries: pa.Table, articles: pa.Table, threshold: float
) -> pa.Table:
    _, (query_vectors, article_vectors) = number_words(queries, articles)
    index, matches = WordIndex(article_vectors), []
    for rows in index_chunks(len(query_vectors), index.rows_at_once):
        cosines = index.products(query_vectors.take(rows))
        row, column = nonzero_indices(cosines >= threshold - 0.5 * 10**-SCORE_DECIMALS)
        matches.append((rows[row], column, cosines[row, column].round(SCORE_DECIMALS)))
    row, column, cosine = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "a": articles["news_id"].take(column),
            "b": queries["news_id"].take(row),
            "similarity": cosine,
        }
    )


def _score_bucket_pairs(
    crowds: DataFrame, texts: DataFrame, threshold: float, tile_size: TileSize
) -> DataFrame:
    members = materialize(
        lookup_join(crowds, texts.select("news_id", "terms", "weights"), "news_id")
    )
    schema = (
        StructType().add("a", "string").add("b", "string").add("similarity", "double")
    )
    tiling = Tiling(members, members, ["news_id"], tile_size)
    return tiling.apply(partial(_find_tile_pairs, threshold=threshold), schema).filter(
        "a < b"
    )


def _expand_duplicate_pairs(
    pairs: DataFrame, texts: DataFrame, articles: DataFrame
) -> DataFrame:
    """Expand pairs of deduplicated texts into article pairs, including pairs among each text's duplicates."""
    num_salts_expr = f"ceil(copies / {_COPIES_PER_PART}) AS parts"
    canonical_texts = texts.selectExpr("terms", "news_id AS text", num_salts_expr).hint(
        "merge"
    )
    members = materialize(
        lookup_join(articles.select("news_id", "terms"), canonical_texts, "terms").drop(
            "terms"
        )
    )
    self_pairs = texts.filter("copies > 1").selectExpr(
        "news_id AS a", "news_id AS b", "1D AS similarity"
    )
    pairs = lookup_join(
        materialize(pairs).unionByName(self_pairs),
        texts.selectExpr("news_id AS b", num_salts_expr),
        "b",
    )

    # Heavily duplicated texts produce many pairs. Salt the join key to spread that skew across tasks.
    left = lookup_join(pairs, members.selectExpr("text AS a", "news_id AS one"), "a")
    left = left.selectExpr("*", "explode(sequence(0L, parts - 1)) AS part")
    right = members.selectExpr(
        "text AS b", "news_id AS other", "pmod(xxhash64(news_id), parts) AS part"
    )
    repartitioned = left.repartition(get_parallelism(texts.sparkSession), "b", "part")
    article_pairs = repartitioned.join(right.hint("merge"), ["b", "part"]).filter(
        "a != b OR one < other"
    )
    return article_pairs.selectExpr(
        "least(one, other) AS news_id",
        "greatest(one, other) AS similar_id",
        "similarity",
    )


def find_related_pairs(
    vectors: Wording, threshold: float = THRESHOLD, sketch_words: int = SKETCH_WORDS
) -> DataFrame:
    """Return `news_id, similar_id, similarity` for pairs with a similarity of at least `threshold`.

    Every returned pair has its exact cosine similarity, and articles with identical terms are always paired.
    Lowering `sketch_words` makes the buckets less selective.
    """
    texts = materialize(
        vectors.articles.groupBy("terms").agg(
            expr("min(news_id) AS news_id"),
            expr("first(weights) AS weights"),
            expr("count(*) AS copies"),
        )
    )
    pairs, large_buckets = candidates(texts, threshold, sketch_words)
    matches = pairs.reaching(threshold).union(
        _score_bucket_pairs(large_buckets, texts, threshold, vectors.tile_size)
    )
    return _expand_duplicate_pairs(
        matches.groupBy("a", "b").agg(expr("max(similarity) AS similarity")),
        texts,
        vectors.articles,
    )
