"""Find out-of-vocabulary (OOV) words in segmented text and measure the character model's OOV recall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize
from clickrank.defaults import SEED
from clickrank.operators.character_model import CharacterModel
from clickrank.operators.segmentation import IDEOGRAPHS, segment_by_probability

HOLDOUT_PERCENT = 10


def find_lexicon_candidates(segmented: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return `word, tag, occurrences, texts` for the OOV tokens in `pieces` that have two or more characters.

    Each word gets its most frequent tag, with ties broken by the lowest tag.
    """
    multi_char_tokens = segmented.selectExpr(
        "filter(arrays_zip(pieces, tags), found -> char_length(found.pieces) > 1) AS found"
    )
    # Append each text's distinct words with a null tag, so one aggregation yields both term and document frequency.
    distinct_words = "transform(array_distinct(found.pieces), word -> struct(word AS pieces, string(NULL) AS tags))"
    counts = (
        multi_char_tokens.selectExpr(
            f"inline(concat(found, {distinct_words})) AS (word, tag)"
        )
        .groupBy("word", "tag")
        .count()
    )
    oov_by_word = counts.join(lexicon, "word", "left_anti").groupBy("word")
    return oov_by_word.agg(
        expr("min_by(tag, struct(-count, tag)) FILTER (WHERE tag IS NOT NULL) AS tag"),
        expr("sum(count) FILTER (WHERE tag IS NOT NULL) AS occurrences"),
        expr("sum(count) FILTER (WHERE tag IS NULL) AS texts"),
    )


def is_held_out(percent: int = HOLDOUT_PERCENT, seed: int = SEED) -> Column:
    """Return a predicate that selects a seeded holdout sample of lexicon words made of two or more ideographs."""
    is_sampled = expr(f"pmod(xxhash64({seed:d}, word), 100) < {percent:d}")
    return is_sampled & col("word").rlike(rf"\A[{'-'.join(IDEOGRAPHS)}]{{2,}}\z")


def evaluate_word_recovery(
    texts: DataFrame, key: str, text: Column, lexicon: DataFrame, holdout_filter: Column
) -> dict:
    """Measure recall of the entries matching `holdout_filter`, using a lexicon and a model built without them.

    Segmenting with the full lexicon gives the ground-truth `occurrences` of each held-out word per text. Up to that
    many predicted tokens count as `recovered`, and as `tagged` if their tag also matches the lexicon's.
    """
    train_lexicon = materialize(lexicon.filter(~holdout_filter))
    ground_truth = segment_by_probability(texts, key, text, lexicon).selectExpr(
        *texts.columns, "pieces AS due"
    )
    predictions = segment_by_probability(
        ground_truth, key, text, train_lexicon, CharacterModel.fit(train_lexicon)
    )
    # Ground-truth tokens follow the predicted ones, so `arrays_zip` pads their tags with nulls.
    tokens = predictions.selectExpr(
        key, "inline(arrays_zip(concat(pieces, due), tags)) AS (word, guess)"
    )
    counts = lookup_join(
        tokens, lexicon.filter(holdout_filter).select("word", "tag"), "word"
    ).groupBy(key, "word")
    counts = counts.agg(
        expr("count_if(guess IS NULL) AS due"),
        expr("count(guess) AS found"),
        expr("count_if(guess = tag) AS own"),
    )
    totals = counts.selectExpr(
        "ifnull(sum(due), 0) AS occurrences",
        "ifnull(sum(least(due, found)), 0) AS recovered",
        "ifnull(sum(least(due, own)), 0) AS tagged",
    )
    return (
        totals.selectExpr("*", "try_divide(recovered, occurrences) AS recall")
        .first()
        .asDict()
    )
