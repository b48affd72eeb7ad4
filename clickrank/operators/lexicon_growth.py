"""Extend the lexicon with out-of-vocabulary words found during segmentation.

A character model also emits fragments of longer words and chance character sequences. These are filtered out
by accessor variety (Feng, Chen, Deng and Zheng, 2004): a real word has many distinct neighbouring characters on
both sides. Duplicate texts add occurrences but no new neighbours, so they do not inflate the score.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickrank.core.joins import lookup_join
from clickrank.operators.new_words import find_lexicon_candidates

MIN_VARIETY = 3


def evaluate_candidates(
    segmented: DataFrame, lexicon: DataFrame, min_variety: int = MIN_VARIETY
) -> DataFrame:
    """Run `find_lexicon_candidates` on a materialized segmentation, adding statistics and an `accepted` flag.

    `left_variety` and `right_variety` count the distinct characters adjacent to a word, with a text boundary counting
    as one. Both must be at least `min_variety`. `freq` is the word's frequency scaled to the lexicon and rounded up:
    its occurrences times the lexicon's total frequency, divided by the occurrences of all lexicon words.
    """
    context_fields = "ifnull(right(get(pieces, at - 1), 1), '') AS before, ifnull(left(get(pieces, at + 1), 1), '') AS after"
    tokens = segmented.selectExpr(
        f"inline(transform(pieces, (piece, at) -> struct(piece AS word, {context_fields})))"
    )
    known_tokens, oov_tokens = (
        lookup_join(tokens, lexicon.select("word"), "word", how)
        for how in ("left_semi", "left_anti")
    )
    neighbours = oov_tokens.selectExpr(
        "word", "stack(2, true, before, false, after) AS (is_left, neighbour)"
    ).distinct()
    varieties = neighbours.groupBy("word").agg(
        expr("count_if(is_left) AS left_variety"),
        expr("count_if(NOT is_left) AS right_variety"),
    )
    total_freq = lexicon.selectExpr("sum(greatest(freq, 1))").first()[0] or 1
    known_count = known_tokens.count() or 1
    freq = f"(CAST(occurrences AS decimal(19)) * {total_freq:d} + {known_count - 1:d}) div {known_count:d} AS freq"
    accepted = f"least(left_variety, right_variety) >= {min_variety:d} AS accepted"
    return (
        find_lexicon_candidates(segmented, lexicon)
        .join(varieties, "word")
        .selectExpr("*", freq, accepted)
    )


def grown(lexicon: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the lexicon with the accepted candidates from `evaluate_candidates` appended."""
    return lexicon.unionByName(candidates.filter("accepted").select(*lexicon.columns))
