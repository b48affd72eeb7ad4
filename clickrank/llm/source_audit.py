"""Compare term distributions across the sources of each language and find each source's distinctive terms.

Term probabilities are computed per source and per language with add-one smoothing. They are stored as fixed-point
integers: scaled by 10^9, rounded down, plus one. The chi-squared divergence of p from q is the sum over the
vocabulary of floor((p - q)^2 / q). Only integer arithmetic is used.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickrank.core.arrays import lookup_indices, to_arrow_array
from clickrank.core.joins import lookup_join
from clickrank.core.ranking import top_k
from clickrank.core.scratch import materialize
from clickrank.llm.recount import GROUP, TermCounts
from clickrank.session import get_parallelism

SCALE = 10**9

_TILE_KEYS = ("lang", "stretch", "low_band", "high_band")


def source_divergences(
    term_counts: TermCounts, tile_terms: int = 1 << 13, tile_sources: int = 64
) -> DataFrame:
    """Return `lang, source, other, divergence, rank` for every ordered pair of sources within a language.

    Rank 1 is the `other` that a source diverges from most, with ties broken by name. An empty vocabulary gives
    divergences of 0, and a language with a single source produces no rows. Each task compares two bands of about
    `tile_sources` sources on about `tile_terms` terms, which avoids materializing the source pairs for each term.
    """
    spark = term_counts.groups.sparkSession
    grid_sizes = term_counts.groups.groupBy("lang").agg(
        expr(f"greatest(ceil(max(vocabulary) / {tile_terms:d}), 1) AS stretches"),
        expr(f"ceil(count(*) / {tile_sources:d}) AS bands"),
    )
    grid_sizes = materialize(grid_sizes)

    def group_by_tile(df: DataFrame, term_bucket_expr: str, *value_cols: str):
        bucketed = lookup_join(df, grid_sizes, "lang").selectExpr(
            "*", term_bucket_expr, "pmod(xxhash64(source), bands) AS band"
        )
        replicated = bucketed.selectExpr("*", "explode(sequence(0L, bands - 1)) AS met")
        band_exprs = "least(band, met) AS low_band", "greatest(band, met) AS high_band"
        keyed = replicated.selectExpr(
            "lang", "stretch", *band_exprs, "source", *value_cols
        )
        return keyed.repartition(get_parallelism(spark), *_TILE_KEYS).groupBy(
            *_TILE_KEYS
        )

    sources = group_by_tile(
        term_counts.groups,
        "explode(sequence(0L, stretches - 1)) AS stretch",
        "band",
        "total",
        "vocabulary",
    )
    counts = group_by_tile(
        term_counts.counts,
        "pmod(xxhash64(term), stretches) AS stretch",
        "term",
        "count",
    )
    partial_sums = sources.cogroup(counts).applyInArrow(
        _compare, "lang string, source string, other string, part bigint"
    )
    divergences = partial_sums.groupBy(*GROUP, "other").agg(
        F.sum("part").alias("divergence")
    )
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY divergence DESC, other) AS rank"
    return divergences.selectExpr("*", rank_expr)


def distinctive_terms(term_counts: TermCounts, max_terms: int = 200) -> DataFrame:
    """Return `lang, source, term, excess, rank` for the terms that most distinguish each source from its language.

    Only terms that occur in the source with a higher probability than in the language are included. Ties are broken
    by term.
    """

    def probability_expr(count_col: str, total_col: str) -> str:
        return f"1 + (CAST({count_col} + 1 AS decimal(20)) * {SCALE}) div ({total_col} + vocabulary)"

    lang_totals = term_counts.groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total")
    )
    groups = materialize(lookup_join(term_counts.groups, lang_totals, "lang"))
    lang_counts = term_counts.counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count")
    )
    probabilities = lookup_join(
        lookup_join(term_counts.counts, lang_counts, ["lang", "term"]), groups, GROUP
    ).selectExpr(
        *GROUP,
        "term",
        f"{probability_expr('count', 'total')} AS p",
        f"{probability_expr('lang_count', 'lang_total')} AS q",
    )
    overrepresented = probabilities.filter("p > q").selectExpr(
        *GROUP, "term", "(p - q) * (p - q) div q AS excess"
    )
    return top_k(overrepresented, GROUP, "excess DESC, term", max_terms)


def smoothed_shares(counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Compute `1 + floor(SCALE * (count + 1) / denominator)`, using long division to avoid 64-bit overflow."""
    quotients, remainders = 0, counts + 1
    for _ in range(3):
        digits, remainders = np.divmod(remainders * 1000, denominators)
        quotients = quotients * 1000 + digits
    return quotients + 1


def _compare(sources: pa.Table, counts: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the divergences between its two bands of sources.

    The first term bucket (`stretch` 0) adds a baseline in which every vocabulary term has a count of zero. Each
    bucket then corrects the baseline for its own terms.
    """
    tile = sources[:1].to_pylist()[0]
    bands = sources["band"].to_numpy()
    terms = to_arrow_array(counts["term"]).dictionary_encode()
    # The last column represents a term with a count of zero.
    count_matrix = np.zeros((len(sources), len(terms.dictionary) + 1), np.int64)
    count_matrix[
        lookup_indices(counts["source"], sources["source"]), terms.indices.to_numpy()
    ] = counts["count"].to_numpy()
    probs = smoothed_shares(
        count_matrix,
        np.maximum(sources["total"].to_numpy() + tile["vocabulary"], 1)[:, None],
    )
    baseline_weight = (0 if tile["stretch"] else tile["vocabulary"]) - len(
        terms.dictionary
    )

    pair_mask = (
        ~np.eye(len(bands), dtype=bool)
        if tile["low_band"] == tile["high_band"]
        else bands != bands[:, None]
    )
    contributions = (
        np.square(p - probs[others]) // probs[others]
        for p, others in zip(probs, pair_mask)
    )
    partial_sums = np.concatenate(
        [x[:, :-1].sum(axis=1) + x[:, -1] * baseline_weight for x in contributions]
    )
    source_indices, other_indices = np.nonzero(pair_mask)
    pairs = (
        sources.select(GROUP)
        .take(source_indices)
        .append_column("other", sources["source"].take(other_indices))
    )
    return pairs.append_column("part", pa.array(partial_sums))
