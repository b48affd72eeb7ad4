"""TF-IDF weights over exact terms. No feature hashing is used, so distinct terms never collide.

Term frequencies are computed within each document's row. The most frequent terms, which account for most
entries and are also the hot keys, get their IDF through a broadcast join. Whole documents are therefore shuffled
once, and individual entries are shuffled only for the rare terms of a vocabulary too large to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    sort_array,
)

from clickrank.core.joins import lookup_join
from clickrank.core.scratch import materialize_with_metrics
from clickrank.defaults import MAX_BROADCAST_BYTES
from clickrank.session import get_parallelism

# Terms with a lower document frequency carry no similarity signal and get a weight of 0.
MIN_DOCUMENTS = 2

_SMOOTH_WEIGHT = "occurrences * (idf + 1)"
_ENTRIES = "sort_array(collect_list(struct(term, weight))) AS _entries"

# Estimated broadcast size of one term, including its counts.
_TERM_BYTES = "octet_length(term) + 48"


def _run_length_encode_terms(
    documents: DataFrame, keys: Sequence[str], terms: Column
) -> DataFrame:
    """Return each document's distinct `terms` and the end offsets (`ends`) of their runs in its sorted term array."""
    sorted_terms = documents.select(*keys, sort_array(terms).alias("ordered"))
    ends_expr = "filter(sequence(1, size(ordered)), at -> NOT get(ordered, at - 1) <=> get(ordered, at))"
    return sorted_terms.selectExpr(
        *keys, "array_distinct(ordered) AS terms", f"{ends_expr} AS ends"
    )


def _entries(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    entries = runs.selectExpr(
        *keys, "ends", "posexplode_outer(terms) AS (at, term)"
    ).filter("term IS NOT NULL")
    return entries.selectExpr(
        *keys, "term", "ends[at] - ifnull(get(ends, at - 1), 0) AS occurrences"
    )


def _with_idf(
    documents: DataFrame,
    keys: Sequence[str],
    terms: Column,
    corpus_keys: Sequence[str],
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return one row per document and distinct `term`, with `occurrences`, `df` and `idf = ln((m + 1) / (df + 1))`."""
    doc_keys = [*corpus_keys, *keys]
    term_keys = [*corpus_keys, "term"]
    num_partitions = get_parallelism(documents.sparkSession)
    doc_freqs = (
        documents.select(*corpus_keys, explode(array_distinct(terms)).alias("term"))
        .groupBy(*term_keys)
        .count()
    )
    doc_counts = documents.groupBy(*corpus_keys).agg(expr("count(*) AS m"))
    term_stats = (
        lookup_join(doc_freqs, doc_counts, corpus_keys)
        if corpus_keys
        else doc_freqs.withColumn("m", doc_counts.scalar())
    )
    idf_lookup, size_bytes = materialize_with_metrics(
        term_stats.selectExpr(
            *term_keys, "count AS df", "ln((m + 1) / (count + 1)) AS idf"
        ),
        of_terms=f"sum({_TERM_BYTES})",
        of_entries=f"sum(df * ({_TERM_BYTES}))",
    )
    counts = _entries(
        _run_length_encode_terms(documents, doc_keys, terms).repartition(
            num_partitions, *keys
        ),
        doc_keys,
    )
    if (size_bytes["of_terms"] or 0) <= max_broadcast_bytes:
        return counts.join(broadcast(idf_lookup), term_keys)

    # `of_entries` counts each term's size `df` times, so the terms that meet this cutoff fit in `max_broadcast_bytes`.
    is_common = col("df") >= math.ceil(size_bytes["of_entries"] / max_broadcast_bytes)
    common_idf = broadcast(idf_lookup.filter(is_common))
    rare_entries = lookup_join(
        counts.join(common_idf, term_keys, "left_anti"),
        idf_lookup.filter(~is_common),
        term_keys,
        "left",
    )
    return counts.join(common_idf, term_keys).unionByName(
        rare_entries.repartition(num_partitions, *keys)
    )


def compute_plain_weights(
    documents: DataFrame,
    keys: Sequence[str],
    terms: Column,
    corpus_keys: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `term, occurrences, weight` per document, where the weight is `occurrences * idf`.

    IDF is computed per group of `corpus_keys`. Documents without terms still count toward the corpus size.
    """
    return _with_idf(
        documents, keys, terms, corpus_keys, max_broadcast_bytes
    ).selectExpr(
        *corpus_keys,
        *keys,
        "term",
        "occurrences",
        f"if(df < {MIN_DOCUMENTS}, 0, occurrences * idf) AS weight",
    )


def compute_smoothed_weights(
    documents: DataFrame,
    keys: Sequence[str],
    terms: Column,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `term, weight` rows, where the weight is `occurrences * (idf + 1)`, L2-normalized per document."""
    entries = _with_idf(documents, keys, terms, (), max_broadcast_bytes)
    raw = entries.selectExpr(*keys, "term", f"{_SMOOTH_WEIGHT} AS raw")
    return raw.selectExpr(
        *keys,
        "term",
        f"raw / sqrt(sum(raw * raw) OVER (PARTITION BY {', '.join(keys)})) AS weight",
    )


def build_smoothed_vectors(
    documents: DataFrame, keys: Sequence[str], terms: Column
) -> DataFrame:
    """Like `compute_smoothed_weights`, but return `terms` and `weights` arrays for each document that has terms."""
    entries = _with_idf(documents, keys, terms, (), MAX_BROADCAST_BYTES).selectExpr(
        "*", f"{_SMOOTH_WEIGHT} AS weight"
    )
    vectors = entries.groupBy(*keys).agg(
        expr(_ENTRIES), expr("sqrt(sum(weight * weight)) AS norm")
    )
    return vectors.selectExpr(
        *keys,
        "_entries.term AS terms",
        "transform(_entries.weight, w -> w / norm) AS weights",
    )


def as_vectors(weights: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Add `terms` and `weights` array columns to every document. Documents without terms get empty arrays."""
    return documents.join(
        weights.groupBy(key).agg(expr(_ENTRIES)).hint("merge"), key, "left"
    ).selectExpr(
        *documents.columns,
        "ifnull(_entries.term, array()) AS terms",
        "ifnull(_entries.weight, array()) AS weights",
    )
