"""The corpus of segmented articles (`line_no, side, news_id, words, pub_time`) and its vocabulary."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    lit,
    lower,
    unwrap_udt,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from clickrank.core.arrays import slices_by_size, lookup_indices
from clickrank.core.ranking import first_row_per_group

SIDES = ("train", "test")

VOCABULARY_SIZE = 10_000
MIN_ARTICLES_PER_TERM = 5

# Matches non-ASCII capitals and unassigned code points that may be capitals. Excludes common ideographs first for speed.
_MAY_HAVE_OTHER_CASE = r"[[^\x00-\x7F\x{4E00}-\x{9FFF}]&&[\p{IsUppercase}\p{Lt}\p{Cn}]]"
_TEXT_BYTES_AT_ONCE = 2**22


def articles(corpus: DataFrame) -> DataFrame:
    """Deduplicate the corpus by article ID and split, keeping the first line."""
    return first_row_per_group(corpus, ["news_id", "side"])


def filter_by_side(rows: DataFrame, side: str) -> DataFrame:
    """Return the rows in the given split (train or test)."""
    return rows.where(col("side") == side)


def _text() -> Column:
    """Return `words`, lowercased only if it may contain non-ASCII capitals, since Unicode case mapping is slow."""
    words = coalesce("words", lit(""))
    return (
        when(words.rlike(_MAY_HAVE_OTHER_CASE), lower(words))
        .otherwise(words)
        .alias("text")
    )


def _iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[chunk]
        for chunk in slices_by_size(
            pc.binary_length(texts).to_numpy(), _TEXT_BYTES_AT_ONCE
        )
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lowercase ASCII letters and split on ASCII whitespace, returning parallel arrays of text indices and words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return text_indices[is_nonempty], words.filter(is_nonempty)


def _partial_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = batch["side"].dictionary_encode(null_encoding="encode")
        for side_idx, side in enumerate(sides.dictionary):
            for texts in _iter_text_chunks(
                batch["text"].filter(pc.equal(sides.indices, side_idx))
            ):
                text_indices, words = _tokenize(texts)
                encoded = words.dictionary_encode()
                term_indices = encoded.indices.to_numpy().astype(np.int64)
                pair_keys, _ = np.unique(
                    term_indices * len(texts) + text_indices, return_counts=True
                )
                keys = {
                    "side": pa.repeat(side, len(encoded.dictionary)),
                    "term": encoded.dictionary,
                }
                counts = {
                    "occurrences": np.bincount(term_indices),
                    "articles": np.bincount(pair_keys // len(texts)),
                }
                yield pa.record_batch(keys | counts)


def _count_vectors(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return each text's term counts as a sparse vector struct matching the `VectorUDT` schema."""
    text_indices, words = _tokenize(texts)
    term_indices = lookup_indices(words, vocabulary)
    size = len(vocabulary)
    pair_keys, counts = np.unique(
        (text_indices * size + term_indices)[term_indices >= 0], return_counts=True
    )
    offsets = pair_keys.searchsorted(np.arange(len(texts) + 1) * size).astype(np.int32)
    type_and_size = np.zeros(len(texts), np.int8), np.full(len(texts), size, np.int32)
    indices_and_values = (
        pa.ListArray.from_arrays(offsets, data)
        for data in ((pair_keys % size).astype(np.int32), counts.astype(float))
    )
    schema = VectorUDT.sqlType()
    return pa.StructArray.from_arrays(
        [*type_and_size, *indices_and_values], schema.names
    ).cast(to_arrow_type(schema))


def compute_term_statistics(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return `side, term, occurrences, articles` for every lowercased term, excluding stop words."""
    schema = "side string, term string, occurrences bigint, articles bigint"
    partial_counts = rows.select("side", _text()).mapInArrow(
        _partial_statistics, schema
    )
    term_counts = partial_counts.groupBy("side", "term").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "articles"))
    )
    return term_counts.join(
        stop_words.selectExpr("lower(word) AS term"), "term", "left_anti"
    )


def select_vocabulary(
    term_stats: DataFrame,
    side: str = "train",
    size: int = VOCABULARY_SIZE,
    min_doc_freq: int = MIN_ARTICLES_PER_TERM,
) -> DataFrame:
    """Return `term, term_index, occurrences, articles` for a split's most frequent terms that meet `min_doc_freq`."""
    ranked_terms = (
        filter_by_side(term_stats, side)
        .where(f"articles >= {min_doc_freq}")
        .orderBy(desc("occurrences"), "term")
    )
    index_expr = "row_number() OVER (PARTITION BY side ORDER BY occurrences DESC, term) - 1 AS term_index"
    return ranked_terms.limit(size).selectExpr(
        "term", index_expr, "occurrences", "articles"
    )


def build_train_vocabulary(
    rows: DataFrame,
    stop_words: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_doc_freq: int = MIN_ARTICLES_PER_TERM,
) -> DataFrame:
    """Build the vocabulary from the train articles using `select_vocabulary`."""
    return select_vocabulary(
        compute_term_statistics(filter_by_side(rows, "train"), stop_words),
        "train",
        size,
        min_doc_freq,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Terms in index order, with their total occurrence count (`tokens`) in the train articles."""

    terms: Sequence[str]
    tokens: int

    @classmethod
    def of(cls, selected_terms: DataFrame) -> "Vocabulary":
        """Collect the output of `select_vocabulary` to the driver. Its row count is bounded."""
        rows = sorted(selected_terms.collect(), key=lambda row: row.term_index)
        return cls([row.term for row in rows], sum(row.occurrences for row in rows))

    def count(self, rows: DataFrame) -> DataFrame:
        """Replace each article's `words` with a sparse `features` vector of term counts."""
        # Vectors need at least one dimension, so fall back to the empty term, which never matches.
        vocabulary = pa.array(list(self.terms) or [""])

        def vectorize(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _count_vectors(chunk, vocabulary)
                    for chunk in _iter_text_chunks(texts)
                ]
            )

        return rows.withColumn(
            "features", arrow_udf(vectorize, VectorUDT())(_text())
        ).drop("words")

    def encode(self, rows: DataFrame) -> DataFrame:
        """Return `side, news_id, term_indices, term_counts`, with the count vectors unpacked into plain arrays."""
        count_vectors = self.count(rows).select(
            "side", "news_id", unwrap_udt("features").alias("counts")
        )
        return count_vectors.selectExpr(
            "side",
            "news_id",
            "counts.indices AS term_indices",
            "CAST(counts.values AS array<int>) AS term_counts",
        )


def compare_vocabularies(
    term_stats: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_doc_freq: int = MIN_ARTICLES_PER_TERM,
) -> DataFrame:
    """Return each term in the train or test vocabulary, with its index and document frequency in both splits."""
    train, test = (
        select_vocabulary(term_stats, side, size, min_doc_freq).selectExpr(
            "term", f"term_index AS {side}_index"
        )
        for side in SIDES
    )
    by_term = term_stats.join(train.join(test, "term", "full"), "term").groupBy(
        "term", "train_index", "test_index"
    )
    return by_term.agg(
        *(
            expr(f"sum(if(side = '{side}', articles, 0)) AS {side}_articles")
            for side in SIDES
        )
    )
