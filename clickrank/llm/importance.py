"""Importance resampling: select documents that resemble a target dataset while preserving diversity.

Both datasets are represented by word n-grams hashed into a fixed number of buckets. A document's weight is the
log-likelihood ratio between the target and corpus bucket distributions. Adding Gumbel noise to the weights and
taking the top k samples documents without replacement, in proportion to the likelihood ratio.

The texts are scanned twice and never shuffled. Tasks emit one count per bucket in the first pass and three numbers
per document in the second. Logarithms are stored as integer thousandths, so sums are independent of order.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, conv, floor, lit, log, sha2, substring

from clickrank.core import storage
from clickrank.core.ordered import add_row_number
from clickrank.core.scratch import materialize_with_metrics
from clickrank.llm.batches import to_byte_buffer, text_slices, text_udf
from clickrank.llm.corpus import filter_by_ids, deduplicate_by_id, select_doc_texts
from clickrank.llm.crc_matrices import crc32_of_spans
from clickrank.llm.terms import LETTERS_AND_DIGITS, tokenize_lowercase

LOG_UNITS = 1000

_SLICE_BYTES = 1 << 20
_WEIGHED = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of up to `longest` words by their CRC-32.

    Words are sequences of letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
    """

    longest: int = 3
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and buckets of all n-gram occurrences, for each n from 1 to `longest`."""
        words, word_offsets = tokenize_lowercase(texts, LETTERS_AND_DIGITS)
        data, byte_offsets = to_byte_buffer(pc.binary_join_element_wise(words, "", " "))
        starts = np.arange(len(words))
        text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        ngram_ids = word_ids = _dictionary_indices(words)
        for length in range(1, self.longest + 1):
            if length > 1:
                in_bounds = starts + length <= word_offsets[1:][text_indices]
                starts = starts[in_bounds]
                text_indices = text_indices[in_bounds]
                ngram_ids = _dictionary_indices(
                    pa.array(ngram_ids[in_bounds] << 32 | word_ids[starts + length - 1])
                )
            # Hash each distinct n-gram once and reuse the result for all of its occurrences.
            unique_starts = np.empty(ngram_ids.max(initial=-1) + 1, np.int64)
            unique_starts[ngram_ids] = starts
            buckets = (
                crc32_of_spans(
                    data,
                    byte_offsets[unique_starts],
                    byte_offsets[unique_starts + length] - 1,
                )
                % self.buckets
            )
            yield text_indices, buckets[ngram_ids]

    def count(self, rows: DataFrame) -> np.ndarray:
        """Count the n-grams per bucket across the `text` column of all rows."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for text_slice in text_slices(batch["text"], _SLICE_BYTES):
                    for _, buckets in self.of(batch["text"][text_slice]):
                        counts += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
            )

        partial_counts = rows.selectExpr("string(text) AS text").mapInArrow(
            count_partition, "bucket bigint, features bigint"
        )
        buckets, feature_counts = (
            partial_counts.groupBy("bucket").sum("features").toArrow().columns
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = feature_counts.to_numpy()
        return totals


def _dictionary_indices(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-corpus log probability ratios (`gains`), one for each bucket of `features`."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        target: DataFrame,
        features: HashedNgrams = HashedNgrams(),
    ) -> "ImportanceModel":
        """Fit on the `text` of all rows in both datasets. Uses add-one smoothing, so either may be empty."""
        corpus_counts, target_counts = (
            features.count(df) + 1 for df in (corpus, target)
        )
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return cls(features, np.floor(LOG_UNITS * np.log(ratios)).astype(np.int64))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        storage.write_json(
            spark,
            path,
            {"features": asdict(self.features), "gains": self.gains.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Read a saved model."""
        saved = storage.read_json(spark, path)
        return cls(
            HashedNgrams(**saved["features"]), np.array(saved["gains"], np.int64)
        )

    def weigh(self, text: Column) -> Column:
        """Return a struct of `n_words`, `n_features` and `weight`, the sum of the text's feature log ratios."""

        def compute_weights(texts: pa.Array) -> pa.Array:
            weights = np.zeros(len(texts), np.int64)
            counts = []
            for text_indices, buckets in self.features.of(texts):
                np.add.at(weights, text_indices, self.gains[buckets])
                counts.append(np.bincount(text_indices, minlength=len(texts)))
            return pa.StructArray.from_arrays(
                [counts[0], sum(counts), weights], _WEIGHED
            )

        return text_udf(
            compute_weights,
            ", ".join(f"{name} bigint" for name in _WEIGHED),
            _SLICE_BYTES,
        )(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return Gumbel noise in thousandths, derived from a hash of the seed and key so task retries are deterministic."""
    hash_prefix = substring(
        sha2(concat(lit(f"{seed:d}:"), key.cast("string")), 256), 1, 8
    )
    uniform = (conv(hash_prefix, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return floor(-LOG_UNITS * log(-log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 5,
    min_words: int = 20,
    seed: int = 42,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Weight documents by similarity to the `text` of `target`, and sample `percent` of those eligible, rounded down.

    Only documents with at least `min_words` words are eligible, but all contribute to the corpus counts. Ties are
    broken by smallest id. Duplicate texts get the same weight but independent noise.

    Null and empty texts have no features and a weight of 0. Texts are not truncated. Documents with a null id are
    dropped and duplicate ids count once (`deduplicate_by_id`); the target is not deduplicated. An empty target is
    treated as a uniform distribution. Other columns are ignored, and empty input gives empty output.

    Returns:
        One row per document: `doc_id`, `n_words`, `n_features`, `weight`, `score` (weight plus noise) and `rank`
        (1-based for sampled documents, otherwise null).
    """
    _validate_percent(percent)
    texts = select_doc_texts(docs)
    return _score_and_sample(
        texts, ImportanceModel.fit(texts, target, features), percent, min_words, seed
    )


def resample_with_model(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Like `resample`, but with a fitted model, so texts are scanned once and scores are comparable across crawls."""
    _validate_percent(percent)
    return _score_and_sample(select_doc_texts(docs), model, percent, min_words, seed)


def _validate_percent(percent: float) -> None:
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw must lie between 0 and 100 percent.")


def _score_and_sample(
    texts: DataFrame, model: ImportanceModel, percent: float, min_words: int, seed: int
) -> DataFrame:
    weighted = texts.select("doc_id", model.weigh(col("text")).alias("found"))
    noise = gumbel_noise(col("doc_id"), seed)
    is_eligible = f"n_words >= {min_words:d}"
    scored = weighted.select("doc_id", "found.*").withColumn(
        "score", col("weight") + noise
    )
    scored, metrics = materialize_with_metrics(
        scored, entrants=f"count_if({is_eligible})"
    )
    sample_size = int(percent * metrics["entrants"] // 100)

    eligible = scored.filter(is_eligible).selectExpr("*", "-score AS descending")
    numbered = add_row_number(eligible, [], ["descending", "doc_id"], "place")
    ranked = numbered.selectExpr(
        *scored.columns, f"if(place <= {sample_size}L, place, NULL) AS rank"
    )
    return ranked.unionByName(
        scored.filter(f"NOT {is_eligible}"), allowMissingColumns=True
    )


def filter_sampled(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the documents selected by `resample`, deduplicated by id and with all columns."""
    return filter_by_ids(deduplicate_by_id(docs), ranks.filter("rank IS NOT NULL"))
