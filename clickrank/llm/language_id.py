"""Hierarchical language identification: predict the language family, then the language within it.

Features are hashed counts of byte 1- to 4-grams. One-vs-rest linear support vector machines (SVMs) select the
family. Within that family, one-vs-one SVMs vote on the language, each trained only on its own pair of
languages.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    row_number,
    when,
    xxhash64,
)

from clickrank.core import storage
from clickrank.llm.batches import text_udf
from clickrank.sources.tables import from_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# ISO 639-1 codes of easily confused languages. Any other label forms its own family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}

_FEATURE_BITS = 13
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_TWO_SPACES = 0x2020
# For each n-gram length: the shift that extracts it from a 4-gram, and an odd multiplier to hash it.
_SHIFTS = np.array([[24], [16], [8], [0]], np.uint32)
_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Language codes grouped by family, with one row of weights per problem from `build_binary_problems`."""

    families: list[list[str]]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_size: int = 1500,
        families: Mapping[str, tuple[str, ...]] = FAMILIES,
    ) -> "LanguageModel":
        """Train on the `text` and `lang` columns, fitting one binary classifier per task.

        Rows with no label or no letters are ignored, and duplicate rows count once. If no rows remain, the
        model has no languages.

        Args:
            sample_size: maximum texts per class of each classifier, split evenly among that class's languages
                and rounded up. Texts are sampled by hash, so the model does not depend on partitioning.
        """
        examples = labelled.select("text", col("lang").cast("string")).filter(
            col("lang").isNotNull()
        )
        examples = examples.filter(col("text").rlike(_LETTER)).withColumn(
            "draw", xxhash64("text")
        )
        distinct_counts = examples.groupBy("lang").agg(approx_count_distinct("draw"))
        lang_counts = dict(
            distinct_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")
        family_codes = [
            sorted(lang_counts.keys() & set(codes)) for codes in families.values()
        ]
        lang_groups = [codes for codes in family_codes if codes] + [
            [code] for code in sorted(set(lang_counts).difference(*family_codes))
        ]
        if len(lang_counts) < 2:
            return cls(lang_groups, np.zeros((0, 1 << _FEATURE_BITS), np.float32))

        problems = build_binary_problems(lang_groups)
        training_data = _sample_training_texts(
            examples, lang_counts, problems, sample_size
        ).repartitionById(len(problems), "contest")
        fitted = training_data.groupBy("contest").applyInArrow(
            _fit_binary_classifier, "contest int, weights array<float>"
        )
        return cls(
            lang_groups,
            np.stack(fitted.toArrow().sort_by("contest")["weights"].to_numpy()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        storage.write_json(
            spark, path, {"families": self.families, "weights": self.weights.tolist()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Read a saved model."""
        saved = storage.read_json(spark, path)
        return cls(
            saved["families"],
            np.array(saved["weights"], np.float32).reshape(-1, 1 << _FEATURE_BITS),
        )

    def predict(self, text: Column) -> Column:
        """Predict the language of the whole text, returning a struct of `lang_pred` and `score`.

        The score, from 0 to 1, is the family confidence times the language's lowest pairwise confidence. Returns
        `und` and 0 if the text is null or has no letters, or if the model has no languages. Ties are broken by the
        larger sum of margins, then by family order and code order.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            codes = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            valid_rows = np.flatnonzero(texts.is_valid())
            if self.families and len(valid_rows):
                margins = np.array(
                    [
                        self.weights @ _extract_features(encoded)
                        for encoded in _lowercase_bytes(texts.take(valid_rows))
                    ]
                )
                codes[valid_rows], scores[valid_rows] = self._decide(margins)
            return pa.StructArray.from_arrays(
                [pa.array(codes, pa.string()), scores], ["lang_pred", "score"]
            )

        return text_udf(predict_batch, "lang_pred string, score double")(
            when(text.rlike(_LETTER), text)
        )

    def _decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_texts = len(margins)
        classifier_margins = iter(margins.T)
        is_multi_family = len(self.families) > 1
        family_margins = np.array(
            [
                next(classifier_margins) if is_multi_family else np.ones(num_texts)
                for _ in self.families
            ]
        )
        codes = np.empty(num_texts, object)
        scores = _confidence(family_margins.max(axis=0))
        for family_index, family in enumerate(self.families):
            rows = np.flatnonzero(family_margins.argmax(axis=0) == family_index)
            pair_margins = np.tile(np.eye(len(family)), (len(rows), 1, 1))
            for i, j in combinations(range(len(family)), 2):
                pair_margins[:, i, j] = next(classifier_margins)[rows]
                pair_margins[:, j, i] = -pair_margins[:, i, j]
            votes = (pair_margins > 0).sum(axis=2)
            predictions = np.where(
                votes == votes.max(axis=1, keepdims=True),
                pair_margins.sum(axis=2),
                -np.inf,
            ).argmax(axis=1)
            codes[rows] = np.array(family, object)[predictions]
            scores[rows] *= _confidence(
                pair_margins[np.arange(len(rows)), predictions].min(axis=1)
            )
        return codes, scores


def build_binary_problems(
    families: list[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """Return each classifier's (positive, negative) languages: one-vs-rest by family, then one-vs-one within each."""
    one_vs_rest = [
        (family, [code for other in families if other != family for code in other])
        for family in families
    ]
    one_vs_one = [
        ([positive], [negative])
        for family in families
        for positive, negative in combinations(family, 2)
    ]
    return (one_vs_rest if len(families) > 1 else []) + one_vs_one


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, without a shuffle. See `LanguageModel.predict`.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", model.predict(col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose text is identified as a known language with a score of at least `min_score`.

    The default threshold rejects texts that have no letters, use an unknown script or are too mixed to classify.
    A model with no languages cannot score texts, so it rejects only those with no letters.
    """
    with_letters = docs.filter(col("text").rlike(_LETTER))
    return (
        with_letters.filter(model.predict(col("text"))["score"] >= min_score)
        if model.families
        else with_letters
    )


def _sample_training_texts(
    examples: DataFrame,
    lang_counts: dict[str, int],
    problems: list[tuple],
    sample_size: int,
) -> DataFrame:
    """Sample labelled texts for each binary problem, downsampling before the shuffle so no language is a hot key."""
    spark = examples.sparkSession
    sample_rates = [
        {"lang": code, "share": 1.25 * sample_size / count}
        for code, count in lang_counts.items()
    ]
    quotas = [
        {
            "lang": code,
            "contest": problem_id,
            "sign": label,
            "quota": math.ceil(sample_size / len(codes)),
        }
        for problem_id, problem in enumerate(problems)
        for label, codes in zip((1, -1), problem)
        for code in codes
    ]
    # Both tables are safe to broadcast because their size is bounded by the number of languages.
    sample_rates = broadcast(
        from_rows(spark, sample_rates, "lang string, share double")
    )
    quotas = broadcast(
        from_rows(spark, quotas, "lang string, contest int, sign int, quota int")
    )
    sampled = (
        examples.join(sample_rates, "lang")
        .filter(col("draw") / 2.0**64 + 0.5 < col("share"))
        .distinct()
    )
    ranked = sampled.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return (
        ranked.join(quotas, "lang")
        .filter("rank <= quota")
        .select("contest", "sign", "draw", "text")
    )


def _lowercase_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def _extract_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies, a vector with unit L2 norm."""
    padded = b"   " + text.translate(_LETTERS_ONLY) + b" "
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    buckets = (
        ngrams[ngrams >> 16 != _TWO_SPACES] >> _SHIFTS
    ) * _MULTIPLIERS >> 32 - _FEATURE_BITS
    return np.sqrt(
        np.bincount(buckets.ravel(), minlength=1 << _FEATURE_BITS).astype(np.float32)
        / buckets.size
    )


def _confidence(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities. Under the squared hinge loss, a margin estimates 2p - 1."""
    return np.clip((1 + margins.astype(float)) / 2, 0, 1)


def _fit_binary_classifier(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by([("draw", "ascending"), ("sign", "ascending")])
    features = np.fromiter(
        map(_extract_features, _lowercase_bytes(sample["text"])),
        (np.float32, 1 << _FEATURE_BITS),
        len(sample),
    )
    weights = fit_linear_svm(features, sample["sign"].to_pylist())
    return pa.table({"contest": sample["contest"][:1], "weights": [weights]})


def fit_linear_svm(
    features: np.ndarray,
    labels: list[int],
    cost: float = 4.0,
    tolerance: float = 0.02,
    max_epochs: int = 100,
) -> np.ndarray:
    """Return the weights w that minimise |w|^2 / 2 + cost * sum(max(0, 1 - y * dot(w, x))^2), by dual coordinate descent."""
    weights = np.zeros(features.shape[1], features.dtype)
    duals = [0.0] * len(features)
    ridge = 0.5 / cost
    hessian_diagonal = (np.einsum("ij,ij->i", features, features) + ridge).tolist()
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        largest_step = 0.0
        for row in rng.permutation(len(features)).tolist():
            gradient = (
                labels[row] * float(weights @ features[row]) - 1 + ridge * duals[row]
            )
            step = max(-gradient / hessian_diagonal[row], -duals[row])
            if step:
                duals[row] += step
                weights += step * labels[row] * features[row]
                largest_step = max(largest_step, abs(step))
        if largest_step < tolerance:
            break
    return weights
