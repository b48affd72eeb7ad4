"""Online variational LDA for large corpora, vectorized over thousands of articles at a time.

The algorithm, priors, learning rates and convergence criterion match Spark's online optimizer, which infers topics
one article at a time and spends most of its runtime on tiny vectors. Here, articles of similar length are packed
once into padded batches (`slabs`). Each iteration is one Spark job whose tasks sum their batches' expected counts.
"""

import math
from collections.abc import Iterator
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr, unwrap_udt

from clickrank.core.arrays import expand_ranges, slices_by_size, to_arrow_array
from clickrank.core.scratch import materialize, create_scratch_dir, scope

_SLABS = "slab bigint, width bigint, terms binary, counts binary"
# Approximate entries per batch, and the maximum ratio between the term counts of its longest and shortest articles.
_SLAB_PLACES, _SLAB_SPREAD = 2**18, 1.5
# An article has converged once the mean absolute change in its topic weights is at most this value.
_TOLERANCE = 1e-3
# For this many steps, momentum is applied to weights that keep moving in the same direction, which saves most steps.
# The few remaining articles then use plain float64 updates, which are guaranteed to converge.
_FAST_STEPS = 600
# For long articles, float32 rounding error exceeds the tolerance, so they switch to float64 after this many steps.
_SINGLE_STEPS = 16
# Expected counts are summed as fixed-point multiples of this unit, so the model does not depend on task order.
_UNIT = 2.0**-20


@scope()
def fit_in_batches(
    estimator: LDA, vectors: DataFrame, partitions: int
) -> LocalLDAModel:
    """Fit `estimator`, with fixed default priors, to rows of `news_id` and sparse `features`."""
    spark = vectors.sparkSession
    subsampling_rate = estimator.getSubsamplingRate()
    # Random initialization depends only on the vectors' dimension, so one row is enough.
    initial_model = estimator.fit(vectors.limit(1), {estimator.maxIter: 0})
    weights = initial_model.topicsMatrix().toArray()

    batches_df = materialize(
        _partition_vectors(vectors, partitions).applyInArrow(
            _build_padded_batches, _SLABS
        )
    )
    batches_rdd = batches_df.repartition(spark.sparkContext.defaultParallelism).rdd.map(
        tuple
    )
    batches_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for iteration in range(1, estimator.getMaxIter() + 1):
            log_probs = _digamma(weights) - _digamma(weights.sum(axis=0))
            # Only the ratios between a term's topics matter, and these fit in float32.
            topics = np.exp(log_probs - log_probs.max(axis=1, keepdims=True)).astype(
                np.float32, order="C"
            )
            e_step = partial(
                _expected_counts,
                topics=topics,
                share=subsampling_rate,
                seed=(estimator.getSeed(), iteration),
            )
            counts = batches_rdd.mapPartitions(e_step).reduce(add) * _UNIT
            step_size = (
                estimator.getLearningOffset() + iteration
            ) ** -estimator.getLearningDecay()
            weights = (1 - step_size) * weights + step_size * (
                counts / subsampling_rate + 1 / estimator.getK()
            )
    finally:
        batches_rdd.unpersist()
    return _with_topics_matrix(
        spark,
        initial_model.copy({initial_model.maxIter: estimator.getMaxIter()}),
        weights,
    )


def compute_batched_log_likelihood(
    model: LocalLDAModel, vectors: DataFrame, partitions: int
) -> float:
    """Compute the same lower bound as `model.logLikelihood`, assuming default priors.

    Spark's method exponentiates the whole terms-by-topics matrix for every article. Here the cost per article
    depends only on the terms it contains.
    """
    weights = model.topicsMatrix().toArray()
    log_probs = _dirichlet_expectation(weights.T).T
    seed = model.getSeed()
    bounds_df = _partition_vectors(vectors, partitions).applyInArrow(
        lambda group: _compute_likelihood_bound(group, log_probs, seed), "bound double"
    )
    return math.fsum(row.bound for row in bounds_df.collect()) - _kl_divergence(
        weights.T, 1 / model.getK()
    )


def _partition_vectors(vectors: DataFrame, partitions: int) -> GroupedData:
    """Group the `lot, indices, values` of non-empty articles by id hash, independently of the cluster."""
    partition_id = expr(f"int(pmod(xxhash64(news_id), {partitions:d})) AS part")
    rows = vectors.select(
        partition_id, "news_id", unwrap_udt("features").alias("counts")
    )
    rows = rows.selectExpr(
        "part", "xxhash64(news_id) AS lot", "counts.indices", "counts.values"
    )
    return (
        rows.filter("size(indices) > 0")
        .repartitionById(max(partitions, 2), "part")
        .groupBy("part")
    )


def _with_topics_matrix(
    spark: SparkSession, model: LocalLDAModel, weights: np.ndarray
) -> LocalLDAModel:
    """Copy the model with a new terms-by-topics matrix. There is no setter, so it is saved, patched and reloaded."""
    scratch_dir = create_scratch_dir(spark, "model")
    model.save(f"{scratch_dir}/start")
    data = spark.read.parquet(f"{scratch_dir}/start/data")
    fitted = data.first().asDict() | {
        "topicsMatrix": DenseMatrix(*weights.shape, weights.ravel("F"))
    }
    spark.createDataFrame([fitted], data.schema).coalesce(1).write.parquet(
        f"{scratch_dir}/fitted/data"
    )
    spark.read.text(f"{scratch_dir}/start/metadata").write.text(
        f"{scratch_dir}/fitted/metadata"
    )
    return LocalLDAModel.load(f"{scratch_dir}/fitted")


def _build_padded_batches(articles: pa.Table) -> pa.Table:
    """Bucket articles by length into `terms` and `counts` matrices, one row per article, zero-padded to `width`."""
    articles = articles.sort_by("lot")
    lengths = (
        to_arrow_array(articles["indices"]).value_lengths().to_numpy().astype(np.int64)
    )
    terms, counts = (
        to_arrow_array(articles[name]).flatten().to_numpy()
        for name in ("indices", "values")
    )
    ends = np.cumsum(lengths)
    buckets = np.log(lengths.clip(32)) // np.log(_SLAB_SPREAD)
    batches = []
    for bucket_rows in (
        np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
    ):
        for batch_rows in (
            bucket_rows[chunk]
            for chunk in slices_by_size(lengths[bucket_rows], _SLAB_PLACES)
        ):
            starts = ends[batch_rows] - lengths[batch_rows]
            width = int(lengths[batch_rows].max())
            row_idx, entry_idx = expand_ranges(starts, ends[batch_rows])
            batch = {"slab": articles["lot"][batch_rows[0]].as_py(), "width": width}
            for name, values, dtype in (
                ("terms", terms, "<i4"),
                ("counts", counts, "<f4"),
            ):
                padded = np.zeros((len(batch_rows), width), dtype)
                padded[row_idx, entry_idx - starts[row_idx]] = values[entry_idx]
                batch[name] = padded.tobytes()
            batches.append(batch)
    return pa.Table.from_pylist(batches)


def _expected_counts(
    slabs: Iterator[tuple], topics: np.ndarray, share: float, seed: tuple
) -> Iterator[np.ndarray]:
    """Yield expected term-topic counts (E-step) for articles sampled at rate `share`, seeded by `seed` and batch id."""
    totals = np.zeros(topics.shape, np.int64)
    for batch_id, width, terms, counts in slabs:
        rng = np.random.default_rng([part % 2**64 for part in (*seed, batch_id)])
        terms = np.frombuffer(terms, "<i4").reshape(-1, width)
        counts = np.frombuffer(counts, "<f4").reshape(-1, width)
        is_sampled = rng.random(len(terms)) < share
        terms = terms[is_sampled].astype(np.intp)
        counts = counts[is_sampled]
        term_topics = np.ascontiguousarray(
            topics.take(terms, axis=0).transpose(0, 2, 1)
        )
        doc_topics = np.exp(_digamma(_infer_topic_weights(term_topics, counts, rng)))
        ratios = _ratios(term_topics, counts, doc_topics)
        for topic in range(topics.shape[1]):
            term_stats = np.bincount(
                terms.ravel(),
                (ratios * doc_topics[:, topic, None]).ravel(),
                len(topics),
            )
            totals[:, topic] += np.rint(term_stats * topics[:, topic] / _UNIT).astype(
                np.int64
            )
    yield totals


def _compute_likelihood_bound(
    articles: pa.Table, logs: np.ndarray, seed: int
) -> pa.Table:
    """Compute the articles' part of the likelihood `bound` from `logs`, the expected term-topic log probabilities."""
    max_logs = logs.max(axis=1)
    topics = np.exp(logs - max_logs[:, None]).astype(np.float32, order="C")
    bound = 0.0
    for batch_id, width, terms, counts in zip(
        *_build_padded_batches(articles).to_pydict().values()
    ):
        terms = np.frombuffer(terms, "<i4").reshape(-1, width)
        counts = np.frombuffer(counts, "<f4").reshape(-1, width)
        term_topics = np.ascontiguousarray(
            topics.take(terms, axis=0).transpose(0, 2, 1)
        )
        weights = _infer_topic_weights(
            term_topics, counts, np.random.default_rng([seed % 2**64, batch_id % 2**64])
        ).astype(float)
        term_bounds = (
            np.log(
                np.einsum(
                    "at,atw->aw", np.exp(_dirichlet_expectation(weights)), term_topics
                )
            )
            + max_logs[terms]
        )
        bound += np.sum(counts * term_bounds) - _kl_divergence(
            weights, 1 / weights.shape[1]
        )
    return pa.table({"bound": [bound]})


def _dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Return E[log X] for X ~ Dirichlet(row), for each row of `weights`."""
    return _digamma(weights) - _digamma(weights.sum(axis=1, keepdims=True))


def _kl_divergence(weights: np.ndarray, prior: float) -> float:
    """Sum the Kullback-Leibler divergence of each row's Dirichlet distribution from the symmetric `prior`."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    prior_log_norm = math.lgamma(prior * weights.shape[1]) - weights.shape[
        1
    ] * math.lgamma(prior)
    log_norms = log_gamma(weights.sum(axis=1)) - log_gamma(weights).sum(axis=1)
    return float(
        np.sum(log_norms - prior_log_norm)
        + np.sum((weights - prior) * _dirichlet_expectation(weights))
    )


def _infer_topic_weights(
    own: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Infer each article's topic weights from a random initialization. `own` holds the topic weights of its terms."""
    weights = rng.gamma(100, 0.01, own.shape[:2]).astype(np.float32)
    result, rows, updated = np.empty_like(weights), np.arange(len(weights)), weights
    prior, steps = 1 / weights.shape[1], 0
    uniform = np.full(weights.shape[1], prior, np.float32)
    while len(rows):
        doc_topics = np.exp(_digamma(weights))
        previous = updated
        steps = steps + 1
        updated = (
            doc_topics * np.einsum("aw,atw->at", _ratios(own, counts, doc_topics), own)
            + prior
        )
        delta = updated - weights
        momentum = updated - previous
        is_active = np.abs(delta) @ uniform > _TOLERANCE
        if steps < _FAST_STEPS:
            use_momentum = is_active & ((delta * momentum) @ uniform > 0) & (steps > 1)
            weights = np.maximum(updated + momentum * use_momentum[:, None], prior)
        else:
            weights = updated
        if (
            steps == _FAST_STEPS
            or steps == _SINGLE_STEPS
            and np.spacing(updated.max()) > _TOLERANCE / 32
        ):
            weights, own = weights.astype(float), own.astype(float, copy=False)
        # Keep converged articles in the batch until there are enough to justify copying the active rows.
        if np.count_nonzero(is_active) < 0.7 * len(rows):
            result[rows] = updated
            rows, own, counts, weights, updated = (
                array[is_active] for array in (rows, own, counts, weights, updated)
            )
    return result


def _ratios(own: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Divide each count by its term's total weight under the article's topic weights, `shares`."""
    return counts / (np.einsum("at,atw->aw", shares, own) + 1e-30)


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma for x > 0 to about six decimals, using the asymptotic series at x + 3 and the recurrence."""
    shifted = values + 2.5
    inverse_square = 1 / np.square(shifted)
    series = inverse_square * (
        1 / 24 - inverse_square * (7 / 960 - inverse_square * (31 / 8064))
    )
    return np.log(shifted) + series - 1 / values - 1 / (values + 1) - 1 / (values + 2)
