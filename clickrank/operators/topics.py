"""Latent Dirichlet allocation (LDA) topic models of the corpus, stored together with their vocabulary."""

import math
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unwrap_udt

from clickrank.core import storage
from clickrank.core.scratch import materialize
from clickrank.defaults import SEED
from clickrank.operators import corpus
from clickrank.operators.corpus import Vocabulary
from clickrank.operators.profiles import Catalogue
from clickrank.operators.topic_batches import (
    fit_in_batches,
    compute_batched_log_likelihood,
)
from clickrank.sources import tables

# Each iteration collects a topics-by-terms matrix from every partition, so partitions must be large enough to justify
# that cost. The partition count is roughly the number of tokens per partition divided by this unit.
_TOKENS_PER_UNIT = 10_000
# Token count at which the speedup from batched inference outweighs the overhead of its Python tasks.
_BATCHED_TOKENS = 1_000_000


@dataclass(frozen=True)
class TopicSettings:
    """LDA training settings. Each iteration samples the fraction `batch_share` of the articles.

    Sampling is done per partition, so the model depends on `partitions`. The default partition count is derived
    from the corpus size alone, never from the cluster.
    """

    topics: int = 4
    iterations: int = 60
    batch_share: float = 0.8
    seed: int = SEED
    partitions: int | None = None


@dataclass(frozen=True)
class TermCounts:
    """Count vectors and vocabulary of the training articles, reusable across model fits."""

    vocabulary: Vocabulary
    vectors: DataFrame

    @classmethod
    def of(
        cls,
        articles: DataFrame,
        stop_words: DataFrame,
        size: int = corpus.VOCABULARY_SIZE,
        min_articles: int = corpus.MIN_ARTICLES_PER_TERM,
    ) -> "TermCounts":
        """Build a vocabulary of at most `size` terms and vectorize the train split with it."""
        vocabulary = Vocabulary.of(
            corpus.build_train_vocabulary(articles, stop_words, size, min_articles)
        )
        vectors = materialize(
            vocabulary.count(
                corpus.filter_by_side(articles, "train").select("news_id", "words")
            )
        )
        return cls(vocabulary, vectors)

    def laid_out(self, partitions: int) -> DataFrame:
        """Repartition and sort the vectors so that seeded sampling is reproducible, even after executor loss."""
        return self.vectors.repartition(partitions, "news_id").sortWithinPartitions(
            "news_id"
        )


@dataclass(frozen=True)
class TopicModel:
    """A fitted model. If the vocabulary is empty, `lda` is None and every article gets an all-zero topic mixture."""

    settings: TopicSettings
    vocabulary: Vocabulary
    lda: LocalLDAModel | None

    @classmethod
    def fit(cls, counts: TermCounts, settings: TopicSettings) -> "TopicModel":
        """Fit the model using online variational inference."""
        default_partitions = (
            math.isqrt(counts.vocabulary.tokens // _TOKENS_PER_UNIT) + 1
        )
        settings = replace(
            settings, partitions=settings.partitions or default_partitions
        )
        if not counts.vocabulary.terms:
            return cls(settings, counts.vocabulary, None)
        estimator = LDA(
            k=settings.topics,
            maxIter=settings.iterations,
            subsamplingRate=settings.batch_share,
            seed=settings.seed,
            optimizer="online",
            optimizeDocConcentration=False,
        )
        if counts.vocabulary.tokens >= _BATCHED_TOKENS:
            return cls(
                settings,
                counts.vocabulary,
                fit_in_batches(estimator, counts.vectors, settings.partitions),
            )
        return cls(
            settings,
            counts.vocabulary,
            estimator.fit(counts.laid_out(settings.partitions)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Read a model written by `save`."""
        metadata = storage.read_json(spark, f"{path}/vocabulary.json")
        lda = LocalLDAModel.load(f"{path}/lda") if metadata["terms"] else None
        if lda is not None and lda.uid != metadata["lda"]:
            raise ValueError(
                f"{path} was only partly replaced: its model and its vocabulary are of different fits."
            )
        return cls(
            TopicSettings(**metadata["settings"]),
            Vocabulary(metadata["terms"], metadata["tokens"]),
            lda,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, its settings and its vocabulary, then mark the directory as complete."""
        if self.lda is not None:
            self.lda.write().overwrite().save(f"{path}/lda")
        metadata = {
            "settings": asdict(self.settings),
            "lda": self.lda and self.lda.uid,
            **asdict(self.vocabulary),
        }
        storage.write_json(spark, f"{path}/vocabulary.json", metadata)
        storage.mark_finished(spark, path)

    def mixtures(self, articles: DataFrame) -> DataFrame:
        """Return `side, news_id, pub_time, known_terms, mixture`. Articles with no vocabulary terms get all zeros."""
        keys = ["side", "news_id", "pub_time"]
        if self.lda is None:
            zeros_expr = f"array_repeat(0D, {self.settings.topics}) AS mixture"
            return articles.selectExpr(*keys, "0L AS known_terms", zeros_expr)
        inferred = self.lda.transform(self.vocabulary.count(articles)).select(
            *keys,
            unwrap_udt("features").alias("counts"),
            vector_to_array("topicDistribution").alias("mixture"),
        )
        known_terms_expr = "aggregate(counts.values, 0L, (so_far, count) -> so_far + bigint(count)) AS known_terms"
        return inferred.selectExpr(*keys, known_terms_expr, "mixture")

    def top_terms(self, spark: SparkSession, count: int = 10) -> DataFrame:
        """Return the most probable terms of each topic as `topic, rank, term, weight`."""
        if self.lda is None:
            return tables.empty(
                spark, "topic int, rank int, term string, weight double"
            )
        # Terms contain no ASCII whitespace, so the vocabulary can be passed as a single space-delimited literal.
        topics_df = self.lda.describeTopics(count).withColumn(
            "terms", lit(" ".join(self.vocabulary.terms))
        )
        return topics_df.selectExpr(
            "*", "posexplode(termIndices) AS (at, term_index)"
        ).selectExpr(
            "topic",
            "at + 1 AS rank",
            "split(terms, ' ')[term_index] AS term",
            "termWeights[at] AS weight",
        )

    def quality(self, counts: TermCounts) -> dict[str, float]:
        """Compute the lower bound on the articles' log likelihood and the corresponding bound on log perplexity."""
        if self.lda is None:
            return {}
        if counts.vocabulary.terms != self.vocabulary.terms:
            raise ValueError(
                "The model was fitted on another vocabulary; fit a new one in a folder of its own."
            )
        if counts.vocabulary.tokens >= _BATCHED_TOKENS:
            log_likelihood = compute_batched_log_likelihood(
                self.lda, counts.vectors, self.settings.partitions
            )
        else:
            log_likelihood = self.lda.logLikelihood(
                counts.laid_out(self.settings.partitions)
            )
        return {
            "vocabulary_size": len(counts.vocabulary.terms),
            "tokens": counts.vocabulary.tokens,
            "log_likelihood": log_likelihood,
            "log_perplexity": -log_likelihood / counts.vocabulary.tokens,
        }


def as_catalogue(mixtures: DataFrame, side: str, topics: int) -> Catalogue:
    """Build a catalogue of one split's articles, using their topic mixtures as vectors."""
    return Catalogue(
        corpus.filter_by_side(mixtures, side).selectExpr(
            "news_id", "pub_time", "mixture AS vec"
        ),
        topics,
    )
