"""Jobs that fit, describe and apply topic models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickrank.core import storage
from clickrank.core.joins import union_by_name
from clickrank.core.ranking import collect_sorted_list
from clickrank.core.scratch import materialize, scope
from clickrank.defaults import SEED
from clickrank.jobs.preparation import read_corpus
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators import coherence
from clickrank.operators.corpus import filter_by_side
from clickrank.operators.topics import TermCounts, TopicModel, TopicSettings
from clickrank.session import run_concurrently, get_parallelism
from clickrank.sources import files, tables
from clickrank.sources.files import FileFormat

# Exploration uses more topics and iterations than the recommenders do.
EXPLORATION_SETTINGS = TopicSettings(topics=6, iterations=200)
TOPIC_COUNTS = (4, 6, 8)


def store_mixtures(articles: DataFrame, model: TopicModel, output: str) -> DataFrame:
    """Overwrite the `mixtures` table with each article's topic distribution."""
    repartitioned = articles.repartition(
        get_parallelism(articles.sparkSession), "side", "news_id"
    )
    return tables.replace(model.mixtures(repartitioned), f"{output}/mixtures")


@scope()
def learn_mixtures(
    articles: DataFrame,
    stop_words: DataFrame,
    settings: TopicSettings,
    output: str,
    model_path: str | None = None,
) -> DataFrame:
    """Write all articles' topic mixtures using a saved model, fitting one on the training split if none exists."""
    spark = articles.sparkSession
    model_path = model_path or f"{output}/topic_model"
    if not storage.is_write_complete(spark, model_path):
        articles = materialize(articles)
        TopicModel.fit(TermCounts.of(articles, stop_words), settings).save(
            spark, model_path
        )
    model = TopicModel.load(spark, model_path)
    if model.settings.topics != settings.topics:
        raise ValueError(
            f"{model_path} holds a model of {model.settings.topics} topics, not {settings.topics}."
        )
    return store_mixtures(articles, model, output)


def topic_exploration(
    spark: SparkSession,
    *,
    corpus: str,
    stop_words: str,
    output: str,
    form: FileFormat = "plain",
    topics: int = EXPLORATION_SETTINGS.topics,
    iterations: int = EXPLORATION_SETTINGS.iterations,
    terms_per_topic: int = 10,
    seed: int = SEED,
) -> JobResult:
    """Fit a topic model on the training split of a prepared corpus and list each topic's top terms.

    Overwrites `topic_model`, `topic_terms` and `mixtures`, and reports the model's likelihood and perplexity.
    """
    articles = materialize(read_corpus(spark, corpus, form, sides=("train",)))
    counts = TermCounts.of(articles, files.read_list(spark, stop_words, "word"))
    model = TopicModel.fit(counts, TopicSettings(topics, iterations, seed=seed))
    topic_terms, metrics, *_ = run_concurrently(
        spark,
        lambda: tables.replace(
            model.top_terms(spark, terms_per_topic), f"{output}/topic_terms"
        ),
        partial(model.quality, counts),
        partial(model.save, spark, f"{output}/topic_model"),
        partial(store_mixtures, articles, model, output),
    )
    return finalize_job(topic_terms, output, **metrics)


def _load_or_fit_model(
    counts: TermCounts, settings: TopicSettings, output: str, topics: int
) -> TopicModel:
    spark = counts.vectors.sparkSession
    path = f"{output}/topics_{topics}"
    if not storage.is_write_complete(spark, path):
        TopicModel.fit(counts, replace(settings, topics=topics)).save(spark, path)
    return TopicModel.load(spark, path)


def compare_topic_counts(
    articles: DataFrame,
    stop_words: DataFrame,
    output: str,
    topic_counts: Sequence[int] = TOPIC_COUNTS,
    settings: TopicSettings = EXPLORATION_SETTINGS,
) -> DataFrame:
    """Return the likelihood and perplexity of one model per topic count. Models already in `output` are reused."""
    spark = articles.sparkSession
    counts = TermCounts.of(materialize(filter_by_side(articles, "train")), stop_words)

    def evaluate_model(topics: int) -> dict:
        return {"topics": topics} | _load_or_fit_model(
            counts, settings, output, topics
        ).quality(counts)

    metrics = run_concurrently(
        spark,
        *(
            partial(evaluate_model, topics)
            for topics in topic_counts
            if counts.vocabulary.terms
        ),
    )
    schema = "topics int, vocabulary_size int, tokens bigint, log_likelihood double, log_perplexity double"
    return tables.from_rows(spark, metrics, schema)


@scope()
def choose_by_coherence(
    articles: DataFrame,
    stop_words: DataFrame,
    output: str,
    topic_counts: Sequence[int] = TOPIC_COUNTS,
    settings: TopicSettings = EXPLORATION_SETTINGS,
) -> JobResult:
    """Score one model per topic count by coherence on held-out articles and save the best as `topic_model`.

    Models already in `output`, such as those saved by `compare_topic_counts`, are reused.
    """
    spark = articles.sparkSession
    articles = materialize(articles)
    get_model = partial(
        _load_or_fit_model, TermCounts.of(articles, stop_words), settings, output
    )
    candidate_counts = sorted(set(topic_counts))
    models = dict(
        zip(
            candidate_counts,
            run_concurrently(
                spark, *(partial(get_model, topics) for topics in candidate_counts)
            ),
        )
    )
    terms = union_by_name(
        model.top_terms(spark, coherence.TERMS_PER_TOPIC).selectExpr(
            "*", f"{topics:d} AS topics"
        )
        for topics, model in models.items()
    )
    term_lists = terms.groupBy("topics", "topic").agg(
        collect_sorted_list(["rank"], "term").alias("terms")
    )
    scores = tables.replace(
        coherence.score_topics(term_lists, coherence.unseen_articles(articles)),
        f"{output}/coherence",
    )
    best = scores.filter("chosen").select("topics", "model_coherence").first()
    if best is None:
        return finalize_job(scores, output, topics=None)
    models[best.topics].save(spark, f"{output}/topic_model")
    return finalize_job(scores, output, **best.asDict())


def choose_topic_count(
    spark: SparkSession,
    *,
    corpus: str,
    stop_words: str,
    output: str,
    form: FileFormat = "plain",
    topic_counts: str = ",".join(map(str, TOPIC_COUNTS)),
    iterations: int = EXPLORATION_SETTINGS.iterations,
    seed: int = SEED,
) -> JobResult:
    """Select the number of topics by topic coherence on held-out test articles.

    Reuses or saves a model `topics_N` for each value in `topic_counts`. Overwrites the `coherence` table and saves the
    best model as `topic_model`. Pass that model to the recommenders along with the reported `topics` value.
    """
    articles = read_corpus(spark, corpus, form)
    stop_words_df = files.read_list(spark, stop_words, "word")
    candidate_counts = list(map(int, topic_counts.split(",")))
    settings = TopicSettings(iterations=iterations, seed=seed)
    return choose_by_coherence(
        articles, stop_words_df, output, candidate_counts, settings
    )
