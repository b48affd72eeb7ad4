"""Batch jobs for the three offline recommenders.

Each reads the directories written by `prepare-corpus` (`corpus`) and `prepare-read-logs` (`logs`).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickrank.core.ranking import explode_picks
from clickrank.core.scratch import materialize
from clickrank.defaults import HOT_SLOTS, SEED, SLATE_SIZE
from clickrank.jobs.preparation import read_corpus, read_logs
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.jobs.topics import learn_mixtures
from clickrank.operators import evaluation, keywords, recommenders, slates
from clickrank.operators.recommenders import Period
from clickrank.operators.topics import TopicSettings, as_catalogue
from clickrank.session import run_concurrently
from clickrank.sources import files, tables
from clickrank.sources.files import FileFormat


def build_topic_periods(
    train: DataFrame, test: DataFrame, mixtures: DataFrame, topics: int
) -> tuple[Period, Period]:
    """Build the train and test periods, using each split's topic mixtures as article vectors."""
    return Period(train, as_catalogue(mixtures, "train", topics)), Period(
        test, as_catalogue(mixtures, "test", topics)
    )


def _fit_topic_periods(
    spark: SparkSession,
    corpus: str,
    logs: str,
    stop_words: str,
    form: FileFormat,
    settings: TopicSettings,
    output: str,
    topic_model: str | None,
) -> tuple[Period, Period]:
    def compute_mixtures() -> DataFrame:
        articles = read_corpus(spark, corpus, form)
        stop_words_df = files.read_list(spark, stop_words, "word")
        return learn_mixtures(articles, stop_words_df, settings, output, topic_model)

    mixtures, (train, test) = run_concurrently(
        spark, compute_mixtures, partial(read_logs, spark, logs, form)
    )
    return build_topic_periods(train, test, mixtures, settings.topics)


def content_hot_recommend(
    spark: SparkSession,
    *,
    corpus: str,
    logs: str,
    stop_words: str,
    output: str,
    topic_model: str | None = None,
    form: FileFormat = "plain",
    topics: int = TopicSettings.topics,
    iterations: int = TopicSettings.iterations,
    slate_size: int = SLATE_SIZE,
    hot_slots: int = HOT_SLOTS,
    seed: int = SEED,
) -> JobResult:
    """Build a slate of personalized and trending articles for each test request and report the hit rate.

    Loads `topic_model` if it exists, otherwise fits and saves it. Overwrites `slates` (CSV of user, time and article).
    """
    settings = TopicSettings(topics, iterations, seed=seed)
    train, test = _fit_topic_periods(
        spark, corpus, logs, stop_words, form, settings, output, topic_model
    )
    blended_slates = materialize(
        recommenders.recommend_blended(train, test, slate_size, hot_slots)
    )
    entries = slates.entries(blended_slates)
    entry_count, metrics = run_concurrently(
        spark,
        partial(files.RECOMMENDATIONS.write, entries, f"{output}/slates"),
        evaluation.hit_rate(test.reads, blended_slates).first,
    )
    return finalize_job(entries, output, slate_entries=entry_count, **metrics.asDict())


def learned_rank_recommend(
    spark: SparkSession,
    *,
    corpus: str,
    logs: str,
    negatives: str,
    stop_words: str,
    output: str,
    topic_model: str | None = None,
    form: FileFormat = "plain",
    topics: int = TopicSettings.topics,
    iterations: int = TopicSettings.iterations,
    list_length: int = SLATE_SIZE,
    seed: int = SEED,
) -> JobResult:
    """Fit the ranker on topic mixtures, rank fresh articles for each test request and report the hit rate.

    `negatives` is the CSV written by `negative-samples`. Loads `topic_model` if it exists, otherwise fits and
    saves it. Overwrites `ranker.json` and the `ranked_lists` table.
    """
    settings = TopicSettings(topics, iterations, seed=seed)
    train, test = _fit_topic_periods(
        spark, corpus, logs, stop_words, form, settings, output, topic_model
    )
    ranker = recommenders.fit_ranker(train, files.READ_LOG.scan(spark, negatives))
    ranker.save(spark, f"{output}/ranker.json")

    ranked_lists = materialize(
        recommenders.recommend_by_ranker(ranker, train, test, list_length)
    )
    ranked_entries, metrics = run_concurrently(
        spark,
        partial(
            tables.replace,
            explode_picks(ranked_lists, "probability"),
            f"{output}/ranked_lists",
        ),
        evaluation.hit_rate(test.reads, evaluation.as_id_lists(ranked_lists)).first,
    )
    return finalize_job(
        ranked_entries, output, training_loss=ranker.loss, **metrics.asDict()
    )


def keyword_recommend(
    spark: SparkSession,
    *,
    corpus: str,
    logs: str,
    output: str,
    form: FileFormat = "plain",
    list_length: int = keywords.RECOMMENDATIONS,
) -> JobResult:
    """Recommend test articles to returning users by keyword overlap and count the true positives.

    Overwrites the tables `article_keywords` (partitioned by `side`), `user_keywords`, `recommendations` and
    `true_positives`.
    """
    articles, (train, test) = run_concurrently(
        spark,
        partial(read_corpus, spark, corpus, form),
        partial(read_logs, spark, logs, form),
    )
    result = recommenders.recommend_by_keywords(articles, train, test, list_length)
    recommendations, *_ = run_concurrently(
        spark,
        partial(tables.replace, result.recommendations, f"{output}/recommendations"),
        partial(tables.replace, result.users, f"{output}/user_keywords"),
        partial(
            tables.replace_partitions,
            result.articles,
            f"{output}/article_keywords",
            "side",
            keep_others=False,
        ),
    )
    return JobResult(
        recommendations,
        evaluate_keyword_recommendations(recommendations, test, output).report,
    )


def evaluate_keyword_recommendations(
    recommendations: DataFrame, test: DataFrame, output: str
) -> JobResult:
    """Overwrite the `true_positives` table with per-user metrics and report the total true positives."""
    user_metrics = tables.replace(
        keywords.true_positives(recommendations, test), f"{output}/true_positives"
    )
    return finalize_job(
        user_metrics,
        output,
        true_positives=user_metrics.selectExpr(
            evaluation.total("true_positives")
        ).first()[0],
    )
