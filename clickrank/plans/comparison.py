"""Queries that compare recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, try_divide

from clickrank.core.ranking import collect_sorted_list
from clickrank.core.scratch import materialize, materialize_with_cleanup
from clickrank.defaults import SLATE_SIZE
from clickrank.jobs.recommending import build_topic_periods
from clickrank.jobs.topics import learn_mixtures
from clickrank.operators import dump, evaluation, recommenders
from clickrank.operators.corpus import filter_by_side
from clickrank.operators.popularity import with_previous_day_hot
from clickrank.operators.reads import get_distinct_requests
from clickrank.operators.topics import TopicSettings
from clickrank.plans import inputs
from clickrank.session import run_concurrently
from clickrank.sources.tables import load


def served_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external recommender's daily hit rate against the test reads in the click dump."""
    test_reads = filter_by_side(
        dump.filter_complete_rows(load(spark, data_dir, "click_dump")), "test"
    )
    return evaluation.daily_hit_rate_of_rows(
        test_reads, load(spark, data_dir, "served_recs")
    )


def recommender_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the top-five lists of the hot, keyword, topic and learned recommenders on the same test reads.

    `hit_rate` is computed over all test reads, and `read_coverage` is the fraction that received recommendations.
    `catalogue_coverage` is the fraction of articles in the test corpus or test reads that were recommended.
    Like the hot list, the learned ranker only uses counts from earlier days.
    """
    holdout = inputs.split_log(spark, data_dir)
    articles = inputs.load_corpus_articles(spark, data_dir)
    test_reads = materialize(holdout.test)
    settings = TopicSettings()

    def build_baseline_recs() -> dict[str, DataFrame]:
        hot_recs = with_previous_day_hot(
            get_distinct_requests(test_reads), test_reads, SLATE_SIZE
        ).withColumnRenamed("hot", "news_ids")
        ranked = recommenders.recommend_by_keywords(
            articles, holdout.train, test_reads, SLATE_SIZE
        ).recommendations
        keyword_recs = ranked.groupBy("user_id").agg(
            collect_sorted_list(["rank"], "news_id").alias("news_ids")
        )
        return {"hot": materialize(hot_recs), "keyword": materialize(keyword_recs)}

    def build_model_recs() -> dict[str, DataFrame]:
        stop_words = load(spark, data_dir, "stop_words")
        mixtures = learn_mixtures(
            articles, stop_words, settings, inputs.resolve_output_dir(spark, output)
        )
        periods = build_topic_periods(
            holdout.train, test_reads, mixtures, settings.topics
        )
        topic_recs, learned_recs = run_concurrently(
            spark,
            lambda: materialize_with_cleanup(
                spark, lambda: recommenders.recommend_by_content(*periods)
            ),
            lambda: materialize_with_cleanup(
                spark, lambda: recommenders.recommend_by_nightly_ranker(*periods)
            ),
        )
        return {
            "topic": evaluation.as_id_lists(topic_recs),
            "learned": evaluation.as_id_lists(learned_recs),
        }

    baseline_recs, model_recs = run_concurrently(
        spark, build_baseline_recs, build_model_recs
    )
    catalogue_ids = (
        filter_by_side(articles, "test")
        .select("news_id")
        .union(test_reads.select("news_id"))
    )
    coverage = try_divide(
        "articles_shown", catalogue_ids.agg(count_distinct("news_id")).scalar()
    )
    return evaluation.compare_recommenders(
        test_reads, baseline_recs | model_recs
    ).withColumn("catalogue_coverage", coverage)
