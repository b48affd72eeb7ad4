"""Content-based recommender queries: user profiles, candidates, slates and hit rates."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.core.joins import lookup_join
from clickrank.core.ranking import explode_picks
from clickrank.core.scratch import materialize_with_cleanup
from clickrank.functions.times import read_day
from clickrank.jobs import recommending as jobs
from clickrank.jobs.result import finalize_job
from clickrank.operators import (
    content,
    evaluation,
    freshness,
    profiles,
    recommenders,
    slates,
)
from clickrank.operators.content_regions import approximate_top_k_fresh_articles
from clickrank.operators.corpus import filter_by_side
from clickrank.operators.reads import get_distinct_requests
from clickrank.plans import inputs
from clickrank.sources import files, tables
from clickrank.sources.tables import load

LONGEST_LIST = 20


def user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each user's mean article vector over the train period and write it to the `profiles` table."""
    mean_profiles = profiles.build_mean_profiles(
        inputs.split_log(spark, data_dir).train, inputs.catalogue(spark, data_dir)
    )
    return tables.replace(
        mean_profiles, f"{inputs.resolve_output_dir(spark, output)}/profiles"
    )


def candidate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fresh candidates for each test request and flag whether they include an article that was read."""
    articles = filter_by_side(inputs.load_corpus_articles(spark, data_dir), "test")
    return freshness.count_candidates(inputs.split_log(spark, data_dir).test, articles)


def freshness_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scoring cost and candidate recall for freshness windows of one to ten days."""
    articles = filter_by_side(inputs.load_corpus_articles(spark, data_dir), "test")
    return freshness.evaluate_freshness_windows(
        inputs.split_log(spark, data_dir).test, articles
    )


def content_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five fresh articles per test request, ranked by profile similarity with age decay."""
    return explode_picks(
        recommenders.recommend_by_content(*inputs.load_periods(spark, data_dir))
    )


def approx_content_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `content_top_five` at a per-request cost that scales with the square root of the catalogue size."""
    holdout = inputs.split_log(spark, data_dir)
    catalogue = inputs.catalogue(spark, data_dir)
    profiled_requests = content.build_profiled_requests(
        holdout.train, holdout.test, catalogue
    )
    return explode_picks(approximate_top_k_fresh_articles(profiled_requests, catalogue))


def blended_slates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a slate of three personalised and two hot articles per test request and write it to `slates` as CSV."""
    entries = slates.entries(
        materialize_with_cleanup(
            spark,
            lambda: recommenders.recommend_blended(
                *inputs.load_periods(spark, data_dir)
            ),
        )
    )
    files.RECOMMENDATIONS.write(
        entries, f"{inputs.resolve_output_dir(spark, output)}/slates"
    )
    return entries.drop("score")


def content_hot_recommend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build blended slates using topic mixtures learned from the corpus."""
    return jobs.content_hot_recommend(
        spark,
        **inputs.prepare_input_files(spark, data_dir),
        stop_words=inputs.stop_word_file(spark, data_dir),
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def new_user_hot_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the previous day's five hot articles for each read by a cold-start user (no train history)."""
    return slates.build_hot_slates(
        inputs.split_log(spark, data_dir).new_users, load(spark, data_dir, "read_log")
    )


def slate_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of the blended slates on the test reads."""
    train, test = inputs.load_periods(spark, data_dir, store_test=True)
    return evaluation.hit_rate(test.reads, recommenders.recommend_blended(train, test))


def hot_baseline_hit_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the daily hit rate of the previous day's two hot articles and write the totals to the report."""
    output_dir = inputs.resolve_output_dir(spark, output)
    daily_hit_rates = tables.replace(
        evaluation.evaluate_hot_baseline(inputs.split_log(spark, data_dir).test),
        f"{output_dir}/hit_rates",
    )
    totals = daily_hit_rates.selectExpr(
        *(f"{evaluation.total(name)} AS {name}" for name in ("hits", "test_reads"))
    ).first()
    return finalize_job(daily_hit_rates, output_dir, **totals.asDict()).rows


def slate_mix_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate for every split of the five slots between personalised and hot articles."""
    train, test = inputs.load_periods(spark, data_dir, store_test=True)
    return evaluation.evaluate_slate_mixes(
        test.reads, recommenders.recommend_by_content(train, test)
    )


def list_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content recommender's hit rate and catalogue coverage for list lengths from 1 to 20."""
    train, test = inputs.load_periods(spark, data_dir, store_test=True)
    recommendations = recommenders.recommend_by_content(
        train, test, LONGEST_LIST, ids_only=True
    )
    return evaluation.evaluate_list_lengths(test.reads, recommendations, LONGEST_LIST)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the content recommender's daily hit rate over the full log, refreshing profiles nightly."""
    read_log = load(spark, data_dir, "read_log")
    catalogue = inputs.catalogue(spark, data_dir)
    day_col = read_day()
    requests = get_distinct_requests(read_log).withColumn("read_day", day_col)
    profiled_requests = lookup_join(
        requests,
        profiles.build_nightly_profiles(read_log, catalogue),
        ["user_id", "read_day"],
    )
    recommendations = evaluation.as_id_lists(
        content.top_k_fresh_articles(profiled_requests, catalogue)
    )
    return evaluation.hit_rate(
        read_log, recommendations, by=[day_col]
    ).withColumnRenamed("test_reads", "day_reads")
