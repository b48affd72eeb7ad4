"""Keyword recommender queries."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.core.scratch import materialize, scope
from clickrank.jobs import recommending as jobs
from clickrank.operators import keywords, recommenders
from clickrank.operators.corpus import filter_by_side
from clickrank.plans import inputs
from clickrank.sources import tables


def article_keywords(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract each article's top 20 TF-IDF keywords and write them to `article_keywords`, partitioned by `side`."""
    path = f"{inputs.resolve_output_dir(spark, output)}/article_keywords"
    with scope():
        top_keywords = keywords.extract_article_keywords(
            inputs.load_corpus_articles(spark, data_dir)
        )
        return tables.replace_partitions(top_keywords, path, "side", keep_others=False)


def user_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten highest-weighted keywords from the train articles they read."""
    train_keywords = materialize(
        keywords.extract_article_keywords(
            filter_by_side(inputs.load_corpus_articles(spark, data_dir), "train")
        )
    )
    return keywords.extract_user_keywords(
        inputs.split_log(spark, data_dir).train, train_keywords
    )


def keyword_recommend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend 20 test articles per returning user by keyword overlap, flagging those the user read."""
    input_args = inputs.prepare_input_files(spark, data_dir)
    return jobs.keyword_recommend(
        spark, **input_args, output=inputs.resolve_output_dir(spark, output)
    ).rows


def keyword_true_positives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute keyword true positives, precision and recall per returning user, and report total true positives."""
    holdout = inputs.split_log(spark, data_dir, store_test=True)
    result = recommenders.recommend_by_keywords(
        inputs.load_corpus_articles(spark, data_dir), holdout.train, holdout.test
    )
    return jobs.evaluate_keyword_recommendations(
        result.recommendations, holdout.test, inputs.resolve_output_dir(spark, output)
    ).rows
