"""Offline recommenders that take train and test reads and return recommendations for the test requests."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from clickrank.core.joins import union_by_name
from clickrank.core.scratch import materialize, scope
from clickrank.defaults import HOT_SLOTS, SEED, SLATE_SIZE
from clickrank.operators import content, evaluation, keywords, sampling, slates
from clickrank.operators.corpus import filter_by_side
from clickrank.operators.features import (
    FEATURES,
    with_features,
    with_features_of_steps,
    with_nightly_features,
)
from clickrank.operators.profiles import Catalogue, build_mean_profiles
from clickrank.operators.ranked_search import rank_with_each
from clickrank.operators.ranker import Ranker
from clickrank.operators.reads import filter_by_users
from clickrank.operators.transitions import in_context
from clickrank.session import run_concurrently


@dataclass(frozen=True)
class Period:
    """The reads of the train or test period, and the article catalogue as of that period."""

    reads: DataFrame
    catalogue: Catalogue


def recommend_by_content(
    train: Period, test: Period, k: int = SLATE_SIZE, ids_only: bool = False
) -> DataFrame:
    """Recommend fresh articles similar to those the user read in the train period.

    Returns `user_id, read_time, picks`, with `news_ids` instead of `picks` if `ids_only` is set.
    """
    profiled_requests = content.build_profiled_requests(
        train.reads, test.reads, train.catalogue
    )
    return content.top_k_fresh_articles(
        profiled_requests, test.catalogue, k, ids_only=ids_only
    )


def recommend_blended(
    train: Period, test: Period, size: int = SLATE_SIZE, hot_slots: int = HOT_SLOTS
) -> DataFrame:
    """Blend content-based recommendations with the previous day's hot articles. See `slates.blend` for the schema."""
    return slates.blend(
        recommend_by_content(train, test, size), test.reads, size, hot_slots
    )


def _label_examples(
    reads: DataFrame, negatives: DataFrame | None, seed: int
) -> DataFrame:
    if negatives is None:
        negatives = sampling.as_log(sampling.draw_negatives(reads, seed))
    return union_by_name(
        [reads.selectExpr("*", "1 AS label"), negatives.selectExpr("*", "0 AS label")]
    )


def build_training_examples(
    train: Period, negatives: DataFrame | None = None, seed: int = SEED
) -> DataFrame:
    """Return the train reads and a log of negatives with labels and raw features. Negatives are sampled if omitted."""
    if negatives is None:
        return sample_training_examples(in_context(train.reads), train.catalogue, seed)
    return with_features(
        _label_examples(train.reads, negatives, seed), train.reads, train.catalogue
    )


def sample_training_examples(
    log: DataFrame, catalogue: Catalogue, seed: int = SEED
) -> DataFrame:
    """Build training examples from an `in_context` log. Each negative inherits the previous article of its read."""
    reads = log.drop("prev_news_id", "prev_time").withColumnRenamed(
        "context_id", "prev_news_id"
    )
    negatives = sampling.as_log(sampling.draw_negatives(reads, seed), "prev_news_id")
    return with_features_of_steps(
        _label_examples(reads, negatives, seed), log, catalogue
    ).drop("prev_news_id")


def fit_ranker(
    train: Period, negatives: DataFrame | None = None, seed: int = SEED
) -> Ranker:
    """Fit a ranker to distinguish train reads from negative samples."""
    with scope():
        return Ranker.fit(
            materialize(
                build_training_examples(train, negatives, seed).select(
                    "label", *FEATURES
                )
            )
        )


def recommend_by_ranker(
    ranker: Ranker, train: Period, test: Period, k: int = SLATE_SIZE
) -> DataFrame:
    """Return `user_id, read_time, picks` with the top `k` fresh articles by predicted probability."""
    profiles = build_mean_profiles(train.reads, train.catalogue)
    return rank_with_each({"picks": ranker}, test.reads, profiles, test.catalogue, k)


def recommend_by_nightly_ranker(
    train: Period, test: Period, k: int = SLATE_SIZE, seed: int = SEED
) -> DataFrame:
    """Point-in-time version of `recommend_by_ranker`, without leakage from same-day or later reads.

    The ranker is fitted on the train period and uses counts and transitions that are refreshed nightly. The
    user's previous article is the only real-time input.
    """
    with scope():
        examples = with_nightly_features(
            _label_examples(train.reads, None, seed), train.reads, train.catalogue
        )
        ranker = Ranker.fit(materialize(examples.select("label", *FEATURES)))
    profiles = build_mean_profiles(train.reads, train.catalogue)
    return rank_with_each(
        {"picks": ranker}, test.reads, profiles, test.catalogue, k, history=train.reads
    )


def run_feature_ablation(train: Period, test: Period, seed: int = SEED) -> DataFrame:
    """Compute the ranker's hit rate with all features and with each feature dropped in turn."""
    examples = materialize(
        build_training_examples(train, seed=seed).select("label", *FEATURES)
    )
    feature_sets = {
        dropped: [name for name in FEATURES if name != dropped]
        for dropped in ("none", *FEATURES)
    }
    rankers = run_concurrently(
        examples.sparkSession,
        *(partial(Ranker.fit, examples, names) for names in feature_sets.values())
    )
    profiles = build_mean_profiles(train.reads, train.catalogue)
    recommendations = rank_with_each(
        dict(zip(feature_sets, rankers)), test.reads, profiles, test.catalogue
    )
    return evaluation.hit_rates(
        test.reads, recommendations, list(feature_sets), "dropped"
    )


@dataclass(frozen=True)
class KeywordResult:
    """Article keywords, test user keywords, and recommendations with a `was_read` flag."""

    articles: DataFrame
    users: DataFrame
    recommendations: DataFrame


def recommend_by_keywords(
    articles: DataFrame,
    train: DataFrame,
    test: DataFrame,
    k: int = keywords.RECOMMENDATIONS,
) -> KeywordResult:
    """Recommend test articles to each user with test reads, based on the keywords of their train reads."""
    article_keywords = materialize(keywords.extract_article_keywords(articles))
    user_keywords = materialize(
        keywords.extract_user_keywords(
            filter_by_users(train, test), filter_by_side(article_keywords, "train")
        )
    )
    recommendations = keywords.recommend(
        user_keywords, filter_by_side(article_keywords, "test"), k
    )
    return KeywordResult(
        article_keywords, user_keywords, keywords.mark_read(recommendations, test)
    )
