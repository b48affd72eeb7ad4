"""Tests for topic model output shape, fit quality and reuse of saved models."""

import math
import random
from itertools import combinations
from statistics import mean

import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel

from clickrank.core import storage
from clickrank.jobs.topics import compare_topic_counts
from clickrank.operators import topics
from clickrank.operators.topics import TermCounts, TopicModel, TopicSettings
from clickrank.plans import inputs, text
from clickrank.plans.text_sql import COUNT_VECTORS
from clickrank.sources.tables import load
from tests.comparing import assert_rows, read_job_report, rows_of, run_sql
from tests.failures import Stop, fail_once
from tests.odd_tables import numbered, write_table


def refuse_to_fit(*_):
    raise AssertionError("A saved model was fitted again.")


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory) -> str:
    """Write a corpus where each article samples ten words from one of three topics with disjoint vocabularies."""
    rng = random.Random(6)
    data_dir = tmp_path_factory.mktemp("themed")
    texts = [
        " ".join(f"{'abc'[i % 3]}{word_id}" for word_id in rng.sample(range(14), 10))
        + " THE"
        for i in range(90)
    ]
    write_table(
        data_dir,
        "news_corpus",
        numbered(("train", i, words, 0) for i, words in enumerate([*texts, None, ""])),
    )
    write_table(data_dir, "stop_words", [("The",)])
    return str(data_dir)


def test_article_topics_groups_similar_articles_and_reuses_saved_model(
    spark, medium_dir, tmp_path, monkeypatch
):
    rows = rows_of(text.article_topics(spark, medium_dir, str(tmp_path)))
    counts = {
        row[:2]: dict(zip(*row[2:]))
        for row in rows_of(run_sql(medium_dir, COUNT_VECTORS))
    }
    assert {row[:2]: row[2] for row in rows} == {
        key: sum(term_counts.values()) for key, term_counts in counts.items()
    }
    assert all(
        len(mixture) == 4
        and min(mixture) >= 0
        and sum(mixture) == pytest.approx(min(num_tokens, 1))
        for *_, num_tokens, mixture in rows
    )

    train = [
        (row[3].index(max(row[3])), counts[row[:2]].keys())
        for row in rows
        if row[0] == "train"
    ]
    overlaps = [(a[0] == b[0], len(a[1] & b[1])) for a, b in combinations(train, 2)]
    assert mean(overlap for same_topic, overlap in overlaps if same_topic) > mean(
        overlap for same_topic, overlap in overlaps if not same_topic
    )

    monkeypatch.setattr(TopicModel, "fit", refuse_to_fit)
    assert_rows(text.article_topics(spark, medium_dir, str(tmp_path)), rows)


def test_exploration_recovers_ground_truth_topics(spark, themed_dir, tmp_path):
    rows = sorted(rows_of(text.topic_exploration(spark, themed_dir, str(tmp_path))))
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(6) for rank in range(1, 11)
    ]
    topic_prefixes = []
    for start in range(0, 60, 10):
        _, _, terms, weights = zip(*rows[start : start + 10])
        assert (
            len(set(terms)) == 10
            and list(weights) == sorted(weights, reverse=True)
            and 0 < sum(weights) <= 1
        )
        topic_prefixes.append({term[0] for term in terms})
    assert all({prefix} in topic_prefixes for prefix in "abc")
    assert 0 < read_job_report(tmp_path)["log_perplexity"] < math.log(42)
    assert spark.read.parquet(str(tmp_path / "mixtures")).count() == 92


def test_sweep_reuses_saved_models_and_load_rejects_partial_overwrite(
    spark, themed_dir, tmp_path, monkeypatch
):
    articles_df = inputs.load_corpus_articles(spark, themed_dir)
    stop_words_df = load(spark, themed_dir, "stop_words")
    rows = rows_of(
        compare_topic_counts(
            articles_df,
            stop_words_df,
            str(tmp_path),
            settings=TopicSettings(iterations=5),
        )
    )
    assert [row[:3] for row in rows] == [(4, 42, 900), (6, 42, 900), (8, 42, 900)]
    assert all(
        likelihood < 0 and perplexity == -likelihood / 900
        for *_, likelihood, perplexity in rows
    )
    monkeypatch.setattr(TopicModel, "fit", refuse_to_fit)
    assert_rows(text.topic_count_sweep(spark, themed_dir, str(tmp_path)), rows)

    fail_once(monkeypatch, storage, "write_json")
    with pytest.raises(Stop):
        TopicModel.load(spark, f"{tmp_path}/topics_6").save(
            spark, f"{tmp_path}/topics_4"
        )
    with pytest.raises(ValueError, match="partly replaced"):
        TopicModel.load(spark, f"{tmp_path}/topics_4")


def test_model_is_independent_of_shuffle_partitions_and_persists_settings(
    spark, themed_dir, tmp_path, configure
):
    articles_df = inputs.load_corpus_articles(spark, themed_dir)
    stop_words_df = load(spark, themed_dir, "stop_words")
    settings = TopicSettings(iterations=3, partitions=2)
    top_terms_dfs = []
    for shuffle_partitions in (1, 7):
        configure("spark.sql.shuffle.partitions", shuffle_partitions)
        model = TopicModel.fit(TermCounts.of(articles_df, stop_words_df), settings)
        top_terms_dfs.append(model.top_terms(spark))
    assert_rows(top_terms_dfs[0], rows_of(top_terms_dfs[1]))
    model.save(spark, str(tmp_path))
    assert TopicModel.load(spark, str(tmp_path)).settings == settings


def test_batched_fit_approximates_mllib_fit(spark, themed_dir, tmp_path, monkeypatch):
    counts = TermCounts.of(
        inputs.load_corpus_articles(spark, themed_dir),
        load(spark, themed_dir, "stop_words"),
    )
    settings = TopicSettings(iterations=40, partitions=2)
    original_fit = LDA._fit
    mllib_iterations = []
    mllib_model = TopicModel.fit(counts, settings)

    def spy_on_fit(estimator: LDA, vectors_df):
        mllib_iterations.append(estimator.getMaxIter())
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(LDA, "_fit", spy_on_fit)
    monkeypatch.setattr(
        topics, "_BATCHED_TOKENS", counts.vocabulary.tokens, raising=False
    )
    TopicModel.fit(counts, settings).save(spark, str(tmp_path))
    batched_model = TopicModel.load(spark, str(tmp_path))
    assert not any(mllib_iterations) and batched_model.lda.getMaxIter() == 40
    assert batched_model.quality(counts) == pytest.approx(
        mllib_model.quality(counts), rel=0.03
    )
    batched_totals, mllib_totals = (
        model.lda.topicsMatrix().toArray().sum(axis=1)
        for model in (batched_model, mllib_model)
    )
    assert batched_totals == pytest.approx(
        mllib_totals, rel=0.2
    ) and batched_totals.sum() == pytest.approx(mllib_totals.sum(), rel=0.04)


def test_batched_log_likelihood_matches_mllib(spark, medium_dir, monkeypatch):
    counts = TermCounts.of(
        inputs.load_corpus_articles(spark, medium_dir),
        load(spark, medium_dir, "stop_words"),
    )
    model = TopicModel.fit(counts, TopicSettings(topics=6, iterations=10, partitions=3))
    mllib_quality = model.quality(counts)
    monkeypatch.setattr(topics, "_BATCHED_TOKENS", counts.vocabulary.tokens)
    monkeypatch.setattr(
        LocalLDAModel,
        "logLikelihood",
        lambda *_: pytest.fail("Articles were judged one by one."),
    )
    assert model.quality(counts) == pytest.approx(mllib_quality, rel=2e-4)


def test_empty_vocabulary_yields_no_topics(spark, tmp_path):
    write_table(
        tmp_path, "news_corpus", [(1, "train", 1, "alone", 0), (2, "test", 2, None, 0)]
    )
    write_table(tmp_path, "stop_words", [])
    assert_rows(
        text.article_topics(spark, str(tmp_path)),
        [("train", 1, 0, [0.0] * 4), ("test", 2, 0, [0.0] * 4)],
    )
    assert text.topic_exploration(spark, str(tmp_path)).isEmpty()
    assert text.topic_count_sweep(spark, str(tmp_path)).isEmpty()
