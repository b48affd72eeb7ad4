"""Test model selection: topic count by coherence, and ranker regularization by time-series cross-validation."""

import math
import random
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from clickrank.jobs.topics import choose_by_coherence
from clickrank.operators import coherence
from clickrank.operators.topics import TopicModel, TopicSettings
from tests.comparing import assert_rows, rows_of
from tests.odd_tables import numbered

TOPIC_TERMS_SCHEMA = "topics int, topic int, terms array<string>"


def reference_coherence(terms: list[str], texts: list[str | None]) -> float:
    token_sets = [set((text or "").lower().split()) for text in texts]

    def compute_npmi(*pair: str) -> float:
        count_a, count_b, count_ab = (
            sum(tokens.issuperset(subset) for tokens in token_sets)
            for subset in (pair[:1], pair[1:], pair)
        )
        return (
            -1
            if not count_ab
            else (
                1
                if count_ab == len(token_sets)
                else math.log(count_ab * len(token_sets) / (count_a * count_b))
                / math.log(len(token_sets) / count_ab)
            )
        )

    return fmean(compute_npmi(*pair) for pair in combinations(terms, 2))


def test_coherence_matches_hand_computed_scores_and_ties_prefer_fewer_topics(frame):
    held_out_df = frame(
        [("a b c",), ("A\tb  b",), ("a b d c",), ("b a d",)], "words string"
    )
    topic_terms = [
        (2, 0, ["a", "b"]),
        (2, 1, ["d", "c", "never"]),
        (3, 0, ["d", "c", "never"]),
        (3, 1, ["b", "a"]),
    ]
    scores_df = coherence.score_topics(
        frame([*topic_terms, (4, 0, ["a"])], TOPIC_TERMS_SCHEMA), held_out_df
    )
    assert_rows(
        scores_df,
        [
            (*row, 4, 1.0 if "a" in row[2] else -2 / 3, 1 / 6, row[0] == 2)
            for row in topic_terms
        ],
    )
    empty_corpus_scores_df = coherence.score_topics(
        frame(topic_terms[:1], TOPIC_TERMS_SCHEMA), frame([], "words string")
    )
    assert_rows(empty_corpus_scores_df, [(*topic_terms[0], 0, -1.0, -1.0, True)])


def test_selects_and_saves_model_with_true_topic_count(
    spark, frame, tmp_path, monkeypatch
):
    rng = random.Random(0)
    texts = [
        " ".join(f"t{news_id % 3}w{word}" for word in rng.sample(range(10), 8))
        for news_id in range(240)
    ]
    rows = [
        ("train" if news_id < 150 else "test", news_id, text, 0)
        for news_id, text in enumerate([*texts, None])
    ]
    articles_df = frame(
        numbered([*rows, ("test", 0, "t0w1 t1w1 t2w1", 0)]), "news_corpus"
    )
    args = (
        articles_df,
        frame([], "stop_words"),
        str(tmp_path),
        (2, 3, 6),
        TopicSettings(iterations=15),
    )
    result = choose_by_coherence(*args)
    scores = rows_of(result.rows)
    for (
        num_topics,
        _,
        terms,
        held_out_count,
        topic_coherence,
        model_coherence,
        is_selected,
    ) in scores:
        assert (len(terms), held_out_count, is_selected) == (10, 91, num_topics == 3)
        assert topic_coherence == pytest.approx(
            reference_coherence(terms, [*texts[150:], None])
        )
        assert model_coherence == pytest.approx(
            fmean(row[4] for row in scores if row[0] == num_topics)
        )
    saved_model = TopicModel.load(spark, str(tmp_path / "topic_model"))
    assert (
        len(scores),
        result.report["topics"],
        saved_model.settings.topics,
        len(saved_model.vocabulary.terms),
    ) == (11, 3, 3, 30)
    monkeypatch.setattr(TopicModel, "fit", None)
    assert_rows(choose_by_coherence(*args).rows, scores)
