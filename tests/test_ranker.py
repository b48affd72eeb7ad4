"""Test negative sampling, the fitted ranker, and ranker search against brute-force scoring."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from clickrank.core.scratch import materialize
from clickrank.defaults import DAY, SPLIT_TIME, UTC_OFFSET
from clickrank.operators.profiles import build_mean_profiles
from clickrank.plans import preparation
from tests.comparing import assert_rows, rows_of
from tests.odd_tables import read_table_rows, write_table


class ReferenceFeatures:
    """Reference implementation of the ranker's features, computed directly from their definitions."""

    def __init__(self, reads: list[tuple], articles: list[tuple]):
        self.published = {article: time or 0 for article, time, _ in articles}
        valid_articles = [
            row for row in articles if len(row[2] or ()) == 8 and None not in row[2]
        ]
        self.vectors = {
            article: np.array(vec)
            for article, _, vec in valid_articles
            if np.isfinite(vec).all()
        }
        self.totals = Counter(article for _, _, article, _ in reads)
        self.daily = Counter(
            (article, (time + UTC_OFFSET) // DAY) for _, _, article, time in reads
        )
        histories = {}
        self.steps = Counter()
        self.previous = {}
        self.profiles = {}
        for _, user, article, time in sorted(
            reads, key=lambda read: (read[3], read[0])
        ):
            history = histories.setdefault(user, [])
            self.previous.setdefault((user, time), history[-1] if history else None)
            history.append(article)
        for user, history in histories.items():
            self.steps.update(pairwise(history))
            self.profiles[user] = np.mean(
                [self.vectors[a] for a in history if a in self.vectors] or [0.125],
                axis=0,
            )

    def features(self, user: int, time: int, article: int) -> np.ndarray:
        prev_article = self.previous[user, time]
        return np.array(
            [
                self.totals[article],
                self.daily[article, (time + UTC_OFFSET) // DAY],
                np.linalg.norm(
                    self.profiles[user] - self.vectors.get(article, np.full(8, 0.125))
                ),
                (time - self.published.get(article, 0)) / 3600,
                self.steps[prev_article, article] / max(self.totals[prev_article], 1),
            ]
        )


def test_negative_samples_are_popularity_weighted_and_exclude_the_positive(
    spark, odd_dir, tmp_path
):
    train_reads = [
        read for read in read_table_rows(odd_dir, "read_log") if read[3] < SPLIT_TIME
    ]
    samples = rows_of(preparation.negative_samples(spark, odd_dir, str(tmp_path)))
    assert sorted(sample[:4] for sample in samples) == sorted(train_reads)
    assert all(sample[2] != sample[4] for sample in samples)
    read_counts = Counter(read[2] for read in train_reads)
    negative_counts = Counter(sample[4] for sample in samples)
    assert negative_counts.keys() <= read_counts.keys()
    for article, count in read_counts.items():
        expected = sum(
            count * other_count / (len(train_reads) - other_count)
            for other_article, other_count in read_counts.items()
            if other_article != article
        )
        assert abs(negative_counts[article] - expected) <= 4 * math.sqrt(expected) + 4
    expected_lines = [
        (f"{user},{negative},{time}",) for _, user, _, time, negative in samples
    ]
    assert_rows(spark.read.text(str(tmp_path / "negatives")), expected_lines)
