"""Pure Python reference implementation of the read log and the content recommender, using brute-force scoring."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from tests.odd_tables import read_table_rows

SPLIT_TIMESTAMP = 1395331140
FRESHNESS_WINDOW_SECONDS = 432000
ONE_DAY = timedelta(1)


def to_local_date(epoch_seconds: int) -> date:
    """Convert epoch seconds to a date in UTC+8."""
    return date(1970, 1, 1) + timedelta((epoch_seconds + 8 * 3600) // 86400)


def get_split(epoch_seconds: int) -> str:
    return "train" if epoch_seconds < SPLIT_TIMESTAMP else "test"


def group_by_key(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def leading(scores: dict, k: int) -> list:
    """Return the top `k` keys by score, breaking ties by ascending key."""
    return sorted(scores, key=lambda key: (-scores[key], key))[:k]


def with_hit_rate(*row: object) -> tuple:
    """Append the hit rate to a row whose last two values are the attempt and hit counts."""
    return *row, row[-1] / row[-2] if row[-2] else None


class Read(NamedTuple):
    line: int
    user: int
    article: int
    time: int

    @property
    def day(self) -> date:
        return to_local_date(self.time)


def daily_counts(reads: Iterable[Read]) -> dict[date, Counter]:
    counts = defaultdict(Counter)
    for read in reads:
        counts[read.day][read.article] += 1
    return counts


def get_consecutive_read_pairs(reads: Iterable[Read]) -> list[tuple[Read, Read]]:
    """Return all pairs of consecutive reads by the same user."""
    return [
        pair
        for user_reads in group_by_key(reads, lambda read: read.user).values()
        for pair in pairwise(user_reads)
    ]


class ReadLog:
    """A dataset's time-ordered reads, split into train, test and new-user sets, and its valid article vectors."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.reads = sorted(
            map(Read._make, read_table_rows(data_dir, "read_log")),
            key=lambda read: (read.time, read.line),
        )
        self.train = [read for read in self.reads if read.time < SPLIT_TIMESTAMP]
        self.train_of = group_by_key(self.train, lambda read: read.user)
        self.test = [
            read
            for read in self.reads
            if read.time >= SPLIT_TIMESTAMP and read.user in self.train_of
        ]
        self.of_new_users = [
            read for read in self.reads if read.user not in self.train_of
        ]
        vector_rows = read_table_rows(data_dir, "article_vectors")
        self.published = {
            article: time for article, time, _ in vector_rows if time is not None
        }
        self.vectors = {
            article: vector
            for article, _, vector in vector_rows
            if len(vector or ()) == 8
            and all(value is not None and math.isfinite(value) for value in vector)
        }

    def profile(self, reads: Iterable[Read]) -> list[float]:
        """Return the mean article vector over `reads`, or an empty list if none has a vector."""
        vectors = [
            self.vectors[read.article] for read in reads if read.article in self.vectors
        ]
        return [sum(values) / len(vectors) for values in zip(*vectors)]

    def top_five(self, profile: list[float], time: int) -> list[int]:
        scores = {}
        for article in self.vectors.keys() & self.published.keys():
            vector = self.vectors[article]
            age = time - self.published[article]
            if 0 < age < FRESHNESS_WINDOW_SECONDS and any(profile) and any(vector):
                cosine = (
                    math.sumprod(profile, vector)
                    / math.hypot(*profile)
                    / math.hypot(*vector)
                )
                scores[article] = round(cosine - age / FRESHNESS_WINDOW_SECONDS, 9)
        return [article for article in leading(scores, 5) if scores[article] > 0]
