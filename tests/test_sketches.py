"""Test that sketch estimates match exact counts within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from clickrank.defaults import DAY, UTC_OFFSET
from clickrank.jobs.readership import estimate_readers
from clickrank.plans import reading
from tests.comparing import rows_of
from tests.odd_tables import numbered, write_table

PUBLISH_TIMES = {
    article: None if article % 5 == 4 else article * 9 for article in range(20_000)
}


def to_local_date(time: int) -> date:
    return date(1970, 1, 1) + timedelta((time + UTC_OFFSET) // DAY)


@pytest.fixture(scope="module")
def reads() -> list[tuple]:
    """Generate reads whose daily article and reader counts exceed sketch capacity, plus a day with a single read."""
    rng = random.Random(8)
    articles = (int(30_000 * rng.random() ** 8) for _ in range(60_000))
    return [
        (rng.randrange(25_000), article, rng.randrange(2 * DAY)) for article in articles
    ] + [(-1, 0, 9 * DAY)]


@pytest.fixture(scope="module")
def busy_dir(reads, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("busy")
    write_table(data_dir, "read_log", numbered(reads))
    write_table(
        data_dir,
        "article_vectors",
        [(article, time, None) for article, time in PUBLISH_TIMES.items()],
    )
    return str(data_dir)


def test_daily_cumulative_and_date_range_reader_estimates(
    spark, reads, busy_dir, tmp_path
):
    users_by_article_day = defaultdict(lambda: defaultdict(list))
    for user, article, time in reads:
        users_by_article_day[article][to_local_date(time)].append(user)

    def approx_reader_count(article: int, first_day: date, last_day: date):
        readers = {
            user
            for day, users in users_by_article_day[article].items()
            if first_day <= day <= last_day
            for user in users
        }
        return pytest.approx(len(readers), rel=0.05, abs=1)

    rows = rows_of(reading.approx_article_readers(spark, busy_dir, str(tmp_path)))
    assert len(rows) == sum(map(len, users_by_article_day.values()))
    for article, day, read_count, daily_readers, cumulative_readers in rows:
        assert read_count == len(users_by_article_day[article][day])
        assert daily_readers == approx_reader_count(
            article, day, day
        ) and cumulative_readers == approx_reader_count(article, date.min, day)

    first_day = to_local_date(DAY)
    last_day = to_local_date(2 * DAY)
    output_dir = str(tmp_path)
    range_rows = rows_of(
        estimate_readers(
            spark,
            summaries=output_dir,
            first_day=first_day,
            last_day=last_day,
            output=output_dir,
        ).rows
    )
    assert range_rows and all(
        readers == approx_reader_count(article, first_day, last_day)
        for article, _, readers in range_rows
    )


def test_heavy_hitters(spark, reads, busy_dir):
    daily_totals = Counter(to_local_date(time) for _, _, time in reads)
    exact_counts = Counter((to_local_date(time), article) for _, article, time in reads)
    estimates = {
        row[:2]: row[2:]
        for row in rows_of(reading.approx_hot_articles(spark, busy_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    } <= estimates.keys()
    for key, (total, estimate) in estimates.items():
        assert total == daily_totals[key[0]] and exact_counts[
            key
        ] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_age_quantiles(spark, reads, busy_dir):
    ages_by_day = defaultdict(list)
    for _, article, time in reads:
        if PUBLISH_TIMES.get(article) is not None:
            ages_by_day[to_local_date(time)].append(time - PUBLISH_TIMES[article])
    rows = rows_of(reading.approx_read_age_quantiles(spark, busy_dir))
    assert {row[:2] for row in rows} == {
        (day, pct) for day in ages_by_day for pct in (25, 50, 75, 90, 99)
    }
    for day, pct, count, age in rows:
        sorted_ages = sorted(ages_by_day[day])
        target_rank = pct * count / 100
        tolerance = 0.001 * count + 1
        assert count == len(sorted_ages) and age in sorted_ages
        assert (
            bisect_left(sorted_ages, age) + 1 - tolerance
            <= target_rank
            <= bisect_right(sorted_ages, age) + tolerance
        )
