"""Compare queries on the raw click dump with pure Python reference implementations, using edge-case data."""

from collections import namedtuple

import pytest

from clickrank.plans import comparison, preparation, reading
from tests.comparing import assert_rows
from tests.odd_tables import read_table_rows
from tests.plain_log import (
    SPLIT_TIMESTAMP,
    to_local_date,
    group_by_key,
    get_split,
    with_hit_rate,
)

Click = namedtuple("Click", "line user article time title content published")


def has_missing_values(*values: object) -> bool:
    return None in values or "" in values


@pytest.fixture(scope="module")
def dump(odd_dir) -> list[Click]:
    return sorted(map(Click._make, read_table_rows(odd_dir, "click_dump")))


@pytest.fixture(scope="module")
def clicks(dump) -> list[Click]:
    return [click for click in dump if not has_missing_values(*click)]


def test_prepare_read_logs(spark, odd_dir, clicks):
    train_users = {click.user for click in clicks if click.time < SPLIT_TIMESTAMP}

    def get_log_name(click: Click) -> str:
        return (
            "train"
            if click.time < SPLIT_TIMESTAMP
            else "test_old" if click.user in train_users else "test_new"
        )

    expected = [
        (click.line, get_log_name(click), click.user, click.article, click.time)
        for click in clicks
    ]
    assert_rows(preparation.prepare_read_logs(spark, odd_dir), expected)


def test_dump_audit(spark, odd_dir, dump):
    expected = []
    for split, rows in group_by_key(
        dump, lambda row: "unknown" if row.time is None else get_split(row.time)
    ).items():
        missing_flags = [
            (
                has_missing_values(row.user, row.article),
                has_missing_values(row.title, row.content),
                has_missing_values(row.published),
            )
            for row in rows
        ]
        complete_rows = [row for row in rows if not has_missing_values(*row)]
        distinct_counts = (
            len({getattr(row, name) for row in complete_rows})
            for name in ("user", "article", "title")
        )
        duplicate_count = len(complete_rows) - len(
            {(row.user, row.article, row.time) for row in complete_rows}
        )
        expected.append(
            (
                split,
                len(rows),
                *map(sum, zip(*missing_flags)),
                len(complete_rows),
                *distinct_counts,
                duplicate_count,
            )
        )
    assert_rows(preparation.dump_audit(spark, odd_dir), expected)


def test_headline_dedup_losses(spark, odd_dir, clicks):
    expected = []
    for split, rows in group_by_key(
        clicks, lambda click: get_split(click.time)
    ).items():
        first_article_by_title = {
            click.title: click.article for click in reversed(rows)
        }
        for article, article_clicks in group_by_key(
            rows, lambda click: click.article
        ).items():
            if article not in first_article_by_title.values():
                expected.append(
                    (
                        split,
                        article,
                        article_clicks[0].title,
                        first_article_by_title[article_clicks[0].title],
                        len(article_clicks),
                    )
                )
    assert expected
    assert_rows(preparation.headline_dedup_losses(spark, odd_dir), expected)


def test_previous_read_asof(spark, odd_dir, clicks):
    histories = group_by_key(clicks, lambda click: click.user)
    expected = []
    for user, time in {
        row[:2]
        for row in read_table_rows(odd_dir, "served_recs")
        if None not in row[:2]
    }:
        prior_reads = [
            (click.time, click.line, click.article)
            for click in histories.get(user, ())
            if click.time < time
        ]
        previous_time, _, article = max(prior_reads, default=(None, None, None))
        expected.append((user, time, article, previous_time))
    assert_rows(reading.previous_read_asof(spark, odd_dir), expected)


def test_served_hit_rate(spark, odd_dir, clicks):
    served = {row for row in read_table_rows(odd_dir, "served_recs") if None not in row}
    requests = {row[:2] for row in served}
    expected = []
    for day, day_clicks in group_by_key(
        (click for click in clicks if click.time >= SPLIT_TIMESTAMP),
        lambda row: to_local_date(row.time),
    ).items():
        hits = [
            (row.user, row.time, row.article) in served
            for row in day_clicks
            if (row.user, row.time) in requests
        ]
        expected.append(with_hit_rate(day, len(day_clicks), len(hits), sum(hits)))
    assert any(row[-1] for row in expected)
    assert_rows(comparison.served_hit_rate(spark, odd_dir), expected)
