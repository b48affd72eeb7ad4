"""Compare reading history queries with pure Python reference implementations, using edge-case data."""

from collections import Counter
from itertools import batched

from clickrank.plans import reading, site
from tests.comparing import assert_rows
from tests.odd_tables import read_table_rows
from tests.plain_log import ReadLog, Read, group_by_key


def load_user_histories(data_dir: str) -> dict[int, list[Read]]:
    return group_by_key(ReadLog(data_dir).reads, lambda read: read.user)


def articles_and_times(reads: list[Read]) -> tuple[list[int], list[int]]:
    return [read.article for read in reads], [read.time for read in reads]


def test_reading_histories(spark, odd_dir):
    expected = [
        (user, len(reads), *articles_and_times(reads))
        for user, reads in load_user_histories(odd_dir).items()
    ]
    assert_rows(reading.reading_histories(spark, odd_dir), expected)


def test_reading_history_pages(spark, medium_dir):
    expected = [
        (user, page_number, *articles_and_times(page))
        for user, reads in load_user_histories(medium_dir).items()
        for page_number, page in enumerate(batched(reads, 100), 1)
    ]
    assert max(row[1] for row in expected) > 1
    assert_rows(reading.reading_history_pages(spark, medium_dir), expected)


def test_topic_candidates(spark, odd_dir):
    topic_by_id = {
        news_id: topic
        for news_id, _, _, _, topic, *_ in read_table_rows(odd_dir, "site_news")
    }
    topic_counts = Counter(topic_by_id.values())
    expected = []
    for user, events in group_by_key(
        read_table_rows(odd_dir, "site_reads"), lambda event: event[1]
    ).items():
        news_ids = {event[2] for event in events} & topic_by_id.keys()
        topics = sorted({topic_by_id[news_id] for news_id in news_ids})
        expected.append(
            (
                user,
                len(news_ids),
                topics,
                sum(map(topic_counts.get, topics)),
                10 // len(news_ids) if news_ids else 0,
            )
        )
    assert_rows(
        site.topic_candidates(spark, odd_dir),
        [row for row in expected if row[0] is not None],
    )


def test_database_reads_by_topic(spark, odd_dir):
    articles = {
        news_id: (topic, len(body))
        for news_id, _, _, body, topic, *_ in read_table_rows(odd_dir, "site_news")
    }
    events = {
        event
        for event in read_table_rows(odd_dir, "site_reads")
        if event[1] is not None and event[2] in articles
    }
    expected = []
    for user_topic, group in group_by_key(
        events, lambda event: (event[1], articles[event[2]][0])
    ).items():
        news_ids, last_read_time = {event[2] for event in group}, max(
            (event[3] for event in group if event[3]), default=None
        )
        expected.append(
            (
                *user_topic,
                len(group),
                len(news_ids),
                sum(articles[news_id][1] for news_id in news_ids),
                last_read_time,
            )
        )
    assert_rows(site.database_reads_by_topic(spark, odd_dir), expected)
