"""Tests that deduplication keeps each article's first row without sorting duplicate article text."""

import pytest

from clickrank.operators.dump import filter_complete_rows, deduplicate_rows
from tests.comparing import assert_rows


@pytest.mark.parametrize("key", ["news_id", "news_title"])
def test_deduplication_does_not_sort_before_shuffle(frame, capsys, key):
    dump = [
        (i, 1, i % 5, i % 2, f"title {i % 3}", f"text {i % 7}", f"day {i % 4}")
        for i in range(500, 0, -1)
    ]
    deduped_df = deduplicate_rows(
        filter_complete_rows(frame(dump, "click_dump"), split_time=1), key
    )
    expected = {
        (row[3], row[2 if key == "news_id" else 4]): (row[0], row[2], *row[4:])
        for row in dump
    }
    assert_rows(
        deduped_df.select(
            "line_no", "news_id", "news_title", "news_content", "news_publi_time"
        ),
        expected.values(),
    )
    deduped_df.explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
