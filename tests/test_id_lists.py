"""Tests for content search with `ids_only=True`."""

import random

from clickrank.core.scratch import materialize
from clickrank.core.tiles import TileSize
from clickrank.defaults import DAY
from clickrank.operators import content
from clickrank.operators.evaluation import as_id_lists
from clickrank.operators.profiles import Catalogue
from tests.comparing import assert_rows, rows_of


def test_final_lists_are_materialized_without_scores(frame, monkeypatch):
    rng, materialized_dfs = random.Random(2), []
    articles = [
        (news_id, rng.randrange(5 * DAY), [rng.gauss(0, 1), rng.gauss(0, 1)])
        for news_id in range(300)
    ]
    query_rows = [
        (user, rng.randrange(11 * DAY), [rng.gauss(0, 1), rng.gauss(0, 1)])
        for user in range(100)
    ]
    search = content.ContentSearch.over(
        Catalogue.from_store(frame(articles, "article_vectors"), 2)
    )
    queries_df = frame(
        query_rows, "user_id bigint, read_time bigint, profile array<double>"
    )
    expected = rows_of(as_id_lists(search.best(queries_df)))

    monkeypatch.setattr(
        content,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert_rows(search.best(queries_df, TileSize(100, 100), ids_only=True), expected)
    assert (
        0
        < sum("score" in row for row in materialized_dfs[-1].toJSON().collect())
        < 0.4 * len(expected)
    )
