"""Test text similarity search against an all-pairs reference, including when split into many small blocks."""

import json
import math
import random
from dataclasses import replace

import pytest
from clickrank.operators import related
from clickrank.plans import site, site_sql
from clickrank.sources.tables import SCHEMAS, load
from tests.comparing import rows_of, run_sql

TERMS_SCHEMA = "news_id string, topic string, terms array<string>"


@pytest.mark.parametrize(
    "tables, most_scored",
    [("odd_dir", None), ("medium_dir", 0.03), ("large_dir", 0.01)],
)
def test_approximate_search_has_high_recall_with_few_candidates(
    spark, request, monkeypatch, tables, most_scored
):
    data_dir = request.getfixturevalue(tables)
    original_candidates = related.candidates
    scored_fractions = []

    def candidates_spy(texts_df, *args):
        pairs_df, large_buckets_df = original_candidates(texts_df, *args)
        large_bucket_pair_count = sum(
            row["count"] ** 2
            for row in large_buckets_df.groupBy("cell").count().collect()
        )
        scored_fractions.append(
            (pairs_df.count() + large_bucket_pair_count)
            / math.comb(texts_df.count(), 2)
        )
        return pairs_df, large_buckets_df

    monkeypatch.setattr(related, "candidates", candidates_spy)
    monkeypatch.setattr(related, "_COPIES_PER_PART", 7)
    exact_scores = {
        row[:2]: row[2]
        for row in rows_of(run_sql(data_dir, site_sql.ALL_RELATED_PAIRS))
    }
    rows = rows_of(site.approx_similar_articles(spark, data_dir))
    approx_scores = {row[:2]: row[2] for row in rows}
    assert len(rows) == len(approx_scores) >= 0.95 * len(exact_scores)
    assert approx_scores == pytest.approx(
        {pair: exact_scores[pair] for pair in approx_scores}, abs=2e-9
    )
    assert all(
        pair in approx_scores for pair, cosine in exact_scores.items() if cosine == 1
    )
    assert most_scored is None or scored_fractions[0] < most_scored
