"""Test the exact similarity threshold join and story threading against all-pairs cosine similarity."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from clickrank.operators import threshold_join
from clickrank.operators.stories import find_roots, build_story_threads
from clickrank.operators.threshold_join import WordVectors
from tests.comparing import assert_rows

ARTICLES_SCHEMA = "news_id string, pub_date timestamp_ntz, terms array<string>"


def generate_overlapping_texts(count: int) -> list[list[str]]:
    """Generate texts of widely varying length, many of which reuse words from an earlier text."""
    rng, texts = random.Random(count), []
    for _ in range(count):
        words = {
            f"w{int(rng.paretovariate(0.15)) % 3000}"
            for _ in range(rng.choice([1, 3, 30, 60, 200]))
        }
        if texts and rng.random() < 0.5:
            source = rng.choice(texts)
            words |= set(rng.sample(source, rng.randint(1, len(source))))
        texts.append(sorted(words))
    return texts


def compute_pairwise_cosines(texts: list[list[str]]) -> dict:
    doc_freqs = Counter(word for text in texts for word in text)
    squared_idf = {
        word: (math.log((1 + len(texts)) / (1 + count)) + 1) ** 2
        for word, count in doc_freqs.items()
    }
    norms = [math.sqrt(sum(map(squared_idf.get, text))) or 1 for text in texts]
    return {
        (a, b): round(
            sum(map(squared_idf.get, set(texts[a]) & set(texts[b])))
            / norms[a]
            / norms[b],
            9,
        )
        for a, b in combinations(range(len(texts)), 2)
    }


def test_threshold_join_finds_all_matches_and_prunes_candidates(frame, monkeypatch):
    monkeypatch.setattr(threshold_join, "_BLOCK_TEXTS", 8)
    texts = generate_overlapping_texts(250)
    texts_df = frame(
        [(*text, 1) for text in enumerate(texts)],
        "text bigint, terms array<string>, copies bigint",
    )
    vectors = WordVectors.of(texts_df, len(texts))
    cosines = compute_pairwise_cosines(texts)
    for threshold in (
        0.3,
        1.0,
        min(cosine for cosine in cosines.values() if cosine > 0.1),
    ):
        assert_rows(
            vectors.pairs(threshold),
            [
                (*pair, cosine)
                for pair, cosine in cosines.items()
                if cosine >= threshold
            ],
        )
    assert (
        vectors.candidates(0.3).count()
        < sum(cosine > 0 for cosine in cosines.values()) / 4
    )
    with pytest.raises(ValueError, match="above 0"):
        vectors.pairs(0)


@pytest.mark.parametrize("block_texts", [7, 8])
def test_each_pair_is_scored_in_one_batch_and_never_shuffled(
    frame, monkeypatch, capsys, block_texts
):
    monkeypatch.setattr(threshold_join, "_BLOCK_TEXTS", block_texts)
    monkeypatch.setattr(threshold_join, "_SHELF_BLOCKS", 1, raising=False)
    texts = generate_overlapping_texts(60)
    original_write = DataFrameWriter.parquet
    texts_df = frame(
        [(*text, 1) for text in enumerate(texts)],
        "text bigint, terms array<string>, copies bigint",
    )
    vectors = WordVectors.of(texts_df, len(texts))

    def check_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain()
        above_shuffle, _, below_shuffle = capsys.readouterr().out.partition("Exchange")
        assert (
            "MapInArrow" in above_shuffle
            and "Join" not in below_shuffle
            and "MapInArrow" not in below_shuffle
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    assert_rows(
        vectors.pairs(0.1),
        [
            (*pair, cosine)
            for pair, cosine in compute_pairwise_cosines(texts).items()
            if cosine >= 0.1
        ],
    )


def test_story_threads_handle_duplicates_ties_and_empty_articles(frame):
    rng, texts = random.Random(1), generate_overlapping_texts(80)
    texts += [texts[3]] * 40 + [
        texts[9],
        [],
        [],
        ["x", "y"],
        ["x", "z"],
        ["x", "y", "z"],
        ["x", "y", "z"],
    ]
    sort_keys = [
        (datetime(2017, 5, rng.randint(1, 6)), str(i)) for i in range(len(texts))
    ]
    neighbours_by_article = {i: [] for i in range(len(texts))}
    for (a, b), cosine in compute_pairwise_cosines(texts).items():
        if cosine >= 0.3:
            neighbours_by_article[a].append((-cosine, sort_keys[b]))
            neighbours_by_article[b].append((-cosine, sort_keys[a]))
    expected, story_ids = [], {}
    for sort_key in sorted(sort_keys):
        neighbours = neighbours_by_article[int(sort_key[1])]
        neg_cosine, (_, parent_id) = min(
            (neighbour for neighbour in neighbours if neighbour[1] < sort_key),
            default=(None, (None, None)),
        )
        story_ids[sort_key[1]] = story_ids.get(parent_id, sort_key[1])
        expected.append(
            (
                sort_key[1],
                len(neighbours),
                parent_id,
                neg_cosine and -neg_cosine,
                story_ids[sort_key[1]],
            )
        )
    assert_rows(
        build_story_threads(
            frame(
                [
                    (news_id, day, text)
                    for (day, news_id), text in zip(sort_keys, texts)
                ],
                ARTICLES_SCHEMA,
            )
        ),
        expected,
    )


def test_empty_input_returns_no_threads(frame):
    assert_rows(build_story_threads(frame([], ARTICLES_SCHEMA)), [])


def test_find_roots_resolves_long_parent_chains(frame):
    edges_df = frame(
        [(node, node - 1 if node % 14 else None) for node in range(20)],
        "node bigint, parent bigint",
    )
    assert_rows(find_roots(edges_df), [(node, node // 14 * 14) for node in range(20)])
