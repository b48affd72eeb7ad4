"""Tests for segmentation, TF-IDF weights and keyword matching under each execution strategy."""

import math
import random
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col

from clickrank.defaults import MAX_BROADCAST_BYTES
from clickrank.functions.text import extract_word_tokens
from clickrank.operators import keywords, segmentation, tfidf
from clickrank.plans.text import segment_most_probable
from clickrank.plans.text_sql import SMOOTH_TFIDF_VECTORS
from clickrank.sources.tables import load
from tests.comparing import assert_matches_sql, assert_rows, rows_of
from tests.odd_tables import read_table_rows

LEXICON = {
    "甲": 40,
    "甲乙": 20,
    "乙丙": 20,
    "丙甲": 0,
    "甲乙丙": 1,
    "乙乙": 7,
    "𠀀甲": 9,
    "𠀀甲乙乙": 2,
    "A乙": 5,
    "丙丙": 3,
}
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)


def tag_of(word: str) -> str:
    return "x" if word not in LEXICON else "u" if word == "丙丙" else "n"


def enumerate_segmentations(text: str) -> Iterator[list[str]]:
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if end == 1 or text[:end] in LEXICON:
            yield from (
                [text[:end], *rest] for rest in enumerate_segmentations(text[end:])
            )


def longest_first(cut: list[str]) -> list[int]:
    return [-len(token) for token in cut]


def cheapest_first(cut: list[str]) -> tuple:
    total_freq = sum(max(freq, 1) for freq in LEXICON.values())
    return sum(
        round(math.log(total_freq / max(LEXICON.get(token, 1), 1)) * 1e6)
        for token in cut
    ), longest_first(cut)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("甲甲乙乙乙丙丙𠀀Aa ", k=rng.randrange(12)))
        for _ in range(200)
    ]
    return list(enumerate([None, "", "乙乙乙", "𠀀甲乙乙", *random_texts]))


@pytest.fixture(scope="module")
def lexicon(frame):
    return frame(
        [(word, freq, tag_of(word)) for word, freq in LEXICON.items()], "lexicon"
    )


@PARAMETRIZE_JOIN_STRATEGY
def test_selects_minimum_cost_segmentation(frame, texts, lexicon, limit):
    segmented_rows = [
        (key, text, min(enumerate_segmentations(text or ""), key=cheapest_first))
        for key, text in texts
    ]
    texts_df = frame(texts, "key bigint, text string")
    actual_df = segmentation.segment_by_probability(
        texts_df, "key", col("text"), lexicon, max_broadcast_bytes=limit
    )
    assert_rows(
        actual_df, [(*row, list(map(tag_of, row[2]))) for row in segmented_rows]
    )


@PARAMETRIZE_JOIN_STRATEGY
@pytest.mark.parametrize(
    ("cutting", "preference"),
    [("longest", longest_first), ("probable", cheapest_first)],
)
def test_word_sets_apply_segmentation_before_filtering(
    frame, texts, lexicon, limit, cutting, preference
):
    segmented_rows = [
        (key, text, min(enumerate_segmentations(text or ""), key=preference))
        for key, text in texts
    ]
    vocabulary = LEXICON.keys() - {"甲", "丙丙", "乙乙"}
    texts_df = frame(texts, "key bigint, text string")
    stop_words_df = frame([("乙乙 ",), ("",), ("a乙",)], "stop_words")
    options = {"cutting": cutting, "max_broadcast_bytes": limit}
    actual_df = segmentation.with_word_sets(
        texts_df, "key", col("text"), lexicon, stop_words_df, **options
    )
    assert_rows(
        actual_df,
        [
            (key, text, sorted(vocabulary & set(tokens)))
            for key, text, tokens in segmented_rows
        ],
    )


def test_concatenated_tokens_reconstruct_article_body(spark, odd_dir):
    segmented_rows = rows_of(segment_most_probable(spark, odd_dir))
    bodies = {
        article[0]: article[3] for article in read_table_rows(odd_dir, "site_news")
    }
    assert {news_id: "".join(tokens) for news_id, tokens, _ in segmented_rows} == bodies
    tags = {word: tag for word, _, tag in read_table_rows(odd_dir, "lexicon")}
    assert all(
        actual_tags == [tags.get(token, "x") for token in tokens]
        for _, tokens, actual_tags in segmented_rows
    )


def test_tfidf_weights_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, odd_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    documents_df = load(spark, odd_dir, "documents")
    weights_df = tfidf.compute_smoothed_weights(
        documents_df,
        ["doc_id"],
        extract_word_tokens(col("text")),
        max_broadcast_bytes=100_000,
    )
    assert_matches_sql(weights_df, odd_dir, SMOOTH_TFIDF_VECTORS)


@pytest.mark.parametrize(
    "max_fan_out", [0, 25, 10_000], ids=["all common", "mixed", "all rare"]
)
def test_keyword_recommendations_match_brute_force(frame, max_fan_out):
    rng = random.Random(4)

    def sample_words(max_words: int) -> list[str]:
        return [
            f"w{int(80 * rng.random() ** 3)}" for _ in range(rng.randint(1, max_words))
        ]

    articles = [
        set(sample_words(8)) if i % 3 else {"w0", "w9", "w70"} for i in range(300)
    ]
    users = [sample_words(6) for _ in range(80)] + [["unheard"], ["w0", "w0"]]
    expected = []
    for user_id, user_words in enumerate(users):
        overlaps = sorted(
            (-len(article_words & set(user_words)), news_id)
            for news_id, article_words in enumerate(articles)
            if article_words & set(user_words)
        )
        expected += [
            (user_id, rank, news_id, -neg_overlap)
            for rank, (neg_overlap, news_id) in enumerate(overlaps[:6], 1)
        ]

    user_keywords_df = frame(
        [
            (user_id, word)
            for user_id, user_words in enumerate(users)
            for word in user_words
        ],
        "user_id bigint, word string",
    )
    article_keywords_df = frame(
        [
            (news_id, word)
            for news_id, article_words in enumerate(articles)
            for word in article_words
        ],
        "news_id bigint, word string",
    )
    assert_rows(
        keywords.recommend(
            user_keywords_df, article_keywords_df, k=6, max_fan_out=max_fan_out
        ),
        expected,
    )
