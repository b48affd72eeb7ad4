"""Tests that batched term counting follows Spark's lowercasing and whitespace rules."""

from collections import Counter

import pytest
from pyspark.sql.functions import lower, regexp_replace

from clickrank.functions.text import split_words
from clickrank.operators import corpus
from tests.comparing import assert_rows

# Synthetic texts covering cased and caseless scripts and unusual whitespace.
TEXTS = [
    None,
    "",
    " \t",
    "新闻 NEWS  news\x0b新闻\n",
    "ΟΔΟΣ οδος İz ẞ Ａ 𐐀",
    "a　B 𠀀X\x1cY",
    "Né né NÉ news",
]


@pytest.mark.parametrize("run_bytes", [16, 2**22])
def test_batched_term_counts_match_sql_without_explode(
    frame, monkeypatch, capsys, run_bytes
):
    monkeypatch.setattr(corpus, "_TEXT_BYTES_AT_ONCE", run_bytes, raising=False)
    splits = ["train", "test", None]
    rows = [(splits[i % 3], i, TEXTS[i % len(TEXTS)]) for i in range(50)]
    articles_df = frame(rows, "side string, news_id bigint, words string")
    tokenized_rows = articles_df.select(
        "side", "news_id", split_words(lower("words"))
    ).collect()
    term_freqs = Counter(
        (term, split) for split, _, terms in tokenized_rows for term in terms
    )
    doc_freqs = Counter(
        (term, split) for split, _, terms in tokenized_rows for term in set(terms)
    )

    statistics_df = corpus.compute_term_statistics(
        articles_df, frame([("NÉ",)], "stop_words")
    )
    assert_rows(
        statistics_df,
        [
            (*key, count, doc_freqs[key])
            for key, count in term_freqs.items()
            if key[0] != "né"
        ],
    )
    statistics_df.explain()
    assert "Generate" not in capsys.readouterr().out

    vocabulary = sorted({term for term, _ in term_freqs})[1:]
    expected = []
    for split, news_id, terms in tokenized_rows:
        indices = [i for i, term in enumerate(vocabulary) if term in terms]
        expected.append(
            (split, news_id, indices, [terms.count(vocabulary[i]) for i in indices])
        )
    assert_rows(corpus.Vocabulary(vocabulary, 0).encode(articles_df), expected)


def test_case_pattern_matches_all_non_ascii_uppercase_characters(frame):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x80, 0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    unmatched_chars = regexp_replace("text", corpus._MAY_HAVE_OTHER_CASE, "")
    assert_rows(
        frame([(characters,)], "text string").select(
            lower(unmatched_chars) == unmatched_chars
        ),
        [(True,)],
    )
