"""Tests for substring deduplication against a brute-force comparison of all sliding windows."""

import random
import re

import pytest

from clickrank.llm import queries, queries_sql
from clickrank.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    remove_repeated_passages,
    trim_documents,
)
from tests.comparing import assert_matches_sql, assert_rows, rows_of
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_random_text,
    table,
    with_conflicting_columns,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        result.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(words),
                len(removed),
            )
        )
    return result


def generate_overlapping_documents(window: int) -> list[tuple]:
    """Generate shared passages around the window size at every offset pair, runs, partial overlaps and edge cases."""
    rng = random.Random(window)
    texts = EDGE_CASE_TEXTS * 2
    for length in (window - 1, window, window + 1):
        for offsets in ((i, j) for i in range(7) for j in range(7)):
            passage = generate_random_text(rng, length)
            texts += [
                f"{generate_random_text(rng, offset)} {passage}\n{generate_random_text(rng, rng.randrange(3))}"
                for offset in offsets
            ]
    shared_words = generate_random_text(rng, 60).split()
    long_text = generate_random_text(rng, 60_000)
    texts += [
        "\t".join(shared_words[rng.randrange(30) : rng.randrange(30, 61)] * 2)
        for _ in range(150)
    ]
    texts += [
        generate_random_text(rng, rng.randrange(120), vocabulary=2) for _ in range(60)
    ]
    texts += ["la " * repeats for repeats in (5, 12, 13, 14, 90, 400)] + [
        long_text,
        long_text[-500:],
        long_text[200_000:201_000],
    ]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_difference_covers_generate_every_residue():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    "window, batch_rows", [(13, 10_000), (13, 7), (1, 50), (5, 50), (26, 50)]
)
def test_removes_only_duplicate_windows(spark, configure, window, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = generate_overlapping_documents(window)
    result = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows)), window, bucket_bytes=150_000
    )
    actual = sorted(
        (doc_id, split_words(text), *counts)
        for doc_id, text, *counts in rows_of(result)
    )
    assert actual == brute_force(rows, window)


def test_query_matches_sql_and_shuffles_texts_once(spark, odd_dir):
    result = queries.repeated_passages(spark, odd_dir)
    assert_matches_sql(result, odd_dir, queries_sql.REPEATED_PASSAGES)
    assert get_physical_plan(result).split("Initial Plan")[0].count("FileScan") == 1


def test_trimming_preserves_whitespace_and_columns_and_drops_emptied_documents(spark):
    rows = [
        (1, " a b  c\n"),
        (2, "x\n\na\tb c  y\r\nz"),
        (3, "a b c"),
        (5, "k l m k l m"),
    ]
    rows += [(4, None), (4, None), (None, "q")]
    trimmed = trim_documents(with_conflicting_columns(table(spark, rows)), window=3)
    expected = [(1, " a b  c\n"), (2, "x\n\ny\r\nz"), (4, ""), (5, "k l m k l m")]
    assert_rows(trimmed, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(remove_repeated_passages(table(spark, [])))
