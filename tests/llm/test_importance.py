"""Tests for importance resampling against a brute-force count of every feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from clickrank.llm import importance, queries
from clickrank.llm.crc_matrices import crc32_of_spans
from clickrank.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    filter_sampled,
    resample,
    resample_with_model,
)
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_random_text,
    table,
    with_conflicting_columns,
)


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_gumbel_noise(key: int, seed: int) -> int:
    hash_value = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def brute_force(
    texts: dict, targets: list, percent=5, min_words=20, seed=42, longest=3, size=10_000
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        words = reference_tokenize(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % size for ngram in ngrams]

    features = {key: hash_ngrams(text) for key, text in texts.items()}
    raw_counts, target_counts = (
        Counter(chain.from_iterable(corpus))
        for corpus in (features.values(), map(hash_ngrams, targets))
    )
    raw_total = raw_counts.total() + size
    target_total = target_counts.total() + size
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[i] + 1)
                * raw_total
                / ((raw_counts[i] + 1) * target_total)
            )
        )
        for i in range(size)
    ]
    weights = {
        key: sum(log_ratios[bucket] for bucket in buckets)
        for key, buckets in features.items()
    }
    scores = {
        key: weight + reference_gumbel_noise(key, seed)
        for key, weight in weights.items()
    }
    candidates = sorted(
        (-scores[key], key)
        for key, text in texts.items()
        if len(reference_tokenize(text)) >= min_words
    )
    ranks = {
        key: rank
        for rank, (_, key) in enumerate(
            candidates[: percent * len(candidates) // 100], 1
        )
    }
    return [
        (key, len(features[key]), weights[key], scores[key], ranks.get(key))
        for key in texts
    ]


def test_crc32_of_spans_matches_zlib_for_any_length():
    rng = random.Random(0)
    data = rng.randbytes(70_000)
    spans = [
        (start := rng.randrange(3000), start + length)
        for length in [*range(400), *range(400), 4096, 65_537]
    ]
    actual = crc32_of_spans(np.frombuffer(data, np.uint8), *np.array(spans).T)
    assert actual.tolist() == [zlib.crc32(data[start:stop]) for start, stop in spans]


def test_query_matches_brute_force(spark, medium_dir):
    texts = dict(
        rows_of(
            queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
        )
    )
    targets = [
        text
        for (text,) in rows_of(
            queries.read_table(spark, medium_dir, "benchmark").select("text")
        )
    ]
    result = queries.importance_draw(spark, medium_dir)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_rows(result, brute_force(texts, targets))


@pytest.mark.parametrize(
    "targets", [["w1 w2 W3", None, "w1 w2 W3", *EDGE_CASE_TEXTS], []]
)
def test_resamples_edge_case_rows_with_custom_settings(spark, targets):
    rng = random.Random(1)
    long_texts = [
        generate_random_text(rng, 200_000, 50),
        "é" * 300_000 + " a " + "b" * 256,
    ]
    short_texts = [generate_random_text(rng, rng.randrange(8), 6) for _ in range(60)]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *long_texts, *short_texts, *["a copy_of-this"] * 30], -5
        )
    )
    docs = with_conflicting_columns(
        table(spark, [*texts.items(), (30, texts[30]), (None, "has no id")])
    ).repartition(3)
    target = table(spark, [(text,) for text in targets], "text string")
    ranks = resample(
        docs,
        target,
        percent=40,
        min_words=2,
        seed=7,
        features=HashedNgrams(longest=2, buckets=97),
    )
    expected = brute_force(
        texts, targets, percent=40, min_words=2, seed=7, longest=2, size=97
    )
    assert_rows(ranks.drop("n_words"), expected)
    assert_rows(
        filter_sampled(docs, ranks),
        [(key, texts[key], *CONFLICTING_COLUMNS) for key, *_, rank in expected if rank],
    )


def test_samples_texts_similar_to_target_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(importance, "gumbel_noise", lambda key, seed: key * 0)
    docs = table(
        spark,
        [
            (key, "like the target" if key % 4 == 3 else "something else entirely")
            for key in range(40)
        ],
    )
    ranks = resample(
        docs,
        table(spark, [("Like the target.",)], "text string"),
        percent=10,
        min_words=1,
    )
    assert_rows(
        ranks.select("doc_id", "rank").dropna(), [(3, 1), (7, 2), (11, 3), (15, 4)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    docs = table(spark, rows)
    assert_rows(
        resample(docs, docs),
        [(1, 0, 0, 0, reference_gumbel_noise(1, 42), None)] * len(rows),
    )


def test_saved_model_reproduces_full_corpus_scores_on_subset(spark, tmp_path):
    rng = random.Random(2)
    path = str(tmp_path / "model.json")
    texts = {key: generate_random_text(rng, 30, 9) for key in range(40)}
    docs = table(spark, texts.items())
    target = table(spark, [("w1 w2 w3",)], "text string")
    ImportanceModel.fit(docs, target, HashedNgrams(longest=2, buckets=97)).save(
        spark, path
    )
    ranks = resample_with_model(
        docs.filter("doc_id < 10"), ImportanceModel.load(spark, path), percent=30
    )
    ranked_rows = sorted(
        brute_force(texts, ["w1 w2 w3"], longest=2, size=97)[:10],
        key=lambda row: -row[3],
    )
    expected = [
        (*row[:4], rank if rank <= 3 else None)
        for rank, row in enumerate(ranked_rows, 1)
    ]
    assert_rows(ranks.drop("n_words"), expected)
