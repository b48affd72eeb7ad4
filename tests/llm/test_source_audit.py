"""Tests for perfect hashing, term counts and source divergences against a dictionary-based reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import perfect_hash, queries, queries_sql, recount
from clickrank.llm.batches import offsets_from_lengths
from clickrank.llm.perfect_hash import PerfectHash, build_shard
from clickrank.llm.recount import RecountLimits, TermCounts
from clickrank.llm.source_audit import (
    distinctive_terms,
    smoothed_shares,
    source_divergences,
)
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, lang string, source string, text string"


def brute_force(rows: list[tuple], listed: int) -> tuple[list[tuple], list[tuple]]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, lang, source, text in rows:
        terms = [
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(counts: Counter, vocab: list[str]) -> dict:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    def rank_by_score(scores: dict) -> list[tuple]:
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [(item, scores[item], rank) for rank, item in enumerate(sorted_items, 1)]

    pairs, terms = [], []
    for lang, sources in term_counts.items():
        vocab = [term for term, count in doc_freqs[lang].items() if count >= 3]
        source_dists = {
            source: compute_distribution(counts, vocab)
            for source, counts in sources.items()
        }
        lang_dist = compute_distribution(sum(sources.values(), Counter()), vocab)
        for source, p in source_dists.items():
            divergences = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocab)
                for other, q in source_dists.items()
            }
            del divergences[source]
            overrepresented = [
                term
                for term in vocab
                if sources[source][term] and p[term] > lang_dist[term]
            ]
            term_scores = {
                term: (p[term] - lang_dist[term]) ** 2 // lang_dist[term]
                for term in overrepresented
            }
            pairs += [(lang, source, *row) for row in rank_by_score(divergences)]
            terms += [
                (lang, source, *row) for row in rank_by_score(term_scores)[:listed]
            ]
    return pairs, terms


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 20_000])
def test_perfect_hash_fills_every_slot_and_detects_unknown_keys(size):
    keys = pa.array([f"key{i}é" for i in range(size)])
    shard_ids = perfect_hash._hash_keys(keys).view(np.int64) % 5
    pilots, shard_keys = zip(
        *(
            build_shard(keys.filter(shard_ids == shard))
            for shard in np.unique(shard_ids)
        )
    )
    hash_table = PerfectHash(
        offsets_from_lengths(np.bincount(shard_ids, minlength=5)),
        np.concatenate(pilots),
        pa.concat_arrays(shard_keys),
    )
    assert (
        sorted(hash_table.slots(keys)) == list(range(size))
        and hash_table.keys.take(hash_table.slots(keys)) == keys
    )
    assert set(hash_table.slots(pa.array(["", *(f"key{i}" for i in range(500))]))) == {
        -1
    }


def test_smoothed_shares_are_exact_for_counts_above_ten_billion():
    counts = [0, 5, 10**10, 7 * 10**14 + 3]
    total = 10**15 + 11
    assert smoothed_shares(np.array(counts), total).tolist() == [
        1 + 10**9 * (n + 1) // total for n in counts
    ]


@pytest.mark.parametrize(
    "limits, tiles",
    [
        (RecountLimits(), {}),
        (
            RecountLimits(broadcast_bytes=900, shard_terms=4, task_slots=50),
            {"tile_terms": 40, "tile_sources": 3},
        ),
        (RecountLimits(broadcast_bytes=0), {}),
    ],
    ids=["all terms have slots", "some have", "none has"],
)
def test_audit_of_edge_case_rows_is_independent_of_limits(
    spark, monkeypatch, limits, tiles
):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcÉé𠀀～", k=rng.randrange(1, 4))) for _ in range(300)
    ]

    def generate_text(length: int) -> str:
        return "".join(
            words[int(rng.paretovariate(0.3)) % 300] + rng.choice(" ,7_\n")
            for _ in range(length)
        )

    sources = ["hot"] * 4 + ["a", "b", "～", "𠀀", "", None]
    rows = [
        (key, rng.choice(["en", "fr", None]), rng.choice(sources), generate_text(30))
        for key in range(150)
    ]
    rows += [(None, "en", "odd", text) for text in EDGE_CASE_TEXTS * 3] + [
        (1, "fr", "long", generate_text(100_000)),
        rows[0],
    ]
    rows += [(2, "en", empty_source, None) for empty_source in ("mute", "dumb")] + [
        (3, "lone", "a", "Word")
    ] * 3
    rows += [(4, "sparse", source, "seen twice") for source in "ab"]
    captured = []
    build_hashes = recount._perfect_hashes
    monkeypatch.setattr(
        recount,
        "_perfect_hashes",
        lambda slots: captured.append(build_hashes(slots)) or captured[0],
    )

    term_counts = TermCounts.of(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).repartition(2),
        limits=limits,
    )
    expected_pairs, expected_terms = brute_force(rows, listed=12)
    assert_rows(source_divergences(term_counts, **tiles), expected_pairs)
    assert_rows(distinctive_terms(term_counts, 12), expected_terms)
    broadcast_bytes = sum(
        hash_table.keys.nbytes + hash_table.pilots.nbytes
        for hash_table in captured[0].values()
    )
    assert broadcast_bytes <= limits.broadcast_bytes and bool(broadcast_bytes) == bool(
        limits.broadcast_bytes
    )


def test_empty_input_returns_no_rows(spark):
    term_counts = TermCounts.of(table(spark, [], DOCUMENTS_SCHEMA))
    assert not rows_of(source_divergences(term_counts)) and not rows_of(
        distinctive_terms(term_counts)
    )


def test_query_matches_brute_force_and_sql(spark, small_dir):
    rows = rows_of(
        queries.read_table(spark, small_dir, "documents").select(
            "doc_id", "lang", "source", "text"
        )
    )
    parts = zip(("pair", "term"), brute_force(rows, listed=200))
    result = queries.source_divergence(spark, small_dir)
    assert_rows(
        result,
        [(*row[:2], part, *row[2:]) for part, part_rows in parts for row in part_rows],
    )
    assert_equals_sql(result, small_dir, queries_sql.SOURCE_DIVERGENCE)
