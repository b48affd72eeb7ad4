"""Tests for retrieval-based packing: each token is placed once, windows are full, and neighbours are related."""

import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from clickrank.llm import bm25, packing, queries
from clickrank.llm.bm25 import CorpusStats, InvertedIndex, top_k_neighbours
from clickrank.llm.packing import PIECES, pack_documents, build_padded_sequences
from clickrank.llm.unigram import resolve_tokenizer_path
from clickrank.llm.word_encoder import WordEncoder, split_words
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    table,
    with_conflicting_columns,
)

WORD_TOKENIZER = queries.PACKING_TOKENIZER
BYTE_TOKENIZER = "byte_bpe_50k.json"


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_valid_packing(
    pieces: list, texts: dict, window: int, tokenizer_name: str = WORD_TOKENIZER
) -> list[int]:
    """Assert that the pieces cover every document and sequence with no gaps or overlaps. Return sequence lengths."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    ids = {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for key, text in texts.items()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected_ids = pack_token_ids(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        ) and piece.length > 0
        assert (
            piece.ids == expected_ids
            if "ids" in piece
            else piece.ids_crc32 == zlib.crc32(expected_ids)
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        doc_lengths == {key: len(tokens) for key, tokens in ids.items()}
        and max(sequence_lengths.values()) <= window
    )
    return list(sequence_lengths.values())


def get_placements(pieces: list) -> list[tuple]:
    return sorted(
        (piece.doc_id, piece.start, piece.length, piece.sequence_id, piece.offset)
        for piece in pieces
    )


def bm25_weights(docs: dict) -> dict:
    """Return the BM25 weight of each term in each document, given per-document term counts."""
    doc_freqs = Counter(term for doc in docs.values() for term in doc)
    idf = {
        term: max(math.log((len(docs) - count + 0.5) / (count + 0.5)), 0)
        for term, count in doc_freqs.items()
    }
    avg_doc_length = sum(map(Counter.total, docs.values())) / len(docs)

    def compute_weights(doc: Counter) -> dict:
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length)
        return {
            term: idf[term] * tf * 2.2 / (tf + length_norm) for term, tf in doc.items()
        }

    return {key: compute_weights(doc) for key, doc in docs.items()}


def count_terms(text: str | None) -> Counter:
    words = (
        word.decode().lower().strip(string.punctuation)
        for word in (text or "").encode().split()
    )
    return Counter(filter(None, words))


def lot(sequence_id: int, doc_id: int) -> int:
    def mix_bits(value: int) -> int:
        mixed = value * 0x9E3779B97F4A7C15 % 2**64
        return (mixed ^ mixed >> 32) * 0x9E3779B97F4A7C15 % 2**64

    return mix_bits(mix_bits(sequence_id) ^ doc_id % 2**64) >> 32


def brute_force(
    texts: dict, window: int, tokenizer_name: str = WORD_TOKENIZER
) -> list[tuple]:
    """Return the expected placements, scoring every seed against every remaining document in each packing round."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    sizes = {
        key: len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for key, text in texts.items()
    }
    weights = bm25_weights({key: count_terms(text) for key, text in texts.items()})
    score_unit = 2.2 * math.log(len(texts) + 1) / 255

    hashes = {
        key: xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42) >> 32
        for key in texts
    }
    by_size = sorted(texts, key=lambda key: (sizes[key].bit_length(), hashes[key], key))
    remaining = {key: sizes[key] % window for key in by_size}
    seeds = {}
    capacity = {}
    full_windows = [
        (key, start)
        for key in sorted(texts)
        for start in range(0, sizes[key] - window + 1, window)
    ]
    placements = [
        (key, start, window, sequence, 0)
        for sequence, (key, start) in enumerate(full_windows)
    ]

    def place_document(sequence: int, doc: int) -> None:
        if length := min(remaining[doc], capacity[sequence]):
            placements.append(
                (
                    doc,
                    sizes[doc] - remaining[doc],
                    length,
                    sequence,
                    window - capacity[sequence],
                )
            )
            capacity[sequence], remaining[doc] = (
                capacity[sequence] - length,
                remaining[doc] - length,
            )

    def sort_key(sequence: int, doc: int, bits: int) -> tuple:
        score = sum(
            round(weights[doc].get(term, 0) / score_unit)
            for term in weights[seeds[sequence]]
        )
        dropped_bits = max(score.bit_length() - bits, 0)
        return -(score >> dropped_bits << dropped_bits), -lot(sequence, doc), doc

    fractions, precisions = list(packing.OPENING_SHARES), list(packing.SCORE_BITS)
    while any(remaining.values()):
        sequences_needed = max(
            math.ceil((sum(remaining.values()) - sum(capacity.values())) / window), 0
        )
        for seed in list(filter(remaining.get, remaining))[
            : math.ceil(sequences_needed * fractions.pop(0)) if fractions else 0
        ]:
            sequence = len(full_windows) + len(seeds)
            seeds[sequence], capacity[sequence] = seed, window
            place_document(sequence, seed)
        candidates, open_sequences, remaining_before = (
            list(filter(remaining.get, remaining)),
            list(filter(capacity.get, capacity)),
            sum(remaining.values()),
        )
        n_groups = math.ceil(
            packing.OFFERS_PER_DOCUMENT * len(candidates) / packing.OFFERS_PER_GROUP
        )
        top_k, matches, group_by_doc = (
            math.ceil(n_groups * packing.OFFERS_PER_GROUP / len(open_sequences)),
            [],
            {},
        )
        for sequence in open_sequences:
            ranking = sorted(
                sort_key(sequence, doc, precisions[0]) for doc in candidates
            )
            matches += [
                (rank, tiebreaker, sequence, doc)
                for rank, (_, tiebreaker, doc) in enumerate(ranking[:top_k])
            ]
        for _, _, sequence, doc in sorted(matches):
            if group_by_doc.setdefault(doc, sequence % n_groups) == sequence % n_groups:
                place_document(sequence, doc)
        if (
            not fractions
            and sum(remaining.values()) > (1 - packing.BRISK_SHARE) * remaining_before
        ):
            precisions = precisions[1:] or precisions
    return sorted(placements)


def test_scores_match_bm25_formula_and_top_k_is_independent_of_batch_size(monkeypatch):
    rng = random.Random(0)
    lengths = [rng.randrange(40) for _ in range(198)] + [3000, 3000]
    docs = [
        Counter(int(rng.paretovariate(0.1)) % 500 - 9 for _ in range(length))
        for length in lengths
    ]
    doc_freqs = Counter(term for doc in docs for term in doc)
    weights = bm25_weights(dict(enumerate(docs)))
    shard = pa.table(
        {
            "doc_id": range(200),
            "n_terms": lengths,
            "n_postings": list(map(len, docs)),
            "terms": [np.array(list(doc), bm25.TERM_TYPE).tobytes() for doc in docs],
            "repeats": [
                np.array(list(doc.values()), bm25.REPEATS_TYPE).tobytes()
                for doc in docs
            ],
        }
    )
    corpus, (vocabulary, vocab_doc_freqs) = (
        CorpusStats(200, np.mean(lengths)),
        np.array(sorted(doc_freqs.items())).T,
    )
    index = InvertedIndex(shard, vocabulary, corpus.weights(vocab_doc_freqs), corpus)
    score_unit = 2.2 * math.log(201) / 255
    all_terms = vocabulary.searchsorted([term for doc in docs for term in doc])
    scores = index.scores(all_terms, shard["n_postings"].to_numpy())
    expected = [
        [
            sum(round(doc_weights.get(term, 0) / score_unit) for term in query)
            for doc_weights in weights.values()
        ]
        for query in docs
    ]
    assert scores.tolist() == expected

    query_terms = [
        [{"term": term, "holders": doc_freqs[term]} for term in doc] for doc in docs
    ]
    query_type = pa.list_(pa.struct({"term": pa.int32(), "holders": pa.int64()}))
    seeds = pa.table(
        {"sequence_id": range(200), "query": pa.array(query_terms, query_type)}
    )
    top_k = [
        sorted(range(200), key=lambda doc: (-row[doc], -lot(seed, doc)))[:9]
        for seed, row in enumerate(expected)
    ]
    for batch_size in (1000, 10_000, 10**6):
        monkeypatch.setattr(bm25, "_POSTINGS_AT_ONCE", batch_size)
        assert (
            top_k_neighbours(seeds, shard, corpus, depth=9, bits=31)[0].tolist()
            == top_k
        )


def test_word_encoder_matches_tokenizer_for_any_adjacent_character():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    encoder = WordEncoder(tokenizer)
    for template in ("Ab{0}. {0}, {0}", "{0}a!? A{0}b ab.{0}"):
        texts = [template.format(chr(code_point)) for code_point in range(0x2100)]
        encoded = encoder.encode(pa.array(texts), *split_words(pa.array(texts)))
        assert encoded.to_pylist() == [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]


@pytest.mark.parametrize("tokenizer_name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_documents_are_fully_packed(spark, tokenizer_name):
    rng = random.Random(1)
    sample_texts = [
        generate_random_text(rng, rng.randrange(60), 300) for _ in range(150)
    ]
    sample_texts += [
        "".join(rng.choices("aSt'ÉİΣж\u0301中9.,!<|>   ", k=400)) for _ in range(40)
    ] + ["<|ENDOFTEXT|>."]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *sample_texts,
                *["the same copy"] * 80,
                generate_random_text(rng, 20_000),
            ],
            -3,
        )
    )
    docs = with_conflicting_columns(
        table(spark, [*texts.items(), (4, texts[4]), (None, "unnamed")])
    )
    pieces = pack_documents(
        docs, resolve_tokenizer_path(tokenizer_name), 2, window=100, shard_bytes=30_000
    ).collect()
    lengths = assert_valid_packing(pieces, texts, 100, tokenizer_name)
    assert {piece.sequence_id for piece in pieces} == set(
        range(math.ceil(sum(lengths) / 100))
    )
    assert get_placements(pieces) == brute_force(texts, 100, tokenizer_name)


def test_sequences_are_grouped_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(2)
    topics = [
        ["".join(rng.choices("abcdefghij", k=9)) for _ in range(25)] for _ in range(12)
    ]
    docs = table(
        spark,
        [
            (doc_id, " ".join(rng.choices(topics[doc_id % 12], k=20)))
            for doc_id in range(600)
        ],
    )
    settings = {"end_id": 2, "window": 512, "shard_bytes": 90_000}
    pieces = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), **settings
    ).collect()
    topics_by_sequence = defaultdict(list)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].append(piece.doc_id % 12)
    assert sum(
        max(Counter(topic_ids).values()) for topic_ids in topics_by_sequence.values()
    ) > 0.85 * len(pieces)
    repartitioned = pack_documents(
        docs.repartition(7), resolve_tokenizer_path(WORD_TOKENIZER), **settings
    ).collect()
    assert sorted(repartitioned) == sorted(pieces)


@pytest.mark.parametrize("shard_bytes", [1500, 1 << 30])
def test_placements_match_full_corpus_search_regardless_of_sharding(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(packing, "OFFERS_PER_GROUP", 64)
    rng = random.Random(3)
    texts = {
        doc_id: generate_random_text(rng, rng.randrange(5, 25), 150)
        for doc_id in range(48)
    }
    pieces = pack_documents(
        table(spark, texts.items()),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        200,
        shard_bytes,
    ).collect()
    lengths = assert_valid_packing(pieces, texts, 200)
    assert len(lengths) == math.ceil(sum(lengths) / 200) and get_placements(
        pieces
    ) == brute_force(texts, 200)


def test_multi_band_search_limits_concurrent_index_copies_on_disk(spark, monkeypatch):
    rng = random.Random(5)
    original_cogroup = GroupedData.cogroup
    row_counts = []
    texts = {
        doc_id: generate_random_text(rng, rng.randrange(10, 20), 150)
        for doc_id in range(24)
    }

    def cogroup_spy(seeds: GroupedData, docs: GroupedData):
        row_counts.append(sum(group["count"] for group in docs.count().collect()))
        return original_cogroup(seeds, docs)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    monkeypatch.setattr(packing, "OPENING_SHARES", (1,))
    pieces = pack_documents(
        table(spark, texts.items()), resolve_tokenizer_path(WORD_TOKENIZER), 2, 120, 600
    ).collect()
    assert get_placements(pieces) == brute_force(texts, 120)
    assert max(row_counts) <= len(texts) < sum(row_counts)


def test_pools_are_packed_fully_and_independently(spark):
    rng = random.Random(4)
    texts = {
        doc_id: generate_random_text(rng, rng.randrange(60), 150)
        for doc_id in range(40)
    }
    pieces = pack_documents(
        table(spark, texts.items()),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        150,
        pools=3,
    ).collect()
    lengths = assert_valid_packing(pieces, texts, 150)
    assert len({(piece.doc_id, piece.sequence_id % 3) for piece in pieces}) == 40
    assert len(lengths) < sum(lengths) / 150 + 3


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (7, 0, 1, 1, 0, 2, pack_token_ids([2])),
        (8, 0, 2, 2, 0, 0, pack_token_ids([70000, 2])),
        (9, 0, 2, 2, 1, 0, pack_token_ids([5, 2])),
    ]
    assert_rows(
        build_padded_sequences(table(spark, rows, PIECES), pad_id=300, window=8),
        [
            (0, 3, [8, 7], [0, 2], pack_token_ids([70000, 2, 2] + [300] * 5)),
            (1, 2, [9], [0], pack_token_ids([5, 2])),
        ],
    )


def test_query_packs_every_document_with_minimal_padding(spark, small_dir):
    texts = dict(
        rows_of(
            queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    pieces = queries.packed_pieces(spark, small_dir).collect()
    lengths = assert_valid_packing(pieces, texts, 4096)
    assert len(lengths) == math.ceil(sum(lengths) / 4096) and get_placements(
        pieces
    ) == brute_force(texts, 4096)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    pieces = pack_documents(
        table(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert_rows(pieces, [(1, 0, 1, 1, 0, 0, pack_token_ids([2]))] * len(rows))
