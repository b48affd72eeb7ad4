"""Tests for unigram encoding, decoding and token counts against a reference Viterbi tokenizer and SentencePiece."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from clickrank.llm import queries
from clickrank.llm.piece_codec import (
    decode_documents,
    encode_documents,
    check_round_trips,
)
from clickrank.llm.token_counts import count_tokens, token_totals
from clickrank.llm.tries import DoubleArrayTrie, PrefixTrie
from clickrank.llm.unigram import SCORE_UNIT, Vocabulary, resolve_tokenizer_path
from tests.comparing import assert_rows, rows_of
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_random_text,
    table,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a" * 3000,
    " " * 100 + "-" * 333,
    "the then there thereof",
    generate_random_text(random.Random(0), 40_000),
]
BYTE_STRINGS = st.sets(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=5).map(bytes)
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def best_cuts(vocabulary) -> list[list[int]]:
    return reference_tokenize(vocabulary, TEXTS)


def reference_tokenize(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    """Return each text's highest-scoring segmentation, trying every piece at every position without pre-splitting."""
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.surfaces.to_pylist())
        if piece_id > 2
    }
    scores = [round(score / SCORE_UNIT) for score in vocabulary.log_scores]

    def viterbi_segment(data: bytes) -> list[int]:
        best = [(0, 0, 0)]
        for end in range(1, len(data) + 1):
            candidates = (
                (start, piece_to_id.get(data[start:end]))
                for start in range(max(end - 48, 0), end)
            )
            best.append(
                max(
                    (best[start][0] + scores[piece], -start, piece)
                    for start, piece in candidates
                    if piece
                )
            )
        ids, end = [], len(data)
        while end:
            ids.append(best[end][2])
            end = -best[end][1]
        return ids[::-1]

    return [viterbi_segment(f" {text}".encode() if text else b"") for text in texts]


@settings(database=None, deadline=None)
@given(BYTE_STRINGS, BYTE_STRINGS)
def test_double_array_trie_contains_only_inserted_keys(keys, other_keys):
    entries = {key: i for i, key in enumerate(keys)}
    trie = DoubleArrayTrie(entries)
    for key in keys | other_keys:
        states = np.zeros(1, np.int32)
        for byte in key:
            _, states = trie.step(states, np.full(len(states), byte, np.uint8))
        assert trie.value[states].max(initial=-1) == entries.get(key, -1)


@settings(database=None, deadline=None)
@given(BYTE_STRINGS.map(list))
def test_prefix_trie_has_one_node_per_prefix(keys):
    trie = PrefixTrie(pa.array(keys, pa.binary()))
    prefixes = [b""]
    for parent, label in zip(trie.parents[1:], trie.labels[1:]):
        prefixes.append(prefixes[parent] + bytes([label]))
    assert sorted(prefixes[1:]) == sorted(
        {key[: end + 1] for key in keys for end in range(len(key))}
    )
    assert [prefixes[node] for node in trie.terminals] == keys


def test_encoding_matches_reference_and_round_trips(spark, vocabulary, best_cuts):
    docs = with_conflicting_columns(table(spark, enumerate(TEXTS)))
    encoded = encode_documents(docs, vocabulary)
    decoded = decode_documents(encoded.drop("text"), vocabulary)
    assert set(decoded.columns) == {"doc_id", "text", *CONFLICTING_COLUMNS}
    expected = [
        (doc_id, ids, text or "")
        for doc_id, (ids, text) in enumerate(zip(best_cuts, TEXTS))
    ]
    assert_rows(decoded.select("doc_id", "ids", "text"), expected)
    assert_rows(
        check_round_trips(docs, vocabulary).select("doc_id", "ids", "decoded"), expected
    )


def test_unigram_encoding_matches_sentencepiece(spark, vocabulary, small_dir, tmp_path):
    model = sentencepiece_model_pb2.ModelProto()
    with open(resolve_tokenizer_path(queries.PIECE_MODEL), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    # Quantize the synthetic scores so that SentencePiece can sum them in float32 without rounding error.
    for piece, score in zip(model.pieces, vocabulary.log_scores):
        piece.score = round(score * 64) / 64 if piece.type == piece.NORMAL else 0
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())

    corpus_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts = [
        text
        for text in (*EDGE_CASE_TEXTS, *corpus_texts)
        if text is not None and "▁" not in text
    ]
    encoded = encode_documents(table(spark, enumerate(texts)), Vocabulary(str(path)))
    assert_rows(
        encoded.drop("text"),
        enumerate(SentencePieceProcessor(model_file=str(path)).encode(texts)),
    )


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary):
    lead_byte_id, letter_id = 3 + 0xE2, 3 + ord("A")
    rows = [
        (1, None),
        (2, []),
        (3, [1, letter_id, 2]),
        (4, [lead_byte_id, letter_id]),
        (5, [letter_id, None, -1, 10**6]),
    ]
    decoded = decode_documents(
        table(spark, rows, "doc_id bigint, ids array<int>"), vocabulary
    )
    assert_rows(
        decoded.drop("ids"),
        [(1, ""), (2, ""), (3, "A"), (4, "�A"), (5, "A" + " ⁇ " * 3)],
    )


def test_token_counts_match_reference(spark, vocabulary, best_cuts):
    counts = count_tokens(
        with_conflicting_columns(table(spark, enumerate(TEXTS))), vocabulary
    )
    assert "Exchange" not in get_physical_plan(counts)
    for doc_id, n_bytes, _, n_tokens, score in rows_of(counts):
        assert (n_bytes, n_tokens) == (
            len((TEXTS[doc_id] or "").encode()),
            len(best_cuts[doc_id]),
        )
        assert math.isclose(
            score, vocabulary.log_scores[best_cuts[doc_id]].sum(), rel_tol=1e-6
        )


def test_duplicate_rows_and_null_keys_are_counted_and_encoded(spark, vocabulary):
    rows = [(None, "the", None), (None, "the", None), (1, None, "web")]
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    assert_rows(
        count_tokens(docs, vocabulary).select("doc_id", "n_tokens"),
        [(None, 1), (None, 1), (1, 0)],
    )
    assert_rows(
        token_totals(docs, vocabulary, ["source"]), [(None, 2, 6, 2), ("web", 1, 0, 0)]
    )
    assert_rows(
        encode_documents(docs, vocabulary).selectExpr("doc_id", "size(ids)"),
        [(None, 1), (None, 1), (1, 0)],
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs = table(spark, [])
    assert not rows_of(count_tokens(docs, vocabulary)) and not rows_of(
        check_round_trips(docs, vocabulary)
    )
    assert not rows_of(decode_documents(encode_documents(docs, vocabulary), vocabulary))


def test_queries_agree_on_token_counts_and_all_documents_round_trip(spark, small_dir):
    round_trip = queries.piece_round_trip(spark, small_dir).select(
        "doc_id", "n_tokens", "round_trip"
    )
    counts = queries.document_token_counts(spark, small_dir)
    assert_rows(round_trip, rows_of(counts.selectExpr("doc_id", "n_tokens", "true")))


def test_query_token_ids_and_counts_match_reference(spark, vocabulary, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected_ids = dict(
        zip(docs["doc_id"], reference_tokenize(vocabulary, docs["text"]))
    )
    assert_rows(
        queries.piece_round_trip(spark, small_dir).select("doc_id", "ids"),
        expected_ids.items(),
    )
    counts = queries.document_token_counts(spark, small_dir).select(
        "doc_id", "n_tokens"
    )
    assert_rows(counts, [(doc_id, len(ids)) for doc_id, ids in expected_ids.items()])
