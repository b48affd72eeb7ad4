"""SentencePiece encoding and decoding as column functions. The encode-decode round trip is lossless."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from clickrank.core.arrays import slices_by_size
from clickrank.llm.batches import (
    SLICE_BYTES,
    offsets_from_lengths,
    to_binary_array,
    list_offsets,
    to_byte_buffer,
    text_slices,
    text_udf,
)
from clickrank.llm.tries import PrefixTrie
from clickrank.llm.unigram import Vocabulary


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as the piece ids of the segmentation with the highest total log score.

    A character without a piece falls back to its UTF-8 bytes, as does a literal space marker, which would
    otherwise decode as a space. Ties are broken in favour of the longer last piece. Null and empty texts have no ids.
    """
    return text_udf(partial(_encode_texts, vocabulary=vocabulary), "array<int>")(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ids to text, converting space markers to spaces and removing the leading space added by encoding.

    Control ids produce no output. Unknown, null and out-of-range ids decode to U+2047 with a space on each side,
    invalid UTF-8 becomes U+FFFD, and a null array decodes to an empty string.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_slices = slices_by_size(np.diff(list_offsets(id_lists)), SLICE_BYTES // 4)
        return pa.concat_arrays(
            [_decode_ids(id_lists[row_slice], vocabulary) for row_slice in row_slices]
        )

    return arrow_udf(decode_batch, "string")(ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `ids` column with the encoded `text`. Requires no shuffle."""
    return docs.withColumn("ids", encode(col("text"), vocabulary))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `text` column with the decoded `ids`. Requires no shuffle."""
    return encoded.withColumn("text", decode(col("ids"), vocabulary))


def check_round_trips(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every row in one pass, so callers can verify that a vocabulary is lossless on a corpus.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.

    Returns:
        For each input row: `doc_id`, `text_sha256` (null is hashed as empty text), `ids`, and the `decoded` text.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            ids = _encode_texts(chunk["text"], vocabulary)
            encoded = chunk.drop_columns("text").append_column("ids", ids)
            yield encoded.append_column("decoded", _decode_ids(ids, vocabulary))

    hashed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "sha2(ifnull(text, ''), 256) AS text_sha256", "text"
    )
    return hashed_docs.mapInArrow(
        encode_and_decode,
        "doc_id bigint, text_sha256 string, ids array<int>, decoded string",
    )


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pre_tokens, offsets = vocabulary.pre_tokens(texts)
    encoded = _backtrack_pieces(pre_tokens.dictionary, vocabulary).take(
        pre_tokens.indices
    )
    return pa.ListArray.from_arrays(encoded.offsets.take(offsets), encoded.values)


def _decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(vocabulary.unknown_id).to_numpy()
    out_of_range = (ids < 0) | (ids >= len(vocabulary.surfaces))
    data, offsets = to_byte_buffer(
        vocabulary.surfaces.take(np.where(out_of_range, vocabulary.unknown_id, ids))
    )
    raw_texts = to_binary_array(data, offsets[list_offsets(id_lists)]).to_pylist()
    return pa.array(
        [raw.removeprefix(b" ").decode(errors="replace") for raw in raw_texts],
        pa.string(),
    )


def _backtrack_pieces(pre_tokens: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Backtrack the Viterbi path of each distinct pre-token to recover its piece ids."""
    trie = PrefixTrie(pre_tokens)
    paths = vocabulary.viterbi(trie)
    offsets = offsets_from_lengths(paths.counts()[trie.terminals])
    ids = np.empty(offsets[-1], np.int32)
    nodes = trie.terminals
    positions = offsets[1:] - 1
    while len(nodes):
        ids[positions], nodes = paths.pieces[nodes], paths.origins[nodes]
        nodes, positions = nodes[nodes > 0], positions[nodes > 0] - 1
    return pa.ListArray.from_arrays(offsets, ids)
