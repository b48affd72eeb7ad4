"""BM25 search over one document shard for a batch of seed documents, using corpus-wide statistics.

Each seed's query consists of all its distinct terms. Posting weights are quantized to integers that fit in a byte,
so scores are exact sums and do not depend on which shard a document is in.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickrank.core.arrays import (
    index_chunks,
    expand_ranges,
    slices_by_size,
    nonzero_indices,
    to_arrow_array,
)
from clickrank.llm.batches import (
    offsets_from_lengths,
    to_binary_array,
    list_offsets,
    to_byte_buffer,
    multiplicative_hash,
)

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Terms are identified by 32 bits of their hash, and term frequencies are stored in 16 bits.
TERM_TYPE = np.dtype("<i4")
REPEATS_TYPE = np.dtype("<u2")

# Terms that occur in more than this fraction of the documents are scored using a dense row.
_DENSE_SHARE = 1 / 16
# Target postings per index, and the minimum counted per document, which keeps local document ids within 16 bits.
_POSTINGS_AT_ONCE, _LEAST_POSTINGS = 2 << 20, 256
_SEEDS_AT_ONCE = 64
_SPARSE_AT_ONCE = 1 << 20


class CorpusStats(NamedTuple):
    """The document count and the mean document length in terms."""

    size: int
    mean_length: float

    def weights(self, holders: np.ndarray) -> np.ndarray:
        """Convert document frequencies (`holders`) to IDF weights below 255. Terms in half the corpus or more get 0."""
        return (
            255
            * np.log((self.size - holders + 0.5) / (holders + 0.5)).clip(0)
            / math.log(self.size + 1)
        )

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: the term frequency at which a term contributes half its weight."""
        return SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * doc_lengths / (self.mean_length or 1)
        )


def unpack_binary_column(
    column: pa.Array, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of dtype `kind` and the row offsets into that array."""
    data, byte_offsets = to_byte_buffer(column)
    return data.view(kind), byte_offsets // kind.itemsize


class InvertedIndex:
    """Weighted posting lists over `docs` for the terms in `vocabulary`, which must be sorted in ascending order."""

    def __init__(
        self,
        docs: pa.Table,
        vocabulary: np.ndarray,
        weights: np.ndarray,
        corpus: CorpusStats,
    ):
        hashes, offsets = unpack_binary_column(to_arrow_array(docs["terms"]), TERM_TYPE)
        entries = np.empty(
            len(hashes),
            [("repeats", REPEATS_TYPE), ("doc", "<u2"), ("term", TERM_TYPE)],
        )
        entries["repeats"], _ = unpack_binary_column(
            to_arrow_array(docs["repeats"]), REPEATS_TYPE
        )
        entries["doc"], entries["term"] = (
            np.repeat(np.arange(len(docs), dtype="<u2"), np.diff(offsets)),
            hashes,
        )
        packed = entries.view("<i8")
        term_prefixes = vocabulary.astype(np.int64) << 32
        packed.sort()
        starts = packed.searchsorted(term_prefixes)
        stops = packed.searchsorted(term_prefixes | 0xFFFFFFFF, "right")
        terms, positions = expand_ranges(starts, stops)
        postings = packed.take(positions).view(entries.dtype)
        length_norms = corpus.damping(docs["n_terms"].to_numpy()).take(postings["doc"])
        impacts = np.rint(
            weights.take(terms)
            * postings["repeats"]
            / (postings["repeats"] + length_norms)
        ).astype(np.uint16)

        self._size = len(docs)
        self._holders = stops - starts
        is_dense = self._holders > max(_DENSE_SHARE * len(docs), 16)
        self._row_of = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        dense_rows = np.zeros((is_dense.sum(), len(docs)), np.uint16)
        dense_mask = np.repeat(is_dense, self._holders)
        dense_rows[self._row_of[terms[dense_mask]], postings["doc"][dense_mask]] = (
            impacts[dense_mask]
        )
        self._rows = list(dense_rows)
        self._lists = [
            to_binary_array(values, offsets_from_lengths(self._holders))
            for values in (postings["doc"].copy(), impacts)
        ]

    def scores(self, terms: np.ndarray, query_lengths: np.ndarray) -> np.ndarray:
        """Return the query-by-document score matrix, given the queries' flattened `terms` and their lengths."""
        scores = np.zeros(
            (len(query_lengths), self._size),
            np.uint16 if query_lengths.max() <= 256 else np.uint32,
        )
        queries = np.repeat(np.arange(len(query_lengths)), query_lengths)
        rows = self._row_of[terms]
        query_scores = list(scores)
        for query, row in zip(queries[rows >= 0].tolist(), rows[rows >= 0].tolist()):
            query_scores[query] += self._rows[row]
        queries, terms = queries[rows < 0], terms[rows < 0]
        doc_freqs = self._holders[terms]
        for chunk in slices_by_size(doc_freqs, _SPARSE_AT_ONCE):
            docs, impacts = (
                np.frombuffer(lists.take(terms[chunk]).buffers()[2], np.uint16)
                for lists in self._lists
            )
            flat_indices = np.repeat(queries[chunk] * self._size, doc_freqs[chunk])
            flat_indices += docs
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                impacts.astype(scores.dtype, copy=False),
            )
        return scores


def top_k_neighbours(
    seeds: pa.Table,
    docs: pa.Table,
    corpus: CorpusStats,
    depth: int,
    bits: int,
    min_keys: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and ranking keys of each seed's top `depth` documents. `docs` must be sorted by id.

    Keys order by score, truncated to its leading `bits`, then by a hash of the seed-document pair; higher is better.
    This makes keys comparable across shards and lets seeds with tied neighbours select different ones.

    `min_keys` holds the lowest key each seed needs. Results below it may be omitted and replaced with -1.
    """
    queries = to_arrow_array(seeds["query"])
    hashes, doc_freqs = (field.to_numpy() for field in queries.flatten().flatten())
    encoded = pa.array(hashes).dictionary_encode()
    order = np.argsort(encoded.dictionary.to_numpy())
    vocabulary = encoded.dictionary.to_numpy()[order]
    terms = np.argsort(order)[encoded.indices.to_numpy()]
    vocab_doc_freqs = np.zeros(len(order))
    offsets = list_offsets(queries)
    depth = min(depth, len(docs))
    vocab_doc_freqs[terms] = doc_freqs

    seed_hashes = multiplicative_hash(seeds["sequence_id"].to_numpy())
    doc_ids = docs["doc_id"].to_numpy().view(np.uint64)
    best_keys, best_docs = np.full((2, len(seeds), depth), -1)
    for block in slices_by_size(
        np.maximum(docs["n_postings"].to_numpy(), _LEAST_POSTINGS), _POSTINGS_AT_ONCE
    ):
        index = InvertedIndex(
            docs[block], vocabulary, corpus.weights(vocab_doc_freqs), corpus
        )
        for chunk in index_chunks(len(seeds), _SEEDS_AT_ONCE):
            scores = index.scores(
                terms[offsets[chunk[0]] : offsets[chunk[-1] + 1]],
                offsets[chunk + 1] - offsets[chunk],
            )
            thresholds = (
                best_keys[chunk, -1] >> 32
                if block.start >= depth
                else _truncate_scores(_top_k_lower_bound(scores, depth), bits)
            )
            if min_keys is not None:
                thresholds = np.maximum(thresholds, min_keys[chunk] >> 32).clip(
                    max=np.iinfo(scores.dtype).max
                )
            row, column = nonzero_indices(
                scores >= thresholds.astype(scores.dtype)[:, None]
            )
            tiebreakers = (
                multiplicative_hash(seed_hashes[chunk[row]] ^ doc_ids[block][column])
                >> 32
            ).view(np.int64)
            positions = depth + np.arange(len(row)) - row.searchsorted(row)
            keys, candidates = np.full(
                (2, len(chunk), positions.max(initial=depth) + 1), -1
            )
            keys[:, :depth], keys[row, positions] = (
                best_keys[chunk],
                _truncate_scores(scores[row, column], bits) << 32 | tiebreakers,
            )
            candidates[:, :depth], candidates[row, positions] = (
                best_docs[chunk],
                block.start + column,
            )
            top_indices = (
                np.arange(len(chunk))[:, None],
                np.argsort(-keys, axis=1, kind="stable")[:, :depth],
            )
            best_keys[chunk], best_docs[chunk] = (
                keys[top_indices],
                candidates[top_indices],
            )
    return best_docs, best_keys


def _top_k_lower_bound(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a lower bound on each row's top `count` scores, or 0 if the row has fewer scores than that."""
    n_groups = min(8 * count, scores.shape[1])
    if n_groups < count:
        return np.zeros(len(scores), scores.dtype)
    group_maxima = (
        scores[:, : scores.shape[1] // n_groups * n_groups]
        .reshape(len(scores), -1, n_groups)
        .max(axis=1)
    )
    return np.partition(group_maxima, -count, axis=1)[:, -count]


def _truncate_scores(scores: np.ndarray, bits: int) -> np.ndarray:
    """Zero out all but the leading `bits` of each score."""
    shift = (np.frexp(scores)[1] - bits).clip(0)
    return scores.astype(np.int64) >> shift << shift
