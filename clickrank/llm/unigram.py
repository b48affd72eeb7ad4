"""Load a unigram vocabulary from a SentencePiece model and segment text with the Viterbi algorithm."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from clickrank.llm.batches import offsets_from_lengths, to_binary_array, to_byte_buffer
from clickrank.llm.tries import DoubleArrayTrie, PrefixTrie

# SentencePiece's whitespace marker, and the decoded text of the unknown token.
SPACE_MARKER, UNKNOWN_TEXT = "▁", " ⁇ "
# An out-of-vocabulary character scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
# Scores are summed as fixed-point integers in this unit, so totals and ties do not depend on where a text is split.
SCORE_UNIT = 2.0**-20
_LENGTH_BITS = 8


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class BestPaths:
    """Viterbi results for each prefix trie node: the best segmentation's score, last piece and backpointer."""

    scores: np.ndarray
    pieces: np.ndarray
    origins: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of pieces in each node's best segmentation."""
        counts = np.minimum(np.arange(len(self.origins)), 1)
        ancestors = self.origins
        while ancestors.any():
            counts = counts + counts[ancestors]
            ancestors = ancestors[ancestors]
        return counts


class Vocabulary:
    """Pieces and log scores loaded from a model with byte fallback. Only the calling process opens the model file.

    Unigram model scores are used as is. For a BPE model, merge ranks are converted to log probabilities with Zipf's
    law, and text is segmented with unigram Viterbi rather than the BPE merges. Texts are not normalized, and a space
    is prepended to each.

    Attributes:
        surfaces: the decoded bytes of each token id.
        log_scores: the score of each token id. A byte-fallback character's score is assigned to its leading byte.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("The model has no byte fallback.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            token_id
            for token_id in ids
            if not any(check(token_id) for check in special_checks)
        ]
        pieces = {
            model.id_to_piece(token_id).replace(SPACE_MARKER, " ").encode(): token_id
            for token_id in normal_ids
        }
        fallbacks = {bytes([byte]): token_id for byte, token_id in enumerate(byte_ids)}
        if max(map(len, pieces)) >> _LENGTH_BITS:
            raise ValueError("A piece has more than 255 bytes.")

        scores = np.array([model.get_score(token_id) for token_id in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_scores = np.zeros(len(ids))
        self.log_scores[normal_ids] = scores
        self.log_scores[byte_ids[:0x80] + byte_ids[0xC0:]] = (
            scores.min() - _FALLBACK_PENALTY
        )

        self.unknown_id = model.unk_id()
        surfaces = {
            token_id: piece for piece, token_id in (*fallbacks.items(), *pieces.items())
        }
        surfaces[self.unknown_id] = UNKNOWN_TEXT.encode()
        self.surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in ids], pa.large_binary()
        )
        # Insert pieces reversed, so one backward traversal finds every piece that ends at a given position.
        self._pieces = DoubleArrayTrie(
            {piece[::-1]: token_id for piece, token_id in (fallbacks | pieces).items()}
        )
        self._adjacent = np.zeros(1 << 16, bool)
        self._adjacent[
            [
                first << 8 | second
                for piece in pieces
                for first, second in pairwise(piece)
            ]
        ] = True

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts between bytes that are never adjacent in any piece, which preserves the best segmentation.

        Returns the flattened pre-tokens and per-text offsets. Null text is treated as empty and has no pre-tokens.
        """
        texts = texts.cast(pa.string()).fill_null("")
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def viterbi(self, trie: PrefixTrie) -> BestPaths:
        """Compute the best segmentation of every prefix, once per node. Ties prefer the longer last piece."""
        offsets, start_nodes, pieces = self._lattice(trie)
        # Pack each edge's index within its node into the low bits of its weight, so one reduction gives max and argmax.
        edge_ranks = np.arange(len(pieces)) - np.repeat(offsets[:-1], np.diff(offsets))
        weights = (
            np.rint(self.log_scores / SCORE_UNIT).astype(np.int64) << _LENGTH_BITS
        )[pieces] + edge_ranks
        best = np.zeros(len(trie.parents), np.int64)
        score_mask = -1 << _LENGTH_BITS
        for start, stop in pairwise(trie.levels.tolist()):
            edges = slice(offsets[start], offsets[stop])
            path_scores = (best[start_nodes[edges]] & score_mask) + weights[edges]
            best[start:stop] = np.maximum.reduceat(
                path_scores, offsets[start:stop] - edges.start
            )
        best_edges = (offsets[:-1] + (best & ~score_mask))[1:]
        return BestPaths(
            best >> _LENGTH_BITS,
            np.append(0, pieces[best_edges]),
            np.append(0, start_nodes[best_edges]),
        )

    def _lattice(self, trie: PrefixTrie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets, start nodes and ids of the pieces that end at each node, shortest first."""
        end_nodes = cursors = np.arange(1, len(trie.parents))
        states = np.zeros(len(end_nodes), np.int32)
        counts = np.zeros(len(trie.parents), np.int64)
        matches = []
        while len(end_nodes):
            active, states = self._pieces.step(states, trie.labels[cursors])
            end_nodes = end_nodes[active]
            cursors = trie.parents[cursors[active]]
            pieces = self._pieces.value[states]
            matched = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    end_nodes[matched],
                    counts[end_nodes[matched]],
                    cursors[matched],
                    pieces[matched],
                )
            )
            counts[end_nodes[matched]] += 1
            non_root = np.flatnonzero(cursors)
            end_nodes = end_nodes[non_root]
            cursors = cursors[non_root]
            states = states[non_root]
        offsets = offsets_from_lengths(counts)
        all_start_nodes, all_pieces = np.empty((2, offsets[-1]), np.int32)
        for end_nodes, edge_ranks, start_nodes, pieces in matches:
            edges = offsets[end_nodes] + edge_ranks
            all_start_nodes[edges], all_pieces[edges] = start_nodes, pieces
        return offsets, all_start_nodes, all_pieces
