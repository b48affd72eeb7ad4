"""Exact all-pairs similarity join: find term vectors whose cosine meets a threshold, using prefix filtering.

Every text sorts its terms in the same global order, rarest first. The terms two texts share from a given term onward
contribute at most the product of their suffix norms to the cosine. This upper bound decreases with each term, so texts
are joined only on the prefix where it is still high, which excludes the common terms.

The prefix is slightly longer than needed to find every matching pair. Most false positives can then be pruned by
their partial dot product over the prefix, and only the few remaining candidates are scored in full.

With a fixed vocabulary, a constant fraction of all pairs are false positives, so they are never shuffled or stored.
Texts are indexed once into blocks of bounded size, which are grouped into shards (the `shelf` column). Each task joins
one tile: a pair of shards. Tiles run in sequential waves, so only a few copies of the index are on disk at any time.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickrank.core.arrays import (
    expand_ranges,
    to_matrix,
    slices_by_size,
    to_arrow_array,
)
from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.ordered import add_row_number
from clickrank.core.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_cleanup,
)
from clickrank.defaults import SCORE_DECIMALS

# Texts are joined on a term while the upper bound is at least this fraction of the threshold.
_JOINED_SHARE = 0.75
# Approximate limits on the number of texts and term entries per block.
_BLOCK_TEXTS, _BLOCK_WORDS = 8192, 2**19
# Maximum blocks per shard, and the number of subsequent shards in the ring that each shard is paired with per wave.
_SHELF_BLOCKS, _WAVE_PARTNERS = 10, 3
# A term's code is its document frequency, followed by this many bits for its row number among equally frequent terms.
_NUMBER_BITS = 27

_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 32, 2**16

_ARRAYS = {
    "vocabulary": "<i8",
    "offsets": "<i8",
    "words": "<i4",
    "weights": "<f8",
    "postings": "<i4",
    "rests": "<f4",
    "groups": "<i8",
}


@dataclass(frozen=True)
class CandidatePairs:
    """Candidate pairs `a < b` with their `cosine`, split into `waves` that are evaluated sequentially."""

    waves: list[DataFrame]

    def count(self) -> int:
        """Return the number of candidate pairs."""
        return sum(wave.count() for wave in self.waves)

    def isEmpty(self) -> bool:
        """Return whether there are no candidate pairs. Named to match `DataFrame.isEmpty`."""
        return all(wave.isEmpty() for wave in self.waves)

    def reaching(self, threshold: float) -> DataFrame:
        """Return `a, b, similarity` for pairs whose rounded cosine meets `threshold`. Only these are materialized."""

        def materialize_matches(wave: DataFrame) -> DataFrame:
            prefiltered = wave.filter(col("cosine") >= threshold - 10**-SCORE_DECIMALS)
            rounded = prefiltered.selectExpr(
                "a", "b", f"round(cosine, {SCORE_DECIMALS}) AS similarity"
            )
            return materialize(rounded.filter(col("similarity") >= threshold))

        with freeing_shuffles(self.waves[0].sparkSession):
            return union_by_name(map(materialize_matches, self.waves))


@dataclass(frozen=True)
class WordVectors:
    """L2-normalized text vectors, stored in an `index` with one row per block. `blocks` is the block count."""

    index: DataFrame
    blocks: int

    @classmethod
    def of(cls, texts: DataFrame, articles: int) -> "WordVectors":
        """Build IDF-weighted vectors from a `text` id, distinct `terms` and `copies`. `articles` is the corpus size."""
        text_terms = texts.selectExpr(
            "text", "array(0L) AS groups", "copies", "explode(terms) AS term"
        )
        weight_expr = (
            f"ln((1 + {articles:d}L) / (1 + shiftright(code, {_NUMBER_BITS}))) + 1"
        )
        return cls._indexed(texts, text_terms, weight_expr)

    @classmethod
    def of_weighted(cls, texts: DataFrame) -> "WordVectors":
        """Build vectors from a `text` id, distinct `terms`, their positive `weights` and a fixed-length `groups` array.

        Two texts are never paired if they have the same nonzero group at the same array position.
        """
        entries_expr = "inline(arrays_zip(terms, weights)) AS (term, weight)"
        return cls._indexed(
            texts,
            texts.selectExpr("text", "groups", "1 AS copies", entries_expr),
            "weight",
        )

    @classmethod
    def _indexed(
        cls, texts: DataFrame, text_terms: DataFrame, weight_expr: str
    ) -> "WordVectors":
        num_texts, num_entries = texts.selectExpr(
            "count(*)", "ifnull(sum(size(terms)), 0)"
        ).first()
        num_blocks = max(
            math.ceil(num_texts / _BLOCK_TEXTS),
            math.ceil(num_entries / _BLOCK_WORDS),
            1,
        )
        id_type = texts.schema["text"].dataType.simpleString()
        schema = ", ".join(
            [
                "block int",
                f"ids array<{id_type}>",
                *(f"{name} binary" for name in _ARRAYS),
            ]
        )

        def build_index() -> DataFrame:
            terms = add_row_number(
                text_terms.groupBy("term").agg(F.sum("copies").alias("df")),
                ["df"],
                ["term"],
                "number",
            )
            number_expr = f"if(number < {1 << _NUMBER_BITS}, number, raise_error('The vocabulary is too large.'))"
            encoded = lookup_join(
                text_terms,
                terms.selectExpr(
                    "term", f"df * {1 << _NUMBER_BITS} + {number_expr} AS code"
                ),
                "term",
            )
            block_expr = f"int(pmod(xxhash64(text), {num_blocks})) AS block"
            entries = encoded.selectExpr(
                block_expr, "text", "groups", "code", f"{weight_expr} AS weight"
            )
            return (
                entries.repartitionById(max(num_blocks, 2), "block")
                .groupBy("block")
                .applyInArrow(_index, schema)
            )

        return cls(
            materialize_with_cleanup(texts.sparkSession, build_index), num_blocks
        )

    def candidates(self, threshold: float) -> CandidatePairs:
        """Return the candidate pairs that pass the prefix filter."""
        kernel = partial(_join_tile_blocks, least=_cosine_lower_bound(threshold))
        id_type = self.index.schema["ids"].dataType.elementType.simpleString()
        cores = self.index.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(self.blocks / _SHELF_BLOCKS),
            min(self.blocks, math.ceil(2 * cores / _WAVE_PARTNERS)),
        )
        sharded = self.index.selectExpr(
            f"block % {num_shards} AS shelf", "struct(*) AS indexed"
        )

        def build_wave(min_gap: int) -> DataFrame:
            max_gap = min(min_gap + _WAVE_PARTNERS - 1, num_shards // 2)
            replicas = sharded.selectExpr(
                "*", f"explode(sequence({min_gap}, {max_gap})) AS gap"
            )
            start_shards_expr = (
                f"array_distinct(array(shelf, pmod(shelf - gap, {num_shards})))"
            )
            replicas = replicas.selectExpr("*", f"explode({start_shards_expr}) AS low")
            # Shards directly opposite each other in the ring would otherwise be joined twice.
            replicas = replicas.filter(f"2 * gap < {num_shards} OR low < gap")
            tiles = replicas.selectExpr(
                f"(gap - {min_gap}) * {num_shards} + low AS tile",
                "gap",
                "shelf",
                "indexed",
            )
            tiles = tiles.repartitionById(
                max((max_gap - min_gap + 1) * num_shards, 2), "tile"
            )
            scored = tiles.mapInArrow(
                kernel, f"one {id_type}, other {id_type}, cosine double"
            )
            return scored.selectExpr(
                "least(one, other) AS a", "greatest(one, other) AS b", "cosine"
            )

        return CandidatePairs(
            [
                build_wave(min_gap)
                for min_gap in range(0, num_shards // 2 + 1, _WAVE_PARTNERS)
            ]
        )

    def pairs(self, threshold: float) -> DataFrame:
        """Return every pair `a < b` whose rounded `similarity` meets `threshold`, which must be positive."""
        return self.candidates(threshold).reaching(threshold)


def _cosine_lower_bound(threshold: float) -> float:
    """Return a bound just below any cosine that rounds to `threshold`."""
    if threshold <= 0:
        raise ValueError("The threshold must be above 0, which every pair reaches.")
    return threshold - 10**-SCORE_DECIMALS


@dataclass(frozen=True)
class _Block:
    """CSR vectors: text i spans `offsets[i]:offsets[i + 1]` of `words` (indices into `vocabulary`) and `weights`.

    `postings` is the inverted index: entry positions sorted by term, then by descending `rests`. These are the suffix
    norms (the L2 norm of the text's vector from that term onward), plus a small margin.
    """

    ids: pa.Array
    vocabulary: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    postings: np.ndarray
    rests: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Block":
        arrays = {
            name: np.frombuffer(row[name].as_buffer(), dtype)
            for name, dtype in _ARRAYS.items()
        }
        return cls(row["ids"].values, **arrays)

    def text_of_entry(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))


def _index(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by([("text", "ascending"), ("code", "ascending")])
    texts = to_arrow_array(entries["text"]).dictionary_encode()
    weights = entries["weight"].to_numpy()
    text_idx = texts.indices.to_numpy()
    offsets = np.append(0, np.cumsum(np.bincount(text_idx)))
    vocabulary, term_idx = np.unique(entries["code"].to_numpy(), return_inverse=True)
    weights = weights / np.sqrt(np.bincount(text_idx, np.square(weights)))[text_idx]
    cumulative_squares = np.append(0, np.cumsum(np.square(weights)))
    # The margin covers rounding error from the cumulative sums and the float32 cast.
    suffix_norms = np.sqrt(
        cumulative_squares[offsets[1:]][text_idx] - cumulative_squares[:-1] + 1e-5
    )
    postings = np.lexsort((-suffix_norms, term_idx))
    groups = to_matrix(entries["groups"])[offsets[:-1]].T
    block = _Block(
        texts.dictionary,
        vocabulary,
        offsets,
        term_idx,
        weights,
        postings,
        suffix_norms[postings],
        groups,
    )
    arrays = {
        name: [getattr(block, name).astype(dtype).tobytes()]
        for name, dtype in _ARRAYS.items()
    }
    ids = pa.ListArray.from_arrays([0, len(block.ids)], block.ids)
    return pa.table({"block": entries["block"][:1], "ids": ids} | arrays)


def _join_tile_blocks(
    batches: Iterator[pa.RecordBatch], least: float
) -> Iterator[pa.RecordBatch]:
    """Join each block of a tile with the blocks of the other shard, or self-join the shard if `gap` is 0."""
    tiles = defaultdict(list)
    for batch in batches:
        for tile, gap, shard, row in zip(
            *(column.to_pylist() for column in batch.columns[:3]), batch["indexed"]
        ):
            tiles[tile, gap].append((shard, _Block.of(row)))
    for (_, gap), blocks in tiles.items():
        for (left_shard, one), (right_shard, other) in combinations_with_replacement(
            blocks, 2
        ):
            if not gap or left_shard != right_shard:
                yield from _join_blocks(one, other, least)


def _join_blocks(one: _Block, other: _Block, least: float) -> Iterator[pa.RecordBatch]:
    buffer, num_pairs = [], 0
    for scored in _score_candidate_pairs(one, other, least):
        buffer.append(scored)
        num_pairs += len(scored[0])
        if num_pairs >= _WORDS_AT_ONCE:
            yield _to_pair_batch(buffer, one, other)
            buffer, num_pairs = [], 0
    if num_pairs:
        yield _to_pair_batch(buffer, one, other)


def _to_pair_batch(found: list[tuple], one: _Block, other: _Block) -> pa.RecordBatch:
    left_idx, right_idx, cosines = map(np.concatenate, zip(*found))
    return pa.record_batch(
        {
            "one": one.ids.take(left_idx),
            "other": other.ids.take(right_idx),
            "cosine": cosines,
        }
    )


def _find_posting_ranges(
    one: _Block, other: _Block, cutoff: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map each entry of `one` to its term index in `other` and the posting range whose upper bound meets `cutoff`."""
    vocab_map = other.vocabulary.searchsorted(one.vocabulary)
    vocab_map[other.vocabulary.take(vocab_map, mode="clip") != one.vocabulary] = len(
        other.vocabulary
    )
    term_idx = vocab_map.take(one.words)
    keys = 4.0 * other.words.take(other.postings) - other.rests
    starts = keys.searchsorted(4.0 * np.arange(len(other.vocabulary) + 1) - 2).take(
        term_idx
    )
    stops = np.empty_like(starts)
    stops[one.postings] = keys.searchsorted(
        4.0 * term_idx.take(one.postings) - (cutoff / one.rests).clip(0, 2), "right"
    )
    return term_idx, starts, stops


def _score_candidate_pairs(
    one: _Block, other: _Block, least: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (indices in `one`, indices in `other`, cosines) for the text pairs that could reach `least`."""
    cutoff = _JOINED_SHARE * least
    num_right = len(other.ids)
    width = len(other.vocabulary) + 1
    term_idx, starts, stops = _find_posting_ranges(one, other, cutoff)
    posting_texts = other.text_of_entry().take(other.postings)
    posting_weights = other.weights.take(other.postings)
    text_idx = one.text_of_entry()
    lengths = np.diff(other.offsets)
    groups = zip(
        one.groups.reshape(-1, len(one.ids)), other.groups.reshape(-1, num_right)
    )
    groups = [
        (left_groups, right_groups)
        for left_groups, right_groups in groups
        if left_groups.any()
    ]

    # Both buffers are flattened matrices with one row per text in the batch, and are reset to zero between batches.
    partial_scores = np.zeros(_TEXTS_AT_ONCE * num_right)
    vectors = np.zeros(_TEXTS_AT_ONCE * width)
    costs = np.add.reduceat(stops - starts, one.offsets[:-1]).clip(
        _WORDS_AT_ONCE // _TEXTS_AT_ONCE
    )
    for batch in slices_by_size(costs, _WORDS_AT_ONCE):
        batch_entries = slice(one.offsets[batch.start], one.offsets[batch.stop])
        rows = text_idx[batch_entries] - batch.start
        entry_idx, posting_idx = expand_ranges(
            starts[batch_entries], stops[batch_entries]
        )
        pair_keys = (rows * num_right).take(entry_idx) + posting_texts.take(posting_idx)
        np.add.at(
            partial_scores,
            pair_keys,
            one.weights[batch_entries].take(entry_idx)
            * posting_weights.take(posting_idx),
        )
        candidates = np.sort(
            pair_keys[partial_scores.take(pair_keys) >= least - cutoff]
        )
        partial_scores[pair_keys] = 0
        left_idx, right_idx = np.divmod(
            candidates[np.diff(candidates, prepend=-1) > 0], num_right
        )
        is_eligible = (
            batch.start + left_idx < right_idx
            if one is other
            else np.ones(len(left_idx), bool)
        )
        for left_groups, right_groups in groups:
            is_eligible &= (
                left_groups[batch.start + left_idx] != right_groups[right_idx]
            ) | (right_groups[right_idx] == 0)
        left_idx = left_idx[is_eligible]
        right_idx = right_idx[is_eligible]

        dense_idx = rows * width + term_idx[batch_entries]
        vectors[dense_idx] = one.weights[batch_entries]
        for chunk in slices_by_size(lengths[right_idx], _WORDS_AT_ONCE):
            pair_idx, entry_idx = expand_ranges(
                other.offsets[right_idx[chunk]], other.offsets[right_idx[chunk] + 1]
            )
            left_weights = vectors.take(
                (left_idx[chunk] * width).take(pair_idx) + other.words.take(entry_idx)
            )
            yield batch.start + left_idx[chunk], right_idx[chunk], np.bincount(
                pair_idx, left_weights * other.weights.take(entry_idx)
            )
        vectors[dense_idx] = 0
