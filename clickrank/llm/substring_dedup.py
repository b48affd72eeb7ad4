"""Substring deduplication: remove passages that also occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every residue. For any
offset between two copies of a window, one of its first `period` words is therefore at a cover position in both.
Only the n-grams at cover positions (anchors) need to be hashed and compared across the corpus. Anchors shared by
two documents are then expanded to the surrounding windows, and only those candidate windows are compared.

Texts are shuffled once, by id, and read three times: to hash anchors, to hash windows and to remove duplicates.
Hashes are shuffled in packed blocks. Duplicates within a batch are resolved map-side and each batch emits a hash
only once. This limits skew: a passage in a third of all documents adds no more load to its bucket than one that
occurs once per batch.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ifnull, octet_length

from clickrank.core.arrays import expand_ranges
from clickrank.llm.batches import (
    WordBatch,
    offsets_from_lengths,
    to_binary_array,
    list_offsets,
    to_byte_buffer,
    run_offsets,
    multiplicative_hash,
    text_slices,
    text_udf,
)
from clickrank.llm.corpus import (
    deduplicate_by_id,
    select_columns_like,
    select_doc_texts,
)
from clickrank.session import get_parallelism

# Perfect difference covers, keyed by period: every non-zero difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

BUCKET_BYTES = 32 << 20

_BLOCKS_SCHEMA = "bucket int, keys binary, doc_ids binary, places binary"
_HITS_SCHEMA = "doc_id bigint, hits array<int>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every span of `window` consecutive words that also occurs in a document with a smaller id.

    Words are compared without normalization, and windows are matched against the original input. Repeats within a
    single document are kept. Each word is removed with its trailing whitespace and all other characters are
    preserved, so a document without duplicates is unchanged. Windows match if they have the same bucket and agree
    on 64 additional hash bits.

    Null text is treated as empty. Texts are never truncated, and those shorter than a window are unchanged. Rows
    with a null id are dropped and the rest are deduplicated by id (`deduplicate_by_id`). Other columns are ignored,
    and empty input produces empty output.

    Args:
        bucket_bytes: bytes of input text per hash bucket (one task each). Does not affect the result.

    Returns:
        One row per document: `doc_id`, the remaining `text`, `n_words` before removal and `n_removed`.
    """
    marked, trimmed_col = _mark_repeated_windows(
        select_doc_texts(docs), window, bucket_bytes
    )
    return marked.select("doc_id", trimmed_col).select("doc_id", "cut.*")


def trim_documents(
    docs: DataFrame, window: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate passages as in `remove_repeated_passages`, preserving all input columns.

    Documents whose words are all removed are dropped.
    """
    docs = deduplicate_by_id(docs)
    marked, trimmed_col = _mark_repeated_windows(
        select_doc_texts(docs), window, bucket_bytes
    )
    metadata = docs.drop("text").selectExpr(
        "bigint(doc_id) AS doc_id", "struct(*) AS others"
    )
    trimmed = (
        marked.join(metadata, "doc_id")
        .select("others", trimmed_col)
        .filter("cut.n_removed < greatest(cut.n_words, 1)")
    )
    return select_columns_like(trimmed.select("others.*", "cut.text"), docs)


def _mark_repeated_windows(
    texts: DataFrame, window: int, bucket_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the texts with their duplicate window positions (`hits`) and a `cut` column that removes the duplicates."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    period = max(size for size in DIFFERENCE_COVERS if 2 * size <= window + 1)
    # Anchors only generate candidates, so collisions in their 32-bit keys add a little work but do not affect accuracy.
    anchor_finder = _RepeatedPhraseFinder(
        length=window - period + 1, key_type=np.uint32, spare_first=False
    )
    window_finder = _RepeatedPhraseFinder(
        length=window, key_type=np.uint64, spare_first=True
    )

    def anchor_mask(words: WordBatch, _: pa.RecordBatch) -> np.ndarray:
        in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
        return in_cover[
            (np.arange(len(words.owners)) - words.bounds[words.owners]) % period
        ]

    def candidate_window_mask(words: WordBatch, batch: pa.RecordBatch) -> np.ndarray:
        anchor_starts = anchor_finder.like_hits(
            words, batch["hits"], anchor_mask(words, batch)
        )
        return _range_mask(
            np.maximum(anchor_starts - period + 1, 0),
            anchor_starts + 1,
            len(words.owners),
        )

    def remove_duplicate_windows(texts: pa.Array, hits: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        window_starts = window_finder.like_hits(
            words, hits, np.ones(len(words.owners), bool)
        )
        return _remove_words(
            texts,
            words,
            _range_mask(window_starts, window_starts + window, len(words.owners)),
        )

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        get_parallelism(texts.sparkSession), math.ceil(total_bytes / bucket_bytes)
    )
    texts = texts.repartition(buckets, "doc_id")
    shared_anchors = anchor_finder.hits(texts, anchor_mask, buckets)
    repeated_windows = window_finder.hits(
        texts.join(shared_anchors, "doc_id"), candidate_window_mask, buckets
    )
    result = text_udf(
        remove_duplicate_windows, "text string, n_words bigint, n_removed bigint"
    )("text", ifnull("hits", array()))
    return texts.join(repeated_windows, "doc_id", "left"), result.alias("cut")


@dataclass(frozen=True)
class _RepeatedPhraseFinder:
    """Finds n-grams of `length` words that occur in multiple documents. Each such occurrence is a hit.

    If `spare_first` is set, occurrences in the document with the smallest id are excluded.
    """

    length: int
    key_type: type
    spare_first: bool

    def hits(
        self,
        texts: DataFrame,
        mask_fn: Callable[[WordBatch, pa.RecordBatch], np.ndarray],
        buckets: int,
    ) -> DataFrame:
        """Return at least one position per document for each hit among the n-grams whose start `mask_fn` selects."""

        def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows] for batch in batches for rows in text_slices(batch["text"])
            ):
                words = WordBatch(chunk["text"])
                yield from self._blocks(
                    words, chunk["doc_id"].to_numpy(), mask_fn(words, chunk), buckets
                )

        # Map-side results depend on the rows in each batch, so sort to give a retried task the same batches.
        blocks = texts.sortWithinPartitions("doc_id").mapInArrow(
            emit_blocks, _BLOCKS_SCHEMA
        )
        hit_blocks = blocks.repartitionById(buckets, "bucket").mapInArrow(
            partial(self._compare, buckets=buckets), _BLOCKS_SCHEMA
        )
        hits_by_doc = hit_blocks.repartitionById(buckets, "bucket").mapInArrow(
            self._gather, _HITS_SCHEMA
        )
        return hits_by_doc.repartition(buckets, "doc_id").hint("merge")

    def like_hits(
        self, words: WordBatch, hits: pa.ListArray, start_mask: np.ndarray
    ) -> np.ndarray:
        """Return the start indices of all n-grams in `start_mask` that match a hit in the same document."""
        hit_counts = np.diff(list_offsets(hits))
        is_hit = np.zeros(len(start_mask), bool)
        is_hit[np.repeat(words.bounds[:-1], hit_counts) + hits.flatten().to_numpy()] = (
            True
        )
        starts, hashes = self._hashed(
            words, start_mask & (hit_counts > 0)[words.owners]
        )
        doc_scoped_keys = hashes[:, 0] + words.owners[starts].astype(np.uint64)
        return starts[
            pc.is_in(
                doc_scoped_keys, pa.array(doc_scoped_keys[is_hit[starts]])
            ).to_numpy(zero_copy_only=False)
        ]

    def _hashed(
        self, words: WordBatch, start_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(start_mask)
        starts = starts[starts + self.length <= words.bounds[words.owners[starts] + 1]]
        digests = np.fromiter(
            map(xxhash.xxh3_128_digest, words.phrases(starts, self.length)),
            "S16",
            len(starts),
        )
        return starts, digests.view(np.uint64).reshape(-1, 2)

    def _judged(
        self, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given runs of equal n-grams, return masks for the hits and for occurrences in each run's earliest document."""
        sizes = np.diff(offsets)
        in_later_doc = doc_ids != np.repeat(
            np.minimum.reduceat(doc_ids, offsets[:-1]), sizes
        )
        return (
            in_later_doc
            if self.spare_first
            else np.repeat(np.logical_or.reduceat(in_later_doc, offsets[:-1]), sizes)
        ), ~in_later_doc

    def _blocks(
        self, words: WordBatch, ids: np.ndarray, start_mask: np.ndarray, buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield one occurrence per distinct n-gram, bucketed by hash, then the map-side hits in blocks with null keys."""
        starts, hashes = self._hashed(words, start_mask)
        doc_indices = words.owners[starts]
        doc_ids = ids[doc_indices]
        positions = (starts - words.bounds[doc_indices]).astype(np.int32)
        order = np.argsort(hashes[:, 0])
        offsets = run_offsets(*hashes[order].T)
        is_hit, in_first_doc = self._judged(offsets, doc_ids[order])

        earliest = np.flatnonzero(in_first_doc)
        distinct = np.sort(order[earliest[np.searchsorted(earliest, offsets[:-1])]])
        yield _pack_blocks(
            hashes[distinct, 0],
            buckets,
            hashes[distinct, 1].astype(self.key_type),
            doc_ids[distinct],
            positions[distinct],
        )
        local_hits = np.sort(order[is_hit])
        yield _pack_hits(doc_ids[local_hits], positions[local_hits], buckets)

    def _compare(
        self, batches: Iterator[pa.RecordBatch], buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Find the hits in one hash bucket and yield them with the map-side hits, bucketed by document id."""
        if input_batches := list(batches):
            blocks = pa.concat_batches(input_batches)
            keys, doc_ids, positions = self._unpack(
                blocks.filter(blocks["keys"].is_valid())
            )
            order = np.argsort(keys)
            hit_indices = np.sort(
                order[self._judged(run_offsets(keys[order]), doc_ids[order])[0]]
            )
            yield _pack_hits(doc_ids[hit_indices], positions[hit_indices], buckets)
            yield blocks.filter(blocks["keys"].is_null())

    def _gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a bucket's hits into one row per document."""
        if input_batches := list(batches):
            _, doc_ids, positions = self._unpack(pa.concat_batches(input_batches))
            order = np.lexsort((positions, doc_ids))
            offsets = run_offsets(doc_ids[order])
            hits = pa.ListArray.from_arrays(offsets, positions[order])
            yield pa.record_batch(
                {"doc_id": doc_ids[order[offsets[:-1]]], "hits": hits}
            )

    def _unpack(self, blocks: pa.RecordBatch) -> list[np.ndarray]:
        dtypes = {"keys": self.key_type, "doc_ids": np.int64, "places": np.int32}
        return [
            to_byte_buffer(blocks[name])[0].view(dtype)
            for name, dtype in dtypes.items()
        ]


def _pack_blocks(
    partition_hashes: np.ndarray,
    buckets: int,
    keys: np.ndarray | None,
    doc_ids: np.ndarray,
    positions: np.ndarray,
) -> pa.RecordBatch:
    bucket_ids = (partition_hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    columns = {"bucket": pa.array(bucket_ids[order[offsets[:-1]]], pa.int32())}
    for name, values in {"keys": keys, "doc_ids": doc_ids, "places": positions}.items():
        packed = (
            pa.nulls(len(offsets) - 1)
            if values is None
            else to_binary_array(values[order], offsets)
        )
        columns[name] = packed.cast(pa.binary())
    return pa.record_batch(columns)


def _pack_hits(
    doc_ids: np.ndarray, positions: np.ndarray, buckets: int
) -> pa.RecordBatch:
    return _pack_blocks(
        multiplicative_hash(doc_ids) >> 32, buckets, None, doc_ids, positions
    )


def _range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_words(
    texts: pa.Array, words: WordBatch, remove_mask: np.ndarray
) -> pa.StructArray:
    data, offsets = to_byte_buffer(texts)
    removed_indices = np.flatnonzero(remove_mask)
    doc_indices = words.owners[removed_indices]
    starts = words.starts[removed_indices]
    stops = np.minimum(
        np.append(words.starts, len(data))[removed_indices + 1],
        offsets[doc_indices + 1],
    )
    remaining_bytes = np.delete(data, expand_ranges(starts, stops)[1])
    removed_offsets = np.searchsorted(removed_indices, words.bounds)
    trimmed = to_binary_array(
        remaining_bytes, offsets - offsets_from_lengths(stops - starts)[removed_offsets]
    ).cast(pa.string())
    return pa.StructArray.from_arrays(
        [trimmed, np.diff(words.bounds), np.diff(removed_offsets)],
        ["text", "n_words", "n_removed"],
    )
