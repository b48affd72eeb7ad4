"""Helpers for processing Arrow text batches as NumPy arrays, in slices that limit per-task memory use."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from clickrank.core.arrays import slices_by_size

SLICE_BYTES = 4 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about `target_bytes` bytes. A single text is never split, even if it is larger."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def text_udf(
    func: Callable[..., pa.Array], return_type: str, target_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any additional columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], target_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and field that uses its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    values = (values.fill_null(b"") if values.null_count else values).cast(
        pa.large_binary()
    )
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of `data` between consecutive `offsets` in a zero-copy Arrow binary array."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists into their flattened values. Null lists are treated as empty."""
    return offsets_from_lengths(pc.list_value_length(lists).fill_null(0).to_numpy())


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def multiplicative_hash(values: np.ndarray) -> np.ndarray:
    """Hash each 64-bit value with two multiplications by the golden ratio constant."""
    mixed = values.view(np.uint64) * _GOLDEN_RATIO
    return (mixed ^ mixed >> 32) * _GOLDEN_RATIO


class WordBatch:
    """A batch of texts tokenized on ASCII whitespace (0x20 and 0x09-0x0D), with words indexed across the batch.

    Attributes:
        bounds: the index of each text's first word, followed by the total word count.
        starts: the byte offset of each word in `to_byte_buffer(texts)`.
        owners: the index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(starts, text_offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.starts = starts - self.owners
        word_mask[stops] = True
        self._joined_bounds = offsets_from_lengths(stops - starts + 1)
        joined = data[word_mask]
        joined[self._joined_bounds[1:] - 1] = 0x20
        self._joined = joined.tobytes()

    def phrases(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the n-gram of `length` words at each of `start_indices`, joined by single spaces."""
        starts = self._joined_bounds[start_indices]
        stops = self._joined_bounds[start_indices + length] - 1
        joined = self._joined
        return (
            joined[start:stop]
            for start, stop in zip(memoryview(starts), memoryview(stops))
        )
