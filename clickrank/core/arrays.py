"""NumPy and Arrow helpers for per-tile scoring kernels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_arrow_array(column: pa.ChunkedArray) -> pa.Array:
    """Convert a chunked column to a single Arrow array."""
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    return to_arrow_array(column).flatten().to_numpy().reshape(len(column), -1)


def lookup_indices(
    values: pa.ChunkedArray | pa.Array, value_set: pa.ChunkedArray | pa.Array
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.intp)


def index_chunks(count: int, chunk_size: int = 256) -> Iterator[np.ndarray]:
    """Split `range(count)` into chunks small enough for their scores to fit in the CPU cache."""
    return (
        np.arange(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the first item, is less than `limit`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of (range index, position)."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        stops - np.cumsum(lengths), lengths
    )


def matches(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find all occurrences of `values` in `sorted_array`, as parallel arrays of (value index, array index)."""
    return expand_ranges(
        np.searchsorted(sorted_array, values),
        np.searchsorted(sorted_array, values, "right"),
    )


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the true entries of a matrix, in row-major order."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
