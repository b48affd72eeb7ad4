"""Vectorized CRC-32. Byte strings of equal length are stacked into a matrix and processed column by column."""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickrank.core.arrays import expand_ranges
from clickrank.llm.batches import offsets_from_lengths

# The bit-reversed polynomial of CRC-32, as in zlib.
_POLYNOMIAL = np.uint32(0xEDB88320)
# Longer strings are split into rows of this width, so that one very long word does not need an iteration per byte.
_WIDTH = 128


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table


_CRC_TABLE = _build_crc_table()


def _update_crc(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the CRC states after updating each with its row of bytes in `matrix`."""
    for column in np.ascontiguousarray(matrix.T):
        states = _CRC_TABLE.take(states.astype(np.uint8) ^ column) ^ (states >> 8)
    return states


# Lookup tables that advance a CRC state by a full row of zeros, one for each of the state's four bytes.
_ZERO_ROW_TABLES = {
    shift: _update_crc(
        np.arange(256, dtype=np.uint32) << shift, np.zeros((256, _WIDTH), np.uint8)
    )
    for shift in range(0, 32, 8)
}


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the unsigned CRC-32 of `data[start:stop]` for every span."""
    row_counts, prefix_lengths = np.divmod(stops - starts, _WIDTH)
    states = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    length_order = np.argsort(prefix_lengths.astype(np.uint8), kind="stable")
    for length, (group_start, group_stop) in enumerate(
        pairwise(offsets_from_lengths(np.bincount(prefix_lengths)))
    ):
        if length and group_start < group_stop:
            indices = length_order[group_start:group_stop]
            states[indices] = _update_crc(
                states[indices], sliding_window_view(data, length)[starts[indices]]
            )
    long_spans = np.flatnonzero(row_counts)
    if len(long_spans):
        states[long_spans] = _update_crc_full_rows(
            states[long_spans],
            data,
            starts[long_spans] + prefix_lengths[long_spans],
            row_counts[long_spans],
        )
    return ~states


def _update_crc_full_rows(
    states: np.ndarray, data: np.ndarray, starts: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Update each state with its full rows. CRC is linear, so all row CRCs are computed at once from zero, then combined."""
    span_indices, row_indices = expand_ranges(np.zeros_like(row_counts), row_counts)
    matrix = sliding_window_view(data, _WIDTH)[
        starts[span_indices] + row_indices * _WIDTH
    ]
    row_crcs = _update_crc(np.zeros(len(matrix), np.uint32), matrix)
    row_offsets = offsets_from_lengths(row_counts)
    active_spans = np.arange(len(states))
    for row_index in range(row_counts.max()):
        active_spans = active_spans[row_counts[active_spans] > row_index]
        prev_states = states[active_spans]
        next_states = row_crcs[row_offsets[active_spans] + row_index]
        for shift, table in _ZERO_ROW_TABLES.items():
            next_states ^= table[(prev_states >> shift) & 0xFF]
        states[active_spans] = next_states
    return states
