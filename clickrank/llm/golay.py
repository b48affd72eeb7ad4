"""Fuzzy join keys from the perfect binary Golay code: 64-bit values within Hamming distance 3 share a key.

Every 23-bit segment is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a segment and its 23
one-bit neighbours gives one or six codeword indices. Two segments within Hamming distance 2 share a neighbour,
and therefore an index.
"""

from functools import reduce
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_SEGMENT_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_MOST_INDICES = 6
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

# Each value is split into two 23-bit segments and two 9-bit tail parts, given as (bit offset, width).
PARTS = ((0, 23), (23, 23), (46, 9), (55, 9))
# A key uses a part verbatim, decodes it or skips it. Each constant is the number of bit errors that mode tolerates.
EXACT, DECODED, SKIPPED = 0, 2, 3
# Any distribution of three bit errors across the parts is tolerated by at least one of these key kinds.
KEY_KINDS = (
    (DECODED, EXACT, SKIPPED, SKIPPED),
    (EXACT, DECODED, SKIPPED, SKIPPED),
    (SKIPPED, EXACT, EXACT, EXACT),
    (EXACT, SKIPPED, EXACT, EXACT),
    (DECODED, DECODED, EXACT, SKIPPED),
    (DECODED, DECODED, SKIPPED, EXACT),
)


def _syndromes(segments: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _SEGMENT_BITS)):
        segments = segments ^ (segments >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return segments


def _error_patterns(max_weight: int) -> np.ndarray:
    bit_positions = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(_SEGMENT_BITS), weight)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_positions])


_BIT_FLIP_MASKS = _error_patterns(1)
_SYNDROME_TABLE = _error_patterns(3)[np.argsort(_syndromes(_error_patterns(3)))]


def nearby_indices(segments: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords near each segment, padded to six columns with -1."""
    errors = _SYNDROME_TABLE[
        _syndromes(segments)[:, None] ^ _syndromes(_BIT_FLIP_MASKS)
    ]
    indices = np.sort((segments[:, None] ^ _BIT_FLIP_MASKS ^ errors) >> _CHECK_BITS)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -_MOST_INDICES:]


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return up to 86 distinct keys per signed 64-bit value, as parallel arrays of (value index, key)."""
    parts = [values >> shift & (1 << width) - 1 for shift, width in PARTS]
    decoded = [nearby_indices(segment) for segment in parts[:2]]

    def append_field(keys: np.ndarray, field: tuple[np.ndarray, int]) -> np.ndarray:
        field_values, width = field
        extended_keys = keys[:, :, None] << width | field_values[:, None, :]
        return extended_keys.reshape(len(values), keys.shape[1] * field_values.shape[1])

    columns = []
    for kind_index, kind in enumerate(KEY_KINDS):
        fields = [
            (
                (decoded[part], _INDEX_BITS)
                if mode == DECODED
                else (parts[part][:, None], PARTS[part][1])
            )
            for part, mode in enumerate(kind)
            if mode != SKIPPED
        ]
        columns.append(
            reduce(append_field, fields, np.zeros((len(values), 1), np.int64))
            * len(KEY_KINDS)
            + kind_index
        )
    keys = np.hstack(columns)
    is_valid = keys >= 0
    return np.nonzero(is_valid)[0], keys[is_valid]
