"""Two byte-level tries, stored in flat arrays for vectorized traversal."""

from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.core.arrays import expand_ranges
from clickrank.llm.batches import to_byte_buffer


class DoubleArrayTrie:
    """A static map from byte strings to integers.

    State s transitions on byte b to `t = base[s] + b` if `check[t] == s`. State 0 is the root, and `value` is -1 for
    non-terminal states.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        occupied = bytearray(b"\x01" * 256)
        bases, checks, values = {}, {}, {}
        stack = [(0, sorted(entries), 0)]
        while stack:
            state, keys, depth = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state] = entries[keys.pop(0)]
            branches = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            if branches:
                bases[state] = base = _allocate_slots(occupied, list(branches))
                checks.update((base + byte, state) for byte in branches)
                stack.extend(
                    (base + byte, group, depth + 1) for byte, group in branches.items()
                )
        self.base, self.check, self.value = (
            np.full(len(occupied), fill_value, np.int32) for fill_value in (0, -1, -1)
        )
        for array, slots in (
            (self.base, bases),
            (self.check, checks),
            (self.value, values),
        ):
            array[list(slots)] = list(slots.values())

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte and return the indices of the valid transitions and their next states."""
        next_states = self.base[states] + labels
        valid_indices = np.flatnonzero(self.check[next_states] == states)
        return valid_indices, next_states[valid_indices]


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Return the lowest base with a free slot for every label, and mark those slots as occupied."""
    slot = 0
    while True:
        slot = occupied.find(0, slot + 1) % (len(occupied) + 1)
        occupied.extend(bytes(max(slot + 257 - len(occupied), 0)))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base


class PrefixTrie:
    """A trie over distinct, non-empty byte strings, with one node per distinct prefix in breadth-first order.

    Attributes:
        parents, labels: each node's parent and the byte on its incoming edge. Node 0 is the root.
        levels: the first node at each depth, starting at depth 1, followed by the total node count.
        terminals: the terminal node of each string.
    """

    def __init__(self, strings: pa.Array):
        order = pc.sort_indices(strings).to_numpy()
        data, offsets = to_byte_buffer(strings.take(order))
        lengths, n_strings = np.diff(offsets), len(order)

        # In sorted order, each string adds one node per byte after its longest common prefix with the previous string.
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        matches_prev = (depths < prev_lengths) & (
            data == data[np.arange(len(data)) - prev_lengths]
        )
        string_ids, depths = expand_ranges(
            np.minimum.reduceat(
                np.where(matches_prev, len(data), depths), offsets[:-1]
            ),
            lengths,
        )

        node_keys = np.append(0, np.sort((depths + 1) * n_strings + string_ids))
        depths, string_ids = np.divmod(node_keys[1:], max(n_strings, 1))
        self.labels = np.append(np.uint8(0), data[offsets[string_ids] + depths - 1])
        self.parents = np.maximum(
            np.searchsorted(node_keys, node_keys - n_strings, "right") - 1, 0
        )
        self.levels = (
            np.searchsorted(depths, np.arange(lengths.max(initial=0) + 1), "right") + 1
        )
        self.terminals = np.empty(n_strings, np.int64)
        terminal_indices = np.flatnonzero(depths == lengths[string_ids])
        self.terminals[order[string_ids[terminal_indices]]] = terminal_indices + 1
