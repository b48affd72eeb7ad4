"""Minimal perfect hashing of strings using hash-and-displace, built in shards and concatenated into one table.

The n keys of a shard are hashed into n buckets. Each bucket has a pilot, chosen so that rehashing its keys with it
maps them to free slots. A single-key bucket stores its slot directly. The keys therefore fill exactly n slots.
"""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from clickrank.llm.batches import multiplicative_hash

# The seed of Spark's `xxhash64`, which is used to partition keys into shards.
_SPARK_SEED = 42


class PerfectHash(NamedTuple):
    """Concatenated shards: their offsets (`bounds`), the pilot of each bucket, and the key in each slot."""

    bounds: np.ndarray
    pilots: np.ndarray
    keys: pa.Array

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return each key's slot, or -1 if absent. Unknown keys also hash to a slot, so the stored key must match."""
        hashes = _hash_keys(keys)
        shards = hashes.view(np.int64) % (len(self.bounds) - 1)
        # An empty shard resolves to a slot in an adjacent shard, whose key cannot match.
        shard_starts = np.minimum(self.bounds[shards], len(self.keys) - 1)
        shard_sizes = np.maximum(np.diff(self.bounds), 1)[shards]
        pilots = self.pilots[shard_starts + _position(hashes, 0, shard_sizes)]
        slots = shard_starts + np.where(
            pilots < 0, ~pilots, _position(hashes, pilots, shard_sizes)
        )
        return np.where(
            pc.equal(self.keys.take(slots), keys).to_numpy(zero_copy_only=False),
            slots,
            -1,
        )


def build_shard(keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Build one shard and return its pilots and its keys in slot order.

    If keys collide on the full 64-bit hash, only the first gets a slot.
    """
    hashes, first_indices = np.unique(_hash_keys(keys), return_index=True)
    size = len(hashes)
    buckets = _position(hashes, 0, size)
    bucket_sizes = np.bincount(buckets)[buckets]
    bucket_order = np.argsort(buckets, kind="stable")
    pilots = np.zeros(size, np.int32)
    slot_to_key = np.full(size, -1)
    # Place the largest buckets first, trying each pilot on all buckets of the same size at once.
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = bucket_order[bucket_sizes[bucket_order] == bucket_size].reshape(
            -1, bucket_size
        )
        pilot = 0
        while len(pending):
            pilot += 1
            candidate_slots = _position(hashes[pending], pilot, size)
            is_first = np.zeros(candidate_slots.size, bool)
            is_first[np.unique(candidate_slots, return_index=True)[1]] = True
            fits = (
                is_first.reshape(candidate_slots.shape)
                & (slot_to_key[candidate_slots] < 0)
            ).all(axis=1)
            slot_to_key[candidate_slots[fits]], pilots[buckets[pending[fits, 0]]] = (
                pending[fits],
                pilot,
            )
            pending = pending[~fits]
    singletons = np.flatnonzero(bucket_sizes == 1)
    free_slots = np.flatnonzero(slot_to_key < 0)
    slot_to_key[free_slots], pilots[buckets[singletons]] = singletons, ~free_slots
    return pilots, keys.take(first_indices[slot_to_key])


def _hash_keys(keys: pa.Array) -> np.ndarray:
    key_bytes = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, key_bytes, repeat(_SPARK_SEED)), np.uint64, len(keys)
    )


def _position(
    hashes: np.ndarray, pilots: np.ndarray | int, sizes: np.ndarray | int
) -> np.ndarray:
    mixed = multiplicative_hash(
        hashes ^ multiplicative_hash(np.array(pilots, np.int64, ndmin=1))
    )
    return (mixed >> 32).view(np.int64) * sizes >> 32
