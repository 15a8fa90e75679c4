"""Minimal perfect hashing of byte strings, with the strings kept for verification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from retention.llm.words import mix

_LEVEL = 0xD1B54A32D192ED03
_SHARD_SEED = 2**64 - 1


def key_hashes(keys: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(key, seed) for key in keys.to_pylist()), np.uint64, len(keys))


def shard_numbers(keys: pa.Array, shards: int) -> np.ndarray:
    """The shard that each key belongs to when there are so many."""
    if shards == 1:
        return np.zeros(len(keys), np.int64)
    return (key_hashes(keys, _SHARD_SEED) % np.uint64(shards)).astype(np.int64)


class PerfectHash:
    """Maps each of n distinct keys to a slot of its own from 0 to n - 1, and any other byte string to -1.

    Level by level, the keys left are thrown into twice as many places. Those alone in their place are done: the place is
    marked, and the number of marks before it is the slot. The others go on to the next level. ``keys`` holds the keys in
    the order of their slots, so that a found slot is compared with the key itself.
    """

    def __init__(self, seed: int, levels: list[bytes], keys: pa.Array):
        self.seed, self.levels, self.keys = seed, levels, keys
        self.ranks, before = [], 0
        for bits in levels:
            marks = np.unpackbits(np.frombuffer(bits, np.uint8))
            self.ranks.append(np.where(marks, before + np.cumsum(marks, dtype=np.int64) - 1, -1).astype(np.int32))
            before += int(marks.sum())

    @classmethod
    def build(cls, keys: pa.Array) -> PerfectHash:
        """Keys with the same 64-bit hash could never part, so another seed is taken then."""
        seed, hashes = 0, key_hashes(keys, 0)
        while len(np.unique(hashes)) < len(keys):
            seed += 1
            hashes = key_hashes(keys, seed)
        levels, left = [], hashes
        while len(left):
            place = _places(left, len(levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            levels.append(np.packbits(alone).tobytes())
            left = left[~alone[place]]
        unordered = cls(seed, levels, keys)
        return cls(seed, levels, keys.take(pa.array(np.argsort(unordered._slots(hashes)))))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        slots, rows, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), len(self.keys)
        for level, ranks in enumerate(self.ranks):
            found = ranks[_places(hashes[rows], level, 2 * left)]
            slots[rows] = found
            rows, left = rows[found < 0], left - int((ranks >= 0).sum())
        return slots

    def find(self, keys: pa.Array) -> np.ndarray:
        slots = self._slots(key_hashes(keys, self.seed))
        known = np.flatnonzero(slots >= 0)
        same = pc.equal(self.keys.take(pa.array(slots[known])), keys.take(pa.array(known)))
        slots[known[~same.to_numpy(zero_copy_only=False)]] = -1
        return slots


def _places(hashes: np.ndarray, level: int, places: int) -> np.ndarray:
    return (mix(hashes + np.uint64((level + 1) * _LEVEL % 2**64)) % np.uint64(places)).astype(np.int64)


class ShardedHash:
    """Some of the shards of a key set as one hash. Slots count on from shard to shard; ``numbers`` names each slot by its
    shard (high 32 bits) and its slot there."""

    def __init__(self, shards: int, held: dict[int, PerfectHash]):
        self.shards, self.held = shards, held
        self.numbers = np.concatenate([(shard << 32) + np.arange(len(one.keys)) for shard, one in held.items()])

    def find(self, keys: pa.Array) -> np.ndarray:
        own, slots, start = shard_numbers(keys, self.shards), np.full(len(keys), -1, np.int64), 0
        for shard, one in self.held.items():
            rows = np.flatnonzero(own == shard)
            found = one.find(keys.take(pa.array(rows)))
            slots[rows] = np.where(found >= 0, found + start, -1)
            start += len(one.keys)
        return slots
