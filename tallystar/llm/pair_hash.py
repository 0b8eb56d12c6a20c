"""A minimal perfect hash: every key of a fixed set has a number of its own below their count."""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys, others for each level."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & (2 ** 64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PairHash:
    """Numbers a set of distinct keys with about three bits each, and keeps the keys to verify a look-up.

    On each level a key that has a bit of a table to itself owns it; the others
    go on to the next level. A key's number is the count of owned bits before
    its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, numbered = keys, 0
        while len(rest):
            size = 64 * -(-2 * len(rest) // 64)
            place = (mix(rest, len(self.levels)) % np.uint64(size)).astype(np.int64)
            seen = np.bincount(place, minlength=size)
            bits = np.packbits(seen == 1, bitorder="little").view(np.uint64)
            owned = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, numbered + np.cumsum(owned) - owned))
            numbered += int(owned.sum())
            rest = rest[seen[place] > 1]
        self.keys = np.zeros(0, keys.dtype)
        order = self._numbers(keys)
        self.keys = np.empty_like(keys)
        self.keys[order] = keys

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            place = mix(keys[rest], level) % np.uint64(64 * len(bits))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            own = (bits[word] >> bit) & np.uint64(1) == 1
            word, bit = word[own], bit[own]
            found[rest[own]] = before[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            rest = rest[~own]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 if it isn't in the set."""
        found = self._numbers(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
