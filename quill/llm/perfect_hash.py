"""A minimal perfect hash: gives each of n known keys its own place below n."""

from __future__ import annotations

import numpy as np

WORD = 64
ROOM = 2  # bits per key and level


class PerfectHash:
    """Built level by level.  A key that is alone at its hashed bit sets it and
    is done; the others go on to the next level.  A key's place is the number
    of set bits before its own, so the hash takes some four bits a key.  The
    keys, stored by place, tell known keys from others."""

    def __init__(self, keys: np.ndarray):
        """From distinct 64-bit whole numbers."""
        self.keys = np.empty(len(keys), np.int64)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # words of bits, places before each word
        left, done = keys.astype(np.int64), 0
        while len(left):
            words = -(-ROOM * len(left) // WORD)
            bits = self._bits(left, len(self.levels), words)
            alone = np.bincount(bits, minlength=words * WORD) == 1
            marks = np.packbits(alone, bitorder="little").view("<u8")
            sums = np.cumsum(np.bitwise_count(marks), dtype=np.int64)
            self.levels.append((marks, done + np.r_[0, sums[:-1]]))
            settled = alone[bits]
            self.keys[self._place(bits[settled], *self.levels[-1])] = left[settled]
            left, done = left[~settled], done + int(sums[-1])

    @staticmethod
    def _bits(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        """A bit for each key, different on every level (a 64-bit mixer)."""
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(words * WORD)).astype(np.int64)

    @staticmethod
    def _place(bits: np.ndarray, marks: np.ndarray, before: np.ndarray) -> np.ndarray:
        word, bit = bits // WORD, (bits % WORD).astype(np.uint64)
        return before[word] + np.bitwise_count(marks[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; an unknown one is an error."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (marks, before) in enumerate(self.levels):
            bits = self._bits(keys[left], level, len(marks))
            here = (marks[bits // WORD] >> (bits % WORD).astype(np.uint64)) & np.uint64(1) == 1
            found[left[here]] = self._place(bits[here], marks, before)
            left = left[~here]
        if len(left) or not np.array_equal(self.keys[found], keys):
            raise KeyError("keys that the hash was not built from")
        return found
