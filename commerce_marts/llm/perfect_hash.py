"""A minimal perfect hash function: numbers a fixed set of keys from 0 without gaps.

Keys are hashed to a bit array a little larger than their number.  Those that
have a place to themselves set its bit; the others go on to a smaller array,
until none are left.  A key's number is the count of set bits before its own.
The function takes about 5 bits a key and doesn't hold the keys, so a key outside
the set gets a number as well: whoever looks a key up must compare it with
the one stored under its number.
"""

from __future__ import annotations

import numpy as np

_MIX = [np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]
_SHIFT, _SIX, _LOW = np.uint64(31), np.uint64(6), np.uint64(63)
#: Places for each key of an array.
_ROOM = 1.5


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15 >> 8)
    for multiplier in _MIX:
        mixed = (mixed ^ mixed >> _SHIFT) * multiplier
    return (mixed ^ mixed >> _SHIFT) % np.uint64(size)


class PerfectHash:
    def __init__(self, sizes: list[int], words: np.ndarray):
        """Bits of each array, and the bits of all arrays in 64-bit words, each array from a new word."""
        self.sizes, self.words = sizes, words
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """The function for different whole numbers."""
        sizes, bits = [], [np.empty(0, bool)]
        while len(keys):
            sizes.append(64 * (int(len(keys) * _ROOM) // 64 + 1))
            places = _places(keys, len(sizes), sizes[-1]).astype(np.int64)
            bits.append(np.bincount(places, minlength=sizes[-1]) == 1)
            keys = keys[~bits[-1][places]]
        return cls(sizes, np.packbits(np.concatenate(bits), bitorder="little").view(np.uint64))

    def __len__(self) -> int:
        return int(np.bitwise_count(self.words).sum())

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, 0 included, for keys outside the set."""
        numbers = np.zeros(len(keys), np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes, 1):
            places = _places(keys[left], level, size)
            word = start + (places >> _SIX).astype(np.int64)
            bit = np.uint64(1) << (places & _LOW)
            found = self.words[word] & bit != 0
            before = np.bitwise_count(self.words[word] & (bit - np.uint64(1)))
            numbers[left[found]] = (self.before[word] + before)[found]
            left = left[~found]
            start += size // 64
        return numbers

    def to_bytes(self) -> bytes:
        return np.array([len(self.sizes), *self.sizes], np.int64).tobytes() + self.words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        values = np.frombuffer(data, np.int64)
        return cls(values[1:1 + values[0]].tolist(), values[1 + values[0]:].view(np.uint64))
