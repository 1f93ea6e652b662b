"""A compressed full-text index over words: an FM-index with a wavelet matrix, built and searched with numpy.

The index holds the Burrows-Wheeler transform of a sequence of word numbers. A
pattern is searched from its last word to its first, and each step narrows an
interval of the sorted suffixes by counting a word in a prefix of the
transform. The wavelet matrix counts with one bit vector per bit of the word
numbers. All patterns are searched at once.
"""

from __future__ import annotations

import numpy as np


_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)  # masks of the bits below each place


class BitRanks:
    """A packed bit vector that tells the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.zeros = len(bits) - int(counts.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        return self.before.take(word) + np.bitwise_count(self.words.take(word) & _BELOW.take(at & 63))


class WordIndex:
    """Index of ``symbols``, for patterns of up to ``depth`` symbols.

    Suffixes are sorted by their first ``depth`` symbols only, which is enough
    for the intervals of patterns that are no longer.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.size = len(symbols)
        self.order = self._sorted_suffixes(symbols, depth)
        top = int(symbols.max(initial=0))
        counts = np.bincount(symbols, minlength=top + 1)
        self.first = np.cumsum(counts) - counts
        self.levels = []
        rest = symbols[self.order - 1]
        for level in reversed(range(max(top.bit_length(), 1))):
            bits = (rest >> level) & 1 == 1
            self.levels.append((level, BitRanks(bits)))
            rest = np.concatenate((rest[~bits], rest[bits]))
        every = np.arange(top + 1)
        self.base = self._descend(every, np.zeros(top + 1, np.int64))

    @staticmethod
    def _sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
        """Start places of all suffixes in order, by doubling the length that ranks look at."""
        ranks, length = symbols.astype(np.int64) + 1, 1
        order = np.argsort(ranks)
        while length < depth:
            ahead = np.zeros_like(ranks)
            ahead[:-length] = ranks[length:]
            keys = ranks * (int(ranks.max()) + 1) + ahead
            order = np.argsort(keys)
            ranked = keys[order]
            ranks = np.empty_like(ranks)
            ranks[order] = np.cumsum(np.concatenate(([1], ranked[1:] != ranked[:-1])))
            length *= 2
        return order

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols & (1 << level)) != 0, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each interval to the suffixes that start with one more symbol in front."""
        low, high = self._descend(symbols, np.stack((low, high))) + (self.first[symbols] - self.base[symbols])
        return low, high


def repeated_intervals(index: WordIndex, symbols: np.ndarray, starts: np.ndarray, length: int
                       ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns of ``length`` symbols that occur more than once: which of ``starts``, and their suffix intervals.

    The patterns are read from ``symbols`` itself. A pattern leaves the search as soon as only its own occurrence is
    left, so unique text costs a few steps.
    """
    found = [_search(index, symbols, starts[at:at + 8192], length) for at in range(0, len(starts), 8192)]
    alive = [a + 8192 * i for i, (a, _, _) in enumerate(found)]
    return np.concatenate(alive), np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])


def _search(index: WordIndex, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Search one block of patterns, small enough for the processor's cache."""
    alive = np.arange(len(starts))
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.size)
    for back in range(length - 1, -1, -1):
        low, high = index.extend(symbols[starts[alive] + back], low, high)
        more = high - low > 1
        if not more.all():
            alive, low, high = alive[more], low[more], high[more]
    return alive, low, high
