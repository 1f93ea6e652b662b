"""Words and word windows of a text as 64-bit hashes, computed with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. ``bytes.split()`` cuts UTF-8 text
at exactly these characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_rng = np.random.default_rng(20240607)
_POWERS = np.ones(64, np.uint64)
_BASE = np.uint64(int(_rng.integers(1 << 60, 1 << 62)) | 5)
_STEPS = _rng.integers(1 << 60, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base, modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n or _POWERS[1] == 1:
        steps = np.full(max(n, 64, 2 * len(_POWERS)), _BASE)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the number of code points for each word of a UTF-8 text, in order."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    letters = data[inside[1:-1]]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    hashes = mix(np.add.reduceat((letters + np.uint64(1)) * _powers(int(lengths.max()))[place], first))
    if not text.isascii():
        lengths = np.add.reduceat((letters & 0xC0) != 0x80, first, dtype=np.int64)
    return hashes, lengths


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a UTF-8 text, in order."""
    return hashed_words(text)[0]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; empty when there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _STEPS[0]
    for i in range(1, size):
        total += words[i:n + i] * _STEPS[i]
    return mix(total)


def rolling_hashes(words: np.ndarray, sizes: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """``(size, hashes)`` of all windows of each size that the text is long enough for, shortest first."""
    total = words * _STEPS[0]
    for size in range(2, min(max(sizes), len(words)) + 1):
        total = total[:-1] + words[size - 1:] * _STEPS[size - 1]
        if size in sizes:
            yield size, total


def covered(window_starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words stand in any of the windows that start where ``window_starts`` is true."""
    change = np.zeros(n_words + 1, np.int32)
    at = np.flatnonzero(window_starts)
    change[at] += 1
    change[at + size] -= 1
    return np.cumsum(change[:-1]) > 0


_FACTORS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)


def segment_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of words ``starts[i]:ends[i]``, of any length, from running sums over the text."""
    global _FACTORS, _INVERSES
    if len(_FACTORS) < len(words):
        size = max(len(words), 2 * len(_FACTORS), 1 << 14)
        steps = np.full((2, size), _BASE)
        steps[1] = pow(int(_BASE), -1, 1 << 64)
        steps[:, 0] = 1
        _FACTORS, _INVERSES = np.multiply.accumulate(steps, axis=1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _FACTORS[:len(words)])))
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts] + (ends - starts).astype(np.uint64))
