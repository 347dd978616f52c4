"""Hashed word shingles of a text, computed on its bytes with numpy.

Words are maximal runs of characters other than space and U+0009 to U+000D,
after lower-casing A-Z. A text's set holds the 64-bit hashes of its distinct
runs of ``size`` consecutive words; a text with fewer words has its whole word
sequence as one shingle, and a text without words has the empty set.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64, kept for the next text."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 15)
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                        for b in (_BASE, _INVERSE))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and 64-bit hash of each word in order: a polynomial over its bytes, from prefix sums."""
    codes = np.frombuffer(data, np.uint8)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    blank = _is_space(codes)
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    edge = np.concatenate([[0] * (not blank[0]), edge, [len(codes)] * (not blank[-1])]).astype(np.int64)
    starts, ends = edge[::2], edge[1::2]
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE[codes] * powers[:len(codes)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``size`` words.

    Texts are hashed together, a few at a time, so that short ones share the
    cost of each array operation.
    """
    found, group, held = [], [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass").lower())
        held += len(group[-1])
        if held > 1 << 16:
            found += _shingle_sets(group, size)
            group, held = [], 0
    return found + _shingle_sets(group, size)


def _shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    starts, words = word_hashes(b" ".join(texts))
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * _BASE + words[i:i + len(rolled)]
    rolled = mix(rolled + np.uint64(size))
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            values = np.sort(rolled[a:b - size + 1])
            sets.append(values[np.concatenate([[True], values[1:] != values[:-1]])])
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for word in words[a:b]:
                whole = whole * _BASE + word
            sets.append(mix(whole + np.uint64(b - a)))
    return sets
