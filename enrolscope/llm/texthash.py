"""Hashes of words and word n-grams for whole batches of texts, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: the space and the ASCII control spaces.
SPACES = np.array([9, 10, 11, 12, 13, 32])

_random = np.random.default_rng(20240501)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[SPACES] = 0
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def random_odd(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the ``n + 1`` offsets of the texts in it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold at most ``most`` bytes, or one longer text."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, stop
        start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the ``n + 1`` offsets of the texts among the words."""
    solid = _BYTE_CODES[data] != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[:-1][(offsets[:-1] < len(data))]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(starts, append=len(data))
    powers = np.full(lengths.max(), _PLACE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    codes = _BYTE_CODES[data[starts[0]:]] * powers[place]
    return scrambled(np.add.reduceat(codes, starts - starts[0])), bounds


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words in each text, and the texts' offsets among them.

    A text with fewer words has one n-gram made of all of them; one without words has none.
    """
    count = np.diff(bounds)
    left = np.repeat(bounds[1:], count) - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(random_odd(5, n)):
        shifted = np.zeros(len(words), np.uint64)
        shifted[: len(words) - k] = words[k:]
        total += np.where(left > k, shifted, np.uint64(k)) * factor
    first = np.zeros(len(words), bool)
    first[bounds[:-1][count > 0]] = True
    kept = (left >= n) | first
    grams = np.where(count > 0, np.maximum(count - n + 1, 1), 0)
    return scrambled(total[kept]), np.concatenate([[0], np.cumsum(grams)])
