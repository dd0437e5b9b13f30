"""Terms of whole batches of texts, and minimal perfect hashes of terms, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from enrolscope.llm.texthash import scrambled

_BYTES = np.arange(256, dtype=np.uint8)
_LETTER = (_BYTES | 32 >= 97) & (_BYTES | 32 <= 122) | (_BYTES >= 128)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_CODES = np.random.default_rng(20240611).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_LEVELS = np.random.default_rng(20240612).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Terms:
    """The terms of some texts in order: runs of ASCII letters and other characters beyond ASCII, A-Z lower-cased.

    ``bounds`` are the texts' ``n + 1`` offsets among the terms, ``keys`` two 64-bit hashes
    of each term.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = _LETTER[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = offsets[:-1][offsets[:-1] < len(data)]
        begins[first] = inside[first]
        starts = np.flatnonzero(begins)
        self.bounds = np.searchsorted(starts, offsets)
        self._data = _LOWER[data[inside]]
        self._offsets = np.append(np.cumsum(inside)[starts] - 1, len(self._data)).astype(np.int64)
        self.keys = self._hash()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def _hash(self) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(self._offsets)
        if not len(lengths):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        place = np.arange(len(self._data)) - np.repeat(self._offsets[:-1], lengths)
        hashes = []
        for codes, step in zip(_CODES, _STEPS):
            powers = np.full(lengths.max(), step, np.uint64)
            powers[0] = 1
            hashes.append(scrambled(np.add.reduceat(codes[self._data] * np.cumprod(powers)[place], self._offsets[:-1])))
        return hashes[0], hashes[1]

    def strings(self) -> pa.LargeStringArray:
        return pa.LargeStringArray.from_buffers(len(self), pa.py_buffer(self._offsets), pa.py_buffer(self._data))


def text_pieces(data: np.ndarray, offsets: np.ndarray, most: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Consecutive texts as pieces of about ``most`` bytes: first text, last text and their terms.

    Long texts are cut between terms, so a text can go on in the next piece.
    """
    start = 0
    while start < len(data):
        stop = min(start + most, len(data))
        if stop < len(data):
            gaps = np.flatnonzero(~_LETTER[data[start:stop]])
            while not len(gaps) and stop < len(data):
                ahead = min(stop + most, len(data))
                gaps = np.flatnonzero(~_LETTER[data[stop:ahead]])[:1] + (stop - start)
                stop = ahead
            stop = start + int(gaps[-1]) + 1 if len(gaps) else stop
        first = int(np.searchsorted(offsets, start, "right")) - 1
        last = int(np.searchsorted(offsets, stop, "left")) - 1
        yield first, last, Terms(data[start:stop], np.clip(offsets[first: last + 2], start, stop) - start)
        start = stop


def distinct(keys: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key comes first, and for every key the number of its distinct one."""
    coded = pa.array(keys[0]).dictionary_encode()
    number, first = coded.indices.to_numpy(), np.zeros(len(coded.dictionary), np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]
    if (keys[1][first][number] != keys[1]).any():
        _, first, number = np.unique(np.stack(keys, 1), axis=0, return_index=True, return_inverse=True)
    return first, number.ravel()


class PerfectHash:
    """Gives each of its terms a slot of its own from 0, with no slot left over.

    Each level is a bitmap twice as long as the terms that it is given.  A term that has a
    bit to itself sets it; the others go to the next level.  A term's slot is the number
    of bits set before its own.  The terms are stored by slot, which tells others apart.
    """

    def __init__(self, sizes: np.ndarray, bits: bytes, terms: pa.Array):
        self.sizes, self.terms = sizes, terms
        self._set = np.unpackbits(np.frombuffer(bits, np.uint8), count=int(sizes.sum())).astype(bool)
        self._rank = np.cumsum(self._set, dtype=np.int32) - 1

    @staticmethod
    def _place(keys: tuple[np.ndarray, np.ndarray], level: int, size: int) -> np.ndarray:
        return (scrambled(keys[0] + keys[1] * _LEVELS[level]) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: tuple[np.ndarray, np.ndarray], terms: pa.Array) -> tuple[list[int], bytes, pa.Array]:
        """Sizes of the levels, their bits and the terms by slot, from distinct ``terms``."""
        sizes, levels, places = [], [], np.zeros(len(terms), np.int64)
        left = np.arange(len(terms))
        while len(left):
            if len(sizes) == len(_LEVELS):
                raise ValueError("terms with equal hashes")
            size = 2 * len(left) + 1
            at = cls._place((keys[0][left], keys[1][left]), len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            places[left[alone[at]]] = at[alone[at]] + sum(sizes)
            left = left[~alone[at]]
            sizes.append(size)
            levels.append(alone)
        bits = np.packbits(np.concatenate(levels)).tobytes() if levels else b""
        return sizes, bits, terms.take(pa.array(np.argsort(places)))

    def slots(self, keys: tuple[np.ndarray, np.ndarray], terms: pa.Array) -> np.ndarray:
        """The slot of each term, -1 for a term that is not one of the hash's own."""
        slot, left, base = np.full(len(terms), -1), np.arange(len(terms)), 0
        for level, size in enumerate(self.sizes):
            at = self._place((keys[0][left], keys[1][left]), level, int(size)) + base
            hit = self._set[at]
            slot[left[hit]] = self._rank[at[hit]]
            left, base = left[~hit], base + int(size)
        found = np.flatnonzero(slot >= 0)
        same = pc.equal(self.terms.take(pa.array(slot[found])), terms.take(pa.array(found)))
        slot[found[~same.to_numpy(zero_copy_only=False)]] = -1
        return slot
