"""Whole texts of an Arrow batch as flat numpy arrays: bytes, words and window hashes.

A word is a maximal run of bytes other than space and 0x09-0x0D. These bytes never occur inside
a multi-byte UTF-8 character, so cutting bytes and cutting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Text handled at once; the arrays made from it take about thirty times as much memory.
SLICE_BYTES = 2 << 20
#: Text whose bytes are hashed at once: the arrays made from it fit into a core's cache.
HASH_BYTES = 1 << 16

_SEED = np.random.default_rng(20)
_BYTE = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Texts:
    """Texts laid end to end: text i is data[offsets[i]:offsets[i + 1]]; null texts are empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
            if isinstance(column, pa.ChunkedArray):
                column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, at, data = column.buffers()
        offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(whole[offsets[0]:offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
        """The texts in runs of about ``size`` bytes, each with the number of its first text."""
        lo = 0
        while lo < len(self):
            hi = max(lo + 1, int(np.searchsorted(self.offsets, self.offsets[lo] + size, "right")) - 1)
            yield lo, Texts(self.data[self.offsets[lo]:self.offsets[hi]], self.offsets[lo:hi + 1] - self.offsets[lo])
            lo = hi

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        word = ~SPACE[self.data]
        cut = np.zeros(len(word) + 1, bool)
        cut[self.offsets] = True
        before, after = np.r_[False, word], np.r_[word, False]
        return np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut))

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after each word."""
        return self._edges[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of text i are word_offsets[i]:word_offsets[i + 1]."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def words(self) -> pa.DictionaryArray:
        """The words, each distinct one stored once."""
        at = np.r_[0, np.cumsum(self.ends - self.starts)].astype(np.int64)
        packed = np.ascontiguousarray(self.data[~SPACE[self.data]])
        return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(packed)]).dictionary_encode()

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        ids, distinct = self.words.indices.to_numpy(), Texts.of(self.words.dictionary)
        return hash_texts(distinct)[ids] if len(ids) else np.zeros(0, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def hash_texts(texts: Texts) -> np.ndarray:
    """A 64-bit hash of each text, zero for empty ones."""
    out, sizes = np.zeros(len(texts), np.uint64), np.diff(texts.offsets)
    if full := np.count_nonzero(sizes):
        step = np.full(int(sizes.max()), _STEP)
        place = np.arange(len(texts.data)) - np.repeat(texts.offsets[:-1], sizes)
        values = _BYTE[texts.data] * np.multiply.accumulate(step)[place]
        out[sizes > 0] = mixed(np.add.reduceat(values, texts.offsets[:-1][sizes > 0]))[:full]
    return out


def _joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    right = right[gap:]
    h = left[:len(right)] * _STEP
    h ^= h >> np.uint64(29)
    h += right
    return h


def hash_runs(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring units, by joining runs of doubled length."""
    if len(units) < length:
        return np.zeros(0, np.uint64)
    power, size, out, done = units, 1, None, 0
    while True:
        if length & size:
            out = power if out is None else _joined(out, power, done)
            done += size
        if 2 * size > length:
            return mixed(out[:len(units) - length + 1])
        power, size = _joined(power, power, size), 2 * size


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def byte_units(data: np.ndarray) -> np.ndarray:
    return _BYTE[data]


def spans_of(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of True."""
    step = np.diff(np.r_[False, covered, False].astype(np.int8))
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def cover(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    depth = np.bincount(starts, minlength=size + 1)[:size + 1] - np.bincount(ends, minlength=size + 1)[:size + 1]
    return np.cumsum(depth)[:size] > 0
