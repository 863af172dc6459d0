"""Whole texts as numpy arrays inside Arrow tasks: bounded slices, words, shingles.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Words are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = [0x20, *range(0x09, 0x0E)]
SLICE_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[SEPARATORS] = 0
_LOWER = _BYTE.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_INSIDE = np.ones(256, bool)
_INSIDE[SEPARATORS] = False


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        if batch.num_rows:
            ends = utf8(batch.column(column))[1]
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
                yield batch.slice(first, last - first)
                first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def hash_words(data: np.ndarray, offsets: np.ndarray,
               lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, its first byte, and the first word of each row (one more at the end)."""
    inside = _INSIDE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    start[heads] = inside[heads]
    starts = np.flatnonzero(start)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, firsts
    lead = starts[0]
    place = np.arange(lead, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    values = (_LOWER if lower else _BYTE)[data[lead:]] * powers[place]
    return mix(np.add.reduceat(values, starts - lead)), starts, firsts


def hash_beginnings(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of the words that begin at ``starts``, in lower case; shorter words count whole."""
    at = starts[:, None] + np.arange(size)
    ends = offsets[np.searchsorted(offsets, starts, "right")]
    values = np.where(at < ends[:, None], _LOWER[data[np.minimum(at, len(data) - 1)]], np.uint64(0)) if len(starts) else at.astype(np.uint64)
    inside = np.logical_and.accumulate(values != 0, axis=1)
    powers = np.cumprod(np.full(size, _STEP))
    return mix((values * inside * powers).sum(axis=1, dtype=np.uint64) + np.uint64(size))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + n]
    return mix(total)


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its lower-cased ``size``-word shingles.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    words, _, firsts = hash_words(*utf8(column), lower=True)
    every = windows(words, size)
    sets = []
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= size:
            sets.append(np.unique(every[a:b - size + 1]))
        else:
            sets.append(windows(words[a:b], b - a) if b > a else every[:0])
    return sets


def id_remainder(ids: pa.Array, modulus: int) -> np.ndarray:
    """crc32 of each id written as text, modulo ``modulus``."""
    return np.array([zlib.crc32(str(i).encode()) % modulus for i in ids.to_pylist()], np.int64)
