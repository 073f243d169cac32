"""Byte-level text work over whole Arrow batches: words, fingerprints and shingles.

Spark hands each task Arrow batches of documents.  The functions here look at
the joined UTF-8 bytes of many documents at once, so no Python code runs per
word.  A word is a maximal run of bytes other than space and ``\\x09-\\x0D``.

A fingerprint of a byte run is a polynomial in a random odd base over random
64-bit byte values, mixed at the end.  Equal runs always get equal
fingerprints, on every machine and in every attempt of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_U = np.uint64
_rng = np.random.default_rng(20240607)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_BASE = int(_rng.integers(2**62, 2**63)) | 1
_INVERSE = pow(_BASE, -1, 2**64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = [np.ones(1, _U), np.ones(1, _U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2^64; kept for later calls."""
    if len(_powers[0]) <= n:
        for i, factor in enumerate((_BASE, _INVERSE)):
            table = np.full(max(n + 1, SLICE_BYTES + 1), factor, _U)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=_U)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on all input bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches so that a slice holds about a megabyte of text, or one longer document.

    Yields the slice, its joined bytes, and the documents' offsets in them.
    A null text counts as an empty one.
    """
    for batch in batches:
        values = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(values):
            continue
        offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        raw = values.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(values):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


class Prefixes:
    """Prefix sums over a byte array that give the fingerprint of any run in it."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        powers, self._inverse = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, _U)
        np.cumsum(values[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def rolling(self, length: int) -> np.ndarray:
        """Of every run of this length, by start."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, _U)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each document's words begin in that list."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(IS_SPACE[data], out=inside[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:]
    ends = inside[:-1] & (~inside[1:] | first[1:])
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_prints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word with A-Z lower-cased, and each document's first index in them."""
    starts, ends, firsts = word_bounds(data, offsets)
    return Prefixes(data, LOWER_VALUES).of(starts, ends), firsts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> Iterator[np.ndarray]:
    """Per document, the sorted distinct fingerprints of its word shingles.

    A document with fewer words has its whole word sequence as one shingle;
    one without words has none.
    """
    prints, firsts = word_prints(data, offsets)
    factors = mix(np.arange(1, words + 1, dtype=_U)) | _U(1)
    n = len(prints) - words + 1
    rolled = np.zeros(max(n, 0), _U)
    for j in range(words if n > 0 else 0):
        rolled += prints[j : j + n] * factors[j]
    rolled = mix(rolled)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= words:
            own = np.sort(rolled[a : b - words + 1])
            keep = np.empty(len(own), bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]
        elif b > a:
            yield mix(np.sum(prints[a:b] * factors[: b - a], keepdims=True, dtype=_U) + _U(b - a))
        else:
            yield np.zeros(0, _U)
