"""Splitting and hashing the words of many texts at once with numpy.

A column of texts is one buffer of UTF-8 bytes.  Words are found by their
bytes' kinds, and a word's 64-bit hash is a difference of running sums, so the
cost per character is a few array operations and no Python object is made
per word.  Distinct words share a hash with a chance of about 1 in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kinds of bytes: 0 separates words; words also end between kinds 1 and 2.
SPACE_SEPARATED = np.full(256, 4, np.uint8)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = 0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20160404).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 18
_powers: list[np.ndarray] = []


def _base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    if not _powers or len(_powers[0]) < size:
        size = max(size, 2 * _CHUNK_BYTES)
        for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers.append(np.cumprod(row))
        del _powers[:-2]
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; null texts are empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together; a longer text comes alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


class Words:
    """The words of some texts: hashes, places and how many each text has."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = SPACE_SEPARATED):
        offsets = offsets - offsets[0]
        kind = kinds[data]
        inside = kind != 0
        # A word starts where the byte before is a separator, of the opposite kind or another text's.
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~inside[1:] | ~inside[:-1] | ((kind[1:] ^ kind[:-1]) == 3)
        cut[offsets] = True
        self.starts = np.flatnonzero(cut[:-1] & inside)
        self.ends = np.flatnonzero(cut[1:] & inside) + 1
        power, inverse = _base_powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=self._sums[1:])
        self._inverse = inverse
        self.hashes = self.hash_ranges(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges, equal for equal (A-Z lower-cased) bytes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words_of(column: pa.Array, kinds: np.ndarray = SPACE_SEPARATED) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """(first text, last text, bytes, words) for runs of texts that cover the column."""
    data, offsets = text_buffer(column)
    for first, last in chunks(offsets):
        part = data[offsets[first]:offsets[last]]
        yield first, last, part, Words(part, offsets[first:last + 1], kinds)


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in sorted ``keys``, -1 where it is missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, -1)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices starts[i] .. starts[i] + lengths[i] - 1 of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
