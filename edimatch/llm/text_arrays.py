"""Texts of an Arrow column as flat byte and word arrays.

Operators that look at every word or byte of a corpus work on these arrays
inside Spark's Arrow batches: one numpy pass over a few megabytes of text at a
time, whatever the lengths of the single texts. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes looked at together; a longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = 1 << 64
_ALL_BITS = np.uint64(_WORD - 1)


def splitmix(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers so that every input bit reaches every output bit."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = splitmix(np.arange(256, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_LOW = _powers(_BASE, 1 << 16)
_INVERSE = pow(_BASE, -1, _WORD)
_INVERSE_LOW = _powers(_INVERSE, 1 << 16)


def _positions(n: int, base: int = _BASE, low: np.ndarray = _LOW) -> np.ndarray:
    """``base ** i`` for the positions of a block."""
    high = _powers(pow(base, 1 << 16, _WORD), (n >> 16) + 1)
    return (high[:, None] * low[None, :]).ravel()[:n]


def _inverse_at(at: np.ndarray) -> np.ndarray:
    top = int(at.max(initial=0)) >> 16
    high = _powers(pow(_INVERSE, 1 << 16, _WORD), top + 1)
    return _INVERSE_LOW[at & 0xFFFF] * high[at >> 16]


class ByteRanges:
    """Hashes of any byte ranges of a block."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _positions(len(data)), out=self.sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        """Hash of every range of one length, in order."""
        value = self.sums[length:] - self.sums[:-length]
        value *= _positions(len(value), _INVERSE, _INVERSE_LOW)
        value ^= value >> np.uint64(32)
        value *= np.uint64(_BASE)
        return value

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix((self.sums[ends] - self.sums[starts]) * _inverse_at(starts))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if ends is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about ``size`` bytes together."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, min(end, rows)
        at = end


def _string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each non-empty byte range: its pieces of 8 bytes, mixed with their place and added up."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    length = ends - starts
    pieces = (length + 7) // 8
    first = np.cumsum(pieces) - pieces
    place = np.arange(first[-1] + pieces[-1]) - np.repeat(first, pieces)
    left = np.repeat(length, pieces) - 8 * place
    value = eights[np.repeat(starts, pieces) + 8 * place] & (_ALL_BITS >> (8 * np.maximum(8 - left, 0)).astype(np.uint64))
    mixed = splitmix(value ^ splitmix(place.astype(np.uint64)))
    return splitmix(np.add.reduceat(mixed, first) ^ length.astype(np.uint64))


class Words:
    """The words of some texts: 64-bit hash, byte range and row of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold: np.ndarray):
        """``separators[b]`` tells whether byte b ends a word; ``fold[b]`` is the byte it is read as."""
        n = len(data)
        inside = np.zeros(n + 1, bool)
        inside[:n] = ~separators[data]
        begins = inside[:n].copy()
        begins[1:] &= ~inside[: n - 1]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[first] = inside[first]
        self.starts = np.flatnonzero(begins)
        stops = ~inside[1:]
        stops[first[1:] - 1] = True
        self.ends = np.flatnonzero(stops & inside[:n]) + 1
        self.hashes = _string_hashes(fold[data], self.starts, self.ends)
        #: Words of row i are those from bounds[i] to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, offsets)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def word_beginnings(data: np.ndarray, words: Words, fold: np.ndarray, letters: int) -> np.ndarray:
    """64-bit hash of the first ``letters`` code points of each word, unlike that of the same letters as a word."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    letter_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    cut = np.searchsorted(letter_starts, words.starts) + letters
    ends = np.minimum(letter_starts[np.minimum(cut, len(letter_starts) - 1)], words.ends)
    return splitmix(_string_hashes(fold[data], words.starts, ends))


def ascii_lower() -> np.ndarray:
    """Byte table that lower-cases A to Z and leaves all else."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def byte_set(values) -> np.ndarray:
    """Byte table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


WHITESPACE = byte_set([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = byte_set([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, in order, and where each row's runs begin.

    A row with fewer words has one run of all its words; one without words has none.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(runs)), runs)
    start = words.bounds[row] + np.arange(bounds[-1]) - bounds[row]
    length = np.minimum(counts[row], size)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(size):
        word = padded[start + k]
        total = total * np.uint64(_BASE) + (word if k == 0 else np.where(k < length, word, np.uint64(0)))
    return splitmix(total), bounds
