"""A run-length Burrows-Wheeler index over short, repetitive texts."""

from __future__ import annotations

import numpy as np

from edimatch.llm.text_arrays import ByteRanges


def order_by(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Stable order by two keys below 2 ** 34, for up to 2 ** 30 places.

    Numbers that carry their place in the low bits are sorted by value, which
    is several times as fast as sorting places by their key.
    """
    bits = np.uint64(max(1, int(len(high)).bit_length()))
    mask, place = (np.uint64(1) << bits) - np.uint64(1), np.arange(len(high), dtype=np.uint64)
    order = (np.sort(low << bits | place) & mask).astype(np.int64)
    return order[(np.sort(high[order] << bits | place) & mask).astype(np.int64)]


class RunLengthIndex:
    """Which places of some texts continue alike, and how far.

    The suffixes of all texts are sorted, each ending with its text. Where the
    byte before two neighbouring suffixes is the same, both belong to one run
    of the Burrows-Wheeler transform, and their common length is one less than
    that of the suffixes one byte earlier. So common lengths are computed only
    where runs begin; all others follow in one pass over the texts. The more
    the texts repeat each other, the fewer runs there are.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        #: Each text is followed by one place for its end, which sorts before every byte.
        self.starts = offsets[:-1] + np.arange(len(lengths))
        size = len(data) + len(lengths)
        place = np.ones(size, bool)
        place[self.starts + lengths] = False
        symbols = np.zeros(size, np.uint64)
        symbols[place] = data.astype(np.uint64) + np.uint64(1)
        self.left = np.repeat(self.starts + lengths, lengths + 1) - np.arange(size)
        self.order = self._sorted(symbols, int(lengths.max(initial=0)) + 1)
        before = np.where(self.order > 0, symbols[self.order - 1], 0)
        begins = np.ones(size, bool)
        begins[1:] = (before[1:] != before[:-1]) | (before[1:] == 0)
        heads = np.flatnonzero(begins[1:]) + 1
        self.runs = len(heads) + 1
        common = np.zeros(size, np.int64)
        common[self.order[heads]] = self._common(ByteRanges(symbols.astype(np.uint8)), self.order[heads], self.order[heads - 1])
        reach = np.maximum.accumulate(np.arange(size) + common)
        #: Length that the suffix at each place shares with the one sorted before it.
        self.common = np.minimum(reach - np.arange(size), self.left)

    def _sorted(self, symbols: np.ndarray, longest: int) -> np.ndarray:
        """Order of all suffixes, by doubling the length that is compared; equal ones by place."""
        half, size = 4, len(symbols)
        width = 2 * half
        padded = np.append(symbols, np.zeros(width, np.uint64))
        high, low = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        for k in range(half):
            high = high * np.uint64(257) + np.where(self.left > k, padded[k : k + size], 0)
            low = low * np.uint64(257) + np.where(self.left > k + half, padded[k + half : k + half + size], 0)
        while True:
            order = order_by(high, low)
            a, b = high[order], low[order]
            rank = np.empty(size, np.uint64)
            rank[order] = np.cumsum(np.append(False, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            if width >= longest:
                return order
            high, low = rank, np.zeros(size, np.uint64)
            at = np.flatnonzero(self.left > width)
            low[at] = rank[at + width] + np.uint64(1)
            width *= 2

    def _common(self, ranges: ByteRanges, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of pairs of suffixes, by halving."""
        most = np.minimum(self.left[a], self.left[b])
        known = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=1)).bit_length()
        while step:
            tried = np.minimum(known + step, most)
            same = ranges.of(a, a + tried) == ranges.of(b, b + tried)
            known = np.where(same, tried, known)
            step >>= 1
        return known

    def repeats(self, length: int, priority: np.ndarray) -> np.ndarray:
        """Places whose next ``length`` bytes also stand at a place of smaller priority number."""
        inside = self.order[self.left[self.order] >= length]
        new = self.common[inside] < length
        new[:1] = True
        first = np.flatnonzero(new)
        if not len(first):
            return np.zeros(0, np.int64)
        least = np.minimum.reduceat(priority[inside], first)
        group = np.cumsum(new) - 1
        return np.sort(inside[priority[inside] > least[group]])
