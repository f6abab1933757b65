"""Periodic runs of words, found in a grammar of the text.

A run is a stretch of words that repeats with a period and cannot be extended.
Pairs of neighbouring symbols that occur often are replaced by a new symbol,
again and again, until every text is a single one (Re-Pair). A run then lies
across the middle of the smallest symbol that covers it. So each symbol is
searched once, for runs across its middle, and what is found holds wherever the
symbol stands.

Only words within a string of six that recurs in the same text can be part of
a run, so the grammar is built for such stretches alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import in_small_batches
from edimatch.llm.text_arrays import WHITESPACE, Words, blocks, splitmix, string_buffers

#: Words that a run has at least, and how often it repeats its period at least.
LEAST_WORDS = 12
LEAST_PERIODS = 2
#: Words of the string that recurs one period later in every run.
_RECURRING = 6
#: Pairs of places compared at once.
_CHUNK = 1 << 20

_SAME_BYTES = np.arange(256, dtype=np.uint8)
_PRIMES = (2147483647, 2147483629)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start on, ``counts`` of them, and which range each belongs to."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner], owner


def recurring_stretches(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches whose words all lie in strings that recur in their text.

    ``bounds`` says where each text begins; the last entry is the end.
    """
    places = np.maximum(np.diff(bounds) - _RECURRING + 1, 0)
    at, text = _ranges(bounds[:-1], places)
    code = splitmix(text.astype(np.uint64))
    for k in range(_RECURRING):
        code = splitmix(code + words[at + k])
    _, number, count = np.unique(code, return_inverse=True, return_counts=True)
    at, text = at[count[number] > 1], text[count[number] > 1]
    if not len(at):
        return at, at
    fresh = np.ones(len(at), bool)
    fresh[1:] = (at[1:] > at[:-1] + _RECURRING) | (text[1:] != text[:-1])
    starts = at[fresh]
    ends = at[np.append(np.flatnonzero(fresh)[1:] - 1, len(at) - 1)] + _RECURRING
    enough = ends - starts >= LEAST_WORDS
    return starts[enough], ends[enough]


class Grammar:
    """Symbols that derive some texts, each as two halves.

    For every symbol there is the ``start``, ``middle`` and ``end`` of one place
    where it stands, and ``places`` lists the starts of all, by symbol from
    ``first`` on.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        symbol = np.unique(words, return_inverse=True)[1]
        start, end = np.arange(len(words)), np.arange(1, len(words) + 1)
        last = np.zeros(len(words), bool)
        last[bounds[1:] - 1] = True
        known = int(symbol.max(initial=-1)) + 1
        parts, places, counts = [], [], []
        while not last.all():
            chosen, number = self._pairs(symbol, last, known)
            _, one, own = np.unique(number, return_index=True, return_inverse=True)
            left = chosen[one]
            parts.append(np.stack([start[left], end[left], end[left + 1]]))
            places.append(start[chosen[np.argsort(own, kind="stable")]])
            counts.append(np.bincount(own))
            symbol[chosen] = known + own
            end[chosen] = end[chosen + 1]
            last[chosen] = last[chosen + 1]
            known += len(one)
            stays = np.ones(len(symbol), bool)
            stays[chosen + 1] = False
            symbol, start, end, last = symbol[stays], start[stays], end[stays], last[stays]
        self.start, self.middle, self.end = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
        self.places = np.concatenate([*places, np.zeros(0, np.int64)])
        self.counts = np.concatenate([*counts, np.zeros(0, np.int64)])
        self.first = np.cumsum(self.counts) - self.counts

    @staticmethod
    def _pairs(symbol: np.ndarray, last: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the next pairs to replace begin, and the number of each one's kind.

        One after another, as in the classic order, would take a pass for every
        symbol. So a pass takes each pair that is more frequent than those it
        overlaps with. When no pair is left twice, neighbours are joined as they come.
        """
        at = np.flatnonzero(~last)
        code = symbol[at] * known + symbol[at + 1]
        _, number, count = np.unique(code, return_inverse=True, return_counts=True)
        often = count[number]
        if often.max() > 1:
            rank = np.where(often > 1, often * (1 << 32) + (splitmix(code.astype(np.uint64)) >> np.uint64(32)).astype(np.int64), 0)
        else:
            rank = np.ones(len(at), np.int64)
        # Overlapping pairs of one rank: every other one is taken, beginning with the first.
        joined = np.zeros(len(at), bool)
        joined[1:] = at[1:] == at[:-1] + 1
        fresh = ~joined
        fresh[1:] |= rank[1:] != rank[:-1]
        head = np.flatnonzero(fresh)
        group = np.cumsum(fresh) - 1
        tail = np.append(head[1:], len(at))
        above_left = joined[head] & (rank[head - 1] > rank[head])
        following = np.minimum(tail, len(at) - 1)
        above_right = (tail < len(at)) & joined[following] & (rank[following] > rank[head])
        place = np.arange(len(at)) - head[group]
        # The ends of a group give way to a stronger neighbour.
        skip = above_left[group].astype(np.int64)
        taken = (rank > 0) & (place >= skip) & ((place - skip) % 2 == 0)
        taken &= ~(above_right[group] & (np.arange(len(at)) == tail[group] - 1))
        return at[taken], number[taken]


class CommonLengths:
    """How far the words after, or before, two places agree."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for k, prime in enumerate(_PRIMES):
            base = int(splitmix(np.array([k + 1], np.uint64))[0]) % (prime - 2) + 2
            power = np.ones(len(words) + 1, np.uint64)
            done = 1
            while done < len(power):
                more = min(done, len(power) - done)
                power[done : done + more] = power[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
                done += more
            total = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(splitmix(words + np.uint64(k)) % np.uint64(prime) * power[:-1] % np.uint64(prime), out=total[1:])
            self.sums.append((np.uint64(prime), power, total % np.uint64(prime)))

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` and from the later ``b`` on are equal for ``length`` words."""
        same = np.ones(len(a), bool)
        for prime, power, total in self.sums:
            early = (total[a + length] + prime - total[a]) % prime
            late = (total[b + length] + prime - total[b]) % prime
            same &= early * power[b - a] % prime == late
        return same

    def of(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Agreeing words from ``a`` and ``b`` on, or before both, up to ``most``; ``a`` is before ``b``."""
        found = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            at = np.flatnonzero(found + step <= most)
            begin = found[at] if not back else -found[at] - step
            found[at[self._equal(a[at] + begin, b[at] + begin, np.full(len(at), step))]] += step
            step //= 2
        return found


def _across_middles(words: np.ndarray, grammar: Grammar) -> Iterator[np.ndarray]:
    """Runs across the middle of each symbol: symbol, start, end and period.

    Either the word before the middle recurs one period later, or the word
    after it one period earlier, so only such places are compared.
    """
    kinds, kind = np.unique(words, return_inverse=True)
    key = kind * len(words) + np.arange(len(words))
    order = np.argsort(key)
    key = key[order]
    common = CommonLengths(words)
    symbols = np.flatnonzero(grammar.end - grammar.start >= LEAST_WORDS)
    for later in (True, False):
        start, middle, end = grammar.start[symbols], grammar.middle[symbols], grammar.end[symbols]
        period = (end - start) // LEAST_PERIODS
        anchor = middle - 1 if later else middle
        low, high = (anchor + 1, np.minimum(end, anchor + period + 1)) if later else (np.maximum(start, anchor - period), anchor)
        base = kind[anchor] * len(words)
        low, high = np.searchsorted(key, base + low), np.searchsorted(key, base + high)
        edges = np.append(np.searchsorted(np.cumsum(high - low), np.arange(0, (high - low).sum(), _CHUNK)), len(symbols))
        for x, y in zip(edges[:-1], edges[1:]):
            at, owner = _ranges(low[x:y], (high - low)[x:y])
            other, own = order[at], symbols[x:y][owner]
            first, second = np.minimum(other, anchor[x:y][owner]), np.maximum(other, anchor[x:y][owner])
            before = common.of(first, second, first - grammar.start[own], back=True)
            after = common.of(first, second, grammar.end[own] - second)
            begin, stop, q = first - before, second + after, second - first
            right = stop - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
            yield np.stack([own, begin, stop, q])[:, right]


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of all runs, sorted; ``bounds`` says where each text begins."""
    starts, ends = recurring_stretches(words, bounds)
    if not len(starts):
        return np.zeros((3, 0), np.int64)
    at, stretch = _ranges(starts, ends - starts)
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    words = words[at]
    grammar = Grammar(words, edges)
    found = [np.zeros((3, 0), np.int64)]
    for symbol, begin, stop, period in _across_middles(words, grammar):
        place, owner = _ranges(grammar.first[symbol], grammar.counts[symbol])
        shift = grammar.places[place] - grammar.start[symbol[owner]]
        begin, stop, period = begin[owner] + shift, stop[owner] + shift, period[owner]
        # A run that goes on beyond this symbol is found whole in a larger one.
        low, high = edges[stretch[begin]], edges[stretch[begin] + 1]
        longer = (begin > low) & (words[begin - 1] == words[begin - 1 + period])
        longer |= (stop < high) & (words[np.minimum(stop, len(words) - 1)] == words[stop - period])
        found.append(np.unique(np.stack([begin, stop, period])[:, ~longer], axis=1))
    runs = np.unique(np.concatenate(found, axis=1), axis=1)
    smallest = np.ones(runs.shape[1], bool)
    smallest[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    runs = runs[:, smallest]
    offset = at[runs[0]] - runs[0]
    runs = np.stack([runs[0] + offset, runs[1] + offset, runs[2]])
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapsed(data: np.ndarray, words: Words, drop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words not dropped, joined by single spaces, and where each text ends among them."""
    kept = np.flatnonzero(~drop)
    row = words.rows()[kept]
    data = np.append(data, np.uint8(0x20))
    change = np.zeros(len(data) + 1, np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept]] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    # What follows a word is a separator, unless the next text begins there.
    gaps = words.ends[kept[:-1][row[1:] == row[:-1]]]
    data[gaps] = 0x20
    stays[gaps] = True
    size = words.ends[kept] - words.starts[kept]
    size[:-1] += row[1:] == row[:-1]
    return data[stays], np.cumsum(np.bincount(row, size, len(words.bounds) - 1)).astype(np.int64)


_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for a, b in blocks(offsets):
            own = data[offsets[a] : offsets[b]]
            words = Words(own, offsets[a : b + 1] - offsets[a], WHITESPACE, _SAME_BYTES)
            start, end, period = periodic_runs(words.hashes, words.bounds)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            text, ends = _collapsed(own, words, np.cumsum(change[:-1]) > 0)
            runs = [start - words.bounds[np.searchsorted(words.bounds, start, "right") - 1], end - start, period]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(start, words.bounds), pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in runs], fields=list(_RUNS.value_type))
            )
            strings = pa.Array.from_buffers(pa.large_string(), b - a, [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(text)])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(a, b - a),
                    "words": pa.array(np.diff(words.bounds)),
                    "runs": lists,
                    "collapsed": strings.cast(pa.string()),
                }
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, words, runs, collapsed`` of every document.

    ``runs`` lists all periodic runs of words by start, then period: at least
    12 words that repeat a smallest period twice or more, as ``start`` (word
    number from 0), ``length`` and ``period`` in words. ``collapsed`` is the text with
    only the first period of each run left, its words joined by single spaces.

    Words end at ASCII white space and are compared as they are written. A null text
    counts as empty and has no runs. Every row gives one row, also where a
    ``doc_id`` repeats or is null; other columns are ignored.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_find_runs, "doc_id long, words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
