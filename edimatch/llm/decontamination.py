"""Training passages that repeat benchmark items, also in edited form.

A copy that reaches the limit shares at least a certain number of words with its
item. So of an item's words only the rarest in the corpus are its seeds, and as
many of them that such a copy has several. A first pass over the corpus counts
words, a second one notes where enough seeds of an item stand close together.
What shares enough words with the item is then aligned with it word by word
(Smith-Waterman): no copy that reaches the limit is missed, although words were
replaced, added or left out, and however many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import in_small_batches
from edimatch.llm.text_arrays import NOT_ALPHANUMERIC, Words, ascii_lower, blocks, string_buffers

#: One of so many words of an item is a seed beyond those needed for one hit, so that single hits count for nothing.
SPARE_WORDS = 10
#: Alignment score of equal words, of different words and of a word left out or added.
MATCH, REPLACED, GAP = 2, -1, -1
#: UTF-8 bytes of benchmark items held by every task; a larger benchmark takes several passes.
ITEM_BYTES = 16 << 20
#: Words of passages compared with their items at once, and cells of one alignment step.
PASSAGE_WORDS, CELLS = 1 << 20, 1 << 18
#: Pairs of a seed's place and an item looked at together.
HITS = 1 << 21


class Items:
    """Benchmark items as word codes, with an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str]):
        data, offsets = string_buffers(pc.utf8_lower(pa.array(texts, pa.large_string())))
        words = Words(data, offsets, NOT_ALPHANUMERIC, ascii_lower())
        self.ids = np.array(ids, np.int64)
        self.vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        self.words = [codes[a:b].astype(np.int32) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.lengths = np.diff(words.bounds)
        # Each different word of each item, and how often the item has it.
        self.own_words, self.times = np.unique(words.rows() * len(self.vocabulary) + codes, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.vocabulary & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def choose_seeds(self, frequency: np.ndarray, least: float) -> None:
        """Take the rarest words of each item as its seeds; ``frequency`` is that of each word code in the corpus.

        A passage with a share of ``least`` of the item's score has that share of its words,
        and so at least ``needed`` of its seeds.
        """
        self.needed = 1 + self.lengths // SPARE_WORDS
        matched = np.maximum(np.ceil(least * self.lengths - 1e-9).astype(np.int64), 1)
        self.needed = np.minimum(self.needed, matched)
        item = np.repeat(np.arange(len(self.words)), self.lengths)
        codes = np.concatenate([*self.words, np.zeros(0, np.int32)]).astype(np.int64)
        order = np.lexsort((codes, frequency[codes], item))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        seeds = rank < (self.lengths - matched + self.needed)[item]
        #: Pairs of seed and item in order, as one number each.
        self.seeds = np.unique(codes[order][seeds] * len(self.words) + item[seeds])
        #: Where the pairs of each word begin.
        self.begins = np.searchsorted(self.seeds, np.arange(len(self.vocabulary) + 1) * len(self.words))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Word codes of the items; -1 for words that no item has."""
        out = np.full(len(hashes), -1, np.int32)
        at = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 22) - 1)])
        number = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        right = self.vocabulary[number] == hashes[at]
        out[at[right]] = number[right]
        return out

    def hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places that hold a seed, with each item that it is a seed of; all places of an item come together."""
        at = np.flatnonzero(codes >= 0)
        word = codes[at].astype(np.int64)
        first, last = self.begins[word], self.begins[word + 1]
        parts = min(len(self.words), 1 + int((last - first).sum()) // HITS)
        edges = np.linspace(0, len(self.words), parts + 1).astype(np.int64)
        for low, high in zip(edges[:-1], edges[1:]):
            if parts > 1:
                first, last = (np.searchsorted(self.seeds, word * len(self.words) + x) for x in (low, high))
            times = last - first
            pair = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            yield np.repeat(at, times), self.seeds[pair] % len(self.words)

    def shared(self, item: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Words that each passage shares with its item, repeated ones as often as both have them."""
        passage = np.repeat(np.arange(len(item)), np.diff(bounds))
        passage, codes = passage[codes >= 0], codes[codes >= 0]
        word = item[passage] * len(self.vocabulary) + codes
        at = np.minimum(np.searchsorted(self.own_words, word), len(self.own_words) - 1)
        right = self.own_words[at] == word
        pairs, times = np.unique(passage[right] * len(self.own_words) + at[right], return_counts=True)
        return np.bincount(pairs // len(self.own_words), np.minimum(times, self.times[pairs % len(self.own_words)]), minlength=len(item))


_FOUND = "doc_id long, item_id long, score double, first_word long, last_word long"


def _close_together(
    items: Items, at: np.ndarray, row: np.ndarray, item: np.ndarray, bounds: np.ndarray, least: float
) -> tuple[np.ndarray, ...]:
    """Row, start, end and item of the stretches that hold enough seeds of an item for a copy of it."""
    order = np.lexsort((at, item, row))
    at, row, item = at[order], row[order], item[order]
    # So many words a copy can have at most: every added one costs half a match.
    reach = items.lengths[item] + np.floor(2 * (1 - least) * items.lengths[item]).astype(np.int64)
    # Only seeds with as many others within a copy's length as a copy has.
    begin = np.arange(len(at))
    stop = begin + items.needed[item] - 1
    begin, stop = begin[stop < len(at)], stop[stop < len(at)]
    close = (row[begin] == row[stop]) & (item[begin] == item[stop]) & (at[stop] - at[begin] < reach[begin])
    change = np.bincount(begin[close], minlength=len(at) + 1) - np.bincount(stop[close] + 1, minlength=len(at) + 1)
    kept = np.cumsum(change[:-1]) > 0
    at, row, item, reach = at[kept], row[kept], item[kept], reach[kept]
    new = np.ones(len(at), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (at[1:] - at[:-1] > reach[1:])
    first = np.flatnonzero(new)
    last = np.append(first, len(at))[1:] - 1
    row, item, reach = row[first], item[first], reach[first]
    return row, np.maximum(bounds[row], at[first] - reach), np.minimum(bounds[row + 1], at[last] + reach + 1), item


def _word_counts(items: Items):
    """How often the texts have each word of the items."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.vocabulary), np.int64)
        for batch in batches:
            data, offsets = string_buffers(pc.utf8_lower(batch.column("text")))
            for a, b in blocks(offsets):
                words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], NOT_ALPHANUMERIC, ascii_lower())
                codes = items.codes(words.hashes)
                total += np.bincount(codes[codes >= 0], minlength=len(total))
        code = np.flatnonzero(total)
        yield pa.record_batch({"code": pa.array(code), "n": pa.array(total[code])})

    return counts


def _passages(items: Items, least: float):
    """Where documents repeat an item: passages around its seeds, aligned with it."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            data, offsets = string_buffers(pc.utf8_lower(batch.column("text")))
            for a, b in blocks(offsets):
                words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], NOT_ALPHANUMERIC, ascii_lower())
                text_codes, rows = items.codes(words.hashes), words.rows()
                for at, item in items.hits(text_codes):
                    row, start, end, item = _close_together(items, at, rows[at], item, words.bounds, least)
                    sizes = np.concatenate([[0], np.cumsum(end - start)])
                    for x, y in blocks(sizes, PASSAGE_WORDS):
                        bounds = sizes[x : y + 1] - sizes[x]
                        codes = text_codes[np.repeat(start[x:y] - bounds[:-1], np.diff(bounds)) + np.arange(bounds[-1])]
                        # Every shared word a match: no alignment scores more.
                        enough = np.flatnonzero(items.shared(item[x:y], codes, bounds) / items.lengths[item[x:y]] >= least)
                        passages = [codes[bounds[k] : bounds[k + 1]] for k in enough]
                        number, score, begin, stop = repeats(items, item[x + enough], passages, least)
                        found = x + enough[number]
                        offset = start[found] - words.bounds[row[found]]
                        yield pa.record_batch(
                            {
                                "doc_id": ids.take(pa.array(a + row[found])),
                                "item_id": pa.array(items.ids[item[found]]),
                                "score": pa.array(score),
                                "first_word": pa.array(offset + begin),
                                "last_word": pa.array(offset + stop - 1),
                            }
                        )

    return passages


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: score, start and end (exclusive).

    Both are matrices of word codes, one row for each pair. Places after the
    end of an item hold -2, those after the end of a passage -1.
    """
    rows, width = passages.shape
    # A score and, in the lower half of the number, where its alignment starts.
    unit = 1 << 32
    places = np.arange(width + 1)
    slope = -GAP * unit * places
    above = np.tile(places, (rows, 1))
    best, end = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    for words in items.T:
        here = np.maximum(above + GAP * unit, places)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + np.where(passages == words[:, None], MATCH * unit, REPLACED * unit))
        # Words added in the passage: each place may continue from any earlier one.
        above = np.maximum.accumulate(here + slope, axis=1) - slope
        top = above.argmax(axis=1)
        value = above[np.arange(rows), top]
        better = value >> 32 > best >> 32
        best[better], end[better] = value[better], top[better]
    return best >> 32, best & (unit - 1), end


def best_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """The scores of :func:`align` alone, in a fraction of the time."""
    kind = np.int16 if passages.shape[1] < 8192 and items.shape[1] < 8192 else np.int32
    places = np.arange(passages.shape[1] + 1, dtype=kind) * kind(-GAP)
    above = np.zeros((len(passages), len(places)), kind)
    best = np.zeros(len(passages), kind)
    for words in items.T:
        here = np.maximum(above + kind(GAP), kind(0))
        step = np.where(passages == words[:, None], kind(MATCH), kind(REPLACED))
        np.maximum(here[:, 1:], above[:, :-1] + step, out=here[:, 1:])
        above = np.maximum.accumulate(here + places, axis=1) - places
        np.maximum(best, above.max(axis=1), out=best)
    return best


def _padded(rows: list[np.ndarray], filler: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), filler, np.int32)
    for row, words in zip(out, rows):
        row[: len(words)] = words
    return out


def _aligned(items: Items, item: np.ndarray, passages: list[np.ndarray], least: float) -> np.ndarray:
    """Score, start and end of the best alignment of each passage with its item; zeros where it does not reach the limit."""
    out = np.zeros((3, len(passages)), np.int64)
    # Pairs of similar size are aligned together.
    sizes = np.array([(int(items.lengths[i]).bit_length(), len(p).bit_length()) for i, p in zip(item, passages)]).reshape(-1, 2)
    for size in np.unique(sizes, axis=0):
        own = np.flatnonzero((sizes == size).all(axis=1))
        step = max(1, CELLS >> int(size[1]))
        for k in range(0, len(own), step):
            part = own[k : k + step]
            words, texts = _padded([items.words[i] for i in item[part]], -2), _padded([passages[i] for i in part], -1)
            high = best_scores(words, texts) >= least * MATCH * items.lengths[item[part]]
            if high.any():
                out[:, part[high]] = align(words[high], texts[high])
    return out


def repeats(items: Items, item: np.ndarray, passages: list[np.ndarray], least: float) -> tuple[np.ndarray, ...]:
    """Passage number, score, start and end (exclusive) wherever a passage repeats its item."""
    number, offset = np.arange(len(passages)), np.zeros(len(passages), np.int64)
    found = []
    while True:
        score, start, end = _aligned(items, item[number], passages, least)
        share = score / (MATCH * items.lengths[item[number]])
        keep = np.flatnonzero((share >= least) & (score > 0))
        found.append((number[keep], share[keep], offset[keep] + start[keep], offset[keep] + end[keep]))
        if not len(keep):
            return tuple(map(np.concatenate, zip(*found)))
        # What is left before and after may hold the item again.
        passages = [passages[k][: start[k]] for k in keep] + [passages[k][end[k] :] for k in keep]
        number, offset = np.tile(number[keep], 2), np.concatenate([offset[keep], offset[keep] + end[keep]])
        long = np.flatnonzero([len(p) > 0 and len(p) >= least * items.lengths[i] for p, i in zip(passages, item[number])])
        passages, number, offset = [passages[k] for k in long], number[long], offset[long]

def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word`` of passages that repeat an item.

    ``score`` is the alignment score over that of the whole item: 1 for an
    exact copy; passages below ``least`` are left out. Words are runs of
    letters and digits in any case, counted from 0. A document that
    has an item in several places has a row for each. Null and empty texts on
    either side match nothing. Documents or items that repeat an id are
    matched one by one; a document without an id is left out, and an item without
    one is returned as item -1. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = in_small_batches(docs).where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text RLIKE '[0-9A-Za-z\\\\x{80}-\\\\x{10FFFF}]'")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // item_bytes)
    out = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        if rows:
            own = Items([r[0] if r[0] is not None else -1 for r in rows], [r[1] for r in rows])
            counts = docs.select("text").mapInArrow(_word_counts(own), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
            frequency = np.zeros(len(own.vocabulary), np.int64)
            frequency[counts["code"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
            own.choose_seeds(frequency, least)
            found = docs.mapInArrow(_passages(own, least), _FOUND)
            out = found if out is None else out.unionByName(found)
    if out is None:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, first_word long, last_word long")
    return out
