"""Quality of texts: an additive model of what can be measured in them.

Each measure of a text, such as its share of capital letters, falls into one of
some tens of bins, and a table gives what each bin adds to the score; further
tables do so for pairs of measures. The tables are learned by boosting: turn by
turn, every measure gets a small tree over its bins that corrects what the sum
of all tables still has wrong. Scoring a text takes one lookup in each table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import in_small_batches
from edimatch.llm.text_arrays import WHITESPACE, Words, blocks, byte_set, string_buffers

#: Labelled documents that the model learns from, at most about.
SAMPLE_DOCUMENTS = 20_000
BINS = 32
ROUNDS = 150
#: Pairs of measures that get a table of their own.
PAIRS = 6
#: Part of a tree's correction that is taken, and what is added to the weight of each leaf.
STEP = 0.2
SMOOTHING = 5.0

_SAME_BYTES = np.arange(256, dtype=np.uint8)
_CAPITALS = byte_set(range(0x41, 0x5B))
_LETTERS = _CAPITALS | byte_set([*range(0x61, 0x7B), *range(0x80, 0x100)])
_DIGITS = byte_set(range(0x30, 0x3A))
_STOPS = byte_set(b".,;:?!'\"()-")
_SIGNS = byte_set(range(0x21, 0x7F)) & ~(_LETTERS | _DIGITS | _STOPS)
_ENDS_LINE = byte_set([0x0A])

MEASURES = (
    "log_words", "bytes_per_word", "capitals", "digits", "stops", "signs", "distinct_words", "repeats_previous_word",
    "words_without_letters", "log_words_per_line", "distinct_lines",
)


def _distinct(words: Words) -> np.ndarray:
    """Different words of each text."""
    rows = words.rows()
    order = np.lexsort((words.hashes, rows))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (words.hashes[order[1:]] != words.hashes[order[:-1]]) | (rows[order[1:]] != rows[order[:-1]])
    return np.bincount(rows[order[fresh]], minlength=len(words.bounds) - 1)


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The measures (columns) of each text (rows); all are 0 for a text without words."""
    words = Words(data, offsets, WHITESPACE, _SAME_BYTES)
    lines = Words(data, offsets, _ENDS_LINE, _SAME_BYTES)
    n_words, n_lines = np.diff(words.bounds), np.diff(lines.bounds)

    def before(kind: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])

    letters = before(_LETTERS)
    rows = words.rows()
    same = np.zeros(len(rows), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    bare = letters[words.ends] == letters[words.starts]
    some_words, some_bytes = np.maximum(n_words, 1), np.maximum(np.diff(offsets), 1)
    found = np.stack(
        [
            np.log1p(n_words),
            np.bincount(rows, words.ends - words.starts, len(n_words)) / some_words,
            *(np.diff(before(kind)[offsets]) / some_bytes for kind in (_CAPITALS, _DIGITS, _STOPS, _SIGNS)),
            _distinct(words) / some_words,
            np.bincount(rows[same], minlength=len(n_words)) / some_words,
            np.bincount(rows[bare], minlength=len(n_words)) / some_words,
            np.log1p(n_words / np.maximum(n_lines, 1)),
            _distinct(lines) / np.maximum(n_lines, 1),
        ],
        axis=1,
    )
    return np.where(n_words[:, None] > 0, found, 0.0)


@dataclass
class AdditiveModel:
    #: Upper ends of the bins of each measure; the last bin has none.
    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(own, x, "left") for own, x in zip(self.edges, measures.T)])

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability that each text is a good one."""
        bins = self.bins(measures)
        total = np.full(len(measures), self.base)
        for own, table in zip(bins, self.tables):
            total += table[own]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[i], bins[j]]
        return _chance(total)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + SMOOTHING)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Correction of each bin by a tree that cuts the bins where it helps most."""
    if depth and len(slope) > 1:
        s, w = np.cumsum(slope), np.cumsum(weight)
        cut = 1 + int(np.argmax(_gain(s[:-1], w[:-1]) + _gain(s[-1] - s[:-1], w[-1] - w[:-1])))
        return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + SMOOTHING))


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts the rows once and then each part's columns once: gain and correction of each cell."""
    s, w = np.cumsum(slope, axis=0), np.cumsum(weight, axis=0)
    halves = [(s[:-1], w[:-1]), (s[-1] - s[:-1], w[-1] - w[:-1])]
    gains, cuts = [], []
    for part, load in halves:
        part, load = np.cumsum(part, axis=1), np.cumsum(load, axis=1)
        gain = _gain(part[:, :-1], load[:, :-1]) + _gain(part[:, -1:] - part[:, :-1], load[:, -1:] - load[:, :-1])
        cuts.append(np.argmax(gain, axis=1))
        gains.append(gain.max(axis=1))
    row = int(np.argmax(gains[0] + gains[1]))
    change = np.zeros_like(slope)
    for rows, cut in ((slice(0, row + 1), cuts[0][row] + 1), (slice(row + 1, None), cuts[1][row] + 1)):
        for columns in (slice(0, cut), slice(cut, None)):
            change[rows, columns] = slope[rows, columns].sum() / (weight[rows, columns].sum() + SMOOTHING)
    return float(gains[0][row] + gains[1][row] - _gain(slope.sum(), weight.sum())), change


def fit(measures: np.ndarray, good: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Learn the tables from the measures of texts and whether each is good (1) or not (0)."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x, quantiles, method="lower")) for x in measures.T])
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    model.base = float(np.log(share / (1 - share)))
    bins = model.bins(measures)
    sizes = [len(x) + 1 for x in model.edges]
    total = np.full(len(good), model.base)

    def errors(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _chance(total)
        return np.bincount(cells, good - chance, size), np.bincount(cells, chance * (1 - chance), size)

    model.tables = [np.zeros(n) for n in sizes]
    for _ in range(rounds):
        for own, table in zip(bins, model.tables):
            change = STEP * _tree(*errors(own, len(table)))
            table += change
            total += change[own]

    cells = {(i, j): bins[i] * sizes[j] + bins[j] for i, j in combinations(range(len(sizes)), 2) if min(sizes[i], sizes[j]) > 1}

    def pair_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = sizes[pair[0]], sizes[pair[1]]
        slope, weight = errors(cells[pair], shape[0] * shape[1])
        return _pair_tree(slope.reshape(shape), weight.reshape(shape))

    model.pairs = sorted(cells, key=lambda pair: -pair_tree(pair)[0])[:pairs]
    model.pair_tables = [np.zeros((sizes[i], sizes[j])) for i, j in model.pairs]
    for _ in range(rounds):
        for pair, table in zip(model.pairs, model.pair_tables):
            change = STEP * pair_tree(pair)[1]
            table += change
            total += change.ravel()[cells[pair]]
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = string_buffers(batch.column("text"))
        for a, b in blocks(offsets):
            columns = measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]).T
            yield pa.record_batch({"good": batch.column("good").slice(a, b - a)} | {name: pa.array(x) for name, x in zip(MEASURES, columns)})


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> AdditiveModel:
    """Learn from the documents that ``labels`` (``doc_id, good``: 1 or 0) tells about.

    About ``sample_documents`` of them are used, chosen by the hash of their id;
    texts that are equal in all measures count once. Rows without an id, a text
    or a label are left out. Without labels, every text scores a half.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("good").cast("int")).where("doc_id IS NOT NULL AND good IS NOT NULL")
    share = min(1.0, sample_documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    texts = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    # The sample is bounded, so it goes to all executors and no text is shuffled.
    known = texts.join(F.broadcast(chosen), "doc_id").select("text", "good")
    schema = "good int, " + ", ".join(f"{name} double" for name in MEASURES)
    rows = known.mapInArrow(_measured, schema).distinct().orderBy("good", *MEASURES).toPandas()
    if not len(rows):
        return AdditiveModel([np.zeros(0)] * len(MEASURES), tables=[np.zeros(1)] * len(MEASURES))
    return fit(rows[list(MEASURES)].to_numpy(np.float64), rows["good"].to_numpy(np.float64))


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of every document: the probability that its text is a good one.

    A null text counts as empty; texts without words all score the same. Every row
    gives one row, also where a ``doc_id`` repeats or is null. Other columns are
    ignored.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column("text"))
            for a, b in blocks(offsets):
                found = model.score(measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(a, b - a), "score": pa.array(found)})

    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(scores, "doc_id long, score double")
