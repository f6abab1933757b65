"""Languages of mixed-language texts, word by word.

The scripts that a word is written in narrow down its candidate languages.
Character n-grams score the word in each of them, and a Viterbi search over all
words of the text finds the labelling with the best total, in which every
change of language costs a penalty. So single odd words follow their
surroundings, while a longer passage in another language keeps its own label.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import in_small_batches
from edimatch.llm.text_arrays import Words, ascii_lower, blocks, byte_set, string_buffers

UNDETERMINED = "und"
#: Labelled documents per language that the model learns from, about.
SAMPLE_DOCUMENTS = 2000
#: Hashed character n-grams that the model distinguishes.
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
#: Cost of changing the language between two words, in nats.
SWITCH = 8.0
#: First code point of ranges of scripts; the range before ends there.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai and Lao"), (0x0F00, "Other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"),
    (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
    (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFF21, "Latin"), (0xFF66, "Kana"),
    (0xFFA0, "Hangul"), (0xFFDD, "Other"), (0x20000, "Han"),
)
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_CODES = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

#: Digits and signs of ASCII end a word; what else is no letter is sorted out word by word.
_ENDS_WORD = byte_set([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


#: Text bytes labelled together.
_BLOCK = 8 << 20


class WordForms:
    """Character n-grams and scripts of distinct words."""

    def __init__(self, words: list[bytes]):
        text = b"\n".join([b"", *words, b""]).decode("utf-8", "replace").lower()
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        edge = points == 10
        word = np.cumsum(edge) - 1
        grams, owners = [], []
        code = np.zeros(len(points), np.uint64)
        inner = np.zeros(len(points), bool)
        for n in (1, 2, 3, 4):
            # A line feed marks both ends of a word, and no n-gram reaches beyond it.
            size = len(points) - n + 1
            if n > 2:
                inner = inner[:size] | edge[n - 2 : n - 2 + size]
            code = code[:size] * np.uint64(0x100000001B3) + points[n - 1 :].astype(np.uint64) + np.uint64(n)
            fits = ~inner[:size] if n > 1 else ~edge
            grams.append(((code[fits] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
            owners.append(word[:size][fits])
        self.count = len(words)
        self.grams, self.owners = np.concatenate(grams), np.concatenate(owners)
        kinds, at = np.unique(points, return_inverse=True)
        letter = np.array([chr(x).isalpha() for x in kinds], bool)[at]
        script = _SCRIPT_CODES[np.searchsorted(_SCRIPT_STARTS, points[letter], "right") - 1]
        #: Which scripts (columns) the letters of each word are in; words without letters have none.
        self.scripts = np.zeros((len(words), len(_SCRIPT_NAMES)), bool)
        self.scripts[word[letter], script] = True
        self.lengths = np.bincount(word[~edge], minlength=len(words))[: len(words)]


@dataclass
class Model:
    languages: list[str]
    #: Log probability of each n-gram (rows) in each language.
    scores: np.ndarray
    #: Which scripts (rows) each language is written in.
    scripts: np.ndarray
    switch: float = SWITCH

    def words(self, forms: WordForms) -> np.ndarray:
        """Score of each word (rows) in each language."""
        count = np.maximum(np.bincount(forms.owners, minlength=forms.count), 1)
        total = np.stack([np.bincount(forms.owners, own[forms.grams], minlength=forms.count) for own in self.scores.T], axis=1)
        total = total * (np.sqrt(forms.lengths) / count)[:, None]
        possible = forms.scripts.astype(np.int64) @ self.scripts > 0
        return np.where(possible | ~possible.any(axis=1)[:, None], total, total.min(axis=1)[:, None] - 100.0)


def _words(column: pa.Array) -> Iterator[tuple[int, int, Words, np.ndarray, WordForms]]:
    """Blocks of texts: row range, words, the number of each word's form, and the forms."""
    data, offsets = string_buffers(column)
    for a, b in blocks(offsets, _BLOCK):
        own = data[offsets[a] : offsets[b]]
        words = Words(own, offsets[a : b + 1] - offsets[a], _ENDS_WORD, ascii_lower())
        _, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        raw = own.tobytes()
        yield a, b, words, number, WordForms([raw[x:y] for x, y in zip(words.starts[first].tolist(), words.ends[first].tolist())])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram and script counts per language; scripts follow the n-grams in number."""
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(FEATURES + len(_SCRIPT_NAMES)))
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for a, _, words, number, forms in _words(batch.column("text")):
            row_lang = langs[a + words.rows()]
            for lang in set(row_lang):
                times = np.bincount(number[row_lang == lang], minlength=forms.count)
                totals[lang] += np.concatenate([np.bincount(forms.grams, times[forms.owners], minlength=FEATURES), times @ forms.scripts])
    for lang, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "gram": pa.array(at), "n": pa.array(counts[at].astype(np.int64))})


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from the ``text`` and ``lang`` of labelled documents.

    About ``sample_documents`` of each language are used, chosen by the hash
    of their text. Rows without a text or a language are left out.
    """
    rows = in_small_batches(labelled).select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return Model([], np.zeros((FEATURES, 0)), np.zeros((len(_SCRIPT_NAMES), 0), bool))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_documents / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    counts = chosen.mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.zeros((FEATURES + len(_SCRIPT_NAMES), len(languages)))
    table[counts["gram"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table[:FEATURES], table[FEATURES:]
    scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * FEATURES))
    return Model(languages, scores, scripts >= np.maximum(1, 0.01 * scripts.sum(axis=0)))


def best_labels(scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """Viterbi labels of the rows of ``scores``; each range between ``bounds`` is a sequence.

    All sequences advance together, one word a step, longest first, so that
    the ones still running are always the first ones.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(1, steps + 1), "right")
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(lengths), scores.shape[1]))
    for t in range(steps):
        n = running[t]
        at = starts[:n] + t
        before = total[:n]
        top = before.argmax(axis=1)
        changed = before[np.arange(n), top][:, None] - switch
        stay = before >= changed
        came_from[at] = np.where(stay, own, top[:, None])
        total[:n] = np.where(stay, before, changed) + scores[at]
    labels = np.empty(len(scores), np.int16)
    state = total.argmax(axis=1).astype(np.int16)
    for t in range(steps - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def _labelled_words(model: Model, column: pa.Array) -> Iterator[tuple[int, int, Words, np.ndarray, np.ndarray]]:
    """Blocks of texts with their words' labels (-1: no letters) and lengths."""
    for a, b, words, number, forms in _words(column):
        labels = best_labels(model.words(forms)[number], words.bounds, model.switch)
        yield a, b, words, np.where(forms.scripts.any(axis=1)[number], labels, -1), words.ends - words.starts


def _documents(model: Model):
    names = np.array([*model.languages, UNDETERMINED], object)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words, labels, size in _labelled_words(model, batch.column("text")):
                kinds = len(names)
                seen = labels >= 0
                share = np.bincount(words.rows()[seen] * kinds + labels[seen], size[seen], minlength=(b - a) * kinds).reshape(b - a, kinds)
                best, total = share.argmax(axis=1), share.sum(axis=1)
                some = total > 0
                changes = np.zeros(len(labels) + 1, np.int64)
                at = np.flatnonzero(seen)
                row = words.rows()[at]
                changes[at[1:][(labels[at][1:] != labels[at][:-1]) & (row[1:] == row[:-1])] + 1] = 1
                changes = np.cumsum(changes)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(a, b - a),
                        "lang_pred": pa.array(names[np.where(some, best, kinds - 1)], pa.string()),
                        "score": pa.array(np.where(some, share.max(axis=1) / np.maximum(total, 1), 0.0)),
                        "spans": pa.array(np.where(some, changes[words.bounds[1:]] - changes[words.bounds[:-1]] + 1, 0)),
                    }
                )

    return documents


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every document.

    ``lang_pred`` is the language of most of the text, ``score`` its share of
    the text's words by length, and ``spans`` the number of passages in one
    language. Texts that are null or have no letters, and all texts if the
    model knows no language, are ``und`` with score 0. One row is returned for
    each row, also where a ``doc_id`` repeats or is null. Other columns are
    ignored.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not model.languages:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("spans"))
    return docs.mapInArrow(_documents(model), "doc_id long, lang_pred string, score double, spans long")


def with_determined_language(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a language the model can tell.

    Only null texts and texts without letters are left out.
    """

    def determined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words, labels, _ in _labelled_words(model, batch.column("text")):
                letters = np.bincount(words.rows()[labels >= 0], minlength=b - a) > 0
                yield batch.slice(a, b - a).filter(pa.array(letters))

    return in_small_batches(docs).mapInArrow(determined, docs.schema) if model.languages else docs.limit(0)


def language_spans(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, first_byte, last_byte, lang`` of every passage in one language."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, words, labels, _ in _labelled_words(model, batch.column("text")):
                at = np.flatnonzero(labels >= 0)
                if not len(at):
                    continue
                row = words.rows()[at]
                first = np.flatnonzero(np.append(True, (labels[at][1:] != labels[at][:-1]) | (row[1:] != row[:-1])))
                last = np.append(first[1:], len(at)) - 1
                _, offsets = string_buffers(batch.column("text"))
                base = offsets[a + row[first]] - offsets[a]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(a + row[first])),
                        "first_byte": pa.array(words.starts[at[first]] - base),
                        "last_byte": pa.array(words.ends[at[last]] - base - 1),
                        "lang": pa.array(np.array(model.languages, object)[labels[at[first]]], pa.string()),
                    }
                )

    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(spans, "doc_id long, first_byte long, last_byte long, lang string")


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1
