"""Removal of passages that already stand elsewhere in the corpus.

A byte is removed when a string of LENGTH bytes covers it that also starts
earlier: in a document with a smaller id, or before in the same one.

1. Every such string has a seed, the short string with the smallest hash in it,
   and equal strings have equal seeds. Neighbouring strings mostly share their
   seed, so a document becomes a list of stretches, one for each seed.
2. Stretches are dealt by seed. Of equal stretches all but the earliest are
   repeated as a whole. Stretches that share only their seed may still share
   strings, and only of these the text is fetched.
3. A run-length Burrows-Wheeler index over the fetched stretches of a group of
   seeds finds their common strings. Stretches of a seed too common for one index
   are first told apart by longer seeds.
4. What was found is cut out of each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.llm.run_length_index import RunLengthIndex
from edimatch.llm.tables import in_small_batches, shuffle_partitions, stored
from edimatch.llm.text_arrays import ByteRanges, blocks, splitmix, string_buffers

LENGTH = 100
SEED = 20
#: Fewest groups that seeds are dealt into.
LEAST_BUCKETS = 128
#: Text of the corpus for each group of seeds, at most.
BUCKET_BYTES = 4 << 20
#: Text in one index, which takes about a hundred times as much memory.
INDEX_BYTES = 2 << 20

#: Stretches: seed and content hash, first byte, and number of strings that start in it.
STRETCH = np.dtype([("seed", "<u8"), ("content", "<u8"), ("start", "<i4"), ("strings", "<i4")])
#: Parts of a document: first byte and the byte after the last.
SPAN = np.dtype([("start", "<i4"), ("end", "<i4")])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """All stretches of some texts and the row of each; starts count from the text's first byte."""
    n, size = len(data), np.diff(offsets)
    seed = min(seed, length)
    if n < length:
        return np.zeros(0, STRETCH), np.zeros(0, np.int64)
    ranges = ByteRanges(data)
    hashes = ranges.all_of(seed)
    bits = np.uint64(n.bit_length())
    # The place in the low bits makes the leftmost of equal seeds the smallest.
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span, want = 1, length - seed + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # A string belongs to the text it starts in and may not reach beyond it.
    edge = np.zeros(n + 1, np.int8)
    long = size >= length
    edge[offsets[:-1][long]] += 1
    edge[offsets[1:][long] - length + 1] -= 1
    valid = np.cumsum(edge[: len(at)], dtype=np.int8) > 0
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (at[1:] != at[:-1]) | (valid[1:] != valid[:-1])
    new[offsets[:-1][long]] = True
    bounds = np.flatnonzero(new)
    kept = valid[bounds[:-1]]
    first, last = bounds[:-1][kept], bounds[1:][kept] - 1
    row = np.searchsorted(offsets, first, "right") - 1
    out = np.empty(len(first), STRETCH)
    # Seeds are the smallest hashes; mixed again, they spread over all buckets.
    out["seed"] = splitmix(hashes[at[first]])
    out["content"] = ranges.of(first, last + length)
    out["start"] = first - offsets[row]
    out["strings"] = last - first + 1
    return out, row


def _slices(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """First place of each run of equal groups, and the runs' values as a binary column."""
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(groups) else np.zeros(0, np.int64)
    ends = (np.append(first, len(groups)) * values.itemsize).astype(np.int32)
    return first, pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _deal(length: int, buckets: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            data, offsets = string_buffers(batch.column("text"))
            for a, b in blocks(offsets):
                found, row = stretches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
                bucket = ((found["seed"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((bucket, row))
                group = (row * buckets + bucket)[order]
                first, column = _slices(found[order], group)
                yield pa.record_batch(
                    {
                        "bucket": pa.array((group[first] % buckets).astype(np.int32)),
                        "doc_id": pa.array(ids[a:b][group[first] // buckets]),
                        "stretches": column,
                    }
                )

    return deal


def _gathered(batches: Iterator[pa.RecordBatch], column: str, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and the document of each."""
    ids, values = [], []
    for batch in batches:
        own = batch.column(column)
        ends = np.frombuffer(own.buffers()[1], np.int32)[own.offset : own.offset + len(own) + 1]
        if len(own) and ends[-1] > ends[0]:
            values.append(np.frombuffer(own.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind))
            ids.append(np.repeat(batch.column("doc_id").to_numpy(), np.diff(ends) // kind.itemsize))
    if not values:
        return np.zeros(0, np.int64), np.zeros(0, kind)
    return np.concatenate(ids), np.concatenate(values)


def _told_apart(ids: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of stretches by seed, content and place; which repeat an earlier one, and which share only their seed with others."""
    order = np.lexsort((found["start"], ids, found["content"], found["seed"]))
    seed, content = found["seed"][order], found["content"][order]
    new_seed = np.append(True, seed[1:] != seed[:-1])[: len(seed)]
    new = new_seed.copy()
    new[1:] |= content[1:] != content[:-1]
    number = np.cumsum(new_seed) - 1
    several = np.bincount(number, new)[number] > 1 if len(number) else new
    return order, ~new, new & several


def _compare(length: int):
    """Of one bucket: spans that are repeated as a whole, and stretches whose text is needed."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = _gathered(batches, "stretches", STRETCH)
        order, repeated, shared = _told_apart(ids, found)
        ids, found = ids[order], found[order]
        for chosen, name in ((repeated, "gone"), (shared, "asked")):
            own, values = ids[chosen], found[chosen]
            order = np.lexsort((values["start"], own))
            own, values = own[order], values[order]
            if name == "gone":
                spans = np.empty(len(values), SPAN)
                spans["start"], spans["end"] = values["start"], values["start"] + values["strings"] + length - 1
                own, values = merged(own, spans)
            first, column = _slices(values, own)
            none = pa.array([None] * len(first), pa.binary())
            yield pa.record_batch(
                {"doc_id": pa.array(own[first]), "gone": column if name == "gone" else none, "asked": column if name == "asked" else none}
            )

    return compare


def merged(ids: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans ordered by document and start, joined where they overlap or touch."""
    if not len(spans):
        return ids, spans
    number = np.cumsum(np.append(False, ids[1:] != ids[:-1])).astype(np.int64) << 32
    start, end = number + spans["start"], np.maximum.accumulate(number + spans["end"])
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    out = np.empty(len(first), SPAN)
    out["start"] = spans["start"][first]
    out["end"] = (end & 0xFFFFFFFF)[np.append(first[1:], len(spans)) - 1]
    return ids[first], out


def _fetch(length: int, buckets: int):
    """Text of the stretches asked for, one row each."""

    def fetch(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            data, offsets = string_buffers(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            asked = [np.frombuffer(b"".join(x), STRETCH) for x in batch.column("asked").to_pylist()]
            row = np.repeat(np.arange(len(ids)), [len(x) for x in asked])
            every = np.concatenate([*asked, np.zeros(0, STRETCH)])
            first = offsets[row] + every["start"]
            raw = data.tobytes()
            bucket = (every["seed"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            for k in range(0, len(every), 50_000):
                part = slice(k, k + 50_000)
                last = first[part] + every["strings"][part] + length - 1
                yield pa.record_batch(
                    {
                        "bucket": pa.array(bucket[part].astype(np.int32)),
                        "doc_id": pa.array(ids[row[part]]),
                        "start": pa.array(every["start"][part]),
                        "seed": pa.array(every["seed"][part].view(np.int64)),
                        "content": pa.array([raw[x:y] for x, y in zip(first[part].tolist(), last.tolist())], pa.binary()),
                    }
                )

    return fetch


class Fetched(NamedTuple):
    """Stretches with their text: document, first byte in it, seed, and where the text of each begins and ends in ``data``."""

    ids: np.ndarray
    start: np.ndarray
    seed: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def part(self, a: int, b: int) -> Fetched:
        at = self.offsets[a : b + 1]
        return Fetched(self.ids[a:b], self.start[a:b], self.seed[a:b], self.data[at[0] : at[-1]], at - at[0])


def _indexed(texts: Fetched, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and spans of strings that also start earlier in these texts."""
    index = RunLengthIndex(texts.data, texts.offsets)
    text = np.repeat(np.arange(len(texts.ids)), np.diff(texts.offsets) + 1)
    within = texts.start[text] + np.arange(len(text)) - index.starts[text]
    _, number = np.unique(texts.ids, return_inverse=True)
    found = index.repeats(length, (number[text] << 32) + within)
    return _spans(texts.ids[text[found]], within[found], length)


def _spans(ids: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((start, ids))
    spans = np.empty(len(ids), SPAN)
    spans["start"], spans["end"] = start, start + size
    return merged(ids[order], spans[order])


def shared_strings(texts: Fetched, length: int, most: int = INDEX_BYTES, seed: int = SEED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and spans of strings that also start earlier in a text of the same seed; ``texts`` are in the order of their seeds.

    An index holds whole seeds, with ``most`` bytes together. Where one seed has more,
    its texts are cut into stretches anew, by the smallest hash of a longer part. Each
    time fewer of them share their seed, up to seeds as long as the strings themselves.
    """
    bounds = np.append(np.flatnonzero(np.append(True, texts.seed[1:] != texts.seed[:-1])), len(texts.seed))
    for a, b in blocks(texts.offsets[bounds], most):
        own = texts.part(bounds[a], bounds[b])
        if len(own.data) <= most:
            yield _indexed(own, length)
            continue
        longer = (seed + length + 1) // 2
        parts = [(x, *stretches(own.part(x, y).data, own.part(x, y).offsets, length, longer)) for x, y in blocks(own.offsets)]
        row = np.concatenate([x + rows for x, _, rows in parts])
        found = np.concatenate([f for _, f, _ in parts])
        first = own.offsets[row] + found["start"]
        ids, found["start"] = own.ids[row], own.start[row] + found["start"]
        order, repeated, shared = _told_apart(ids, found)
        gone, asked = order[repeated], order[shared]
        yield _spans(ids[gone], found["start"][gone].astype(np.int64), found["strings"][gone] + length - 1)
        bytes_of = found["strings"][asked].astype(np.int64) + length - 1
        seeds = found["seed"][asked]
        ends = np.append(np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1])), len(seeds)) if len(seeds) else np.zeros(1, np.int64)
        offsets = np.concatenate([[0], np.cumsum(bytes_of)])
        # The new stretches overlap, so their text is put together for a few seeds at a time.
        for c, d in blocks(offsets[ends], most):
            few = asked[ends[c] : ends[d]]
            sizes = bytes_of[ends[c] : ends[d]]
            begins = np.cumsum(sizes) - sizes
            data = own.data[np.repeat(first[few] - begins, sizes) + np.arange(sizes.sum())]
            part = Fetched(ids[few], found["start"][few].astype(np.int64), found["seed"][few], data, np.append(begins, len(data)))
            yield from shared_strings(part, length, most, longer)


def _search(length: int):
    """Of one bucket of stretches: the spans whose strings also start earlier."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table).combine_chunks()
        ids, start, seed = (table[c].to_numpy() for c in ("doc_id", "start", "seed"))
        order = np.lexsort((start, ids, seed))
        contents = table["content"].combine_chunks().take(pa.array(order)).to_pylist()
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in contents])])
        data = np.frombuffer(b"".join(contents), np.uint8)
        del table, contents
        for own, spans in shared_strings(Fetched(ids[order], start[order].astype(np.int64), seed[order], data, offsets), length):
            first, column = _slices(spans, own)
            yield pa.record_batch({"doc_id": pa.array(own[first]), "gone": column})

    return search


def _cut(decoded: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column("text"))
            raw = data.tobytes()
            kept, spans = [], []
            for a, b, parts in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("gone").to_pylist()):
                own = np.sort(np.frombuffer(b"".join(parts or []), SPAN), order="start")
                own = merged(np.zeros(len(own), np.int64), own)[1]
                starts, ends = own["start"].tolist(), own["end"].tolist()
                parts = [raw[a + x : a + y] for x, y in zip([0, *ends], [*starts, b - a])]
                kept.append("".join(x.decode("utf-8", "ignore") for x in parts) if decoded else b"".join(parts))
                spans.append([{"start": x, "end": y} for x, y in zip(starts, ends)])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array(np.diff(offsets)),
                    "kept": pa.array(kept, pa.string() if decoded else pa.binary()),
                    "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                }
            )

    return cut


def bucket_count(corpus_bytes: int, partitions: int) -> int:
    """Groups that the seeds of a corpus are dealt into: more for a larger one, so that a group stays small."""
    return max(LEAST_BUCKETS, partitions, -(-corpus_bytes // BUCKET_BYTES))


def without_repeats(docs: DataFrame, length: int = LENGTH, decoded: bool = False) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` of every document.

    ``removed`` lists the spans of UTF-8 bytes that strings of ``length`` bytes
    cover which also start earlier in the corpus, judged on the texts as they
    are given; ``kept`` is the rest, joined: bytes, or with ``decoded`` a string
    without the characters that a cut has left incomplete. A null text is empty, and a text
    shorter than ``length`` keeps everything. Of rows that repeat a ``doc_id``
    the one with the greatest text counts, and rows without one are left out.
    Other columns are ignored.
    """
    docs = in_small_batches(docs).where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sizes = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text").cast("long")).alias("bytes"))
    most, size = sizes.agg(F.max("rows"), F.sum("bytes")).first()
    buckets = bucket_count(size or 0, shuffle_partitions(docs.sparkSession))
    if (most or 0) > 1:
        docs = stored(docs.groupBy("doc_id").agg(F.max("text").alias("text")), "single-documents")
    dealt = docs.mapInArrow(_deal(length, buckets), "bucket int, doc_id long, stretches binary")
    found = stored(
        dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(_compare(length), "doc_id long, gone binary, asked binary"),
        "repeated-stretches",
    )
    asked = found.where("asked IS NOT NULL").groupBy("doc_id").agg(F.collect_list("asked").alias("asked"))
    texts = docs.join(asked, "doc_id").mapInArrow(_fetch(length, buckets), "bucket int, doc_id long, start int, seed long, content binary")
    shared = stored(
        texts.repartitionById(buckets, F.col("bucket")).mapInArrow(_search(length), "doc_id long, gone binary"), "repeated-strings"
    )
    gone = found.where("gone IS NOT NULL").select("doc_id", "gone").unionByName(shared)
    gone = gone.groupBy("doc_id").agg(F.collect_list("gone").alias("gone"))
    return docs.join(gone, "doc_id", "left").mapInArrow(
        _cut(decoded), f"doc_id long, n_bytes long, kept {'string' if decoded else 'binary'}, removed array<struct<start:int,end:int>>"
    )
