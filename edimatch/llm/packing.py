"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt at random into blocks of bounded size and each block is
packed by itself, so the work spreads over the cluster and a sequence never
waits for documents of another task. Within a block, pieces go from long to
short into the open sequence they fill best. A piece that fits none opens the
length with the lowest cost per word, counting the words that it and the
pieces after it would put there. In the end every sequence shrinks to the shortest permitted length that
holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import stored

LENGTHS = (512, 1024, 2048, 4096)
#: Pieces packed together in one task.
BLOCK_PIECES = 50_000

_PLACED = "sequence long, length int, position int, offset int, doc_id long, piece int, first_word long, words int"


def word_count(text):
    """Words of a text: runs of anything but white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence: its words, their attention to each other and a fixed part of 32.

    Attention takes length / (6 * width) of the other work on a word, here for
    a model of width 4096.
    """
    return length + length**2 / (6 * 4096) + 32.0


def _filled(sizes: Sequence[int], at: int, length: int) -> int:
    """Words that piece ``at`` and later ones, the longest that fit first, put into one sequence.

    ``sizes`` are the negative sizes of all pieces, in ascending order.
    """
    space = length + sizes[at]
    while space and (at := bisect_left(sizes, -space, at + 1)) < len(sizes):
        space += sizes[at]
    return length - space


def pack(words: Sequence[int], lengths: Sequence[int], cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """``(length, piece numbers)`` of each sequence; no piece may exceed the largest length."""
    lengths = sorted(lengths)
    order = sorted(range(len(words)), key=lambda i: -words[i])
    sequences: list[tuple[int, list[int]]] = []
    spaces: list[int] = []
    by_space: dict[int, list[int]] = {}

    def offer(number: int, space: int) -> None:
        if space:
            if not by_space.setdefault(space, []):
                insort(spaces, space)
            by_space[space].append(number)

    sizes = [-words[i] for i in order]
    for place, i in enumerate(order):
        size = words[i]
        at = bisect_left(spaces, size)
        if at < len(spaces):
            space = spaces[at]
            number = by_space[space].pop()
            if not by_space[space]:
                del spaces[at]
            sequences[number][1].append(i)
        else:
            space = min((x for x in lengths if x >= size), key=lambda x: (cost(x) / _filled(sizes, place, x), x))
            number = len(sequences)
            sequences.append((space, [i]))
        offer(number, space - size)
    return [(lengths[bisect_left(lengths, sum(words[i] for i in own))], own) for _, own in sequences]


def _pack_block(lengths: Sequence[int], cost: Callable[[int], float]):
    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece", "words"], ignore_index=True)
        found = pack(frame["words"].tolist(), lengths, cost)
        counts = [len(own) for _, own in found]
        out = frame.iloc[np.concatenate([own for _, own in found])].copy()
        first = np.repeat(np.cumsum(counts) - counts, counts)
        before = np.cumsum(out["words"].to_numpy()) - out["words"].to_numpy()
        out["sequence"] = (int(frame["block"].iloc[0]) << 32) + np.repeat(np.arange(len(found)), counts)
        out["length"] = np.repeat([x for x, _ in found], counts)
        out["position"] = np.arange(len(out)) - first
        out["offset"] = before - before[first]
        return out[["sequence", "length", "position", "offset", "doc_id", "piece", "first_word", "words"]]

    return packed


def pack_documents(
    docs: DataFrame,
    lengths: Sequence[int] = LENGTHS,
    cost: Callable[[int], float] = sequence_cost,
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Where every word of every document goes: one row per piece of a document.

    ``sequence`` has ``length`` places, of which this piece takes ``words``
    from ``offset`` on; it is number ``position`` in the sequence and starts
    at ``first_word`` of its document. A document longer than the largest
    length is cut into pieces of that length and a rest. Null texts and texts
    without words take no place and have no row. Rows that repeat a
    ``doc_id``, or have none, are packed like any other. Other columns are
    ignored.
    """
    most = max(lengths)
    counted = docs.select(F.col("doc_id").cast("long"), word_count(F.col("text").cast("string")).alias("total")).where("total > 0")
    pieces = stored(
        counted.select("doc_id", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / most).cast("int"))).alias("piece")).select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * most).alias("first_word"),
            F.least(F.lit(most), F.col("total") - F.col("piece").cast("long") * most).cast("int").alias("words"),
        ),
        "pieces",
    )
    blocks = max(1, -(-pieces.count() // block_pieces))
    # The length takes part, so that rows repeating one id spread as well.
    block = F.pmod(F.xxhash64("doc_id", "piece", "words", F.rand(7)), F.lit(blocks)).cast("long")
    return pieces.withColumn("block", block).groupBy("block").applyInPandas(_pack_block(lengths, cost), _PLACED)
