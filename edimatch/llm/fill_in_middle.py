"""Training texts for filling in the middle.

A text is cut at two places into prefix, middle and suffix, and the middle is
moved to the end, so that a model learns to write it from both sides. Cuts fall
between units: runs of ASCII letters, or single other code points.

A Fenwick tree over fixed blocks of text holds how many units and code points
stand in each. A binary descent finds the block of a cut from the number of
units before it, and only that block is searched for the place itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from edimatch.llm.tables import in_small_batches
from edimatch.llm.text_arrays import blocks, byte_set, string_buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that stay as they are.
PLAIN_PERCENT = 10
#: Percent of the others that begin with the suffix.
SUFFIX_FIRST_PERCENT = 20
#: Bytes of a block of the tree.
BLOCK = 256

_LETTERS = byte_set([*range(0x41, 0x5B), *range(0x61, 0x7B)])
#: Bytes that begin a code point in UTF-8.
_LEADING = byte_set([*range(0x80), *range(0xC0, 0x100)])


class UnitTree:
    """Counts of units and code points in texts that follow each other."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        count = len(data) // BLOCK + 1
        letters = _LETTERS[data]
        points = np.zeros(count * BLOCK, bool)
        points[: len(data)] = _LEADING[data]
        units = points.copy()
        units[1 : len(data)] &= ~(letters[1:] & letters[:-1])
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        units[begins] = points[begins]
        #: For each block and each of its bytes, whether a unit and a code point begin there.
        self.marks = np.stack([units.reshape(count, BLOCK), points.reshape(count, BLOCK)])
        self.size = 1 << (count - 1).bit_length()
        #: Entry i sums up the blocks i - lowest bit of i to i, counted from 1.
        self.sums = np.zeros((2, self.size + 1), np.int64)
        self.sums[:, 1 : count + 1] = np.count_nonzero(self.marks, axis=2)
        step = 1
        while step < self.size:
            self.sums[:, 2 * step :: 2 * step] += self.sums[:, step :: 2 * step]
            step *= 2

    def before(self, at: np.ndarray) -> np.ndarray:
        """Units (first row) and code points (second row) before each byte position."""
        block = at // BLOCK
        total = np.count_nonzero(self.marks[:, block] & (np.arange(BLOCK) < (at % BLOCK)[:, None]), axis=2)
        while block.any():
            total += self.sums[:, block]
            block = block & (block - 1)
        return total

    def points_before_unit(self, unit: np.ndarray) -> np.ndarray:
        """Code points before the start of each unit, counted from 0; the one after the last is the end."""
        block, left, points = np.zeros_like(unit), unit.copy(), np.zeros_like(unit)
        step = self.size
        while step:
            there = np.minimum(block + step, self.size)
            fits = (block + step <= self.size) & (self.sums[0, there] <= left)
            left -= np.where(fits, self.sums[0, there], 0)
            points += np.where(fits, self.sums[1, there], 0)
            block += np.where(fits, step, 0)
            step //= 2
        inside = np.flatnonzero(block < self.marks.shape[1])
        units, starts = self.marks[:, block[inside]]
        place = np.argmax(np.cumsum(units, axis=1) > left[inside, None], axis=1)
        points[inside] += np.count_nonzero(starts & (np.arange(BLOCK) < place[:, None]), axis=1)
        return points


_CUTS = StructType([StructField(name, LongType()) for name in ("units", "prefix_chars", "middle_chars")])


@F.arrow_udf(_CUTS)
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text and the code points of its prefix and middle, cut where two random numbers say."""
    data, offsets = string_buffers(text)
    draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
    found = np.zeros((3, len(text)), np.int64)
    for a, b in blocks(offsets):
        own = offsets[a : b + 1] - offsets[a]
        tree = UnitTree(data[offsets[a] : offsets[b]], own)
        units, points = tree.before(own)
        count = np.diff(units)
        cuts = np.sort(draws[:, a:b] % (count + 1), axis=0) + units[:-1]
        lower, upper = (tree.points_before_unit(cut) for cut in cuts)
        found[:, a:b] = count, lower - points[:-1], upper - lower
    return pa.StructArray.from_arrays([pa.array(x) for x in found], _CUTS.names)


def _draw(key: Column, number: int) -> Column:
    """One of eight unsigned 32-bit numbers that follow from ``key``."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """``doc_id, units, form, prefix_chars, middle_chars, output`` of every document.

    ``form`` tells how ``output`` is built:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
    * ``plain``: the text itself. So stay empty texts, those that hold one of
      the three marks, and ``plain_percent`` of the others.

    Cuts and form follow from ``seed`` and ``doc_id`` alone; rows that repeat an
    id draw the same numbers. A null text counts as empty, and a null id as an
    empty one. ``prefix_chars`` and ``middle_chars`` are code points, null for
    plain texts. Every row gives one row; other columns are ignored.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), key.alias("key"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (_draw(F.col("key"), 2) % 100 >= 100 - plain_percent), "plain")
        .when(_draw(F.col("key"), 3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cut = rows.select("doc_id", "text", form.alias("form"), _cuts("text", _draw(F.col("key"), 0), _draw(F.col("key"), 1)).alias("cut"))
    prefix = F.substring("text", F.lit(1), F.col("cut.prefix_chars").cast("int"))
    middle = F.substring("text", (F.col("cut.prefix_chars") + 1).cast("int"), F.col("cut.middle_chars").cast("int"))
    suffix = F.substring("text", (F.col("cut.prefix_chars") + F.col("cut.middle_chars") + 1).cast("int"), F.char_length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("cut.units").alias("units"),
        "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def original_text(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from."""

    def parts(second: str) -> tuple[Column, Column, Column]:
        rest = F.substring_index(output, second, -1)
        first = F.substring_index(F.substring(output, F.lit(4), F.char_length(output)), second, 1)
        return first, F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    prefix, suffix, middle = parts(SUFFIX)
    late_suffix, late_prefix, late_middle = parts(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(output)
    )
