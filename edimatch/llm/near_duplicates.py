"""Groups of documents whose word shingles overlap: an exact Jaccard join.

1. Each document becomes the set of its word shingles. The sets are dealt by
   shingle, which tells how many documents hold each shingle; only shingles of
   two or more documents come back. Most documents end here: a document whose
   own shingles alone exceed the allowed difference has no partner.
2. Documents with equal sets are one class; from here on only its document
   with the smallest id counts.
3. With shingles ordered from rare to common, two similar sets share one within
   a short prefix. Sets connected over such shingles form a region, and no
   similar pair crosses regions.
4. Signature trees find the links of a region. A very large region is cut into
   nodes of bounded size, and the pairs of nodes whose size ranges fit are
   compared in tasks of their own.

Nothing is sampled or capped, so no link is lost. A group of copies never meets
in one task: copies are counted, not paired, and only links that connect new
parts of a group are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.llm.signature_tree import SignatureTree, linking_pairs
from edimatch.llm.tables import in_small_batches, shuffle_partitions, stored
from edimatch.llm.text_arrays import WHITESPACE, Words, ascii_lower, blocks, shingles, splitmix, string_buffers
from edimatch.operators.components import connected_components

#: Sets compared within one task, on either side.
NODE_SETS = 2048
#: Fewest buckets that shingles are dealt into; a larger cluster has one for each shuffle partition.
LEAST_BUCKETS = 64
#: Text whose shingles share a bucket, about: a task holds all of them at once.
BUCKET_BYTES = 64 << 20
#: Bytes of a shingle's hash that travel.
TOKEN_BYTES = 6
#: Shingles of all sets of a node together, about.
NODE_TOKENS = 1 << 22


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive slices of an array as a binary column."""
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    ends = (np.asarray(bounds, np.int64) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])


def packed(tokens: np.ndarray) -> np.ndarray:
    """The low bytes of 64-bit tokens, one row each."""
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES])


def unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    out = np.zeros((len(rows), 8), np.uint8)
    out[:, :TOKEN_BYTES] = rows
    return out.view("<u8").ravel()


def _set_parts(size: int, buckets: int):
    """Each document's distinct shingles, cut into one row per bucket of shingles."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            data, offsets = string_buffers(batch.column("text"))
            for a, b in blocks(offsets):
                words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], WHITESPACE, ascii_lower())
                runs, bounds = shingles(words, size)
                sets = [np.unique(runs[bounds[i] : bounds[i + 1]]) for i in range(b - a)]
                counts = np.array([len(s) for s in sets])
                tokens = np.concatenate(sets)
                row = np.repeat(np.arange(b - a), counts)
                bucket = ((tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                begins = np.ones(len(tokens), bool)
                begins[1:] = (row[1:] != row[:-1]) | (bucket[1:] != bucket[:-1])
                at = np.flatnonzero(begins)
                home = np.ones(len(at), bool)
                home[1:] = row[at[1:]] != row[at[:-1]]
                # What travels of a shingle may be equal by chance; this tells sets apart that then look equal.
                whole, filled = np.zeros(b - a, np.uint64), counts > 0
                if filled.any():
                    whole[filled] = np.bitwise_xor.reduceat(splitmix(tokens), (np.cumsum(counts) - counts)[filled])
                whole = whole.astype(np.int64)
                yield pa.record_batch(
                    {
                        "bucket": pa.array(bucket[at].astype(np.int32)),
                        "doc_id": pa.array(ids[a:b][row[at]]),
                        "n": pa.array(np.where(home, counts[row[at]], -1)),
                        "whole": pa.array(np.where(home, whole[row[at]], 0)),
                        "tokens": binary_column(packed(tokens), np.append(at, len(tokens))),
                    }
                )
                if not counts.all():
                    none = ids[a:b][counts == 0]
                    yield pa.record_batch(
                        {
                            "bucket": pa.array((none % buckets).astype(np.int32)),
                            "doc_id": pa.array(none),
                            "n": pa.array(np.zeros(len(none), np.int64)),
                            "whole": pa.array(np.zeros(len(none), np.int64)),
                            "tokens": pa.array([b""] * len(none), pa.binary()),
                        }
                    )

    return parts


def bucket_count(corpus_bytes: int, partitions: int) -> int:
    """Buckets for the shingles of a corpus: more for a larger one, so that a bucket fits a task."""
    return max(LEAST_BUCKETS, partitions, -(-corpus_bytes // BUCKET_BYTES))


def occurrences(tokens: np.ndarray) -> np.ndarray:
    """How often the token at each place occurs, up to 65535."""
    order = np.argsort(tokens)
    ordered = tokens[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(tokens)), bool), ordered[1:] != ordered[:-1]]))
    del ordered
    counts = np.diff(np.append(starts, len(tokens)))
    out = np.empty(len(tokens), np.uint16)
    out[order] = np.repeat(np.minimum(counts, 65535).astype(np.uint16), counts)
    return out


def _shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one bucket: the shingles that several rows have, each with its number of rows."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    column = table["tokens"].combine_chunks()
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    tokens = unpacked(data[ends[0] : ends[-1]] if data is not None else b"")
    ends = (ends - ends[0]) // TOKEN_BYTES
    spread = occurrences(tokens)
    shared = spread > 1
    kept = np.concatenate([[0], np.cumsum(shared)])[ends]
    n = table["n"].to_numpy()
    keep = (n >= 0) | (np.diff(kept) > 0)
    bounds = np.concatenate([[0], np.cumsum(np.diff(kept)[keep])])
    yield pa.record_batch(
        {
            "doc_id": pa.array(table["doc_id"].to_numpy()[keep]),
            "n": pa.array(n[keep]),
            "whole": pa.array(table["whole"].to_numpy()[keep]),
            "shared": pa.array(np.diff(bounds)),
            "tokens": binary_column(packed(tokens[shared]), bounds),
            "spread": binary_column(spread[shared], bounds),
        }
    )


def _rare_first(tokens: pd.Series, spread: pd.Series) -> pd.Series:
    """A document's shared shingles from all buckets, rare ones first."""
    out = []
    for parts, counts in zip(tokens, spread):
        own, rows = unpacked(b"".join(parts)), np.frombuffer(b"".join(counts), np.uint16)
        out.append(own[np.lexsort((own, rows))].tobytes())
    return pd.Series(out)


def _prefixes(percent: int):
    """Rare-first shingles of which two sets of enough similarity share at least one."""

    def prefixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = [np.frombuffer(x, np.int64) for x in frame["tokens"]]
            # A set's unshared shingles are its rarest: they take up the first places.
            need = -(-percent * frame["n"].to_numpy() // 100)
            taken = [t[: max(0, len(t) - k + 1)] for t, k in zip(own, need)]
            yield pd.DataFrame(
                {"token": np.concatenate([*taken, np.zeros(0, np.int64)]), "rep": np.repeat(frame["rep"].to_numpy(), [len(t) for t in taken])}
            )

    return prefixes


def _links(percent: int):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for _, part in frame.groupby("side", sort=True):
            sets = [np.frombuffer(x, np.uint64) for x in part["tokens"]]
            sides.append((part["rep"].to_numpy(), SignatureTree(sets, part["n"].to_numpy())))
        (ids_a, a), (ids_b, b) = sides[0], sides[-1]
        # Equal sets are one representative by now. Two different sets of few shingles each cannot reach the limit.
        found = linking_pairs(a, b, percent, different_below=-(-(100 + percent) // max(1, 100 - percent)))
        return pd.DataFrame({"a": [ids_a[i] for i, _ in found], "b": [ids_b[j] for _, j in found]}, dtype="int64")

    return links


def _node_pairs(members: DataFrame, node_sets: int, percent: int) -> DataFrame:
    """Members of each pair of nodes to compare: ``pair, side, rep, n, tokens``."""
    sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("all_tokens"))
    parts = F.ceil(F.greatest(F.col("sets") / node_sets, F.col("all_tokens") / NODE_TOKENS))
    # Sets of one size range go to the same nodes, so that most pairs of nodes fall away by size.
    band = F.when(parts > 1, F.floor(F.log(100 / percent, F.greatest("n", F.lit(1))))).otherwise(0)
    members = members.join(sizes, "region").withColumn(
        "node", F.struct(band.cast("long").alias("band"), F.pmod(F.xxhash64("rep"), parts).alias("part"))
    )
    nodes = members.groupBy("region", "node").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    a, b = nodes.alias("a"), nodes.alias("b")
    fits = F.expr(f"b.low * {percent} <= a.high * 100 AND a.low * {percent} <= b.high * 100")
    pairs = a.join(b, F.expr("a.region = b.region AND a.node <= b.node") & fits).select(
        "a.region", F.col("a.node").alias("left"), F.col("b.node").alias("right")
    )
    sides = pairs.select(
        "region",
        F.struct("left", "right").alias("pair"),
        F.explode(F.array_distinct(F.array("left", "right"))).alias("node"),
    )
    return members.join(sides, ["region", "node"]).select(
        "region", "pair", (F.col("node") == F.col("pair.right")).cast("int").alias("side"), "rep", "n", "tokens"
    )


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75, node_sets: int = NODE_SETS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked when the sets of their runs of ``shingle_words``
    words have a Jaccard similarity of ``percent`` / 100 or more (at least 75).
    Words are separated by white space; A to Z are lower-cased.
    ``component_id`` is the smallest id that links lead to, the document's own
    included. A text with fewer words has one run, the whole of it; a null
    text or one without words has none and is linked with nothing. Rows
    without a ``doc_id`` are left out; rows that repeat one are one document
    with all their runs. Other columns are ignored.
    """
    docs = in_small_batches(docs).where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = bucket_count(size, shuffle_partitions(docs.sparkSession))
    parts = docs.mapInArrow(_set_parts(shingle_words, buckets), "bucket int, doc_id long, n long, whole long, tokens binary")
    shared = stored(
        parts.repartitionById(buckets, F.col("bucket")).mapInArrow(
            _shared_tokens, "doc_id long, n long, whole long, shared long, tokens binary, spread binary"
        ),
        "shared-shingles",
    )
    counted = shared.where("n >= 0").groupBy("doc_id").agg(F.sum("n").alias("n"))
    rare_first = F.pandas_udf(_rare_first, "binary")
    gathered = (
        shared.where("shared > 0 OR n > 0")
        .groupBy("doc_id")
        .agg(
            F.sum(F.greatest("n", F.lit(0))).alias("n"),
            F.bit_xor("whole").cast("string").alias("whole"),
            F.sum("shared").alias("shared"),
            F.collect_list(F.struct("tokens", "spread")).alias("parts"),
        )
        .where(F.col("shared") * 100 >= F.col("n") * percent)
        .select("doc_id", "n", "whole", "shared", rare_first("parts.tokens", "parts.spread").alias("tokens"))
        # A set with a shingle of its own equals no other.
        .withColumn("content", F.when(F.col("shared") == F.col("n"), F.sha2(F.concat("tokens", F.encode("whole", "UTF-8")), 256)).otherwise(F.col("doc_id").cast("string")))
        .drop("whole")
    )
    sets = stored(gathered, "shared-sets")
    classes = sets.groupBy("n", "content").agg(F.min("doc_id").alias("rep"))
    members = stored(sets.select("doc_id", "n", "content").join(classes, ["n", "content"]).select("doc_id", "rep"), "classes")
    reps = sets.join(members.where("doc_id = rep").select("doc_id"), "doc_id").select(F.col("doc_id").alias("rep"), "n", "tokens")
    prefix = stored(reps.mapInPandas(_prefixes(percent), "token long, rep long"), "prefixes")
    least = prefix.groupBy("token").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    regions = connected_components(prefix.join(least, "token").select("rep", "first"), "rep", "first")
    in_region = reps.join(regions.select(F.col("node").alias("rep"), F.col("component").alias("region")), "rep")
    links = _node_pairs(in_region, node_sets, percent).groupBy("region", "pair").applyInPandas(_links(percent), "a long, b long")
    groups = connected_components(links)
    joined = members.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    joined = joined.select("doc_id", F.coalesce("component", "rep").alias("component_id"))
    return counted.join(joined, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
