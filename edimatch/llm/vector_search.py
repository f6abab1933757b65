"""Exact nearest neighbours by inner product, in tiles of matrix products.

Vectors are gathered into shards and queries into blocks. A grid of tasks
brings every block together with every shard: one matrix product per tile, of
which each query keeps only its best few. These short lists are then merged in
a tree, so no task ever sees more than a few lists of one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.llm.tables import shuffle_partitions

#: Vectors in one shard or block.
TILE = 2048
#: Queries that the tasks of one grid column compare with.
COLUMN_QUERIES = 1 << 16
#: Lists merged at once.
FAN_IN = 32

_BLOCK = "dim int, ids binary, vectors binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length as matrices of up to TILE rows, ordered by id."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        dims = batch.column("dim").to_numpy()
        column = batch.column("vector")
        values, ends = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(dims)])
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            for k in range(0, len(rows), TILE):
                own = rows[k : k + TILE]
                own = own[np.argsort(ids[own], kind="stable")]
                matrix = values[ends[own][:, None] + np.arange(dim)]
                yield pa.record_batch(
                    {
                        "dim": pa.array([dim], pa.int32()),
                        "ids": pa.array([ids[own].tobytes()], pa.binary()),
                        "vectors": pa.array([matrix.tobytes()], pa.binary()),
                    }
                )


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Row, column and score of each query's ``k`` best vectors, equal scores by place; its own id is left out.

    ``ids`` are in order. Of vectors with the same id only the best score counts.
    """
    scores = np.rint(queries @ vectors.T).astype(np.int64)
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    if len(first) < len(ids):
        scores, ids = np.maximum.reduceat(scores, first, axis=1), ids[first]
    # Earlier places win ties: the place is part of the number that is compared.
    keys = scores * len(ids) + np.arange(len(ids) - 1, -1, -1)
    keys[query_ids[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    k = min(k, len(ids))
    top = np.argpartition(keys, len(ids) - k, axis=1)[:, len(ids) - k :]
    rows = np.repeat(np.arange(len(query_ids)), k)
    columns = top.ravel()
    valid = keys[rows, columns] > np.iinfo(np.int64).min
    return rows[valid], first[columns[valid]], scores[rows[valid], columns[valid]]


def _tiles(k: int):
    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                sides = [(np.frombuffer(r[f"{s}vectors"]).reshape(-1, r["dim"]), np.frombuffer(r[f"{s}ids"], np.int64)) for s in ("q_", "")]
                (queries, query_ids), (vectors, ids) = sides
                rows, columns, scores = best_of_tile(queries, query_ids, vectors, ids, k)
                yield pa.record_batch(
                    {
                        "query_id": pa.array(query_ids[rows]),
                        "part": pa.array(np.full(len(rows), r["part"], np.int32)),
                        "vec_id": pa.array(ids[columns]),
                        "score": pa.array(scores),
                    }
                )

    return tiles


def quantized(vector: Column | str, scale: float = 256.0) -> Column:
    """``floor(scale * x)`` of every component; null if one is null or not finite."""
    parts = F.transform(vector, lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * scale).cast("double")))
    return F.when(~F.exists(parts, lambda x: x.isNull()), parts)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best vectors of each query.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers whose
    inner products stay below 2 ** 50. Rows where ``is_query`` holds are the
    queries; every row of the same length but the query's own id is a
    candidate. Equal scores are ranked by id. Rows with a null id or vector
    take no part, a query without candidates has no row, and rows that repeat
    an id are candidates each, listed once with the best score. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = vectors.where("id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("id").cast("long"), F.size("vector").alias("dim"), F.col("vector").cast("array<double>"), is_query.alias("_query")
    )
    shards = kept.select("id", "dim", "vector").mapInArrow(_blocks, _BLOCK)
    queries = kept.where("_query").select("id", "dim", "vector")
    count = queries.count()
    columns = max(1, -(-count // COLUMN_QUERIES))
    parts = max(1, shuffle_partitions(spark) // columns)
    blocks = queries.repartition(max(1, -(-count // TILE)), "id").mapInArrow(_blocks, _BLOCK)
    # Each shard meets every column of queries in one row of the grid, each block every row in one column.
    shards = shards.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))
    )
    blocks = blocks.select(
        "dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.pmod(F.xxhash64("ids"), F.lit(columns)).cast("int").alias("column")
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # Blocks are repeated for every row of the grid, so however small they look, they must not pass through the driver.
    best = shards.join(blocks.hint("merge"), ["part", "column", "dim"]).mapInArrow(_tiles(k), "query_id long, part int, vec_id long, score long")
    while True:
        # Both groupings use the same exchange.
        best = best.repartition("query_id", "part").groupBy("query_id", "part", "vec_id").agg(F.max("score").alias("score"))
        ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
        best = best.groupBy("query_id", "part").agg(ranked.alias("best"))
        if parts == 1:
            break
        parts = -(-parts // FAN_IN)
        best = best.select("query_id", F.floor(F.col("part") / FAN_IN).cast("int").alias("part"), F.explode("best").alias("b")).select(
            "query_id", "part", "b.vec_id", (-F.col("b.minus")).alias("score")
        )
    return best.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.minus")).alias("score")
    )
