"""Moving a sharded corpus to new shards with as few moved bytes as possible.

Every shard is made of blocks, the documents that share a hash of their id.
Only the blocks' sizes go to the driver, a number that does not depend on the
corpus. A minimum-cost flow from the old shards to the new capacities says how
many bytes each shard keeps and hands over, whole blocks make up these amounts,
and only the shards that gain or lose a block are written anew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edimatch.llm.tables import shuffle_partitions
from edimatch.session import new_work_dir

#: Blocks that all shards together are divided into, about.
BLOCKS = 8192


def byte_size(text="text"):
    """Stored size of a document: the UTF-8 bytes of its text, and its id."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 8


def cheapest_flow(supply: Sequence[int], demand: Sequence[int], cost: Sequence[Sequence[float]]) -> dict[tuple[int, int], int]:
    """Amounts from each source to each sink that serve all supply at the lowest total cost.

    Successive shortest augmenting paths (Bellman-Ford). The demand must be
    at least the supply.
    """
    left, room = list(supply), list(demand)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    n, m = len(left), len(room)
    while any(left):
        distance = [0.0 if left[i] else float("inf") for i in range(n)] + [float("inf")] * m
        before = [-1] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if distance[i] + cost[i][j] < distance[n + j] - 1e-9:
                        distance[n + j], before[n + j], changed = distance[i] + cost[i][j], i, True
                    if flow[i, j] and distance[n + j] - cost[i][j] < distance[i] - 1e-9:
                        distance[i], before[i], changed = distance[n + j] - cost[i][j], n + j, True
        at = min((n + j for j in range(m) if room[j]), key=lambda v: distance[v])
        path = [at]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0]], room[at - n], *(flow[b, a - n] for a, b in steps if a >= n)])
        for a, b in steps:
            if a < n:
                flow[a, b - n] += amount
            else:
                flow[b, a - n] -= amount
        left[path[0]] -= amount
        room[at - n] -= amount
    return {k: v for k, v in flow.items() if v}


def plan_transfers(blocks: Sequence[tuple[int, int, int]], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """New shard of each block; ``blocks`` are ``(old shard, block, bytes)``.

    Keeping a byte in the shard of the same number is free, moving one costs
    1. Blocks go, large ones first, where the flow still lacks the most bytes.
    """
    old = sorted({shard for shard, _, _ in blocks})
    supply = [sum(size for shard, _, size in blocks if shard == x) for x in old]
    cost = [[float(x != j) for j in range(len(capacities))] for x in old]
    wanted: dict[int, dict[int, int]] = {x: {} for x in old}
    for (i, j), amount in cheapest_flow(supply, capacities, cost).items():
        wanted[old[i]][j] = amount
    room, placed = list(capacities), {}
    for shard, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        own = wanted[shard]
        to = max(own, key=lambda j: (min(own[j], room[j]), j == shard, -j), default=shard)
        if not own or 2 * min(own[to], room[to]) < size:
            # What is left of the flow's amounts is smaller than the block.
            to = max(range(len(room)), key=lambda j: (room[j], j == shard, -j))
        own[to] = own.get(to, 0) - size
        room[to] -= size
        placed[shard, block] = to
    return placed


def reshard(docs: DataFrame, old_shard: str, shards: int, path: str | None = None, blocks: int = BLOCKS) -> DataFrame:
    """The corpus in ``shards`` shards of nearly equal bytes, as written to ``path``.

    ``old_shard`` names the column that tells where a row is now, counted from
    0. Returns the columns of ``docs`` with ``shard`` and ``slot``, a number
    without gaps from 0 in each shard; columns of these names are replaced.
    Rows without an old shard count as shard 0, null texts as empty; rows may
    repeat or lack an id. Shards that nothing enters or leaves are not written
    again. Without
    ``path`` a new folder under the session's shared work folder is used.
    """
    spark: SparkSession = docs.sparkSession
    per_shard = max(1, blocks // shards)
    # The row travels as one column, so that its own columns may have any names.
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    placed = docs.select(
        F.struct(*columns).alias("row"),
        F.coalesce(F.col(old_shard), F.lit(0)).cast("int").alias("old"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(per_shard)).cast("int").alias("block"),
        byte_size().alias("size"),
    )
    sizes = placed.groupBy("old", "block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    total = sum(r.bytes for r in sizes)
    capacities = [total // shards + (k < total % shards) for k in range(shards)]
    plan = plan_transfers([(r.old, r.block, r.bytes) for r in sizes], capacities)
    filled: dict[int, int] = defaultdict(int)
    rows = []
    for r in sorted(sizes, key=lambda r: (r.old, r.block)):
        to = plan[r.old, r.block]
        rows.append((r.old, r.block, to, filled[to]))
        filled[to] += r.rows
    changed = {x for (old, _), to in plan.items() if old != to for x in (old, to)}
    # One row for each block, a number fixed by the parameters.
    transfers = F.broadcast(spark.createDataFrame(rows, "old int, block int, shard int, before long"))
    tasks = max(1, -(-shuffle_partitions(spark) // shards))
    laid = placed.join(transfers, ["old", "block"]).withColumn("task", F.col("shard") * tasks + F.col("block") % tasks)
    laid = laid.repartitionById(tasks * shards, F.col("task"))
    number = F.row_number().over(Window.partitionBy("task", "old", "block").orderBy("row.doc_id"))
    laid = laid.select("row.*", "shard", (F.col("before") + number - 1).alias("slot"))
    path = path or new_work_dir(spark, "shards")
    laid.where(F.col("shard").isin(sorted(changed))).write.partitionBy("shard").parquet(path)
    written = spark.read.schema(laid.schema).parquet(path).select(laid.columns)
    stay = sorted(set(plan.values()) - changed)
    return written.unionByName(laid.where(F.col("shard").isin(stay))) if stay else written


def shard_digest(sharded: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of a corpus in shards of equal bytes."""
    return sharded.select(
        F.col("doc_id").cast("long"),
        byte_size().alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
