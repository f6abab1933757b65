"""Connected components of a graph given as a table of edges.

Alternating star contraction: every vertex hands its larger neighbours to the
smallest one it knows (large star), then its smaller neighbours (small star).
The edges shrink to one star per component around its smallest vertex. The
number of rounds grows with the logarithm of the graph, not with the length of
its chains, and no vertex ever gathers its neighbours: a round is made of
``min`` aggregations, which combine before the shuffle, and equi-joins, which
adaptive execution splits where a vertex has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    """What tells one edge table from another: its count and hash sums."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s"),
        F.sum(F.xxhash64("b", F.lit(1), "a").cast("decimal(38,0)")).alias("t"),
    ).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    return (
        both.where("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from each vertex ``a`` to smaller ones ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
    moved = edges.join(least, F.col("a") == F.col("k")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select(F.col("k").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every vertex that has an edge to another one.

    ``component`` is the smallest vertex reachable over the edges. Edges with
    a null end and edges of a vertex to itself are ignored; repeated edges
    and both directions of an edge count once.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
