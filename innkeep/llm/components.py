"""Connected components of an edge table, as repeated joins and aggregates.

Each round alternates two steps.  The large step links every neighbour above
a node to the node's smallest neighbour, the small step does the same for the
neighbours below it.  The number of rounds grows with the logarithm of the
longest chain.  Every round ends in a reliable checkpoint, so a lost executor
costs no more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = (both.groupBy("a").agg(F.min("b").alias("m"))
             .select("a", F.least("a", "m").alias("m")))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_step(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node it is connected with.

    ``edges`` has two bigint columns ``a`` and ``b`` in any order; loops and
    nulls are ignored.  Nodes without an edge are absent from the result, and
    a root is listed with itself.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    mark = None
    while True:
        edges = saved(_small_step(_large_step(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
