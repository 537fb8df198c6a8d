"""Connected components of an edge table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lamina.llm.work import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node the smallest id it is connected to.

    ``edges`` has two id columns, ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node with an edge to another one. Stars are merged in turn:
    first every node points its larger neighbours at its smallest one, then its
    smaller neighbours. The number of edges never grows and the rounds needed
    grow with the logarithm of the longest chain. Each round is written to the
    shared folder; only a count reaches the driver.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "component-edges")
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: (a, b) with b > a becomes (b, smallest neighbour of a or a itself).
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        # Small star: a node's smaller neighbours join its smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        after = stored(small, "component-edges")
        if not _differ(now, after):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        now = after


def _differ(one: DataFrame, two: DataFrame) -> bool:
    """Whether two edge tables differ in their counts or in the sum of their rows' hashes."""
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    return mark(one) != mark(two)
