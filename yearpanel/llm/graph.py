"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.session import Workspace


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``: the smallest node
    that it is connected with.

    Alternates two steps that hang neighbours onto the smallest node around them
    until nothing moves; the number of passes grows with the logarithm of the
    longest chain. Every pass is written out, so a lost executor costs one pass.
    Self-loops and repeated edges are fine.
    """
    spark = edges.sparkSession
    space = Workspace(spark)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(space.path(name))
        return spark.read.parquet(space.path(name))

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        return moved.where("a <> b").distinct()

    nodes = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(nodes.where("a <> b").distinct(), "edges-0")
    state, turn = None, 0
    while True:
        turn += 1
        current = stored(hang(hang(current, larger=True), larger=False), f"edges-{turn}")
        now = current.agg(F.count("*"), F.expr("sum(cast(hash(a, b) as decimal(38, 0)))")).first()
        if now == state:
            break
        state = now
    roots = current.select("b").distinct()
    alone = edges.where("a = b").select("a").distinct().join(current.select("a"), "a", "left_anti")
    alone = alone.join(roots, alone["a"] == roots["b"], "left_anti")
    return (
        current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        .union(roots.select("b", "b"))
        .union(alone.select("a", "a"))
    )
