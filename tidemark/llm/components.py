"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.session import checkpoint_root


def _to_smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, itself included."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (smallest node of its component) for every node of the edges ``a``, ``b``.

    Alternates two steps until nothing changes: link each larger neighbour of a
    node to the smallest one, then each smaller neighbour and the node itself.
    Long chains shrink by half or more each time.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())
        low = _to_smallest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).where("a > b").distinct())
        edges = small.checkpoint()
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
