"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.corpus import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Every link (a, b) with the least node next to a."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every linked node.

    ``links`` has columns ``a`` and ``b``.  Alternates large-star and small-star
    steps until the links no longer change, which takes about as many steps as
    the logarithm of the longest path.  A node with very many links is spread
    over tasks: its least neighbour comes from a pre-aggregated minimum.
    """
    def marked(edges: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(edges.distinct())
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, mark = marked(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = _with_least(large.where("a <> b").distinct())
        small = down.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(down.select("a", F.col("least").alias("b")))
        edges, now = marked(small.where("a <> b"))
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
