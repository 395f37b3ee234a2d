"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.session import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours point to the smallest of its neighbourhood."""
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return around.filter("b > a").join(written(least, "stars"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point to the smallest of them."""
    least = written(links.groupBy("a").agg(F.min("b").alias("m")), "stars")
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).filter("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a smaller one in its component.

    ``links`` has two columns ``a`` and ``b`` of one type that has an order; ``root`` is the
    smallest node reachable.  Large-star and small-star rounds alternate until no link changes,
    which takes a number of rounds that grows with the logarithm of the longest
    chain.  Every round is written to the shared folder.
    """
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = written(ordered.distinct(), "links")
    before = None
    while True:
        # A sum of hashes over distinct links stands for the set of links.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        current = written(_small_star(_large_star(current).distinct()).distinct(), "links")
