"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.storage import stored


def _nearest_smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, itself included."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (a, b), the component being its smallest node.

    Alternates two steps until nothing changes: link every larger neighbour
    of a node to the node's smallest neighbour, then do so for the smaller
    ones.  Each step keeps the components and brings their nodes closer to
    the smallest one; the number of rounds grows with the logarithm of the
    longest path.  Smallest neighbours are aggregates, so a node with many links
    never has them gathered in one task.  Links are stored after each round.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = (both.join(_nearest_smallest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lows = _nearest_smallest(larger)
        smaller = larger.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = stored(smaller.union(lows.where("a <> low")).distinct())
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", F.col("b").alias("component")).distinct())
