"""Connected components of a graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def state(links: DataFrame) -> tuple:
    """Count and checksum of the links, which tell whether a turn changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node reachable from it.

    ``links`` holds pairs ``a``, ``b`` of comparable values in any order; pairs with a null and
    self-links are ignored, and nodes without other links are not returned. Links are rewired in
    turns: every larger neighbour of a node to the node's smallest neighbour, then every smaller
    one, until nothing changes and each component is a star around its smallest node. A node
    with very many links only contributes a partially aggregated minimum and a join on it, which
    adaptive execution splits.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = pairs.filter("a <> b").distinct().checkpoint()
    seen = state(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array("a", "b"))
        small = large.join(nearest, "a").select(ends.alias("node"), "m")
        current = small.filter("node <> m").select(F.col("node").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        last, seen = seen, state(current)
        if seen == last:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
