"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for every node of ``links`` (one, other) but the smallest of each component.

    ``component`` is the component's smallest node.  Rounds of two steps turn each
    component into a star around that node: first every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    rounds grows with the logarithm of the longest path.  ``store`` writes a frame to a
    shared folder and returns it as read from there, which cuts the lineage of each round.
    Links are only ever joined with one row for each node, so Spark can split a node with
    very many of them."""
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    stars = store(links.where("one != other").select(pair("one", "other").alias("p")).select("p.*").distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.union(stars.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        larger = store(both.where("component > node").join(least, "node").select(
            F.col("component").alias("node"), F.least("least", "node").alias("component")).distinct())
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component != least").select(
            F.col("component").alias("node"), F.col("least").alias("component"))
        stars = store(smaller.union(least.select("node", "least")).distinct())
    return stars
