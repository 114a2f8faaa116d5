"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach: one row (node, component) for each.

    Links count in both directions; a link with a missing end is ignored. Every
    round ties the neighbours of each node to the smallest of them, which halves
    the length of chains, until each component is a star around its smallest
    node. There is no limit on rounds. Each round's links are checkpointed in
    the shared folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    ends = links.dropna(subset=[a, b]).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars = ends.where("high != low").distinct().checkpoint()
    before = None
    while (now := _digest(stars)) != before:
        before = now
        stars = _tie_lower(_tie_higher(stars)).distinct().checkpoint()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct()
    )


def _digest(links: DataFrame) -> tuple:
    """Count and checksums, which tell whether a round has changed any link."""
    mixed = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.pmod(mixed, F.lit(1 << 31)))).first())


def _tie_higher(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are tied to the smallest node next to it, or to itself."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("smallest").alias("low"))


def _tie_lower(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are tied to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    others = links.join(smallest, "high").where("low != smallest").select("low", "smallest")
    return others.union(smallest).toDF("high", "low")
