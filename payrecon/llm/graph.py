"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.common import persisted


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b); a component is named by its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the least node
    next to it, until only stars are left.  The number of rounds grows with the logarithm of
    the graph.  A node of any degree is one minimum, combined before the shuffle, and one side
    of a join that Spark can split.  Links with a null end are ignored.
    """
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct()
    links = persisted(links)
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = persisted(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        before, now = now, _state(links)
    centres = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
