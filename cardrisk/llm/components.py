"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the pairs (a, b): the smallest id it is linked with, through any number of links.

    Links are rewired towards the smallest neighbour, in turn for larger and for
    smaller neighbours, until each component is a star around its smallest id. The
    number of steps grows with the logarithm of the longest path. Every step only
    joins and takes minima, so an id with very many links does not fill one task.
    """
    edges = written(_downward(links.select("a", "b")), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _downward(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = written(_downward(smaller), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())


def _downward(pairs: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
