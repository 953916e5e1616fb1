"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lutetia.llm.storage import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest node among them and ``a``."""
    if both_ways:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("hub"), F.least("a", "least").alias("least"))
    near = links.join(least, links["a"] == least["hub"])
    if both_ways:
        return near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                         F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of the links ``a, b``: the smallest node it reaches.

    Alternating star contraction: each round links larger neighbours, then smaller ones,
    to the smallest node near them, until no link changes. The rounds grow with the
    logarithm of a component's size. Each round's links are stored in the shared folder.
    """
    links = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        seen = Observation()
        after = _to_smallest(_to_smallest(links, True), False).filter("a <> b").distinct().observe(
            seen, F.count("*").alias("rows"), F.bit_xor(F.xxhash64("a", "b")).alias("mark"))
        links = stored(after, "links")
        now = tuple(seen.get.values())
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
