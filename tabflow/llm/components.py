"""Connected components of a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.tables import store


def _hang_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours, the larger or the smaller ones, to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = around.join(least, "a").where("b > a" if larger else "b > m").select("b", "m")
    if not larger:
        moved = moved.union(least.select("a", "m"))
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of ``links`` (a, b); a component is named by its smallest id.

    Each round hangs neighbours on the smallest node in reach, which takes a number of rounds
    that grows with the logarithm of the longest chain. Only a count and a checksum of each
    round's links reach the driver.
    """
    now = store(links.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        now = store(_hang_on_smallest(_hang_on_smallest(now, True), False))
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
    return (now.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(now.select("b", "b").distinct()))
