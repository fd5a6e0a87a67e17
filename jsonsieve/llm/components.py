"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonsieve.llm.text import cut


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that its links reach, ``component``, for all linked nodes.

    ``links`` has the columns ``a`` and ``b``. Two steps alternate until nothing changes:
    every node hands its larger neighbours, then its smaller ones, to the smallest node it
    sees. Links stay as many as before and paths shrink to stars, also in a component that
    holds a large part of all nodes.
    """
    def pointed(edges: DataFrame, smaller: bool) -> DataFrame:
        """Links (larger node, smaller node) after one step."""
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        near = down if smaller else down.union(down.select("b", "a"))
        least = near.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select(F.col("a").alias("center"), F.least("a", "least").alias("least"))
        joined = near.join(least, F.col("a") == F.col("center"))
        moved = joined.where(F.lit(True) if smaller else F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select(F.col("center").alias("a"), F.col("least").alias("b"))
        return moved.union(own).where("a != b").distinct()

    edges = cut(links.select("a", "b").where("a != b").distinct())
    state = None
    while True:
        edges = cut(pointed(pointed(edges, False), True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(edges.select("b", "b")).distinct()
        state = now
