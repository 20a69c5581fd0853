"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.hot_keys import join_counted
from orderflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node that has links, ``root`` being the smallest node it can reach.

    ``links`` has two bigint columns, in any direction and with repeats. Each
    round links every node's larger neighbours, then its smaller ones, to the
    smallest node near it, until all components are stars around their
    smallest node. Rounds grow with the logarithm of the longest path. Only
    minima are aggregated, and links of a node with very many are joined where they
    are. Each step's links are written, so a lost executor repeats one step.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    pairs = stored(pairs, "components")
    before = None
    while True:
        both = pairs.union(pairs.select("root", "node"))
        lows = stored(both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"), F.count("*").alias("links")), "components")
        larger = join_counted(both, lows, "node", "links").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = stored(larger.distinct(), "components")
        lows = stored(larger.groupBy("node").agg(F.min("root").alias("low"), F.count("*").alias("links")), "components")
        smaller = join_counted(larger, lows, "node", "links").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(smaller.union(lows.select("node", "low")).distinct(), "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs
        before = now
