"""Groups of nodes that are joined by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.session import checkpoint_root


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the lowest node of its group, for every node that has a link to another.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a node to itself do not
    matter.  Each round hangs the neighbours of a node on the lowest one among them,
    first the higher neighbours and then the lower ones, until nothing moves.  That
    takes few rounds even for long chains, and minima are all that is ever gathered about a node.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("first"))
        seen = state
        around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = around.groupBy("high").agg(F.min("low").alias("lowest")).select(
            F.col("high").alias("node"), F.least("high", "lowest").alias("lowest"))
        hung = (edges.join(lowest, edges["low"] == lowest["node"])
                .select("high", F.col("lowest").alias("low")).distinct().checkpoint())
        lowest = hung.groupBy("high").agg(F.min("low").alias("lowest"))
        moved = hung.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        edges = moved.unionByName(lowest.select("high", F.col("lowest").alias("low"))).distinct().checkpoint()
