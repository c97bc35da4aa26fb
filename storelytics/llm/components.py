"""Connected components of a large link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.llm.tables import keep_table


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked node.

    ``links`` has two id columns; direction, repeats and self-links do not
    matter, and links with a null end count for nothing.  Both steps only take
    minima and join, so no node's neighbours are gathered in one place.  They
    alternate until a pass changes nothing: then every node hangs directly on
    its component's smallest id.  Nodes without a link to another are absent.
    """
    first, second = (F.col(c) for c in links.columns[:2])
    stars = keep_table(links.where(first != second)
                       .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                       .distinct(), "links")
    before = None
    while True:
        # The links' number and the sum of their lower ends fall until the stars are final.
        state = stars.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)")),
                          F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        stars = keep_table(_small_star(_large_star(stars).distinct()).distinct(), "links")
