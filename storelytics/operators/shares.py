"""Exact borders between equal shares of a column's sorted values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.session import checkpoint_root


def share_borders(rows: DataFrame, column: str, shares: int) -> list:
    """The highest value in each of the first ``shares - 1`` shares of the sorted rows.

    A share ends at the first row that completes it.  Rows are counted per value
    first; the values are then sorted across tasks, and only one total per partition and
    the borders themselves come together.  Null values are left out; no rows give no borders.
    """
    checkpoint_root(rows.sparkSession)
    counted = (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
               .agg(F.count(F.lit(1)).alias("n")).orderBy("value").checkpoint()
               .withColumn("part", F.spark_partition_id()))
    totals = {r.part: r.n for r in counted.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    everyone = sum(totals.values())
    places = [-(-everyone * k // shares) for k in range(1, shares)]
    wanted, before = [], 0
    for part in sorted(totals):
        inside = [place - before for place in places if before < place <= before + totals[part]]
        wanted += [(part, place) for place in inside]
        before += totals[part]
    if not wanted:
        return []
    reached = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranked = counted.where(F.col("part").isin([part for part, _ in wanted])).withColumn("reached", reached)
    hit = F.array_compact(F.array(*(F.when((F.col("part") == part) & (F.col("reached") >= place)
                                           & (F.col("reached") - F.col("n") < place), F.lit(k))
                                    for k, (part, place) in enumerate(wanted))))
    found = {r.k: r.value for r in ranked.select("value", F.explode(hit).alias("k")).collect()}
    return [found[k] for k in range(len(wanted))]
