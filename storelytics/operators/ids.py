"""Key assignment for new rows: distinct, increasing, above the stored keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.session import checkpoint_root


def max_key(df: DataFrame, col: str = "id") -> int:
    """Largest stored key, or 0 for an empty table (one scalar aggregate)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_increasing_ids(df: DataFrame, order_cols: list[str], start: int,
                          id_col: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_cols`` order.

    A global sort range-partitions the rows (balanced by sampling, so a hot
    region of keys is split across tasks), the sorted data is checkpointed so
    counts and positions come from the same partitions, then each row's id is
    its partition's offset plus its position inside the partition.  Nothing is
    funnelled through one task except the per-partition counts.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_rows = df.orderBy(*order_cols).checkpoint(eager=True)
    positioned = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum is over the partition count, not the data.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (positioned.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.lit(start) + F.col("_offset") + F.col("_pos") + 1)
            .drop("_part", "_pos", "_offset"))
