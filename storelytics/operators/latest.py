"""What happened last before each row of a log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Range of log positions whose rows of one key meet in the same task.
BLOCK = 1_000_000


def latest_before(rows: DataFrame, key: str, order: str, value: str, name: str, block: int = BLOCK) -> DataFrame:
    """Add ``name``: the non-null ``value`` of the same key at the highest lower ``order``, or null.

    The log is cut into blocks of ``order`` values.  Each block is scanned by itself and
    starts from the last value of the blocks before it, so a key that holds a large share
    of the log is spread over as many tasks as it has blocks.
    """
    cut = rows.withColumn("_block", F.floor(F.col(order) / block))
    within = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ends = (cut.where(F.col(value).isNotNull()).groupBy(key, "_block")
            .agg(F.max_by(value, order).alias("_end")))
    # Blocks without a value inherit too, so every block of a key gets a row here.
    blocks = cut.select(key, "_block").distinct().join(ends, [key, "_block"], "left")
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(key, "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    return (cut.withColumn("_inside", F.last(value, ignorenulls=True).over(within))
            .join(starts, [key, "_block"])
            .withColumn(name, F.coalesce("_inside", "_start")).drop("_block", "_inside", "_start"))
