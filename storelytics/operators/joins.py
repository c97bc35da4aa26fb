"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Places over which rows without a key are spread.
SPREAD = 4096


def hashed(right: DataFrame) -> DataFrame:
    """``right`` marked to be joined by hash, for keys that compare ignoring case and accents.

    A sort-merge join works out the comparison form of such a key anew each time it compares two rows;
    a hash join does so once per row.
    """
    return right.hint("shuffle_hash")


def left_join_nullable(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys that may be null in ``left``.

    A null key matches nothing, yet a shuffle join sends all such rows to
    the same partition.  Here a hash of their other values joins in as one more
    key, so a large share of them cannot pile up in one task, and ``left`` is read once.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    plain = (T.StringType, T.NumericType, T.TimestampType)
    values = [f.name for f in left.schema.fields if isinstance(f.dataType, plain)]
    spread = F.when(has_null, F.pmod(F.xxhash64(*values), F.lit(SPREAD)) + 1).otherwise(0).cast("int")
    right = right.withColumn("_spread", F.lit(0))
    if any(isinstance(right.schema[k].dataType, T.StringType) and right.schema[k].dataType.collation != "UTF8_BINARY" for k in keys):
        right = hashed(right)
    return (left.withColumn("_spread", spread)
            .join(right, [*keys, "_spread"], "left").drop("_spread"))
