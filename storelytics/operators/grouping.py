"""Group-level operators shared by the validators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.operators.joins import left_join_nullable


def first_error(rows: DataFrame, key: list[str], position: str, error: str = "error") -> DataFrame:
    """Earliest error per group: (key..., position, error) for groups with an error.

    ``min`` over a struct keeps the partial (map-side) aggregation, so a
    group holding a large share of the rows is still reduced before the
    shuffle.
    """
    first = F.min(F.struct(F.col(position).alias("p"), F.col(error).alias("e")))
    return (rows.where(F.col(error).isNotNull())
            .groupBy(*key).agg(first.alias("_f"))
            .select(*key, F.col("_f.p").alias(position), F.col("_f.e").alias(error)))


def repeats_earlier(rows: DataFrame, group: list[str | Column], order: str,
                    flag: str = "is_repeat") -> DataFrame:
    """Flag rows whose group already appeared at a lower ``order`` value.

    The first occurrence per group comes from an aggregate joined back on
    the group key (no window over a possibly hot group).
    """
    keyed = rows.select("*", *[(F.col(g) if isinstance(g, str) else g).alias(f"_g{i}")
                               for i, g in enumerate(group)])
    gcols = [f"_g{i}" for i in range(len(group))]
    firsts = keyed.groupBy(*gcols).agg(F.min(order).alias("_first"))
    return (left_join_nullable(keyed, firsts, gcols)
            .withColumn(flag, F.coalesce(F.col(order) > F.col("_first"), F.lit(False)))
            .drop(*gcols, "_first"))
