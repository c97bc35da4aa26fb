"""Parallel snapshots of store tables held in a relational database.

A plain JDBC read runs in one task.  These helpers read the key range first,
then split it into ``num_partitions`` stride ranges read in parallel.
Spark's range split covers every row whatever the bounds (the first range
also takes keys below the lower bound and nulls, the last keys above the
upper bound), so no row is lost or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict | None = None) -> tuple[int | None, int | None]:
    """(min, max) of the key, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of its integer ``key``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def snapshot_table(spark: SparkSession, url: str, table: str, key: str, out_path: str,
                   num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Copy a table into a new Parquet snapshot and return the snapshot."""
    df = jdbc_scan(spark, url, table, key, num_partitions, properties)
    df.write.mode("errorifexists").parquet(out_path)
    snapshot = spark.read.parquet(out_path)
    return snapshot.select([F.col(c) for c in df.columns])
