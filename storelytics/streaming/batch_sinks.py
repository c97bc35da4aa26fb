"""Micro-batch outputs that survive retries without deleting anything.

A ``foreachBatch`` function may run again for the same micro-batch after a
failure.  Each run (attempt) writes its tables to fresh
``<table>/batch_id=<n>/attempt=<id>`` folders and, once every table is
written, a commit marker.  Readers take one committed attempt per
micro-batch, so a retry neither duplicates rows nor needs to remove the
files of an attempt that died halfway.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.streaming.sources import path_is_dir

COMMITS = "_commits"


def new_attempt() -> str:
    """A fresh id for one run of a micro-batch function."""
    return uuid.uuid4().hex


def write_batch_output(df: DataFrame, work_dir: str, table: str, batch_id: int, attempt: str) -> None:
    """Write one table of a micro-batch attempt to its own new folder."""
    df.write.mode("errorifexists").parquet(f"{work_dir.rstrip('/')}/{table}/batch_id={batch_id}/attempt={attempt}")


def publish_batch_output(df: DataFrame, work_dir: str, table: str, batch_id: int) -> None:
    """Write a micro-batch's only table as the folder ``<table>/batch_id=<n>``, which appears whole or not at all.

    The rows are written to a folder of their own first, and renaming it commits
    them; so ``<table>`` can be read as it is, without commit markers.
    """
    spark, root = df.sparkSession, work_dir.rstrip("/")
    staged, target = f"{root}/_staged/{new_attempt()}", f"{root}/{table}/batch_id={batch_id}"
    df.write.mode("errorifexists").parquet(staged)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(f"{root}/{table}"))
    if not fs.rename(path(staged), path(target)):
        raise OSError(f"{staged} could not be renamed to {target}")


def commit_batch(spark: SparkSession, work_dir: str, batch_id: int, attempt: str) -> None:
    """Mark an attempt's outputs complete; written last."""
    marker = spark.createDataFrame([(batch_id, attempt)], "committed_batch long, committed_attempt string")
    marker.coalesce(1).write.mode("errorifexists").parquet(
        f"{work_dir.rstrip('/')}/{COMMITS}/{batch_id}-{attempt}")


def committed_attempts(spark: SparkSession, work_dir: str) -> DataFrame:
    """One committed attempt per micro-batch: (batch_id, attempt)."""
    path = f"{work_dir.rstrip('/')}/{COMMITS}"
    if not path_is_dir(spark, path):
        return spark.createDataFrame([], "batch_id long, attempt string")
    marks = (spark.read.option("recursiveFileLookup", "true")
             .schema("committed_batch long, committed_attempt string").parquet(path))
    return (marks.groupBy(F.col("committed_batch").alias("batch_id"))
            .agg(F.max("committed_attempt").alias("attempt")))


def read_batch_outputs(spark: SparkSession, work_dir: str, table: str, schema: str,
                       before_batch: int | None = None) -> DataFrame:
    """Rows of ``table`` from committed attempts (optionally only earlier batches)."""
    path = f"{work_dir.rstrip('/')}/{table}"
    if not path_is_dir(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    df = spark.read.schema(schema + ", batch_id long, attempt string").parquet(path)
    chosen = committed_attempts(spark, work_dir)
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
        chosen = chosen.where(F.col("batch_id") < before_batch)
    return df.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")
