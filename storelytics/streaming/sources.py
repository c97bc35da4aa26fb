"""Streaming reads of the store's request and command logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics import schemas
from storelytics.sources.tables import conform, table_path


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_log_stream(spark: SparkSession, store_dir: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a log table ``name`` of a store folder as new files arrive.

    A table written as a folder of part files is streamed from that folder;
    a single ``<name>.parquet`` file is picked out of the store folder by
    name.  ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    schema = schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(store_dir, name)
    if path_is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(store_dir)
    return conform(df, schema)
