"""Writing results: appends to store tables and JSON report documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_append(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table folder (written by the executors)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def write_snapshot(df: DataFrame, target: str) -> None:
    """Write a new snapshot folder; fails rather than overwrite an existing one."""
    df.write.mode("errorifexists").parquet(target)


def write_json_document(items: DataFrame, order_col: str, target: str, envelope: str = "statistics") -> None:
    """Write ``{"<envelope>": [item, ...]}`` as one text file, items in ``order_col`` order.

    ``items`` holds one JSON text per row in column ``json``.  The document
    is streamed line by line through one writer task (a single file needs
    one writer) with a spillable sort; no row ever holds the whole list.
    """
    first = items.agg(F.min(order_col)).first()[0]
    body = items.select(
        F.lit(1).alias("_section"), F.col(order_col).cast("string").alias("_key"), F.col(order_col).alias("_ord"),
        F.when(F.col(order_col) == F.lit(first), F.col("json"))
        .otherwise(F.concat(F.lit(","), F.col("json"))).alias("value"))
    edges = items.sparkSession.createDataFrame(
        [(0, '{"' + envelope + '":['), (2, "]}")], "_section int, value string")
    edges = edges.select("_section", F.lit(None).cast("string").alias("_key"),
                         F.lit(None).cast(items.schema[order_col].dataType).alias("_ord"), "value")
    (edges.unionByName(body).coalesce(1).sortWithinPartitions("_section", "_ord")
     .select("value").write.mode("errorifexists").text(target))


def json_report_sink(df: DataFrame, target: str) -> None:
    """Write a report as JSON lines, one object per row, from the executors."""
    df.write.mode("errorifexists").json(target)
