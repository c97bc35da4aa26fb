"""Reading raw uploaded catalog files into ``catalog_lines`` rows.

Each file is one upload; its path is the ``batch_id`` and every physical
line (blank ones included) becomes a row numbered from 0.  Large files are
split across tasks: a line's number is its position inside its file block
plus the line counts of the file's earlier blocks, so numbering needs no
single task to read a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_catalog_files(spark: SparkSession, path: str, batch_id_from_name: bool = True) -> DataFrame:
    """(batch_id, line_no, value) for every line of the text files under ``path``.

    ``batch_id`` is the file name (or the full path when
    ``batch_id_from_name`` is false).
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value"), F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mono")))
    # Rows of one file block are contiguous in one task, in file order.
    blocks = raw.groupBy("_file", "_block").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    name = F.regexp_extract("_file", r"([^/]*)$", 1) if batch_id_from_name else F.col("_file")
    value = F.regexp_replace("value", r"\r$", "")
    return (raw.join(blocks, ["_file", "_block"])
            .select(name.alias("batch_id"),
                    (F.col("_offset") + F.col("_mono") - F.col("_first")).alias("line_no"),
                    value.alias("value")))


def read_order_request_log(spark: SparkSession, path: str) -> DataFrame:
    """(seq, ts, customer, body) from JSON-lines request logs.

    Each line is ``{"seq": ..., "ts": ..., "customer": ..., "body": {...}}``.
    Lines are parsed as variants rather than with an inferred schema, so the
    body keeps absent keys apart from null values, its own key order aside;
    ``body`` is returned as JSON text.  A line that is not valid JSON keeps
    its raw text as the body, which order validation then rejects.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    v = F.try_parse_json("value")
    parsed = raw.select(F.col("value"), v.alias("v"))
    body = F.try_variant_get("v", "$.body", "variant")
    return parsed.select(
        F.try_variant_get("v", "$.seq", "bigint").alias("seq"),
        F.try_variant_get("v", "$.ts", "timestamp").alias("ts"),
        F.try_variant_get("v", "$.customer", "string").alias("customer"),
        F.when(F.schema_of_variant(body) == "STRING", F.try_variant_get(body, "$", "string"))
        .otherwise(F.to_json(body)).alias("body"))
