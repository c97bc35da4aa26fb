"""Catalog uploads validated and loaded as their lines arrive.

Uploads arrive in ``batch_id`` order, and an upload's lines may be spread
over several micro-batches.  Arriving lines are staged; an upload is judged
once it is complete, that is once lines of a later upload have arrived, or
when the input is declared finished (``flush``).  Complete uploads are
judged with the batch import against the catalog as left by the uploads
judged before them (stored rows plus rows added so far), so every upload
gets the batch job's verdict.  Outputs go to per-attempt folders with
commit markers, so retried micro-batches neither duplicate nor delete rows.
Lines that arrive after their upload was judged cannot change its verdict; they
are kept in an output of their own (``late_upload_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.plans.catalog import import_catalog
from storelytics.sources.tables import read_table
from storelytics.streaming.batch_sinks import (commit_batch, committed_attempts, new_attempt, read_batch_outputs,
                                               write_batch_output)
from storelytics.streaming.sources import read_log_stream

VERDICTS = "upload_id string, accepted boolean, error string, products int"
PRODUCTS = "id long, name string, price double"
CATEGORIES = "id long, name string"
LINES = "batch_id string, line_no long, value string"
STAGED_LINES = "upload_id string, line_no long, value string"


def _staged_lines(spark: SparkSession, work_dir: str, after_upload: str | None,
                  before_batch: int | None) -> DataFrame:
    """Committed staged lines of uploads after ``after_upload``."""
    df = read_batch_outputs(spark, work_dir, "staged", STAGED_LINES, before_batch)
    if after_upload is not None:
        df = df.where(F.col("upload_id") > F.lit(after_upload))
    return df.select(F.col("upload_id").alias("batch_id"), "line_no", "value")


def _judge(spark: SparkSession, store_dir: str, work_dir: str, new_lines: DataFrame, batch_id: int,
           flush: bool) -> bool:
    """Stage ``new_lines`` and judge every complete upload not judged yet.

    Uploads after the last judged one are pending; all but the latest of
    them are complete (with ``flush``, all of them).  Returns whether
    anything was written.
    """
    before = None if flush else batch_id
    judged = read_batch_outputs(spark, work_dir, "verdicts", VERDICTS, before_batch=before)
    last_judged = judged.agg(F.max("upload_id")).first()[0]
    arrived = new_lines.select("batch_id", "line_no", "value")
    in_time = F.lit(True) if last_judged is None else F.coalesce(F.col("batch_id") > F.lit(last_judged), F.lit(False))
    fresh, late = arrived.where(in_time), arrived.where(~in_time)
    pending = _staged_lines(spark, work_dir, last_judged, before).unionByName(fresh)
    if flush:
        ready = pending
    else:
        latest = pending.agg(F.max("batch_id")).first()[0]
        if latest is None and late.isEmpty():
            return False
        ready = pending.where(F.col("batch_id") < F.lit(latest))
    if flush and ready.isEmpty():
        return False
    attempt = new_attempt()
    product = read_table(spark, store_dir, "product").unionByName(
        read_batch_outputs(spark, work_dir, "product", PRODUCTS, before_batch=before).drop("batch_id"))
    category = read_table(spark, store_dir, "category").unionByName(
        read_batch_outputs(spark, work_dir, "category", CATEGORIES, before_batch=before).drop("batch_id"))
    result = import_catalog(ready, product, category)
    write_batch_output(fresh.withColumnRenamed("batch_id", "upload_id"), work_dir, "staged", batch_id, attempt)
    write_batch_output(late.withColumnRenamed("batch_id", "upload_id"), work_dir, "late_lines", batch_id, attempt)
    write_batch_output(result.verdicts.withColumnRenamed("batch_id", "upload_id"), work_dir, "verdicts",
                       batch_id, attempt)
    write_batch_output(result.products.select("id", "name", "price"), work_dir, "product", batch_id, attempt)
    write_batch_output(result.categories, work_dir, "category", batch_id, attempt)
    write_batch_output(result.links, work_dir, "product_category", batch_id, attempt)
    commit_batch(spark, work_dir, batch_id, attempt)
    return True


def run_catalog_stream(spark: SparkSession, store_dir: str, work_dir: str, lines_dir: str | None = None,
                       max_files_per_trigger: int | None = None, flush: bool = True) -> str:
    """Run (or resume) until the upload log is drained; returns ``work_dir``.

    With ``flush`` (the default) the input counts as finished once drained,
    so the last upload is judged too; a later run must then bring only new
    uploads.
    """
    def import_batch(batch: DataFrame, batch_id: int) -> None:
        _judge(spark, store_dir, work_dir, batch, batch_id, flush=False)

    lines = read_log_stream(spark, lines_dir or store_dir, "catalog_lines", max_files_per_trigger)
    query = (lines.writeStream.foreachBatch(import_batch)
             .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if flush:
        # A flush reads every committed output and is keyed below every
        # micro-batch id, so later micro-batches see it as earlier.
        lowest = committed_attempts(spark, work_dir).agg(F.min("batch_id")).first()[0]
        flush_id = min(int(lowest), 0) - 1 if lowest is not None else -1
        _judge(spark, store_dir, work_dir, spark.createDataFrame([], LINES), flush_id, flush=True)
    return work_dir


def late_upload_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """Lines (batch_id, line_no, value) that arrived after their upload was judged, to be uploaded anew."""
    df = read_batch_outputs(spark, work_dir, "late_lines", STAGED_LINES)
    return df.drop("batch_id").withColumnRenamed("upload_id", "batch_id")


def catalog_stream_verdicts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Committed per-upload verdicts of a catalog stream's work folder."""
    df = read_batch_outputs(spark, work_dir, "verdicts", VERDICTS)
    return df.drop("batch_id").withColumnRenamed("upload_id", "batch_id")
