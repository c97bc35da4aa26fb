"""Streaming jobs, run until their log is drained.

Each job streams one log of a store folder through its stateful or
per-micro-batch logic into a fresh work folder under the session's
checkpoint root, and returns what the stream wrote.  The ``run_*``
functions in :mod:`storelytics.streaming` take an explicit work folder; a
second call with the same folder resumes where the first stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.plans.lifecycle import lifecycle_state
from storelytics.session import fresh_work_dir
from storelytics.sources.snapshots import write_committed_snapshot
from storelytics.sources.tables import read_table
from storelytics.streaming import catalog_stream, identity_stream, lifecycle_stream, placement_stream


def lifecycle_stream_verdicts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Verdict per command from the streaming lifecycle, run until the log is drained."""
    work = fresh_work_dir(spark, "lifecycle_stream")
    out = lifecycle_stream.run_lifecycle_stream(spark, store_dir, work)
    return spark.read.parquet(out).select("seq", "order_id", "action", "error")


def lifecycle_stream_final_state(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final order state after the stream; with ``out_dir``, writes the final order and escrow tables."""
    work = fresh_work_dir(spark, "lifecycle_stream")
    out = lifecycle_stream.run_lifecycle_stream(spark, store_dir, work)
    orders, escrow = read_table(spark, store_dir, "store_order"), read_table(spark, store_dir, "escrow")
    verdicts = spark.read.parquet(out)
    if out_dir:
        new_orders, new_escrow = lifecycle_stream.final_tables(orders, escrow, verdicts)
        write_committed_snapshot(spark, {"store_order": new_orders, "escrow": new_escrow}, out_dir)
    return lifecycle_stream.final_state_from_verdicts(lifecycle_state(orders, escrow), verdicts)


def live_product_statistics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Product statistics after the streamed commands."""
    work = fresh_work_dir(spark, "live_product_statistics")
    out = lifecycle_stream.run_lifecycle_stream(spark, store_dir, work)
    return lifecycle_stream.live_product_statistics(
        read_table(spark, store_dir, "product"), read_table(spark, store_dir, "order_line"),
        read_table(spark, store_dir, "store_order"), spark.read.parquet(out))


def order_placement_stream(spark: SparkSession, store_dir: str) -> DataFrame:
    """Verdict per request from the streaming order placement."""
    work = fresh_work_dir(spark, "order_placement_stream")
    placement_stream.run_placement_stream(spark, store_dir, work)
    return placement_stream.placement_verdicts(spark, work)


def catalog_upload_stream(spark: SparkSession, store_dir: str) -> DataFrame:
    """Verdict per upload from the streaming catalog import."""
    work = fresh_work_dir(spark, "catalog_upload_stream")
    catalog_stream.run_catalog_stream(spark, store_dir, work)
    return catalog_stream.catalog_stream_verdicts(spark, work)


def identity_request_stream(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdicts of the account stream; with ``out_dir``, writes the resulting account table."""
    work = fresh_work_dir(spark, "identity_request_stream")
    identity_stream.run_identity_stream(spark, store_dir, work)
    if out_dir:
        account = read_table(spark, store_dir, "account")
        write_committed_snapshot(spark, {"account": identity_stream.accounts_after_stream(spark, account, work)},
                                 out_dir)
    return identity_stream.identity_verdicts(spark, work)
