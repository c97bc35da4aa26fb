"""The store's monthly run: all four logs applied to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.jobs.catalog import run_catalog_import
from storelytics.jobs.lifecycle import run_replay
from storelytics.jobs.orders import run_placement
from storelytics.session import fresh_work_dir
from storelytics.sources.change_log import Changes, read_changes, write_changes
from storelytics.sources.tables import read_table
from storelytics.streaming.identity_stream import accounts_after_stream, identity_verdicts, run_identity_stream

TABLES = ("product", "category", "product_category", "store_order", "order_line", "account", "escrow")


def _changed_rows(before: DataFrame, after: DataFrame, key: str, touched: DataFrame) -> DataFrame:
    """Rows of ``after`` that differ from ``before``, sought among the ``touched`` orders only."""
    touched = touched.withColumnRenamed("order_id", key)
    return (after.join(touched, key, "left_semi").select(before.columns)
            .exceptAll(before.join(touched, key, "left_semi").select(before.columns)))


def load_store_logs(spark: SparkSession, store_dir: str, log_dir: str) -> int:
    """Apply uploads, order requests, order commands and account requests as one committed run.

    Every log applies to the tables as stored.  ``log_dir`` gets the changed rows and the
    refused files and requests with their messages, see :mod:`storelytics.sources.change_log`.
    """
    orders, escrow, account = (read_table(spark, store_dir, name) for name in ("store_order", "escrow", "account"))
    uploads = run_catalog_import(spark, store_dir)
    placed = run_placement(spark, store_dir)
    replay = run_replay(spark, store_dir)
    verdicts = replay.verdicts.checkpoint()
    touched = verdicts.where("error is null").select("order_id").distinct()

    work_dir = fresh_work_dir(spark, "store_load_accounts")
    run_identity_stream(spark, store_dir, work_dir)
    accounts = accounts_after_stream(spark, account, work_dir).checkpoint()

    def refused(rows: DataFrame) -> DataFrame:
        return rows.where("error is not null")

    return write_changes(spark, log_dir, {
        "product": Changes(added=uploads.products),
        "category": Changes(added=uploads.categories),
        "product_category": Changes(added=uploads.links),
        "store_order": Changes(added=placed.orders, changed=_changed_rows(orders, replay.orders, "id", touched)),
        "order_line": Changes(added=placed.lines),
        "escrow": Changes(added=placed.escrow, changed=_changed_rows(escrow, replay.escrow, "order_id", touched)),
        "account": Changes(added=accounts.join(account, "id", "left_anti"),
                           removed=account.join(accounts, "id", "left_anti")),
    }, {
        "catalog_files": refused(uploads.verdicts).select(F.col("batch_id").alias("file"), "error"),
        "order_requests": refused(placed.verdicts).select("seq", "error"),
        "order_commands": refused(verdicts),
        "identity_requests": refused(identity_verdicts(spark, work_dir)),
    })


def store_log_load(spark: SparkSession, store_dir: str, log_dir: str | None = None) -> DataFrame:
    """Run the load and count per table what it gained, lost and changed.

    Without ``log_dir`` the changes go to a new folder below the checkpoint root.
    """
    log_dir = log_dir or fresh_work_dir(spark, "store_log_load")
    run = load_store_logs(spark, store_dir, log_dir)
    counted = None
    for name in TABLES:
        kinds = [("before", read_table(spark, store_dir, name))]
        kinds += [(kind, read_changes(spark, log_dir, name, kind).where(F.col("batch_id") == run))
                  for kind in ("added", "changed", "removed") if kind != "removed" or name == "account"]
        for kind, rows in kinds:
            count = rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n")
            counted = count if counted is None else counted.unionByName(count)

    def total(kind: str) -> F.Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))

    return counted.groupBy("table_name").agg(
        total("before").alias("rows_before"), total("added").alias("added"), total("removed").alias("removed"),
        total("changed").alias("changed"), (total("before") + total("added") - total("removed")).alias("rows_after"))
