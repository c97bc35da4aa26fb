"""Jobs for the store's daily operation over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.jobs.lifecycle import run_replay
from storelytics.plans import operations
from storelytics.plans.lifecycle import lifecycle_state
from storelytics.sources.tables import load_store, read_table


def daily_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """Completed units and revenue per day and category."""
    s = load_store(spark, store_dir)
    return operations.daily_sales(s.category, s.product_category, s.product, s.order_line, s.store_order)


def courier_workload(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders per courier by status, idle couriers included."""
    s = load_store(spark, store_dir)
    return operations.courier_workload(s.store_order, s.account)


def customer_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """Returning customers, orders and spending per monthly cohort."""
    return operations.customer_retention(read_table(spark, store_dir, "store_order"))


def order_price_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored orders whose lines, price and escrow value disagree."""
    s = load_store(spark, store_dir)
    return operations.order_price_audit(s.store_order, s.order_line, s.product, s.escrow)


def courier_delivery_times(spark: SparkSession, store_dir: str) -> DataFrame:
    """Hours from pick-up to confirmed delivery per courier, from the replayed command log."""
    return operations.courier_delivery_times(run_replay(spark, store_dir).verdicts,
                                             read_table(spark, store_dir, "order_commands"))


def daily_order_states(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders and escrow money in each state at the end of each day, from the replayed command log."""
    state = lifecycle_state(read_table(spark, store_dir, "store_order"), read_table(spark, store_dir, "escrow"))
    return operations.daily_order_states(state, run_replay(spark, store_dir).verdicts,
                                         read_table(spark, store_dir, "order_commands"))
