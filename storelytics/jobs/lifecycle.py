"""Lifecycle and escrow jobs over a folder of store tables and command logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.plans import escrow as escrow_plans
from storelytics.plans import lifecycle
from storelytics.sources.snapshots import write_committed_snapshot
from storelytics.sources.tables import read_table


def run_replay(spark: SparkSession, store_dir: str, escrow: bool = True,
               actions: list[str] | None = None) -> lifecycle.Replay:
    """Replay the command log over the stored orders (and escrow, unless switched off)."""
    return lifecycle.replay_lifecycle(read_table(spark, store_dir, "store_order"),
                                      read_table(spark, store_dir, "escrow") if escrow else None,
                                      read_table(spark, store_dir, "order_commands"), actions)


def lifecycle_replay(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdict per command; with ``out_dir``, writes final orders, escrow and verdicts."""
    result = run_replay(spark, store_dir)
    if out_dir:
        write_committed_snapshot(spark, {"store_order": result.orders, "escrow": result.escrow,
                                         "command_verdicts": result.verdicts}, out_dir)
    return result.verdicts


def lifecycle_replay_no_escrow(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdict per command with escrow off; with ``out_dir``, writes the final orders."""
    result = run_replay(spark, store_dir, escrow=False)
    if out_dir:
        write_committed_snapshot(spark, {"store_order": result.orders,
                                         "command_verdicts": result.verdicts}, out_dir)
    return result.verdicts


def lifecycle_final_state(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each stored order's status, courier and escrow state after the whole log."""
    return run_replay(spark, store_dir).final_state


def lifecycle_state(spark: SparkSession, store_dir: str) -> DataFrame:
    """The starting state of the lifecycle: each order with its escrow contract."""
    return lifecycle.lifecycle_state(read_table(spark, store_dir, "store_order"),
                                     read_table(spark, store_dir, "escrow"))


def payment_apply(spark: SparkSession, store_dir: str) -> DataFrame:
    """Verdict per pay command, pays applied alone in seq order."""
    return run_replay(spark, store_dir, actions=["pay"]).verdicts


def pickup_apply(spark: SparkSession, store_dir: str) -> DataFrame:
    """Verdict per pick-up command, pick-ups applied alone in seq order."""
    return run_replay(spark, store_dir, actions=["pick_up"]).verdicts


def delivery_apply(spark: SparkSession, store_dir: str) -> DataFrame:
    """Verdict per delivery confirmation, deliveries applied alone in seq order."""
    return run_replay(spark, store_dir, actions=["deliver"]).verdicts


def command_outcome_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Replayed commands counted per action and outcome."""
    return lifecycle.outcome_counts(run_replay(spark, store_dir).verdicts)


def command_authorization(spark: SparkSession, store_dir: str) -> DataFrame:
    """Commands whose signed-in roles lack the role their action needs."""
    return lifecycle.authorize_commands(read_table(spark, store_dir, "order_commands"))


def command_log_dedup(spark: SparkSession, store_dir: str) -> DataFrame:
    """The command log with repeated deliveries of a command removed."""
    return lifecycle.dedup_commands(read_table(spark, store_dir, "order_commands"))


def payout_settlement(spark: SparkSession, store_dir: str) -> DataFrame:
    """Owner and courier payouts of every delivered escrow contract."""
    return escrow_plans.settle_payouts(read_table(spark, store_dir, "escrow"))


def courier_earnings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Deliveries and payouts per courier wallet."""
    return escrow_plans.courier_earnings(read_table(spark, store_dir, "escrow"))


def wallet_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Money paid into and out of escrow per wallet."""
    return escrow_plans.wallet_ledger(read_table(spark, store_dir, "escrow"))


def escrow_consistency_check(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders whose status and escrow state disagree."""
    return escrow_plans.escrow_consistency_check(read_table(spark, store_dir, "store_order"),
                                                 read_table(spark, store_dir, "escrow"))


def orphan_customer_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customers with orders but no account, with their open order counts."""
    return escrow_plans.orphan_customer_orders(read_table(spark, store_dir, "store_order"),
                                               read_table(spark, store_dir, "account"))
