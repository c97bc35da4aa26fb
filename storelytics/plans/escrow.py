"""Money held and moved by the delivery escrow contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions.text import store_key
from storelytics.plans.lifecycle import CONSISTENT_PAIRS

# Share of a delivered contract's value paid to the owner and to the courier,
# in tenths; each share is rounded down and the remainder stays in the contract.
OWNER_TENTHS = 8
COURIER_TENTHS = 2


def _share(value: str, tenths: int) -> Column:
    """floor(value * tenths / 10) in exact integer arithmetic."""
    scaled = f"(`{value}` * {tenths})"
    return F.expr(f"({scaled} - pmod({scaled}, 10)) div 10").cast("bigint")


def owner_share(value: str = "value") -> Column:
    """The owner's payout of a delivered contract: value * 8 / 10, rounded down."""
    return _share(value, OWNER_TENTHS)


def courier_share(value: str = "value") -> Column:
    """The courier's payout of a delivered contract: value * 2 / 10, rounded down."""
    return _share(value, COURIER_TENTHS)


def settle_payouts(escrow: DataFrame) -> DataFrame:
    """Owner and courier payouts and the residual of each delivered contract."""
    delivered = escrow.where(F.col("state") == "DELIVERED")
    owner, courier = owner_share(), courier_share()
    return delivered.select("order_id", owner.alias("owner_amount"), courier.alias("courier_amount"),
                            (F.col("value") - owner - courier).alias("residual"))


def courier_earnings(escrow: DataFrame) -> DataFrame:
    """Deliveries and earnings per courier wallet (lower case)."""
    return (escrow.where((F.col("state") == "DELIVERED") & F.col("courier_wallet").isNotNull())
            .groupBy(F.lower("courier_wallet").alias("courier_wallet"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.sum(courier_share()).alias("earned")))


def wallet_ledger(escrow: DataFrame) -> DataFrame:
    """What each wallet paid into escrow and received in payouts.

    The owner wallet receives from every delivered contract; the sum is a
    partial (map-side) aggregation, so that hot key is pre-reduced per task.
    """
    paid_states = ["PAID", "COURIER_ASSIGNED", "DELIVERED"]
    delivered = F.col("state") == "DELIVERED"
    moves = escrow.where(F.col("state").isin(paid_states)).select(
        F.explode(F.array(
            F.struct(F.col("customer_wallet").alias("wallet"), F.col("value").alias("paid"),
                     F.lit(0).cast("bigint").alias("received")),
            F.struct(F.when(delivered, F.col("owner_wallet")).alias("wallet"), F.lit(0).cast("bigint").alias("paid"),
                     owner_share().alias("received")),
            F.struct(F.when(delivered, F.col("courier_wallet")).alias("wallet"),
                     F.lit(0).cast("bigint").alias("paid"), courier_share().alias("received")),
        )).alias("m"))
    return (moves.where(F.col("m.wallet").isNotNull())
            .groupBy(F.lower("m.wallet").alias("wallet"))
            .agg(F.sum("m.paid").cast("bigint").alias("paid"), F.sum("m.received").cast("bigint").alias("received")))


def escrow_consistency_check(orders: DataFrame, escrow: DataFrame) -> DataFrame:
    """Orders whose status and escrow state are not one of the lifecycle's pairs."""
    ok = None
    for status, state in CONSISTENT_PAIRS:
        cond = (F.col("status") == status) & (F.col("escrow_state") == state)
        ok = cond if ok is None else ok | cond
    return (orders.select(F.col("id").alias("order_id"), "status")
            .join(escrow.select("order_id", F.col("state").alias("escrow_state")), "order_id")
            .where(~ok))


def orphan_customer_orders(orders: DataFrame, account: DataFrame) -> DataFrame:
    """Customers with orders but no account, with their open order counts.

    Orders are counted per customer first (partial aggregation), so only one
    row per customer meets the account table.
    """
    per_customer = orders.groupBy("customer").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") != "COMPLETE", F.lit(1))).alias("open_orders"))
    emails = account.select(store_key("email").alias("_k")).distinct()
    return (per_customer.join(emails, store_key("customer") == F.col("_k"), "left_anti")
            .select("customer", "orders", "open_orders"))


PAYOUT_SETTLEMENT_SQL = """
SELECT order_id, (value * 8 // 10)::BIGINT AS owner_amount, (value * 2 // 10)::BIGINT AS courier_amount,
       (value - value * 8 // 10 - value * 2 // 10)::BIGINT AS residual
FROM escrow WHERE state = 'DELIVERED'
"""

COURIER_EARNINGS_SQL = """
SELECT lower(courier_wallet) AS courier_wallet, COUNT(*)::BIGINT AS deliveries,
       SUM(value * 2 // 10)::BIGINT AS earned
FROM escrow WHERE state = 'DELIVERED' AND courier_wallet IS NOT NULL GROUP BY 1
"""

WALLET_LEDGER_SQL = """
WITH m AS (
  SELECT lower(customer_wallet) AS wallet, value AS paid, 0 AS received FROM escrow
  WHERE state IN ('PAID', 'COURIER_ASSIGNED', 'DELIVERED')
  UNION ALL SELECT lower(owner_wallet), 0, value * 8 // 10 FROM escrow WHERE state = 'DELIVERED'
  UNION ALL SELECT lower(courier_wallet), 0, value * 2 // 10 FROM escrow
  WHERE state = 'DELIVERED' AND courier_wallet IS NOT NULL)
SELECT wallet, SUM(paid)::BIGINT AS paid, SUM(received)::BIGINT AS received FROM m GROUP BY wallet
"""

ESCROW_CONSISTENCY_SQL = """
SELECT o.id AS order_id, o.status, e.state AS escrow_state
FROM store_order o JOIN escrow e ON e.order_id = o.id
WHERE (o.status, e.state) NOT IN (('CREATED', 'CREATED'), ('CREATED', 'PAID'),
                                  ('PENDING', 'COURIER_ASSIGNED'), ('COMPLETE', 'DELIVERED'))
"""
