"""One command per lifecycle guard, each with its message, in batch and stream."""

import datetime as dt
import os

from golden import COURIER, ONE, OWNER, TWO, UTC
from storelytics import schemas
from storelytics.plans import lifecycle
from storelytics.streaming import lifecycle_stream

# Orders 5-7 hold the inconsistent pairs a failed second write leaves behind.
ORDERS = [
    (1, "COMPLETE", "one@shop.com", "c@fleet.zx"),
    (2, "PENDING", "one@shop.com", "c@fleet.zx"),
    (3, "CREATED", "two@shop.com", None),
    (4, "CREATED", "two@shop.com", None),
    (5, "CREATED", "two@shop.com", None),
    (6, "PENDING", "two@shop.com", "c@fleet.zx"),
    (7, "PENDING", "two@shop.com", "c@fleet.zx"),
]
ESCROW = [
    (1, ONE, OWNER, COURIER, 675, "DELIVERED"),
    (2, ONE, OWNER, COURIER, 1998, "COURIER_ASSIGNED"),
    (3, TWO, OWNER, None, 600, "CREATED"),
    (5, TWO, OWNER, COURIER, 600, "COURIER_ASSIGNED"),
    (6, TWO, OWNER, None, 600, "CREATED"),
    (7, TWO, OWNER, None, 600, "PAID"),
]
C, K = ["customer"], ["courier"]
# (seq, action, order, actor, roles, wallet, wallet_error, amount, expected error)
CASES = [
    (1, "pay", 3, "two@shop.com", K, TWO, None, 600, "Missing Authorization Header"),
    (2, "pay", None, "two@shop.com", C, TWO, None, 600, "Missing order id."),
    (3, "pay", 99, "two@shop.com", C, TWO, None, 600, "Invalid order id."),
    (4, "pay", 3, "one@shop.com", C, ONE, None, 600, "Missing Authorization Header"),
    (5, "pay", 3, "two@shop.com", C, TWO, "Missing passphrase.", 600, "Missing passphrase."),
    (6, "pay", 2, "one@shop.com", C, ONE, None, 1998, "Transfer already complete."),
    (7, "pay", 3, "two@shop.com", C, ONE, None, 600, "Invalid customer account."),
    (8, "pay", 3, "two@shop.com", C, TWO, None, 601, "Insufficient funds."),
    (9, "pick_up", 3, "c@fleet.zx", C, COURIER, None, None, "Missing Authorization Header"),
    (10, "pick_up", 2, "c@fleet.zx", K, COURIER, None, None, "Invalid order id."),
    (11, "pick_up", 3, "c@fleet.zx", K, None, None, None, "Missing address."),
    (12, "pick_up", 3, "c@fleet.zx", K, "", None, None, "Missing address."),
    (13, "pick_up", 3, "c@fleet.zx", K, "0x123", None, None, "Invalid address."),
    (14, "pick_up", 3, "c@fleet.zx", K, COURIER, None, None, "Transfer not complete."),
    (15, "pick_up", 5, "c@fleet.zx", K, COURIER, None, None, "Invalid state:COURIER_ASSIGNED"),
    (16, "deliver", 2, "one@shop.com", K, ONE, None, None, "Missing Authorization Header"),
    (17, "deliver", 3, "two@shop.com", C, TWO, None, None, "Invalid order id."),
    (18, "deliver", 2, "two@shop.com", C, ONE, None, None, "Missing Authorization Header"),
    (19, "deliver", 2, "one@shop.com", C, ONE, "Invalid credentials.", None, "Invalid credentials."),
    (20, "deliver", 6, "two@shop.com", C, TWO, None, None, "Transfer not complete."),
    (21, "deliver", 7, "two@shop.com", C, TWO, None, None, "Delivery not complete."),
    (22, "deliver", 1, "one@shop.com", C, ONE, None, None, "Delivery already complete."),
    (23, "deliver", 2, "one@shop.com", C, TWO, None, None, "Invalid customer account."),
    (24, "pick_up", 7, "c@fleet.zx", K, COURIER, None, None, "Invalid order id."),
    # Escrow-off order 4: pay is a no-op, pick-up needs no payment, deliveries repeat.
    (30, "pay", 4, "two@shop.com", C, None, None, None, None),
    (31, "deliver", 4, "two@shop.com", C, None, None, None, "Invalid order id."),
    (32, "pick_up", 4, "d@fleet.zx", K, None, None, None, None),
    (33, "deliver", 4, "two@shop.com", C, None, None, None, None),
    (34, "deliver", 4, "two@shop.com", C, None, None, None, None),
    # Accepted steps after the rejections; a repeated pay then fails.
    (40, "deliver", 2, "one@shop.com", C, ONE.upper().replace("0X", "0x"), None, None, None),
    (41, "pay", 3, "two@shop.com", C, TWO, None, 600, None),
    (42, "pay", 3, "two@shop.com", C, TWO, None, 600, "Transfer already complete."),
    (43, "pick_up", 3, "e@fleet.zx", K, COURIER, None, None, None),
    (44, "pick_up", 3, "c@fleet.zx", K, COURIER, None, None, "Invalid order id."),
    (45, "deliver", 3, "two@shop.com", C, TWO, None, None, None),
    (46, "deliver", 3, "two@shop.com", C, TWO, None, None, "Delivery already complete."),
]


def _inputs(spark):
    t = dt.datetime(2025, 12, 1, tzinfo=UTC)
    orders = spark.createDataFrame([(i, s, t, 1.0, c, k) for i, s, c, k in ORDERS], schemas.STORE_ORDER)
    escrow = spark.createDataFrame(ESCROW, schemas.ESCROW)
    commands = spark.createDataFrame([(seq, t, a, o, actor, roles, w, we, am)
                                      for seq, a, o, actor, roles, w, we, am, _ in CASES], schemas.ORDER_COMMANDS)
    return orders, escrow, commands


EXPECTED = {c[0]: c[-1] for c in CASES}
FINAL = {1: ("COMPLETE", "c@fleet.zx", "DELIVERED"), 2: ("COMPLETE", "c@fleet.zx", "DELIVERED"),
         3: ("COMPLETE", "e@fleet.zx", "DELIVERED"), 4: ("COMPLETE", "d@fleet.zx", None),
         5: ("CREATED", None, "COURIER_ASSIGNED"), 6: ("PENDING", "c@fleet.zx", "CREATED"),
         7: ("PENDING", "c@fleet.zx", "PAID")}


def test_guards_in_batch(spark):
    orders, escrow, commands = _inputs(spark)
    result = lifecycle.replay_lifecycle(orders, escrow, commands)
    assert {r.seq: r.error for r in result.verdicts.collect()} == EXPECTED
    assert {r.order_id: (r.status, r.courier, r.escrow_state) for r in result.final_state.collect()} == FINAL


def test_guards_in_stream(spark, scratch_dir):
    orders, escrow, commands = _inputs(spark)
    logs = os.path.join(scratch_dir, "order_commands.parquet")
    commands.coalesce(1).write.parquet(logs)
    store = os.path.join(scratch_dir, "store")
    orders.write.parquet(os.path.join(store, "store_order.parquet"))
    escrow.write.parquet(os.path.join(store, "escrow.parquet"))
    out = lifecycle_stream.run_lifecycle_stream(spark, store, os.path.join(scratch_dir, "work"),
                                                commands_dir=scratch_dir)
    assert {r.seq: r.error for r in spark.read.parquet(out).collect()} == EXPECTED
