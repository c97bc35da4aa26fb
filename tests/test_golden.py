"""Hand-derived answers on the tiny store."""

import datetime as dt

from pyspark.sql import functions as F

from golden import COURIER, OWNER, TWO, UTC, golden_store
from storelytics import schemas
from storelytics.plans import escrow, history, lifecycle, reports, search


def test_product_statistics(spark):
    s = golden_store(spark)
    got = {tuple(r) for r in reports.product_statistics(s.product, s.order_line, s.store_order).collect()}
    assert got == {("Bread", 1, 0), ("Hammer", 0, 1), ("Milk", 3, 4)}


def test_category_statistics(spark):
    s = golden_store(spark)
    got = [tuple(r) for r in reports.category_statistics(s.category, s.product_category, s.order_line,
                                                         s.store_order).orderBy("rank").collect()]
    assert got == [(1, "Food", 4), (2, "Drinks", 3), (3, "Art", 0), (4, "Books", 0), (5, "Empty", 0),
                   (6, "Tools", 0)]
    unsold = {r.name for r in reports.unsold_categories(s.category, s.product_category, s.order_line,
                                                        s.store_order).collect()}
    assert unsold == {"Art", "Books", "Empty", "Tools"}


def test_search(spark):
    s = golden_store(spark)
    got = {(r.name, tuple(r.categories)) for r in
           search.product_search(s.product, s.product_category, s.category, "m", "o").collect()}
    assert got == {("Milk", ("Drinks", "Food")), ("Hammer", ("Tools",))}
    facets = {tuple(r) for r in search.search_facets(s.product, s.product_category, s.category, "m", "o").collect()}
    assert facets == {("product", "Milk"), ("product", "Hammer"), ("category", "Food"), ("category", "Tools")}
    # Wildcards: '_' is one character, '%' any run; case is ignored.
    wild = {r.name for r in search.product_search(s.product, s.product_category, s.category, "M_LK", "").collect()}
    assert wild == {"Milk"}
    assert search.product_search(s.product, s.product_category, s.category, "a%ed", "").count() == 1
    # Accents are ignored for plain terms.
    assert search.product_search(s.product, s.product_category, s.category, "mílk", "").count() == 1
    # Products without links never match.
    assert search.product_search(s.product, s.product_category, s.category, "Unlinked", "").count() == 0


def test_delivery_queue_and_history(spark):
    s = golden_store(spark)
    assert {tuple(r) for r in history.delivery_queue(s.store_order).collect()} == {
        (3, "two@shop.com"), (4, "two@shop.com")}
    hist = {r.order_id: r for r in history.order_history(s.store_order, s.order_line, s.product,
                                                         s.product_category, s.category, "ONE@shop.com").collect()}
    assert set(hist) == {1, 2}
    assert [(p.name, p.quantity) for p in hist[1].products] == [("Milk", 2), ("Bread", 1), ("Milk", 1)]
    assert list(hist[1].products[0].categories) == ["Drinks", "Food"]
    assert hist[1].timestamp == "2025-03-01T12:00:05Z"
    empty = history.order_history(s.store_order, s.order_line, s.product, s.product_category, s.category,
                                  "two@shop.com").where("order_id = 4").first()
    assert list(empty.products) == []


def test_payouts(spark):
    s = golden_store(spark)
    delivered = s.escrow.withColumn("state", F.lit("DELIVERED"))
    got = {tuple(r) for r in escrow.settle_payouts(delivered).collect()}
    assert got == {(1, 540, 135, 0), (2, 1598, 399, 1), (3, 480, 120, 0)}
    for r in escrow.settle_payouts(delivered).collect():
        assert r.residual in (0, 1)


def _commands(spark, rows):
    t = dt.datetime(2025, 12, 1, tzinfo=UTC)
    full = [(seq, t, action, oid, actor, roles, wallet, None, amount)
            for seq, action, oid, actor, roles, wallet, amount in rows]
    return spark.createDataFrame(full, schemas.ORDER_COMMANDS)


def test_unpaid_order_sequence(spark):
    s = golden_store(spark)
    cmds = _commands(spark, [
        (1, "pick_up", 3, "c@fleet.zx", ["courier"], COURIER, None),
        (2, "pay", 3, "two@shop.com", ["customer"], TWO, 600),
        (3, "pay", 3, "two@shop.com", ["customer"], TWO, 600),
        (4, "deliver", 3, "two@shop.com", ["customer"], TWO, None),
        (5, "pick_up", 3, "c@fleet.zx", ["courier"], COURIER, None),
        (6, "deliver", 3, "two@shop.com", ["customer"], TWO.upper().replace("0X", "0x"), None),
        (6, "deliver", 3, "two@shop.com", ["customer"], TWO.upper().replace("0X", "0x"), None),
        (7, "pay", None, "two@shop.com", ["customer"], TWO, 600),
        (8, "pay", 3, "two@shop.com", ["courier"], TWO, 600),
        (9, "pick_up", 2, "c@fleet.zx", ["courier"], COURIER, None),
    ])
    r = lifecycle.replay_lifecycle(s.store_order, s.escrow, cmds)
    got = {x.seq: x.error for x in r.verdicts.collect()}
    assert got == {1: "Transfer not complete.", 2: None, 3: "Transfer already complete.", 4: "Invalid order id.",
                   5: None, 6: None, 7: "Missing order id.", 8: "Missing Authorization Header",
                   9: "Invalid order id."}
    final = {x.order_id: tuple(x)[1:] for x in r.final_state.collect()}
    assert final[3] == ("COMPLETE", "c@fleet.zx", "DELIVERED", COURIER)
    assert final[1] == ("COMPLETE", "c@fleet.zx", "DELIVERED", COURIER)


def test_escrow_off_rules(spark):
    s = golden_store(spark)
    cmds = _commands(spark, [
        (1, "pay", 3, "two@shop.com", ["customer"], None, None),
        (2, "deliver", 3, "two@shop.com", ["customer"], None, None),
        (3, "pick_up", 3, "c@fleet.zx", ["courier"], None, None),
        (4, "deliver", 3, "two@shop.com", ["customer"], None, None),
        (5, "deliver", 3, "two@shop.com", ["customer"], None, None),
        (6, "pick_up", 3, "d@fleet.zx", ["courier"], None, None),
    ])
    r = lifecycle.replay_lifecycle(s.store_order, None, cmds)
    got = {x.seq: x.error for x in r.verdicts.collect()}
    assert got == {1: None, 2: "Invalid order id.", 3: None, 4: None, 5: None, 6: "Invalid order id."}
    final = {x.order_id: (x.status, x.courier, x.escrow_state) for x in r.final_state.collect()}
    assert final[3] == ("COMPLETE", "c@fleet.zx", None)


def test_escrow_reports(spark):
    s = golden_store(spark)
    ledger = {r.wallet: (r.paid, r.received) for r in escrow.wallet_ledger(s.escrow).collect()}
    assert ledger[OWNER.lower()] == (0, 540)
    assert ledger[COURIER.lower()] == (0, 135)
    earnings = {tuple(r) for r in escrow.courier_earnings(s.escrow).collect()}
    assert earnings == {(COURIER, 1, 135)}
    assert escrow.escrow_consistency_check(s.store_order, s.escrow).count() == 0
