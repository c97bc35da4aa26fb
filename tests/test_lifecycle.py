"""Lifecycle replay against the sequential rules."""

import pytest

import sequential_rules as ref
from conftest import sf_dir
from helpers import duck
from storelytics.jobs import lifecycle as jobs


def _inputs(store):
    con = duck(store)
    orders = {r[0]: dict(status=r[1], customer=r[2], courier=r[3])
              for r in con.execute("SELECT id, status, customer, courier FROM store_order").fetchall()}
    escrow = {r[0]: dict(state=r[1], cw=r[2], courier_wallet=r[3], value=r[4])
              for r in con.execute("SELECT order_id, state, customer_wallet, courier_wallet, value "
                                   "FROM escrow").fetchall()}
    cmds = con.execute("SELECT DISTINCT ON (seq) seq, action, order_id, actor, roles, wallet, wallet_error, amount "
                       "FROM order_commands ORDER BY seq").fetchall()
    return orders, escrow, cmds


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("escrow,actions", [(True, None), (False, None), (True, ["pay"]),
                                            (True, ["pick_up"]), (True, ["deliver"])])
def test_replay_matches_sequential_rules(spark, sf, escrow, actions):
    store = sf_dir(sf)
    orders, contracts, cmds = _inputs(store)
    expected, final = ref.replay(orders, contracts if escrow else {}, cmds, actions)
    result = jobs.run_replay(spark, store, escrow, actions)
    got = {r.seq: (r.order_id, r.action, r.error) for r in result.verdicts.collect()}
    assert got == expected
    got_final = {r.order_id: (r.status, r.courier, r.escrow_state, r.courier_wallet)
                 for r in result.final_state.collect()}
    assert got_final == final


def test_replay_laws(spark):
    store = sf_dir("sf0.01")
    con = duck(store)
    distinct = con.execute("SELECT COUNT(DISTINCT seq) FROM order_commands").fetchall()[0][0]
    counts = jobs.command_outcome_counts(spark, store).collect()
    assert sum(r.commands for r in counts) == distinct
    assert jobs.command_log_dedup(spark, store).count() == distinct
    auth = jobs.command_authorization(spark, store)
    assert auth.count() == distinct
    # Per order, (status, escrow state) only moves forward from the stored pair.
    order = {"CREATED": 0, "PAID": 1, "COURIER_ASSIGNED": 2, "DELIVERED": 3}
    stored = dict(con.execute("SELECT order_id, state FROM escrow").fetchall())
    for r in jobs.lifecycle_final_state(spark, store).where("escrow_state IS NOT NULL").collect():
        assert order[r.escrow_state] >= order[stored[r.order_id]]
    result = jobs.run_replay(spark, store)
    assert result.orders.count() == con.execute("SELECT COUNT(*) FROM store_order").fetchall()[0][0]
    assert result.escrow.count() == con.execute("SELECT COUNT(*) FROM escrow").fetchall()[0][0]


def test_state_and_checks(spark):
    store = sf_dir("sf0.01")
    con = duck(store)
    state = jobs.lifecycle_state(spark, store)
    assert state.count() == con.execute("SELECT COUNT(*) FROM store_order").fetchall()[0][0]
    orphans = {r.customer: (r.orders, r.open_orders) for r in jobs.orphan_customer_orders(spark, store).collect()}
    accounts = {r[0].lower() for r in con.execute("SELECT email FROM account").fetchall()}
    expected = {}
    for c, s in con.execute("SELECT customer, status FROM store_order").fetchall():
        if c.lower() not in accounts:
            n, o = expected.get(c, (0, 0))
            expected[c] = (n + 1, o + (s != "COMPLETE"))
    assert orphans == expected
