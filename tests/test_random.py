"""Randomised stores and logs, checked against the sequential rules.

Orders start in every (status, courier, escrow state) combination, including
ones a failed second write leaves behind; commands mix valid and invalid
actors, roles, wallets and amounts.  Upload files share names densely so that
acceptance chains form.  All values are made up for the tests.
"""

import datetime as dt
import random

import pytest

import sequential_rules as ref
from storelytics import schemas
from storelytics.plans import lifecycle

STATES = ["CREATED", "PAID", "COURIER_ASSIGNED", "DELIVERED"]
STATUSES = ["CREATED", "PENDING", "COMPLETE"]


def _wallet(rng):
    return "0x" + "".join(rng.choice("0123456789abcdef") for _ in range(40))


def random_store(rng, n_orders=150):
    orders, contracts = {}, {}
    for oid in range(1, n_orders + 1):
        courier = rng.choice([None, None, f"c{rng.randint(0, 3)}@fleet.zx"])
        orders[oid] = dict(status=rng.choice(STATUSES), customer=f"u{rng.randint(0, 20)}@shop.zq", courier=courier)
        if rng.random() < 0.85:
            contracts[oid] = dict(state=rng.choice(STATES), cw=_wallet(rng),
                                  courier_wallet=_wallet(rng) if rng.random() < 0.5 else None,
                                  value=rng.randint(1, 5000))
    return orders, contracts


def random_commands(rng, orders, contracts, n=1500):
    cmds = []
    for seq in range(1, n + 1):
        action = rng.choice(["pay", "pick_up", "deliver"])
        oid = rng.choice([None] + [rng.randint(1, len(orders) + 5) for _ in range(30)])
        o, e = orders.get(oid), contracts.get(oid)
        actor = o["customer"] if o and rng.random() < 0.8 else f"u{rng.randint(0, 20)}@shop.zq"
        if action == "pick_up":
            actor = f"c{rng.randint(0, 3)}@fleet.zx"
        roles = rng.choice([["customer"], ["courier"], ["customer", "courier"], []])
        if rng.random() < 0.8:
            roles = ["courier"] if action == "pick_up" else ["customer"]
        wallet = e["cw"] if e and rng.random() < 0.7 else rng.choice([None, "", "0xzz", _wallet(rng)])
        if wallet and rng.random() < 0.2:
            wallet = wallet.upper().replace("0X", "0x")
        wallet_error = rng.choice(["Missing keys.", "Invalid credentials."]) if rng.random() < 0.05 else None
        amount = (e["value"] if e and rng.random() < 0.8 else rng.randint(0, 5000)) if action == "pay" else None
        cmds.append((seq, action, oid, actor, roles, wallet, wallet_error, amount))
        if rng.random() < 0.05:
            cmds.append(cmds[-1])
    return cmds


def _frames(spark, orders, contracts, cmds):
    t = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    o = spark.createDataFrame([(k, v["status"], t, 1.0, v["customer"], v["courier"]) for k, v in orders.items()],
                              schemas.STORE_ORDER)
    e = spark.createDataFrame([(k, v["cw"], "0x" + "ab" * 20, v["courier_wallet"], v["value"], v["state"])
                               for k, v in contracts.items()], schemas.ESCROW)
    c = spark.createDataFrame([(s, t, a, oid, actor, roles, w, we, am) for s, a, oid, actor, roles, w, we, am in cmds],
                              schemas.ORDER_COMMANDS)
    return o, e, c


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("escrow", [True, False])
def test_random_replay(spark, seed, escrow):
    rng = random.Random(seed)
    orders, contracts = random_store(rng)
    cmds = random_commands(rng, orders, contracts)
    o, e, c = _frames(spark, orders, contracts, cmds)
    distinct = list({c[0]: c for c in cmds}.values())
    expected, final = ref.replay(orders, contracts if escrow else {}, distinct)
    result = lifecycle.replay_lifecycle(o, e if escrow else None, c)
    assert {r.seq: (r.order_id, r.action, r.error) for r in result.verdicts.collect()} == expected
    assert {r.order_id: (r.status, r.courier, r.escrow_state, r.courier_wallet)
            for r in result.final_state.collect()} == final


def random_uploads(rng, n_files=40):
    names = [f"item {i}" for i in range(25)] + ["Item 3", "ÍTEM 4", "", " item 5"]
    lines = []
    for f in range(n_files):
        batch = f"up-{f:03d}"
        for n in range(rng.randint(1, 4)):
            kind = rng.random()
            if kind < 0.05:
                value = rng.choice(["", "a,b", "a,b,1,2"])
            elif kind < 0.1:
                value = f"Cat,{rng.choice(names)},{rng.choice(['0', '-1', 'abc', 'nan', '1d'])}"
            else:
                name = rng.choice(names)
                name = f'"{name}, x"' if rng.random() < 0.1 else name
                value = f"{rng.choice(['A', 'a|B', '', 'B|B'])},{name},{rng.choice(['1', '2.50', ' 3 ', '1e2'])}"
            lines.append((batch, n, value))
    return lines


def test_hot_order_and_missing_ids(spark, scratch_dir):
    # A third of the commands target one order and a sixth carry no order id.
    import os
    from storelytics.streaming import lifecycle_stream
    rng = random.Random(9)
    orders, contracts = random_store(rng, n_orders=60)
    cmds = random_commands(rng, orders, contracts, n=1200)
    # Keyed by seq, so repeated copies of a command stay identical.
    hot = [(s, a, 1 if s % 3 == 0 else (None if s % 6 == 1 else o), actor, roles, w, we, am)
           for s, a, o, actor, roles, w, we, am in cmds]
    o, e, c = _frames(spark, orders, contracts, hot)
    expected, final = ref.replay(orders, contracts, list({x[0]: x for x in hot}.values()))
    result = lifecycle.replay_lifecycle(o, e, c)
    assert {r.seq: (r.order_id, r.action, r.error) for r in result.verdicts.collect()} == expected
    assert {r.order_id: (r.status, r.courier, r.escrow_state, r.courier_wallet)
            for r in result.final_state.collect()} == final
    store = os.path.join(scratch_dir, "store")
    o.write.parquet(os.path.join(store, "store_order.parquet"))
    e.write.parquet(os.path.join(store, "escrow.parquet"))
    c.write.parquet(os.path.join(scratch_dir, "log", "order_commands.parquet"))
    out = lifecycle_stream.run_lifecycle_stream(spark, store, os.path.join(scratch_dir, "work"),
                                                commands_dir=os.path.join(scratch_dir, "log"))
    assert {r.seq: (r.order_id, r.action, r.error) for r in spark.read.parquet(out).collect()} == expected
