"""Operating figures compared with DuckDB over the same tables, and delivery times with hand-made logs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import duck, rows, sql_rows
from storelytics.jobs import operations as jobs
from storelytics.jobs.lifecycle import run_replay
from storelytics.plans import operations
from storelytics.plans.lifecycle import lifecycle_state
from storelytics.sources.tables import read_table

CASES = [
    (jobs.daily_sales, operations.DAILY_SALES_SQL),
    (jobs.courier_workload, operations.COURIER_WORKLOAD_SQL),
    (jobs.customer_retention, operations.CUSTOMER_RETENTION_SQL),
    (jobs.order_price_audit, operations.ORDER_PRICE_AUDIT_SQL),
]


def run_state(spark, store):
    return lifecycle_state(read_table(spark, store, "store_order"), read_table(spark, store, "escrow"))


def _rounded(table):
    """Sums of doubles depend on their order in the last digits."""
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in row) for row in table), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    store = sf_dir(sf)
    assert _rounded(rows(job(spark, store))) == _rounded(sql_rows(duck(store), sql))


def test_audit_finds_each_fault(spark):
    """Made-up orders: one right, and one for each fault."""
    orders = spark.createDataFrame([(1, 3.0), (2, 0.0), (3, 4.0), (4, 3.0), (5, None)], "id long, price double")
    lines = spark.createDataFrame([(o, 0, 7, 2) for o in (1, 3, 4, 5)] + [(1, 1, 8, 9)],
                                  "order_id long, line_no int, product_id long, quantity int")
    product = spark.createDataFrame([(7, 1.5)], "id long, price double")
    escrow = spark.createDataFrame([(1, 300), (4, 299), (9, 1)], "order_id long, value long")
    found = operations.order_price_audit(orders, lines, product, escrow).orderBy("order_id").collect()
    assert [tuple(r) for r in found] == [
        (2, 0.0, 0.0, True, False, False), (3, 4.0, 3.0, False, True, False),
        (4, 3.0, 3.0, False, False, True), (5, None, 3.0, False, True, False)]


def test_delivery_times(spark):
    """Made-up log: four deliveries of one courier, one refused and one never confirmed."""
    start = dt.datetime(2024, 1, 1)
    verdicts, commands = [], []
    for order, hours in enumerate([1.0, 2.0, 4.0, -1.0, None, 9.0]):
        commands.append((2 * order, "a@x.yz", start))
        verdicts.append((2 * order, order, "pick_up", "refused" if order == 5 else None))
        if hours is not None:
            commands.append((2 * order + 1, "customer", start + dt.timedelta(hours=hours)))
            verdicts.append((2 * order + 1, order, "deliver", None))
    got = operations.courier_delivery_times(
        spark.createDataFrame(verdicts, "seq long, order_id long, action string, error string"),
        spark.createDataFrame(commands + commands[:2], "seq long, actor string, ts timestamp")).collect()
    assert len(got) == 1 and got[0].courier == "a@x.yz" and got[0].deliveries == 4
    assert got[0].median_hours == pytest.approx(1.5) and got[0].p90_hours == pytest.approx(3.4)


def _state_after(state, action):
    """(status, escrow state) that an accepted command leaves."""
    status, held = state
    left = {"pay": (status, "PAID"), "pick_up": ("PENDING", "COURIER_ASSIGNED"), "deliver": ("COMPLETE", "DELIVERED")}[action]
    return left[0], left[1] if held is not None else None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("late", [False, True])
def test_daily_states_equal_a_walk_through_the_log(spark, sf, late):
    """With ``late``, made-up times shuffle the days of the commands against their order."""
    commands = read_table(spark, sf_dir(sf), "order_commands")
    if late:
        commands = commands.withColumn("ts", F.timestamp_seconds(F.pmod(F.xxhash64("seq"), F.lit(9)) * 86400 * 2))
    state = run_state(spark, sf_dir(sf))
    verdicts = run_replay(spark, sf_dir(sf)).verdicts.checkpoint()
    day = {r.seq: r.ts.astimezone(dt.timezone.utc).date() for r in commands.collect()}
    stored = {r.order_id: ((r.status, r.escrow_state), r.value) for r in state.collect()}
    current, reached = {o: s for o, (s, _) in stored.items()}, {}
    for r in sorted(verdicts.where("error is null").collect(), key=lambda r: r.seq):
        current[r.order_id] = _state_after(current[r.order_id], r.action)
        reached.setdefault(r.order_id, []).append((r.seq, day[r.seq], current[r.order_id]))
    expected = []
    for d in {when for steps in reached.values() for _, when, _ in steps}:
        orders, value = Counter(), Counter()
        for o, (start, cents) in stored.items():
            known = [s for _, when, s in reached.get(o, []) if when <= d]
            at = known[-1] if known else start
            orders[at] += 1
            value[at] += cents or 0
        expected += [(d, *at, n, value[at] if at[1] is not None else None) for at, n in orders.items()]
    got = [tuple(r) for r in operations.daily_order_states(state, verdicts, commands).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)


def test_no_accepted_command_gives_no_day(spark):
    state = run_state(spark, sf_dir("sf0.001"))
    verdicts = run_replay(spark, sf_dir("sf0.001")).verdicts.where("error is not null")
    assert operations.daily_order_states(state, verdicts, read_table(spark, sf_dir("sf0.001"), "order_commands")).count() == 0
