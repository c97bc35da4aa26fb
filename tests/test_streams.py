"""Streaming jobs equal their batch jobs, however the log is split or resumed."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import duck
import sequential_rules as ref
from storelytics.jobs import lifecycle as lifecycle_jobs
from storelytics.jobs import reports as report_jobs
from storelytics.plans.lifecycle import judge_commands, lifecycle_state
from storelytics.sources.tables import read_table
from storelytics.streaming import catalog_stream, identity_stream, lifecycle_stream

STORE = "sf0.01"


def split_log(spark, store, name, folder, order_col, parts):
    """Write a log as ``parts`` files of consecutive ``order_col`` ranges."""
    df = read_table(spark, store, name)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"{name}-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, target, upto):
    """Expose the first ``upto`` split files in ``target`` as one log folder."""
    os.makedirs(target, exist_ok=True)
    for path in paths[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                dest = os.path.join(target, f"{os.path.basename(path)}-{f}")
                if not os.path.exists(dest):
                    os.link(os.path.join(path, f), dest)


@pytest.mark.parametrize("starting_state", ["verdicts", "join", "initial"])
def test_lifecycle_stream_equals_batch_with_resume(spark, scratch_dir, starting_state):
    store = sf_dir(STORE)
    paths = split_log(spark, store, "order_commands", os.path.join(scratch_dir, "split"), "seq", 5)
    logs = os.path.join(scratch_dir, "logs", "order_commands.parquet")
    work = os.path.join(scratch_dir, "work")
    stage(paths, logs, 2)
    lifecycle_stream.run_lifecycle_stream(spark, store, work, commands_dir=os.path.dirname(logs),
                                          max_files_per_trigger=1, starting_state=starting_state)
    stage(paths, logs, 5)
    out = lifecycle_stream.run_lifecycle_stream(spark, store, work, commands_dir=os.path.dirname(logs),
                                                max_files_per_trigger=2, starting_state=starting_state)
    verdicts = spark.read.parquet(out)
    batch = lifecycle_jobs.run_replay(spark, store)
    got = {r.seq: (r.order_id, r.action, r.error) for r in verdicts.collect()}
    assert verdicts.count() == len(got)
    assert got == {r.seq: (r.order_id, r.action, r.error) for r in batch.verdicts.collect()}
    state = lifecycle_state(read_table(spark, store, "store_order"), read_table(spark, store, "escrow"))
    final = lifecycle_stream.final_state_from_verdicts(state, verdicts)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.final_state.collect()))
    live = lifecycle_stream.live_product_statistics(
        read_table(spark, store, "product"), read_table(spark, store, "order_line"),
        read_table(spark, store, "store_order"), verdicts)
    from storelytics.plans.reports import product_statistics
    expected = product_statistics(read_table(spark, store, "product"), read_table(spark, store, "order_line"),
                                  batch.orders)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, expected.collect()))


def test_commands_without_order_each_get_a_verdict(spark, scratch_dir):
    """Neighbouring large seq values, which a float could not tell apart."""
    first = 225862557209015040
    template = read_table(spark, sf_dir("sf0.001"), "order_commands").limit(1)
    commands = template.drop("seq", "order_id").crossJoin(spark.range(first, first + 500).withColumnRenamed("id", "seq"))
    commands = commands.withColumn("order_id", F.when(F.col("seq") == first, 1).cast("long")).select(template.columns)
    commands.coalesce(1).write.parquet(os.path.join(scratch_dir, "logs", "order_commands.parquet"))
    out = lifecycle_stream.run_lifecycle_stream(spark, sf_dir("sf0.001"), os.path.join(scratch_dir, "work"),
                                                commands_dir=os.path.join(scratch_dir, "logs"))
    assert sorted(r.seq for r in spark.read.parquet(out).select("seq").collect()) == list(range(first, first + 500))


def test_state_calls_depend_on_pages_not_orders():
    """A thousand orders of one page, made up for the test, with a command each and then the same again."""
    calls = []

    class Pages(dict):
        def getValue(self, key):
            calls.append(key)
            return self.get(key)

        def updateValue(self, key, value):
            calls.append(key)
            self[key] = value

    processor = lifecycle_stream.OrderLifecycleProcessor(joined_start=False)
    processor.orders = Pages()
    commands = [json.dumps({"order_id": i, "seq": i, "action": "pay", "actor": "a", "roles": ["customer"], "wallet": None,
                            "wallet_error": None, "amount": None, "_page": 7}) for i in range(1, 1001)]
    frame = pd.DataFrame({"_bucket": 7, "_row": commands})
    first = pd.concat(processor.handleInputRows((7,), iter([frame]), None))
    assert first["seq"].tolist() == list(range(1, 1001)) and set(first["error"]) == {"Invalid order id."}
    assert not list(processor.handleInputRows((7,), iter([frame]), None))
    assert len(calls) == 4


def test_default_lifecycle_stream_is_judged_by_spark_operators(spark, scratch_dir):
    """No rows pass through Python, commands are moved once, and a repeated micro-batch adds no verdicts."""
    store = sf_dir("sf0.001")
    commands = read_table(spark, store, "order_commands")
    state = lifecycle_state(read_table(spark, store, "store_order"), read_table(spark, store, "escrow"))
    plan = judge_commands(commands, state)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert plan.split("== Initial Plan ==")[0].count("order_commands.parquet") == 1
    out = lifecycle_stream.run_lifecycle_stream(spark, store, scratch_dir)
    assert not os.path.exists(os.path.join(scratch_dir, "checkpoint", "state"))
    judged = sorted(r.seq for r in spark.read.parquet(out).collect())
    lifecycle_stream._judge_batch(commands, 0, state, scratch_dir)
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == judged
    assert len(judged) == len(set(judged)) == commands.select("seq").distinct().count()


def test_live_statistics_read_order_lines_once(spark):
    store = sf_dir("sf0.001")
    verdicts = spark.createDataFrame([(1, 1, None, "PENDING", "COMPLETE")],
                                     "seq long, order_id long, error string, prev_status string, status string")
    df = lifecycle_stream.live_product_statistics(*(read_table(spark, store, name) for name in
                                                    ("product", "order_line", "store_order")), verdicts)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert text.count("order_line.parquet") == 1


def test_late_commands_are_told_from_repeats(spark, scratch_dir):
    """Commands 1 and 5 of an order, then 3, 6 and a repeat of 5; made up for the test."""
    store, logs = sf_dir("sf0.001"), os.path.join(scratch_dir, "logs")
    template = read_table(spark, store, "order_commands").where("order_id is not null").limit(1)
    for seqs in ([1, 5], [3, 5, 6]):
        rows = template.drop("seq").crossJoin(spark.createDataFrame([(s,) for s in seqs], "seq long"))
        rows.select(template.columns).coalesce(1).write.mode("append").parquet(os.path.join(logs, "order_commands.parquet"))
        out = lifecycle_stream.run_lifecycle_stream(spark, store, os.path.join(scratch_dir, "work"), commands_dir=logs)
    verdicts = spark.read.parquet(out)
    assert sorted(r.seq for r in verdicts.collect()) == [1, 5, 6]
    late = lifecycle_stream.late_commands(read_table(spark, logs, "order_commands"), verdicts)
    assert [r.seq for r in late.collect()] == [3]


def test_staged_files_do_not_grow_with_uploads(spark, scratch_dir):
    """Forty uploads of one line, made up for the test, arrive in one file."""
    logs, work = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "work")
    lines = [(f"u{i:02d}", 0, f"new,thing number {i},1") for i in range(40)]
    spark.createDataFrame(lines, catalog_stream.LINES).coalesce(1).write.parquet(os.path.join(logs, "catalog_lines.parquet"))
    catalog_stream.run_catalog_stream(spark, sf_dir("sf0.001"), work, lines_dir=logs)
    written = [f for _, _, files in os.walk(os.path.join(work, "staged")) for f in files if f.endswith(".parquet")]
    assert len(written) < 20
    assert catalog_stream.catalog_stream_verdicts(spark, work).where("accepted").count() == 40


def test_late_upload_lines_are_kept(spark, scratch_dir):
    """Uploads a and b, then c with one more line of a, then only a late line; made up for the test."""
    store, logs, work = sf_dir("sf0.001"), os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "work")
    for lines in ([("a", 0, "new,first thing,1"), ("b", 0, "new,second thing,2")],
                  [("c", 0, "new,third thing,3"), ("a", 1, "new,late thing,0")], [("a", 2, "new,later thing,4")]):
        spark.createDataFrame(lines, catalog_stream.LINES).coalesce(1).write.mode("append").parquet(
            os.path.join(logs, "catalog_lines.parquet"))
        catalog_stream.run_catalog_stream(spark, store, work, lines_dir=logs, flush=False)
    catalog_stream.run_catalog_stream(spark, store, work, lines_dir=logs)
    verdicts = catalog_stream.catalog_stream_verdicts(spark, work).collect()
    assert sorted((r.batch_id, r.accepted, r.products) for r in verdicts) == [("a", True, 1), ("b", True, 1), ("c", True, 1)]
    late = catalog_stream.late_upload_lines(spark, work).collect()
    assert sorted(map(tuple, late)) == [("a", 1, "new,late thing,0"), ("a", 2, "new,later thing,4")]


def test_identity_stream_matches_sequential_rules(spark, scratch_dir):
    store = sf_dir(STORE)
    con = duck(store)
    acc = con.execute("SELECT email, credential, forename, surname, role FROM account").fetchall()
    reqs = con.execute("SELECT seq, route, forename, surname, email, password_length, credential "
                       "FROM identity_requests").fetchall()
    expected = ref.identity_requests(acc, reqs, sequential=True)
    paths = split_log(spark, store, "identity_requests", os.path.join(scratch_dir, "split"), "seq", 3)
    logs = os.path.join(scratch_dir, "logs", "identity_requests.parquet")
    stage(paths, logs, 3)
    work = os.path.join(scratch_dir, "work")
    identity_stream.run_identity_stream(spark, store, work, requests_dir=os.path.dirname(logs),
                                        max_files_per_trigger=1)
    got = {r.seq: r.error for r in identity_stream.identity_verdicts(spark, work).collect()}
    assert got == expected


def test_accents_do_not_hide_accounts_that_the_stream_created(spark, scratch_dir):
    """Made-up requests: signed up without accents, then deleted and looked for with them."""
    rows = [(1, "register_customer", "jose@shop.zq"), (2, "delete", "josé@shop.zq"), (3, "delete", "jose@shop.zq"),
            (4, "register_courier", "jose@shop.zq"), (5, "delete", "JØSE@shop.zq"), (6, "delete", "unknown@shop.zq")]
    log = spark.createDataFrame(rows, "seq long, route string, email string").select(
        "seq", F.timestamp_seconds("seq").alias("ts"), "route", F.lit("Jo").alias("forename"), F.lit("Se").alias("surname"),
        "email", F.lit(9).alias("password_length"), F.lit("k").alias("credential"))
    log.coalesce(1).write.parquet(os.path.join(scratch_dir, "logs", "identity_requests.parquet"))
    work = os.path.join(scratch_dir, "work")
    identity_stream.run_identity_stream(spark, sf_dir("sf0.001"), work, requests_dir=os.path.join(scratch_dir, "logs"))
    got = {r.seq: r.error for r in identity_stream.identity_verdicts(spark, work).collect()}
    assert got == {1: None, 2: None, 3: "Unknown user.", 4: None, 5: None, 6: "Unknown user."}


def test_registered_stream_jobs_run(spark):
    from storelytics.jobs import streams
    store = sf_dir("sf0.001")
    assert streams.lifecycle_stream_verdicts(spark, store).count() == \
        lifecycle_jobs.run_replay(spark, store).verdicts.count()
    assert streams.live_product_statistics(spark, store).count() == \
        report_jobs.product_statistics_report(spark, store).count()


def test_uncommitted_attempts_are_ignored(spark, scratch_dir):
    from storelytics.streaming.batch_sinks import commit_batch, read_batch_outputs, write_batch_output
    work = os.path.join(scratch_dir, "work")
    # An attempt that died before its commit marker, then the retry that committed.
    write_batch_output(spark.createDataFrame([(1,), (2,)], "x long"), work, "t", 0, "a-died")
    write_batch_output(spark.createDataFrame([(1,)], "x long"), work, "t", 0, "b-retry")
    commit_batch(spark, work, 0, "b-retry")
    write_batch_output(spark.createDataFrame([(5,)], "x long"), work, "t", 1, "c")
    commit_batch(spark, work, 1, "c")
    got = sorted((r.batch_id, r.x) for r in read_batch_outputs(spark, work, "t", "x long").collect())
    assert got == [(0, 1), (1, 5)]
    assert [r.x for r in read_batch_outputs(spark, work, "t", "x long", before_batch=1).collect()] == [1]


def test_stream_tables(spark, scratch_dir):
    from storelytics.jobs import streams
    store = sf_dir("sf0.001")
    out = os.path.join(scratch_dir, "life")
    streams.lifecycle_stream_final_state(spark, store, out_dir=out)
    batch = lifecycle_jobs.run_replay(spark, store)
    got = spark.read.parquet(os.path.join(out, "store_order.parquet"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.orders.collect()))
    got = spark.read.parquet(os.path.join(out, "escrow.parquet"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.escrow.collect()))

    acc_out = os.path.join(scratch_dir, "acc")
    streams.identity_request_stream(spark, store, out_dir=acc_out)
    accounts = spark.read.parquet(os.path.join(acc_out, "account.parquet")).collect()
    emails = [r.email.lower() for r in accounts]
    assert len(emails) == len(set(emails))
    con = duck(store)
    acc = con.execute("SELECT email, credential, forename, surname, role FROM account").fetchall()
    reqs = con.execute("SELECT seq, route, forename, surname, email, password_length, credential "
                       "FROM identity_requests").fetchall()
    expected = ref.identity_requests(acc, reqs, sequential=True)
    live = {r[0].lower() for r in acc}
    for seq, route, fn, sn, em, pl, cr in sorted(reqs):
        if expected[seq] is None and route.startswith("register"):
            live.add(em.lower())
        elif expected[seq] is None and route == "delete":
            live.discard(em.lower())
    assert set(emails) == live
