"""The monthly load against the sequential rules, and the change log that it writes."""

import os

import sequential_rules as ref
from conftest import sf_dir
from helpers import duck

from storelytics.jobs import store_load
from storelytics.sources.change_log import Changes, current_table, write_changes
from storelytics.sources.tables import read_table
from storelytics.streaming.batch_sinks import write_batch_output


def test_load_matches_sequential_rules(spark, scratch_dir):
    store, log = sf_dir("sf0.01"), os.path.join(scratch_dir, "log")
    counts = {r.table_name: tuple(r)[1:] for r in store_load.store_log_load(spark, store, log).collect()}
    con = duck(store)

    def fetch(sql):
        return con.execute(sql).fetchall()

    uploads = ref.catalog_import(fetch("SELECT batch_id, line_no, value FROM catalog_lines"),
                                 [name for name, in fetch("SELECT name FROM product")])
    prices = dict(fetch("SELECT id, price FROM product"))
    placed = [ref.place_order(body, prices)[0] for body, in fetch("SELECT body FROM order_requests")]
    orders = {i: dict(status=s, customer=c, courier=k)
              for i, s, c, k in fetch("SELECT id, status, customer, courier FROM store_order")}
    escrow = {i: dict(state=s, cw=c, courier_wallet=w, value=v) for i, s, c, w, v in fetch(
        "SELECT order_id, state, customer_wallet, courier_wallet, value FROM escrow")}
    _, final = ref.replay(orders, escrow, fetch(
        "SELECT DISTINCT seq, action, order_id, actor, roles, wallet, wallet_error, amount FROM order_commands"))
    changed = sum((s, k) != (orders[i]["status"], orders[i]["courier"]) for i, (s, k, _, _) in final.items())
    changed_escrow = sum(i in escrow and (e, w) != (escrow[i]["state"], escrow[i]["courier_wallet"])
                         for i, (_, _, e, w) in final.items())
    assert counts["product"][1] == sum(n for _, _, n in uploads.values())
    assert counts["store_order"][1:4] == (placed.count(None), 0, changed)
    assert counts["escrow"][1:4] == (placed.count(None), 0, changed_escrow)

    requests = fetch("SELECT seq, route, forename, surname, email, password_length, credential FROM identity_requests")
    stored = fetch("SELECT email, credential, forename, surname, role FROM account")
    verdicts = ref.identity_requests(stored, requests, sequential=True)
    live = {email.lower() for email, *_ in stored}
    for seq, route, _, _, email, _, _ in sorted(requests):
        if verdicts[seq] is None and route != "login":
            (live.discard if route == "delete" else live.add)(email.lower())

    # Readers see the stored tables with the run laid over them.
    tables = {name: current_table(spark, store, log, name) for name in store_load.TABLES}
    assert {name: table.count() for name, table in tables.items()} == {name: c[-1] for name, c in counts.items()}
    assert {r.email.lower() for r in tables["account"].select("email").collect()} == live
    after = {r.id: (r.status, r.courier) for r in tables["store_order"].collect() if r.id in final}
    assert after == {i: (s, k) for i, (s, k, _, _) in final.items()}
    refused = spark.read.parquet(os.path.join(log, "rejected", "catalog_files")).select("file", "error")
    assert dict(map(tuple, refused.collect())) == {file: error for file, (_, error, _) in uploads.items() if error}


def test_later_runs_win_and_unfinished_ones_are_not_read(spark, scratch_dir):
    store, log = sf_dir("sf0.001"), os.path.join(scratch_dir, "log")
    account = read_table(spark, store, "account")
    one, two = (r.id for r in account.orderBy("id").limit(2).collect())
    new = account.where(account["id"] == one).selectExpr("-1L as id", "'new@shop.zq' as email", "credential", "forename", "surname", "role")
    assert write_changes(spark, log, {"account": Changes(added=new, removed=account.where(f"id = {one}"))}) == 1
    changed = new.selectExpr("id", "email", "credential", "'Changed' as forename", "surname", "role")
    assert write_changes(spark, log, {"account": Changes(changed=changed)}) == 2
    # A run that died before its commit.
    write_batch_output(account.where(f"id = {two}").select("id"), log, "account/removed", 3, "died")
    now = {r.id: r.forename for r in current_table(spark, store, log, "account").collect()}
    assert one not in now and two in now and now[-1] == "Changed" and len(now) == account.count()
    assert current_table(spark, store, log, "product").count() == read_table(spark, store, "product").count()
