"""Decoded web requests against Python's own JSON reader."""

import json
import re
from collections import Counter

import pytest
import sequential_rules as rules
from conftest import sf_dir
from helpers import fold
from pyspark.sql import functions as F

from storelytics.jobs import web_requests as jobs
from storelytics.operators.latest import latest_before
from storelytics.plans import web_requests
from storelytics.sources.tables import read_table

WALLET = re.compile(r"(0x)?[0-9a-fA-F]{40}")


def read_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(value):
    return value if isinstance(value, str) else None


def account_row(r, body):
    if r.route == "delete":
        return (r.seq, r.ts, r.route, None, None, r.actor, None, None)
    register, password = r.route != "login", text(body.get("password"))
    return (r.seq, r.ts, r.route, text(body.get("forename")) if register else None,
            text(body.get("surname")) if register else None, text(body.get("email")),
            len(password) if register and password is not None else None, password)


def whole(value):
    if isinstance(value, str):
        return int(value) if re.fullmatch(r"\s*[0-9]+\s*", value) else None
    return int(value) if type(value) in (int, float) and value == int(value) else None


def command_row(r, body, prices):
    order_id, roles = whole(body.get("id")), tuple(r.roles or ()) if r.roles is not None else None
    error, wallet, amount = None, text(body.get("address")), None
    if r.route != "pick_up_order":
        keys, wallet = body.get("keys"), None
        file = read_object((keys.replace("'", '"') if r.route == "delivered" else keys) if isinstance(keys, str) else None)
        address = text((file or {}).get("address"))
        if keys in (None, ""):
            error = "Missing keys."
        elif body.get("passphrase") in (None, ""):
            error = "Missing passphrase."
        elif not address or not WALLET.fullmatch(address):
            error = "Invalid credentials."
        else:
            wallet = "0x" + address[-40:].lower()
    if r.route == "pay" and order_id in prices:
        amount = int(prices[order_id] * 100)
    action = {"pay": "pay", "pick_up_order": "pick_up", "delivered": "deliver"}[r.route]
    return (r.seq, r.ts, action, order_id, "id" in body, r.actor, roles, wallet, error, amount)


# Bodies made up for the test.
ODD_BODIES = ['{"id": 12.0, "keys": "{\\"address\\": \\"' + "A" * 40 + '\\"}", "passphrase": "p"}', '{"id": " 7 "}', '{"id": "+7"}',
              '{"id": 7.5}', '{"id": true, "keys": 5, "passphrase": "p"}', '{"id": null, "keys": ""}', '{"keys": {}, "passphrase": {}}',
              '{"keys": "[]", "passphrase": "p", "address": 4}', '{"password": "\\ud83d\\ude00é", "email": "", "forename": 3}',
              '{"Email": "x", "nested": {"email": "y"}}', "[]", '"text"', "null", "", "{", None, '{"id": 1e1}', "{}"]


def requests_of(spark, sf):
    if sf != "made up":
        return read_table(spark, sf_dir(sf), "request_log")
    rows = [(100 * k + n, route, "a@b.cd", ["customer"] if n % 2 else None, body)
            for k, route in enumerate(["pay", "delivered", "pick_up_order", "login", "delete", "register_courier"])
            for n, body in enumerate(ODD_BODIES)]
    made = spark.createDataFrame(rows, "seq long, route string, actor string, roles array<string>, body string")
    return made.select("seq", F.timestamp_seconds("seq").alias("ts"), "route", "actor", "roles", "body")


@pytest.mark.parametrize("sf", ["sf0.01", "made up"])
def test_every_request_is_decoded_or_set_aside(spark, sf):
    requests, orders = requests_of(spark, sf), read_table(spark, sf_dir("sf0.01"), "store_order")
    prices = {r.id: r.price for r in orders.collect()}
    expected, aside = {"account": Counter(), "command": Counter()}, Counter()
    for r in requests.collect():
        body, of = read_object(r.body), "command" if r.route in web_requests.ACTIONS else "account"
        if body is None and r.route != "delete":
            aside[r.seq, r.body] += 1
        else:
            expected[of][account_row(r, body) if of == "account" else command_row(r, body, prices)] += 1
    accounts = web_requests.decode_account_requests(requests)
    commands = web_requests.decode_order_commands(requests, orders)

    def values(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    assert values(accounts.rows) == expected["account"]
    assert values(commands.rows) == expected["command"]
    assert values(accounts.unreadable.unionByName(commands.unreadable).select("seq", "body")) == aside


def test_unreadable_requests_are_written_with_their_text(spark, scratch_dir):
    store = sf_dir("sf0.001")
    rows = jobs.command_request_import(spark, store, f"{scratch_dir}/commands")
    aside = spark.read.parquet(f"{scratch_dir}/commands/unreadable_requests.parquet")
    log = read_table(spark, store, "request_log").where(F.col("route").isin(list(web_requests.ACTIONS)))
    assert rows.count() + aside.count() == log.count()
    assert aside.join(log, ["seq", "ts", "route"]).where(aside["body"].eqNullSafe(log["body"])).count() == aside.count()


def expected_replay(requests, accounts, orders, escrow):
    """Responses by ``seq``, emails left and order states left, one request after the other."""
    prices = {r.id: r.price for r in orders}
    people, commands, extra = [], [], {}
    for r in requests:
        body = read_object(r.body) or {}
        if r.route not in web_requests.ACTIONS:
            if r.route == "delete" and r.actor is None:
                extra[r.seq] = "Missing Authorization Header"
                continue
            seq, _, route, forename, surname, email, length, credential = account_row(r, body)
            people.append((seq, route, forename, surname, email, length, credential))
            continue
        seq, _, action, order_id, given, actor, roles, wallet, error, amount = command_row(r, body, prices)
        if given and order_id is None:
            order_id = -1
        commands.append((seq, action, order_id, actor, roles if actor is not None else None, wallet, error, amount))
    judged = rules.identity_requests([(a.email, a.credential, a.forename, a.surname, a.role) for a in accounts], people, True)
    moved, final = rules.replay({o.id: dict(status=o.status, customer=o.customer, courier=o.courier) for o in orders},
                                {e.order_id: dict(state=e.state, cw=e.customer_wallet, courier_wallet=e.courier_wallet, value=e.value)
                                 for e in escrow}, commands)
    emails = {a.email for a in accounts}
    for seq, route, _, _, email, _, _ in sorted(people):
        if judged[seq] is None and route != "login":
            emails = {e for e in emails if fold(e) != fold(email)} | ({email} if route != "delete" else set())
    return {**judged, **{seq: error for seq, (_, _, error) in moved.items()}, **extra}, emails, final


def busy_requests(spark):
    """Made-up requests in which three people sign up, sign in and leave over and over."""
    emails = ["ana@shop.zq", "ANA@shop.zq", "bo@shop.zq"]
    rows = []
    for seq in range(400):
        route = ["register_customer", "login", "delete", "login", "register_courier"][seq * 7919 % 31 % 5]
        email = emails[seq * 104729 % 17 % 3]
        body = json.dumps({"email": email, "password": f"password{seq * 31 % 13 % 2}", "forename": "A", "surname": "B"})
        rows.append((seq, route, "aná@shop.zq" if seq % 5 == 0 else email, None, body))
    made = spark.createDataFrame(rows, "seq long, route string, actor string, roles array<string>, body string")
    return made.select("seq", F.timestamp_seconds("seq").alias("ts"), "route", "actor", "roles", "body")


@pytest.mark.parametrize("case", ["sf0.01", "odd", "made up", "busy"])
def test_replay_equals_one_request_after_the_other(spark, case):
    store = sf_dir("odd" if case == "odd" else "sf0.01")
    requests = busy_requests(spark) if case == "busy" else requests_of(spark, "made up") if case == "made up" \
        else read_table(spark, store, "request_log")
    if case == "made up":
        requests = requests.withColumn("actor", F.when(F.col("seq") % 7 > 0, F.col("actor")))
    account, orders, escrow = (read_table(spark, store, name) for name in ("account", "store_order", "escrow"))
    log = requests.collect()
    answers, emails, final = expected_replay(log, account.collect(), orders.collect(), escrow.collect())
    replay = web_requests.replay_web_requests(requests, account, orders, escrow)
    route = {r.seq: r.route for r in log}
    status = {None: 200, "Missing Authorization Header": 401}
    assert sorted(map(tuple, replay.responses.collect())) == [
        (seq, route[seq], status.get(answers[seq], 400), answers[seq]) for seq in sorted(answers)]
    left = replay.account.collect()
    assert sorted(a.email for a in left) == sorted(emails) and len({a.id for a in left}) == len(left)
    assert {o.id: (o.status, o.courier) for o in replay.store_order.collect()} == {o: s[:2] for o, s in final.items()}
    held = {e.order_id: (e.state, e.courier_wallet) for e in replay.escrow.collect() if e.order_id in final}
    assert held == {o: s[2:] for o, s in final.items() if s[2] is not None}


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_latest_before(spark, block):
    log = [(k * 37 % 200, "hot" if k % 3 else f"k{k % 7}", k if k % 4 == 0 else None) for k in range(200)]
    last, expected = {}, []
    for seq, key, value in sorted(log):
        expected.append((seq, last.get(key)))
        last[key] = value if value is not None else last.get(key)
    got = latest_before(spark.createDataFrame(log, "seq long, key string, value long"), "key", "seq", "value", "before", block)
    assert sorted(map(tuple, got.select("seq", "before").collect())) == expected
