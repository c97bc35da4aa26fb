"""Plain sequential Python versions of the store's rules, one request at a time.

The Spark jobs turn these rules into set operations; the tests check them
against this straightforward loop over the same rows.
"""

import csv
import json
import re

from helpers import EMAIL, WALLET, fold

PRICE = re.compile(r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\Z")
INT_TEXT = re.compile(r"\A\s*[+-]?[0-9]+\s*\Z")


def parse_line(value):
    if value == "":
        return None
    parsed = list(csv.reader([value]))
    if len(parsed) != 1 or len(parsed[0]) != 3:
        return None
    return parsed[0]


def catalog_import(lines, stored_names):
    """lines: (batch_id, line_no, value); returns {batch_id: (accepted, error, products)}."""
    files = {}
    for b, n, v in sorted(lines):
        files.setdefault(b, []).append((n, v))
    taken = {fold(x) for x in stored_names}
    verdict = {}
    for b in sorted(files):
        seen, err = set(), None
        for n, v in files[b]:
            r = parse_line(v)
            if r is None:
                err = f"Incorrect number of values on line {n}."
                break
            ok = bool(PRICE.match(r[2]))
            if ok:
                ok = float(r[2].strip()) > 0
            if not ok:
                err = f"Incorrect price on line {n}."
                break
            k = fold(r[1])
            if k in taken or k in seen:
                err = f"Product {r[1]} already exists."
                break
            seen.add(k)
        if err is None:
            taken |= seen
            verdict[b] = (True, None, len(files[b]))
        else:
            verdict[b] = (False, err, 0)
    return verdict


def _coerce(x):
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return int(x)
    if isinstance(x, str) and INT_TEXT.match(x):
        return int(x.strip())
    return None


def place_order(body, prices, escrow=True):
    """Returns (error, price) for one request body."""
    try:
        v = json.loads(body)
    except ValueError:
        v = None
    items = v.get("requests") if isinstance(v, dict) else None
    if not isinstance(items, list) or not items:
        return "Field requests is missing.", None
    total = 0
    for n, it in enumerate(items):
        if not isinstance(it, dict) or "id" not in it:
            return f"Product id is missing for request number {n}.", None
        if "quantity" not in it:
            return f"Product quantity is missing for request number {n}.", None
        i = _coerce(it["id"])
        if i is None or i <= 0:
            return f"Invalid product id for request number {n}.", None
        q = _coerce(it["quantity"])
        if q is None or not 1 <= q < 2**31:
            return f"Invalid product quantity for request number {n}.", None
        if i not in prices:
            return f"Invalid product for request number {n}.", None
        total += prices[i] * q
    if escrow:
        a = v.get("address")
        if a is None or a == "":
            return "Field address is missing.", None
        if not (isinstance(a, str) and WALLET.fullmatch(a)):
            return "Invalid address.", None
    return None, total


def replay(orders, escrow, commands, actions=None):
    """orders: {id: dict(status, customer, courier)}; escrow: {id: dict(state, cw, courier_wallet, value)}.

    commands: (seq, action, order_id, actor, roles, wallet, wallet_error, amount), distinct seq.
    Returns ({seq: (order_id, action, error)}, {order_id: (status, courier, escrow_state, courier_wallet)}).
    """
    orders = {k: dict(v) for k, v in orders.items()}
    escrow = {k: dict(v) for k, v in escrow.items() if k in orders}
    out = {}
    for seq, action, oid, actor, roles, wallet, werr, amount in sorted(commands):
        if actions and action not in actions:
            continue
        need = "courier" if action == "pick_up" else "customer"
        if need not in (roles or []):
            out[seq] = (oid, action, "Missing Authorization Header")
            continue
        if oid is None:
            out[seq] = (oid, action, "Missing order id.")
            continue
        out[seq] = (oid, action, _step(orders.get(oid), escrow.get(oid), action, actor, wallet, werr, amount))
    final = {k: (o["status"], o["courier"], escrow[k]["state"] if k in escrow else None,
                 escrow[k]["courier_wallet"] if k in escrow else None) for k, o in orders.items()}
    return out, final


def _step(o, e, action, actor, wallet, werr, amount):
    if action == "pay":
        if o is None:
            return "Invalid order id."
        if actor != o["customer"]:
            return "Missing Authorization Header"
        if e is not None:
            if werr is not None:
                return werr
            if e["state"] != "CREATED":
                return "Transfer already complete."
            if wallet is None or wallet.lower() != e["cw"].lower():
                return "Invalid customer account."
            if amount != e["value"]:
                return "Insufficient funds."
            e["state"] = "PAID"
        return None
    if action == "pick_up":
        if o is None or o["courier"] is not None:
            return "Invalid order id."
        if e is not None:
            if wallet is None or wallet == "":
                return "Missing address."
            if not WALLET.fullmatch(wallet):
                return "Invalid address."
            if e["state"] == "CREATED":
                return "Transfer not complete."
            if e["state"] in ("COURIER_ASSIGNED", "DELIVERED"):
                return "Invalid state:" + e["state"]
            e["state"] = "COURIER_ASSIGNED"
            e["courier_wallet"] = wallet
        o["status"] = "PENDING"
        o["courier"] = actor
        return None
    if o is None or o["courier"] is None:
        return "Invalid order id."
    if actor != o["customer"]:
        return "Missing Authorization Header"
    if e is not None:
        if werr is not None:
            return werr
        if e["state"] == "CREATED":
            return "Transfer not complete."
        if e["state"] == "PAID":
            return "Delivery not complete."
        if e["state"] == "DELIVERED":
            return "Delivery already complete."
        if wallet is None or wallet.lower() != e["cw"].lower():
            return "Invalid customer account."
        e["state"] = "DELIVERED"
    o["status"] = "COMPLETE"
    return None


def identity_requests(accounts, requests, sequential=False):
    """accounts: (email, credential, forename, surname, role); requests ordered by seq.

    With ``sequential`` every request sees the accounts left by earlier ones
    (the stream's rule); otherwise sign-ins and deletions see the stored
    accounts and sign-ups see stored emails plus earlier valid sign-ups.
    Returns {seq: error}.
    """
    stored = {fold(a[0]): a for a in accounts}
    current = dict(stored)
    taken = set(stored)
    removed = set()
    out = {}

    def blank(x):
        return x is None or x == ""

    for seq, route, fn, sn, em, pl, cr in sorted(requests, key=lambda r: r[0]):
        err = None
        if route.startswith("register"):
            for f, lab in [(fn, "forename"), (sn, "surname"), (em, "email"), (cr, "password")]:
                if blank(f):
                    err = f"Field {lab} is missing."
                    break
            if err is None and not EMAIL.match(em):
                err = "Invalid email."
            if err is None and (pl is None or pl < 8):
                err = "Invalid password."
            if err is None:
                k = fold(em)
                if sequential:
                    if k in current:
                        err = "Email already exists."
                    else:
                        current[k] = (em, cr, fn, sn, "customer" if route == "register_customer" else "courier")
                else:
                    if k in taken:
                        err = "Email already exists."
                    taken.add(k)
        elif route == "login":
            if blank(em):
                err = "Field email is missing."
            elif blank(cr):
                err = "Field password is missing."
            elif not EMAIL.match(em):
                err = "Invalid email."
            else:
                a = (current if sequential else stored).get(fold(em))
                if a is None or a[1] != cr:
                    err = "Invalid credentials."
        elif route == "delete":
            if sequential:
                if em is None or fold(em) not in current:
                    err = "Unknown user."
                else:
                    del current[fold(em)]
            else:
                if em is None or fold(em) not in stored or fold(em) in removed:
                    err = "Unknown user."
                else:
                    removed.add(fold(em))
        out[seq] = err
    return out
