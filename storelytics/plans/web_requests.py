"""Raw web requests decoded into the typed logs that the other jobs read.

A request's body is JSON text that anyone can send.  Bodies that are not a JSON
object are set aside with their text; every other request becomes one row, in
which unusable values are null and keep no other value from being read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions.validation import WALLET_PATTERN, first_error
from storelytics.operators.joins import left_join_nullable
from storelytics.plans.accounts import replay_account_requests
from storelytics.plans.lifecycle import INVALID_ORDER_ID, MISSING_AUTH, replay_lifecycle, role_missing

REGISTER_ROUTES = ("register_customer", "register_courier")
ACTIONS = {"pay": "pay", "pick_up_order": "pick_up", "delivered": "deliver"}
MISSING_KEYS, MISSING_PASSPHRASE, INVALID_CREDENTIALS = "Missing keys.", "Missing passphrase.", "Invalid credentials."
# Digits alone, with (Unicode) white space around.
DIGITS = r"(?U)\A\s*([0-9]+)\s*\z"


@dataclass(frozen=True)
class DecodedRequests:
    """Each request of the decoded routes is in one of the two."""

    rows: DataFrame
    unreadable: DataFrame  # seq, ts, route, actor, roles, body


def _value(parent: str | Column, key: str) -> Column:
    """The value under a top-level key: null only if the key is absent."""
    return F.try_variant_get(parent, f"$.{key}", "variant")


def _kind(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("ABSENT"))


def _text(value: Column) -> Column:
    """The value if it is text, else null."""
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _is_object(value: Column) -> Column:
    return _kind(value).startswith("OBJECT")


def _parsed(requests: DataFrame, routes: list[str]) -> DataFrame:
    return requests.where(F.col("route").isin(routes)).withColumn("v", F.try_parse_json("body"))


def _unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.where(~_is_object(F.col("v"))).select("seq", "ts", "route", "actor", "roles", "body")


def decode_account_requests(requests: DataFrame) -> DecodedRequests:
    """Sign-ups, sign-ins and deletions as account requests; a deletion needs no body."""
    parsed = _parsed(requests, [*REGISTER_ROUTES, "login", "delete"])
    deletes = F.col("route") == "delete"
    register = F.col("route").isin(list(REGISTER_ROUTES))
    password = _text(_value("v", "password"))
    rows = parsed.where(deletes | _is_object(F.col("v"))).select(
        "seq", "ts", "route",
        F.when(register, _text(_value("v", "forename"))).alias("forename"),
        F.when(register, _text(_value("v", "surname"))).alias("surname"),
        F.when(deletes, F.col("actor")).otherwise(_text(_value("v", "email"))).alias("email"),
        F.when(register, F.char_length(password)).alias("password_length"),
        F.when(~deletes, password).alias("credential"))
    return DecodedRequests(rows, _unreadable(parsed.where(~deletes)))


def _whole_number(value: Column) -> Column:
    """A whole number, also one written as 12.0 or as text; else null."""
    number, text = F.try_variant_get(value, "$", "double"), _text(value)
    return (F.when(_kind(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))
            .when(_kind(value) == "STRING", F.regexp_extract(text, DIGITS, 1).try_cast("bigint"))
            .when(_kind(value).startswith("DECIMAL") | (_kind(value) == "DOUBLE"),
                  F.when(number == F.rint(number), F.try_variant_get(value, "$", "bigint"))))


def _is_missing(value: Column) -> Column:
    return _kind(value).isin("ABSENT", "VOID") | F.coalesce(_text(value) == "", F.lit(False))


def decode_order_commands(requests: DataFrame, orders: DataFrame) -> DecodedRequests:
    """Payments, pick-ups and delivery confirmations as order commands.

    Payers and receivers send a wallet file, which is JSON text inside the body; its
    address becomes the command's wallet.  A payment carries the stored price of its order in cents.
    """
    parsed = _parsed(requests, list(ACTIONS))
    pick_up = F.col("route") == "pick_up_order"
    file_text = _text(_value("v", "keys"))
    file = F.try_parse_json(F.when(F.col("route") == "delivered", F.replace(file_text, F.lit("'"), F.lit('"')))
                            .otherwise(file_text))
    read = parsed.where(_is_object(F.col("v"))).withColumn("file", file)
    address = F.when(_is_object(F.col("file")), _text(_value("file", "address")))
    error = F.when(~pick_up, first_error(
        (_is_missing(_value("v", "keys")), F.lit(MISSING_KEYS)),
        (_is_missing(_value("v", "passphrase")), F.lit(MISSING_PASSPHRASE)),
        (~F.coalesce(address.rlike(WALLET_PATTERN), F.lit(False)), F.lit(INVALID_CREDENTIALS))))
    action = F.element_at(F.create_map(*(F.lit(text) for pair in ACTIONS.items() for text in pair)), F.col("route"))
    rows = read.select(
        "seq", "ts", action.alias("action"), _whole_number(_value("v", "id")).alias("order_id"),
        _value("v", "id").isNotNull().alias("id_given"), "actor", "roles",
        F.when(pick_up, _text(_value("v", "address")))
        .when(error.isNull(), F.concat(F.lit("0x"), F.lower(F.right(address, F.lit(40))))).alias("wallet"),
        error.alias("wallet_error"))
    prices = orders.groupBy(F.col("id").alias("order_id")).agg(
        (F.max("price") * 100).try_cast("bigint").alias("amount"))
    priced = left_join_nullable(rows, prices, ["order_id"]).select(
        *rows.columns, F.when(F.col("action") == "pay", F.col("amount")).alias("amount"))
    return DecodedRequests(priced, _unreadable(parsed))


@dataclass(frozen=True)
class WebReplay:
    """Outcome of a raw request log applied in arrival order."""

    responses: DataFrame   # seq, route, http_status, message
    account: DataFrame     # the tables as the log leaves them
    store_order: DataFrame
    escrow: DataFrame
    unreadable: DataFrame  # requests whose body is no JSON object, with their text


def replay_web_requests(requests: DataFrame, account: DataFrame, orders: DataFrame, escrow: DataFrame) -> WebReplay:
    """Decode, judge and apply every account and order request, and give each its response.

    An unreadable body counts as one without keys.  Account and order requests never change
    what the other kind reads, so the two run side by side.
    """
    unreadable = (decode_account_requests(requests).unreadable
                  .unionByName(_unreadable(_parsed(requests, list(ACTIONS)))))
    readable = requests.withColumn("body", F.when(_is_object(F.try_parse_json("body")), F.col("body"))
                                   .otherwise(F.lit("{}")))
    accounts = replay_account_requests(decode_account_requests(readable).rows, account)
    # A deletion's email is that of the signed-in user.
    signed_out = (F.col("route") == "delete") & F.col("email").isNull()
    answers = accounts.verdicts.select(
        "seq", "route", F.when(signed_out, F.lit(MISSING_AUTH)).otherwise(F.col("error")).alias("message"))

    commands = (decode_order_commands(readable, orders).rows
                .withColumn("roles", F.when(F.col("actor").isNotNull(), F.col("roles"))).checkpoint())
    # An id that is given but is no number names no order; it needs no state.
    nameless = F.col("id_given") & F.col("order_id").isNull()
    replay = replay_lifecycle(orders, escrow, commands.where(~nameless))
    refused = commands.where(nameless).select("seq", "action", F.when(role_missing(), F.lit(MISSING_AUTH))
                                              .otherwise(F.lit(INVALID_ORDER_ID)).alias("error"))
    judged = replay.verdicts.select("seq", "action", "error").unionByName(refused)
    route = F.element_at(F.create_map(*(F.lit(text) for name, action in ACTIONS.items() for text in (action, name))),
                         F.col("action"))
    answers = answers.unionByName(judged.select("seq", route.alias("route"), F.col("error").alias("message")))
    status = F.when(F.col("message").isNull(), 200).when(F.col("message") == MISSING_AUTH, 401).otherwise(400)
    return WebReplay(answers.select("seq", "route", status.alias("http_status"), "message"),
                     accounts.accounts, replay.orders, replay.escrow, unreadable)
