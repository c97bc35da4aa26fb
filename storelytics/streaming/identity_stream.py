"""Sign-ups, sign-ins and deletions applied as one stream in arrival order.

Requests are hashed by the account they address into a fixed number of
buckets; a stateful processor handles a bucket per call, applies each
account's requests in ``seq`` order and keeps the current account (or its
absence) per email in a map state entry between micro-batches: an accepted
sign-up creates the account, so a later sign-in with it succeeds and a later
sign-up of the email fails; an accepted deletion removes it again.

The state key is the email of the stored account the request matches
(ignoring case and accents), else the request's own email, in lower case and
without accents.  Requests without an email need no
state and are judged alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from storelytics.functions.text import plain_text_key, store_key
from storelytics.operators.ids import assign_increasing_ids, max_key
from storelytics.operators.joins import hashed
from storelytics.plans.accounts import (CREDENTIALS_INVALID, EMAIL_EXISTS, REGISTER_ROUTES, UNKNOWN_USER,
                                        request_static_error)
from storelytics.session import ship_package
from storelytics.sources.tables import read_table
from storelytics.streaming.batch_sinks import commit_batch, new_attempt, read_batch_outputs, write_batch_output
from storelytics.streaming.sources import read_log_stream

OUTPUT_SCHEMA = ("seq long, route string, error string, change string, email string, credential string, "
                 "forename string, surname string, role string")
STATE_SCHEMA = "present boolean, email string, credential string, forename string, surname string, role string"
ACCOUNT_CHANGES = ("seq long, change string, key string, id long, email string, credential string, "
                   "forename string, surname string, role string")


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_BUCKETS = 64
_ACCOUNT_FIELDS = ("email", "credential", "forename", "surname", "role")
# Columns handed to the processor, in this order.
_INPUT_COLUMNS = (["seq", "route", "email", "credential", "forename", "surname", "_static", "_key"]
                  + [f"_a_{c}" for c in _ACCOUNT_FIELDS] + ["_bucket"])
_OUT_COLUMNS = ["seq", "route", "error", "change", "email", "credential", "forename", "surname", "role"]


def apply_request(acct: dict | None, r: dict) -> tuple[dict | None, str | None, str | None, tuple]:
    """Judge one request against the current account of its email.

    Returns (account after the request, error, change, changed account fields).
    """
    route, error = r["route"], _none(r["_static"])
    change, fields = None, (None,) * 5
    if error is None:
        if route in REGISTER_ROUTES:
            if acct is not None:
                error = EMAIL_EXISTS
            else:
                acct = dict(email=r["email"], credential=r["credential"], forename=r["forename"],
                            surname=r["surname"], role=REGISTER_ROUTES[route])
                change = "add"
                fields = tuple(acct[f] for f in _ACCOUNT_FIELDS)
        elif route == "login":
            if acct is None or acct["credential"] != r["credential"]:
                error = CREDENTIALS_INVALID
        elif route == "delete":
            if acct is None:
                error = UNKNOWN_USER
            else:
                change = "remove"
                fields = (acct["email"], None, None, None, None)
                acct = None
    return acct, error, change, fields


class AccountRequestProcessor(StatefulProcessor):
    """Applies one bucket's requests email by email, with per-email map state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.accounts = handle.getMapState("accounts", "key string", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frames = list(rows)
        df = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        df.columns = _INPUT_COLUMNS
        df = df.sort_values(["_key", "seq"], kind="stable", na_position="first")
        # Plain row dicts and index ranges per email: no pandas object per email.
        records = df.to_dict("records")
        out = []
        start, n = 0, len(records)
        while start < n:
            email_key = _none(records[start]["_key"])
            end = start + 1
            if email_key is None:
                _, error, change, fields = apply_request(None, records[start])
                out.append((int(records[start]["seq"]), records[start]["route"], error, change) + fields)
                start = end
                continue
            while end < n and records[end]["_key"] == email_key:
                end += 1
            out.extend(self._apply_key(email_key, records[start:end]))
            start = end
        if out:
            yield pd.DataFrame.from_records(out, columns=_OUT_COLUMNS)

    def _apply_key(self, email_key: str, group: list[dict]) -> list:
        k = (email_key,)
        stored = self.accounts.getValue(k)
        if stored is not None:
            present, *values = stored
            acct = dict(zip(_ACCOUNT_FIELDS, values)) if present else None
        else:
            first = group[0]
            acct = None
            if _none(first["_a_email"]) is not None:
                acct = {f: _none(first[f"_a_{f}"]) for f in _ACCOUNT_FIELDS}
        out = []
        for r in group:
            acct, error, change, fields = apply_request(acct, r)
            out.append((int(r["seq"]), r["route"], error, change) + fields)
        if acct is None:
            self.accounts.updateValue(k, (False, None, None, None, None, None))
        else:
            self.accounts.updateValue(k, (True,) + tuple(acct[f] for f in _ACCOUNT_FIELDS))
        return out

    def close(self) -> None:
        pass


# The processor runs in Python processes that may not have this package
# installed; pickling this module by value makes it self-contained.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def identity_verdict_stream(requests: DataFrame, account: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streaming verdicts over the starting ``account`` table."""
    spark = requests.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    acc = account.select(store_key("email").alias("_ak"), *[F.col(c).alias(f"_a_{c}") for c in _ACCOUNT_FIELDS])
    email_key = plain_text_key(F.coalesce("_a_email", "email"))
    joined = (requests.withColumn("_static", request_static_error())
              .join(hashed(acc), store_key("email") == F.col("_ak"), "left")
              .withColumn("_key", email_key)
              .withColumn("_bucket", F.pmod(F.xxhash64(F.coalesce(email_key, F.col("seq").cast("string"))),
                                            F.lit(buckets)))
              .select(*_INPUT_COLUMNS))
    return (joined.groupBy("_bucket")
            .transformWithStateInPandas(statefulProcessor=AccountRequestProcessor(),
                                        outputStructType=OUTPUT_SCHEMA, outputMode="Append", timeMode="None"))


def run_identity_stream(spark: SparkSession, store_dir: str, work_dir: str, requests_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) until the request log is drained; returns ``work_dir``.

    Writes per micro-batch the verdicts and the account changes; new
    accounts get ids above every id given out before, in ``seq`` order.
    """
    account = read_table(spark, store_dir, "account")
    stored_max = max_key(account)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        batch = batch.checkpoint()
        write_batch_output(batch.select("seq", "route", "error"), work_dir, "verdicts", batch_id, attempt)
        earlier = read_batch_outputs(spark, work_dir, "account_changes", ACCOUNT_CHANGES, before_batch=batch_id)
        last = earlier.agg(F.max("id")).first()[0]
        start = max(stored_max, int(last) if last is not None else 0)
        adds = assign_increasing_ids(batch.where(F.col("change") == "add"), ["seq"], start)
        changes = (adds.select("seq", "change", F.lower("email").alias("key"), "id", "email", "credential",
                               "forename", "surname", "role")
                   .unionByName(batch.where(F.col("change") == "remove").select(
                       "seq", "change", F.lower("email").alias("key"), F.lit(None).cast("bigint").alias("id"),
                       "email", "credential", "forename", "surname", "role")))
        write_batch_output(changes, work_dir, "account_changes", batch_id, attempt)
        commit_batch(spark, work_dir, batch_id, attempt)

    requests = read_log_stream(spark, requests_dir or store_dir, "identity_requests", max_files_per_trigger)
    query = (identity_verdict_stream(requests, account).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return work_dir


def identity_verdicts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Committed per-request verdicts of an account stream's work folder."""
    return read_batch_outputs(spark, work_dir, "verdicts", "seq long, route string, error string").drop("batch_id")


def accounts_after_stream(spark: SparkSession, account: DataFrame, work_dir: str) -> DataFrame:
    """The account table after the streamed requests: stored accounts plus additions, minus removals.

    Per email the latest change wins, so an account deleted and registered
    again appears once, with its new id.
    """
    changes = read_batch_outputs(spark, work_dir, "account_changes", ACCOUNT_CHANGES).drop("batch_id")
    latest = changes.groupBy("key").agg(F.max_by(F.struct(*[c for c in changes.columns if c != "key"]), "seq")
                                        .alias("_c"))
    kept = account.join(latest, F.lower("email") == F.col("key"), "left_anti")
    added = latest.where(F.col("_c.change") == "add").select(
        F.col("_c.id").alias("id"), *[F.col(f"_c.{c}").alias(c) for c in ("email", "credential", "forename",
                                                                            "surname", "role")])
    return kept.unionByName(added)
