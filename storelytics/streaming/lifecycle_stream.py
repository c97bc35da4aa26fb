"""Order lifecycle applied as commands arrive.

By default each micro-batch is judged by Spark's own operators.  The verdicts
written so far are then the saved state: they tell what each order has reached
and the last ``seq`` judged.  A long-running stream can keep its state in the
state store instead, as follows.

Commands are hashed by order id into a fixed number of buckets.  A
stateful processor handles a whole bucket per call and keeps each order's
state (status, courier, escrow state, courier wallet and the last applied
``seq``) in the RocksDB state store.  Orders are hashed further into pages, and
a map state entry holds the orders of one page, so a micro-batch costs one
Python call per bucket and two state calls per page, however many orders
it touches.  An order's stored state (orders and escrow
contracts) reaches the stream either by a join in each micro-batch or as
initial state loaded once at start-up.  Commands apply in ``seq``
order per order; a command whose ``seq`` was already applied is skipped, so
a repeated delivery of the log, in the same or a later micro-batch, is not
applied twice.  A command without an order id is keyed by its negated
``seq`` and judged once.

Verdicts stream into a Parquet folder, exactly once; every accepted command also records the order's new state, so
the final order and escrow tables are the stored tables overlaid with the
latest recorded state per order.
"""

from __future__ import annotations

import itertools
import json
import re
import sys
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from storelytics.plans.lifecycle import (INVALID_ORDER_ID, MISSING_AUTH, MISSING_ORDER_ID, REQUIRED_ROLE,
                                         judge_commands, lifecycle_state)
from storelytics.plans.reports import COMPLETE
from storelytics.session import ship_package
from storelytics.sources.tables import read_table
from storelytics.streaming.batch_sinks import publish_batch_output
from storelytics.streaming.sources import path_is_dir, read_log_stream

_WALLET = re.compile(r"(0x)?[0-9a-fA-F]{40}")

OUTPUT_SCHEMA = ("seq long, order_id long, action string, error string, prev_status string, "
                 "status string, courier string, escrow_state string, courier_wallet string")
# A page of orders: a JSON object from order id to the values of _STATE_FIELDS.
STATE_SCHEMA = "orders string"
_STATE_FIELDS = ["known", "status", "customer", "courier", "escrow_state", "customer_wallet",
                 "courier_wallet", "value", "last_seq"]


def _same_wallet(a, b) -> bool:
    return a is not None and b is not None and a.lower() == b.lower()


def apply_command(st: dict, cmd: dict) -> str | None:
    """Judge one command against an order's state and update the state.

    Returns the error message, or None when the command is accepted.
    """
    action = cmd["action"]
    roles = cmd["roles"]
    if roles is None or REQUIRED_ROLE[action] not in roles:
        return MISSING_AUTH
    if not st["known"]:
        return INVALID_ORDER_ID
    escrow = st["escrow_state"] is not None
    if action == "pay":
        if cmd["actor"] != st["customer"]:
            return MISSING_AUTH
        if escrow:
            if cmd["wallet_error"] is not None:
                return cmd["wallet_error"]
            if st["escrow_state"] != "CREATED":
                return "Transfer already complete."
            if not _same_wallet(cmd["wallet"], st["customer_wallet"]):
                return "Invalid customer account."
            if cmd["amount"] is None or cmd["amount"] != st["value"]:
                return "Insufficient funds."
            st["escrow_state"] = "PAID"
        return None
    if action == "pick_up":
        if st["courier"] is not None:
            return INVALID_ORDER_ID
        if escrow:
            wallet = cmd["wallet"]
            if wallet is None or wallet == "":
                return "Missing address."
            if not _WALLET.fullmatch(wallet):
                return "Invalid address."
            if st["escrow_state"] == "CREATED":
                return "Transfer not complete."
            if st["escrow_state"] in ("COURIER_ASSIGNED", "DELIVERED"):
                return "Invalid state:" + st["escrow_state"]
            st["escrow_state"] = "COURIER_ASSIGNED"
            st["courier_wallet"] = wallet
        st["status"] = "PENDING"
        st["courier"] = cmd["actor"]
        return None
    if st["courier"] is None:
        return INVALID_ORDER_ID
    if cmd["actor"] != st["customer"]:
        return MISSING_AUTH
    if escrow:
        if cmd["wallet_error"] is not None:
            return cmd["wallet_error"]
        state = st["escrow_state"]
        if state == "CREATED":
            return "Transfer not complete."
        if state == "PAID":
            return "Delivery not complete."
        if state == "DELIVERED":
            return "Delivery already complete."
        if not _same_wallet(cmd["wallet"], st["customer_wallet"]):
            return "Invalid customer account."
        st["escrow_state"] = "DELIVERED"
    st["status"] = "COMPLETE"
    return None


_OUT_COLUMNS = ["seq", "order_id", "action", "error", "prev_status", "status", "courier", "escrow_state",
                "courier_wallet"]
_CMD_FIELDS = ("action", "actor", "roles", "wallet", "wallet_error", "amount")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_BUCKETS = 1024
# Pages that all orders are hashed into; each lies in one bucket.
PAGES = 1 << 15

# What the processor reads of a command and of an order's stored state.
_START_COLUMNS = ["status", "customer", "courier", "escrow_state", "customer_wallet", "courier_wallet", "value"]
_INPUT_COLUMNS = ["order_id", "seq", *_CMD_FIELDS, "_page"]
_JOINED_COLUMNS = [*_INPUT_COLUMNS, *(f"_s_{c}" for c in _START_COLUMNS), "_s_known"]
_INITIAL_COLUMNS = ["order_id", *_START_COLUMNS, "_page"]


def _packed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Bucket and one JSON text per row, which Python reads many times faster than a row of as many columns."""
    return rows.select("_bucket", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("_row"))


def _unpacked(frame: pd.DataFrame) -> list[dict]:
    return json.loads(f"[{','.join(frame.iloc[:, 1])}]")


class OrderLifecycleProcessor(StatefulProcessor):
    """Applies one bucket's commands order by order, with their states kept in pages.

    With ``joined_start`` each command row carries its order's stored state
    (``_s_*`` columns, joined in every micro-batch), used the first time the
    order is seen; otherwise the stored state arrives once as initial state.
    """

    def __init__(self, joined_start: bool) -> None:
        self.joined_start = joined_start

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.orders = handle.getMapState("orders", "page int", STATE_SCHEMA)

    def _read_page(self, page: int) -> dict:
        stored = self.orders.getValue((page,))
        return json.loads(stored[0]) if stored is not None else {}

    def _write_page(self, page: int, orders: dict) -> None:
        self.orders.updateValue((page,), (json.dumps(orders),))

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        """Load the stored state of the bucket's orders when the query first starts."""
        rows = sorted(_unpacked(initialState), key=itemgetter("_page"))
        for page, group in itertools.groupby(rows, key=itemgetter("_page")):
            orders = self._read_page(page)
            for row in group:
                orders[str(row["order_id"])] = [True, *(row[c] for c in _START_COLUMNS), None]
            self._write_page(page, orders)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        commands = [command for frame in rows for command in _unpacked(frame)]
        for command in commands:
            command["_key"] = -command["seq"] if command["order_id"] is None else command["order_id"]
        commands.sort(key=itemgetter("_page", "_key", "seq"))
        out = []
        for page, in_page in itertools.groupby(commands, key=itemgetter("_page")):
            orders = self._read_page(page)
            for state_key, group in itertools.groupby(in_page, key=itemgetter("_key")):
                out.extend(self._apply_order(orders, state_key, list(group)))
            self._write_page(page, orders)
        if out:
            yield pd.DataFrame.from_records(out, columns=_OUT_COLUMNS)

    def _start_state(self, command: dict) -> dict:
        st = dict.fromkeys(_STATE_FIELDS)
        st["known"] = False
        if self.joined_start and command["_s_known"]:
            st.update({c: command[f"_s_{c}"] for c in _START_COLUMNS})
            st["known"] = True
        return st

    def _apply_order(self, orders: dict, state_key: int, commands: list[dict]) -> list:
        k = str(state_key)
        out = []
        stored = orders.get(k)
        if state_key < 0:
            if stored is not None:
                return out
            seq, action, roles = (commands[0][c] for c in ("seq", "action", "roles"))
            error = MISSING_AUTH if roles is None or REQUIRED_ROLE[action] not in roles else MISSING_ORDER_ID
            out.append((seq, None, action, error, None, None, None, None, None))
            orders[k] = [True, None, None, None, None, None, None, None, seq]
            return out
        st = dict(zip(_STATE_FIELDS, stored)) if stored is not None else self._start_state(commands[0])
        for cmd in commands:
            seq = cmd["seq"]
            if st["last_seq"] is not None and seq <= st["last_seq"]:
                continue
            prev = st["status"]
            error = apply_command(st, cmd)
            st["last_seq"] = seq
            if error is None:
                out.append((seq, state_key, cmd["action"], None, prev, st["status"], st["courier"],
                            st["escrow_state"], st["courier_wallet"]))
            else:
                out.append((seq, state_key, cmd["action"], error, None, None, None, None, None))
        orders[k] = [st[f] for f in _STATE_FIELDS]
        return out

    def close(self) -> None:
        pass


# The processor runs in Python processes that may not have this package
# installed; pickling this module by value makes it self-contained.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dealt(rows: DataFrame, key: Column, buckets: int) -> DataFrame:
    """Add the page of each row's order and the bucket that the page lies in."""
    return (rows.withColumn("_page", F.pmod(F.xxhash64(key), F.lit(PAGES)).cast("int"))
            .withColumn("_bucket", F.pmod("_page", F.lit(buckets)).cast("long")))


def lifecycle_verdict_stream(commands: DataFrame, state: DataFrame, buckets: int = DEFAULT_BUCKETS,
                             starting_state: str = "join") -> DataFrame:
    """Streaming verdicts of ``commands`` over the starting ``state``.

    ``starting_state`` says how an order's stored state reaches the stream:
    ``"join"`` joins each micro-batch's commands with the stored tables (no
    start-up cost; each micro-batch scans the stored state), ``"initial"``
    loads every stored order into the state store once, when the query first
    starts (start-up cost per stored order; micro-batches never read the
    stored tables again), which suits a long-running stream.  ``buckets`` and
    ``starting_state`` must stay the same when a query resumes.
    """
    spark = commands.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    keyed = _dealt(commands, F.coalesce("order_id", -F.col("seq")), buckets)
    if starting_state == "initial":
        initial = _packed(_dealt(state, F.col("order_id"), buckets), _INITIAL_COLUMNS).groupBy("_bucket")
        return (_packed(keyed, _INPUT_COLUMNS).groupBy("_bucket")
                .transformWithStateInPandas(statefulProcessor=OrderLifecycleProcessor(joined_start=False),
                                            outputStructType=OUTPUT_SCHEMA, outputMode="Append", timeMode="None",
                                            initialState=initial))
    if starting_state != "join":
        raise ValueError(f"starting_state must be 'join' or 'initial', not {starting_state!r}")
    start = state.select("order_id", *[F.col(c).alias(f"_s_{c}") for c in _START_COLUMNS],
                         F.lit(True).alias("_s_known"))
    joined = _packed(keyed.join(start, "order_id", "left"), _JOINED_COLUMNS)
    return (joined.groupBy("_bucket")
            .transformWithStateInPandas(statefulProcessor=OrderLifecycleProcessor(joined_start=True),
                                        outputStructType=OUTPUT_SCHEMA, outputMode="Append", timeMode="None"))


def run_lifecycle_stream(spark: SparkSession, store_dir: str, work_dir: str, escrow: bool = True,
                         commands_dir: str | None = None, max_files_per_trigger: int | None = None,
                         starting_state: str = "verdicts") -> str:
    """Run (or resume) the stream until the log is drained; returns the verdict folder.

    ``work_dir`` holds the checkpoint and the verdicts; calling again with the
    same folder and ``starting_state`` resumes from the saved progress and state.
    With ``"verdicts"`` each micro-batch reads the stored tables and the verdicts
    so far, which suits a log drained in a few large micro-batches; for the other
    values see :func:`lifecycle_verdict_stream`.
    """
    commands = read_log_stream(spark, commands_dir or store_dir, "order_commands", max_files_per_trigger)
    state = lifecycle_state(read_table(spark, store_dir, "store_order"),
                            read_table(spark, store_dir, "escrow") if escrow else None)
    out = f"{work_dir.rstrip('/')}/verdicts"
    if starting_state == "verdicts":
        writer = commands.writeStream.foreachBatch(
            lambda batch, batch_id: _judge_batch(batch, batch_id, state, work_dir))
    else:
        writer = (lifecycle_verdict_stream(commands, state, starting_state=starting_state).writeStream
                  .format("parquet").option("path", out).outputMode("append"))
    query = (writer.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def _judge_batch(batch: DataFrame, batch_id: int, state: DataFrame, work_dir: str) -> None:
    """Write a micro-batch's verdicts, unless an earlier try has done so."""
    out = f"{work_dir.rstrip('/')}/verdicts"
    if path_is_dir(batch.sparkSession, f"{out}/batch_id={batch_id}"):
        return
    earlier = batch.sparkSession.read.schema(OUTPUT_SCHEMA).parquet(out) if path_is_dir(batch.sparkSession, out) else None
    publish_batch_output(judge_commands(batch, state, earlier), work_dir, "verdicts", batch_id)


def late_commands(commands: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Commands of a drained log that the stream passed over, once each.

    The stream applies an order's commands by rising ``seq``.  One that arrives
    after a later command of its order gets no verdict there, and is told from a
    repeated delivery by having none at all.
    """
    return commands.join(verdicts.select("seq"), "seq", "left_anti").dropDuplicates(["seq"])


def final_state_from_verdicts(state: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Orders' status, courier, escrow state and courier wallet after the streamed commands."""
    latest = (verdicts.where(F.col("error").isNull() & F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.max_by(F.struct("status", "courier", "escrow_state", "courier_wallet"), "seq").alias("_l")))
    return (state.join(latest, "order_id", "left")
            .select("order_id", F.coalesce("_l.status", "status").alias("status"),
                    F.coalesce("_l.courier", "courier").alias("courier"),
                    F.coalesce("_l.escrow_state", "escrow_state").alias("escrow_state"),
                    F.when(F.col("_l").isNotNull(), F.col("_l.courier_wallet"))
                    .otherwise(F.col("courier_wallet")).alias("courier_wallet")))


def live_product_statistics(product: DataFrame, lines: DataFrame, orders: DataFrame,
                            verdicts: DataFrame) -> DataFrame:
    """Product statistics after the streamed commands, updated by deltas.

    Only accepted commands that move an order across COMPLETE change the
    report; their lines move between waiting and sold.  Stored orders and
    their moves are brought together first, so the order lines are read and shuffled once.
    """
    crossing = (verdicts.where(F.col("error").isNull() & F.col("order_id").isNotNull()
                               & ((F.col("prev_status") == COMPLETE) != (F.col("status") == COMPLETE)))
                .select("order_id", F.when(F.col("status") == COMPLETE, 1).otherwise(-1).alias("_dir")))
    complete = F.when(F.col("status") == COMPLETE, 1).otherwise(0)
    stored = orders.select(F.col("id").alias("order_id"), complete.alias("_sold"), F.lit(1).alias("_all"))
    weights = (stored.unionByName(crossing.select("order_id", F.col("_dir").alias("_sold"), F.lit(0).alias("_all")))
               .groupBy("order_id").agg(F.sum("_sold").alias("_sold"), F.sum("_all").alias("_all")))
    q = F.col("quantity").cast("bigint")
    units = (lines.select("order_id", "product_id", "quantity").join(weights.where("_all > 0"), "order_id")
             .groupBy("product_id").agg(F.sum(q * F.col("_sold")).alias("sold"),
                                        F.sum(q * (F.col("_all") - F.col("_sold"))).alias("waiting")))
    p = product.select(F.col("id").alias("product_id"), "name")
    return units.join(p, "product_id").groupBy("name").agg(F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting"))


def final_tables(orders: DataFrame, escrow: DataFrame | None,
                 verdicts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The store_order and escrow tables after the streamed commands."""
    latest = (verdicts.where(F.col("error").isNull() & F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.max_by(F.struct("status", "courier", "escrow_state", "courier_wallet"), "seq").alias("_l")))
    new_orders = (orders.join(latest.withColumnRenamed("order_id", "id"), "id", "left")
                  .select("id", F.coalesce("_l.status", "status").alias("status"), "created_at", "price",
                          "customer", F.coalesce("_l.courier", "courier").alias("courier")))
    new_escrow = None
    if escrow is not None:
        new_escrow = (escrow.join(latest, "order_id", "left")
                      .select("order_id", "customer_wallet", "owner_wallet",
                              F.when(F.col("_l").isNotNull(), F.col("_l.courier_wallet"))
                              .otherwise(F.col("courier_wallet")).alias("courier_wallet"),
                              "value", F.coalesce("_l.escrow_state", "state").alias("state")))
    return new_orders, new_escrow
