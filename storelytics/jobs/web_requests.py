"""Jobs that decode the raw web request log of a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.plans import web_requests
from storelytics.session import fresh_work_dir
from storelytics.sources.snapshots import write_committed_snapshot
from storelytics.sources.tables import read_table


def _write(spark: SparkSession, decoded: web_requests.DecodedRequests, name: str, out_dir: str | None) -> DataFrame:
    """The decoded rows; with ``out_dir``, also writes them and the unreadable requests together."""
    if out_dir:
        write_committed_snapshot(spark, {name: decoded.rows, "unreadable_requests": decoded.unreadable}, out_dir)
    return decoded.rows


def command_request_import(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order commands decoded from the payment, pick-up and delivery requests."""
    decoded = web_requests.decode_order_commands(read_table(spark, store_dir, "request_log"),
                                                 read_table(spark, store_dir, "store_order"))
    return _write(spark, decoded, "order_commands", out_dir)


def account_request_import(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account requests decoded from the sign-up, sign-in and deletion requests."""
    decoded = web_requests.decode_account_requests(read_table(spark, store_dir, "request_log"))
    return _write(spark, decoded, "identity_requests", out_dir)


def web_request_replay(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """The response to every raw web request, after applying them all in arrival order.

    Writes the responses, the account, order and escrow tables as the log leaves them and the unreadable
    requests as one committed snapshot: in ``out_dir``, or else in a new folder below the checkpoint root.
    """
    out_dir = out_dir or fresh_work_dir(spark, "web_request_replay")
    replay = web_requests.replay_web_requests(*(read_table(spark, store_dir, name)
                                                for name in ("request_log", "account", "store_order", "escrow")))
    write_committed_snapshot(spark, {
        "responses": replay.responses, "account": replay.account, "store_order": replay.store_order,
        "escrow": replay.escrow, "unreadable_requests": replay.unreadable}, out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/responses.parquet")
