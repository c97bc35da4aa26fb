"""Order placement run continuously over arriving order requests.

Each micro-batch is placed with the batch job's logic.  New order ids
continue from the largest id given out by earlier micro-batches (kept in a
small progress table), so ids stay distinct and increase with ``seq`` when
requests arrive in ``seq`` order.  Outputs are written per micro-batch
attempt and only committed attempts are read, so a retried micro-batch never
places a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.operators.ids import max_key
from storelytics.plans.orders import owner_wallet_of, place_orders
from storelytics.sources.tables import read_table
from storelytics.streaming.batch_sinks import commit_batch, new_attempt, read_batch_outputs, write_batch_output
from storelytics.streaming.sources import read_log_stream

VERDICTS = "seq long, order_id long, price double, error string"


def run_placement_stream(spark: SparkSession, store_dir: str, work_dir: str, escrow: bool = True,
                         requests_dir: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Run (or resume) placement until the request log is drained; returns ``work_dir``."""
    product = read_table(spark, store_dir, "product")
    orders = read_table(spark, store_dir, "store_order")
    owner_wallet = owner_wallet_of(read_table(spark, store_dir, "escrow")) if escrow else None
    stored_max = max_key(orders)

    def place_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        progress = read_batch_outputs(spark, work_dir, "id_progress", "last_id long", before_batch=batch_id)
        last = progress.agg(F.max("last_id")).first()[0]
        start = max(stored_max, int(last) if last is not None else 0)
        result = place_orders(batch, product, orders, owner_wallet, escrow, start_after=start)
        verdicts = result.verdicts.checkpoint()
        write_batch_output(verdicts, work_dir, "verdicts", batch_id, attempt)
        write_batch_output(result.orders, work_dir, "store_order", batch_id, attempt)
        write_batch_output(result.lines, work_dir, "order_line", batch_id, attempt)
        if escrow:
            write_batch_output(result.escrow.drop("seq"), work_dir, "escrow", batch_id, attempt)
        top = verdicts.agg(F.max("order_id")).first()[0]
        write_batch_output(spark.createDataFrame([(int(top) if top is not None else start,)], "last_id long"),
                           work_dir, "id_progress", batch_id, attempt)
        commit_batch(spark, work_dir, batch_id, attempt)

    requests = read_log_stream(spark, requests_dir or store_dir, "order_requests", max_files_per_trigger)
    query = (requests.writeStream.foreachBatch(place_batch)
             .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return work_dir


def placement_verdicts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Committed per-request verdicts of a placement stream's work folder."""
    return read_batch_outputs(spark, work_dir, "verdicts", VERDICTS).drop("batch_id")
