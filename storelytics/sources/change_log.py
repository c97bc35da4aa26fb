"""Row-level changes to the stored tables, committed run by run.

A run writes the rows that it adds, the new versions of rows that it changes and
the keys that it removes, each table in folders of its own, and then one commit
marker for all of them.  Stored rows that stay as they are are never copied.  Readers
lay the committed runs over the stored table; what an unfinished run left behind is never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics import schemas
from storelytics.sources.tables import read_table
from storelytics.streaming.batch_sinks import (
    commit_batch, committed_attempts, new_attempt, read_batch_outputs, write_batch_output)

# The column that tells the rows of a table apart, for tables whose rows can change or go.
KEYS = {"store_order": "id", "escrow": "order_id", "account": "id"}


@dataclass(frozen=True)
class Changes:
    """What one run does to a table; ``removed`` needs the key column only."""

    added: DataFrame | None = None
    changed: DataFrame | None = None
    removed: DataFrame | None = None


def _ddl(name: str, columns: list[str] | None = None) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TABLES[name] if not columns or f.name in columns)


def write_changes(spark: SparkSession, log_dir: str, tables: dict[str, Changes],
                  rejected: dict[str, DataFrame] | None = None) -> int:
    """Write one run's changes, and the inputs it refused, then commit them together; returns the run's number."""
    for name, changes in tables.items():
        if name not in KEYS and (changes.changed is not None or changes.removed is not None):
            raise ValueError(f"rows of {name} can only be added")
    run, attempt = (committed_attempts(spark, log_dir).agg(F.max("batch_id")).first()[0] or 0) + 1, new_attempt()
    for name, changes in tables.items():
        for kind in ("added", "changed"):
            rows = getattr(changes, kind)
            if rows is not None:
                write_batch_output(rows.select(schemas.TABLES[name].names), log_dir, f"{name}/{kind}", run, attempt)
        if changes.removed is not None:
            write_batch_output(changes.removed.select(KEYS[name]), log_dir, f"{name}/removed", run, attempt)
    for name, rows in (rejected or {}).items():
        write_batch_output(rows, log_dir, f"rejected/{name}", run, attempt)
    commit_batch(spark, log_dir, run, attempt)
    return run


def read_changes(spark: SparkSession, log_dir: str, name: str, kind: str) -> DataFrame:
    """Committed rows of one kind (``added``, ``changed`` or ``removed``), with the run's number as ``batch_id``."""
    columns = [KEYS[name]] if kind == "removed" else None
    return read_batch_outputs(spark, log_dir, f"{name}/{kind}", _ddl(name, columns))


def current_table(spark: SparkSession, store_dir: str, log_dir: str, name: str) -> DataFrame:
    """The stored table as all committed runs left it; of several changes to a row, the last run's counts."""
    stored, added = read_table(spark, store_dir, name), read_changes(spark, log_dir, name, "added")
    if name not in KEYS:
        return stored.unionByName(added.drop("batch_id"))
    key, columns = KEYS[name], F.struct(*stored.columns)
    written = added.unionByName(read_changes(spark, log_dir, name, "changed")).select(key, "batch_id", columns.alias("row"))
    removed = read_changes(spark, log_dir, name, "removed").select(key, "batch_id", F.lit(None).alias("row"))
    last = written.unionByName(removed).groupBy(key).agg(F.max_by("row", "batch_id").alias("row"))
    return stored.join(last, key, "left_anti").unionByName(last.where("row is not null").select("row.*"))
