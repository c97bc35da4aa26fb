"""Spark session defaults for the store jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting, and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the store jobs' defaults.

    On a cluster, size ``spark.sql.shuffle.partitions`` so that a shuffle
    partition of the largest table (order lines or commands) stays around
    128-256 MB, e.g. total shuffled bytes / 200 MB; adaptive execution then
    coalesces small partitions and splits skewed ones.  Keep
    ``spark.sql.files.maxPartitionBytes`` at 128-256 MB for the Parquet scans,
    and set ``spark.checkpoint.dir`` to a folder every executor can reach.
    """
    builder = SparkSession.builder.appName("storelytics")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def at_least_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Shuffle into ``number`` partitions or more in the jobs that run inside the ``with`` block."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(before), number)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it.  The
    cluster configuration names it; only a session that runs on one machine
    gets a new temporary folder where the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Pandas-backed stages import their functions on the executors.  The
    package is zipped once per session into the shared checkpoint folder and
    added with ``addPyFile``, as ``--py-files`` would, so jobs work however
    the application was launched.
    """
    import hashlib
    import io
    import os
    import zipfile

    if spark.conf.get("storelytics.shipped", "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    data = buf.getvalue()
    target = f"{checkpoint_root(spark)}/pyfiles/storelytics-{hashlib.sha1(data).hexdigest()[:12]}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, False)
        out.write(bytearray(data))
        out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set("storelytics.shipped", "true")
