"""The command line runs a job and writes its result."""

import os

from conftest import sf_dir
from storelytics.__main__ import JOBS, main
from storelytics.jobs import reports


def test_cli_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "queue")
    main(["delivery_queue", sf_dir("sf0.001"), "--output", out])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, reports.delivery_queue(spark, sf_dir("sf0.001")).collect()))


def test_cli_lists_every_job():
    assert len(JOBS) == len(set(JOBS.values())) == 74
