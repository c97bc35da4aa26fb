"""Sources and sinks: round trips keep every row and line number."""

import os

from conftest import sf_dir
from storelytics.sources import sinks
from storelytics.sources.tables import read_table
from storelytics.sources.uploads import read_catalog_files


def test_catalog_files_round_trip(spark, scratch_dir):
    lines = read_table(spark, sf_dir("sf0.01"), "catalog_lines").collect()
    files = {}
    for r in sorted(lines, key=lambda r: (r.batch_id, r.line_no)):
        files.setdefault(r.batch_id, []).append(r.value)
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    for b, values in files.items():
        with open(os.path.join(folder, b + ".csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(values) + "\n")
    # Small blocks force files to split across tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_catalog_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.batch_id[:-4], r.line_no, r.value) for r in got) == \
        sorted((r.batch_id, r.line_no, r.value) for r in lines)


def test_append_and_json_sink(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    sinks.table_append(spark.range(5), target)
    sinks.table_append(spark.range(5, 8), target)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == list(range(8))
    sinks.json_report_sink(spark.range(3), os.path.join(scratch_dir, "j"))
    assert spark.read.json(os.path.join(scratch_dir, "j")).count() == 3
