"""Reading corpus tables and keeping intermediate tables where every executor sees them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelytics.session import fresh_work_dir, ship_package
from storelytics.sources.tables import table_path

# Spark's setting to remove an execution's shuffle files at its end.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Table ``name`` of a corpus folder, with its own columns."""
    return spark.read.parquet(table_path(folder, name))


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, null texts as empty ones; other columns cannot clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later jobs then start from the written files: they neither repeat the
    work nor depend on the executors that did it, and its shuffle files are
    removed as soon as the table is written.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
             id_col: str = "doc_id") -> DataFrame:
    """``df.mapInPandas(function, schema)``, where ``id_col`` travels as text.

    Pandas turns whole numbers into floats where one of them is null, and floats
    cannot tell large ids apart.
    """
    fields = [T.StructField(f.name, T.StringType() if f.name == id_col else f.dataType)
              for f in T.StructType.fromDDL(schema)]
    kind = T.StructType.fromDDL(schema)[id_col].dataType
    return (df.withColumn(id_col, F.col(id_col).cast("string")).mapInPandas(function, T.StructType(fields))
            .withColumn(id_col, F.col(id_col).cast(kind)))


def text_keys(doc_id: str = "doc_id", text: str = "text") -> dict[str, Column]:
    """``doc`` and ``version``, which tell documents apart.

    A null id gets a number of its own, and the version, a hash of the whole
    text, tells texts under a repeated or missing id apart.
    """
    return {"doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)).cast("long")),
            "version": F.xxhash64(F.coalesce(F.col(text), F.lit("")))}


def edit_texts(docs: DataFrame, marks: DataFrame, edit: Callable[[str, list[tuple[int, int]]], str]) -> DataFrame:
    """``docs`` with all its columns, where marked texts are replaced by ``edit(text, marks)``.

    ``marks`` has ``doc, version`` and ``marks``, a list of pairs of positions.
    """
    names = docs.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column("row").flatten()
            columns[place] = pa.array(
                [text if pairs is None or text is None else edit(text, [tuple(pair.values()) for pair in pairs])
                 for text, pairs in zip(columns[place].to_pylist(), batch.column("marks").to_pylist())],
                columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    prepare_workers(docs.sparkSession)
    # One column holds the whole row, so no name can clash.
    rows = docs.select(F.struct("*").alias("row")).withColumns(text_keys("row.doc_id", "row.text"))
    return rows.join(marks, ["doc", "version"], "left").select("row", "marks").mapInArrow(run, docs.schema)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers."""
    ship_package(spark)
