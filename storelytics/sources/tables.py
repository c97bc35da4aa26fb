"""Reading the store tables and logs from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part
files).  Columns are selected by name and cast to the declared schema, so
Catalyst prunes unused columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelytics import schemas


def table_path(store_dir: str, name: str) -> str:
    """Path of table ``name`` in a store folder."""
    return f"{store_dir.rstrip('/')}/{name}.parquet"


def _as_type(df: DataFrame, name: str, data_type) -> F.Column:
    col = F.col(name)
    if isinstance(data_type, T.TimestampType) and isinstance(df.schema[name].dataType, T.TimestampNTZType):
        # Stored times are UTC wall clock without a zone: read them as UTC
        # whatever the session's time zone.
        return F.make_timestamp(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
                                F.date_part(F.lit("SECOND"), col), F.lit("UTC"))
    return col.cast(data_type)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select([_as_type(df, f.name, f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """Read one store table or log by name."""
    df = spark.read.parquet(table_path(store_dir, name))
    return conform(df, schemas.TABLES[name])


@dataclass(frozen=True)
class Store:
    """The store's stored tables as DataFrames."""

    product: DataFrame
    category: DataFrame
    product_category: DataFrame
    store_order: DataFrame
    order_line: DataFrame
    account: DataFrame
    escrow: DataFrame


def load_store(spark: SparkSession, store_dir: str) -> Store:
    """All stored tables of a store folder."""
    return Store(**{name: read_table(spark, store_dir, name)
                    for name in ("product", "category", "product_category", "store_order",
                                 "order_line", "account", "escrow")})
