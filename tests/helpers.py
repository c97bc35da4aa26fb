"""Shared test helpers: DuckDB over the Parquet tables and row normalisation."""

import glob
import os
import re
import unicodedata

import duckdb

WALLET = re.compile(r"(0x)?[0-9a-fA-F]{40}")
EMAIL = re.compile(r"\A[a-z\x2E-\x5F]+@[a-zA-Z0-9]+\.[a-z]{2,3}\n?\Z")


def duck(store_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(store_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def fold(text: str) -> str:
    """Case- and accent-blind comparison key (test-side stand-in for the collation)."""
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).casefold()
