"""Catalog upload against the sequential rules, plus edge cases."""

import pytest

import sequential_rules as ref
from storelytics import schemas


def _lines(spark, values, batch="b0"):
    return spark.createDataFrame([(batch, i, v) for i, v in enumerate(values)], schemas.CATALOG_LINES)


def _product(spark):
    return spark.createDataFrame([(1, "Milk", 1.5), (2, "Crème", 2.0)], schemas.PRODUCT)


def test_prices_beyond_doubles_are_refused(spark):
    """The lines are made up for the test."""
    from storelytics.functions.validation import parse_price
    raw = spark.createDataFrame([("1e999",), ("1e300",), (" 2.5 ",), ("0",)], "raw string")
    assert [r[0] for r in raw.select(parse_price(raw["raw"])).collect()] == [None, 1e300, 2.5, None]
