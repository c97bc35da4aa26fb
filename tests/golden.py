"""A tiny hand-built store with hand-derived answers, plus a few odd rows.

All emails, credentials and wallet addresses here are made up for the tests.
"""

import datetime as dt

from storelytics import schemas
from storelytics.sources.tables import Store

UTC = dt.timezone.utc
OWNER = "0x" + "ab" * 20
ONE = "0x" + "11" * 20
TWO = "0x" + "22" * 20
COURIER = "0x" + "cc" * 20


def golden_store(spark) -> Store:
    product = spark.createDataFrame([(1, "Milk", 1.5), (2, "Bread", 2.25), (3, "Hammer", 19.99),
                                     (4, "Atlas, 2nd ed.", 30.0), (5, "Unlinked", 1.0)], schemas.PRODUCT)
    category = spark.createDataFrame([(1, "Food"), (2, "Drinks"), (3, "Tools"), (4, "Books"), (5, "Art"),
                                      (6, "Empty")], schemas.CATEGORY)
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 3), (4, 4), (4, 5)], schemas.PRODUCT_CATEGORY)
    t = dt.datetime(2025, 3, 1, 12, 0, 5, tzinfo=UTC)
    orders = spark.createDataFrame([
        (1, "COMPLETE", t, 6.75, "one@shop.com", "c@fleet.zx"),
        (2, "PENDING", t, 19.99, "one@shop.com", "c@fleet.zx"),
        (3, "CREATED", t, 6.0, "two@shop.com", None),
        (4, "CREATED", t, 0.0, "two@shop.com", None),  # an order whose lines were lost
    ], schemas.STORE_ORDER)
    lines = spark.createDataFrame([(1, 0, 1, 2), (1, 1, 2, 1), (1, 2, 1, 1), (2, 0, 3, 1), (3, 0, 1, 4)],
                                  schemas.ORDER_LINE)
    account = spark.createDataFrame([
        (1, "owner@store.zq", "k0", "Store", "Owner", "owner"),
        (2, "one@shop.com", "k1", "One", "Buyer", "customer"),
        (3, "c@fleet.zx", "k2", "Cee", "Courier", "courier"),
    ], schemas.ACCOUNT)
    escrow = spark.createDataFrame([
        (1, ONE, OWNER, COURIER, 675, "DELIVERED"),
        (2, ONE, OWNER, COURIER, 1998, "COURIER_ASSIGNED"),
        (3, TWO, OWNER, None, 600, "CREATED"),
    ], schemas.ESCROW)
    return Store(product=product, category=category, product_category=links, store_order=orders,
                 order_line=lines, account=account, escrow=escrow)
