"""Order lookups: status page, delivery queues and per-customer orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.text import store_key, utc_iso_text
from storelytics.plans.search import product_category_lists

PRODUCTS_TYPE = "array<struct<categories:array<string>,name:string,price:double,quantity:int>>"


def customer_orders(orders: DataFrame, email: str | None) -> DataFrame:
    """Orders whose customer equals ``email`` ignoring case and accents."""
    if not email:
        return orders.where(F.lit(False))
    return orders.where(store_key("customer") == store_key(F.lit(email)))


def delivery_queue(orders: DataFrame) -> DataFrame:
    """Orders still in status CREATED, paid or not: (id, email)."""
    return orders.where(F.col("status") == "CREATED").select("id", F.col("customer").alias("email"))


def pickable_orders(orders: DataFrame, escrow: DataFrame) -> DataFrame:
    """CREATED orders without courier whose escrow has been paid."""
    paid = escrow.where(F.col("state") == "PAID").select(F.col("order_id").alias("id"))
    return (orders.where((F.col("status") == "CREATED") & F.col("courier").isNull())
            .join(paid, "id", "left_semi").select("id", F.col("customer").alias("email")))


def order_history(orders: DataFrame, lines: DataFrame, product: DataFrame, links: DataFrame,
                  category: DataFrame, email: str | None = None) -> DataFrame:
    """Each order with its nested product lines in line order.

    ``products`` is ``array<struct<categories, name, price, quantity>>``;
    orders without lines get an empty array.
    """
    if email is not None:
        orders = customer_orders(orders, email)
    lists = product_category_lists(links, category)
    p = product.select(F.col("id").alias("product_id"), "name", "price")
    order_lines = lines.select("order_id", "line_no", "product_id", "quantity")
    if email is not None:
        # Only the chosen customer's lines are priced and nested.
        order_lines = order_lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    items = (order_lines
             .join(p, "product_id")
             .join(lists, "product_id", "left")
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "line_no",
                 F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                 "name", "price", "quantity"))).alias("items")))
    products = F.coalesce(
        F.transform("items", lambda s: F.struct(
            s["categories"].alias("categories"), s["name"].alias("name"),
            s["price"].alias("price"), s["quantity"].alias("quantity"))),
        F.array().cast(PRODUCTS_TYPE))
    return (orders.join(items, orders["id"] == items["order_id"], "left")
            .select(orders["id"].alias("order_id"), "customer", products.alias("products"),
                    orders["price"], "status",
                    utc_iso_text("created_at").alias("timestamp")))


DELIVERY_QUEUE_SQL = "SELECT id, customer AS email FROM store_order WHERE status = 'CREATED'"

PICKABLE_ORDERS_SQL = """
SELECT o.id, o.customer AS email FROM store_order o
WHERE o.status = 'CREATED' AND o.courier IS NULL
  AND o.id IN (SELECT order_id FROM escrow WHERE state = 'PAID')
"""
