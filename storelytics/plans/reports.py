"""Owner's sales reports and the fact tables behind them.

Both reports aggregate before they fan out: order lines are summed per
product first (map-side partial aggregation absorbs hot products), and only
the per-product totals meet the product and category tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPLETE = "COMPLETE"


def orders_by_completion(orders: DataFrame, complete: bool) -> DataFrame:
    """Completed orders (``status = 'COMPLETE'``), or all the others."""
    is_complete = F.col("status") == COMPLETE
    return orders.where(is_complete if complete else ~is_complete)


def order_facts(product: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with their order's status and their product's name."""
    o = orders.select(F.col("id").alias("order_id"), "status")
    p = product.select(F.col("id").alias("product_id"), "name")
    return (lines.join(o, "order_id").join(p, "product_id")
            .select("order_id", "line_no", "product_id", "name", "quantity", "status"))


def _units_per_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(product_id, sold, waiting) over lines whose order exists."""
    o = orders.select(F.col("id").alias("order_id"), "status")
    done = F.col("status") == COMPLETE
    q = F.col("quantity").cast("bigint")
    return (lines.select("order_id", "product_id", "quantity").join(o, "order_id")
            .groupBy("product_id")
            .agg(F.sum(F.when(done, q).otherwise(0)).alias("sold"),
                 F.sum(F.when(done, 0).otherwise(q)).alias("waiting")))


def _units(lines: DataFrame, orders: DataFrame, complete: bool, name: str) -> DataFrame:
    """Positive units per product over completed orders or the others; only those orders are read."""
    o = orders_by_completion(orders, complete).select(F.col("id").alias("order_id"))
    return (lines.select("order_id", "product_id", "quantity").join(o, "order_id")
            .groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias(name)).where(F.col(name) > 0))


def _units_per_name(product: DataFrame, units: DataFrame, name: str) -> DataFrame:
    p = product.select(F.col("id").alias("product_id"), "name")
    return units.join(p, "product_id").groupBy("name").agg(F.sum(name).alias(name))


def product_statistics(product: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold and waiting per product name; never-ordered products omitted.

    One pass over the lines with two conditional sums replaces the separate
    sold and waiting queries and their outer join.
    """
    per_product = _units_per_product(lines, orders)
    p = product.select(F.col("id").alias("product_id"), "name")
    return (per_product.join(p, "product_id")
            .groupBy("name")
            .agg(F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting")))


def product_sold(product: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per product name over completed orders, where positive."""
    return _units_per_name(product, _units(lines, orders, True, "sold"), "sold")


def product_waiting(product: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Units in orders not yet completed per product name, where positive."""
    return _units_per_name(product, _units(lines, orders, False, "waiting"), "waiting")


def merge_sold_waiting(sold: DataFrame, waiting: DataFrame) -> DataFrame:
    """Full outer join of the sold and waiting totals on name, gaps as 0."""
    return (sold.join(waiting, "name", "full")
            .select("name", F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
                    F.coalesce("waiting", F.lit(0)).cast("bigint").alias("waiting")))


def category_facts(category: DataFrame, links: DataFrame, lines: DataFrame,
                   orders: DataFrame) -> DataFrame:
    """Order lines fanned out to each category link of their product."""
    o = orders.select(F.col("id").alias("order_id"), "status")
    c = category.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (lines.join(o, "order_id")
            .join(links.select("product_id", "category_id"), "product_id")
            .join(c, "category_id")
            .select("category_name", "order_id", "line_no", "product_id", "quantity", "status"))


def _sold_per_category(links: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(category_id, sold) for categories with completed lines.

    Completed units are summed per product before they meet the bridge, so
    the fan-out multiplies per-product totals rather than order lines.
    """
    sold = _units(lines, orders, True, "sold")
    return (links.select("product_id", "category_id").join(sold, "product_id")
            .groupBy("category_id").agg(F.sum("sold").alias("sold")))


def category_sold(category: DataFrame, links: DataFrame, lines: DataFrame,
                  orders: DataFrame) -> DataFrame:
    """Units sold per category; a product counts in full in each category."""
    c = category.select(F.col("id").alias("category_id"), "name")
    return _sold_per_category(links, lines, orders).join(c, "category_id").select("name", "sold")


def all_category_totals(category: DataFrame, links: DataFrame, lines: DataFrame,
                        orders: DataFrame) -> DataFrame:
    """Every category with its completed units, 0 when it sold nothing."""
    c = category.select(F.col("id").alias("category_id"), "name")
    return (c.join(_sold_per_category(links, lines, orders), "category_id", "left")
            .select("name", F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold")))


def rank_categories(totals: DataFrame) -> DataFrame:
    """Rank categories by units sold descending, then name ascending.

    The window is global, which is sound because the input has one row per
    category: the category dimension, not the order data.
    """
    w = Window.orderBy(F.col("sold").desc(), F.col("name").asc())
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), "name", "sold")


def category_statistics(category: DataFrame, links: DataFrame, lines: DataFrame,
                        orders: DataFrame) -> DataFrame:
    """Every category in rank order with its completed units."""
    return rank_categories(all_category_totals(category, links, lines, orders))


def unsold_categories(category: DataFrame, links: DataFrame, lines: DataFrame,
                      orders: DataFrame) -> DataFrame:
    """Categories with no completed units sold."""
    c = category.select(F.col("id").alias("category_id"), "name")
    return c.join(_sold_per_category(links, lines, orders), "category_id", "left_anti").select("name")


def ordered_products(sold: DataFrame, waiting: DataFrame) -> DataFrame:
    """Distinct union of the names in the sold and waiting totals."""
    return sold.select("name").unionByName(waiting.select("name")).distinct()


def product_statistics_items(report: DataFrame) -> DataFrame:
    """One JSON object per product row, keyed by name, for the statistics document."""
    return report.select("name", F.to_json(F.struct("name", "sold", "waiting")).alias("json"))


def category_statistics_items(ranked: DataFrame) -> DataFrame:
    """One JSON string per category, keyed by rank, for the statistics document."""
    return ranked.select("rank", F.to_json(F.array("name")).substr(F.lit(2), F.length(F.to_json(F.array("name"))) - 2)
                         .alias("json"))


PRODUCT_STATISTICS_SQL = """
SELECT p.name AS name,
       SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END)::BIGINT AS sold,
       SUM(CASE WHEN o.status = 'COMPLETE' THEN 0 ELSE l.quantity END)::BIGINT AS waiting
FROM order_line l JOIN store_order o ON o.id = l.order_id JOIN product p ON p.id = l.product_id
GROUP BY p.name
"""

CATEGORY_STATISTICS_SQL = """
WITH sold AS (
  SELECT pc.category_id, SUM(l.quantity)::BIGINT AS sold
  FROM order_line l JOIN store_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_category pc ON pc.product_id = l.product_id
  GROUP BY pc.category_id)
SELECT (ROW_NUMBER() OVER (ORDER BY COALESCE(s.sold, 0) DESC, c.name ASC))::INT AS rank,
       c.name AS name, COALESCE(s.sold, 0)::BIGINT AS sold
FROM category c LEFT JOIN sold s ON s.category_id = c.id
"""

ORDER_FACTS_SQL = """
SELECT l.order_id, l.line_no, l.product_id, p.name, l.quantity, o.status
FROM order_line l JOIN store_order o ON o.id = l.order_id JOIN product p ON p.id = l.product_id
"""

CATEGORY_FACTS_SQL = """
SELECT c.name AS category_name, l.order_id, l.line_no, l.product_id, l.quantity, o.status
FROM order_line l JOIN store_order o ON o.id = l.order_id
JOIN product_category pc ON pc.product_id = l.product_id JOIN category c ON c.id = pc.category_id
"""

PRODUCT_SOLD_SQL = """
SELECT p.name, SUM(l.quantity)::BIGINT AS sold
FROM order_line l JOIN store_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
JOIN product p ON p.id = l.product_id GROUP BY p.name
"""

PRODUCT_WAITING_SQL = """
SELECT p.name, SUM(l.quantity)::BIGINT AS waiting
FROM order_line l JOIN store_order o ON o.id = l.order_id AND o.status <> 'COMPLETE'
JOIN product p ON p.id = l.product_id GROUP BY p.name
"""

CATEGORY_SOLD_SQL = """
SELECT c.name, SUM(l.quantity)::BIGINT AS sold
FROM order_line l JOIN store_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
JOIN product_category pc ON pc.product_id = l.product_id JOIN category c ON c.id = pc.category_id
GROUP BY c.id, c.name
"""

UNSOLD_CATEGORIES_SQL = """
SELECT c.name FROM category c WHERE c.id NOT IN (
  SELECT pc.category_id FROM order_line l JOIN store_order o ON o.id = l.order_id AND o.status = 'COMPLETE'
  JOIN product_category pc ON pc.product_id = l.product_id)
"""
