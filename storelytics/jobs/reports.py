"""Report and lookup jobs over a folder of store tables.

Each job takes ``(spark, store_dir)`` and returns its result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.plans import history, reports, search
from storelytics.sources import sinks
from storelytics.sources.tables import load_store


def product_statistics_report(spark: SparkSession, store_dir: str, out_path: str | None = None) -> DataFrame:
    """Units sold and waiting per product; optionally writes the JSON document."""
    s = load_store(spark, store_dir)
    result = reports.product_statistics(s.product, s.order_line, s.store_order)
    if out_path:
        sinks.write_json_document(reports.product_statistics_items(result), "name", out_path)
    return result


def category_statistics_report(spark: SparkSession, store_dir: str, out_path: str | None = None) -> DataFrame:
    """Every category ranked by completed units; optionally writes the JSON list."""
    s = load_store(spark, store_dir)
    result = reports.category_statistics(s.category, s.product_category, s.order_line, s.store_order)
    if out_path:
        sinks.write_json_document(reports.category_statistics_items(result), "rank", out_path)
    return result


def order_facts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order lines with their order's status and product's name."""
    s = load_store(spark, store_dir)
    return reports.order_facts(s.product, s.order_line, s.store_order)


def product_sold(spark: SparkSession, store_dir: str) -> DataFrame:
    """Units sold per product name over completed orders."""
    s = load_store(spark, store_dir)
    return reports.product_sold(s.product, s.order_line, s.store_order)


def product_waiting(spark: SparkSession, store_dir: str) -> DataFrame:
    """Units waiting per product name over orders not yet completed."""
    s = load_store(spark, store_dir)
    return reports.product_waiting(s.product, s.order_line, s.store_order)


def category_facts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Order lines fanned out to each category of their product."""
    s = load_store(spark, store_dir)
    return reports.category_facts(s.category, s.product_category, s.order_line, s.store_order)


def category_sold(spark: SparkSession, store_dir: str) -> DataFrame:
    """Units sold per category, a product counting in full in each of its categories."""
    s = load_store(spark, store_dir)
    return reports.category_sold(s.category, s.product_category, s.order_line, s.store_order)


def unsold_categories(spark: SparkSession, store_dir: str) -> DataFrame:
    """Categories with no units sold."""
    s = load_store(spark, store_dir)
    return reports.unsold_categories(s.category, s.product_category, s.order_line, s.store_order)


def catalog_pairs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Product-category pairs with names and price."""
    s = load_store(spark, store_dir)
    return search.catalog_pairs(s.product, s.product_category, s.category)


def product_category_lists(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each linked product's sorted, distinct category names."""
    s = load_store(spark, store_dir)
    return search.product_category_lists(s.product_category, s.category)


def catalog_like_filter(spark: SparkSession, store_dir: str, name: str = "", category: str = "") -> DataFrame:
    """Distinct product-category pairs matching the search terms."""
    s = load_store(spark, store_dir)
    return search.catalog_like_filter(s.product, s.product_category, s.category, name, category)


def product_search(spark: SparkSession, store_dir: str, name: str = "", category: str = "") -> DataFrame:
    """Products matching the search terms, each with all its categories."""
    s = load_store(spark, store_dir)
    return search.product_search(s.product, s.product_category, s.category, name, category)


def search_facets(spark: SparkSession, store_dir: str, name: str = "", category: str = "") -> DataFrame:
    """Distinct product and category names among the matching pairs."""
    s = load_store(spark, store_dir)
    return search.search_facets(s.product, s.product_category, s.category, name, category)


def order_history(spark: SparkSession, store_dir: str, email: str | None = None) -> DataFrame:
    """Orders with their nested product lines; all customers unless ``email`` is given."""
    s = load_store(spark, store_dir)
    return history.order_history(s.store_order, s.order_line, s.product, s.product_category,
                                 s.category, email)


def delivery_queue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders still CREATED, paid or not, for couriers to pick up."""
    return history.delivery_queue(load_store(spark, store_dir).store_order)


def pickable_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """CREATED orders without courier whose escrow is paid."""
    s = load_store(spark, store_dir)
    return history.pickable_orders(s.store_order, s.escrow)


def customer_orders(spark: SparkSession, store_dir: str, email: str | None = None) -> DataFrame:
    """Stored orders of one customer, email matched ignoring case and accents."""
    return history.customer_orders(load_store(spark, store_dir).store_order, email)


def orders_by_completion(spark: SparkSession, store_dir: str, complete: bool = True) -> DataFrame:
    """Completed orders, or (``complete=False``) all the others."""
    return reports.orders_by_completion(load_store(spark, store_dir).store_order, complete)
