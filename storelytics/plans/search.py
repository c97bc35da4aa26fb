"""Catalog search: product-category pairs, term matching and facets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.text import term_matches


def catalog_pairs(product: DataFrame, links: DataFrame, category: DataFrame) -> DataFrame:
    """Product-category pairs through the bridge; a stored pair twice gives two rows."""
    p = product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price")
    c = category.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (links.select("product_id", "category_id").join(c, "category_id").join(p, "product_id")
            .select("product_id", "product_name", "price", "category_id", "category_name"))


def product_category_lists(links: DataFrame, category: DataFrame) -> DataFrame:
    """Each linked product's distinct category names, sorted by code point."""
    c = category.select(F.col("id").alias("category_id"), "name")
    return (links.select("product_id", "category_id").join(c, "category_id")
            .groupBy("product_id")
            .agg(F.array_sort(F.collect_set("name")).alias("categories")))


def catalog_like_filter(product: DataFrame, links: DataFrame, category: DataFrame,
                        name: str = "", category_term: str = "") -> DataFrame:
    """Distinct (product, category) pairs whose names match both terms."""
    pairs = catalog_pairs(product, links, category)
    return (pairs.where(term_matches("product_name", name) & term_matches("category_name", category_term))
            .select("product_id", "product_name", "category_id", "category_name")
            .dropDuplicates(["product_id", "category_id"]))


def product_search(product: DataFrame, links: DataFrame, category: DataFrame,
                   name: str = "", category_term: str = "") -> DataFrame:
    """Products with a matching pair, each listed with all its categories."""
    matched = (catalog_pairs(product, links, category)
               .where(term_matches("product_name", name) & term_matches("category_name", category_term))
               .select(F.col("product_id").alias("id")))
    lists = product_category_lists(links, category).withColumnRenamed("product_id", "id")
    return (product.join(matched, "id", "left_semi").join(lists, "id")
            .select("id", "name", "price", "categories"))


def search_facets(product: DataFrame, links: DataFrame, category: DataFrame,
                  name: str = "", category_term: str = "") -> DataFrame:
    """Distinct product names and category names among the matching pairs."""
    matched = (catalog_pairs(product, links, category)
               .where(term_matches("product_name", name) & term_matches("category_name", category_term)))
    facets = matched.select(
        F.explode(F.array(F.struct(F.lit("product").alias("kind"), F.col("product_name").alias("name")),
                          F.struct(F.lit("category").alias("kind"), F.col("category_name").alias("name"))))
        .alias("f"))
    return facets.select("f.kind", "f.name").distinct()


CATALOG_PAIRS_SQL = """
SELECT pc.product_id, p.name AS product_name, p.price, pc.category_id, c.name AS category_name
FROM product_category pc JOIN product p ON p.id = pc.product_id JOIN category c ON c.id = pc.category_id
"""

PRODUCT_CATEGORY_LISTS_SQL = """
SELECT pc.product_id, LIST_SORT(LIST(DISTINCT c.name)) AS categories
FROM product_category pc JOIN category c ON c.id = pc.category_id GROUP BY pc.product_id
"""

CATALOG_LIKE_FILTER_ALL_SQL = """
SELECT DISTINCT pc.product_id, p.name AS product_name, pc.category_id, c.name AS category_name
FROM product_category pc JOIN product p ON p.id = pc.product_id JOIN category c ON c.id = pc.category_id
"""

PRODUCT_SEARCH_ALL_SQL = """
SELECT p.id, p.name, p.price, LIST_SORT(LIST(DISTINCT c.name)) AS categories
FROM product p JOIN product_category pc ON pc.product_id = p.id JOIN category c ON c.id = pc.category_id
GROUP BY p.id, p.name, p.price
"""

SEARCH_FACETS_ALL_SQL = """
SELECT DISTINCT 'product' AS kind, p.name AS name
FROM product_category pc JOIN product p ON p.id = pc.product_id JOIN category c ON c.id = pc.category_id
UNION
SELECT DISTINCT 'category' AS kind, c.name AS name
FROM product_category pc JOIN product p ON p.id = pc.product_id JOIN category c ON c.id = pc.category_id
"""
