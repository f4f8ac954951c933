"""Master data jobs that read the book directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import masters
from steelyard.plans.book import Book

MASTER_TABLES = ("factory_master", "sales_staff", "dealer_master", "app_users")

DEFAULT_PRODUCT_SQL = """
SELECT product_id, size_mm, unit FROM bar_products
ORDER BY CASE WHEN size_mm = 12 THEN 0 ELSE 1 END, product_id LIMIT 1"""

BACKFILL_SIZES_SQL = """
SELECT l.sale_item_id, l.product_id, COALESCE(l.size_mm, p.size_mm) AS size_mm,
       l.size_mm IS NULL AND p.size_mm IS NOT NULL AS filled
FROM (SELECT DISTINCT sale_item_id, product_id, size_mm FROM sale_order_lines) l
LEFT JOIN bar_products p USING (product_id)"""

TABLE_COUNTS_SQL = """
SELECT 'factory_master' AS table_name, COUNT(*) AS row_count FROM factory_master
UNION ALL SELECT 'sales_staff', COUNT(*) FROM sales_staff
UNION ALL SELECT 'dealer_master', COUNT(*) FROM dealer_master
UNION ALL SELECT 'app_users', COUNT(*) FROM app_users"""

RESOLVE_PRODUCTS_SQL = """
WITH sizes AS (SELECT DISTINCT size_mm FROM sale_order_lines WHERE size_mm IS NOT NULL),
ex AS (SELECT size_mm, MIN(product_id) AS pid FROM bar_products GROUP BY size_mm),
top AS (SELECT COALESCE(MAX(product_id), 0) AS t FROM bar_products),
s AS (SELECT s.size_mm, e.pid, s.size_mm IN (8, 10, 12, 16, 20, 25, 32) AS ok FROM sizes s LEFT JOIN ex e USING (size_mm))
SELECT size_mm, CASE WHEN ok THEN pid END AS product_id, FALSE AS created, NOT ok AS rejected
FROM s WHERE NOT ok OR pid IS NOT NULL
UNION ALL
SELECT size_mm, (SELECT t FROM top) + ROW_NUMBER() OVER (ORDER BY size_mm), TRUE, FALSE
FROM s WHERE ok AND pid IS NULL"""


def default_product(spark: SparkSession, root: str) -> DataFrame:
    """The product every lot and line defaults to: the 12 mm bar, else the lowest id."""
    return masters.default_product(Book(spark, root)["bar_products"])


def resolve_products(spark: SparkSession, root: str) -> DataFrame:
    """A product for each bar size used on sale lines, created when missing, rejected off-catalogue."""
    bk = Book(spark, root)
    return masters.resolve_products(bk["bar_products"], bk["sale_order_lines"].select("size_mm"))


def backfill_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Missing size labels on sale lines filled from each line's product."""
    bk = Book(spark, root)
    return masters.backfill_sizes(bk["sale_order_lines"], bk["bar_products"])


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the master tables after a load."""
    return masters.table_counts(Book(spark, root).t, MASTER_TABLES)
