"""Trade ledger jobs: both sides numbered per factory, their totals and the running ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import ledger
from steelyard.plans.book import Book

TRADE_LEDGER_SQL = """
WITH buys AS (
  SELECT l.factory_id, 'purchase' AS side,
         CAST(ROW_NUMBER() OVER (PARTITION BY l.factory_id
              ORDER BY COALESCE(l.received_date, b.booking_date), l.booking_item_id) AS INTEGER) AS row_no,
         l.booking_item_id AS item_id, b.booking_date AS entry_date, p.size_mm, l.booked_qty AS qty,
         l.purchase_rate AS rate, CAST(NULL AS VARCHAR) AS customer_name, CAST(NULL AS VARCHAR) AS sale_invoice_no,
         CAST(NULL AS VARCHAR) AS purchase_invoice_no
  FROM booking_lots l JOIN purchase_bookings b USING (booking_id) JOIN bar_products p USING (product_id)),
ln AS (SELECT DISTINCT l.* FROM sale_order_lines l JOIN sale_orders s USING (sale_id) WHERE s.status <> 'Cancelled'),
sells AS (
  SELECT l.factory_id, 'sale' AS side,
         CAST(ROW_NUMBER() OVER (PARTITION BY l.factory_id ORDER BY s.sale_date, s.sale_id, l.sale_item_id)
              AS INTEGER) AS row_no,
         l.sale_item_id AS item_id, s.sale_date AS entry_date, p.size_mm, l.sale_qty AS qty, l.sale_rate AS rate,
         d.name AS customer_name, s.sale_invoice_no, l.purchase_invoice_no
  FROM ln l JOIN sale_orders s USING (sale_id) JOIN dealer_master d ON d.dealer_id = s.dealer_id
  JOIN bar_products p ON p.product_id = l.product_id)
SELECT * FROM buys UNION ALL SELECT * FROM sells
"""

TRADE_LEDGER_TOTALS_SQL = f"""
WITH tl AS ({TRADE_LEDGER_SQL})
SELECT factory_id,
       CAST(COALESCE(SUM(CASE WHEN side = 'purchase' THEN qty END), 0) AS DECIMAL(24,3)) AS booking_qty,
       CAST(COALESCE(SUM(CASE WHEN side = 'sale' THEN qty END), 0) AS DECIMAL(24,3)) AS sale_qty,
       CAST(COALESCE(SUM(CASE WHEN side = 'purchase' THEN qty END), 0)
            - COALESCE(SUM(CASE WHEN side = 'sale' THEN qty END), 0) AS DECIMAL(24,3)) AS balance
FROM tl GROUP BY factory_id
"""


def _ledger(bk: Book, running: bool = False) -> DataFrame:
    return ledger.trade_ledger(bk["purchase_bookings"], bk["bar_products"], bk["booking_lots"],
                               bk["sale_orders"], bk["sale_order_lines"], bk["dealer_master"],
                               running=running)


def trade_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per factory, purchase lots in arrival order beside live sale lines in date order, numbered."""
    return _ledger(Book(spark, root))


def trade_ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per factory purchased and sold quantity and their difference."""
    return ledger.trade_ledger_totals(_ledger(Book(spark, root)))


def running_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each factory's lots and lines merged into one ledger with a running stock balance."""
    return ledger.running_ledger(_ledger(Book(spark, root), running=True))
