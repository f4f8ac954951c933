"""Sales and dispatch dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import sales_reports as sr
from steelyard.plans.book import Book
from steelyard.plans.money import SALE_MONEY_CTES

SALES_BY_AREA_SQL = f"""WITH {SALE_MONEY_CTES}
SELECT d.area, CAST(COUNT(DISTINCT s.sale_id) AS INTEGER) AS orders,
       CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(24,2)) AS amount
FROM sale_orders s JOIN dealer_master d USING (dealer_id) LEFT JOIN sale_tot t USING (sale_id)
WHERE s.status <> 'Cancelled' AND s.sale_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'
GROUP BY d.area"""

SALES_BY_PERSON_SQL = f"""WITH {SALE_MONEY_CTES}
SELECT p.name AS sales_person, CAST(COUNT(DISTINCT s.sale_id) AS INTEGER) AS orders,
       CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(24,2)) AS amount
FROM sale_orders s LEFT JOIN sales_staff p USING (sales_person_id) LEFT JOIN sale_tot t USING (sale_id)
WHERE s.status <> 'Cancelled' AND s.sale_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'
GROUP BY p.name"""

SALES_BY_PAYMENT_TYPE_SQL = f"""WITH {SALE_MONEY_CTES}
SELECT s.payment_type, CAST(COUNT(DISTINCT s.sale_id) AS INTEGER) AS orders,
       CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(24,2)) AS amount
FROM sale_orders s LEFT JOIN sale_tot t USING (sale_id)
WHERE s.status <> 'Cancelled' AND s.sale_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'
GROUP BY s.payment_type"""

SALES_FUNNEL_SQL = f"""WITH {SALE_MONEY_CTES}
SELECT s.status, CAST(COUNT(DISTINCT s.sale_id) AS INTEGER) AS orders,
       CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(24,2)) AS amount
FROM sale_orders s LEFT JOIN sale_tot t USING (sale_id)
WHERE s.sale_date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'
GROUP BY s.status"""

MONTHLY_SALES_SQL = f"""WITH {SALE_MONEY_CTES}
SELECT strftime(s.sale_date, '%Y-%m') AS month, CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(24,2)) AS amount
FROM sale_orders s LEFT JOIN sale_tot t USING (sale_id)
WHERE s.status <> 'Cancelled' GROUP BY 1"""

SALE_STATUS_COUNTS_SQL = "SELECT status, CAST(COUNT(*) AS INTEGER) AS orders FROM sale_orders GROUP BY status"

DELIVERY_STATUS_COUNTS_SQL = """
SELECT delivery_status, CAST(COUNT(*) AS INTEGER) AS trucks FROM truck_dispatches GROUP BY delivery_status"""

DISPATCH_KPIS_SQL = """
SELECT CAST((SELECT COUNT(*) FROM sale_orders WHERE status = 'Pending') AS INTEGER) AS pending_orders,
       CAST((SELECT COUNT(*) FROM sale_orders WHERE status = 'Dispatched') AS INTEGER) AS dispatched_orders,
       CAST((SELECT COUNT(*) FROM sale_orders WHERE status = 'Delivered') AS INTEGER) AS delivered_orders,
       CAST((SELECT COUNT(*) FROM truck_dispatches WHERE delivery_status = 'In-Transit') AS INTEGER)
         AS trucks_in_transit"""


def sales_by_area(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Live sales in a date range per dealer area: order count and amount."""
    bk = Book(spark, root)
    return sr.sales_by_area(bk["sale_orders"], bk["dealer_master"], bk.sale_totals, start, end)


def sales_by_person(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Live sales in a date range per name of the sales person stored on the sale."""
    bk = Book(spark, root)
    return sr.sales_by_person(bk["sale_orders"], bk["sales_staff"], bk.sale_totals, start, end)


def sales_by_payment_type(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Live sales in a date range per payment type (Direct, Credit)."""
    bk = Book(spark, root)
    return sr.sales_by_payment_type(bk["sale_orders"], bk.sale_totals, start, end)


def sales_funnel(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """All sales in a date range per status, cancelled ones included."""
    bk = Book(spark, root)
    return sr.sales_funnel(bk["sale_orders"], bk.sale_totals, start, end)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Live sales amount per calendar month over all dates."""
    bk = Book(spark, root)
    return sr.monthly_sales(bk["sale_orders"], bk.sale_totals)


def sale_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of sale orders per status."""
    return sr.sale_status_counts(Book(spark, root)["sale_orders"])


def delivery_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of truck trips per delivery status."""
    return sr.delivery_status_counts(Book(spark, root)["truck_dispatches"])


def dispatch_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline counts: pending, dispatched and delivered orders, trucks in transit."""
    bk = Book(spark, root)
    return sr.dispatch_kpis(bk["sale_orders"], bk["truck_dispatches"])
