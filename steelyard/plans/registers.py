"""Register and directory jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import registers as rg
from steelyard.plans.book import Book
from steelyard.plans.money import SALE_MONEY_CTES
from steelyard.plans.stock import FIFO_CTES

SALES_REGISTER_SQL = f"""WITH {SALE_MONEY_CTES}
SELECT s.sale_id, s.dealer_id, s.sales_person_id, s.sale_date, s.sale_invoice_no, s.payment_type,
       t.credit_days, t.credit_date, s.status, b.total_amount, b.amount_received, b.balance_due, b.payment_stat,
       d.name AS dealer_name, d.area, p.name AS sales_person_name
FROM sale_orders s JOIN dealer_master d USING (dealer_id) JOIN terms t USING (sale_id)
JOIN sale_bal b USING (sale_id) LEFT JOIN sales_staff p ON p.sales_person_id = s.sales_person_id"""

SALE_DETAIL_SQL = f"""WITH {FIFO_CTES}, {SALE_MONEY_CTES},
ranks AS (SELECT booking_item_id, ROW_NUMBER() OVER (PARTITION BY factory_id, product_id
                 ORDER BY received_date ASC NULLS LAST, booking_item_id) AS fifo_rank
          FROM booking_lots WHERE status = 'Available' AND booked_qty > 0),
items AS (SELECT l.sale_id, LIST({{'sale_item_id': l.sale_item_id, 'factory_id': l.factory_id, 'factory_name': f.name,
                                  'size_mm': l.size_mm, 'sale_qty': l.sale_qty, 'sale_rate': l.sale_rate,
                                  'line_total': t.line_total}} ORDER BY l.sale_item_id) AS items
          FROM lines_d l JOIN factory_master f USING (factory_id) LEFT JOIN line_tot t USING (sale_item_id)
          GROUP BY l.sale_id),
allocs AS (SELECT a.sale_id, LIST({{'sale_item_id': a.sale_item_id, 'booking_item_id': a.booking_item_id,
                                   'booking_id': a.booking_id, 'received_date': a.received_date,
                                   'purchase_rate': a.purchase_rate, 'allocated_qty': a.allocated_qty}}
                                  ORDER BY a.sale_item_id, r.fifo_rank) AS allocations
           FROM alloc a LEFT JOIN ranks r USING (booking_item_id) GROUP BY a.sale_id),
trucks AS (SELECT sale_id, LIST({{'dispatch_id': dispatch_id, 'truck_number': truck_number,
                                 'dispatch_date': dispatch_date, 'delivery_status': delivery_status,
                                 'delivered_date': delivered_date}} ORDER BY dispatch_id) AS dispatch
           FROM truck_dispatches GROUP BY sale_id),
pays AS (SELECT sale_id, LIST({{'payment_id': payment_id, 'payment_date': payment_date, 'amount': amount,
                               'payment_mode': payment_mode}} ORDER BY payment_date, payment_id) AS payments
         FROM dealer_receipts GROUP BY sale_id)
SELECT s.sale_id, d.name AS dealer_name, d.address AS dealer_address, s.status,
       COALESCE(i.items, []) AS items, COALESCE(a.allocations, []) AS allocations,
       COALESCE(t.dispatch, []) AS dispatch, COALESCE(p.payments, []) AS payments
FROM sale_orders s JOIN dealer_master d USING (dealer_id)
LEFT JOIN items i ON i.sale_id = s.sale_id LEFT JOIN allocs a ON a.sale_id = s.sale_id
LEFT JOIN trucks t ON t.sale_id = s.sale_id LEFT JOIN pays p ON p.sale_id = s.sale_id
"""

DISPATCH_BOARD_SQL = """
SELECT t.dispatch_id, t.sale_id, t.truck_number, t.dispatch_date, t.delivery_status, t.delivered_date,
       t.delivery_location, s.status AS sale_status, s.sale_invoice_no, d.name AS dealer_name, d.area
FROM truck_dispatches t JOIN sale_orders s USING (sale_id) JOIN dealer_master d ON d.dealer_id = s.dealer_id"""

SUPPLIER_PAYMENT_REGISTER_SQL = """
SELECT p.payment_id, p.factory_id, f.name AS factory_name, p.booking_id, p.amount, p.payment_date,
       p.payment_mode, p.reference_number
FROM supplier_payouts p JOIN factory_master f USING (factory_id)"""

DEALER_PAYMENT_REGISTER_SQL = """
SELECT r.payment_id, r.dealer_id, d.name AS dealer_name, r.sale_id, s.sale_invoice_no, r.amount,
       r.payment_date, r.payment_mode, r.reference_number
FROM dealer_receipts r JOIN dealer_master d USING (dealer_id) JOIN sale_orders s ON s.sale_id = r.sale_id"""

DEALER_DIRECTORY_SQL = """
SELECT d.dealer_id, d.name, d.area, d.sales_person_id, p.name AS sales_person_name
FROM dealer_master d LEFT JOIN sales_staff p USING (sales_person_id)"""

ASSIGNABLE_DEALERS_SQL = """
SELECT d.dealer_id, d.name, d.sales_person_id, p.name AS current_owner
FROM dealer_master d LEFT JOIN sales_staff p USING (sales_person_id)
WHERE d.sales_person_id IS DISTINCT FROM 7"""

SALESPERSON_ROSTER_SQL = """
SELECT p.sales_person_id, p.name, p.area,
       COALESCE(LIST({'dealer_id': d.dealer_id, 'name': d.name} ORDER BY d.name, d.dealer_id)
                FILTER (WHERE d.dealer_id IS NOT NULL), []) AS dealers,
       CAST(COUNT(d.dealer_id) AS INTEGER) AS dealer_count
FROM sales_staff p LEFT JOIN dealer_master d ON d.sales_person_id = p.sales_person_id
GROUP BY p.sales_person_id, p.name, p.area"""

BOOKING_DETAIL_SQL = """
SELECT b.booking_id, b.factory_id, f.name AS factory_name, b.booking_date, b.brand,
       COALESCE(LIST({'booking_item_id': l.booking_item_id, 'size_mm': pr.size_mm, 'booked_qty': l.booked_qty,
                      'purchase_rate': l.purchase_rate, 'status': l.status, 'received_date': l.received_date}
                     ORDER BY l.booking_item_id) FILTER (WHERE l.booking_item_id IS NOT NULL), []) AS items
FROM purchase_bookings b JOIN factory_master f USING (factory_id)
LEFT JOIN (booking_lots l JOIN bar_products pr USING (product_id)) ON l.booking_id = b.booking_id
GROUP BY b.booking_id, b.factory_id, f.name, b.booking_date, b.brand"""

SCOPE_SALES_SQL = """
SELECT u.user_id, u.role,
       CASE WHEN u.role = 'Sales' AND u.linked_sales_person_id IS NOT NULL
            THEN (SELECT COUNT(*) FROM sale_orders s WHERE s.sales_person_id = u.linked_sales_person_id)
            ELSE (SELECT COUNT(*) FROM sale_orders) END AS visible_sales
FROM app_users u"""

MASTER_LOOKUP_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY factory_id) AS INTEGER) AS row_no, factory_id, name, gst_number
FROM factory_master"""

USER_DIRECTORY_SQL = """
WITH lookups AS (SELECT DISTINCT UPPER(email) AS lookup_email FROM app_users)
SELECT k.lookup_email, u.user_id, u.name, u.email, u.role, u.linked_sales_person_id
FROM lookups k JOIN app_users u ON LOWER(u.email) = LOWER(k.lookup_email) WHERE u.is_active"""


def sales_register(spark: SparkSession, root: str) -> DataFrame:
    """Every sale of a known dealer with dealer, area, stored sales person and money status."""
    bk = Book(spark, root)
    return rg.sales_register(bk["sale_orders"], bk["dealer_master"], bk["sales_staff"], bk.credit_terms,
                             bk.sale_balances)


def sale_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with its dealer address, lines, the lots they drew from, trucks and receipts."""
    bk = Book(spark, root)
    register = rg.sales_register(bk["sale_orders"], bk["dealer_master"], bk["sales_staff"], bk.credit_terms,
                                 bk.sale_balances)
    return rg.sale_detail(register, bk["dealer_master"], bk["factory_master"], bk["sale_order_lines"],
                          bk.line_totals, bk.allocations, bk["truck_dispatches"],
                          bk["dealer_receipts"])


def booking_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each booking of a known factory with its lots and their bar sizes."""
    bk = Book(spark, root)
    return rg.booking_detail(bk["factory_master"], bk["bar_products"], bk["purchase_bookings"], bk["booking_lots"])


def dispatch_board(spark: SparkSession, root: str) -> DataFrame:
    """Every truck trip with its sale's status and invoice and the dealer's name and area."""
    bk = Book(spark, root)
    return rg.dispatch_board(bk["truck_dispatches"], bk["sale_orders"], bk["dealer_master"])


def supplier_payment_register(spark: SparkSession, root: str) -> DataFrame:
    """Supplier payments with the paid factory's name."""
    bk = Book(spark, root)
    return rg.supplier_payment_register(bk["supplier_payouts"], bk["factory_master"])


def dealer_payment_register(spark: SparkSession, root: str) -> DataFrame:
    """Dealer receipts with the receipt's dealer name and the sale's invoice number."""
    bk = Book(spark, root)
    return rg.dealer_payment_register(bk["dealer_receipts"], bk["dealer_master"], bk["sale_orders"])


def dealer_directory(spark: SparkSession, root: str) -> DataFrame:
    """All dealers with their sales person's name; unassigned dealers stay."""
    bk = Book(spark, root)
    return rg.dealer_directory(bk["dealer_master"], bk["sales_staff"])


def assignable_dealers(spark: SparkSession, root: str, person_id: int = 7) -> DataFrame:
    """Dealers that could join a person's roster, with their current owner."""
    bk = Book(spark, root)
    return rg.assignable_dealers(bk["dealer_master"], bk["sales_staff"], person_id)


def salesperson_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each sales person with the list and count of their dealers."""
    bk = Book(spark, root)
    return rg.salesperson_roster(bk["sales_staff"], bk["dealer_master"])


def scope_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per user, how many sales the role scope lets them see."""
    bk = Book(spark, root)
    return rg.scope_sales(bk["app_users"], bk["sale_orders"])


def master_lookup(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    """Factories in key order, or the ones whose id is given."""
    fm = Book(spark, root)["factory_master"]
    return rg.master_lookup(fm, "factory_id", ids).select("row_no", "factory_id", "name", "gst_number")
