"""Stock jobs: open lots, FIFO allocation, lot balances and the stock reports built on them.

Each ``*_SQL`` constant states the same result in plain SQL over the book's
tables (one view per table); the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import fifo, stock
from steelyard.plans.book import Book
from steelyard.sources.snapshots import batch_id_for, commit_snapshot, output_root, read_snapshot_table

# Open lots with their cumulative supply interval, live de-duplicated lines with
# their cumulative demand interval, and the overlap of the two per pool.
FIFO_CTES = """
lots_open AS (
  SELECT booking_item_id, booking_id, factory_id, product_id, booked_qty, received_date, purchase_rate,
         SUM(booked_qty) OVER (PARTITION BY factory_id, product_id
             ORDER BY received_date ASC NULLS LAST, booking_item_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
  FROM booking_lots WHERE status = 'Available' AND booked_qty > 0),
live_lines AS (
  SELECT DISTINCT l.* FROM sale_order_lines l JOIN sale_orders s USING (sale_id)
  WHERE s.status <> 'Cancelled'),
demand AS (
  SELECT sale_id, sale_item_id, factory_id, product_id, sale_qty,
         SUM(sale_qty) OVER (PARTITION BY factory_id, product_id ORDER BY sale_id, sale_item_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
  FROM live_lines WHERE sale_qty > 0),
alloc AS (
  SELECT d.sale_id, d.sale_item_id, o.booking_item_id, o.booking_id,
         CAST(LEAST(d.hi, o.hi) - GREATEST(d.hi - d.sale_qty, o.hi - o.booked_qty) AS DECIMAL(14,3))
           AS allocated_qty,
         o.received_date, o.purchase_rate
  FROM demand d JOIN lots_open o ON d.factory_id = o.factory_id AND d.product_id = o.product_id
   AND LEAST(d.hi, o.hi) > GREATEST(d.hi - d.sale_qty, o.hi - o.booked_qty)),
lot_bal AS (
  SELECT l.booking_item_id, l.booking_id, l.factory_id, l.product_id, l.booked_qty, l.purchase_rate,
         l.status AS stored_status, l.received_date, l.dispatched_date,
         CAST(COALESCE(a.used, 0) AS DECIMAL(24,3)) AS allocated_qty,
         CAST(l.booked_qty - COALESCE(a.used, 0) AS DECIMAL(24,3)) AS balance_qty,
         CASE WHEN l.booked_qty - COALESCE(a.used, 0) = 0 THEN 'Closed' ELSE l.status END AS status
  FROM booking_lots l LEFT JOIN (SELECT booking_item_id, SUM(allocated_qty) AS used FROM alloc
                                 GROUP BY booking_item_id) a USING (booking_item_id))
"""

AVAILABLE_LOTS_SQL = """
SELECT booking_item_id, factory_id, product_id, received_date, booked_qty AS balance_qty,
       CAST(ROW_NUMBER() OVER (PARTITION BY factory_id, product_id
            ORDER BY received_date ASC NULLS LAST, booking_item_id) AS INTEGER) AS fifo_rank
FROM booking_lots WHERE status = 'Available' AND booked_qty > 0
"""

FIFO_ALLOCATE_SQL = f"""
WITH {FIFO_CTES}
SELECT sale_item_id, booking_item_id, booking_id, allocated_qty, received_date, purchase_rate FROM alloc
"""

LOT_BALANCES_SQL = f"""
WITH {FIFO_CTES}
SELECT booking_item_id, factory_id, product_id, booked_qty, allocated_qty, balance_qty, status FROM lot_bal
"""

RESET_LOT_BALANCES_SQL = """
SELECT booking_item_id, booked_qty AS balance_qty,
       CASE WHEN status = 'Closed' THEN 'Available' ELSE status END AS status
FROM booking_lots
"""

SOLD_BY_SIZE_CTES = """
dispatched AS (SELECT DISTINCT sale_id FROM truck_dispatches),
sold AS (
  SELECT l.factory_id, l.size_mm, CAST(SUM(l.sale_qty) AS DECIMAL(24,3)) AS sold_qty,
         CAST(COALESCE(SUM(CASE WHEN d.sale_id IS NOT NULL THEN l.sale_qty END), 0) AS DECIMAL(24,3))
           AS under_loading_qty
  FROM live_lines l LEFT JOIN dispatched d USING (sale_id)
  GROUP BY l.factory_id, l.size_mm)
"""

SOLD_BY_SIZE_SQL = f"""
WITH {FIFO_CTES}, {SOLD_BY_SIZE_CTES}
SELECT factory_id, size_mm, sold_qty, under_loading_qty FROM sold
"""

_FACTORY_STOCK_CTES = """
lot_sums AS (
  SELECT factory_id, SUM(booked_qty) AS booked, SUM(balance_qty) AS balance,
         SUM(CASE WHEN stored_status IN ('Available', 'Under-Loading')
                  THEN CAST(balance_qty AS DECIMAL(14,3)) * purchase_rate END) AS pipeline
  FROM lot_bal GROUP BY factory_id),
sold_f AS (SELECT factory_id, SUM(sold_qty) AS sold, SUM(under_loading_qty) AS ul FROM sold GROUP BY factory_id)
"""

FACTORY_STOCK_VALUE_SQL = f"""
WITH {FIFO_CTES}, {SOLD_BY_SIZE_CTES}, {_FACTORY_STOCK_CTES}
SELECT f.factory_id, f.name AS factory_name,
       CAST(COALESCE(booked, 0) AS DECIMAL(24,3)) AS booked_qty,
       CAST(COALESCE(sold, 0) AS DECIMAL(24,3)) AS sold_qty,
       CAST(COALESCE(ul, 0) AS DECIMAL(24,3)) AS under_loading_qty,
       CAST(COALESCE(balance, 0) AS DECIMAL(24,3)) AS balance_qty,
       CAST(COALESCE(pipeline, 0) AS DECIMAL(38,5)) AS pipeline_value
FROM factory_master f LEFT JOIN lot_sums USING (factory_id) LEFT JOIN sold_f USING (factory_id)
"""

OPENING_STOCK_TOTALS_SQL = f"""
WITH {FIFO_CTES}, {SOLD_BY_SIZE_CTES}, {_FACTORY_STOCK_CTES},
per AS (
  SELECT COALESCE(booked, 0) AS booked_qty, COALESCE(balance, 0) AS balance_qty,
         COALESCE(sold, 0) AS sold_qty, COALESCE(ul, 0) AS under_loading_qty
  FROM factory_master f LEFT JOIN lot_sums USING (factory_id) LEFT JOIN sold_f USING (factory_id))
SELECT CAST(COALESCE(SUM(booked_qty), 0) AS DECIMAL(24,3)) AS booked_qty,
       CAST(COALESCE(SUM(balance_qty), 0) AS DECIMAL(24,3)) AS balance_qty,
       CAST(COALESCE(SUM(sold_qty), 0) AS DECIMAL(24,3)) AS sold_qty,
       CAST(COALESCE(SUM(under_loading_qty), 0) AS DECIMAL(24,3)) AS under_loading_qty
FROM per
"""

OPENING_STOCK_SQL = f"""
WITH {FIFO_CTES}, {SOLD_BY_SIZE_CTES}, {_FACTORY_STOCK_CTES},
sizes AS (
  SELECT factory_id,
         LIST({{'size_mm': size_mm, 'sold_qty': sold_qty, 'under_loading_qty': under_loading_qty}}
              ORDER BY COALESCE(size_mm, 999), size_mm NULLS FIRST) AS sizes
  FROM sold GROUP BY factory_id)
SELECT f.factory_id, f.name AS factory_name,
       CAST(COALESCE(booked, 0) AS DECIMAL(24,3)) AS booked_qty,
       CAST(COALESCE(balance, 0) AS DECIMAL(24,3)) AS balance_qty,
       CAST(COALESCE(sold, 0) AS DECIMAL(24,3)) AS sold_qty,
       CAST(COALESCE(ul, 0) AS DECIMAL(24,3)) AS under_loading_qty,
       COALESCE(z.sizes, []) AS sizes
FROM factory_master f LEFT JOIN lot_sums USING (factory_id) LEFT JOIN sold_f USING (factory_id)
LEFT JOIN sizes z USING (factory_id)
"""

LOT_LEDGER_SQL = f"""
WITH {FIFO_CTES},
rich AS (
  SELECT a.booking_item_id, a.sale_id, a.sale_item_id, s.sale_invoice_no, s.sale_date, d.name AS dealer_name,
         a.allocated_qty, l.sale_rate
  FROM alloc a JOIN (SELECT DISTINCT sale_item_id, sale_rate FROM sale_order_lines) l USING (sale_item_id)
  JOIN sale_orders s ON s.sale_id = a.sale_id LEFT JOIN dealer_master d ON d.dealer_id = s.dealer_id),
per_lot AS (
  SELECT booking_item_id,
         LIST({{'sale_item_id': sale_item_id, 'sale_id': sale_id, 'sale_invoice_no': sale_invoice_no,
                'sale_date': sale_date, 'dealer_name': dealer_name, 'allocated_qty': allocated_qty,
                'sale_rate': sale_rate}} ORDER BY sale_id, sale_item_id) AS allocations
  FROM rich GROUP BY booking_item_id)
SELECT b.booking_item_id, b.factory_id, f.name AS factory_name, b.booking_id, pb.booking_date, p.size_mm,
       b.booked_qty, b.purchase_rate, b.status, b.dispatched_date, b.received_date, b.balance_qty,
       COALESCE(x.allocations, []) AS allocations
FROM lot_bal b JOIN purchase_bookings pb ON pb.booking_id = b.booking_id
JOIN factory_master f ON f.factory_id = b.factory_id JOIN bar_products p ON p.product_id = b.product_id
LEFT JOIN per_lot x ON x.booking_item_id = b.booking_item_id
"""

STOCK_SUMMARY_SQL = f"""
WITH {FIFO_CTES}
SELECT f.factory_id, f.name AS factory_name,
       CAST(COALESCE(SUM(CASE WHEN b.status = 'Available' THEN b.balance_qty END), 0) AS DECIMAL(24,3))
         AS available_qty,
       CAST(COALESCE(SUM(CASE WHEN b.status IN ('Booked', 'Under-Loading', 'Available')
                              THEN b.balance_qty END), 0) AS DECIMAL(24,3)) AS total_balance
FROM lot_bal b JOIN factory_master f USING (factory_id)
GROUP BY f.factory_id, f.name
HAVING SUM(b.balance_qty) > 0
"""


def available_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots open for allocation, ranked oldest first within their pool."""
    return Book(spark, root).available_lots


def fifo_allocate(spark: SparkSession, root: str) -> DataFrame:
    """Every live sale line split over its pool's lots, oldest first (no admission test)."""
    bk = Book(spark, root)
    return fifo.fifo_allocate(bk["sale_order_lines"], bk["sale_orders"], bk["booking_lots"], keep=False)


def lot_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each lot's allocated quantity, balance and status after FIFO allocation."""
    return Book(spark, root).lot_balances.select(
        "booking_item_id", "factory_id", "product_id", "booked_qty", "allocated_qty", "balance_qty", "status")


def reset_lot_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every lot restored to its booked quantity, Closed lots reopened."""
    return fifo.reset_lot_balances(Book(spark, root)["booking_lots"])


def sold_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Live sold and dispatched quantity per factory and size label."""
    return Book(spark, root).sold_by_size


def _opening(bk: Book) -> DataFrame:
    return stock.opening_stock(bk["factory_master"], bk.lot_balances, bk.sold_by_size)


def opening_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every factory's booked, sold, dispatched and remaining quantity, sold side by size."""
    return _opening(Book(spark, root))


def opening_stock_totals(spark: SparkSession, root: str) -> DataFrame:
    """Grand totals of the opening-stock measures."""
    return stock.opening_stock_totals(_opening(Book(spark, root)))


def factory_stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Per factory stock quantities and the purchase value of open stock."""
    bk = Book(spark, root)
    return stock.factory_stock_value(bk["factory_master"], bk.lot_balances, bk.sold_by_size)


def stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Factories still holding stock: available and total remaining quantity."""
    bk = Book(spark, root)
    return stock.stock_summary(bk["factory_master"], bk.lot_balances)


def lot_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per lot with its allocations drawn on it."""
    bk = Book(spark, root)
    return stock.lot_ledger(bk["factory_master"], bk["bar_products"], bk["purchase_bookings"],
                            bk.lot_balances, bk.allocations, bk["sale_order_lines"], bk["sale_orders"],
                            bk["dealer_master"])


def stock_position_refresh(spark: SparkSession, root: str, out_root: str | None = None,
                           batch_id: str | None = None) -> DataFrame:
    """Allocate all live lines, persist allocations and lot balances, report stock per factory.

    The allocations and lot balances are committed as one snapshot under
    ``out_root`` (default: the session's output folder); the report is then
    computed from the persisted balances, which also cuts the lineage of the
    allocation plan.
    """
    bk = Book(spark, root)
    target = out_root or output_root(spark)
    batch_id = batch_id or batch_id_for(spark, "stock-position", root)
    commit_snapshot(spark, target, batch_id, {
        "allocations": bk.allocations,
        "lot_balances": fifo.lot_balances(bk["booking_lots"], bk.allocations),
    })
    balances = read_snapshot_table(spark, target, batch_id, "lot_balances")
    return stock.factory_stock_value(bk["factory_master"], balances, bk.sold_by_size)
