"""Dashboard refresh jobs: every panel of one dashboard from one snapshot, written together.

Panels share the book's derived frames (sale totals and balances, lot
balances), which are persisted for the duration of a refresh so each is built
once.  The panels are committed as one snapshot named after the dashboard and
its parameters; the job returns that snapshot's manifest (panel, rows).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.operators import money as mo
from steelyard.operators import registers as rg
from steelyard.operators import sales_reports as sr
from steelyard.operators import stock
from steelyard.plans.book import Book
from steelyard.sources.snapshots import batch_id_for, commit_snapshot, output_root


def _commit(spark: SparkSession, name: str, panels: dict[str, DataFrame], shared: list[DataFrame],
            out_root: str | None) -> DataFrame:
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return commit_snapshot(spark, out_root or output_root(spark), name, panels)
    finally:
        for df in shared:
            df.unpersist()


def payments_dashboard_refresh(spark: SparkSession, root: str, as_of: str = mo.DEFAULT_AS_OF,
                               out_root: str | None = None) -> DataFrame:
    """Receivables, payables with ageing and monthly cash flow for one as-of date."""
    bk = Book(spark, root)
    panels = {
        "receivables": mo.dealer_receivables(bk["dealer_master"], bk["sale_orders"], bk.sale_balances,
                                             bk.credit_terms, as_of),
        "payables": mo.factory_payables(bk["factory_master"], bk["purchase_bookings"], bk["booking_lots"],
                                        bk["supplier_payouts"], as_of),
        "cash_flow": mo.monthly_cash_flow(bk["dealer_receipts"], bk["supplier_payouts"]),
    }
    return _commit(spark, batch_id_for(spark, f"payments-dashboard-{as_of}", root), panels, [bk.sale_balances], out_root)


def sales_dashboard_refresh(spark: SparkSession, root: str, start: str = sr.RANGE_START,
                            end: str = sr.RANGE_END, out_root: str | None = None) -> DataFrame:
    """Sales by area, person, payment type and status for a date range, and the monthly trend."""
    bk = Book(spark, root)
    s, t = bk["sale_orders"], bk.sale_totals
    panels = {
        "by_area": sr.sales_by_area(s, bk["dealer_master"], t, start, end),
        "by_person": sr.sales_by_person(s, bk["sales_staff"], t, start, end),
        "by_payment_type": sr.sales_by_payment_type(s, t, start, end),
        "funnel": sr.sales_funnel(s, t, start, end),
        "monthly": sr.monthly_sales(s, t),
    }
    return _commit(spark, batch_id_for(spark, f"sales-dashboard-{start}-{end}", root), panels, [t], out_root)


def dispatch_dashboard_refresh(spark: SparkSession, root: str, page_size: int = 15,
                               out_root: str | None = None) -> DataFrame:
    """Order and truck status counts, headline counts and the latest dispatches page."""
    bk = Book(spark, root)
    board = rg.dispatch_board(bk["truck_dispatches"], bk["sale_orders"], bk["dealer_master"])
    panels = {
        "order_status": sr.sale_status_counts(bk["sale_orders"]),
        "truck_status": sr.delivery_status_counts(bk["truck_dispatches"]),
        "kpis": sr.dispatch_kpis(bk["sale_orders"], bk["truck_dispatches"]),
        "latest_dispatches": sr.latest_dispatches(board, 1, page_size),
    }
    return _commit(spark, batch_id_for(spark, f"dispatch-dashboard-{page_size}", root), panels, [], out_root)


def executive_dashboard_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per-factory stock pipeline (balance descending, then id) and the one-row company totals."""
    bk = Book(spark, root)
    pipeline = stock.factory_stock_value(bk["factory_master"], bk.lot_balances, bk.sold_by_size)
    panels = {
        "factory_pipeline": pipeline.orderBy(F.col("balance_qty").desc(), "factory_id"),
        "totals": mo.executive_totals(bk["sale_orders"], bk.sale_balances, bk["booking_lots"], bk.lot_balances,
                                      bk["supplier_payouts"]),
    }
    return _commit(spark, batch_id_for(spark, "executive-dashboard", root), panels, [bk.lot_balances, bk.sale_balances], out_root)
