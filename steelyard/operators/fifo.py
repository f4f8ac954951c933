"""First-in-first-out matching of sale lines to purchase lots.

Stock is held in *pools*, the lots of one ``(factory_id, product_id)``.  A pool's
open lots are consumed oldest first (received date, undated lots last, then lot
id) by its sale lines in arrival order (sale id, then line id).

Allocation is computed as an interval overlap on the cumulative-quantity axis of
each pool: a line owns ``[before, before + qty)`` of cumulative demand and a lot
``[before, before + qty)`` of cumulative supply.  Instead of joining every line
with every lot, both sides' interval ends are merged into one ordered list per
pool; each gap between consecutive ends belongs to exactly one line and one lot
(the next line end and the next lot end at or after it), so the allocation rows
fall out of one linear sweep.  All running sums and fills use the bucketed
two-level scans of :mod:`steelyard.operators.scan`, so a hot pool is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.operators.book import POOL, live_lines
from steelyard.operators.scan import (DATE_ID_BUCKET, ID_BUCKET_WIDTH, QTY_BUCKET_WIDTH, date_id_order,
                                      ordered_scan, value_bucket, with_date_id_buckets)
from steelyard.schemas import QTY, QTY_SUM

AVAILABLE = "Available"
CLOSED = "Closed"
_POS = "decimal(30,3)"


def lot_order_columns(date_col: str = "received_date", id_col: str = "booking_item_id"):
    """Scan order of lots: dated lots by date, undated ones last, then id."""
    return date_id_order(date_col, id_col)


def available_lots(lots: DataFrame, id_width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Lots open for allocation, ranked oldest first inside their pool.

    Open means stored status exactly 'Available' and a positive booked quantity;
    the balance is the booked quantity (no allocations applied).
    """
    tagged = with_date_id_buckets(open_lots(lots), "received_date", "booking_item_id", id_width)
    ranked = ordered_scan(tagged, POOL, DATE_ID_BUCKET, lot_order_columns(), row_numbers=["fifo_rank"])
    return ranked.select(
        "booking_item_id", "factory_id", "product_id", "received_date",
        F.col("booked_qty").cast(QTY).alias("balance_qty"),
        F.col("fifo_rank").cast("int").alias("fifo_rank"))


def allocate(demand: DataFrame, supply: DataFrame, supply_qty: str = "booked_qty",
             id_width: int = ID_BUCKET_WIDTH, qty_width: int = QTY_BUCKET_WIDTH, keep: bool = True,
             reread: bool = False) -> DataFrame:
    """Match ``demand`` lines to ``supply`` lots of the same pool, oldest lot first.

    ``demand``: factory_id, product_id, sale_id, sale_item_id, sale_qty (one row
    per line, served in sale id then line id order).  ``supply``: lots with
    factory_id, product_id, booking_item_id, booking_id, received_date,
    purchase_rate and the quantity column ``supply_qty`` (their opening
    balance).  Lines beyond the pool's stock are filled partly or not at all.

    Returns one row per (line, lot) with positive overlap: sale_id,
    sale_item_id, booking_item_id, booking_id, allocated_qty, received_date,
    purchase_rate.  With ``keep=False`` they aren't stored: for results that are read once.
    ``reread=True`` reads both inputs twice instead of storing their running sums: for inputs that are kept.
    """
    line_t = "struct<sale_item_id:bigint,sale_id:bigint>"
    lot_t = "struct<booking_item_id:bigint,booking_id:bigint,received_date:date,purchase_rate:decimal(14,2)>"
    # Both sides' running quantities come from one scan keyed by (pool, side),
    # each side with its own order mapped onto three common order columns.
    d = (demand.where(F.col("sale_qty") > 0)
         .select(*POOL, F.lit(0).alias("side"),
                 F.col("sale_id").alias("_o1"), F.col("sale_item_id").alias("_o2"), F.lit(0).cast("long").alias("_o3"),
                 F.lit(0).alias("_b1"), F.lit(0).cast("long").alias("_b2"),
                 value_bucket("sale_id", id_width).alias("_b3"),
                 F.col("sale_qty").cast("decimal(14,3)").alias("qty"),
                 F.struct("sale_item_id", "sale_id").alias("line"), F.lit(None).cast(lot_t).alias("lot")))
    nulls_last = F.col("received_date").isNull().cast("int")
    day = F.coalesce(F.unix_date("received_date"), F.lit(0)).cast("long")
    s = (supply.where(F.col(supply_qty) > 0)
         .select(*POOL, F.lit(1).alias("side"),
                 nulls_last.cast("long").alias("_o1"), day.alias("_o2"), F.col("booking_item_id").alias("_o3"),
                 nulls_last.alias("_b1"), day.alias("_b2"), value_bucket("booking_item_id", id_width).alias("_b3"),
                 F.col(supply_qty).cast("decimal(14,3)").alias("qty"),
                 F.lit(None).cast(line_t).alias("line"),
                 F.struct("booking_item_id", "booking_id", "received_date", "purchase_rate").alias("lot")))
    ends = ordered_scan(d.unionByName(s), POOL + ["side"], ["_b1", "_b2", "_b3"], ["_o1", "_o2", "_o3"],
                        sums=[("qty", "_hi", True)], keep=not reread)
    # Interval ends of both sides on one axis.  Each end carries its line or
    # lot as a struct, so the sweep needs no join back to either side.  At an
    # equal position the line end sorts first (kind 0 < 1) and the zero-length
    # gap after it is dropped below.
    points = ends.select(*POOL, F.col("_hi").cast(_POS).alias("pos"), F.col("side").alias("kind"), "line", "lot",
                         value_bucket(F.col("_hi"), qty_width).alias("_pb"))
    swept = ordered_scan(points, POOL, ["_pb"], ["pos", "kind"],
                         next_non_null=[("line", "next_line"), ("lot", "next_lot")],
                         previous=[("pos", "prev_pos")], keep=keep)
    return (swept.where(F.col("next_line").isNotNull() & F.col("next_lot").isNotNull())
            .select("next_line.sale_id", "next_line.sale_item_id", "next_lot.booking_item_id",
                    "next_lot.booking_id",
                    (F.col("pos") - F.coalesce(F.col("prev_pos"), F.lit(0))).alias("q"),
                    "next_lot.received_date", "next_lot.purchase_rate")
            .where(F.col("q") > 0)
            .select("sale_id", "sale_item_id", "booking_item_id", "booking_id",
                    F.col("q").cast(QTY).alias("allocated_qty"), "received_date", "purchase_rate"))


def open_lots(lots: DataFrame) -> DataFrame:
    """Lots that can be allocated: stored 'Available' with positive booked quantity."""
    return lots.where((F.col("status") == AVAILABLE) & (F.col("booked_qty") > 0))


def fifo_allocations(lines: DataFrame, sales: DataFrame, lots: DataFrame, keep: bool = True) -> DataFrame:
    """Allocations of every live sale line, without an admission test (keeps sale_id)."""
    return allocate(live_lines(lines, sales), open_lots(lots), "booked_qty", keep=keep)


def fifo_allocate(lines: DataFrame, sales: DataFrame, lots: DataFrame, keep: bool = True) -> DataFrame:
    """Split every live sale line over its pool's open lots, oldest lot first."""
    return fifo_allocations(lines, sales, lots, keep).select(
        "sale_item_id", "booking_item_id", "booking_id", "allocated_qty", "received_date", "purchase_rate")


def lot_balances(lots: DataFrame, allocations: DataFrame) -> DataFrame:
    """Each lot's allocated quantity, remaining balance and status.

    A lot whose balance reaches zero is Closed; otherwise its stored status
    stands (a stored Closed lot with balance left stays Closed).
    """
    used = allocations.groupBy("booking_item_id").agg(F.sum("allocated_qty").alias("_used"))
    out = lots.join(used, "booking_item_id", "left")
    allocated = F.coalesce(F.col("_used"), F.lit(0)).cast(QTY_SUM)
    balance = (F.col("booked_qty") - allocated).cast(QTY_SUM)
    return out.select(
        "booking_item_id", "booking_id", "factory_id", "product_id", "booked_qty", "purchase_rate",
        "received_date", "dispatched_date",
        allocated.alias("allocated_qty"), balance.alias("balance_qty"),
        F.when(balance == 0, F.lit(CLOSED)).otherwise(F.col("status")).alias("status"),
        F.col("status").alias("stored_status"))


def drained_balances(lots: DataFrame, lines: DataFrame, id_width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """:func:`lot_balances` after first-in-first-out service of ``lines``, without allocating any line.

    A pool's demand drains its lots from the oldest on, so a lot's share follows from
    the pool's total demand and the stock of the lots before it.
    """
    demand = lines.where(F.col("sale_qty") > 0).groupBy(*POOL).agg(F.sum("sale_qty").alias("_demand"))
    tagged = with_date_id_buckets(open_lots(lots).select("booking_item_id", "booked_qty", "received_date", *POOL),
                                  "received_date", "booking_item_id", id_width)
    placed = ordered_scan(tagged, POOL, DATE_ID_BUCKET, lot_order_columns(), sums=[("booked_qty", "_before", False)],
                          keep=False)
    used = placed.join(demand, POOL).select(
        "booking_item_id", F.least(F.col("_demand") - F.col("_before"), "booked_qty").alias("allocated_qty"))
    return lot_balances(lots, used.where(F.col("allocated_qty") > 0))


def release_allocations(lots: DataFrame, allocations: DataFrame, sale_ids: DataFrame) -> DataFrame:
    """Drop the allocations of the given sales and return their quantity to the same lots.

    ``allocations`` must carry ``sale_id``; ``sale_ids`` is a one-column frame.
    Nothing is re-allocated: every other sale keeps exactly its lots.  A lot
    that was closed only by reaching zero reopens with its stored status.
    """
    kept = allocations.join(sale_ids.select("sale_id").distinct(), "sale_id", "left_anti")
    return lot_balances(lots, kept)


def reset_lot_balances(lots: DataFrame) -> DataFrame:
    """Every lot back at its booked quantity; Closed lots reopen as Available."""
    return lots.select(
        "booking_item_id", F.col("booked_qty").cast(QTY).alias("balance_qty"),
        F.when(F.col("status") == CLOSED, F.lit(AVAILABLE)).otherwise(F.col("status")).alias("status"))
