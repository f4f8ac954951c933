"""Stock reports: sold and dispatched quantity, opening stock, pipeline value, lot ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.operators.book import live_lines
from steelyard.schemas import QTY, QTY_SUM, VALUE

STOCK_HOLDING = ("Booked", "Under-Loading", "Available")
PIPELINE_STATUSES = ("Available", "Under-Loading")


def dispatched_sale_ids(dispatches: DataFrame) -> DataFrame:
    """Sales with at least one truck, whatever its delivery status, once each."""
    return dispatches.select("sale_id").distinct().withColumn("_dispatched", F.lit(True))


def lines_with_dispatch_flag(lines: DataFrame, sales: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Live lines flagged when their sale has at least one truck."""
    return (live_lines(lines, sales)
            .join(dispatched_sale_ids(dispatches), "sale_id", "left")
            .withColumn("_dispatched", F.coalesce(F.col("_dispatched"), F.lit(False))))


def sold_by_size(lines: DataFrame, sales: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Live sold quantity per factory and size label, and the part of it already on a truck."""
    flagged = lines_with_dispatch_flag(lines, sales, dispatches)
    return flagged.groupBy("factory_id", "size_mm").agg(
        F.sum("sale_qty").cast(QTY_SUM).alias("sold_qty"),
        F.coalesce(F.sum(F.when(F.col("_dispatched"), F.col("sale_qty"))), F.lit(0))
        .cast(QTY_SUM).alias("under_loading_qty"))


def _lot_sums(balances: DataFrame) -> DataFrame:
    """Per factory booked and remaining quantity, and the purchase value of open stock."""
    pipeline = F.when(F.col("stored_status").isin(*PIPELINE_STATUSES),
                      F.col("balance_qty").cast(QTY) * F.col("purchase_rate"))
    return balances.groupBy("factory_id").agg(
        F.sum("booked_qty").alias("_booked"),
        F.sum("balance_qty").alias("_balance"),
        F.sum(pipeline).alias("_pipeline"))


def _zero(c: str, t) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(t)


def opening_stock(factories: DataFrame, balances: DataFrame, sold: DataFrame) -> DataFrame:
    """Every factory's booked, sold, dispatched and remaining quantity with per-size detail.

    ``balances`` is :func:`steelyard.operators.fifo.lot_balances` output and
    ``sold`` is :func:`sold_by_size` output.  Sizes are ordered with an
    unlabelled size placed as if it were 999 mm.
    """
    sizes = sold.groupBy("factory_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.coalesce(F.col("size_mm"), F.lit(999)).alias("k"),
            F.struct("size_mm", "sold_qty", "under_loading_qty").alias("v")))).alias("_sizes"),
        F.sum("sold_qty").alias("_sold"), F.sum("under_loading_qty").alias("_ul"))
    return (factories.select("factory_id", F.col("name").alias("factory_name"))
            .join(_lot_sums(balances), "factory_id", "left")
            .join(sizes, "factory_id", "left")
            .select("factory_id", "factory_name",
                    _zero("_booked", QTY_SUM).alias("booked_qty"),
                    _zero("_balance", QTY_SUM).alias("balance_qty"),
                    _zero("_sold", QTY_SUM).alias("sold_qty"),
                    _zero("_ul", QTY_SUM).alias("under_loading_qty"),
                    F.coalesce(F.transform("_sizes", lambda x: x["v"]),
                               F.array().cast("array<struct<size_mm:int,sold_qty:decimal(24,3),"
                                              "under_loading_qty:decimal(24,3)>>")).alias("sizes")))


def opening_stock_totals(opening: DataFrame) -> DataFrame:
    """One row of grand totals; zeros when there are no factories."""
    return opening.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(QTY_SUM).alias(c)
                         for c in ("booked_qty", "balance_qty", "sold_qty", "under_loading_qty")])


def factory_stock_value(factories: DataFrame, balances: DataFrame, sold: DataFrame) -> DataFrame:
    """Per factory: booked, sold, dispatched, remaining stock and the value of open stock.

    The sold side is aggregated to one row per factory before it is joined, so
    the join never multiplies lot rows by line rows.
    """
    sold_f = sold.groupBy("factory_id").agg(
        F.sum("sold_qty").alias("_sold"), F.sum("under_loading_qty").alias("_ul"))
    return (factories.select("factory_id", F.col("name").alias("factory_name"))
            .join(_lot_sums(balances), "factory_id", "left")
            .join(sold_f, "factory_id", "left")
            .select("factory_id", "factory_name",
                    _zero("_booked", QTY_SUM).alias("booked_qty"),
                    _zero("_sold", QTY_SUM).alias("sold_qty"),
                    _zero("_ul", QTY_SUM).alias("under_loading_qty"),
                    _zero("_balance", QTY_SUM).alias("balance_qty"),
                    _zero("_pipeline", VALUE).alias("pipeline_value")))


def stock_summary(factories: DataFrame, balances: DataFrame) -> DataFrame:
    """Factories still holding stock: available and total remaining quantity."""
    per = balances.groupBy("factory_id").agg(
        F.sum("balance_qty").alias("_all"),
        F.sum(F.when(F.col("status") == "Available", F.col("balance_qty"))).alias("_avail"),
        F.sum(F.when(F.col("status").isin(*STOCK_HOLDING), F.col("balance_qty"))).alias("_total"))
    return (per.where(F.col("_all") > 0)
            .join(factories.select("factory_id", F.col("name").alias("factory_name")), "factory_id")
            .select("factory_id", "factory_name",
                    _zero("_avail", QTY_SUM).alias("available_qty"),
                    _zero("_total", QTY_SUM).alias("total_balance")))


def lot_ledger(factories: DataFrame, products: DataFrame, bookings: DataFrame,
               balances: DataFrame, allocations: DataFrame, lines: DataFrame,
               sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """One row per lot with booking, factory, size, rate, status, balance and its allocations.

    ``allocations`` carries sale_id, sale_item_id, booking_item_id and
    allocated_qty.  Allocation rows are enriched with the sale, the dealer name
    and the line's rate, aggregated per lot (ordered by sale then line), and
    joined to the lots once.
    """
    enriched = (allocations.select("sale_id", "sale_item_id", "booking_item_id", "allocated_qty")
                .join(lines.dropDuplicates(["sale_item_id"]).select("sale_item_id", "sale_rate"),
                      "sale_item_id", "left")
                .join(sales.select("sale_id", "sale_invoice_no", "sale_date", "dealer_id"), "sale_id", "left")
                .join(dealers.select("dealer_id", F.col("name").alias("dealer_name")), "dealer_id", "left"))
    per_lot = enriched.groupBy("booking_item_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("sale_id").alias("k1"), F.col("sale_item_id").alias("k2"),
            F.struct("sale_item_id", "sale_id", "sale_invoice_no", "sale_date", "dealer_name",
                     "allocated_qty", "sale_rate").alias("v")))).alias("_allocs"))
    empty = ("array<struct<sale_item_id:bigint,sale_id:bigint,sale_invoice_no:string,sale_date:date,"
             "dealer_name:string,allocated_qty:decimal(14,3),sale_rate:decimal(14,2)>>")
    return (balances
            .join(bookings.select("booking_id", "booking_date"), "booking_id")
            .join(factories.select("factory_id", F.col("name").alias("factory_name")), "factory_id")
            .join(products.select("product_id", "size_mm"), "product_id")
            .join(per_lot, "booking_item_id", "left")
            .select("booking_item_id", "factory_id", "factory_name", "booking_id", "booking_date",
                    "size_mm", "booked_qty", "purchase_rate", "status", "dispatched_date",
                    "received_date", "balance_qty",
                    F.coalesce(F.transform("_allocs", lambda x: x["v"]), F.array().cast(empty))
                    .alias("allocations")))
