"""Common slices of the book: live sales, de-duplicated lines, line and sale money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steelyard.schemas import MONEY, MONEY_SUM

POOL = ["factory_id", "product_id"]
CANCELLED = "Cancelled"


def as_date(value: str | dt.date | None, default: str) -> Column:
    """A date literal from a value, or the default when none is given."""
    return F.lit(str(value or default)).cast("date")


def is_live(status: Column | None = None) -> Column:
    """A live sale is any sale not cancelled."""
    s = F.col("status") if status is None else status
    return s != F.lit(CANCELLED)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Sale lines with exact repeats removed.

    Rows sharing a ``sale_item_id`` are copies of one another, so keeping one
    row per id is an exact de-duplication; it is a hash aggregate with a
    map-side partial step, not a sort of whole rows.
    """
    return lines.dropDuplicates(["sale_item_id"])


def live_lines(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """De-duplicated lines whose sale exists and is not cancelled."""
    live = sales.where(is_live()).select("sale_id")
    return distinct_lines(lines).join(live, "sale_id", "left_semi")


def line_totals(lines: DataFrame) -> DataFrame:
    """``line_total = round(sale_qty * sale_rate, 2)``, half away from zero; null when unpriced.

    The product of decimal(14,3) and decimal(14,2) is exact in decimal(29,5)
    before rounding, so no float ever touches money.
    """
    return distinct_lines(lines).select(
        "sale_item_id", "sale_id",
        F.round(F.col("sale_qty") * F.col("sale_rate"), 2).cast(MONEY).alias("line_total"))


def sale_totals(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Every sale's total: the sum of its rounded line totals, 0 without priced lines."""
    per_sale = (line_totals(lines).groupBy("sale_id")
                .agg(F.sum("line_total").alias("_t")))
    return (sales.select("sale_id").join(per_sale, "sale_id", "left")
            .select("sale_id", F.coalesce(F.col("_t"), F.lit(0)).cast(MONEY).alias("total_amount")))


def receipts_per_sale(receipts: DataFrame) -> DataFrame:
    """Sum of receipts per sale, every receipt row counting."""
    return receipts.groupBy("sale_id").agg(F.sum("amount").alias("amount_received"))


def sale_balances(sales: DataFrame, lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Total, received, balance due and payment status of every sale.

    Every receipt row counts (double postings and receipts on cancelled sales
    too).  Status is tested in order: nothing received is Pending, received at
    least the total is Paid, anything else is Partially Paid.
    """
    totals = sale_totals(sales, lines)
    received = receipts_per_sale(receipts)
    out = (totals.join(received, "sale_id", "left")
           .withColumn("amount_received", F.coalesce(F.col("amount_received"), F.lit(0)).cast(MONEY_SUM)))
    return out.select(
        "sale_id", "total_amount", "amount_received",
        (F.col("total_amount") - F.col("amount_received")).cast(MONEY_SUM).alias("balance_due"),
        F.when(F.col("amount_received") <= 0, F.lit("Pending"))
        .when(F.col("amount_received") >= F.col("total_amount"), F.lit("Paid"))
        .otherwise(F.lit("Partially Paid")).alias("payment_stat"),
    )


def credit_terms(sales: DataFrame) -> DataFrame:
    """Effective credit days (none for Direct sales) and the due date they give."""
    days = F.when(F.col("payment_type") == "Direct", F.lit(None).cast("int")).otherwise(F.col("credit_days"))
    return sales.select(
        "sale_id", "payment_type", days.alias("credit_days"),
        F.when(days.isNotNull(), F.date_add(F.col("sale_date"), days)).alias("credit_date"))


def payable_sales(sales: DataFrame, lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Live sales that can still take a receipt: balance due above zero."""
    bal = sale_balances(sales, lines, receipts).select("sale_id", "balance_due")
    return (sales.where(is_live()).join(bal, "sale_id")
            .where(F.col("balance_due") > 0)
            .select("sale_id", "dealer_id", "sale_invoice_no", "balance_due"))
