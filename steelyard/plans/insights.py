"""Management questions over the whole book: what lies too long, what earns, who pays, how fast trucks run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from steelyard.operators import book as b
from steelyard.operators.fifo import AVAILABLE
from steelyard.operators.money import DEFAULT_AS_OF
from steelyard.operators.scan import ID_BUCKET_WIDTH, ordered_scan, value_bucket
from steelyard.plans.book import Book
from steelyard.plans.money import SALE_MONEY_CTES
from steelyard.plans.stock import FIFO_CTES
from steelyard.schemas import MONEY, QTY_SUM

PRODUCT_SUM = "decimal(38,5)"

STOCK_AGEING_SQL = f"""
WITH {FIFO_CTES},
open AS (SELECT factory_id, balance_qty AS q, DATE '{DEFAULT_AS_OF}' - received_date AS days
         FROM lot_bal WHERE status IN ('Available', 'Under-Loading'))
SELECT f.factory_id, f.name AS factory_name, CAST(COALESCE(SUM(q), 0) AS DECIMAL(24,3)) AS open_qty,
  CAST(COALESCE(SUM(q) FILTER (days <= 30), 0) AS DECIMAL(24,3)) AS age_0_30,
  CAST(COALESCE(SUM(q) FILTER (days > 30 AND days <= 60), 0) AS DECIMAL(24,3)) AS age_31_60,
  CAST(COALESCE(SUM(q) FILTER (days > 60), 0) AS DECIMAL(24,3)) AS age_60_plus,
  CAST(COALESCE(SUM(q) FILTER (days IS NULL), 0) AS DECIMAL(24,3)) AS age_unknown
FROM factory_master f LEFT JOIN open o USING (factory_id) GROUP BY f.factory_id, f.name
"""

SALES_MARGIN_SQL = f"""
WITH {FIFO_CTES},
slices AS (SELECT l.factory_id, strftime(s.sale_date, '%Y-%m') AS month, a.allocated_qty AS q, l.sale_rate,
             COALESCE(l.purchase_rate, NULLIF(a.purchase_rate, 0)) AS cost_rate
           FROM alloc a JOIN live_lines l USING (sale_item_id) JOIN sale_orders s ON s.sale_id = l.sale_id),
marked AS (SELECT *, sale_rate IS NOT NULL AND cost_rate IS NOT NULL AS priced FROM slices)
SELECT factory_id, month,
  CAST(COALESCE(SUM(q) FILTER (priced), 0) AS DECIMAL(24,3)) AS priced_qty,
  CAST(COALESCE(SUM(q) FILTER (NOT priced), 0) AS DECIMAL(24,3)) AS unpriced_qty,
  CAST(COALESCE(SUM(q * sale_rate) FILTER (priced), 0) AS DECIMAL(38,5)) AS revenue,
  CAST(COALESCE(SUM(q * cost_rate) FILTER (priced), 0) AS DECIMAL(38,5)) AS cost,
  CAST(COALESCE(SUM(q * sale_rate) FILTER (priced), 0) - COALESCE(SUM(q * cost_rate) FILTER (priced), 0)
       AS DECIMAL(38,5)) AS margin
FROM marked GROUP BY factory_id, month
"""

DEALER_STATEMENT_SQL = f"""
WITH {SALE_MONEY_CTES},
live AS (SELECT sale_id, dealer_id, sale_date FROM sale_orders WHERE status <> 'Cancelled'),
entries AS (
  SELECT dealer_id, sale_date AS entry_date, 'sale' AS entry_type, sale_id AS entry_id, sale_id, total_amount AS debit,
    CAST(0 AS DECIMAL(14,2)) AS credit FROM live JOIN sale_tot USING (sale_id)
  UNION ALL SELECT l.dealer_id, r.payment_date, 'receipt', r.payment_id, r.sale_id, 0, r.amount
  FROM dealer_receipts r JOIN live l USING (sale_id)),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dealer_id ORDER BY entry_date, entry_type DESC, entry_id) AS n
           FROM entries)
SELECT dealer_id, CAST(n AS INT) AS line_no, entry_date, entry_type, entry_id, sale_id,
  CAST(debit AS DECIMAL(14,2)) AS debit, CAST(credit AS DECIMAL(14,2)) AS credit,
  CAST(SUM(debit - credit) OVER (PARTITION BY dealer_id ORDER BY n) AS DECIMAL(24,2)) AS balance
FROM ranked
"""

TRUCK_TURNAROUND_SQL = """
WITH served AS (SELECT DISTINCT sale_id, factory_id FROM sale_order_lines),
trips AS (SELECT f.factory_id, strftime(t.dispatch_date, '%Y-%m') AS month, t.delivered_date - t.dispatch_date AS days
          FROM truck_dispatches t JOIN served f USING (sale_id)
          WHERE t.delivery_status = 'Delivered' AND t.delivered_date IS NOT NULL)
SELECT factory_id, month, COUNT(*) AS trucks, AVG(days) AS avg_days, CAST(MAX(days) AS INT) AS max_days
FROM trips GROUP BY factory_id, month
"""

COLLECTION_DAYS_SQL = f"""
WITH {SALE_MONEY_CTES},
owed AS (SELECT s.*, total_amount, CASE WHEN payment_type <> 'Direct' THEN sale_date + credit_days END AS credit_date
         FROM sale_orders s JOIN sale_tot USING (sale_id) WHERE status <> 'Cancelled' AND total_amount > 0),
running AS (SELECT sale_id, payment_date, SUM(amount) OVER (PARTITION BY sale_id ORDER BY payment_date) AS so_far
            FROM dealer_receipts),
paid AS (SELECT o.sale_id, MIN(payment_date) AS paid_date FROM owed o JOIN running r USING (sale_id)
         WHERE so_far >= total_amount GROUP BY 1)
SELECT dealer_id, COUNT(*) AS sales, COUNT(paid_date) AS settled, COUNT(*) FILTER (credit_date < paid_date) AS late,
  AVG(paid_date - sale_date) AS avg_days
FROM owed LEFT JOIN paid USING (sale_id) GROUP BY dealer_id
"""

MONTH_END_CLOSE_SQL = """
WITH moves AS (
  SELECT b.factory_id, b.booking_date AS day, booked_qty AS in_qty, 0 AS out_qty, booked_qty * purchase_rate AS purchased, 0 AS paid
  FROM booking_lots l JOIN purchase_bookings b USING (booking_id)
  UNION ALL SELECT l.factory_id, sale_date, 0, sale_qty, 0, 0
  FROM (SELECT DISTINCT * FROM sale_order_lines) l JOIN sale_orders s USING (sale_id) WHERE status <> 'Cancelled'
  UNION ALL SELECT factory_id, payment_date, 0, 0, 0, amount FROM supplier_payouts),
span AS (SELECT factory_id, UNNEST(generate_series(date_trunc('month', MIN(day)), date_trunc('month', MAX(day)), INTERVAL 1 MONTH)) AS m
         FROM moves GROUP BY factory_id),
monthly AS (SELECT s.factory_id, s.m, COALESCE(SUM(in_qty), 0) AS i, COALESCE(SUM(out_qty), 0) AS o,
              COALESCE(SUM(purchased), 0) AS b, COALESCE(SUM(paid), 0) AS p
            FROM span s LEFT JOIN moves v ON v.factory_id = s.factory_id AND date_trunc('month', v.day) = s.m GROUP BY 1, 2),
closed AS (SELECT *, SUM(i - o) OVER w AS q, SUM(b - p) OVER w AS v FROM monthly WINDOW w AS (PARTITION BY factory_id ORDER BY m))
SELECT factory_id, strftime(m, '%Y-%m') AS month, CAST(q - i + o AS DECIMAL(24,3)) AS opening_qty, CAST(i AS DECIMAL(24,3)) AS in_qty,
  CAST(o AS DECIMAL(24,3)) AS out_qty, CAST(q AS DECIMAL(24,3)) AS closing_qty, CAST(v - b + p AS DECIMAL(38,5)) AS opening_payable,
  CAST(b AS DECIMAL(38,5)) AS purchased, CAST(p AS DECIMAL(24,2)) AS paid, CAST(v AS DECIMAL(38,5)) AS closing_payable
FROM closed
"""


def _sum(value, where, kind=QTY_SUM):
    return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast(kind)


def stock_ageing(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open stock per factory by the age of its lots since receipt, to find slow-moving bars."""
    bk = Book(spark, root)
    days = F.datediff(F.lit(as_of).cast("date"), "received_date")
    open_ = (bk.lot_balances.where(F.col("status").isin(AVAILABLE, "Under-Loading"))
             .groupBy("factory_id").agg(
                 _sum(F.col("balance_qty"), F.lit(True)).alias("open_qty"),
                 _sum(F.col("balance_qty"), days <= 30).alias("age_0_30"),
                 _sum(F.col("balance_qty"), (days > 30) & (days <= 60)).alias("age_31_60"),
                 _sum(F.col("balance_qty"), days > 60).alias("age_60_plus"),
                 _sum(F.col("balance_qty"), days.isNull()).alias("age_unknown")))
    parts = [c for c in open_.columns if c != "factory_id"]
    return (bk["factory_master"].select("factory_id", F.col("name").alias("factory_name")).join(open_, "factory_id", "left")
            .select("factory_id", "factory_name", *[F.coalesce(c, F.lit(0)).cast(QTY_SUM).alias(c) for c in parts]))


def sales_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per factory and month of sale, what allocated stock brought in against what it cost.

    The line's own purchase rate is the actual cost; else the lot's counts, where 0
    means not yet known.  Slices without a sale or cost rate are shown as unpriced.
    """
    bk = Book(spark, root)
    lines = b.distinct_lines(bk["sale_order_lines"]).select(
        "sale_item_id", "factory_id", "sale_rate", F.col("purchase_rate").alias("_actual"))
    month = bk["sale_orders"].select("sale_id", F.date_format("sale_date", "yyyy-MM").alias("month"))
    slices = (bk.allocations.join(lines, "sale_item_id").join(month, "sale_id")
              .withColumn("_cost", F.coalesce("_actual", F.when(F.col("purchase_rate") != 0, F.col("purchase_rate")))))
    priced, qty = F.col("sale_rate").isNotNull() & F.col("_cost").isNotNull(), F.col("allocated_qty")
    return (slices.groupBy("factory_id", "month").agg(
        _sum(qty, priced).alias("priced_qty"), _sum(qty, ~priced).alias("unpriced_qty"),
        _sum(qty * F.col("sale_rate"), priced, PRODUCT_SUM).alias("revenue"),
        _sum(qty * F.col("_cost"), priced, PRODUCT_SUM).alias("cost"))
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(PRODUCT_SUM)))


def dealer_statement(spark: SparkSession, root: str) -> DataFrame:
    """Sales and receipts of each dealer in date order with a running balance; cancelled sales are left out."""
    bk = Book(spark, root)
    live = bk["sale_orders"].where(b.is_live()).select("sale_id", "dealer_id", "sale_date")
    nothing = F.lit(0).cast(MONEY)
    sales = live.join(bk.sale_totals, "sale_id").select(
        "dealer_id", F.col("sale_date").alias("entry_date"), F.lit("sale").alias("entry_type"),
        F.col("sale_id").alias("entry_id"), "sale_id", F.col("total_amount").alias("debit"), nothing.alias("credit"))
    receipts = bk["dealer_receipts"].drop("dealer_id").join(live, "sale_id").select(
        "dealer_id", F.col("payment_date").alias("entry_date"), F.lit("receipt").alias("entry_type"),
        F.col("payment_id").alias("entry_id"), "sale_id", nothing.alias("debit"), F.col("amount").alias("credit"))
    entries = (sales.unionByName(receipts).withColumn("_day", F.unix_date("entry_date"))
               .withColumn("_kind", (F.col("entry_type") == "receipt").cast("int"))
               .withColumn("_ids", value_bucket("entry_id", ID_BUCKET_WIDTH))
               .withColumn("_change", F.col("debit") - F.col("credit")))
    out = ordered_scan(entries, ["dealer_id"], ["_day", "_kind", "_ids"], ["_day", "_kind", "entry_id"],
                       sums=[("_change", "balance", True)], row_numbers=["line_no"])
    return out.select("dealer_id", F.col("line_no").cast("int").alias("line_no"), "entry_date", "entry_type", "entry_id",
                      "sale_id", F.col("debit").cast(MONEY).alias("debit"), F.col("credit").cast(MONEY).alias("credit"),
                      F.col("balance").cast("decimal(24,2)").alias("balance"))


def truck_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Days from dispatch to delivery per factory and month of dispatch; a truck counts once per factory it served."""
    bk = Book(spark, root)
    served = bk["sale_order_lines"].select("sale_id", "factory_id").distinct()
    days = F.datediff("delivered_date", "dispatch_date")
    return (bk["truck_dispatches"].where((F.col("delivery_status") == "Delivered") & F.col("delivered_date").isNotNull())
            .join(served, "sale_id").groupBy("factory_id", F.date_format("dispatch_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("trucks"), F.avg(days).alias("avg_days"), F.max(days).alias("max_days")))


def collection_days(spark: SparkSession, root: str) -> DataFrame:
    """How long each dealer's sales take to be paid in full, and how often that is after the credit date.

    Receipts are summed per sale and day first, so a sale's running sum is as long as its days of payment.
    """
    bk = Book(spark, root)
    owed = (bk["sale_orders"].where(b.is_live()).select("sale_id", "dealer_id", "sale_date")
            .join(bk.sale_totals.where(F.col("total_amount") > 0), "sale_id")
            .join(bk.credit_terms.select("sale_id", "credit_date"), "sale_id"))
    daily = bk["dealer_receipts"].groupBy("sale_id", "payment_date").agg(F.sum("amount").alias("amount"))
    so_far = F.sum("amount").over(Window.partitionBy("sale_id").orderBy("payment_date"))
    paid = (daily.withColumn("so_far", so_far).join(owed.select("sale_id", "total_amount"), "sale_id")
            .where(F.col("so_far") >= F.col("total_amount")).groupBy("sale_id").agg(F.min("payment_date").alias("paid_date")))
    return (owed.join(paid, "sale_id", "left").groupBy("dealer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.count("paid_date").alias("settled"),
        F.count_if(F.col("credit_date") < F.col("paid_date")).alias("late"),
        F.avg(F.datediff("paid_date", "sale_date")).alias("avg_days")))


def month_end_close(spark: SparkSession, root: str) -> DataFrame:
    """Stock and payables of each factory carried from month to month; months without a movement are filled in."""
    bk = Book(spark, root)
    bought = (bk["booking_lots"].select("booking_id", "booked_qty", "purchase_rate")
              .join(bk["purchase_bookings"].select("booking_id", "factory_id", "booking_date"), "booking_id")
              .select("factory_id", F.col("booking_date").alias("day"), F.col("booked_qty").alias("in_qty"),
                      (F.col("booked_qty") * F.col("purchase_rate")).alias("purchased")))
    sold = (b.live_lines(bk["sale_order_lines"], bk["sale_orders"]).select("sale_id", "factory_id", F.col("sale_qty").alias("out_qty"))
            .join(bk["sale_orders"].select("sale_id", F.col("sale_date").alias("day")), "sale_id").drop("sale_id"))
    paid = bk["supplier_payouts"].select("factory_id", F.col("payment_date").alias("day"), F.col("amount").alias("paid"))
    kinds = {"in_qty": QTY_SUM, "out_qty": QTY_SUM, "purchased": PRODUCT_SUM, "paid": "decimal(24,2)"}
    monthly = (bought.unionByName(sold, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
               .groupBy("factory_id", F.trunc("day", "month").alias("first_day"))
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in kinds.items()]))
    by_month = Window.partitionBy("factory_id").orderBy("first_day")  # a row per month
    following = F.coalesce(F.lead("first_day").over(by_month), F.add_months("first_day", 1))
    gap = F.sequence("first_day", F.add_months(following, -1), F.expr("interval 1 month"))
    filled = (monthly.withColumn("gap", gap).select("*", F.posexplode("gap").alias("n", "m"))
              .select("factory_id", F.col("m").alias("first_day"),
                      *[F.when(F.col("n") == 0, F.col(c)).otherwise(F.lit(0)).cast(t).alias(c) for c, t in kinds.items()]))
    qty, owed = F.col("in_qty") - F.col("out_qty"), F.col("purchased") - F.col("paid")
    closed = (filled.withColumn("closing_qty", F.sum(qty).over(by_month).cast(QTY_SUM))
              .withColumn("closing_payable", F.sum(owed).over(by_month).cast(PRODUCT_SUM)))
    return closed.select(
        "factory_id", F.date_format("first_day", "yyyy-MM").alias("month"),
        (F.col("closing_qty") - qty).cast(QTY_SUM).alias("opening_qty"), "in_qty", "out_qty", "closing_qty",
        (F.col("closing_payable") - owed).cast(PRODUCT_SUM).alias("opening_payable"), "purchased", "paid", "closing_payable")
