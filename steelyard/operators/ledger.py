"""Trade ledger per factory and the running stock ledger that merges its two sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.operators.book import live_lines
from steelyard.operators.scan import ID_BUCKET_WIDTH, QTY_BUCKET_WIDTH, ordered_scan, value_bucket
from steelyard.schemas import QTY_SUM

PURCHASE = "purchase"
SALE = "sale"
_COLS = ["factory_id", "side", "row_no", "item_id", "entry_date", "size_mm", "qty", "rate",
         "customer_name", "sale_invoice_no", "purchase_invoice_no"]


def trade_ledger(bookings: DataFrame, products: DataFrame, lots: DataFrame, sales: DataFrame,
                 lines: DataFrame, dealers: DataFrame, id_width: int = ID_BUCKET_WIDTH, running: bool = False) -> DataFrame:
    """Purchase lots in arrival order beside live sale lines in date order, numbered per factory.

    Purchases are ordered by received date (booking date when not received),
    then lot id; sales by sale date, sale id, line id.  Sizes are the
    product's, not the line's label.  ``running`` adds ``hi``, the quantity of
    the side up to and including the row.
    """
    sizes = products.select("product_id", "size_mm")
    none = F.lit(None).cast("string")
    buys = (lots.select("booking_item_id", "booking_id", "factory_id", "product_id", "booked_qty",
                        "purchase_rate", "received_date")
            .join(bookings.select("booking_id", "booking_date"), "booking_id")
            .join(sizes, "product_id")
            .select("factory_id", F.lit(PURCHASE).alias("side"),
                    F.unix_date(F.coalesce("received_date", "booking_date")).cast("long").alias("_o1"),
                    F.col("booking_item_id").alias("_o2"), F.lit(0).cast("long").alias("_o3"),
                    F.col("booking_item_id").alias("item_id"), F.col("booking_date").alias("entry_date"), "size_mm",
                    F.col("booked_qty").alias("qty"), F.col("purchase_rate").alias("rate"),
                    none.alias("customer_name"), none.alias("sale_invoice_no"), none.alias("purchase_invoice_no")))
    sells = (live_lines(lines, sales)
             .select("sale_item_id", "sale_id", "factory_id", "product_id", "sale_qty", "sale_rate",
                     "purchase_invoice_no")
             .join(sales.select("sale_id", "sale_date", "dealer_id", "sale_invoice_no"), "sale_id")
             .join(dealers.select("dealer_id", F.col("name").alias("customer_name")), "dealer_id")
             .join(sizes, "product_id")
             .select("factory_id", F.lit(SALE).alias("side"), F.unix_date("sale_date").cast("long").alias("_o1"),
                     F.col("sale_id").alias("_o2"), F.col("sale_item_id").alias("_o3"),
                     F.col("sale_item_id").alias("item_id"), F.col("sale_date").alias("entry_date"), "size_mm",
                     F.col("sale_qty").alias("qty"), F.col("sale_rate").alias("rate"),
                     "customer_name", "sale_invoice_no", "purchase_invoice_no"))
    # Both sides are numbered by one scan keyed by (factory, side); buckets are
    # the exact day plus an id range, so a busy day is still split.
    both = buys.unionByName(sells).withColumn("_bid", value_bucket("_o2", id_width))
    numbered = ordered_scan(both, ["factory_id", "side"], ["_o1", "_bid"], ["_o1", "_o2", "_o3"],
                            sums=[("qty", "hi", True)] if running else [], row_numbers=["row_no"])
    return numbered.withColumn("row_no", F.col("row_no").cast("int")).select(*_COLS, *(["hi"] if running else []))


def trade_ledger_totals(ledger: DataFrame) -> DataFrame:
    """Per factory: purchased and sold quantity and their difference (may be negative)."""
    per = ledger.groupBy("factory_id").agg(
        F.sum(F.when(F.col("side") == PURCHASE, F.col("qty"))).alias("_b"),
        F.sum(F.when(F.col("side") == SALE, F.col("qty"))).alias("_s"))
    b = F.coalesce("_b", F.lit(0)).cast(QTY_SUM)
    s = F.coalesce("_s", F.lit(0)).cast(QTY_SUM)
    return per.select("factory_id", b.alias("booking_qty"), s.alias("sale_qty"), (b - s).cast(QTY_SUM).alias("balance"))


def running_ledger(ledger: DataFrame, id_width: int = ID_BUCKET_WIDTH,
                   qty_width: int = QTY_BUCKET_WIDTH) -> DataFrame:
    """Merge each factory's lots and lines into one ledger with a running stock balance.

    Lots span ``[lo, hi)`` of cumulative purchased quantity and lines ``[b, a)``
    of cumulative sold quantity, both in ledger order.  A lot belongs to the
    line with ``b <= lo < a``.  For each line in turn come its lots except the
    first (balance ``hi - q1 - b``, q1 the first lot's quantity), then the line's
    own row holding its first lot (balance: the largest ``hi`` placed so far
    less ``a``).  Lots starting at or beyond the total sold follow, each alone
    (balance ``hi - total sold``).

    Everything is set-based: cumulative sums and the lot-to-line lookup are
    bucketed ordered scans, the rest are joins on (factory, line number) and
    small per-factory aggregates.  A ledger that comes with its running quantity
    ``hi`` saves one scan.
    """
    key = ["factory_id"]

    if "hi" in ledger.columns:
        ends = ledger.select("factory_id", "side", "row_no", "item_id", "qty", "hi")
    else:
        rows = (ledger.select("factory_id", "side", "row_no", "item_id", "qty")
                .withColumn("_b", value_bucket("row_no", id_width)))
        ends = ordered_scan(rows, ["factory_id", "side"], ["_b"], ["row_no"], sums=[("qty", "hi", True)]).drop("_b")
    lots = ends.where(F.col("side") == PURCHASE).drop("side").withColumn("lo", F.col("hi") - F.col("qty"))
    lines = (ends.where(F.col("side") == SALE).drop("side").withColumnRenamed("hi", "a")
             .withColumn("b", F.col("a") - F.col("qty")))
    sold = lines.groupBy("factory_id").agg(F.sum("qty").alias("total_sold"))

    # Owner lookup: the last line start at or before each lot start.
    pos_t = "decimal(30,3)"
    points = (lines.select("factory_id", F.col("b").cast(pos_t).alias("pos"), F.lit(0).alias("kind"),
                           F.col("row_no").alias("ord"), F.col("row_no").alias("line_row"))
              .unionByName(lots.select("factory_id", F.col("lo").cast(pos_t).alias("pos"), F.lit(1).alias("kind"),
                                       F.col("row_no").alias("ord"), F.lit(None).cast("int").alias("line_row")))
              .withColumn("_pb", value_bucket("pos", qty_width)))
    owners = (ordered_scan(points, key, ["_pb"], ["pos", "kind", "ord"],
                           last_non_null=[("line_row", "owner")])
              .where(F.col("kind") == 1).select("factory_id", F.col("ord").alias("row_no"), "owner"))
    lots = (lots.join(owners, ["factory_id", "row_no"])
            .join(sold, "factory_id", "left")
            .withColumn("total_sold", F.coalesce("total_sold", F.lit(0)))
            .withColumn("owned", F.col("owner").isNotNull() & (F.col("lo") < F.col("total_sold"))))
    owned = lots.where("owned")
    per_line = owned.groupBy("factory_id", F.col("owner").alias("row_no")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct(F.col("row_no").alias("r"), F.col("item_id").alias("id"), F.col("qty").alias("q")),
                 F.col("row_no")).alias("first"),
        F.max("hi").alias("max_hi"))
    lines = (lines.join(per_line, ["factory_id", "row_no"], "left")
             .withColumn("m", F.greatest(F.coalesce("n", F.lit(0)), F.lit(1)))
             .withColumn("_b", value_bucket("row_no", id_width)))
    lines = ordered_scan(lines, key, ["_b"], ["row_no"], sums=[("m", "out_row", True)],
                         running_max=[("max_hi", "placed_hi")])
    line_rows = lines.select(
        "factory_id", F.col("out_row").cast("int").alias("row_no"),
        F.col("first.id").alias("booking_item_id"), F.col("item_id").alias("sale_item_id"),
        F.col("first.q").alias("purchase_qty"), F.col("qty").alias("sale_qty"),
        (F.coalesce("placed_hi", F.lit(0)) - F.col("a")).cast(QTY_SUM).alias("balance"))
    block = lines.select("factory_id", F.col("row_no").alias("owner"), (F.col("out_row") - F.col("m")).alias("start"),
                         F.col("first.r").alias("first_r"), F.col("first.q").alias("q1"), "b")
    extra_lot_rows = (owned.join(block, ["factory_id", "owner"])
                      .where(F.col("row_no") != F.col("first_r"))
                      .select("factory_id", (F.col("start") + F.col("row_no") - F.col("first_r")).cast("int").alias("row_no"),
                              F.col("item_id").alias("booking_item_id"), F.lit(None).cast("bigint").alias("sale_item_id"),
                              F.col("qty").alias("purchase_qty"), F.lit(None).cast("decimal(14,3)").alias("sale_qty"),
                              (F.col("hi") - F.col("q1") - F.col("b")).cast(QTY_SUM).alias("balance")))
    counts = (lines.groupBy("factory_id").agg(F.sum("m").alias("line_rows"))
              .join(owned.groupBy("factory_id").agg(F.count(F.lit(1)).alias("owned_n")), "factory_id", "full"))
    tail = (lots.where(~F.col("owned")).join(counts, "factory_id", "left")
            .select("factory_id",
                    (F.coalesce("line_rows", F.lit(0)) + F.col("row_no") - F.coalesce("owned_n", F.lit(0)))
                    .cast("int").alias("row_no"),
                    F.col("item_id").alias("booking_item_id"), F.lit(None).cast("bigint").alias("sale_item_id"),
                    F.col("qty").alias("purchase_qty"), F.lit(None).cast("decimal(14,3)").alias("sale_qty"),
                    (F.col("hi") - F.col("total_sold")).cast(QTY_SUM).alias("balance")))
    return line_rows.unionByName(extra_lot_rows).unionByName(tail)
