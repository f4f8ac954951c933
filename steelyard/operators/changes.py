"""Batch changes to the book: bookings, sales, dispatches and deliveries posted as request frames.

Each operator takes the current tables plus a frame of requests and returns
per-request outcomes (and, where useful, the changed tables).  Guards that the
source enforces by raising an error become a ``reason`` on a rejected request;
a rejected request changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steelyard.operators import admission, book, fifo, sale_edits
from steelyard.operators.book import POOL, as_date
from steelyard.operators.masters import default_product
from steelyard.operators.scan import ID_BUCKET_WIDTH, ordered_scan, value_bucket
from steelyard.schemas import MONEY, QTY, QTY_SUM
from steelyard.session import checkpoint_dir

DEFAULT_AS_OF = "2026-07-01"


def _with_one(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def post_bookings(requests: DataFrame, products: DataFrame,
                  as_of: str | dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Booking requests become a header plus one lot per item.

    ``requests``: seq, factory_id, booking_date, brand, items
    array<struct<booked_qty, purchase_rate>>.  A request without items, with a
    quantity <= 0 or a negative rate is rejected whole.  Lots get the default
    product, status Available, received on the booking date (``as_of`` when
    none), rate 0 when not given, and an opening balance of the booked
    quantity.  Returns (lots keyed by seq and 1-based position, rejects).
    """
    items = F.coalesce(F.col("items"), F.array())
    reason = (F.when(F.size(items) == 0, F.lit("no_items"))
              .when(F.exists(items, lambda x: x["booked_qty"] <= 0), F.lit("bad_quantity"))
              .when(F.exists(items, lambda x: x["purchase_rate"] < 0), F.lit("bad_rate")))
    checked = requests.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "reason")
    ok = checked.where(F.col("reason").isNull())
    lots = (_with_one(ok.select("seq", "factory_id",
                                F.coalesce("booking_date", as_date(as_of, DEFAULT_AS_OF)).alias("booking_date"),
                                F.posexplode("items").alias("pos", "item")),
                      default_product(products).select("product_id"))
            .select("seq", (F.col("pos") + 1).cast("int").alias("position"), "factory_id", "booking_date",
                    "product_id", F.col("item.booked_qty").cast(QTY).alias("booked_qty"),
                    F.coalesce(F.col("item.purchase_rate"), F.lit(0)).cast(MONEY).alias("purchase_rate"),
                    F.lit(fifo.AVAILABLE).alias("status"), F.col("booking_date").alias("received_date"),
                    F.col("item.booked_qty").cast(QTY).alias("balance_qty")))
    return lots, rejects


def allocated_bookings(lots: DataFrame, allocations: DataFrame) -> DataFrame:
    """Bookings with at least one allocated lot."""
    return (lots.select("booking_item_id", "booking_id")
            .join(allocations.select("booking_item_id").distinct(), "booking_item_id", "left_semi")
            .select("booking_id").distinct())


def edit_bookings(requests: DataFrame, bookings: DataFrame, lots: DataFrame, allocations: DataFrame,
                  products: DataFrame, entered_at: dt.datetime | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Booking edits replacing factory, brand and every lot, unless a lot is allocated.

    ``requests``: booking_id (once each), factory_id, brand, items (booked_qty and purchase_rate)
    and, if there is such a column, booking_date; without one the stored date stays.
    Returns the outcome per request (accepted, reason 'not_found' or 'allocated',
    new_lot_count) and the ``purchase_bookings`` and ``booking_lots`` that the next batch
    starts from.  New lots hold the default product, are Available from the booking date on
    and get ids above all others, in order of booking and item; ``entered_at`` defaults to now.
    """
    checkpoint_dir(requests.sparkSession)
    busy = allocated_bookings(lots, allocations).withColumn("_busy", F.lit(True))
    known = bookings.select("booking_id").withColumn("_known", F.lit(True))
    judged = requests.join(known, "booking_id", "left").join(busy, "booking_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "not_found").when(F.col("_busy").isNotNull(), "allocated")).checkpoint()
    ok = F.col("reason").isNull()
    outcome = judged.select("booking_id", ok.alias("accepted"), "reason",
                            F.when(ok, F.size(F.coalesce("items", F.array()))).otherwise(0).cast("int").alias("new_lot_count"))

    done = judged.where(ok)
    date = F.col("new.booking_date") if "booking_date" in requests.columns else F.lit(None).cast("date")
    changed = {"factory_id": F.col("new.factory_id"), "brand": F.col("new.brand"), "booking_date": F.coalesce(date, "old.booking_date")}
    headers = bookings.alias("old").join(done.alias("new"), "booking_id").select(
        *[changed.get(c, F.col(c) if c == "booking_id" else F.col(f"old.{c}")).alias(c) for c in bookings.columns])
    items = (done.select("booking_id", F.posexplode("items").alias("_at", "_item"))
             .join(headers.select("booking_id", "factory_id", "booking_date"), "booking_id")
             .withColumns({"_all": F.lit(0), "_b": value_bucket("booking_id", ID_BUCKET_WIDTH)}))
    numbered = _with_one(_with_one(ordered_scan(items, ["_all"], ["_b"], ["booking_id", "_at"], row_numbers=["_n"]),
                                   lots.agg(F.coalesce(F.max("booking_item_id"), F.lit(0)).alias("_last"))),
                         default_product(products).select("product_id"))
    now = F.lit(entered_at) if entered_at else F.current_timestamp()
    values = {"booking_item_id": F.col("_last") + F.col("_n"), "booked_qty": F.col("_item.booked_qty"),
              "purchase_rate": F.coalesce("_item.purchase_rate", F.lit(0)), "status": F.lit(fifo.AVAILABLE),
              "received_date": F.col("booking_date"), "created_at": now} | {c: F.col(c) for c in ("booking_id", "factory_id", "product_id")}
    new = numbered.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in lots.schema])
    gone = done.select("booking_id")
    return outcome, {"purchase_bookings": headers.unionByName(bookings.join(gone, "booking_id", "left_anti")),
                     "booking_lots": new.unionByName(lots.join(gone, "booking_id", "left_anti"))}


def delete_bookings(requests: DataFrame, bookings: DataFrame, lots: DataFrame, payouts: DataFrame,
                    allocations: DataFrame) -> DataFrame:
    """Booking deletes with their lots and linked payments, unless the booking is unknown or a lot is allocated."""
    busy = allocated_bookings(lots, allocations).withColumn("_busy", F.lit(True))
    lot_n = lots.groupBy("booking_id").agg(F.count(F.lit(1)).alias("_lots"))
    pay_n = payouts.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.count(F.lit(1)).alias("_pays"))
    known = bookings.select("booking_id").withColumn("_known", F.lit(True))
    out = (requests.select("booking_id").join(known, "booking_id", "left").join(busy, "booking_id", "left")
           .join(lot_n, "booking_id", "left").join(pay_n, "booking_id", "left"))
    reason = F.when(F.col("_known").isNull(), F.lit("not_found")).when(F.col("_busy").isNotNull(), F.lit("allocated"))
    ok = reason.isNull()
    return out.select("booking_id", ok.alias("accepted"), reason.alias("reason"),
                      F.when(ok, F.coalesce("_lots", F.lit(0))).otherwise(0).cast("int").alias("lots_removed"),
                      F.when(ok, F.coalesce("_pays", F.lit(0))).otherwise(0).cast("int").alias("payments_removed"))


def without(tables: Mapping[str, DataFrame], key: str, gone: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the rows whose ``key`` is in ``gone``; tables that lack the column stay as they are."""
    ids = gone.select(key).distinct()
    return {name: t.join(ids, key, "left_anti") if key in t.columns else t for name, t in tables.items()}


def correct_books(requests: DataFrame, booking_deletes: DataFrame, tables: Mapping[str, DataFrame],
                  allocations: DataFrame) -> dict[str, DataFrame]:
    """Sale edits and deletes in ``seq`` order, then booking deletes; the tables that the next batch starts from.

    ``requests``: as for :func:`edit_sales`, with ``deleted``; their items hold the lines' columns.
    ``booking_deletes``: booking_id.  ``tables``: the book's tables by name.  Returns those that can change,
    ``allocations``, and ``rejects`` (kind, id, reason).  Deleted sales take their lines, trucks and
    receipts along, deleted bookings their lots and payouts.  A rejected request changes nothing.
    """
    checked = _checked_edits(requests, tables["sale_orders"], tables["dealer_master"])
    outcome, after, new_lines = _carry_out(checked, allocations, tables["booking_lots"])
    outcome = outcome.checkpoint()
    done = outcome.where("accepted")
    now = without({n: tables[n] for n in ("sale_orders", "sale_order_lines", "truck_dispatches", "dealer_receipts")},
                  "sale_id", done.where("status_after is null"))
    last = done.where("status_after is not null").groupBy("sale_id").agg(F.max("seq").alias("seq"))
    terms = checked.select("seq", "sale_id", "dealer_id", "sale_date", "payment_type").join(last, ["seq", "sale_id"]).join(
        outcome.select("seq", "sales_person_id", "credit_days", F.col("status_after").alias("status")), "seq").drop("seq")
    sales = now["sale_orders"]
    restated = sales.drop(*[c for c in terms.columns if c != "sale_id"]).join(terms, "sale_id")
    now["sale_orders"] = sales.join(last, "sale_id", "left_anti").unionByName(restated.select(*sales.columns))
    # Copies of a line share its sale, so where the joins have put a sale's lines together no further shuffle is needed.
    now["sale_order_lines"] = (now["sale_order_lines"].join(last, "sale_id", "left_anti").dropDuplicates(["sale_id", "sale_item_id"])
                               .unionByName(new_lines, allowMissingColumns=True))
    after = after.checkpoint()
    dropped = delete_bookings(booking_deletes, tables["purchase_bookings"], tables["booking_lots"],
                              tables["supplier_payouts"], after).checkpoint()
    now |= without({n: tables[n] for n in ("purchase_bookings", "booking_lots", "supplier_payouts")},
                   "booking_id", dropped.where("accepted"))
    rejects = [t.where("not accepted").select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "reason")
               for t, kind, key in ((outcome, "sale", "sale_id"), (dropped, "booking", "booking_id"))]
    return now | {"allocations": after, "rejects": rejects[0].unionByName(rejects[1])}


def post_sales(requests: DataFrame, dealers: DataFrame, lots: DataFrame,
               qty_col: str = "booked_qty") -> tuple[DataFrame, DataFrame]:
    """Sale requests posted in ``seq`` order with whole-sale stock admission.

    ``requests``: seq, dealer_id, sale_date, payment_type, credit_days and
    items array<struct<sale_item_id, factory_id, product_id, sale_qty,
    sale_rate>>.  Requests without lines and unknown dealers are rejected; the rest are admitted against
    lots with status Available at ``qty_col`` (the booked quantity for a
    fresh book, a balance column after earlier batches).  Accepted requests become
    Pending sales with the dealer's current person, credit terms and the total
    of their rounded line totals; their lines are allocated oldest lot first.
    Returns (outcome per request, allocations of accepted lines).
    """
    known = dealers.select("dealer_id", F.col("sales_person_id").alias("_dealer_person"))
    checkpoint_dir(requests.sparkSession)
    # Stored, as every later step reads them and collecting a sale's items is costly.
    req = requests.join(known.withColumn("_known", F.lit(True)), "dealer_id", "left").checkpoint()
    valid = req.where(F.col("_known").isNotNull())
    lines = valid.select("seq", F.explode("items").alias("it")).select(
        "seq", "it.sale_item_id", "it.factory_id", "it.product_id", "it.sale_qty", "it.sale_rate")
    open_ = lots.where((F.col("status") == fifo.AVAILABLE) & (F.col(qty_col) > 0))
    stock = open_.groupBy(*POOL).agg(F.sum(qty_col).alias("stock"))
    decisions = admission.admit(lines.select("seq", "sale_item_id", *POOL, "sale_qty"), stock)
    totals = lines.groupBy("seq").agg(
        F.coalesce(F.sum(F.round(F.col("sale_qty") * F.col("sale_rate"), 2).cast(MONEY)), F.lit(0))
        .cast(MONEY).alias("_total"))
    days = F.when(F.col("payment_type") == "Direct", F.lit(None).cast("int")).otherwise(F.col("credit_days"))
    out = (req.join(decisions.select("seq", "accepted"), "seq", "left").join(totals, "seq", "left")
           .withColumn("accepted", F.coalesce("accepted", F.lit(False))))
    acc = F.col("accepted")
    outcome = out.select(
        "seq", "accepted",
        F.when(F.size(F.coalesce("items", F.array())) == 0, F.lit("no_items"))
        .when(F.col("_known").isNull(), F.lit("unknown_dealer"))
        .when(~acc, F.lit("insufficient_stock")).alias("reason"),
        F.when(acc, F.col("_dealer_person")).alias("sales_person_id"),
        F.when(acc, days).alias("credit_days"),
        F.when(acc & days.isNotNull(), F.date_add("sale_date", days)).alias("credit_date"),
        F.when(acc, F.coalesce("_total", F.lit(0))).cast(MONEY).alias("total_amount"),
        F.when(acc, F.lit("Pending")).alias("status"))
    accepted_lines = lines.join(decisions.where("accepted").select("seq"), "seq", "left_semi")
    allocs = fifo.allocate(accepted_lines.withColumnRenamed("seq", "sale_id"),
                           open_.withColumn(qty_col, F.col(qty_col).cast(QTY)), qty_col)
    return outcome, allocs


def cancel_sales(requests: DataFrame, sales: DataFrame, allocations: DataFrame,
                 lots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cancel sales, returning their stock to the same lots; Delivered sales are rejected.

    ``allocations`` carries sale_id.  Lines, totals, trucks and receipts stay.
    Returns (outcome per request, lot balances after the release).
    """
    released = allocations.groupBy("sale_id").agg(F.sum("allocated_qty").alias("_rel"))
    req = (requests.select("sale_id").join(sales.select("sale_id", "status"), "sale_id", "left")
           .join(released, "sale_id", "left"))
    ok = F.col("status").isNotNull() & (F.col("status") != "Delivered")
    outcome = req.select(
        "sale_id", ok.alias("accepted"),
        F.when(F.col("status").isNull(), F.lit("not_found")).when(~ok, F.lit("delivered")).alias("reason"),
        F.when(ok, F.lit(book.CANCELLED)).otherwise(F.col("status")).alias("status_after"),
        F.when(ok, F.coalesce("_rel", F.lit(0))).otherwise(0).cast(QTY_SUM).alias("released_qty"))
    balances = fifo.release_allocations(lots, allocations, outcome.where("accepted").select("sale_id"))
    return outcome, balances


def edit_sales(requests: DataFrame, sales: DataFrame, dealers: DataFrame, allocations: DataFrame,
               lots: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sale edits: release stock, replace lines, re-derive person and terms, reset to Pending, reallocate.

    ``requests``: seq, sale_id, dealer_id, sale_date, payment_type,
    credit_days, items (as for :func:`post_sales`).  Dispatched and Delivered
    sales, edits without lines and unknown dealers are rejected.  The others take
    their turns in ``seq`` order: an edit releases its own sale's stock, and one
    that doesn't fit keeps its old sale and lots.  A sale may be edited again.
    Requests with a true ``deleted`` (if there is such a column) remove their sale,
    whatever its status; later requests for it find nothing, and its ``status_after`` is null.
    Returns (outcome per request with person, terms and total; allocations after the
    batch; the lines of edited sales after the batch).
    """
    return _carry_out(_checked_edits(requests, sales, dealers), allocations, lots)


def _checked_edits(requests: DataFrame, sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Edit requests with ``_barred``, why one can't be applied whatever the stock.

    They are stored, as every later step reads them and collecting a sale's items is costly.
    """
    known = dealers.select("dealer_id", F.col("sales_person_id").alias("_person"), F.lit(True).alias("_known"))
    req = (requests.join(sales.select("sale_id", F.col("status").alias("_status")), "sale_id", "left")
           .join(known, "dealer_id", "left"))
    if "deleted" not in requests.columns:
        req = req.withColumn("deleted", F.lit(False))
    gone = F.min(F.when(F.col("deleted"), F.col("seq"))).over(Window.partitionBy("sale_id"))  # a sale's own requests
    req = req.withColumn("_gone", gone)
    barred = (F.when(F.col("_status").isNull() | (F.col("seq") > F.col("_gone")), F.lit("not_found"))
              .when(F.col("deleted"), F.lit(None))
              .when(~F.col("_status").isin("Pending", book.CANCELLED), F.lit("locked"))
              .when(F.size(F.coalesce("items", F.array())) == 0, F.lit("no_items"))
              .when(F.col("_known").isNull(), F.lit("unknown_dealer")))
    checkpoint_dir(requests.sparkSession)
    return req.withColumn("_barred", barred).checkpoint()


def _carry_out(req: DataFrame, allocations: DataFrame, lots: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply requests from :func:`_checked_edits`; returns what :func:`edit_sales` does."""
    turns, moved = sale_edits.apply_edits(req.where(F.col("_barred").isNull()), lots, allocations)
    ok = F.coalesce("accepted", F.lit(False))
    stays = ok & ~F.col("deleted")
    days = F.when(F.col("payment_type") != "Direct", F.col("credit_days"))
    total = F.aggregate(F.transform("items", lambda x: F.coalesce(
        F.round(x["sale_qty"] * x["sale_rate"], 2), F.lit(0)).cast("decimal(38,2)")), F.lit(0).cast("decimal(38,2)"),
        lambda a, x: (a + x).cast("decimal(38,2)"))
    outcome = (req.join(turns.select("seq", "accepted"), "seq", "left")
               .select("seq", "sale_id", ok.alias("accepted"),
                       F.when(~ok, F.coalesce("_barred", F.lit("insufficient_stock"))).alias("reason"),
                       F.when(stays, F.col("_person")).alias("sales_person_id"),
                       F.when(stays, F.lit("Pending")).when(~ok, F.col("_status")).alias("status_after"),
                       F.when(stays, days).alias("credit_days"),
                       F.when(stays & days.isNotNull(), F.date_add("sale_date", days)).alias("credit_date"),
                       F.when(stays, total).cast(MONEY).alias("total_amount")))
    final = turns.where("accepted").groupBy("sale_id").agg(F.max("seq").alias("seq"))
    lot = lots.select("booking_item_id", *[c for c in allocations.columns if c in lots.columns and c != "booking_item_id"])
    after = (allocations.join(final.select("sale_id"), "sale_id", "left_anti")
             .unionByName(moved.join(lot, "booking_item_id").select(*allocations.columns)))
    lines = (req.where("not deleted").join(final.select("seq"), "seq", "left_semi").select("sale_id", F.explode("items").alias("it"))
             .select("sale_id", "it.*"))
    return outcome, after, lines


def delete_sales(requests: DataFrame, lines: DataFrame, allocations: DataFrame, dispatches: DataFrame,
                 receipts: DataFrame) -> DataFrame:
    """Delete sales in any status with their lines, allocations, trucks and receipts."""
    def count_per_sale(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("sale_id").agg(F.count(F.lit(1)).alias(name))
    line_n = lines.select("sale_id", "sale_item_id").distinct().groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("_l"))
    rel = allocations.groupBy("sale_id").agg(F.sum("allocated_qty").alias("_rel"))
    out = (requests.select("sale_id").join(line_n, "sale_id", "left")
           .join(count_per_sale(receipts, "_r"), "sale_id", "left")
           .join(count_per_sale(dispatches, "_t"), "sale_id", "left").join(rel, "sale_id", "left"))
    return out.select("sale_id", F.coalesce("_l", F.lit(0)).cast("int").alias("lines_removed"),
                      F.coalesce("_r", F.lit(0)).cast("int").alias("receipts_removed"),
                      F.coalesce("_t", F.lit(0)).cast("int").alias("trucks_removed"),
                      F.coalesce("_rel", F.lit(0)).cast(QTY_SUM).alias("released_qty"))


def post_dispatches(requests: DataFrame, sales: DataFrame, dealers: DataFrame,
                    as_of: str | dt.date | None = None) -> DataFrame:
    """Add an in-transit truck per request; cancelled sales are rejected.

    ``requests``: sale_id, truck_number, driver_name, driver_phone,
    dispatch_date, delivery_location (all but sale_id may be null).  The
    location defaults to the dealer's address and the date to ``as_of``; a
    Pending sale becomes Dispatched.
    """
    req = (requests.join(sales.select("sale_id", "status", "dealer_id"), "sale_id", "left")
           .join(dealers.select("dealer_id", "address"), "dealer_id", "left"))
    ok = F.col("status").isNotNull() & (F.col("status") != book.CANCELLED)
    return req.select(
        "sale_id", ok.alias("accepted"),
        F.when(F.col("status").isNull(), F.lit("not_found")).when(~ok, F.lit("cancelled")).alias("reason"),
        F.when(ok, F.lit("In-Transit")).alias("delivery_status"),
        F.when(ok, F.coalesce("dispatch_date", as_date(as_of, DEFAULT_AS_OF))).alias("dispatch_date"),
        F.when(ok, F.coalesce("delivery_location", "address")).alias("delivery_location"),
        F.when(ok & (F.col("status") == "Pending"), F.lit("Dispatched")).otherwise(F.col("status"))
        .alias("status_after"))


def mark_delivered(requests: DataFrame, dispatches: DataFrame, sales: DataFrame,
                   as_of: str | dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Mark trucks delivered; one delivered truck makes its whole sale Delivered.

    ``requests``: dispatch_id, delivered_date (null means ``as_of``).  Requests
    for unknown trucks are rejected; of several for one truck the earliest date counts.  Returns (per sale: status before and
    after and trucks delivered, the updated trucks).
    """
    once = requests.groupBy("dispatch_id").agg(F.min("delivered_date").alias("delivered_date"))
    known = once.join(dispatches.select("dispatch_id", "sale_id"), "dispatch_id")
    per_sale = (known.groupBy("sale_id").agg(F.count(F.lit(1)).cast("int").alias("trucks_delivered"))
                .join(sales.select("sale_id", F.col("status").alias("status_before")), "sale_id", "left")
                .select("sale_id", "status_before", F.lit("Delivered").alias("status_after"), "trucks_delivered"))
    upd = known.select("dispatch_id", F.coalesce("delivered_date", as_date(as_of, DEFAULT_AS_OF)).alias("_dd"))
    trucks = (dispatches.join(upd, "dispatch_id", "left")
              .withColumn("delivery_status", F.when(F.col("_dd").isNotNull(), F.lit("Delivered"))
                          .otherwise(F.col("delivery_status")))
              .withColumn("delivered_date", F.coalesce("_dd", "delivered_date")).drop("_dd"))
    return per_sale, trucks
