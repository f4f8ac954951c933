"""Registers and directories: enriched listings of sales, bookings, trucks, payments and masters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.operators.book import distinct_lines
from steelyard.operators.scan import ID_BUCKET_WIDTH, ordered_scan, value_bucket


def sales_register(sales: DataFrame, dealers: DataFrame, people: DataFrame,
                   terms: DataFrame, balances: DataFrame) -> DataFrame:
    """Every sale of a known dealer with its dealer, area, stored sales person and money status.

    The person's name is the one stored on the sale, not the dealer's current
    owner; the area is the current dealer's.
    """
    return (sales.select("sale_id", "dealer_id", "sales_person_id", "sale_date", "sale_invoice_no",
                         "payment_type", "status")
            .join(dealers.select("dealer_id", F.col("name").alias("dealer_name"), "area"), "dealer_id")
            .join(terms.select("sale_id", "credit_days", "credit_date"), "sale_id")
            .join(balances, "sale_id")
            .join(people.select("sales_person_id", F.col("name").alias("sales_person_name")),
                  "sales_person_id", "left")
            .select("sale_id", "dealer_id", "sales_person_id", "sale_date", "sale_invoice_no",
                    "payment_type", "credit_days", "credit_date", "status", "total_amount",
                    "amount_received", "balance_due", "payment_stat", "dealer_name", "area",
                    "sales_person_name"))


def _sorted_children(df: DataFrame, key: str, sort_cols: list[str], value_cols: list[str],
                     alias: str) -> DataFrame:
    """Collect a child table per parent key as an array of structs in a given order."""
    return df.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(
            F.struct(*[F.col(c) for c in sort_cols]).alias("k"),
            F.struct(*[F.col(c) for c in value_cols]).alias("v")))).alias(alias)
    ).select(key, F.transform(alias, lambda x: x["v"]).alias(alias))


def _or_empty(col: str, elem_type: str) -> F.Column:
    return F.coalesce(F.col(col), F.array().cast(f"array<{elem_type}>")).alias(col)


def sale_detail(register: DataFrame, dealers: DataFrame, factories: DataFrame, lines: DataFrame,
                line_totals: DataFrame, allocations: DataFrame,
                dispatches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each sale with dealer address, its lines, the lots they drew from, trucks and receipts.

    Every child table is aggregated to one array per sale first and then
    left-joined to the header, so no child multiplies another.
    """
    items = (distinct_lines(lines).select("sale_item_id", "sale_id", "factory_id", "size_mm",
                                          "sale_qty", "sale_rate")
             .join(factories.select("factory_id", F.col("name").alias("factory_name")), "factory_id")
             .join(line_totals.select("sale_item_id", "line_total"), "sale_item_id", "left"))
    items_a = _sorted_children(items, "sale_id", ["sale_item_id"],
                               ["sale_item_id", "factory_id", "factory_name", "size_mm", "sale_qty",
                                "sale_rate", "line_total"], "items")
    # The order in which lots are served: by received date, undated ones last, then id.
    allocs = allocations.withColumn("_undated", F.col("received_date").isNull())
    allocs_a = _sorted_children(allocs, "sale_id", ["sale_item_id", "_undated", "received_date", "booking_item_id"],
                                ["sale_item_id", "booking_item_id", "booking_id", "received_date",
                                 "purchase_rate", "allocated_qty"], "allocations")
    disp_a = _sorted_children(dispatches, "sale_id", ["dispatch_id"],
                              ["dispatch_id", "truck_number", "dispatch_date", "delivery_status",
                               "delivered_date"], "dispatch")
    pay_a = _sorted_children(receipts, "sale_id", ["payment_date", "payment_id"],
                             ["payment_id", "payment_date", "amount", "payment_mode"], "payments")
    return (register.select("sale_id", "dealer_id", "dealer_name", "status")
            .join(dealers.select("dealer_id", F.col("address").alias("dealer_address")), "dealer_id")
            .join(items_a, "sale_id", "left").join(allocs_a, "sale_id", "left")
            .join(disp_a, "sale_id", "left").join(pay_a, "sale_id", "left")
            .select("sale_id", "dealer_name", "dealer_address", "status",
                    _or_empty("items", "struct<sale_item_id:bigint,factory_id:bigint,factory_name:string,"
                              "size_mm:int,sale_qty:decimal(14,3),sale_rate:decimal(14,2),"
                              "line_total:decimal(14,2)>"),
                    _or_empty("allocations", "struct<sale_item_id:bigint,booking_item_id:bigint,"
                              "booking_id:bigint,received_date:date,purchase_rate:decimal(14,2),"
                              "allocated_qty:decimal(14,3)>"),
                    _or_empty("dispatch", "struct<dispatch_id:bigint,truck_number:string,"
                              "dispatch_date:date,delivery_status:string,delivered_date:date>"),
                    _or_empty("payments", "struct<payment_id:bigint,payment_date:date,"
                              "amount:decimal(14,2),payment_mode:string>")))


def booking_detail(factories: DataFrame, products: DataFrame, bookings: DataFrame,
                   lots: DataFrame) -> DataFrame:
    """Each booking of a known factory with its lots (product size, quantity, rate, status)."""
    items = lots.join(products.select("product_id", "size_mm"), "product_id")
    items_a = _sorted_children(items, "booking_id", ["booking_item_id"],
                               ["booking_item_id", "size_mm", "booked_qty", "purchase_rate", "status",
                                "received_date"], "items")
    return (bookings.select("booking_id", "factory_id", "booking_date", "brand")
            .join(factories.select("factory_id", F.col("name").alias("factory_name")), "factory_id")
            .join(items_a, "booking_id", "left")
            .select("booking_id", "factory_id", "factory_name", "booking_date", "brand",
                    _or_empty("items", "struct<booking_item_id:bigint,size_mm:int,booked_qty:decimal(14,3),"
                              "purchase_rate:decimal(14,2),status:string,received_date:date>")))


def dispatch_board(dispatches: DataFrame, sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Every truck trip with its sale's status and invoice and its dealer's name and area."""
    return (dispatches.select("dispatch_id", "sale_id", "truck_number", "dispatch_date", "delivery_status",
                              "delivered_date", "delivery_location")
            .join(sales.select("sale_id", F.col("status").alias("sale_status"), "sale_invoice_no",
                               "dealer_id"), "sale_id")
            .join(dealers.select("dealer_id", F.col("name").alias("dealer_name"), "area"), "dealer_id")
            .select("dispatch_id", "sale_id", "truck_number", "dispatch_date", "delivery_status",
                    "delivered_date", "delivery_location", "sale_status", "sale_invoice_no", "dealer_name",
                    "area"))


def supplier_payment_register(payouts: DataFrame, factories: DataFrame) -> DataFrame:
    """Supplier payments with the name of the payment's own factory."""
    return (payouts.join(factories.select("factory_id", F.col("name").alias("factory_name")), "factory_id")
            .select("payment_id", "factory_id", "factory_name", "booking_id", "amount", "payment_date",
                    "payment_mode", "reference_number"))


def dealer_payment_register(receipts: DataFrame, dealers: DataFrame, sales: DataFrame) -> DataFrame:
    """Receipts with the receipt's own dealer name and the sale's invoice number."""
    return (receipts.join(dealers.select("dealer_id", F.col("name").alias("dealer_name")), "dealer_id")
            .join(sales.select("sale_id", "sale_invoice_no"), "sale_id")
            .select("payment_id", "dealer_id", "dealer_name", "sale_id", "sale_invoice_no", "amount",
                    "payment_date", "payment_mode", "reference_number"))


def dealer_directory(dealers: DataFrame, people: DataFrame) -> DataFrame:
    """All dealers with their sales person's name; unassigned dealers stay."""
    return (dealers.select("dealer_id", "name", "area", "sales_person_id")
            .join(people.select("sales_person_id", F.col("name").alias("sales_person_name")),
                  "sales_person_id", "left")
            .select("dealer_id", "name", "area", "sales_person_id", "sales_person_name"))


def assignable_dealers(dealers: DataFrame, people: DataFrame, person_id: int) -> DataFrame:
    """Dealers not on the person's roster (unassigned ones included) with their current owner."""
    return (dealers.where(~F.col("sales_person_id").eqNullSafe(F.lit(person_id)))
            .select("dealer_id", "name", "sales_person_id")
            .join(people.select("sales_person_id", F.col("name").alias("current_owner")),
                  "sales_person_id", "left")
            .select("dealer_id", "name", "sales_person_id", "current_owner"))


def salesperson_roster(people: DataFrame, dealers: DataFrame) -> DataFrame:
    """Each person with their dealers (by name in code-point order, then id) and the count."""
    per = _sorted_children(dealers.where(F.col("sales_person_id").isNotNull()), "sales_person_id",
                           ["name", "dealer_id"], ["dealer_id", "name"], "dealers")
    return (people.select("sales_person_id", "name", "area").join(per, "sales_person_id", "left")
            .select("sales_person_id", "name", "area",
                    _or_empty("dealers", "struct<dealer_id:bigint,name:string>"))
            .withColumn("dealer_count", F.size("dealers").cast("int")))


def user_directory(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Resolve looked-up emails to active users ignoring case; credentials never appear.

    ``emails`` has one column ``lookup_email``.  Both sides are joined on the
    lower-cased text.
    """
    active = users.where(F.col("is_active")).select(
        "user_id", "name", "email", "role", "linked_sales_person_id",
        F.lower("email").alias("_k"))
    return (emails.select("lookup_email", F.lower("lookup_email").alias("_k"))
            .join(active, "_k").drop("_k"))


def scope_sales(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Per user, how many sales the role scope lets them see.

    A Sales user linked to a person sees that person's sales; everyone else
    sees all.  Counts per person are aggregated once and joined to users, so
    sales are never multiplied by users.
    """
    per_person = sales.where(F.col("sales_person_id").isNotNull()).groupBy("sales_person_id").agg(
        F.count(F.lit(1)).alias("_n"))
    total = sales.agg(F.count(F.lit(1)).alias("_all")).withColumn("_k", F.lit(1))
    scoped = (F.col("role") == "Sales") & F.col("linked_sales_person_id").isNotNull()
    return (users.withColumn("_k", F.lit(1)).join(total, "_k")
            .join(per_person.withColumnRenamed("sales_person_id", "linked_sales_person_id"),
                  "linked_sales_person_id", "left")
            .select("user_id", "role",
                    F.when(scoped, F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.col("_all"))
                    .cast("bigint").alias("visible_sales")))


def master_lookup(master: DataFrame, key: str, ids: list[int] | None = None) -> DataFrame:
    """A master table in key order (``row_no``), or only the rows whose key is in ``ids``."""
    rows = master if ids is None else master.where(F.col(key).isin(list(ids)))
    tagged = rows.withColumn("_all", F.lit(0)).withColumn("_kb", value_bucket(key, ID_BUCKET_WIDTH))
    numbered = ordered_scan(tagged, ["_all"], ["_kb"], [key], row_numbers=["row_no"])
    return numbered.withColumn("row_no", F.col("row_no").cast("int")).drop("_all", "_kb")
