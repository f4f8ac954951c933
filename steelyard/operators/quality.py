"""Data quality: declared table constraints, sale request validation and allocation audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steelyard.operators.book import live_lines
from steelyard.operators.fifo import AVAILABLE
from steelyard.operators.scan import ID_BUCKET_WIDTH, ordered_scan, value_bucket
from steelyard.schemas import (ENUM_COLUMNS, LENGTH_LIMITS, NOT_NULL, PAYMENT_MODES, PAYMENT_TYPES, POSITIVE_COLUMNS,
                               QTY_SUM, REFERENCES, SALE_STATUSES, UNIQUE_VALUES, USER_ROLES, key_of)


def _finding(df: DataFrame, table: str, column: str, rule: str, key: F.Column | None = None) -> DataFrame:
    k = F.col(key_of(table)) if key is None else key
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     k.cast("string").alias("key"), F.lit(rule).alias("rule"))


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per violation of the book's declared constraints.

    Rules: not_null, unique (a key value on several rows, once per value),
    unique_value (a repeated name, size or email; one row per row involved),
    positive, enum, length (characters) and reference (a non-null id missing
    from the table it names).  What a row shows by itself is judged in one pass
    over its table; the others are aggregates and anti-joins.
    """
    broken: dict[str, list] = {table: [] for table in tables}

    def rule(table: str, column: str, name: str, fails: Column) -> None:
        broken[table].append(F.when(fails, F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("rule"))))

    for table, cols in NOT_NULL.items():
        for c in cols:
            rule(table, c, "not_null", F.col(c).isNull())
    for table, col in POSITIVE_COLUMNS:
        rule(table, col, "positive", F.col(col) <= 0)
    for table, col, allowed in ENUM_COLUMNS:
        rule(table, col, "enum", ~F.col(col).isin(*allowed))
    for table, col, limit in LENGTH_LIMITS:
        rule(table, col, "length", F.char_length(col) > limit)
    out = [tables[table].select(F.col(key_of(table)).cast("string").alias("key"), F.explode(F.array_compact(F.array(*rules))).alias("r"))
           .select(F.lit(table).alias("table_name"), "r.column_name", "key", "r.rule") for table, rules in broken.items() if rules]
    for table in NOT_NULL:
        key = key_of(table)
        rep = tables[table].groupBy(key).count().where(F.col("count") > 1)
        out.append(_finding(rep, table, key, "unique"))
    for table, col in UNIQUE_VALUES:
        t = tables[table]
        rep = t.groupBy(col).count().where((F.col("count") > 1) & F.col(col).isNotNull()).select(col)
        out.append(_finding(t.join(rep, col, "left_semi"), table, col, "unique_value"))
    for table, col, ref in REFERENCES:
        ref_key = key_of(ref)
        known = tables[ref].select(F.col(ref_key).alias(col)).distinct()
        missing = tables[table].where(F.col(col).isNotNull()).join(known, col, "left_anti")
        out.append(_finding(missing, table, col, "reference"))
    result = out[0]
    for f in out[1:]:
        result = result.unionByName(f)
    return result.distinct()


SALE_RULES = ("no_items", "bad_quantity", "bad_rate", "bad_credit_days", "bad_payment_type", "bad_status")


def validate_sale_requests(requests: DataFrame) -> DataFrame:
    """Every broken rule of each sale request, in a fixed order; ``reasons`` is [] when valid.

    ``requests``: sale_id, payment_type, credit_days, status and ``items``, an
    array of (sale_qty, sale_rate, purchase_rate).  All checks are array
    higher-order functions evaluated in the JVM.
    """
    items = F.coalesce(F.col("items"), F.array())
    checks = [
        F.when(F.size(items) == 0, F.lit("no_items")),
        F.when(F.exists(items, lambda x: x["sale_qty"] <= 0), F.lit("bad_quantity")),
        F.when(F.exists(items, lambda x: (x["sale_rate"] < 0) | (x["purchase_rate"] < 0)), F.lit("bad_rate")),
        F.when(F.col("credit_days") < 0, F.lit("bad_credit_days")),
        F.when(~F.coalesce(F.col("payment_type").isin(*PAYMENT_TYPES), F.lit(False)), F.lit("bad_payment_type")),
        F.when(~F.coalesce(F.col("status").isin(*SALE_STATUSES), F.lit(False)), F.lit("bad_status")),
    ]
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return requests.select("sale_id", reasons.alias("reasons")).select(
        "sale_id", (F.size("reasons") == 0).alias("valid"), "reasons")


def audit_allocations(allocations: DataFrame, lines: DataFrame, sales: DataFrame, lots: DataFrame,
                      id_width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Findings of an allocation table against the lot rules.

    ``allocations``: sale_item_id, booking_item_id, allocated_qty (with or
    without sale_id).  Rules: lot_missing, pool_mismatch, lot_not_available,
    overdrawn (one row per lot, at the first line whose running allocation,
    by sale then line, passes the booked quantity) and not_covered (a live
    line allocated less than its quantity; short_qty is the shortfall).
    """
    uniq = lines.dropDuplicates(["sale_item_id"])
    a = (allocations.select("sale_item_id", "booking_item_id", "allocated_qty")
         .join(uniq.select("sale_item_id", "sale_id", F.col("factory_id").alias("l_f"),
                           F.col("product_id").alias("l_p")), "sale_item_id", "left"))
    lot_cols = lots.select("booking_item_id", "factory_id", "product_id", "status", "booked_qty")
    with_lot = a.join(lot_cols, "booking_item_id", "left")
    no_short = F.lit(None).cast(QTY_SUM).alias("short_qty")

    def rule(df, name):
        return df.select(F.lit(name).alias("rule"), "sale_item_id", "booking_item_id", no_short)

    missing = rule(a.join(lot_cols.select("booking_item_id"), "booking_item_id", "left_anti"), "lot_missing")
    mismatch = rule(with_lot.where(F.col("factory_id").isNotNull() &
                                   ((F.col("factory_id") != F.col("l_f")) | (F.col("product_id") != F.col("l_p")))),
                    "pool_mismatch")
    unavailable = rule(with_lot.where(F.col("status").isNotNull() & (F.col("status") != AVAILABLE)),
                       "lot_not_available")
    running = ordered_scan(
        with_lot.where(F.col("booked_qty").isNotNull())
        .withColumn("_sid", F.coalesce("sale_id", F.lit(0)))
        .withColumn("_b", value_bucket("_sid", id_width)),
        ["booking_item_id"], ["_b"], ["_sid", "sale_item_id"], sums=[("allocated_qty", "_cum", True)])
    overdrawn = rule(running.where((F.col("_cum") > F.col("booked_qty")) &
                                   (F.col("_cum") - F.col("allocated_qty") <= F.col("booked_qty"))), "overdrawn")
    per_line = allocations.groupBy("sale_item_id").agg(F.sum("allocated_qty").alias("_got"))
    short = (live_lines(lines, sales).join(per_line, "sale_item_id", "left")
             .withColumn("_short", F.col("sale_qty") - F.coalesce("_got", F.lit(0)))
             .where(F.col("_short") > 0)
             .select(F.lit("not_covered").alias("rule"), "sale_item_id",
                     F.lit(None).cast("bigint").alias("booking_item_id"),
                     F.col("_short").cast(QTY_SUM).alias("short_qty")))
    return missing.unionByName(mismatch).unionByName(unavailable).unionByName(overdrawn).unionByName(short)


EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def _reasons(requests: DataFrame, key: str, checks: list) -> DataFrame:
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return requests.select(key, reasons.alias("reasons")).select(key, (F.size("reasons") == 0).alias("valid"),
                                                                 "reasons")


def validate_booking_requests(requests: DataFrame) -> DataFrame:
    """Booking requests: seq, factory_id, items of (booked_qty, purchase_rate)."""
    items = F.coalesce(F.col("items"), F.array())
    return _reasons(requests, "seq", [
        F.when(F.col("factory_id").isNull(), F.lit("no_factory")),
        F.when(F.size(items) == 0, F.lit("no_items")),
        F.when(F.exists(items, lambda x: x["booked_qty"] <= 0), F.lit("bad_quantity")),
        F.when(F.exists(items, lambda x: x["purchase_rate"] < 0), F.lit("bad_rate")),
    ])


def validate_payment_requests(requests: DataFrame) -> DataFrame:
    """Supplier or dealer payment requests: seq, amount, payment_mode."""
    return _reasons(requests, "seq", [
        F.when(~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("bad_amount")),
        F.when(~F.coalesce(F.col("payment_mode").isin(*PAYMENT_MODES), F.lit(False)), F.lit("bad_payment_mode")),
    ])


def validate_dispatch_requests(requests: DataFrame) -> DataFrame:
    """Dispatch requests: seq, sale_id."""
    return _reasons(requests, "seq", [F.when(F.col("sale_id").isNull(), F.lit("no_sale"))])


def validate_master_requests(requests: DataFrame) -> DataFrame:
    """Master rows: seq, name, and where present email, role and size_mm."""
    checks = [F.when(F.coalesce(F.length(F.trim(F.col("name"))) == 0, F.lit(True)), F.lit("empty_name"))]
    if "email" in requests.columns:
        checks.append(F.when(~F.coalesce(F.col("email").rlike(EMAIL_SHAPE), F.lit(False)), F.lit("bad_email")))
    if "role" in requests.columns:
        checks.append(F.when(~F.coalesce(F.col("role").isin(*USER_ROLES), F.lit(False)), F.lit("bad_role")))
    if "size_mm" in requests.columns:
        checks.append(F.when(~F.coalesce(F.col("size_mm") > 0, F.lit(False)), F.lit("bad_size")))
    return _reasons(requests, "seq", checks)
