"""Settling payments in arrival order: dealer receipts against sale balances, supplier payments against bills.

Both are one rule: requests against a budget (a sale's total, a bill's booked
value) are taken in order and accepted while the amount fits what is left.  The
rule is settled in rounds of bucketed running sums, so a budget with very many
requests is spread over tasks.  In each round a request is

* accepted if it fits beside all earlier ones that are accepted or still open;
* rejected if it doesn't fit beside the earlier accepted ones alone.  What is left
  of a budget soon falls below most amounts, and then all of those go at once.

A last bounded number of open requests is taken in order, budget by budget.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.operators.links import linked_groups
from steelyard.operators.scan import ID_BUCKET_WIDTH, ordered_scan, value_bucket
from steelyard.schemas import MONEY, MONEY_SUM

_REM = "decimal(38,5)"
IN_ORDER_REQUESTS = 200_000  # so many open requests are taken in order instead of in further rounds


def _take_in_order(batches: Iterator[pd.DataFrame], key: str, order_col: str) -> Iterator[pd.DataFrame]:
    """Decide open requests one after the other; accepted ones among them only add to what is taken."""
    budget, taken = None, Decimal(0)
    for pdf in batches:
        out = []
        for k, o, amount, room, is_open in zip(pdf[key], pdf[order_col], pdf["_a"], pdf["_room"], pdf["_open"]):
            if k != budget:
                budget, taken = k, Decimal(0)
            fits = not is_open or taken + amount <= room
            if fits:
                taken += amount
            if is_open:
                out.append((k, o, fits))
        yield pd.DataFrame(out, columns=[key, order_col, "accepted"])


def _decide(rows: DataFrame, key: str, order_col: str, in_order: int) -> DataFrame:
    """``key``, ``order_col`` and ``accepted`` of each of ``rows``, which have ``_a`` (amount), ``_room`` (left at first) and ``_b``."""
    rows = rows.select(key, order_col, "_b", "_a", "_room", F.lit(True).alias("_open"))
    verdicts = []
    while (left := rows.where("_open").count()) > in_order:
        scanned = ordered_scan(
            rows.withColumns({"_wait": F.when(F.col("_open"), F.col("_a")).otherwise(0), "_new": F.when(F.col("_open"), 0).otherwise(F.col("_a"))}),
            [key], ["_b"], [order_col], sums=[("_wait", "_waiting", True), ("_new", "_taken", False)])
        room = (F.col("_room") - F.col("_taken")).cast(_REM)
        judged = scanned.where("_open").withColumn("_room", room).withColumn(
            "accepted", F.when(F.col("_waiting") <= F.col("_room"), True).when(F.col("_a") > F.col("_room"), False))
        verdicts.append(judged.where("accepted is not null").select(key, order_col, "accepted"))
        rows = judged.where("accepted is null or accepted").select(
            key, order_col, "_b", "_a", "_room", F.col("accepted").isNull().alias("_open"))
    if left:
        kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in (key, order_col))
        verdicts.append(rows.repartition(key).sortWithinPartitions(key, order_col).select(key, order_col, "_a", "_room", "_open")
                        .mapInPandas(functools.partial(_take_in_order, key=key, order_col=order_col), f"{kinds}, accepted boolean"))
    return functools.reduce(DataFrame.unionByName, verdicts) if verdicts else rows.select(key, order_col, F.lit(True).alias("accepted"))


def spend_in_order(requests: DataFrame, key: str, order_col: str, amount: str, budget: str,
                   id_width: int = ID_BUCKET_WIDTH, in_order: int = IN_ORDER_REQUESTS) -> DataFrame:
    """Accept requests per ``key`` in ``order_col`` order while ``amount`` (above zero) fits the remaining ``budget``.

    ``budget`` is the key's starting amount, repeated on each of its rows.
    Returns the requests with ``accepted`` and ``before`` (what the key had
    left just before the request).  Rejected requests change nothing.
    ``in_order`` only moves work between rounds and the last pass, never a decision.
    """
    r = requests.withColumn("_b", value_bucket(order_col, id_width))
    r = ordered_scan(r, [key], ["_b"], [order_col], sums=[(amount, "_upto", True)])
    r = r.withColumn("_safe", F.col("_upto") <= F.col(budget))
    safe = (r.where("_safe")
            .withColumn("accepted", F.lit(True))
            .withColumn("before", (F.col(budget) - (F.col("_upto") - F.col(amount))).cast(_REM)))
    spent = r.where("_safe").groupBy(key).agg(F.sum(amount).alias("_spent"))
    contested = (r.where(~F.col("_safe")).join(spent, key, "left")
                 .withColumn("_a", F.col(amount).cast(_REM))
                 .withColumn("_room", (F.col(budget) - F.coalesce("_spent", F.lit(0))).cast(_REM)))
    decided = contested.join(_decide(contested, key, order_col, in_order), [key, order_col])
    # With every decision known, what a request found is one more running sum.
    found = ordered_scan(decided.withColumn("_used", F.when(F.col("accepted"), F.col("_a")).otherwise(0)), [key], ["_b"], [order_col],
                         sums=[("_used", "_earlier", False)]).withColumn("before", (F.col("_room") - F.col("_earlier")).cast(_REM))
    cols = [c for c in requests.columns] + ["accepted", "before"]
    return safe.select(*cols).unionByName(found.select(*cols))


def admit_dealer_payments(receipts: DataFrame, totals: DataFrame) -> DataFrame:
    """Receipts replayed in payment id order, each accepted only within its sale's remaining balance.

    ``totals``: sale_id, total_amount of every existing sale.  A receipt for an
    unknown sale is rejected 'sale_not_found'; one above the remaining balance
    'exceeds_balance'.  Dealer, sale status and dates are not checked.
    """
    req = receipts.select("payment_id", "sale_id", "amount").join(totals, "sale_id", "left")
    known = req.where(F.col("total_amount").isNotNull())
    decided = spend_in_order(known, "sale_id", "payment_id", "amount", "total_amount")
    unknown = req.where(F.col("total_amount").isNull())
    return (decided.select("payment_id", "sale_id", "accepted",
                           F.when(~F.col("accepted"), F.lit("exceeds_balance")).alias("reason"),
                           F.col("before").cast(MONEY_SUM).alias("balance_before"))
            .unionByName(unknown.select("payment_id", "sale_id", F.lit(False).alias("accepted"),
                                        F.lit("sale_not_found").alias("reason"),
                                        F.lit(None).cast(MONEY_SUM).alias("balance_before"))))


def settle_supplier_payments(payouts: DataFrame, bookings: DataFrame, bill_values: DataFrame) -> DataFrame:
    """Supplier payments replayed in payment id order against their bills.

    ``bill_values``: booking_id, booked_value of bookings with lots.  A payment
    without a bill is one general slice of its whole amount.  A payment naming
    a bill counts only when the bill belongs to the payment's factory and has
    lots; it is settled whole on the bill when the amount is within the bill's
    signed outstanding (booked value less earlier slices), else rejected
    'exceeds_outstanding' (also when the bill does not count).
    """
    general = payouts.where(F.col("booking_id").isNull()).select(
        "payment_id", "factory_id", "booking_id", F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"), F.col("amount").cast(MONEY).alias("settled"))
    named = (payouts.where(F.col("booking_id").isNotNull())
             .select("payment_id", "factory_id", "booking_id", "amount")
             .join(bookings.select("booking_id", F.col("factory_id").alias("_bill_factory")), "booking_id", "left")
             .join(bill_values.select("booking_id", "booked_value"), "booking_id", "left"))
    counts = (F.col("_bill_factory") == F.col("factory_id")) & F.col("booked_value").isNotNull()
    counted = spend_in_order(named.where(counts), "booking_id", "payment_id", "amount", "booked_value")
    out_counted = counted.select(
        "payment_id", "factory_id", "booking_id", "accepted",
        F.when(~F.col("accepted"), F.lit("exceeds_outstanding")).alias("reason"),
        F.when(F.col("accepted"), F.col("amount")).cast(MONEY).alias("settled"))
    out_void = named.where(~F.coalesce(counts, F.lit(False))).select(
        "payment_id", "factory_id", "booking_id", F.lit(False).alias("accepted"),
        F.lit("exceeds_outstanding").alias("reason"), F.lit(None).cast(MONEY).alias("settled"))
    return general.unionByName(out_counted).unionByName(out_void)


PAISA = Decimal("0.01")
SLICE_SCHEMA = ("seq long, factory_id long, accepted boolean, reason string, "
                "slices array<struct<booking_id:long,amount:decimal(14,2)>>")


def _fold_bill_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Requests of one group of bills after the other, in seq order; ``settled`` keeps what each of its bills has taken."""
    current, settled = None, {}
    for pdf in batches:
        out = []
        for group, seq, fac, amount, bills in zip(pdf["group"], pdf["seq"], pdf["factory_id"], pdf["amount"], pdf["bills"]):
            if group != current:
                current, settled = group, {}
            chosen = sorted(bills, key=lambda b: (b["booking_date"], b["booking_id"]))
            outstanding = [(b["booking_id"], Decimal(b["booked_value"]).quantize(PAISA, ROUND_HALF_UP) - settled.get(b["booking_id"], Decimal(0)))
                           for b in chosen]
            if amount > sum((o for _, o in outstanding), Decimal(0)):
                out.append((seq, fac, False, "exceeds_outstanding", []))
                continue
            left, slices = amount, []
            for bid, o in outstanding:
                take = min(max(o, Decimal(0)), left)
                if take > 0:
                    slices.append({"booking_id": bid, "amount": take})
                    settled[bid] = settled.get(bid, Decimal(0)) + take
                    left -= take
            out.append((seq, fac, True, None, slices))
        yield pd.DataFrame(out, columns=["seq", "factory_id", "accepted", "reason", "slices"])


def settle_selected_bills(requests: DataFrame, bills: DataFrame) -> DataFrame:
    """Payments spread over the bills they select, in ``seq`` order.

    ``requests``: seq, factory_id, amount and ``booking_ids`` (null or empty:
    a general payment, one uncapped slice with no bill).  ``bills``:
    booking_id, factory_id, booking_date, booked_value.  Selected bills of
    other factories are ignored.  A request above the signed total outstanding
    of its bills is rejected; otherwise bills are filled by date then id, each
    up to its outstanding (values are rounded to paise), bills at or below zero skipped.

    Requests depend on each other only through common bills.  Every group of
    requests that bills connect is taken in order; groups run in parallel.
    """
    general = F.coalesce(F.size("booking_ids"), F.lit(0)) <= 0
    picked = (requests.where(~general).select("seq", "factory_id", "amount", F.explode(F.array_distinct("booking_ids")).alias("booking_id"))
              .join(bills.where("booked_value is not null").select(
                  "booking_id", "factory_id", "booking_date", F.col("booked_value").cast("decimal(38,5)").alias("booked_value")),
                  ["booking_id", "factory_id"])
              .groupBy("seq", "factory_id", "amount")
              .agg(F.collect_list(F.struct("booking_id", "booking_date", "booked_value")).alias("bills")))
    first = F.array_min("bills.booking_id")
    groups = linked_groups(picked.select(first.alias("a"), F.explode("bills.booking_id").alias("b")))
    settled = (picked.withColumn("node", first).join(groups, "node").repartition("group").sortWithinPartitions("group", "seq")
               .select("group", "seq", "factory_id", "amount", "bills").mapInPandas(_fold_bill_requests, SLICE_SCHEMA))
    slices = "array<struct<booking_id:long,amount:decimal(14,2)>>"
    whole = requests.where(general).select(
        "seq", "factory_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
        F.array(F.struct(F.lit(None).cast("long").alias("booking_id"), "amount")).cast(slices).alias("slices"))
    # What is left names only bills that don't count, so nothing is outstanding.
    void = requests.where(~general).join(picked.select("seq"), "seq", "left_anti").select(
        "seq", "factory_id", (F.col("amount") <= 0).alias("accepted"),
        F.when(F.col("amount") > 0, F.lit("exceeds_outstanding")).alias("reason"), F.array().cast(slices).alias("slices"))
    return whole.unionByName(settled).unionByName(void)
