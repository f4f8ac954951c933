"""Settlement jobs: replay dealer receipts and supplier payments as posting requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.operators import money, settlement
from steelyard.plans.book import Book
from steelyard.plans.money import SALE_MONEY_CTES
from steelyard.sources.snapshots import batch_id_for, commit_snapshot, output_root, read_snapshot_table

ADMIT_DEALER_PAYMENTS_SQL = f"""
WITH RECURSIVE {SALE_MONEY_CTES},
req AS (SELECT r.payment_id, r.sale_id, r.amount, t.total_amount,
               ROW_NUMBER() OVER (PARTITION BY r.sale_id ORDER BY r.payment_id) AS k
        FROM dealer_receipts r LEFT JOIN sale_tot t USING (sale_id)),
walk AS (
  SELECT payment_id, sale_id, k, amount <= total_amount AS accepted,
         CAST(total_amount AS DECIMAL(38,2)) AS before,
         CAST(CASE WHEN amount <= total_amount THEN total_amount - amount ELSE total_amount END AS DECIMAL(38,2)) AS rem
  FROM req WHERE k = 1 AND total_amount IS NOT NULL
  UNION ALL
  SELECT q.payment_id, q.sale_id, q.k, q.amount <= w.rem, w.rem,
         CAST(CASE WHEN q.amount <= w.rem THEN w.rem - q.amount ELSE w.rem END AS DECIMAL(38,2))
  FROM walk w JOIN req q ON q.sale_id = w.sale_id AND q.k = w.k + 1)
SELECT payment_id, sale_id, accepted, CASE WHEN accepted THEN NULL ELSE 'exceeds_balance' END AS reason,
       CAST(before AS DECIMAL(24,2)) AS balance_before FROM walk
UNION ALL
SELECT payment_id, sale_id, FALSE, 'sale_not_found', NULL FROM req WHERE total_amount IS NULL
"""


def admit_dealer_payments(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every dealer receipt replayed as a posting request in payment id order.

    Accepted receipts and rejected requests (with reason) are committed as one
    snapshot; the decisions are returned from it.
    """
    bk = Book(spark, root)
    decided = settlement.admit_dealer_payments(bk["dealer_receipts"], bk.sale_totals)
    target = out_root or output_root(spark)
    batch = batch_id_for(spark, "dealer-receipts-replay", root)
    commit_snapshot(spark, target, batch, {
        "decisions": decided,
        "accepted_receipts": bk["dealer_receipts"].join(decided.where("accepted").select("payment_id"),
                                                        "payment_id", "left_semi"),
        "rejected_requests": decided.where(~F.col("accepted")).select("payment_id", "sale_id", "reason"),
    })
    return read_snapshot_table(spark, target, batch, "decisions")


def settle_supplier_payments(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every supplier payment replayed as a settlement request in payment id order.

    Settled slices and rejected requests (with reason) are committed as one
    snapshot; the decisions are returned from it.
    """
    bk = Book(spark, root)
    values = money.booked_value_per_booking(bk["booking_lots"])
    decided = settlement.settle_supplier_payments(bk["supplier_payouts"], bk["purchase_bookings"], values)
    target = out_root or output_root(spark)
    batch = batch_id_for(spark, "supplier-payments-replay", root)
    commit_snapshot(spark, target, batch, {
        "decisions": decided,
        "settled_slices": decided.where("accepted").select("payment_id", "factory_id", "booking_id", "settled"),
        "rejected_requests": decided.where(~F.col("accepted")).select("payment_id", "factory_id", "booking_id",
                                                                       "reason"),
    })
    return read_snapshot_table(spark, target, batch, "decisions")
