"""Sale balances kept current from streams of sale lines and dealer receipts.

Lines are de-duplicated by line id across the whole stream: every line id seen
stays in state, as business dates set no watermark and a late line still counts.
That state grows with the lines, so it lies on disk in Spark's RocksDB state store,
with a small cache in memory.  Line totals and receipts are summed per sale in one
streaming aggregation in update mode.  Every micro-batch writes the full balance of
each sale that changed in it to an idempotent batch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from steelyard.schemas import MONEY, MONEY_SUM
from steelyard.session import session_settings
from steelyard.streaming.sinks import STATE_ON_DISK, read_latest, write_batch


def sale_sums(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Streaming per-sale sums of rounded line totals and receipts."""
    uniq = lines.dropDuplicates(["sale_item_id"])
    priced = uniq.select("sale_id", F.round(F.col("sale_qty") * F.col("sale_rate"), 2).cast(MONEY).alias("line_total"),
                         F.lit(None).cast(MONEY).alias("amount"))
    paid = receipts.select("sale_id", F.lit(None).cast(MONEY).alias("line_total"), F.col("amount").cast(MONEY))
    return priced.unionByName(paid).groupBy("sale_id").agg(
        F.sum("line_total").alias("lines_total"), F.sum("amount").alias("received"))


def with_balance(sums: DataFrame) -> DataFrame:
    """Total, received, due and payment status from ``lines_total`` and ``received`` (null for none)."""
    total = F.coalesce("lines_total", F.lit(0)).cast(MONEY)
    received = F.coalesce("received", F.lit(0)).cast(MONEY_SUM)
    return sums.select(
        "sale_id", total.alias("total_amount"), received.alias("amount_received"),
        (total - received).cast(MONEY_SUM).alias("balance_due"),
        F.when(received <= 0, F.lit("Pending")).when(received >= total, F.lit("Paid"))
        .otherwise(F.lit("Partially Paid")).alias("payment_stat"))


def start(lines: DataFrame, receipts: DataFrame, sink: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the query; with ``available_now`` it processes what is there and stops."""
    writer = (sale_sums(lines, receipts).writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(with_balance(df), sink, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with session_settings(lines.sparkSession, STATE_ON_DISK):
        return writer.start()


def current_balances(spark: SparkSession, sales: DataFrame, sink: str) -> DataFrame:
    """The latest balance of every known sale; one without lines and receipts has a total of zero."""
    latest = read_latest(spark, sink, "sale_id")
    if latest is None:
        nothing = F.lit(None).cast(MONEY_SUM)
        return with_balance(sales.select("sale_id", nothing.alias("lines_total"), nothing.alias("received")))
    # Total and received amount give the other columns, also where a sale has no balance yet.
    return with_balance(sales.select("sale_id").join(latest, "sale_id", "left").select(
        "sale_id", F.col("total_amount").alias("lines_total"), F.col("amount_received").alias("received")))
