"""Allocations and lot balances kept current as lots and sales arrive as streams.

Lots and sales (with their lines) arrive in entry-time order.  A sale may only
use lots entered before it (a lot and a sale entered at the same instant count
the lot first), at their balances after every earlier accepted sale; it is
accepted whole or not at all, and an accepted line takes its pool's visible
lots oldest first (received date, undated last, then lot id).  A lot entered
late with an old received date therefore takes its FIFO place for later
sales only.

Each micro-batch is applied with ``foreachBatch``:

1. every sale sees its own stock: per pool, a running sum of what was open before
   the batch and of the lots entered before the sale;
2. sales are accepted or rejected in entry order by parallel rounds of running sums
   (see :mod:`steelyard.operators.admission`);
3. accepted lines take their lots pool by pool, in one ordered queue per pool, while
   the batch's lots join the queues at their entry time;
4. allocations, rejected sales, the balances of all lots that were entered or used, the
   open lots and the ids of lines seen are written to ``batch_id=N`` folders, the open
   lots last.  A replayed batch overwrites its own folders and reads the open lots
   of the batch before it, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from steelyard.operators.admission import settle_requests
from steelyard.operators.book import POOL
from steelyard.operators.fifo import AVAILABLE, CLOSED
from steelyard.operators.placement import HELD, LINES, LOT, serve_in_turns
from steelyard.operators.scan import ordered_scan, value_bucket
from steelyard.schemas import QTY_SUM
from steelyard.session import checkpoint_dir
from steelyard.sources.snapshots import fs_path, path_exists
from steelyard.streaming.sinks import read_latest, write_batch

LOT_KIND, SALE_KIND = 0, 1
SCAN_SPAN = 3_600_000_000  # microseconds of entry time in one bucket of an ordered scan
OPEN_LOTS = "booking_item_id long, factory_id long, product_id long, received_date date, balance_qty decimal(24,3)"


def _latest_state_batch(spark: SparkSession, state: str, before: int) -> int | None:
    """The newest fully written state batch before ``before`` (one listing of the state folder)."""
    fs, p = fs_path(spark, state)
    if not fs.exists(p):
        return None
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and int(name.split("=", 1)[1]) < before \
                and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def _in_entry_order(asked: DataFrame, arrived: DataFrame, stock: DataFrame) -> DataFrame:
    """Sales' demand per pool with ``seq``, their place in entry order, and ``stock``, all their pool received before them.

    ``asked``: sale_id, factory_id, product_id, d, entered.  ``arrived``: lots with entered and balance_qty.
    ``stock``: open stock of each pool before the batch.
    """
    sales = asked.select("sale_id", "entered").distinct().withColumn("_all", F.lit(0)).withColumn("_b", value_bucket("entered", SCAN_SPAN))
    places = ordered_scan(sales, ["_all"], ["_b"], ["entered", "sale_id"], row_numbers=["seq"]).select("sale_id", "seq")
    none = F.lit(None)
    events = (asked.select(*POOL, "entered", F.lit(SALE_KIND).alias("kind"), F.col("sale_id").alias("id"), "d", F.lit(0).cast(QTY_SUM).alias("qty"))
              .unionByName(arrived.select(*POOL, "entered", F.lit(LOT_KIND).alias("kind"), F.col("booking_item_id").alias("id"),
                                          none.cast(QTY_SUM).alias("d"), F.col("balance_qty").alias("qty"))))
    seen = ordered_scan(events.withColumn("_b", value_bucket("entered", SCAN_SPAN)), POOL, ["_b"], ["entered", "kind", "id"],
                        sums=[("qty", "_entered_stock", True)])
    return (seen.where(F.col("kind") == SALE_KIND).withColumnRenamed("id", "sale_id").join(places, "sale_id")
            .join(stock, POOL, "left")
            .select("seq", "sale_id", "entered", *POOL, "d",
                    (F.col("_entered_stock") + F.coalesce("open_qty", F.lit(0))).cast(QTY_SUM).alias("stock")))


def apply_batch(spark: SparkSession, events: DataFrame, batch_id: int, out: str) -> None:
    """Apply one micro-batch of lot and sale events; see the module docstring."""
    checkpoint_dir(spark)
    state_path, seen_path = f"{out}/state", f"{out}/seen_lines"
    prev = _latest_state_batch(spark, state_path, batch_id)
    before = spark.createDataFrame([], OPEN_LOTS) if prev is None else spark.read.schema(OPEN_LOTS).parquet(f"{state_path}/batch_id={prev}")
    entered = F.unix_micros("created_at").alias("entered")
    arrived = (events.where(F.col("kind") == LOT_KIND)
               .select(entered, "lot.booking_item_id", "lot.factory_id", "lot.product_id", "lot.received_date",
                       F.col("lot.booked_qty").cast("decimal(24,3)").alias("balance_qty"), "lot.status"))
    available = arrived.where(F.col("status") == AVAILABLE)
    lines = (events.where((F.col("kind") == SALE_KIND) & (F.col("sale.status") != "Cancelled"))
             .select(entered, F.col("sale.sale_id").alias("sale_id"), F.explode("sale.lines").alias("l"))
             .select("entered", "sale_id", "l.sale_item_id", "l.factory_id", "l.product_id", "l.sale_qty").dropDuplicates(["sale_item_id"]))
    if path_exists(spark, seen_path):
        seen = spark.read.parquet(seen_path).where(F.col("batch_id") < batch_id).select("sale_item_id")
        lines = lines.join(seen, "sale_item_id", "left_anti")
    lines = lines.persist()

    wanted = lines.where("sale_qty > 0")
    asked = wanted.groupBy("sale_id", "entered", *POOL).agg(F.sum("sale_qty").cast(QTY_SUM).alias("d"))
    per_pool = _in_entry_order(asked, available, before.groupBy(*POOL).agg(F.sum("balance_qty").alias("open_qty"))).persist()
    at_once, _, later = settle_requests(per_pool.select("seq", *POOL, "d", "stock"))
    decided = (at_once if later is None else at_once.unionByName(later)).join(per_pool.select("seq", "sale_id").distinct(), "seq").persist()

    turn = F.struct("entered", F.lit(SALE_KIND).alias("kind"), F.col("sale_id").alias("id"))
    turns = (wanted.join(decided.where("accepted").select("sale_id"), "sale_id", "left_semi").groupBy("sale_id", "entered", *POOL)
             .agg(F.collect_list(F.struct("sale_item_id", "sale_qty")).cast(LINES).alias("lines"))
             .select(*POOL, turn.alias("at"), "sale_id", "lines", F.lit(None).cast(HELD).alias("old"), F.lit(True).alias("last")))
    lot = F.struct("booking_item_id", "received_date", "balance_qty").cast(LOT).alias("lot")
    entry = F.struct("entered", F.lit(LOT_KIND).alias("kind"), F.col("booking_item_id").alias("id"))
    stock = (available.select(*POOL, entry.alias("at"), lot)
             .unionByName(before.select(*POOL, F.lit(None).cast("struct<entered: bigint, kind: int, id: bigint>").alias("at"), lot)))
    placed = serve_in_turns(turns, stock).persist()

    write_batch(placed, f"{out}/allocations", batch_id)
    write_batch(decided.where("not accepted").select("sale_id"), f"{out}/rejects", batch_id)
    used = placed.groupBy("booking_item_id").agg(F.sum("allocated_qty").alias("used"))
    lots = (arrived.drop("entered").withColumn("new", F.lit(True))
            .unionByName(before.withColumns({"status": F.lit(AVAILABLE), "new": F.lit(False)}))
            .join(used, "booking_item_id", "left")
            .withColumn("balance_qty", (F.col("balance_qty") - F.coalesce("used", F.lit(0))).cast("decimal(24,3)")).persist())
    write_batch(lots.where("new or used > 0").select(
        "booking_item_id", *POOL, "balance_qty", F.when(F.col("balance_qty") == 0, CLOSED).otherwise(F.col("status")).alias("status")),
        f"{out}/balances", batch_id)
    write_batch(lines.select("sale_item_id"), seen_path, batch_id)
    still_open = lots.where((F.col("status") == AVAILABLE) & (F.col("balance_qty") > 0))
    write_batch(still_open.select("booking_item_id", *POOL, "received_date", "balance_qty"), state_path, batch_id)
    for kept in (lots, placed, decided, per_pool, lines):
        kept.unpersist()


def events_of(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """One event stream from a lot stream and a sale stream (sales carry a ``lines`` array)."""
    lot_ev = lots.select("created_at", F.lit(LOT_KIND).alias("kind"), F.struct(*lots.columns).alias("lot"),
                         F.lit(None).cast(T.StructType([T.StructField(f.name, f.dataType) for f in sales.schema.fields]))
                         .alias("sale"))
    sale_ev = sales.select("created_at", F.lit(SALE_KIND).alias("kind"),
                           F.lit(None).cast(T.StructType([T.StructField(f.name, f.dataType) for f in lots.schema.fields]))
                           .alias("lot"), F.struct(*sales.columns).alias("sale"))
    return lot_ev.unionByName(sale_ev)


def start(spark: SparkSession, events: DataFrame, out: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the query over one event stream (see :func:`events_of`) delivered in entry-time order.

    Lots and sales must share one stream: two independent sources are not
    read in step, so a micro-batch could hold sales entered after lots of the
    next batch.
    """
    writer = (events.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def allocations(spark: SparkSession, out: str) -> DataFrame:
    """All allocations written so far (one row per line and lot)."""
    return spark.read.parquet(f"{out}/allocations").groupBy("sale_item_id", "booking_item_id").agg(
        F.sum("allocated_qty").cast("decimal(14,3)").alias("allocated_qty"))


def balances(spark: SparkSession, out: str) -> DataFrame:
    """The latest balance and status of every lot entered so far; a lot without stock left is Closed."""
    return read_latest(spark, f"{out}/balances", "booking_item_id")
