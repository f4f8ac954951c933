"""Sale edits applied in turns, each against the stock as the edits before it left it.

An edit releases only its own sale's stock, and only at its turn; if its new lines
don't fit beside what all other sales hold then, the old ones stay.  A deleted
sale just gives its stock back at its turn.

Whether an edit fits depends on its pools' totals only, so edits are decided first,
in parallel rounds.  While some are open, a sale's use of a pool lies between two
bounds: the least and the most that its open edits may leave it with.  In each
round an edit is

* accepted if it fits every pool even beside the most that all others may use;
* rejected if in some pool it doesn't fit beside the least that they use.

Running sums of both bounds give every edit's room at once, and each round settles
at least the first open edit.  A last bounded number of open edits is decided in
order, with one total per pool.  Lots are handed out afterwards, pool by pool.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steelyard.operators.admission import ACCEPTED, OPEN, REJECTED, pool_groups
from steelyard.operators.book import POOL
from steelyard.operators.fifo import AVAILABLE, lot_balances
from steelyard.operators.placement import HELD, LINES, LOT, serve_in_turns
from steelyard.operators.scan import ID_BUCKET_WIDTH, ordered_scan, value_bucket

IN_ORDER_EDITS = 20_000  # so many open edits are decided in order instead of in further rounds
SUM = "decimal(30,3)"
UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _with_room(rows: DataFrame) -> DataFrame:
    """Each open sale's rows with the least and most change in use by all other sales before its turn.

    ``rows``: one per edit and pool that its sale ever uses, with ``d`` (what the edit
    asks for), ``held`` (what the sale had at first), ``room`` (the pool's stock beside settled
    sales), ``state`` and ``live`` (whether the sale has open edits).  Sales settled by
    now are taken off ``room`` and left out from then on.
    """
    own = Window.partitionBy("sale_id", *POOL)
    turns = own.orderBy("seq")
    # An accepted edit replaces whatever the open ones before it may have done.
    rows = rows.withColumn("_part", F.count(F.when(F.col("state") == ACCEPTED, 1)).over(turns.rowsBetween(*UP_TO_HERE)))
    part = Window.partitionBy("sale_id", *POOL, "_part").orderBy("seq").rowsBetween(*UP_TO_HERE)
    asked, start = F.when(F.col("state") != REJECTED, F.col("d")), F.when(F.col("_part") == 0, F.col("held"))
    rows = rows.withColumns({"_most": F.greatest(F.max(asked).over(part), start), "_least": F.least(F.min(asked).over(part), start)})
    rows = rows.withColumns({f"{c}_before": F.coalesce(F.lag(c).over(turns), "held") for c in ("_most", "_least")})
    zero = F.lit(0).cast(SUM)
    rows = rows.withColumns({
        "_up": F.when(F.col("live"), F.col("_most") - F.col("_most_before")).otherwise(zero),
        "_down": F.when(F.col("live"), F.col("_least") - F.col("_least_before")).otherwise(zero),
        "_settled": F.when(F.col("live"), zero).otherwise(F.col("_most") - F.col("_most_before"))})
    scanned = ordered_scan(rows, POOL, ["_b"], ["seq"],
                           sums=[("_up", "_all_up", False), ("_down", "_all_down", False), ("_settled", "_gone", False)])
    return scanned.where("live").select(
        "seq", "sale_id", *POOL, "_b", "d", "held", "state", (F.col("room") - F.col("_gone")).cast(SUM).alias("room"),
        (F.col("_all_up") - F.col("_most_before") + F.col("held")).cast(SUM).alias("most"),
        (F.col("_all_down") - F.col("_least_before") + F.col("held")).cast(SUM).alias("least"))


def _judge(rows: DataFrame) -> DataFrame:
    """One round: accept and reject the open edits that no open one can change."""
    edit, room = Window.partitionBy("seq"), F.col("room") + F.col("held") - F.col("d")
    fits = F.min((F.col("d") <= 0) | (F.col("most") <= room)).over(edit)
    short = F.max((F.col("d") > 0) & (F.col("least") > room)).over(edit)
    state = F.when(F.col("state") != OPEN, F.col("state")).when(fits, ACCEPTED).when(short, REJECTED).otherwise(OPEN)
    return (rows.withColumn("state", state).drop("most", "least")
            .withColumn("live", F.max(F.col("state") == OPEN).over(Window.partitionBy("sale_id"))))


def _in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the edits of open sales one after the other; settled ones among them only change what their sale uses."""
    changed: dict[tuple, Decimal] = defaultdict(Decimal)  # by all these sales, per pool
    uses: dict[tuple, Decimal] = {}
    for rows in batches:
        out = []
        for seq, sale, state, pools in zip(rows["seq"], rows["sale_id"], rows["state"], rows["pools"]):
            needs = [((p["factory_id"], p["product_id"]), p) for p in pools]
            fits = state == ACCEPTED or state == OPEN and all(
                p["d"] <= 0 or changed[k] - uses.get((sale, k), p["held"]) + p["d"] <= p["room"] for k, p in needs)
            if fits:
                for k, p in needs:
                    changed[k] += p["d"] - uses.get((sale, k), p["held"])
                    uses[sale, k] = p["d"]
            out.append((seq, fits))
        yield pd.DataFrame(out, columns=["seq", "accepted"])


def decide(rows: DataFrame, in_order: int = IN_ORDER_EDITS) -> DataFrame:
    """``seq`` and ``accepted`` of every edit in ``rows`` (see :func:`_with_room`).

    ``in_order`` only moves work between rounds and the last pass, never a decision.
    """
    rows = _judge(_with_room(rows.withColumns({"state": F.lit(OPEN), "live": F.lit(True)})))
    verdicts = []
    while True:
        verdicts.append(rows.where("not live").select("seq", (F.col("state") == ACCEPTED).alias("accepted")).distinct())
        rows = _with_room(rows)
        if (left := rows.select("seq").distinct().count()) <= in_order:
            break
        rows = _judge(rows)
    if left:
        rest = rows.withColumn("anchor", F.min(F.struct(*POOL)).over(Window.partitionBy("sale_id")))
        groups = pool_groups(rows.sparkSession, rest.select(
            *POOL, F.col("anchor.factory_id").alias("a_factory"), F.col("anchor.product_id").alias("a_product")))
        turns = (rest.join(F.broadcast(groups), POOL).groupBy("component", "seq", "sale_id", "state")
                 .agg(F.collect_list(F.struct(*POOL, "d", "held", "room")).alias("pools")))
        verdicts.append(turns.repartition("component").sortWithinPartitions("component", "seq")
                        .select("seq", "sale_id", "state", "pools").mapInPandas(_in_order, "seq long, accepted boolean"))
    out = verdicts[0]
    for more in verdicts[1:]:
        out = out.unionByName(more)
    return out


def apply_edits(edits: DataFrame, lots: DataFrame, allocations: DataFrame, in_order: int = IN_ORDER_EDITS,
                id_width: int = ID_BUCKET_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Decide ``edits`` (seq, sale_id, items, deleted) in ``seq`` order and hand out lots to what was accepted.

    Returns (seq, sale_id and accepted of every edit; the allocations of all sales with an accepted one).
    ``allocations`` must not overdraw a lot.
    """
    lines = edits.where("not deleted").select("seq", "sale_id", F.explode("items").alias("it")).select(
        "seq", "sale_id", "it.sale_item_id", "it.factory_id", "it.product_id", "it.sale_qty").where("sale_qty > 0")
    # Both are stored: deciding and placing read them, and each comes from all allocations.
    balances = lot_balances(lots, allocations).where(F.col("stored_status") == AVAILABLE).checkpoint()
    old = (allocations.select("sale_id", "booking_item_id", "allocated_qty")
           .join(edits.select("sale_id").distinct(), "sale_id", "left_semi")
           .join(balances.select("booking_item_id", *POOL), "booking_item_id").checkpoint())

    asked = lines.groupBy("seq", "sale_id", *POOL).agg(F.sum("sale_qty").cast(SUM).alias("d"))
    held = old.groupBy("sale_id", *POOL).agg(F.sum("allocated_qty").cast(SUM).alias("held"))
    used = asked.select("sale_id", *POOL).unionByName(held.select("sale_id", *POOL)).distinct()
    zero = F.lit(0).cast(SUM)
    rows = (edits.select("seq", "sale_id").join(used, "sale_id").join(asked, ["seq", "sale_id", *POOL], "left")
            .join(held, ["sale_id", *POOL], "left")
            .join(balances.groupBy(*POOL).agg(F.sum("balance_qty").cast(SUM).alias("room")), POOL, "left")
            .select("seq", "sale_id", *POOL, *(F.coalesce(c, zero).alias(c) for c in ("d", "held", "room")),
                    value_bucket("seq", id_width).alias("_b")))
    # An edit that neither held nor asks for stock always fits.
    decided = edits.select("seq", "sale_id").join(decide(rows, in_order), "seq", "left").select(
        "seq", "sale_id", F.coalesce("accepted", F.lit(True)).alias("accepted")).checkpoint()

    done = decided.where("accepted").withColumn("last", F.col("seq") == F.max("seq").over(Window.partitionBy("sale_id")))
    new = lines.groupBy("seq", *POOL).agg(F.collect_list(F.struct("sale_item_id", "sale_qty")).cast(LINES).alias("lines"))
    before = old.groupBy("sale_id", *POOL).agg(
        F.collect_list(F.struct("booking_item_id", "allocated_qty")).cast(HELD).alias("old"))
    turns = (done.join(used, "sale_id").join(new, ["seq", *POOL], "left").join(before, ["sale_id", *POOL], "left")
             .select(*POOL, F.col("seq").alias("at"), "sale_id", F.coalesce("lines", F.array().cast(LINES)).alias("lines"),
                     "old", "last"))
    stock = balances.select(*POOL, F.lit(None).cast("long").alias("at"),
                            F.struct("booking_item_id", "received_date", "balance_qty").cast(LOT).alias("lot"))
    return decided, serve_in_turns(turns, stock)
