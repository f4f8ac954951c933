"""Hands out lots in turns, oldest lot first, one ordered queue per pool.

Once it is known which sales are accepted, pools don't depend on each other any
more: a sale's lines in one pool only ever touch that pool's lots.  Every pool is
therefore a stream of its own, in which lots arrive, sales give their old lots
back and take new ones.  A task keeps one pool's lots and the allocations of the
sales that changed there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steelyard.operators.book import POOL

LOT = "struct<booking_item_id:long,received_date:date,balance_qty:decimal(24,3)>"
LINES = "array<struct<sale_item_id:long,sale_qty:decimal(14,3)>>"
HELD = "array<struct<booking_item_id:long,allocated_qty:decimal(24,3)>>"
PLACED = "sale_id long, sale_item_id long, booking_item_id long, allocated_qty decimal(14,3)"


class _Queue:
    """A pool's lots with stock left, oldest received date first, undated ones last, then by id."""

    def __init__(self) -> None:
        self.balance: dict[int, Decimal] = {}
        self._key: dict[int, tuple] = {}
        self._waiting: list[tuple] = []
        self._queued: set[int] = set()

    def arrive(self, lot: dict) -> None:
        number, day = lot["booking_item_id"], lot["received_date"]
        self._key[number] = (day is None, str(day), number)
        self.balance[number] = Decimal(0)
        self.give(number, lot["balance_qty"])

    def give(self, lot: int, qty: Decimal) -> None:
        """Return stock to a lot; one that may not be allocated any more keeps it out of the queue."""
        if lot in self.balance:
            self.balance[lot] += qty
            if self.balance[lot] > 0 and lot not in self._queued:
                self._queued.add(lot)
                heapq.heappush(self._waiting, self._key[lot])

    def take(self, need: Decimal) -> list[tuple[int, Decimal]]:
        taken = []
        while need > 0 and self._waiting:
            lot = self._waiting[0][-1]
            part = min(self.balance[lot], need)
            if part > 0:
                taken.append((lot, part))
                self.balance[lot] -= part
                need -= part
            if self.balance[lot] <= 0:
                heapq.heappop(self._waiting)
                self._queued.discard(lot)
        return taken


def _serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pool, lots, held = None, _Queue(), {}
    for rows in batches:
        out = []
        for factory, product, lot, sale, lines, old, last in zip(*(rows[c] for c in rows.columns)):
            if (factory, product) != pool:
                pool, lots, held = (factory, product), _Queue(), {}
            if lot is not None:
                lots.arrive(lot)
                continue
            back = held.pop(sale) if sale in held else [(a["booking_item_id"], a["allocated_qty"]) for a in old] if old is not None else []
            for number, qty in back:
                lots.give(number, qty)
            taken = [(line["sale_item_id"], *part) for line in sorted(lines, key=lambda x: x["sale_item_id"])
                     for part in lots.take(line["sale_qty"])]
            if last:
                out += [(sale, *part) for part in taken]
            else:
                held[sale] = [part[1:] for part in taken]
        yield pd.DataFrame(out, columns=["sale_id", "sale_item_id", "booking_item_id", "allocated_qty"])


def serve_in_turns(turns: DataFrame, lots: DataFrame) -> DataFrame:
    """Allocate the lines of every turn from the lots that its pool has by then.

    ``turns``: one row per accepted sale (or edit) and pool, with factory_id, product_id,
    ``at`` (its turn), sale_id, ``lines`` (LINES), ``old`` (HELD: what the sale held there
    before its first turn; null for none) and ``last`` (the sale has no later turn).
    ``lots``: factory_id, product_id, ``at`` (when it arrives, of the same type; null comes
    first) and ``lot`` (LOT).  Every turn must fit, which the caller has settled.
    Returns the allocations that each sale holds after its last turn.
    """
    events = (turns.select(*POOL, "at", F.lit(None).cast(LOT).alias("lot"), "sale_id", "lines", "old", "last")
              .unionByName(lots.join(turns.select(*POOL).distinct(), POOL, "left_semi").select(*POOL, "at", "lot"),
                           allowMissingColumns=True))
    return (events.repartition(*POOL).sortWithinPartitions(*POOL, "at", F.col("lot").isNull())
            .select(*POOL, "lot", "sale_id", "lines", "old", "last").mapInPandas(_serve, PLACED))
