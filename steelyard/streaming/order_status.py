"""Order status kept per sale from a stream of dispatch, delivery, cancel, edit and delete events.

The state machine of a sale:

=========  ============  ==============  ==============  ==============
event      Pending       Dispatched      Delivered       Cancelled
=========  ============  ==============  ==============  ==============
dispatch   Dispatched    unchanged       unchanged       rejected
deliver    Delivered     Delivered       Delivered       Delivered
cancel     Cancelled     Cancelled       rejected        Cancelled
edit       Pending       rejected        rejected        Pending
delete     removed       removed         removed         removed
=========  ============  ==============  ==============  ==============

Delivery also needs a truck: a dispatch accepted earlier or a stored one.
State lies on the executors' disks, one entry for each short range of sale ids, so a
batch reads and writes it once per range instead of once per sale.  Every event comes
out with its decision, so rejected events are part of the output.

A deleted sale is remembered for a set time only.  Until then its events are
rejected whatever status they carry; afterwards the status that an event brings
from the stored sales decides, which is null for a deleted sale.  The time must
therefore exceed the delay with which deletions reach the stored sales.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from steelyard.session import session_settings
from steelyard.streaming.sinks import NO_IDLE_BATCHES, STATE_ON_DISK

OUTPUT_SCHEMA = ("sale_id long, seq long, event string, accepted boolean, reason string, "
                 "status_before string, status_after string")
REMEMBER_DELETED_MS = 7 * 24 * 3600 * 1000
SALES_PER_ENTRY = 1024  # width of the sale id range that shares one state entry


def decide(status: str | None, has_truck: bool, event: str) -> tuple[bool, str | None, str | None, bool]:
    """(accepted, reason, status after, has truck after) of one event on one sale."""
    if status is None:
        return False, "not_found", None, has_truck
    if event == "dispatch":
        if status == "Cancelled":
            return False, "cancelled", status, has_truck
        return True, None, "Dispatched" if status == "Pending" else status, True
    if event == "deliver":
        if not has_truck:
            return False, "no_dispatch", status, has_truck
        return True, None, "Delivered", has_truck
    if event == "cancel":
        if status == "Delivered":
            return False, "delivered", status, has_truck
        return True, None, "Cancelled", has_truck
    if event == "edit":
        if status in ("Dispatched", "Delivered"):
            return False, "locked", status, has_truck
        return True, None, "Pending", has_truck
    if event == "delete":
        return True, None, None, has_truck
    return False, "unknown_event", status, has_truck


class SaleStatus(StatefulProcessor):
    """Decides the events of a range of sales in ``seq`` order, from each sale's status kept so far."""

    def __init__(self, remember_deleted_ms: int):
        self.remember_deleted_ms = remember_deleted_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sales = handle.getValueState("sales", "sale_id array<long>, status array<string>, has_truck array<boolean>")
        self.deleted = handle.getMapState("deleted", "sale_id long", "deleted boolean", self.remember_deleted_ms)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(rows)).sort_values("seq")
        kept = self.sales.get()
        known = {} if kept is None else {sale: (status, truck) for sale, status, truck in zip(*kept)}
        known |= {sale: (None, False) for (sale,) in self.deleted.keys()}
        began, out = {}, []
        ids = [None] * len(events) if key[0] is None else events["sale_id"].tolist()
        for sale, seq, event, first_status, first_truck in zip(
                ids, *(events[c].tolist() for c in ("seq", "event", "initial_status", "initial_truck"))):
            status, has_truck = known.get(sale) or (first_status, bool(first_truck))
            began.setdefault(sale, status)
            ok, reason, after, has_truck = decide(status, has_truck, event)
            after = after if ok else status
            out.append((sale, seq, event, ok, reason, status, after))
            known[sale] = after, has_truck
        for sale, status in began.items():
            if status is not None and known[sale][0] is None:
                self.deleted.updateValue((sale,), (True,))
        live = [(sale, status, bool(truck)) for sale, (status, truck) in known.items() if status is not None]
        if live:
            self.sales.update(tuple(list(column) for column in zip(*live)))
        elif kept is not None:
            self.sales.clear()
        yield pd.DataFrame(out, columns=["sale_id", "seq", "event", "accepted", "reason", "status_before",
                                         "status_after"])

    def close(self) -> None:
        pass


def decisions(events: DataFrame, remember_deleted_ms: int = REMEMBER_DELETED_MS) -> DataFrame:
    """Per-event decisions. ``events``: sale_id, seq, event, initial_status, initial_truck."""
    return events.withColumn("sales", F.floor(F.col("sale_id") / SALES_PER_ENTRY)).groupBy("sales").transformWithStateInPandas(
        SaleStatus(remember_deleted_ms), OUTPUT_SCHEMA, "Append", "ProcessingTime")


def start(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
          remember_deleted_ms: int = REMEMBER_DELETED_MS) -> StreamingQuery:
    """Start the order-status query; with ``available_now`` it processes what is there and stops."""
    writer = (decisions(events, remember_deleted_ms).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # State that expires asks for another batch after every batch, so a query that ends by itself never would.
    with session_settings(events.sparkSession, STATE_ON_DISK | NO_IDLE_BATCHES):
        return writer.start()
