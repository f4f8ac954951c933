"""Every event on every status of a sale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from steelyard.streaming.order_status import decide, start

STATUSES = ("Pending", "Dispatched", "Delivered", "Cancelled")
#: Status after each event, in the order of STATUSES; a reason in lower case means rejected.
OUTCOMES = {
    "dispatch": ("Dispatched", "Dispatched", "Delivered", "cancelled"),
    "deliver": ("Delivered", "Delivered", "Delivered", "Delivered"),
    "cancel": ("Cancelled", "Cancelled", "delivered", "Cancelled"),
    "edit": ("Pending", "locked", "locked", "Pending"),
    "delete": (None, None, None, None),
}


@pytest.mark.parametrize("event", OUTCOMES)
def test_outcomes(event):
    for status, outcome in zip(STATUSES, OUTCOMES[event]):
        accepted, reason, after, _ = decide(status, True, event)
        if outcome is not None and outcome.islower():
            assert (accepted, reason, after) == (False, outcome, status)
        else:
            assert (accepted, reason, after) == (True, None, outcome)


def test_delivery_needs_a_truck_and_events_need_a_sale():
    assert decide("Pending", False, "deliver") == (False, "no_dispatch", "Pending", False)
    assert decide("Pending", False, "dispatch")[3]
    assert decide(None, True, "edit")[:2] == (False, "not_found")
    assert decide("Pending", True, "paint")[:2] == (False, "unknown_event")


EVENTS = "sale_id long, seq long, event string, initial_status string, initial_truck boolean"


@pytest.mark.parametrize("remembered", [True, False])
def test_deleted_sales_are_forgotten_after_a_while(spark, tmp_path, remembered):
    def run(*events):
        spark.createDataFrame(events, EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(EVENTS).parquet(f"{tmp_path}/in")
        assert start(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                     remember_deleted_ms=3_600_000 if remembered else 1).awaitTermination(120)
        rows = spark.read.parquet(f"{tmp_path}/out").where(F.col("seq").isin([e[1] for e in events])).collect()
        return {r.seq: (r.accepted, r.reason, r.status_before, r.status_after) for r in rows}

    assert run((1, 1, "dispatch", "Pending", False), (1, 2, "delete", "Pending", False),
               (2, 3, "dispatch", "Pending", False)) == {
        1: (True, None, "Pending", "Dispatched"), 2: (True, None, "Dispatched", None),
        3: (True, None, "Pending", "Dispatched")}
    # Sale 1 comes with the status from before its deletion; sale 3 was deleted before the stream began.
    assert run((1, 4, "cancel", "Dispatched", True), (2, 5, "deliver", "Pending", False),
               (3, 6, "edit", None, False)) == {
        4: (False, "not_found", None, None) if remembered else (True, None, "Dispatched", "Cancelled"),
        5: (True, None, "Dispatched", "Delivered"), 6: (False, "not_found", None, None)}


def test_neighbouring_sales_share_a_state_entry(spark, tmp_path):
    """Thousands of sales take a few entries, and each still goes on from its own status."""
    for batch, event in enumerate(("dispatch", "deliver")):
        sales = spark.range(3000).select(F.col("id").alias("sale_id"), (F.col("id") + 3000 * batch).alias("seq"), F.lit(event).alias("event"),
                                         F.when(F.col("id") % 3 == 0, "Cancelled").otherwise("Pending").alias("initial_status"),
                                         F.lit(False).alias("initial_truck"))
        sales.write.mode("append").parquet(f"{tmp_path}/in")
        query = start(spark.readStream.schema(EVENTS).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert query.awaitTermination(120)
        assert sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) <= 3
    last = spark.read.parquet(f"{tmp_path}/out").where("event = 'deliver'")
    assert {(r.sale_id % 3 == 0, r.reason, r.status_after) for r in last.collect()} == {
        (True, "no_dispatch", "Cancelled"), (False, None, "Delivered")}
    assert last.count() == 3000
