"""Master refresh: new sales people and dealers replace the old ones and the sales side starts empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.operators.fifo import AVAILABLE, CLOSED
from steelyard.schemas import SCHEMAS
from steelyard.sources.snapshots import commit_snapshot, output_root

SALES_SIDE = ("sale_orders", "sale_order_lines", "truck_dispatches", "dealer_receipts")
REFRESH_TABLES = ("factory_master", "sales_staff", "dealer_master", "app_users", "purchase_bookings",
                  "booking_lots", "supplier_payouts", "sale_orders", "sale_order_lines", "truck_dispatches",
                  "dealer_receipts")


def _conform(df: DataFrame, table: str, loaded_at: dt.datetime | None) -> DataFrame:
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "created_at":
            stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
            cols.append(stamp.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def refreshed_tables(tables, people: DataFrame, dealers: DataFrame, factories: DataFrame | None = None,
                     loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The book after a master import: people and dealers replaced, the sales side empty.

    Users are kept but unlinked from sales people.  Lots are reset to their
    booked quantity with Closed lots reopened (allocations are gone).  Without
    a new factory sheet, factories, bookings, lots and supplier payments stay.
    """
    out = {
        "factory_master": tables["factory_master"] if factories is None
        else _conform(factories, "factory_master", loaded_at),
        "sales_staff": _conform(people, "sales_staff", loaded_at),
        "dealer_master": _conform(dealers, "dealer_master", loaded_at),
        "app_users": tables["app_users"].withColumn("linked_sales_person_id", F.lit(None).cast("bigint")),
        "purchase_bookings": tables["purchase_bookings"],
        "booking_lots": tables["booking_lots"].withColumn(
            "status", F.when(F.col("status") == CLOSED, F.lit(AVAILABLE)).otherwise(F.col("status"))),
        "supplier_payouts": tables["supplier_payouts"],
    }
    if factories is not None:
        for t in ("purchase_bookings", "booking_lots", "supplier_payouts"):
            out[t] = tables[t].limit(0)
    for t in SALES_SIDE:
        out[t] = tables[t].limit(0)
    return {t: out[t] for t in REFRESH_TABLES}


def refresh_masters(spark: SparkSession, tables, people: DataFrame, dealers: DataFrame,
                    factories: DataFrame | None = None, batch_id: str = "master-refresh",
                    out_root: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Write the refreshed book as a new snapshot and return its row count per table."""
    new = refreshed_tables(tables, people, dealers, factories, loaded_at)
    return commit_snapshot(spark, out_root or output_root(spark), batch_id, new)
