"""Deliveries applied to stored tables, of which only the changed id ranges are written again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.operators import changes
from steelyard.sources.ranged_tables import Change, change_ranged_tables, read_ranged_table


def store_deliveries(spark: SparkSession, root: str, batch_id: str, base_id: str, requests: DataFrame,
                     as_of: str | dt.date | None = None) -> DataFrame:
    """Mark trucks and their sales delivered in the tables of batch ``base_id``, as batch ``batch_id``.

    ``requests``: dispatch_id, delivered_date (null means ``as_of``).  Returns per
    table and id range its rows and whether this batch wrote it.
    """
    trucks = read_ranged_table(spark, root, base_id, "truck_dispatches")
    sales = read_ranged_table(spark, root, base_id, "sale_orders")
    per_sale, updated = changes.mark_delivered(requests, trucks, sales, as_of)
    delivered = updated.join(requests.select("dispatch_id"), "dispatch_id", "left_semi")
    closed = (sales.drop("status").join(per_sale.select("sale_id", F.col("status_after").alias("status")).distinct(), "sale_id")
              .select(sales.columns))
    out = change_ranged_tables(spark, root, batch_id, base_id, {"truck_dispatches": Change("dispatch_id", delivered),
                                                                "sale_orders": Change("sale_id", closed)})
    return (out.where(F.col("id_range").isNotNull())
            .select("table_name", "id_range", "row_count", (F.col("batch_id") == batch_id).alias("rewritten")))
