"""Quality jobs: constraint findings, allocation audit and the table load check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import fifo, quality
from steelyard.plans.book import Book
from steelyard.session import SMALL_TASKS, session_settings
from steelyard.sources import tables as tbl
from steelyard.sources.snapshots import batch_id_for, commit_snapshot, output_root, read_snapshot_table


def check_constraints(spark: SparkSession, root: str, out_root: str | None = None,
                      batch_id: str | None = None) -> DataFrame:
    """Findings of every declared constraint, written as a quality table and returned from it."""
    bk = Book(spark, root)
    target = out_root or output_root(spark)
    batch_id = batch_id or batch_id_for(spark, "quality", root)
    with session_settings(spark, SMALL_TASKS):
        commit_snapshot(spark, target, batch_id, {"constraint_findings": quality.check_constraints(bk.t)})
    return read_snapshot_table(spark, target, batch_id, "constraint_findings")


def audit_allocations(spark: SparkSession, root: str) -> DataFrame:
    """The FIFO allocation table audited against the lot rules."""
    bk = Book(spark, root)
    allocs = fifo.fifo_allocate(bk["sale_order_lines"], bk["sale_orders"], bk["booking_lots"])
    return quality.audit_allocations(allocs, bk["sale_order_lines"], bk["sale_orders"], bk["booking_lots"])


def table_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Every table read with its declared schema: rows, distinct keys, repeated rows."""
    return tbl.table_load_check(spark, root)
