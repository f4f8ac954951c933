"""Export jobs: display statements, JSON lines and snapshot commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import exports
from steelyard.plans import money, registers
from steelyard.plans.book import Book
from steelyard.schemas import TABLE_NAMES
from steelyard.sources.snapshots import batch_id_for, commit_snapshot, output_root


def format_statement(spark: SparkSession, root: str) -> DataFrame:
    """Factory payables as display text: rupees, lakh/crore and compact styles."""
    return exports.format_statement(money.factory_payables(spark, root))


def format_dates_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sales register dates, invoice labels and dues as display text."""
    return exports.format_dates_labels(registers.sales_register(spark, root))


def report_json_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The sales register as JSON lines, written as a folder of files and returned as (sale_id, json)."""
    rows = exports.json_lines(registers.sales_register(spark, root), "sale_id")
    target = out_path or f"{output_root(spark)}/exports/{batch_id_for(spark, 'sales-register-json', root)}"
    rows.select("json").write.mode("overwrite").text(target)
    return rows


def snapshot_commit(spark: SparkSession, root: str, out_root: str | None = None,
                    batch_id: str | None = None) -> DataFrame:
    """Every book table written unchanged as one complete snapshot; rows written per table."""
    bk = Book(spark, root)
    return commit_snapshot(spark, out_root or output_root(spark), batch_id or batch_id_for(spark, "book", root),
                           {n: bk[n] for n in TABLE_NAMES})
