"""A book folder with its derived frames built once and shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from steelyard.operators import book as b
from steelyard.operators import fifo
from steelyard.operators import stock
from steelyard.sources.tables import Tables, load_tables


class Book:
    """Tables of one book plus the values the source keeps derived (allocations, balances, totals)."""

    def __init__(self, spark: SparkSession, root: str | None = None, tables: Tables | None = None):
        self.spark = spark
        self.root = root
        self.t = tables if tables is not None else load_tables(spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        return self.t[name]

    @cached_property
    def allocations(self) -> DataFrame:
        """FIFO allocations of all live lines (with sale_id)."""
        return fifo.fifo_allocations(self.t["sale_order_lines"], self.t["sale_orders"], self.t["booking_lots"])

    @cached_property
    def lot_balances(self) -> DataFrame:
        return fifo.drained_balances(self.t["booking_lots"], b.live_lines(self.t["sale_order_lines"], self.t["sale_orders"]))

    @cached_property
    def available_lots(self) -> DataFrame:
        return fifo.available_lots(self.t["booking_lots"])

    @cached_property
    def line_totals(self) -> DataFrame:
        return b.line_totals(self.t["sale_order_lines"])

    @cached_property
    def sale_totals(self) -> DataFrame:
        return b.sale_totals(self.t["sale_orders"], self.t["sale_order_lines"])

    @cached_property
    def sale_balances(self) -> DataFrame:
        return b.sale_balances(self.t["sale_orders"], self.t["sale_order_lines"], self.t["dealer_receipts"])

    @cached_property
    def credit_terms(self) -> DataFrame:
        return b.credit_terms(self.t["sale_orders"])

    @cached_property
    def sold_by_size(self) -> DataFrame:
        return stock.sold_by_size(self.t["sale_order_lines"], self.t["sale_orders"], self.t["truck_dispatches"])
