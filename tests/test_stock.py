"""Stock jobs against their SQL statements on the small and odd tables."""

import pytest

from steelyard.plans import stock
from tests.conftest import assert_same, duck_for, sf_dir

CASES = [
    (stock.available_lots, stock.AVAILABLE_LOTS_SQL),
    (stock.fifo_allocate, stock.FIFO_ALLOCATE_SQL),
    (stock.lot_balances, stock.LOT_BALANCES_SQL),
    (stock.reset_lot_balances, stock.RESET_LOT_BALANCES_SQL),
    (stock.sold_by_size, stock.SOLD_BY_SIZE_SQL),
    (stock.factory_stock_value, stock.FACTORY_STOCK_VALUE_SQL),
    (stock.opening_stock_totals, stock.OPENING_STOCK_TOTALS_SQL),
    (stock.opening_stock, stock.OPENING_STOCK_SQL),
    (stock.lot_ledger, stock.LOT_LEDGER_SQL),
    (stock.stock_summary, stock.STOCK_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same(job(spark, root), duck_for(root), sql)


def test_fifo_laws(spark):
    from pyspark.sql import functions as F
    root = sf_dir("odd")
    bal = stock.lot_balances(spark, root)
    assert bal.where((F.col("balance_qty") < 0) | (F.col("balance_qty") > F.col("booked_qty"))).count() == 0


def test_stock_position_refresh_equals_factory_stock_value(spark, tmp_path):
    root = sf_dir("sf0.001")
    first = stock.stock_position_refresh(spark, root, str(tmp_path), "b1")
    again = stock.stock_position_refresh(spark, root, str(tmp_path), "b1")
    want = stock.factory_stock_value(spark, root)
    assert sorted(first.collect()) == sorted(want.collect()) == sorted(again.collect())


def test_refresh_snapshots_are_per_input(spark, tmp_path):
    small = stock.stock_position_refresh(spark, sf_dir("sf0.001"), str(tmp_path))
    odd = stock.stock_position_refresh(spark, sf_dir("odd"), str(tmp_path))
    assert sorted(odd.collect()) == sorted(stock.factory_stock_value(spark, sf_dir("odd")).collect())
    assert sorted(small.collect()) != sorted(odd.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drained_balances_equal_allocated_ones(spark, folder):
    from steelyard.operators import fifo
    from steelyard.plans.book import Book
    book = Book(spark, sf_dir(folder))
    allocated = fifo.lot_balances(book["booking_lots"], book.allocations)
    assert sorted(map(str, book.lot_balances.collect())) == sorted(map(str, allocated.collect()))
