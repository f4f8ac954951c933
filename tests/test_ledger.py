"""Trade ledger against SQL; running ledger against a row-by-row model of the same rule."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from steelyard.operators import ledger as lg
from steelyard.plans import ledger
from tests.conftest import assert_same, duck_for, sf_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(ledger.trade_ledger, ledger.TRADE_LEDGER_SQL),
                                     (ledger.trade_ledger_totals, ledger.TRADE_LEDGER_TOTALS_SQL)],
                         ids=["trade_ledger", "trade_ledger_totals"])
def test_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same(job(spark, root), duck_for(root), sql)


def model_running_ledger(lots, lines):
    """The merge rule walked row by row: lots and lines as (id, qty) lists in ledger order."""
    out, placed_hi, lo, j = [], Decimal(0), Decimal(0), 0
    b = Decimal(0)
    spans = []
    for lid, q in lots:
        spans.append((lid, q, lo, lo + q))
        lo += q
    for sid, sq in lines:
        a = b + sq
        mine = []
        while j < len(spans) and b <= spans[j][2] < a:
            mine.append(spans[j])
            j += 1
        for lid, q, l, h in mine[1:]:
            out.append((lid, None, h - mine[0][1] - b))
        if mine:
            placed_hi = max(placed_hi, max(h for _, _, _, h in mine))
        out.append((mine[0][0] if mine else None, sid, placed_hi - a))
        b = a
    for lid, q, l, h in spans[j:]:
        out.append((lid, None, h - b))
    return [(i + 1,) + r for i, r in enumerate(out)]


def _frame(spark, lots, lines, factory=1):
    rows = [(factory, lg.PURCHASE, i + 1, lid, Decimal(q)) for i, (lid, q) in enumerate(lots)]
    rows += [(factory, lg.SALE, i + 1, sid, Decimal(q)) for i, (sid, q) in enumerate(lines)]
    schema = T.StructType([T.StructField("factory_id", T.LongType()), T.StructField("side", T.StringType()),
                           T.StructField("row_no", T.IntegerType()), T.StructField("item_id", T.LongType()),
                           T.StructField("qty", T.DecimalType(14, 3))])
    return spark.createDataFrame(rows, schema)


def _run(spark, lots, lines):
    got = lg.running_ledger(_frame(spark, lots, lines)).orderBy("row_no").collect()
    return [(r.row_no, r.booking_item_id, r.sale_item_id, r.balance) for r in got]


def test_worked_example(spark):
    got = _run(spark, [(1, 10), (2, 20), (3, 30), (4, 40)], [(1, 35), (2, 5)])
    assert [(g[1], g[2], int(g[3])) for g in got] == [(2, None, 20), (3, None, 50), (1, 1, 25),
                                                       (None, 2, 20), (4, None, 60)]


@pytest.mark.parametrize("lots,lines", [
    ([(3, 40), (1, 100), (2, 60)], [(1, 30), (2, 15)]),
    ([], [(1, 5), (2, 7)]),
    ([(1, 5), (2, 7)], []),
    ([(1, 10), (2, 10)], [(1, 10), (2, 10), (3, 1)]),
    ([(1, 1), (2, 1), (3, 1)], [(1, 50)]),
])
def test_against_model(spark, lots, lines):
    want = model_running_ledger([(i, Decimal(q)) for i, q in lots], [(i, Decimal(q)) for i, q in lines])
    assert _run(spark, lots, lines) == want


def test_whole_tables_against_model(spark):
    root = sf_dir("sf0.001")
    tl = ledger.trade_ledger(spark, root).collect()
    got = ledger.running_ledger(spark, root).collect()
    by_factory = {}
    for r in got:
        by_factory.setdefault(r.factory_id, []).append((r.row_no, r.booking_item_id, r.sale_item_id, r.balance))
    facts = {r.factory_id for r in tl}
    assert set(by_factory) == facts
    for f in facts:
        lots = sorted((r.row_no, r.item_id, r.qty) for r in tl if r.factory_id == f and r.side == lg.PURCHASE)
        lines = sorted((r.row_no, r.item_id, r.qty) for r in tl if r.factory_id == f and r.side == lg.SALE)
        want = model_running_ledger([(i, q) for _, i, q in lots], [(i, q) for _, i, q in lines])
        assert sorted(by_factory[f]) == want


def test_tiny_buckets_give_the_same_ledgers(spark):
    from steelyard.sources.tables import load_tables
    t = load_tables(spark, sf_dir("sf0.001"))
    args = (t["purchase_bookings"], t["bar_products"], t["booking_lots"], t["sale_orders"], t["sale_order_lines"],
            t["dealer_master"])
    wide = lg.trade_ledger(*args)
    tiny = lg.trade_ledger(*args, id_width=3)
    assert wide.exceptAll(tiny).count() == 0 and tiny.exceptAll(wide).count() == 0
    a = lg.running_ledger(wide)
    b = lg.running_ledger(wide, id_width=2, qty_width=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
