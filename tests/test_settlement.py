"""Settlement replays against row-by-row models and SQL."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from steelyard.operators import settlement as st
from steelyard.operators.links import linked_groups
from steelyard.plans import settlement
from tests.conftest import assert_same, duck_for, sf_dir


def model_spend(rows, budgets):
    """rows: (key, order, amount); budgets: {key: amount} -> {order: (accepted, before)}."""
    left = dict(budgets)
    out = {}
    for key, order, amount in sorted(rows, key=lambda r: r[1]):
        before = left[key]
        ok = amount <= before
        if ok:
            left[key] = before - amount
        out[order] = (ok, before)
    return out


def test_receipts_example(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("o", T.LongType()),
                           T.StructField("a", T.DecimalType(14, 2)), T.StructField("b", T.DecimalType(14, 2))])
    df = spark.createDataFrame([(1, 1, Decimal(60), Decimal(100)), (1, 2, Decimal(50), Decimal(100)),
                                (1, 3, Decimal(40), Decimal(100))], schema)
    got = {r.o: (r.accepted, r.before) for r in st.spend_in_order(df, "k", "o", "a", "b").collect()}
    assert got == {1: (True, 100), 2: (False, 40), 3: (True, 40)}


def test_random_against_model(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 5), i, Decimal(rnd.randint(1, 60))) for i in range(1, 400)]
    budgets = {k: Decimal(rnd.randint(-20, 900)) for k in range(1, 6)}
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("o", T.LongType()),
                           T.StructField("a", T.DecimalType(14, 2)), T.StructField("b", T.DecimalType(14, 2))])
    df = spark.createDataFrame([(k, o, a, budgets[k]) for k, o, a in rows], schema)
    got = {r.o: (r.accepted, r.before) for r in st.spend_in_order(df, "k", "o", "a", "b").collect()}
    assert got == model_spend(rows, budgets)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dealer_payments_match_sql(spark, folder):
    root = sf_dir(folder)
    assert_same(settlement.admit_dealer_payments(spark, root), duck_for(root), settlement.ADMIT_DEALER_PAYMENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_supplier_payments_match_model(spark, folder):
    root = sf_dir(folder)
    con = duck_for(root)
    values = dict(con.execute("SELECT booking_id, SUM(booked_qty * purchase_rate) FROM booking_lots GROUP BY 1")
                  .fetchall())
    owner = dict(con.execute("SELECT booking_id, factory_id FROM purchase_bookings").fetchall())
    pays = con.execute("SELECT payment_id, factory_id, booking_id, amount FROM supplier_payouts ORDER BY 1").fetchall()
    left = dict(values)
    want = {}
    for pid, fac, bid, amt in pays:
        if bid is None:
            want[pid] = (True, None, amt)
        elif owner.get(bid) == fac and bid in values and amt <= left[bid]:
            left[bid] -= amt
            want[pid] = (True, None, amt)
        else:
            want[pid] = (False, "exceeds_outstanding", None)
    got = {r.payment_id: (r.accepted, r.reason, r.settled)
           for r in settlement.settle_supplier_payments(spark, root).collect()}
    assert got == want


def _bills(spark, values):
    import datetime as dt
    return spark.createDataFrame([(i + 1, 1, dt.date(2026, 1, i + 1), Decimal(v)) for i, v in enumerate(values)],
                                 "booking_id long, factory_id long, booking_date date, booked_value decimal(38,5)")


def _requests(spark, rows):
    return spark.createDataFrame(rows, "seq long, factory_id long, booking_ids array<long>, amount decimal(14,2)")


def test_spread_over_selected_bills(spark):
    got = {r.seq: (r.accepted, [(s.booking_id, s.amount) for s in r.slices]) for r in st.settle_selected_bills(
        _requests(spark, [(1, 1, [1, 2], Decimal(120)), (2, 1, [1, 2], Decimal(31)), (3, 1, None, Decimal(500))]),
        _bills(spark, [100, 50])).collect()}
    assert got == {1: (True, [(1, 100), (2, 20)]), 2: (False, []), 3: (True, [(None, 500)])}


def test_signed_total_guards_negative_bills(spark):
    bills = _bills(spark, [-30, 100])
    ok = st.settle_selected_bills(_requests(spark, [(1, 1, [1, 2], Decimal(70))]), bills).collect()[0]
    no = st.settle_selected_bills(_requests(spark, [(1, 1, [1, 2], Decimal(80))]), bills).collect()[0]
    assert ok.accepted and [(s.booking_id, s.amount) for s in ok.slices] == [(2, 70)]
    assert not no.accepted and no.reason == "exceeds_outstanding"


@pytest.mark.parametrize(("in_order", "id_width", "keys"), [(200_000, 5, 3), (0, 5, 3), (0, 50, 1), (20, 1000, 2)])
def test_rounds_and_buckets_match_the_model(spark, in_order, id_width, keys):
    import random
    rnd = random.Random(in_order + id_width)
    rows = [(rnd.randint(1, keys), i, Decimal(rnd.choice([1, 2, 5, 50, 400]) + rnd.randint(0, 9))) for i in range(1, 200)]
    budgets = {k: Decimal(rnd.randint(500, 1500)) for k in range(1, keys + 1)}
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("o", T.LongType()),
                           T.StructField("a", T.DecimalType(14, 2)), T.StructField("b", T.DecimalType(14, 2))])
    df = spark.createDataFrame([(k, o, a, budgets[k]) for k, o, a in rows], schema)
    got = {r.o: (r.accepted, r.before) for r in st.spend_in_order(df, "k", "o", "a", "b", id_width, in_order).collect()}
    assert got == model_spend(rows, budgets)


def test_linked_groups(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, 5), (50, 60), (60, 55), (70, 50), (41, 42)]
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {5: 5, 41: 41, 42: 41} | {i: 50 for i in (50, 55, 60, 70)}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_many_requests_over_shared_bills(spark):
    """Random payments that select several bills, against taking them one by one (made up for the test)."""
    import datetime as dt
    import random
    rnd = random.Random(12)
    bills = {i: (i % 3, dt.date(2026, 1, rnd.randint(1, 28)), Decimal(rnd.randint(-20, 200))) for i in range(1, 31)}
    requests = [(s, rnd.randint(0, 2), rnd.choice([None, [], *([rnd.sample(range(1, 33), rnd.randint(1, 3))] * 8)]), Decimal(rnd.randint(1, 90)))
                for s in range(1, 150)]
    left, want = {i: v for i, (_, _, v) in bills.items()}, {}
    for seq, factory, chosen, amount in requests:
        own = sorted((b for b in chosen or [] if b in bills and bills[b][0] == factory), key=lambda b: (bills[b][1], b))
        slices = [] if chosen else [(None, amount)]
        ok = not chosen or amount <= sum(left[b] for b in own)
        for b in own if ok else []:
            part = min(max(left[b], 0), amount)
            if part > 0:
                slices.append((b, part))
                left[b] -= part
                amount -= part
        want[seq] = (ok, slices if ok else [])
    got = st.settle_selected_bills(_requests(spark, requests), spark.createDataFrame(
        [(i, *b) for i, b in bills.items()], "booking_id long, factory_id long, booking_date date, booked_value decimal(38,5)")).collect()
    assert {r.seq: (r.accepted, [(s.booking_id, s.amount) for s in r.slices]) for r in got} == want and len(got) == len(want)
    assert {ok for ok, _ in want.values()} == {True, False}
