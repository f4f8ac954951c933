"""Ordered scans split over many small buckets equal plain per-key scans."""

import datetime as dt
import random
from decimal import Decimal as D

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from steelyard.operators import book, fifo
from steelyard.operators.scan import ordered_scan, value_bucket
from steelyard.plans.stock import FIFO_ALLOCATE_SQL
from steelyard.sources.tables import load_tables
from tests.conftest import duck_for, sf_dir


def _expected(pdf):
    out = {}
    for _, g in pdf.sort_values(["k", "o"]).groupby("k"):
        run, last, prev, best = 0, None, None, None
        vals = list(g.itertuples(index=False))
        for i, r in enumerate(vals):
            run += r.v
            if r.x is not None and not pd.isna(r.x):
                last = r.x
            nxt = next((s.x for s in vals[i:] if s.x is not None and not pd.isna(s.x)), None)
            best = r.v if best is None else max(best, r.v)
            out[(r.k, r.o)] = (run, nxt, last, prev, best, i + 1)
            prev = r.v
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(-5, 9), st.booleans()),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 7))
def test_bucketed_scan_matches_plain_scan(spark, rows, width):
    data = [(k, o, v, (o * 7) if keep else None) for k, o, v, keep in rows]
    df = spark.createDataFrame(data, "k long, o long, v long, x long").withColumn("_b", value_bucket("o", width))
    got = ordered_scan(df, ["k"], ["_b"], ["o"], sums=[("v", "run", True)], next_non_null=[("x", "nxt")],
                       last_non_null=[("x", "last")], previous=[("v", "prev")], running_max=[("v", "best")],
                       row_numbers=["rn"]).collect()
    want = _expected(pd.DataFrame(data, columns=["k", "o", "v", "x"]))
    assert {(r.k, r.o): (r.run, r.nxt, r.last, r.prev, r.best, r.rn) for r in got} == want


def test_fifo_with_tiny_buckets_matches_sql(spark):
    root = sf_dir("odd")
    t = load_tables(spark, root)
    got = fifo.allocate(book.live_lines(t["sale_order_lines"], t["sale_orders"]), fifo.open_lots(t["booking_lots"]),
                        id_width=50, qty_width=500)
    want = {(r[0], r[1]): r[3] for r in duck_for(root).execute(FIFO_ALLOCATE_SQL).fetchall()}
    assert {(r.sale_item_id, r.booking_item_id): r.allocated_qty for r in got.collect()} == want


def test_random_fifo_books(spark):
    rnd = random.Random(5)
    lots = [(i, rnd.randint(1, 3), 3, D(rnd.randint(1, 40)), rnd.choice([None, 1, 2, 3])) for i in range(1, 60)]
    lines = [(s * 10 + j, s, rnd.randint(1, 3), 3, D(rnd.randint(1, 30))) for s in range(1, 80)
             for j in range(rnd.randint(1, 2))]
    want = {}
    for f in (1, 2, 3):
        pool = sorted((x for x in lots if x[1] == f), key=lambda x: (x[4] is None, x[4] or 0, x[0]))
        left = [[x[0], x[3]] for x in pool]
        for item, s, lf, _, q in sorted(x for x in lines if x[2] == f):
            need = q
            for lot in left:
                take = min(need, lot[1])
                if take > 0:
                    want[(item, lot[0])] = take
                    lot[1] -= take
                    need -= take
    lot_df = spark.createDataFrame(
        [(i, i, f, p, q, D(1), None if d is None else dt.date(2026, 1, d)) for i, f, p, q, d in lots],
        "booking_item_id long, booking_id long, factory_id long, product_id long, booked_qty decimal(14,3), "
        "purchase_rate decimal(14,2), received_date date")
    line_df = spark.createDataFrame([(i, s, f, p, q) for i, s, f, p, q in lines],
                                    "sale_item_id long, sale_id long, factory_id long, product_id long, "
                                    "sale_qty decimal(14,3)")
    got = fifo.allocate(line_df, lot_df, id_width=4, qty_width=16).where(F.col("allocated_qty") > 0)
    assert {(r.sale_item_id, r.booking_item_id): r.allocated_qty for r in got.collect()} == want


def test_input_of_a_few_megabytes_is_made_by_several_tasks(spark):
    """Even where the session would join partitions up to its own, larger size."""
    from steelyard.session import session_settings

    rows = spark.range(1_000_000).withColumn("v", F.xxhash64("id")).repartition("id").select(
        F.lit(1).alias("k"), F.floor(F.col("id") / 10_000).alias("_b"), "id", "v", F.spark_partition_id().alias("task"))
    with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}):
        out = ordered_scan(rows, ["k"], ["_b"], ["id"], row_numbers=["n"])
    assert out.select("task").distinct().count() > 1
    assert out.where("n <> id + 1").isEmpty()
