"""What the streams write with each micro-batch, on small books made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from steelyard.streaming import allocations, sale_balances

LOT = "booking_item_id long, factory_id long, product_id long, received_date date, booked_qty decimal(14,3), status string, created_at timestamp"
SALE = ("sale_id long, status string, created_at timestamp, "
        "lines array<struct<sale_item_id:long,factory_id:long,product_id:long,sale_qty:decimal(14,3)>>")


def stamp(minute):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)


def test_each_batch_writes_allocations_and_all_touched_lots(spark, tmp_path):
    rng = random.Random(6)
    lots = [(i, rng.randint(1, 2), 3, None if i % 7 == 0 else dt.date(2026, 1, rng.randint(1, 28)), D(rng.randint(3, 20)),
             "Booked" if i % 9 == 0 else "Available", stamp(rng.randint(0, 90))) for i in range(1, 40)]
    sales = [(s, "Cancelled" if s % 8 == 0 else "Pending", stamp(rng.randint(0, 90)),
              [(s * 10 + k, rng.randint(1, 2), 3, D(rng.randint(1, 15))) for k in range(rng.randint(1, 3))]) for s in range(1, 50)]
    balance, status, given, rejected = {}, {}, {}, set()
    queue = []
    for batch in range(3):
        low, high = stamp(batch * 30 - (batch == 0)), stamp(batch * 30 + 30 + (batch == 2))
        own = [x for x in lots if low <= x[6] < high], [x for x in sales if low <= x[2] < high]
        events = allocations.events_of(spark.createDataFrame(own[0], LOT), spark.createDataFrame(own[1], SALE))
        touched = set()
        for _, kind, number, x in sorted([(x[6], 0, x[0], x) for x in own[0]] + [(x[2], 1, x[0], x) for x in own[1]], key=lambda e: e[:3]):
            if kind == 0:
                balance[number], status[number] = x[4], x[5]
                touched.add(number)
                queue = sorted([*queue, x] if x[5] == "Available" else queue, key=lambda q: (q[3] is None, str(q[3]), q[0]))
                continue
            if x[1] == "Cancelled":
                continue
            need = {f: sum(q for _, g, _, q in x[3] if g == f) for f in (1, 2)}
            if any(q > sum(balance[lot[0]] for lot in queue if lot[1] == f) for f, q in need.items()):
                rejected.add(number)
                continue
            for item, factory, _, q in x[3]:
                for lot in queue:
                    part = min(q, balance[lot[0]]) if lot[1] == factory else 0
                    if part > 0:
                        given[item, lot[0]] = part
                        balance[lot[0]] -= part
                        q -= part
                        touched.add(lot[0])
        for _ in range(1 + (batch == 1)):  # a batch that runs again replaces what it wrote
            allocations.apply_batch(spark, events, batch, str(tmp_path))
        written = spark.read.parquet(f"{tmp_path}/balances/batch_id={batch}").collect()
        assert {(r.booking_item_id, r.balance_qty, r.status) for r in written} == {
            (i, balance[i], "Closed" if balance[i] == 0 else status[i]) for i in touched}
        assert {(r.sale_item_id, r.booking_item_id): r.allocated_qty for r in allocations.allocations(spark, str(tmp_path)).collect()} == given
    assert {r.sale_id for r in spark.read.parquet(f"{tmp_path}/rejects").collect()} == rejected != set()
    assert {r.booking_item_id: r.balance_qty for r in allocations.balances(spark, str(tmp_path)).collect()} == balance


def test_each_batch_writes_full_balances_of_changed_sales(spark, tmp_path, capsys):
    line = "sale_item_id long, sale_id long, sale_qty decimal(14,3), sale_rate decimal(14,2)"
    receipt = "sale_id long, amount decimal(14,2)"
    folders = [str(tmp_path / name) for name in ("lines", "receipts", "out", "checkpoint")]

    def run(lines, receipts):
        for rows, shape, folder in ((lines, line, folders[0]), (receipts, receipt, folders[1])):
            spark.createDataFrame(rows, shape).coalesce(1).write.mode("append").parquet(folder)
        sale_balances.start(spark.readStream.schema(line).parquet(folders[0]), spark.readStream.schema(receipt).parquet(folders[1]),
                            *folders[2:]).awaitTermination()

    run([(1, 1, D(2), D(10)), (2, 2, D(1), D(5)), (2, 2, D(1), D(5))], [(1, D(5))])
    run([(1, 1, D(2), D(10)), (3, 1, D(1), D(1))], [(1, D(16)), (9, D(1))])
    batches = [sorted(tuple(r) for r in spark.read.parquet(f"{folders[2]}/batch_id={i}").collect()) for i in (0, 1)]
    assert batches == [[(1, D(20), D(5), D(15), "Partially Paid"), (2, D(5), D(0), D(5), "Pending")],
                       [(1, D(21), D(21), D(0), "Paid"), (9, D(0), D(1), D(-1), "Paid")]]
    now = sale_balances.current_balances(spark, spark.createDataFrame([(1,), (2,), (3,)], "sale_id long"), folders[2])
    assert sorted((r.sale_id, r.balance_due, r.payment_stat) for r in now.collect()) == [(1, D(0), "Paid"), (2, D(5), "Pending"), (3, D(0), "Pending")]
    now.select("*").explain()
    assert capsys.readouterr().out.count("FileScan") == 1  # all batches are read, and their latest rows found, once
