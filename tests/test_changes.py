"""Batch changes and master upkeep on small books built here (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from steelyard.operators import changes, fifo, masters
from steelyard.schemas import SCHEMAS

DAY = dt.date(2026, 1, 1)
TS = dt.datetime(2026, 1, 1, 9, 0)


def frame(spark, table, rows):
    """Rows as dicts over a table's declared schema; missing columns are null."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def lot(i, qty, received=DAY, factory=1, status="Available"):
    return dict(booking_item_id=i, booking_id=i, factory_id=factory, product_id=3, booked_qty=D(qty),
                purchase_rate=D(100), status=status, received_date=received, created_at=TS)


def request(spark, seq, qtys, dealer=1, factory=1):
    schema = ("seq long, dealer_id long, sale_date date, payment_type string, credit_days int, "
              "items array<struct<sale_item_id:long,factory_id:long,product_id:long,sale_qty:decimal(14,3),"
              "sale_rate:decimal(14,2)>>")
    items = [(seq * 10 + k, factory, 3, D(q), D(1)) for k, q in enumerate(qtys)]
    return spark.createDataFrame([(seq, dealer, DAY, "Credit", 30, items)], schema)


def dealers(spark):
    # Made-up dealer rows for the test.
    return frame(spark, "dealer_master", [dict(dealer_id=1, name="Test Dealer", sales_person_id=5, created_at=TS)])


def test_cancel_returns_stock_to_the_same_lots(spark):
    lots = frame(spark, "booking_lots", [lot(1, 10, dt.date(2026, 1, 1)), lot(2, 10, dt.date(2026, 1, 2))])
    first, a1 = changes.post_sales(request(spark, 1, [10]).unionByName(request(spark, 2, [5])),
                                   dealers(spark), lots)
    assert {r.seq for r in first.collect() if r.accepted} == {1, 2}
    a1 = a1.withColumnRenamed("seq", "sale_id")
    assert {(r.sale_id, r.booking_item_id) for r in a1.collect()} == {(1, 1), (2, 2)}
    sales = spark.createDataFrame([(1, "Pending"), (2, "Pending")], "sale_id long, status string")
    outcome, balances = changes.cancel_sales(spark.createDataFrame([(1,)], "sale_id long"), sales, a1, lots)
    assert outcome.collect()[0].released_qty == 10
    bal = balances.join(lots.select("booking_item_id", "booking_id", "received_date", "purchase_rate"),
                        ["booking_item_id", "booking_id", "received_date", "purchase_rate"], "left")
    _, a3 = changes.post_sales(request(spark, 3, [3]), dealers(spark), bal, qty_col="balance_qty")
    assert {(r.sale_id, r.booking_item_id, r.allocated_qty) for r in a3.collect()} == {(3, 1, D("3.000"))}


def test_delivered_sales_cannot_be_cancelled(spark):
    lots = frame(spark, "booking_lots", [lot(1, 10)])
    allocs = spark.createDataFrame([(1, 11, 1, D(4))], "sale_id long, sale_item_id long, booking_item_id long, "
                                   "allocated_qty decimal(14,3)")
    sales = spark.createDataFrame([(1, "Delivered")], "sale_id long, status string")
    outcome, balances = changes.cancel_sales(spark.createDataFrame([(1,)], "sale_id long"), sales, allocs, lots)
    r = outcome.collect()[0]
    assert (r.accepted, r.reason, r.status_after, r.released_qty) == (False, "delivered", "Delivered", 0)
    assert balances.collect()[0].balance_qty == 6


def test_edit_that_no_longer_fits_keeps_the_old_sale(spark):
    lots = frame(spark, "booking_lots", [lot(1, 10)])
    allocs = spark.createDataFrame([(1, 10, 1, D(6))], "sale_id long, sale_item_id long, booking_item_id long, "
                                   "allocated_qty decimal(14,3)")
    sales = frame(spark, "sale_orders", [dict(sale_id=1, dealer_id=1, status="Pending", sale_date=DAY,
                                              payment_type="Credit", created_at=TS)])
    req = request(spark, 1, [11]).withColumn("sale_id", F.lit(1).cast("long"))
    outcome, after, _ = changes.edit_sales(req, sales, dealers(spark), allocs, lots)
    r = outcome.collect()[0]
    assert (r.accepted, r.reason) == (False, "insufficient_stock")
    assert [(a.sale_item_id, a.allocated_qty) for a in after.collect()] == [(10, D(6))]
    ok, after_ok, _ = changes.edit_sales(request(spark, 1, [9]).withColumn("sale_id", F.lit(1).cast("long")),
                                      sales, dealers(spark), allocs, lots)
    assert ok.collect()[0].accepted and ok.collect()[0].sales_person_id == 5
    assert [(a.sale_item_id, a.allocated_qty) for a in after_ok.collect()] == [(10, D(9))]


def counted(df):
    """The rows of ``df``, and how many of them were computed so far."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            seen.add(rows.num_rows)
            yield rows
    return df.mapInArrow(count, df.schema), seen


def test_edits_are_computed_once_for_all_results(spark):
    lots = frame(spark, "booking_lots", [lot(1, 10)])
    allocs = spark.createDataFrame([(1, 10, 1, D(4))], "sale_id long, sale_item_id long, booking_item_id long, allocated_qty decimal(14,3)")
    sales = frame(spark, "sale_orders", [dict(sale_id=1, dealer_id=1, status="Pending", sale_date=DAY, payment_type="Credit", created_at=TS)])
    edits, seen = counted(request(spark, 1, [9]).withColumn("sale_id", F.lit(1).cast("long")))
    outcome, after, lines = changes.edit_sales(edits, sales, dealers(spark), allocs, lots)
    assert outcome.collect()[0].accepted and [a.allocated_qty for a in after.collect()] == [9] and lines.count() == 1
    assert seen.value == 1


def test_posted_requests_are_computed_once_for_all_results(spark):
    posted, seen = counted(request(spark, 1, [4]))
    outcome, allocs = changes.post_sales(posted, dealers(spark), frame(spark, "booking_lots", [lot(1, 10)]))
    assert outcome.collect()[0].accepted and [a.allocated_qty for a in allocs.collect()] == [4]
    assert seen.value == 1


def test_post_bookings_rejects_whole_requests(spark):
    schema = ("seq long, factory_id long, booking_date date, brand string, "
              "items array<struct<booked_qty:decimal(14,3),purchase_rate:decimal(14,2)>>")
    req = spark.createDataFrame([
        (1, 1, None, None, [(D(5), None), (D(7), D(90))]),
        (2, 1, DAY, None, []),
        (3, 1, DAY, None, [(D(5), D(1)), (D(0), D(1))]),
        (4, 1, DAY, None, [(D(5), D(-1))]),
    ], schema)
    products = frame(spark, "bar_products", [dict(product_id=7, size_mm=10, unit="MT", created_at=TS),
                                             dict(product_id=9, size_mm=12, unit="MT", created_at=TS)])
    lots, rejects = changes.post_bookings(req, products, as_of="2026-07-01")
    assert {(r.seq, r.reason) for r in rejects.collect()} == {(2, "no_items"), (3, "bad_quantity"), (4, "bad_rate")}
    got = sorted((r.seq, r.position, r.product_id, r.purchase_rate, str(r.received_date)) for r in lots.collect())
    assert got == [(1, 1, 9, D("0.00"), "2026-07-01"), (1, 2, 9, D("90.00"), "2026-07-01")]


def test_default_product_falls_back_and_fails_when_empty(spark):
    products = frame(spark, "bar_products", [dict(product_id=4, size_mm=16, unit="MT", created_at=TS),
                                             dict(product_id=2, size_mm=8, unit="MT", created_at=TS)])
    assert masters.default_product(products).collect()[0].product_id == 2
    with pytest.raises(Exception):
        masters.default_product(products.limit(0)).collect()


def test_patch_writes_explicit_nulls_only(spark):
    # Made-up dealer rows for the test.
    d = frame(spark, "dealer_master", [dict(dealer_id=1, name="A", area="North", phone="1", created_at=TS),
                                       dict(dealer_id=2, name="B", area="South", phone="2", created_at=TS)])
    patches = spark.createDataFrame([(1, ["area"], None, "9"), (2, ["phone"], None, "8")],
                                    "dealer_id long, set_fields array<string>, area string, phone string")
    out, _ = masters.upsert_masters(d, patches, "dealer_id", ["area", "phone"])
    got = {r.dealer_id: (r.area, r.phone, r.changed) for r in out.collect()}
    assert got == {1: (None, "1", True), 2: ("South", "8", True)}


def test_reassign_matches_a_sequential_model(spark):
    import random
    rnd = random.Random(11)
    owners = {d: rnd.choice([None, 1, 2, 3]) for d in range(1, 40)}
    reqs = [(s, rnd.choice([1, 2, 3]), rnd.sample(range(1, 40), rnd.randint(0, 6))) for s in range(1, 9)]
    model = dict(owners)
    for _, p, listed in sorted(reqs):
        for d in model:
            if model[d] == p and d not in listed:
                model[d] = None
        for d in listed:
            model[d] = p
    d = spark.createDataFrame([(k, v) for k, v in owners.items()], "dealer_id long, sales_person_id long")
    r = spark.createDataFrame(reqs, "seq long, sales_person_id long, dealer_ids array<long>")
    got = {x.dealer_id: x.sales_person_id for x in masters.reassign_dealers(d, r).collect()}
    assert got == model


def test_authorize_by_role(spark):
    users = spark.createDataFrame([(1, "Admin"), (2, "Viewer"), (3, "Warehouse")], "user_id long, role string")
    req = spark.createDataFrame([(1, "master"), (2, "sale"), (3, "booking"), (3, "payment")],
                                "user_id long, kind string")
    got = {(r.user_id, r.kind): r.allowed for r in masters.authorize_requests(spark, req, users).collect()}
    assert got == {(1, "master"): True, (2, "sale"): False, (3, "booking"): True, (3, "payment"): False}


def test_backfill_is_idempotent(spark):
    lines = frame(spark, "sale_order_lines", [
        dict(sale_item_id=1, sale_id=1, factory_id=1, product_id=3, size_mm=None, sale_qty=D(1)),
        dict(sale_item_id=1, sale_id=1, factory_id=1, product_id=3, size_mm=None, sale_qty=D(1)),
        dict(sale_item_id=2, sale_id=1, factory_id=1, product_id=99, size_mm=None, sale_qty=D(1))])
    products = frame(spark, "bar_products", [dict(product_id=3, size_mm=12, unit="MT", created_at=TS)])
    once = masters.backfill_sizes(lines, products)
    assert sorted((r.sale_item_id, r.size_mm, r.filled) for r in once.collect()) == [(1, 12, True), (2, None, False)]
    twice = masters.backfill_sizes(lines.drop("size_mm").join(once.select("sale_item_id", "size_mm"), "sale_item_id"),
                                   products)
    assert sorted((r.sale_item_id, r.size_mm) for r in twice.collect()) == [(1, 12), (2, None)]


def test_release_reopens_only_lots_closed_by_use(spark):
    lots = frame(spark, "booking_lots", [lot(1, 5), lot(2, 5, status="Closed")])
    allocs = spark.createDataFrame([(1, 10, 1, D(5))], "sale_id long, sale_item_id long, booking_item_id long, "
                                   "allocated_qty decimal(14,3)")
    before = {r.booking_item_id: r.status for r in fifo.lot_balances(lots, allocs).collect()}
    after = {r.booking_item_id: r.status for r in
             fifo.release_allocations(lots, allocs, spark.createDataFrame([(1,)], "sale_id long")).collect()}
    assert before == {1: "Closed", 2: "Closed"} and after == {1: "Available", 2: "Closed"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_edits_and_deletes_take_turns_and_never_overdraw(spark, seed):
    """Random books with many changes per pool, some of one sale, against a plain sequential model."""
    import random
    rnd = random.Random(seed)
    stock = {i: (i % 2 + 1, D(rnd.randint(5, 20))) for i in range(1, 9)}
    lots = frame(spark, "booking_lots", [lot(i, q, DAY + dt.timedelta(i), f) for i, (f, q) in stock.items()])
    left, held = {i: q for i, (_, q) in stock.items()}, {}

    def place(items):
        taken = []
        for item, factory, need in items:
            for i, (f, _) in stock.items():
                part = min(left[i], need) if f == factory else 0
                if part > 0:
                    left[i] -= part
                    need -= part
                    taken.append((item, i, part))
            if need:
                for _, i, part in taken:
                    left[i] += part
                return None
        return taken

    for sale in range(1, 7):
        held[sale] = place([(sale * 100, rnd.randint(1, 2), D(rnd.randint(1, 9)))]) or []
    allocs = spark.createDataFrame([(s, *a) for s, x in held.items() for a in x],
                                   "sale_id long, sale_item_id long, booking_item_id long, allocated_qty decimal(14,3)")
    sales = spark.createDataFrame([(s, "Pending") for s in held], "sale_id long, status string")
    edits, expected, removed = None, {}, set()
    for seq in range(1, 15):
        sale = rnd.randint(1, 6)
        items = [(seq * 10 + k, rnd.randint(1, 2), D(rnd.randint(1, 12))) for k in range(rnd.randint(1, 3))]
        deleted = rnd.random() < 0.2
        for _, i, part in held[sale]:
            left[i] += part
        new = None if sale in removed else [] if deleted else place(items)
        if deleted:
            removed.add(sale)
        expected[seq] = new is not None
        if new is None:
            for _, i, part in held[sale]:
                left[i] -= part
        else:
            held[sale] = new
        row = spark.createDataFrame([(seq, sale, 1, DAY, "Direct", 30, [(i, f, 3, q, D(2)) for i, f, q in items])],
                                    "seq long, sale_id long, " + ", ".join(
                                        f"{c.name} {c.dataType.simpleString()}" for c in request(spark, 1, [1]).schema[1:])).withColumn("deleted", F.lit(deleted))
        edits = row if edits is None else edits.unionByName(row)
    outcome, after, _ = changes.edit_sales(edits, sales, dealers(spark), allocs, lots)
    rows = outcome.collect()
    assert {r.seq: r.accepted for r in rows} == expected
    assert all(r.credit_days is None and r.credit_date is None for r in rows)
    assert sorted((r.sale_id, r.sale_item_id, r.booking_item_id, r.allocated_qty) for r in after.collect()) == sorted(
        (s, *a) for s, x in held.items() for a in x)


def test_edited_bookings_get_new_lots_for_the_next_batch(spark):
    products = frame(spark, "bar_products", [dict(product_id=3, size_mm=12, unit="MT", created_at=TS)])
    bookings = frame(spark, "purchase_bookings", [dict(booking_id=i, factory_id=1, booking_date=DAY, brand="a", created_by=i, created_at=TS)
                                                  for i in (1, 2, 3)])
    lots = frame(spark, "booking_lots", [lot(1, 10), lot(2, 4), lot(3, 7), dict(lot(8, 5), booking_id=2)])
    allocs = spark.createDataFrame([(1, 11, 1, D(4))], "sale_id long, sale_item_id long, booking_item_id long, allocated_qty decimal(14,3)")
    requests = spark.createDataFrame([(1, 2, "b", [(D(1), D(2))]), (2, 4, "b", [(D(6), None), (D(7), D(9))]), (3, 1, None, []), (9, 1, "b", [])],
                                     "booking_id long, factory_id long, brand string, items array<struct<booked_qty:decimal(14,3),purchase_rate:decimal(14,2)>>")
    outcome, now = changes.edit_bookings(requests, bookings, lots, allocs, products, TS)
    assert {tuple(r) for r in outcome.collect()} == {(1, False, "allocated", 0), (2, True, None, 2), (3, True, None, 0), (9, False, "not_found", 0)}
    assert {(r.booking_id, r.factory_id, r.brand, r.booking_date, r.created_by) for r in now["purchase_bookings"].collect()} == {
        (1, 1, "a", DAY, 1), (2, 4, "b", DAY, 2), (3, 1, None, DAY, 3)}
    after = {r.booking_item_id: r for r in now["booking_lots"].collect()}
    assert {i: (r.booking_id, r.factory_id, r.product_id, r.booked_qty, r.purchase_rate, r.status, r.received_date) for i, r in after.items()} == {
        1: (1, 1, 3, 10, 100, "Available", DAY), 9: (2, 4, 3, 6, 0, "Available", DAY), 10: (2, 4, 3, 7, 9, "Available", DAY)}
    assert dict(now["booking_lots"].dtypes) == dict(lots.dtypes) and after[9].created_at == TS
    again, _ = changes.edit_bookings(requests.where("booking_id = 2"), now["purchase_bookings"], now["booking_lots"], allocs, products)
    assert [r.new_lot_count for r in again.collect()] == [2]


def test_last_patch_of_a_field_wins(spark):
    # Made-up dealer rows for the test.
    target = frame(spark, "dealer_master", [dict(dealer_id=1, name="Test Dealer", area="a", phone="1", created_at=TS)])
    patches = spark.createDataFrame([(1, 2, ["area"], "late", None), (1, 1, ["area", "phone"], "early", None)],
                                    "dealer_id long, seq int, set_fields array<string>, area string, phone string")
    rows = masters.upsert_masters(target, patches, "dealer_id", ["area", "phone"])[0].collect()
    assert [(r.area, r.phone, r.name) for r in rows] == [("late", None, "Test Dealer")]


def test_truck_requested_twice_is_delivered_once(spark):
    trucks = frame(spark, "truck_dispatches", [dict(dispatch_id=1, sale_id=1, dispatch_date=DAY, delivery_status="In-Transit",
                                                    created_at=TS)])
    requests = spark.createDataFrame([(1, None), (1, DAY)], "dispatch_id long, delivered_date date")
    per_sale, after = changes.mark_delivered(requests, trucks, spark.createDataFrame([(1, "Dispatched")], "sale_id long, status string"))
    assert per_sale.collect()[0].trucks_delivered == 1
    assert [(r.dispatch_id, r.delivered_date) for r in after.collect()] == [(1, DAY)]


def test_corrections_leave_tables_for_the_next_batch(spark):
    """Made-up book: a deleted sale frees the lot that an edit then needs, and an unused booking goes."""
    sale = dict(dealer_id=1, sale_date=DAY, payment_type="Credit", credit_days=30, created_at=TS)
    line = dict(factory_id=1, product_id=3, sale_rate=D(1))
    tables = {
        "dealer_master": dealers(spark), "booking_lots": frame(spark, "booking_lots", [lot(1, 10), lot(2, 4), lot(3, 7, status="Under-Loading")]),
        "purchase_bookings": frame(spark, "purchase_bookings", [dict(booking_id=i, factory_id=1, booking_date=DAY, created_at=TS) for i in (1, 2, 3)]),
        "supplier_payouts": frame(spark, "supplier_payouts", [dict(payment_id=1, booking_id=3, amount=D(5)), dict(payment_id=2, amount=D(5))]),
        "sale_orders": frame(spark, "sale_orders", [dict(sale, sale_id=1, status="Dispatched"), dict(sale, sale_id=2, status="Pending"),
                                                    dict(sale, sale_id=3, status="Delivered")]),
        "sale_order_lines": frame(spark, "sale_order_lines", [dict(line, sale_item_id=i, sale_id=i, sale_qty=D(q)) for i, q in ((1, 8), (2, 3), (3, 1))]),
        "truck_dispatches": frame(spark, "truck_dispatches", [dict(dispatch_id=1, sale_id=1), dict(dispatch_id=3, sale_id=3)]),
        "dealer_receipts": frame(spark, "dealer_receipts", [dict(payment_id=1, sale_id=1, amount=D(1))])}
    allocations = spark.createDataFrame([(1, 1, 1, D(8)), (2, 2, 1, D(2)), (2, 2, 2, D(1)), (3, 3, 2, D(1))],
                                        "sale_id long, sale_item_id long, booking_item_id long, allocated_qty decimal(14,3)")
    removal = request(spark, 1, [1]).withColumn("sale_id", F.lit(1).cast("long")).withColumn("deleted", F.lit(True))
    edit = request(spark, 2, [9]).withColumn("sale_id", F.lit(2).cast("long")).withColumn("deleted", F.lit(False))
    bookings = spark.createDataFrame([(1,), (2,), (3,), (9,)], "booking_id long")
    now = changes.correct_books(removal.unionByName(edit), bookings, tables, allocations)
    assert {(r.sale_id, r.status, r.sales_person_id) for r in now["sale_orders"].collect()} == {(2, "Pending", 5), (3, "Delivered", None)}
    assert {(r.sale_id, r.sale_qty) for r in now["sale_order_lines"].collect()} == {(2, D(9)), (3, D(1))}
    assert {(r.sale_id, r.booking_item_id, r.allocated_qty) for r in now["allocations"].collect()} == {(2, 1, D(9)), (3, 2, D(1))}
    assert [r.dispatch_id for r in now["truck_dispatches"].collect()] == [3] and now["dealer_receipts"].isEmpty()
    assert {r.booking_id for r in now["booking_lots"].collect()} == {r.booking_id for r in now["purchase_bookings"].collect()} == {1, 2}
    assert [r.payment_id for r in now["supplier_payouts"].collect()] == [2]
    assert {tuple(r) for r in now["rejects"].collect()} == {("booking", 1, "allocated"), ("booking", 2, "allocated"), ("booking", 9, "not_found")}
