"""A small worked book (names made up for the test) with every expected figure worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from steelyard.operators import fifo, ledger
from steelyard.schemas import SCHEMAS

AS_OF = dt.date(2026, 7, 1)
TS = dt.datetime(2026, 1, 1)


def ago(days):
    return AS_OF - dt.timedelta(days=days)


def frame(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


@pytest.fixture(scope="module")
def book(spark):
    factories = frame(spark, "factory_master", [dict(factory_id=i, name=f"Mill {i:02d}", created_at=TS)
                                                for i in range(1, 14)])
    products = frame(spark, "bar_products", [dict(product_id=1, size_mm=12, unit="MT", created_at=TS)])
    dealers = frame(spark, "dealer_master", [dict(dealer_id=i, name=f"Dealer {i}", sales_person_id=1,
                                                  area="Town", created_at=TS) for i in range(1, 6)])
    bookings = frame(spark, "purchase_bookings", [dict(booking_id=b, factory_id=b, booking_date=ago(d), created_at=TS)
                                                  for b, d in [(1, 40), (2, 30), (3, 25), (4, 15), (5, 8)]])
    lot_rows = [(1, 1, 35, 100, 52000), (2, 1, 30, 60, 51500), (3, 1, 40, 40, 51000), (4, 2, 25, 80, 50500),
                (5, 2, 22, 120, 50800), (6, 3, 18, 70, 51200), (7, 3, 25, 30, 52500), (8, 4, 10, 50, 50000),
                (9, 4, 15, 90, 50600), (10, 5, 4, 60, 51800), (11, 5, 8, 25, 53000)]
    lots = frame(spark, "booking_lots", [dict(booking_item_id=i, booking_id=b, factory_id=b, product_id=1,
                                              booked_qty=D(q), purchase_rate=D(r), status="Available",
                                              received_date=ago(rd), created_at=TS)
                                         for i, b, rd, q, r in lot_rows])
    sales = frame(spark, "sale_orders", [
        dict(sale_id=1, dealer_id=1, sale_date=ago(20), payment_type="Credit", credit_days=30, status="Delivered",
             created_at=TS),
        dict(sale_id=2, dealer_id=3, sale_date=ago(15), payment_type="Direct", status="Dispatched", created_at=TS),
        dict(sale_id=3, dealer_id=5, sale_date=ago(10), payment_type="Credit", credit_days=30, status="Pending",
             created_at=TS),
        dict(sale_id=4, dealer_id=2, sale_date=ago(5), payment_type="Direct", status="Pending", created_at=TS),
        dict(sale_id=5, dealer_id=4, sale_date=ago(2), payment_type="Credit", credit_days=30, status="Pending",
             created_at=TS)])
    line_rows = [(1, 1, 1, 30, 54000), (2, 1, 1, 15, 53500), (3, 2, 2, 40, 53000), (4, 3, 3, 20, 53800),
                 (5, 3, 4, 10, 52500), (6, 4, 2, 25, 52800), (7, 5, 5, 15, 54200)]
    lines = frame(spark, "sale_order_lines", [dict(sale_item_id=i, sale_id=s, factory_id=f, product_id=1,
                                                   sale_qty=D(q), sale_rate=D(r)) for i, s, f, q, r in line_rows])
    trucks = frame(spark, "truck_dispatches", [
        dict(dispatch_id=1, sale_id=1, dispatch_date=ago(18), delivery_status="Delivered", delivered_date=ago(16),
             created_at=TS),
        dict(dispatch_id=2, sale_id=2, dispatch_date=ago(12), delivery_status="In-Transit", created_at=TS)])
    receipts = frame(spark, "dealer_receipts", [
        dict(payment_id=1, dealer_id=1, sale_id=1, amount=D(1000000), payment_date=ago(14), payment_mode="UPI",
             created_at=TS),
        dict(payment_id=2, dealer_id=3, sale_id=2, amount=D(2120000), payment_date=ago(10), payment_mode="UPI",
             created_at=TS)])
    payouts = frame(spark, "supplier_payouts", [
        dict(payment_id=1, factory_id=1, booking_id=1, amount=D(3000000), payment_date=ago(20), payment_mode="Cash",
             created_at=TS),
        dict(payment_id=2, factory_id=2, booking_id=2, amount=D(2500000), payment_date=ago(12), payment_mode="Cash",
             created_at=TS)])
    return dict(factories=factories, products=products, dealers=dealers, bookings=bookings, lots=lots, sales=sales,
                lines=lines, trucks=trucks, receipts=receipts, payouts=payouts)


def test_allocations_and_balances(book):
    allocs = fifo.fifo_allocations(book["lines"], book["sales"], book["lots"])
    got = sorted((r.sale_item_id, r.booking_item_id, int(r.allocated_qty)) for r in allocs.collect())
    assert got == [(1, 3, 30), (2, 1, 5), (2, 3, 10), (3, 4, 40), (4, 7, 20), (5, 9, 10), (6, 4, 25), (7, 11, 15)]
    bal = {r.booking_item_id: (int(r.balance_qty), r.status) for r in fifo.lot_balances(book["lots"], allocs).collect()}
    assert bal[3] == (0, "Closed") and bal[1] == (95, "Available") and bal[4] == (15, "Available")


def test_running_ledger_factory_one(book):
    tl = ledger.trade_ledger(book["bookings"], book["products"], book["lots"], book["sales"], book["lines"],
                             book["dealers"])
    rows = ledger.running_ledger(tl.where("factory_id = 1")).orderBy("row_no").collect()
    assert [(r.booking_item_id, r.sale_item_id, int(r.balance)) for r in rows] == [(3, 1, 10), (1, 2, 95),
                                                                                   (2, None, 155)]
