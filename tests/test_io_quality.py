"""Loading, snapshots, exports, formats and quality checks (rows made up for the tests unless read from disk)."""

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from steelyard.functions import formatting as fmt
from steelyard.operators import exports, fifo, quality
from steelyard.plans import registers
from steelyard.schemas import SCHEMAS, TABLE_NAMES
from steelyard.sources import master_csv, snapshots, tables
from tests.conftest import sf_dir

TS = dt.datetime(2026, 1, 1)


def test_formats(spark):
    df = spark.createDataFrame([(D("6996132.40"),), (D("-1200.5"),), (D("123456789.12"),), (D("999.5"),), (None,)],
                               "v decimal(20,2)")
    got = [tuple(r) for r in df.select(fmt.rupees("v"), fmt.rupees_short("v"), fmt.compact("v"),
                                       fmt.number("v")).collect()]
    assert got == [("₹69,96,132", "₹69.96 L", "70L", "69,96,132.40"),
                   ("₹-1,201", "₹-1,201", "-1K", "-1,200.50"),
                   ("₹12,34,56,789", "₹12.35 Cr", "12.3Cr", "12,34,56,789.12"),
                   ("₹1,000", "₹1,000", "999.5", "999.50"),
                   ("—", "—", "0", "—")]
    d = spark.createDataFrame([(dt.date(2026, 3, 5), None, 7)], "d date, inv string, sid long")
    r = d.select(fmt.day_month_year("d"), fmt.long_date("d"), fmt.invoice_label("inv", "sid"),
                 fmt.tonnes(F.lit(D("19.2")))).collect()[0]
    assert tuple(r) == ("05-03-2026", "05 Mar 2026", "#7", "19.20 MT")


def test_json_export_round_trips(spark):
    reg = registers.sales_register(spark, sf_dir("odd")).limit(200)
    rows = exports.json_lines(reg, "sale_id").collect()
    cols = reg.columns
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == cols and obj["sale_id"] == r.sale_id
    back = spark.read.schema(reg.schema).json(spark.sparkContext.parallelize([r.json for r in rows]))
    assert back.exceptAll(reg).count() == 0 and reg.exceptAll(back).count() == 0


def test_master_sheets_load_in_file_order(spark, tmp_path):
    # A made-up dealers sheet with blank lines, padding, quotes and an extra column.
    path = tmp_path / "dealers.csv"
    path.write_text("name,contact_person,phone,address,area,sales_person_id,credit_limit,credit_period_days\n"
                    "  Zeta Traders ,,  ,\"12, Main Road\",East, 4 ,100,30\n\n"
                    "Alpha Steel,Ravi,,,,x,,\n"
                    "Zeta Traders,,,,east,,,\n", encoding="utf-8")
    got = master_csv.load_masters(master_csv.read_master_csv(spark, str(path), "dealers"), "dealers")
    rows = [tuple(r) for r in got.orderBy("dealer_id").collect()]
    assert rows == [(1, "Zeta Traders", None, None, "12, Main Road", "East", 4),
                    (2, "Alpha Steel", "Ravi", None, None, None, None),
                    (3, "Zeta Traders", None, None, None, "east", None)]
    with pytest.raises(FileNotFoundError):
        master_csv.read_master_csv(spark, str(tmp_path / "missing.csv"), "dealers")


def test_snapshot_commit_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    t = tables.load_tables(spark, sf_dir("sf0.001"))
    first = snapshots.commit_snapshot(spark, root, "b1", {"sale_orders": t["sale_orders"]}).collect()
    again = snapshots.commit_snapshot(spark, root, "b1", {"sale_orders": t["sale_orders"].limit(3)}).collect()
    assert first == again and first[0].row_count == 1000
    back = snapshots.read_snapshot_table(spark, root, "b1", "sale_orders")
    assert back.schema == t["sale_orders"].schema and back.exceptAll(t["sale_orders"]).count() == 0
    os.makedirs(f"{root}/snapshot=b2/sale_orders")
    assert snapshots.complete_snapshots(spark, root) == ["b1"]


def test_table_load_check_fails_on_a_changed_type(spark, tmp_path):
    good = sf_dir("sf0.001")
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{good}/{name}.parquet")
        if name == "bar_products":
            df = df.withColumn("size_mm", F.col("size_mm").cast("long"))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="bar_products"):
        tables.table_load_check(spark, str(tmp_path))
    counts = {r.table_name: r for r in tables.table_load_check(spark, sf_dir("odd")).collect()}
    assert counts["sale_order_lines"].repeated_rows > 0 and counts["sale_orders"].repeated_rows == 0


def test_planted_constraint_faults_are_found(spark):
    t = tables.load_tables(spark, sf_dir("sf0.001"))
    bad_lot = spark.createDataFrame([(999999, 424242, 1, 3, D(-1), D(1), "Lost", None, None, TS)],
                                    SCHEMAS["booking_lots"])
    frames = {n: t[n] for n in TABLE_NAMES}
    frames["booking_lots"] = t["booking_lots"].unionByName(bad_lot).unionByName(bad_lot)
    found = {(r.table_name, r.column_name, r.rule) for r in
             quality.check_constraints(frames).where(F.col("key") == "999999").collect()}
    assert {("booking_lots", "booking_item_id", "unique"), ("booking_lots", "booked_qty", "positive"),
            ("booking_lots", "status", "enum"), ("booking_lots", "booking_id", "reference")} == found


def test_planted_allocation_faults_are_found(spark):
    t = tables.load_tables(spark, sf_dir("sf0.001"))
    lots, lines, sales = t["booking_lots"], t["sale_order_lines"], t["sale_orders"]
    good = fifo.fifo_allocate(lines, sales, lots)
    base = {(r.rule) for r in quality.audit_allocations(good, lines, sales, lots).collect()}
    assert base <= {"not_covered"}
    one = good.limit(1).collect()[0]
    planted = spark.createDataFrame([(one.sale_item_id, 888888, D(1))],
                                    "sale_item_id long, booking_item_id long, allocated_qty decimal(14,3)")
    over = spark.createDataFrame([(one.sale_item_id, one.booking_item_id, D("99999"))],
                                 "sale_item_id long, booking_item_id long, allocated_qty decimal(14,3)")
    audit = good.select("sale_item_id", "booking_item_id", "allocated_qty").unionByName(planted).unionByName(over)
    rules = {r.rule for r in quality.audit_allocations(audit, lines, sales, lots).collect()}
    assert {"lot_missing", "overdrawn"} <= rules


def test_validation_lists_every_broken_rule(spark):
    schema = ("sale_id long, payment_type string, credit_days int, status string, "
              "items array<struct<sale_qty:decimal(14,3),sale_rate:decimal(14,2),purchase_rate:decimal(14,2)>>")
    req = spark.createDataFrame([(1, "Credit", 5, "Pending", [(D(1), D(1), None)]),
                                 (2, "credit", -1, "Lost", [(D(0), D(-1), None)]),
                                 (3, "Direct", None, "Pending", [])], schema)
    got = {r.sale_id: (r.valid, list(r.reasons)) for r in quality.validate_sale_requests(req).collect()}
    assert got == {1: (True, []),
                   2: (False, ["bad_quantity", "bad_rate", "bad_credit_days", "bad_payment_type", "bad_status"]),
                   3: (False, ["no_items"])}


def test_other_request_validators(spark):
    pay = spark.createDataFrame([(1, D(5), "UPI"), (2, D(0), "Barter")], "seq long, amount decimal(14,2), "
                                "payment_mode string")
    assert {r.seq: list(r.reasons) for r in quality.validate_payment_requests(pay).collect()} == \
        {1: [], 2: ["bad_amount", "bad_payment_mode"]}
    # Made-up login rows for the test.
    users = spark.createDataFrame([(1, "Asha", "asha@example.test", "Sales"), (2, "  ", "not-an-email", "Boss")],
                                  "seq long, name string, email string, role string")
    assert {r.seq: list(r.reasons) for r in quality.validate_master_requests(users).collect()} == \
        {1: [], 2: ["empty_name", "bad_email", "bad_role"]}


def test_repeated_line_ids_are_unique_findings(spark):
    from tests.conftest import duck_for
    root = sf_dir("odd")
    t = tables.load_tables(spark, root)
    found = (quality.check_constraints({n: t[n] for n in TABLE_NAMES})
             .where((F.col("table_name") == "sale_order_lines") & (F.col("rule") == "unique")).count())
    want = duck_for(root).execute("""SELECT COUNT(*) FROM (SELECT sale_item_id FROM sale_order_lines
                                     GROUP BY 1 HAVING COUNT(*) > 1)""").fetchone()[0]
    assert found == want > 0


def test_refreshed_masters_are_read_back_from_the_snapshot(spark, tmp_path):
    """Made-up sheets replace people and dealers; sales go, closed lots reopen and everything else stays."""
    from steelyard.plans.book import Book
    from steelyard.plans.refresh import refresh_masters
    sheet = tmp_path / "people.csv"
    sheet.write_text("name,phone,area\n\u00a0Test Person\t,1, North \n", encoding="utf-8")
    people = master_csv.load_masters(master_csv.read_master_csv(spark, str(sheet), "sales_people"), "sales_people")
    dealers = spark.createDataFrame([(1, "Test Dealer", 1), (2, "Other Dealer", None)], "dealer_id long, name string, sales_person_id long")
    book = Book(spark, sf_dir("odd"))
    counts = {r.table_name: r.row_count for r in refresh_masters(spark, book.t, people, dealers, batch_id="t", out_root=str(tmp_path)).collect()}
    now = {t: snapshots.read_snapshot_table(spark, str(tmp_path), "t", t) for t in counts}
    assert {t: df.count() for t, df in now.items()} == counts
    assert [(r.sales_person_id, r.name, r.phone) for r in now["sales_staff"].collect()] == [(1, "Test Person", "1")]
    assert {(r.dealer_id, r.name, r.sales_person_id) for r in now["dealer_master"].collect()} == {(1, "Test Dealer", 1), (2, "Other Dealer", None)}
    assert counts["sale_orders"] == counts["sale_order_lines"] == counts["dealer_receipts"] == counts["truck_dispatches"] == 0
    assert counts["booking_lots"] == book["booking_lots"].count() and now["booking_lots"].where("status = 'Closed'").isEmpty()
    assert now["app_users"].where("linked_sales_person_id is not null").isEmpty() and counts["app_users"] > 0


def test_constraints_are_checked_in_small_tasks(spark, monkeypatch):
    from steelyard.plans import quality as plan

    size, used = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    before = spark.conf.get(size)
    monkeypatch.setattr(plan, "commit_snapshot", lambda session, *_: used.append(session.conf.get(size)))
    monkeypatch.setattr(plan, "read_snapshot_table", lambda *_: None)
    plan.check_constraints(spark, sf_dir("sf0.001"), "unused", "unused")
    assert used == ["4m"] and spark.conf.get(size) == before
