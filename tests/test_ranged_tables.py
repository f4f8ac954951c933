"""Tables stored by id range: what a batch rewrites, and what readers see."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from steelyard.plans.deliveries import store_deliveries
from steelyard.sources.ranged_tables import (Change, change_ranged_tables, folders, read_ranged_table,
                                             write_ranged_tables)

SALES = "sale_id long, status string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def book(spark, tmp_path):
    sales = spark.range(40).select(F.col("id").alias("sale_id"), F.lit("Pending").alias("status"))
    odd = spark.createDataFrame([(None, "lost"), (-3, "early"), (7, "again")], SALES)
    root = str(tmp_path)
    write_ranged_tables(spark, root, "1", {"sales": (sales.union(odd), "sale_id"),
                                           "notes": (sales.limit(0), "sale_id")}, ids_per_range=10)
    return root


def test_reading_back_gives_the_rows_written(spark, book):
    assert rows(read_ranged_table(spark, book, "1", "sales")) == sorted(
        [(i, "Pending") for i in range(40)] + [(None, "lost"), (-3, "early"), (7, "again")], key=repr)
    notes = read_ranged_table(spark, book, "1", "notes")
    assert notes.columns == ["sale_id", "status"] and notes.count() == 0
    counts = {r.id_range: r.row_count for r in folders(spark, book, "1").where("id_range is not null").collect()}
    assert counts == {"none": 1, "-1": 1, "0": 11, "1": 10, "2": 10, "3": 10}


def test_a_batch_rewrites_only_ranges_with_changed_rows(spark, book):
    before = rows(read_ranged_table(spark, book, "1", "sales"))
    change = Change("sale_id", spark.createDataFrame([(7, "Delivered"), (55, "new"), (None, "lost too")], SALES),
                    spark.createDataFrame([(i,) for i in range(30, 40)], "sale_id long"))
    out = change_ranged_tables(spark, book, "2", "1", {"sales": change}).where("table_name = 'sales'")
    assert {r.id_range: r.batch_id for r in out.where("id_range is not null").collect()} == {
        "none": "2", "-1": "1", "0": "2", "1": "1", "2": "1", "5": "2"}  # range 3 is empty now
    assert rows(read_ranged_table(spark, book, "2", "sales")) == sorted(
        [(i, "Pending") for i in range(30) if i != 7]
        + [(None, "lost"), (None, "lost too"), (-3, "early"), (7, "Delivered"), (55, "new")], key=repr)
    assert rows(read_ranged_table(spark, book, "1", "sales")) == before
    assert read_ranged_table(spark, book, "2", "notes").count() == 0


def test_a_stopped_batch_changes_nothing_and_can_run_again(spark, book):
    before = rows(read_ranged_table(spark, book, "1", "sales"))
    good = Change("sale_id", spark.createDataFrame([(1, "Cancelled")], SALES))
    bad = Change("sale_id", spark.createDataFrame([(1, "x")], SALES)
                 .withColumn("status", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        change_ranged_tables(spark, book, "2", "1", {"sales": good, "notes": bad}).collect()
    with pytest.raises(FileNotFoundError):
        read_ranged_table(spark, book, "2", "sales")
    assert rows(read_ranged_table(spark, book, "1", "sales")) == before
    for _ in range(2):  # the second run finds the batch complete
        change_ranged_tables(spark, book, "2", "1", {"sales": good})
        assert (1, "Cancelled") in rows(read_ranged_table(spark, book, "2", "sales"))
        assert read_ranged_table(spark, book, "2", "sales").count() == len(before)


def test_deliveries_are_stored_with_their_sales(spark, tmp_path):
    root = str(tmp_path)
    trucks = spark.range(40).selectExpr("id as dispatch_id", "id div 2 as sale_id", "'In-Transit' as delivery_status",
                                        "cast(null as date) as delivered_date")
    sales = spark.range(20).selectExpr("id as sale_id", "'Dispatched' as status")
    write_ranged_tables(spark, root, "1", {"truck_dispatches": (trucks, "dispatch_id"),
                                           "sale_orders": (sales, "sale_id")}, ids_per_range=10)
    requests = spark.createDataFrame([(24, "2025-03-01"), (24, None), (99, None)], "dispatch_id long, d string").select(
        "dispatch_id", F.to_date("d").alias("delivered_date"))
    out = store_deliveries(spark, root, "2", "1", requests)
    assert {(r.table_name, r.id_range) for r in out.where("rewritten").collect()} == {
        ("truck_dispatches", "2"), ("sale_orders", "1")}
    assert rows(read_ranged_table(spark, root, "2", "sale_orders")) == sorted(
        [(i, "Delivered" if i == 12 else "Dispatched") for i in range(20)], key=repr)
    after = read_ranged_table(spark, root, "2", "truck_dispatches")
    assert after.count() == 40
    assert [(r.dispatch_id, str(r.delivered_date)) for r in after.where("delivery_status = 'Delivered'").collect()] == [
        (24, "2025-03-01")]
