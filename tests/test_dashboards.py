"""Dashboard refreshes write every panel of one snapshot; pages of a report tile it in order."""

import pytest
from steelyard.plans import dashboards, sales
from tests.conftest import sf_dir


def test_sales_dashboard_panels(spark, tmp_path):
    root = sf_dir("odd")
    manifest = {r.table_name: r.row_count for r in
                dashboards.sales_dashboard_refresh(spark, root, out_root=str(tmp_path)).collect()}
    assert manifest["by_area"] == sales.sales_by_area(spark, root).count()
    assert manifest["monthly"] == sales.monthly_sales(spark, root).count()


def _indian(digits: str) -> str:
    head, tail = digits[:-3], digits[-3:]
    groups = []
    while len(head) > 2:
        groups.insert(0, head[-2:])
        head = head[:-2]
    return ",".join(([head] if head else []) + groups + [tail]) if head or groups else tail


def test_changed_data_and_parameters_give_new_results(spark, tmp_path):
    import shutil
    root, out = str(tmp_path / "book"), str(tmp_path / "out")
    shutil.copytree(sf_dir("sf0.001"), root, copy_function=shutil.copyfile)
    rows = lambda **k: {r.table_name: r.row_count for r in dashboards.dispatch_dashboard_refresh(spark, root, out_root=out, **k).collect()}
    assert (rows()["latest_dispatches"], rows(page_size=5)["latest_dispatches"]) == (15, 5)
    trucks = spark.read.parquet(f"{sf_dir('sf0.001')}/truck_dispatches.parquet")
    trucks.limit(3).toPandas().to_parquet(f"{root}/truck_dispatches.parquet", coerce_timestamps="us")
    assert rows()["latest_dispatches"] == 3
