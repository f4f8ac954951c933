"""Ageing, margins, statements and turnaround against SQL over the test tables."""

from __future__ import annotations

import pytest

from steelyard.plans import insights
from tests.conftest import assert_same, duck_for, sf_dir

JOBS = {insights.stock_ageing: insights.STOCK_AGEING_SQL, insights.sales_margin: insights.SALES_MARGIN_SQL,
        insights.dealer_statement: insights.DEALER_STATEMENT_SQL, insights.truck_turnaround: insights.TRUCK_TURNAROUND_SQL,
        insights.collection_days: insights.COLLECTION_DAYS_SQL, insights.month_end_close: insights.MONTH_END_CLOSE_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_job_matches_sql(spark, job, folder):
    assert_same(job(spark, sf_dir(folder)), duck_for(sf_dir(folder)), JOBS[job])
