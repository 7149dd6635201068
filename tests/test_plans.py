"""Plan shape: no Python in the hot path, no cartesian products, pushed-down scans."""

import pytest

from table_checks import data_dir
from contrail.plans import jobs

REPORTS = ["monthly_delay_share", "tail_delay_change", "moving_avg_dep_delay", "top_routes",
           "cancelled_flights_in_year", "direct_connections", "weekend_flights_pivot"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dimension_joins_broadcast_and_year_filter_pushed(spark):
    plan = _plan(jobs.cancelled_flights_in_year(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters" in plan and "date_id" in plan.split("PushedFilters")[1][:400]


def test_fact_scan_reads_only_needed_columns(spark):
    import re

    plan = _plan(jobs.flights_by_hour(spark, data_dir("sf0.001")))
    schemas_read = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas_read == {"struct<departure_time_id:string>", "struct<time_id:string,hour:int>"}
