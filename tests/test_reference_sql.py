"""Every job with reference SQL returns exactly the rows the SQL states.

Runs on the smallest sample and on the sample with nulls, repeated rows and
repeated keys, where the edge cases live.
"""

import pytest

from table_checks import data_dir, duck, same_rows
from contrail.ml import jobs as model_jobs
from contrail.plans import jobs
from contrail.plans.reference import reference_sql, reference_sql_names

NAMES = reference_sql_names()
ORDERED = {"peak_departure_hours", "top_airports", "top_airlines", "top_routes", "top_states",
           "top_weekend_airlines", "top_cancellation_states", "top_duplicate_groups"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    src = data_dir(folder)
    job = getattr(jobs, name, None) or getattr(model_jobs, name)
    df = job(spark, src)
    res = duck(src).execute(reference_sql(name))
    assert df.columns == [d[0] for d in res.description]
    expected = res.fetchall()
    actual = [tuple(r) for r in df.collect()]
    ok, why = same_rows(actual, expected)
    assert ok, why
    if name in ORDERED:
        assert len(actual) == len(expected)


def test_reports_keep_their_order(spark):
    src = data_dir("sf0.001")
    rows = jobs.monthly_delay_share(spark, src).collect()
    keys = [(r["year"], r["month"], -r["delay_pct"], r["iata_code"]) for r in rows]
    assert keys == sorted(keys)
    hours = [r["hour"] for r in jobs.flights_by_hour(spark, src).collect()]
    assert hours == sorted(hours)
