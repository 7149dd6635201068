"""Traffic forecasts: complete, learnt from earlier years alone, and better than repeating last year."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from contrail.operators.traffic import forecast_airport_traffic
from contrail.plans import jobs
from table_checks import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_years_traffic(spark, folder):
    found = jobs.forecast_airport_traffic(spark, data_dir(folder)).toPandas()
    records = jobs.flight_records(spark, data_dir(folder))
    days = records.select("FlightDate", "IATA_Code_Marketing_Airline", "Flight_Number_Marketing_Airline", "Origin").distinct().toPandas()
    traffic = days.groupby(["Origin", "FlightDate"]).size()
    assert len(found) == 365 * days[days["FlightDate"].str.match(r"(201\d|202[01])-\d\d-\d\d$")]["Origin"].nunique()
    assert found["expected_flights"].between(0, 1e6).all()
    dates = found["flight_date"].astype("datetime64[ns]")
    assert [traffic.get((o, str(d.date())), 0) for o, d in zip(found["origin"], dates)] == found["actual_flights"].tolist()
    before = [traffic.get((o, str(d.date())), 0) for o, d in zip(found["origin"], dates - timedelta(364))]
    error, naive = ((found["expected_flights"] - found["actual_flights"]) ** 2).mean(), ((before - found["actual_flights"]) ** 2).mean()
    assert error <= 0.6 * naive


def test_the_year_itself_changes_no_forecast(spark):
    records = jobs.flight_records(spark, data_dir("odd"))
    without = records.filter(~F.startswith("FlightDate", F.lit("2022")))
    a, b = ({(r["origin"], r["flight_date"]): r["expected_flights"] for r in forecast_airport_traffic(x, 2022).collect()} for x in (records, without))
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)
    assert forecast_airport_traffic(records.limit(0), 2022).count() == 0
