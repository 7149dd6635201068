"""Forecasts of late departures: no knowledge of the day itself, and skill over the plain late share."""

from pyspark.sql import functions as F

from contrail.ml.forecast import forecast_late_departures, scheduled_flights
from contrail.plans.jobs import flight_records
from table_checks import data_dir

KEY = ["flight_date", "marketing_iata", "flight_number", "origin"]


def test_forecast_ignores_what_happens_on_the_day(spark):
    records = flight_records(spark, data_dir("sf0.001"))
    coming = F.col("FlightDate").startswith("2022")
    changed = records.withColumns({
        c: F.when(coming, F.lit(None)).otherwise(F.col(c)) for c in ("DepTime", "DepDelayMinutes", "ArrDelayMinutes", "ActualElapsedTime", "Cancelled")})
    before = {tuple(r[k] for k in KEY): r["late_probability"] for r in forecast_late_departures(records, 2022).collect()}
    after = {tuple(r[k] for k in KEY): r["late_probability"] for r in forecast_late_departures(changed, 2022).collect()}
    assert before.keys() == after.keys() and all(abs(before[k] - after[k]) < 1e-6 for k in before)


def test_forecast_is_about_as_good_as_the_late_share_on_little_data(spark):
    records = flight_records(spark, data_dir("sf0.001"))
    share = scheduled_flights(records).filter(F.year("flight_date") < 2022).agg(F.avg("actual_late")).first()[0]
    error = lambda p: F.avg((p - F.col("actual_late")) ** 2)
    model, constant = forecast_late_departures(records, 2022).agg(error(F.col("late_probability")), error(F.lit(share))).first()
    assert model <= constant + 0.01


def test_without_earlier_flights_the_odds_are_even(spark):
    records = flight_records(spark, data_dir("sf0.001")).filter(F.col("FlightDate").startswith("2022"))
    assert {r[0] for r in forecast_late_departures(records, 2022).select("late_probability").distinct().collect()} == {0.5}
    assert forecast_late_departures(records.limit(0), 2022).count() == 0
