"""Hand-computed edge cases of the shared column expressions."""

import datetime

from pyspark.sql import functions as F

from contrail.functions import columns as c
from contrail.operators import dimensions as dims


def test_clock_split(spark):
    values = [5.0, 45.0, 905.0, 1000.0, 2359.0, 2400.0, 1275.0, None, 905.5, -5.0, 2401.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r[0], r[1]) for r in df.select(c.clock_hour("v"), c.clock_minute("v")).collect()]
    assert got == [(0, 5), (0, 45), (9, 5), (10, 0), (23, 59), (24, 0), (None, None), (None, None),
                   (None, None), (None, None), (None, None)]


def test_period_of_day(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21, 24, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(c.period_of_day("h")).collect()]
    assert got == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                   "night", "night", "night"]
    report = [r[0] for r in df.select(c.period_of_day("h", c.REPORT_EVENING_END)).collect()]
    assert report[7] == "evening" and report[-1] == "night"


def test_status_and_score(spark):
    rows = [(True, 99.0), (False, 30.0), (False, 31.0), (False, None), (None, 31.0)]
    df = spark.createDataFrame(rows, "c boolean, a double")
    got = [r[0] for r in df.select(c.flight_status("c", "a")).collect()]
    assert got == ["cancelled", "on_time", "delayed", "on_time", "delayed"]
    s = spark.createDataFrame([(1000.0, 30.0), (1000.0, None)], "d double, l double")
    scores = [r[0] for r in s.select(c.complexity_score("d", "l")).collect()]
    assert abs(scores[0] - 2.60934) < 1e-12 and scores[1] is None


def test_strict_dates(spark):
    texts = ["2021-01-01", "2020-02-29", "2019-02-30", "03/17/2019", "20221021", " 2021-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(c.parse_flight_date("t")).collect()]
    assert got == [datetime.date(2021, 1, 1), datetime.date(2020, 2, 29), None, None, None, None, None]


def test_calendar(spark):
    df = spark.createDataFrame([("2021-01-01",), ("2021-01-02",), ("2020-02-29",)], "FlightDate string")
    rows = {r["flight_date"]: r for r in dims.dim_date(df).collect()}
    assert rows[datetime.date(2021, 1, 1)]["week_of_year"] == 53
    assert rows[datetime.date(2021, 1, 1)]["year"] == 2021
    assert rows[datetime.date(2021, 1, 2)]["is_weekend"] is True
    leap = rows[datetime.date(2020, 2, 29)]
    assert leap["is_weekend"] is True and leap["quarter"] == 1 and leap["date_id"] == "20200229"


def test_half_up(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (2, 3), (-1, 8), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(c.ratio_half_up("n", "d")).collect()]
    assert got == [1.01, 0.13, 0.67, -0.13, None]
    pct = [r[0] for r in df.select(c.percent_half_up("n", "d")).collect()]
    assert pct[:3] == [100.5, 12.5, 66.67]


def test_seeded_uniform_is_stable_across_partitionings(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r[0]: r[1] for r in df.repartition(7).select("k", c.seeded_uniform(42, "k")).collect()}
    b = {r[0]: r[1] for r in df.coalesce(1).select("k", c.seeded_uniform(42, "k")).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())
    assert abs(sum(a.values()) / len(a) - 0.5) < 0.05
