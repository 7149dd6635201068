"""Traffic of airports: where one can get to within a day, and how many departures to expect."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import clock_hour, clock_minute, parse_flight_date
from contrail.operators.journeys import MIN_CHANGE_MINUTES, first_delivered
from contrail.sources.schemas import FLIGHT_KEY

# More flights than this don't fit into a day, as each change takes time.
MOST_FLIGHTS = 24 * 60 // MIN_CHANGE_MINUTES + 1
# A year's weight in an airport's level of traffic, relative to the year after it.
FADING = 0.25


def _reach_of_day(flights: pd.DataFrame) -> pd.DataFrame:
    """Follow one day's flights by departure, from all airports at once.

    ``lands[k, a, o]`` is the earliest landing at ``a`` after ``k + 1`` flights from ``o``.
    """
    codes, ends = np.unique(flights[["origin", "dest"]].to_numpy(str), return_inverse=True)
    ends = ends.reshape(-1, 2)
    lands = np.full((MOST_FLIGHTS, len(codes), len(codes)), np.inf)
    times = flights[["leaves", "lands"]].to_numpy()
    order = np.argsort(times[:, 0], kind="stable")
    for (a, b), (leaves, arrives) in zip(ends[order].tolist(), times[order].tolist()):
        lands[0, b, a] = min(lands[0, b, a], arrives)
        caught = lands[:-1, a] + MIN_CHANGE_MINUTES <= leaves
        lands[1:, b] = np.where(caught, np.minimum(lands[1:, b], arrives), lands[1:, b])
    earliest = lands.min(0)
    dest, origin = np.nonzero(np.isfinite(earliest) & ~np.eye(len(codes), dtype=bool))
    return pd.DataFrame({"flight_date": flights["flight_date"].iat[0], "origin": codes[origin], "dest": codes[dest], "earliest_arrival": earliest[dest, origin].astype(int),
                         "fewest_flights": np.isfinite(lands[:, dest, origin]).argmax(0) + 1})


def same_day_reach(records: DataFrame) -> DataFrame:
    """Where one can get from each airport within a day with any number of changes: how early, and with how few flights.

    Each day is followed by itself.  Of flights that leave an airport for
    another in the same minute only the first to land matters, so a day's
    table is bounded by its routes and minutes, however many flights there are.
    """
    def minute(clock: str):
        return clock_hour(clock) * 60 + clock_minute(clock)

    flights = first_delivered(records, "Dest", "CRSDepTime", "ArrTime", "Cancelled").filter(~F.coalesce("Cancelled", F.lit(False)))
    timed = flights.select(parse_flight_date("FlightDate").alias("flight_date"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                           minute("CRSDepTime").alias("leaves"), minute("ArrTime").alias("lands"))
    first = timed.filter("lands >= leaves").dropna().groupBy("flight_date", "origin", "dest", "leaves").agg(F.min("lands").alias("lands"))
    # The number is given since days take time rather than space, and small partitions would be merged.
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return first.repartition(parts, "flight_date").groupBy("flight_date").applyInPandas(_reach_of_day, "flight_date date, origin string, dest string, earliest_arrival int, fewest_flights int")


def forecast_airport_traffic(records: DataFrame, year: int) -> DataFrame:
    """Expected and actual departures of every airport for each day of ``year``, learnt from all years before it.

    The traffic of all airports together gives a factor for each month and
    weekday.  An airport's level is its traffic of earlier years relative to
    these factors, the latest year weighing most.
    """
    day = F.col("flight_date")
    flights = records.select(*FLIGHT_KEY).distinct().withColumn("flight_date", parse_flight_date("FlightDate")).filter(day.isNotNull())
    daily = flights.groupBy(F.col("Origin").alias("origin"), "flight_date").agg(F.count("*").alias("flights"))
    earlier = daily.filter(F.year(day) < year)

    first = earlier.agg(F.trunc(F.min(day), "year").alias("first"))
    calendar = first.select(F.explode(F.sequence("first", F.make_date(F.lit(year - 1), F.lit(12), F.lit(31)))).alias("flight_date"))
    totals = calendar.join(earlier.groupBy("flight_date").agg(F.sum("flights").alias("flights")), "flight_date", "left").select(
        F.month(day).alias("month"), F.weekday(day).alias("weekday"), F.coalesce("flights", F.lit(0)).alias("flights"))
    mean = totals.agg(F.avg("flights").alias("mean"))
    by_month, by_weekday = (totals.groupBy(part).agg(F.avg("flights").alias(f"in_{part}")) for part in ("month", "weekday"))

    def with_factor(days: DataFrame) -> DataFrame:
        parts = days.withColumns({"month": F.month(day), "weekday": F.weekday(day)})
        joined = parts.join(F.broadcast(by_month), "month").join(F.broadcast(by_weekday), "weekday")
        return joined.select("flight_date", (F.col("in_month") * F.col("in_weekday") / F.pow(mean.scalar(), F.lit(2))).alias("factor"))

    weight = F.pow(F.lit(FADING), year - 1 - F.year(day))
    scale = with_factor(calendar).agg(F.sum(F.col("factor") * weight))
    levels = earlier.groupBy("origin").agg(F.sum(F.col("flights") * weight).alias("level"))
    days = F.explode(F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias("flight_date")
    factors = with_factor(calendar.sparkSession.range(1).select(days))
    expected = levels.select("origin", "level", days).join(F.broadcast(factors), "flight_date").select(
        "origin", "flight_date", (F.col("level") / scale.scalar() * F.col("factor")).alias("expected_flights"))
    return expected.join(daily.filter(F.year(day) == year), ["origin", "flight_date"], "left").select(
        "origin", "flight_date", "expected_flights", F.coalesce("flights", F.lit(0)).cast("bigint").alias("actual_flights"))
