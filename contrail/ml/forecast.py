"""Forecasting late departures from the schedule alone.

A logistic regression learns from earlier years how often flights leave late
by scheduled hour, month, weekday, carrier and airport.  Nothing that is known
only on the day itself enters a forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import parse_flight_date
from contrail.ml.features import encoder_stages
from contrail.sources.schemas import FLIGHT_KEY

SCHEDULE = ["hour", "month", "weekday", "marketing_iata", "origin"]
LATE_MINUTES = 15
# Weight of the prior that a category makes no difference, in flights.  It keeps
# rare airports near the common rate and fades as flights add up.
PRIOR_FLIGHTS = 10.0


def scheduled_flights(records: DataFrame) -> DataFrame:
    """One row per flight as first delivered: its identity, schedule and whether it left late.

    Flights whose date is not written ``YYYY-MM-DD`` are left out.
    ``actual_late`` is null where the delay is unknown.
    """
    first = records.groupBy(*FLIGHT_KEY).agg(F.min_by(F.struct("CRSDepTime", "DepDelayMinutes"), "ingested_at").alias("first"))
    day = F.col("flight_date")
    return first.select(
        parse_flight_date("FlightDate").alias("flight_date"), F.col("IATA_Code_Marketing_Airline").alias("marketing_iata"),
        F.col("Flight_Number_Marketing_Airline").alias("flight_number"), F.col("Origin").alias("origin"),
        F.floor(F.col("first.CRSDepTime") / 100).cast("string").alias("hour"),
        (F.col("first.DepDelayMinutes") > LATE_MINUTES).cast("int").alias("actual_late"),
    ).filter(day.isNotNull()).withColumns({"month": F.month(day).cast("string"), "weekday": F.dayofweek(day).cast("string")})


def forecast_late_departures(records: DataFrame, year: int) -> DataFrame:
    """``late_probability`` of every flight of ``year``, learnt from all flights before it.

    Training rows are counted per schedule and outcome first, so the fit
    iterates over a table that stops growing once every schedule has occurred.
    Without earlier flights every probability is one half.
    """
    flights = scheduled_flights(records)
    coming = flights.filter(F.year("flight_date") == year)
    earlier = (flights.filter((F.year("flight_date") < year) & F.col("actual_late").isNotNull())
               .groupBy(*SCHEDULE, "actual_late").agg(F.count(F.lit(1)).cast("double").alias("flights")).persist())
    try:
        total = earlier.agg(F.sum("flights")).first()[0]
        if total:
            model = Pipeline(stages=[
                *encoder_stages(SCHEDULE),
                VectorAssembler(inputCols=[f"{c}_vec" for c in SCHEDULE], outputCol="features"),
                LogisticRegression(labelCol="actual_late", weightCol="flights", regParam=PRIOR_FLIGHTS / total, standardization=False),
            ]).fit(earlier)
            coming = model.transform(coming).withColumn("late_probability", vector_to_array("probability")[1])
        else:
            coming = coming.withColumn("late_probability", F.lit(0.5))
    finally:
        earlier.unpersist()
    return coming.select("flight_date", "marketing_iata", "flight_number", "origin", "late_probability", "actual_late")
