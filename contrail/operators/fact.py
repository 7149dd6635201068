"""The flight fact, its cleaning, and typed ingestion of raw records.

The fact is a narrow projection of the raw records: every foreign key is
derived from the natural key with the same function the dimension uses, so
building the fact needs no join to the dimensions.  Only repeated records are
shuffled, to tell their copies apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import (
    clock_hour,
    clock_minute,
    complexity_score,
    date_key,
    flight_status,
    hashed_key,
    parse_flight_date,
    time_key,
)
from contrail.operators.dimensions import airline_id, airport_id
from contrail.sources.readers import RECORD_REF

# Columns that must be present for a flight to count as complete.
CLEAN_REQUIRED = ["departure_time_id", "arrival_time_id", "dep_delay_minutes", "arr_delay_minutes",
                  "crs_elapsed_time", "actual_elapsed_time", "flight_complexity_score"]
UNKNOWN_TAIL = "UNKNOWN"


def flight_id(record_ref: str = RECORD_REF):
    """Fact id of a record: MD5 of its content and its number among identical copies, so those get distinct ids."""
    return hashed_key("flight", F.col(record_ref))


def fact_flight(flights: DataFrame) -> DataFrame:
    """One fact row per raw record, repeats included.

    ``flights`` must carry ``record_ref`` (see ``with_record_refs``).  Keys
    of values that have no dimension member (an unparseable date, an invalid
    clock time, a null code) are null.
    """
    date = parse_flight_date(F.col("FlightDate"))
    dep_h, dep_m = clock_hour(F.col("DepTime")), clock_minute(F.col("DepTime"))
    arr_h, arr_m = clock_hour(F.col("ArrTime")), clock_minute(F.col("ArrTime"))
    return flights.select(
        flight_id().alias("flight_id"),
        date_key(date).alias("date_id"),
        time_key(dep_h, dep_m).alias("departure_time_id"),
        time_key(arr_h, arr_m).alias("arrival_time_id"),
        airport_id(F.col("Origin")).alias("origin_airport_id"),
        airport_id(F.col("Dest")).alias("destination_airport_id"),
        airline_id("marketing", F.col("IATA_Code_Marketing_Airline")).alias("marketing_airline_id"),
        airline_id("operating", F.col("IATA_Code_Operating_Airline")).alias("operating_airline_id"),
        F.col("Tail_Number").alias("tail_number"),
        F.col("DepDelayMinutes").alias("dep_delay_minutes"),
        F.col("ArrDelayMinutes").alias("arr_delay_minutes"),
        F.col("CRSElapsedTime").alias("crs_elapsed_time"),
        F.col("ActualElapsedTime").alias("actual_elapsed_time"),
        F.col("Distance").alias("distance"),
        flight_status(F.col("Cancelled"), F.col("ArrDelayMinutes")).alias("status"),
        complexity_score(F.col("Distance"), F.col("DepDelayMinutes")).alias("flight_complexity_score"),
    )


def clean_fact_flight(fact: DataFrame) -> DataFrame:
    """Drop incomplete flights and fill a missing tail number with ``UNKNOWN``.

    Cancelled and diverted flights have no arrival, so they never survive.
    """
    return fact.na.drop(subset=CLEAN_REQUIRED).fillna({"tail_number": UNKNOWN_TAIL})


def typed_flights(flights: DataFrame) -> DataFrame:
    """Raw records with the date and both clock times parsed; one row per record.

    Text columns are kept exactly as stored (no trimming or re-casing).
    """
    return flights.select(*typed_flight_columns())


def typed_flight_columns() -> list:
    """The column expressions of ``typed_flights``."""
    return [
        parse_flight_date(F.col("FlightDate")).alias("flight_date"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"),
        F.col("IATA_Code_Marketing_Airline").alias("marketing_iata"),
        F.col("IATA_Code_Operating_Airline").alias("operating_iata"),
        F.col("Flight_Number_Marketing_Airline").alias("flight_number"),
        F.col("Tail_Number").alias("tail_number"),
        F.col("Cancelled").alias("cancelled"),
        F.col("DepDelayMinutes").alias("dep_delay_minutes"),
        F.col("ArrDelayMinutes").alias("arr_delay_minutes"),
        F.col("Distance").alias("distance"),
        clock_hour(F.col("DepTime")).alias("dep_hour"),
        clock_minute(F.col("DepTime")).alias("dep_minute"),
        clock_hour(F.col("ArrTime")).alias("arr_hour"),
        clock_minute(F.col("ArrTime")).alias("arr_minute"),
    ]
