"""Declared schemas of the raw inputs and the stored warehouse.

Schemas are declared rather than inferred: inference costs an extra pass over
every file and binds types differently per file.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, B, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.LongType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per delivered flight record, as the monthly on-time files carry it.
FLIGHT_RECORDS = _schema(
    ("FlightDate", S), ("Origin", S), ("OriginCityName", S), ("OriginStateName", S),
    ("Dest", S), ("DestCityName", S), ("DestStateName", S),
    ("IATA_Code_Marketing_Airline", S), ("Flight_Number_Marketing_Airline", I),
    ("IATA_Code_Operating_Airline", S), ("Tail_Number", S), ("CRSDepTime", I),
    ("DepTime", D), ("DepDelayMinutes", D), ("ArrTime", D), ("ArrDelayMinutes", D),
    ("Cancelled", B), ("Diverted", B), ("CRSElapsedTime", D), ("ActualElapsedTime", D),
    ("Distance", D), ("ingested_at", TS), ("source_file", S),
)

# The columns that identify one flight.
FLIGHT_KEY = ["FlightDate", "IATA_Code_Marketing_Airline", "Flight_Number_Marketing_Airline", "Origin"]

# Revisions of flights: updates and withdrawals.
FLIGHT_CORRECTIONS = _schema(
    ("correction_id", L), ("FlightDate", S), ("IATA_Code_Marketing_Airline", S),
    ("Flight_Number_Marketing_Airline", I), ("Origin", S), ("action", S),
    ("DepTime", D), ("DepDelayMinutes", D), ("ArrTime", D), ("ArrDelayMinutes", D),
    ("Cancelled", B), ("Diverted", B), ("ActualElapsedTime", D), ("revised_at", TS),
)

# Columns a correction replaces in the flight records.
CORRECTED_COLUMNS = ["DepTime", "DepDelayMinutes", "ArrTime", "ArrDelayMinutes",
                     "Cancelled", "Diverted", "ActualElapsedTime"]

# Carrier code lookup.
CARRIERS = _schema(("Code", S), ("Description", S))

# Stored warehouse tables, in the order they are built.
DIM_AIRPORT = _schema(("airport_id", S), ("airport_code", S), ("city_name", S),
                      ("state_name", S), ("country", S))
DIM_MARKETING_AIRLINE = _schema(("marketing_airline_id", S), ("iata_code", S), ("airline_name", S))
DIM_OPERATING_AIRLINE = _schema(("operating_airline_id", S), ("iata_code", S), ("airline_name", S))
DIM_DATE = _schema(("date_id", S), ("flight_date", DT), ("year", I), ("quarter", I), ("month", I),
                   ("day_of_month", I), ("week_of_year", I), ("is_weekend", B))
DIM_TIME = _schema(("time_id", S), ("hour", I), ("minute", I), ("period_of_day", S))
FACT_FLIGHT = _schema(
    ("flight_id", S), ("date_id", S), ("departure_time_id", S), ("arrival_time_id", S),
    ("origin_airport_id", S), ("destination_airport_id", S), ("marketing_airline_id", S),
    ("operating_airline_id", S), ("tail_number", S), ("dep_delay_minutes", D),
    ("arr_delay_minutes", D), ("crs_elapsed_time", D), ("actual_elapsed_time", D),
    ("distance", D), ("status", S), ("flight_complexity_score", D),
)

WAREHOUSE_SCHEMAS = {
    "dim_airport": DIM_AIRPORT,
    "dim_marketing_airline": DIM_MARKETING_AIRLINE,
    "dim_operating_airline": DIM_OPERATING_AIRLINE,
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "fact_flight": FACT_FLIGHT,
}
WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)
DIMENSION_TABLES = WAREHOUSE_TABLES[:-1]

# Natural key of each dimension, and its id column.
DIMENSION_KEYS = {
    "dim_airport": ("airport_id", ["airport_code"]),
    "dim_marketing_airline": ("marketing_airline_id", ["iata_code"]),
    "dim_operating_airline": ("operating_airline_id", ["iata_code"]),
    "dim_date": ("date_id", ["flight_date"]),
    "dim_time": ("time_id", ["hour", "minute"]),
}

# Fact foreign keys and the dimension each one refers to.
FACT_FOREIGN_KEYS = {
    "date_id": ("dim_date", "date_id"),
    "departure_time_id": ("dim_time", "time_id"),
    "arrival_time_id": ("dim_time", "time_id"),
    "origin_airport_id": ("dim_airport", "airport_id"),
    "destination_airport_id": ("dim_airport", "airport_id"),
    "marketing_airline_id": ("dim_marketing_airline", "marketing_airline_id"),
    "operating_airline_id": ("dim_operating_airline", "operating_airline_id"),
}

# The five flight measures profiled by the statistics jobs.
MEASURES = ["dep_delay_minutes", "arr_delay_minutes", "distance",
            "actual_elapsed_time", "flight_complexity_score"]
