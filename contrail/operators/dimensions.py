"""Builders of the five dimensions of the flight warehouse.

Each builder takes the raw flight records (and the carrier lookup) and returns
one row per natural key.  Ids are derived from the natural key alone
(``contrail.functions.columns.hashed_key``), so the fact can compute its
foreign keys with the same functions instead of joining seven times, and an
incremental load never renumbers existing members.

Every builder reduces the raw rows with a grouping first.  Spark aggregates
map-side before the shuffle, so a hub airport or a hot carrier contributes one
row per task to the exchange, not one row per flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import (
    DIMENSION_EVENING_END,
    clock_hour,
    clock_minute,
    date_key,
    hashed_key,
    parse_flight_date,
    period_of_day,
    time_key,
)

AIRLINE_CODE_COLUMNS = {
    "marketing": "IATA_Code_Marketing_Airline",
    "operating": "IATA_Code_Operating_Airline",
}

COUNTRY = "USA"


def airport_id(code: str | Column) -> Column:
    return hashed_key("airport", code)


def airline_id(role: str, code: str | Column) -> Column:
    return hashed_key(f"{role}_airline", code)


def airport_spellings(flights: DataFrame) -> DataFrame:
    """How often each (code, city, state) spelling appears, as origin or destination.

    One scan emits both roles of a flight through ``inline``; the grouping is
    combined map-side, so the exchange carries one row per spelling per task.
    Keeping these counts lets an incremental load recompute each airport's
    commonest spelling without rereading old flights.
    """
    roles = F.inline(F.array(
        F.struct(F.col("Origin").alias("code"), F.col("OriginCityName").alias("city"),
                 F.col("OriginStateName").alias("state")),
        F.struct(F.col("Dest").alias("code"), F.col("DestCityName").alias("city"),
                 F.col("DestStateName").alias("state")),
    ))
    return (flights.select(roles)
            .filter(F.col("code").isNotNull())
            .groupBy("code", "city", "state")
            .agg(F.count(F.lit(1)).alias("appearances")))


MEMBERS_SCHEMA = "kind string, k1 string, k2 string, k3 string, appearances bigint"


def dimension_members(flights: DataFrame, *by: Column) -> DataFrame:
    """Every dimension member seen in the records, with how often, from a single scan.

    Each record emits its members: both airports with their spellings, the
    marketing and operating codes, the parsed date and both valid clock
    times.  One grouping, combined map-side, reduces them to one row per
    ``(kind, k1, k2, k3)``, so all five dimensions come from one pass over
    the records, and the counts let an incremental load merge new records
    without rereading old ones.  With ``by`` the members are counted for each value of these columns.
    """
    date = parse_flight_date(F.col("FlightDate")).cast("string")

    def member(kind: str, k1: Column, k2: Column | None = None, k3: Column | None = None) -> Column:
        none = F.lit(None).cast("string")
        return F.struct(F.lit(kind).alias("kind"), k1.cast("string").alias("k1"),
                        (k2 if k2 is not None else none).cast("string").alias("k2"),
                        (k3 if k3 is not None else none).cast("string").alias("k3"))

    def clock(c: str) -> Column:
        return time_key(clock_hour(F.col(c)), clock_minute(F.col(c)))

    emitted = F.inline(F.array(
        member("airport", F.col("Origin"), F.col("OriginCityName"), F.col("OriginStateName")),
        member("airport", F.col("Dest"), F.col("DestCityName"), F.col("DestStateName")),
        member("marketing", F.col("IATA_Code_Marketing_Airline")),
        member("operating", F.col("IATA_Code_Operating_Airline")),
        member("date", date),
        member("time", clock("DepTime")),
        member("time", clock("ArrTime")),
    ))
    rows = flights.select(*by, emitted).filter(F.col("k1").isNotNull())
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("appearances"))


def merge_members(*parts: DataFrame) -> DataFrame:
    """Union of member counts, summed per member."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("kind", "k1", "k2", "k3").agg(F.sum("appearances").alias("appearances"))


def _codes(members: DataFrame, kind: str) -> DataFrame:
    return members.filter(F.col("kind") == kind).select(F.col("k1").alias("iata_code")).distinct()


def dimensions_from_members(members: DataFrame, carriers: DataFrame, country: str = COUNTRY) -> dict[str, DataFrame]:
    """The five dimensions from a member table (see ``dimension_members``)."""
    spellings = members.filter(F.col("kind") == "airport").select(
        F.col("k1").alias("code"), F.col("k2").alias("city"), F.col("k3").alias("state"), "appearances")
    dates = members.filter(F.col("kind") == "date").select(F.col("k1").cast("date").alias("d")).distinct()
    times = (members.filter(F.col("kind") == "time").select(F.col("k1").cast("int").alias("t")).distinct()
             .select((F.col("t") / 100).cast("int").alias("h"), (F.col("t") % 100).alias("m")))
    return {
        "dim_airport": dim_airport_from_spellings(spellings, country),
        "dim_marketing_airline": _airline_from_codes(_codes(members, "marketing"), carriers, "marketing"),
        "dim_operating_airline": _airline_from_codes(_codes(members, "operating"), carriers, "operating"),
        "dim_date": dates.select(*date_attributes(F.col("d"))),
        "dim_time": times.select(*time_attributes(F.col("h"), F.col("m"))),
    }


def dim_airport_from_spellings(spellings: DataFrame, country: str = COUNTRY) -> DataFrame:
    """One row per code with its commonest (city, state); ties go to the smaller pair, nulls last."""
    rank = F.struct(
        (-F.col("appearances")).alias("neg_appearances"),
        F.col("city").isNull().alias("city_missing"), F.col("city"),
        F.col("state").isNull().alias("state_missing"), F.col("state"),
    )
    best = spellings.groupBy("code").agg(F.min(rank).alias("best"))
    return best.select(
        airport_id(F.col("code")).alias("airport_id"),
        F.col("code").alias("airport_code"),
        F.col("best.city").alias("city_name"),
        F.col("best.state").alias("state_name"),
        F.lit(country).alias("country"),
    )


def dim_airport(flights: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Airport dimension: one row per code seen as origin or destination."""
    return dim_airport_from_spellings(airport_spellings(flights), country)


def carrier_names(carriers: DataFrame) -> DataFrame:
    """One name per carrier code: the smallest non-null description, else null."""
    return (carriers.filter(F.col("Code").isNotNull())
            .groupBy("Code").agg(F.min("Description").alias("airline_name")))


def dim_airline(flights: DataFrame, carriers: DataFrame, role: str) -> DataFrame:
    """Airline dimension for one role (``marketing`` or ``operating``).

    One row per code flown in that role; codes only in the lookup are absent,
    and a code missing from the lookup keeps a null name.
    """
    code_col = AIRLINE_CODE_COLUMNS[role]
    codes = (flights.select(F.col(code_col).alias("iata_code"))
             .filter(F.col("iata_code").isNotNull()).distinct())
    return _airline_from_codes(codes, carriers, role)


def _airline_from_codes(codes: DataFrame, carriers: DataFrame, role: str) -> DataFrame:
    names = carrier_names(carriers)
    joined = codes.join(names, codes["iata_code"] == names["Code"], "left")
    return joined.select(
        airline_id(role, F.col("iata_code")).alias(f"{role}_airline_id"),
        F.col("iata_code"),
        F.col("airline_name"),
    )


def dim_marketing_airline(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    return dim_airline(flights, carriers, "marketing")


def dim_operating_airline(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    return dim_airline(flights, carriers, "operating")


def date_attributes(date: Column) -> list[Column]:
    """Calendar columns of the date dimension for a date column."""
    return [
        date_key(date).alias("date_id"),
        date.alias("flight_date"),
        F.year(date).alias("year"),
        F.quarter(date).alias("quarter"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day_of_month"),
        F.weekofyear(date).alias("week_of_year"),
        F.dayofweek(date).isin(1, 7).alias("is_weekend"),
    ]


def dim_date(flights: DataFrame) -> DataFrame:
    """Date dimension: one row per distinct valid flight date (not a gap-free calendar)."""
    dates = (flights.select(parse_flight_date(F.col("FlightDate")).alias("d"))
             .filter(F.col("d").isNotNull()).distinct())
    return dates.select(*date_attributes(F.col("d")))


def time_attributes(hour: Column, minute: Column) -> list[Column]:
    return [
        time_key(hour, minute).alias("time_id"),
        hour.alias("hour"),
        minute.alias("minute"),
        period_of_day(hour, DIMENSION_EVENING_END).alias("period_of_day"),
    ]


def dim_time(flights: DataFrame) -> DataFrame:
    """Time-of-day dimension: each valid (hour, minute) of a departure or arrival."""
    both = F.inline(F.array(
        F.struct(clock_hour(F.col("DepTime")).alias("h"), clock_minute(F.col("DepTime")).alias("m")),
        F.struct(clock_hour(F.col("ArrTime")).alias("h"), clock_minute(F.col("ArrTime")).alias("m")),
    ))
    pairs = flights.select(both).filter(F.col("h").isNotNull()).distinct()
    return pairs.select(*time_attributes(F.col("h"), F.col("m")))
