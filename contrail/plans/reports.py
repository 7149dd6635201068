"""Business questions and distributions over the flight warehouse.

Every report takes a ``Warehouse`` and returns a lazy DataFrame.  Patterns
used throughout:

* Aggregate the fact on its foreign keys first, then join the (small)
  dimension to the aggregate.  The fact is never widened with dimension
  attributes it does not need.
* Dimensions join by broadcast when their size is known to be small
  (``Warehouse.dim``), so the fact is never shuffled for a lookup.
* Year filters are date-key ranges on the fact (``date_id`` is
  ``yyyyMMdd``), which reach the Parquet scan as pushed filters.
* Top-k results keep their limit next to a total order, so Spark plans a
  bounded top-k per task instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import (
    parse_flight_date,
    REPORT_EVENING_END,
    percent_half_up,
    period_of_day,
    ratio_half_up,
    season,
    year_key_range,
)
from contrail.operators.windows import FROM_END, order_columns, rank_from_end
from contrail.sources.schemas import WAREHOUSE_TABLES
from contrail.sources.warehouse import Warehouse

MONTH_COLUMNS = [str(m) for m in range(1, 13)]


# ---------------------------------------------------------------- helpers

def _in_year(year: int):
    lo, hi = year_key_range(year)
    return F.col("date_id").between(lo, hi)


def _airports(wh: Warehouse, role: str):
    """Airport dimension renamed for one role (``origin`` or ``dest``)."""
    a = wh.dim("dim_airport")
    fk = "origin_airport_id" if role == "origin" else "destination_airport_id"
    return a.select(F.col("airport_id").alias(fk), F.col("airport_code").alias(role),
                    F.col("city_name").alias(f"{role}_city"), F.col("state_name").alias(f"{role}_state"))


def _airline_codes(wh: Warehouse, role: str):
    d = wh.dim(f"dim_{role}_airline")
    return d.select(F.col(f"{role}_airline_id"), F.col("iata_code").alias(f"{role}_iata"))


def _dates(wh: Warehouse, *cols: str):
    return wh.dim("dim_date").select("date_id", *cols)


def _dep_times(wh: Warehouse, *cols: str):
    t = wh.dim("dim_time")
    return t.select(F.col("time_id").alias("departure_time_id"), *cols)


def _nulls_last_name(c: str = "airline_name"):
    return F.col(c).asc_nulls_last()


# ------------------------------------------------ business questions, part 1

def cancelled_flights_in_year(wh: Warehouse, year: int = 2020) -> DataFrame:
    """Every cancelled flight of one year with its date, airports and carriers."""
    f = wh.fact.filter((F.col("status") == "cancelled") & _in_year(year))
    out = (f.join(_dates(wh, "flight_date", "year"), "date_id")
           .join(_airports(wh, "origin"), "origin_airport_id", "left")
           .join(_airports(wh, "dest"), "destination_airport_id", "left")
           .join(_airline_codes(wh, "marketing"), "marketing_airline_id", "left")
           .join(_airline_codes(wh, "operating"), "operating_airline_id", "left"))
    return out.select("flight_id", "flight_date", "year", "origin", "dest",
                      "marketing_iata", "operating_iata", "status")


def operating_partners(wh: Warehouse) -> DataFrame:
    """Distinct operating carriers per marketing airline, itself included."""
    f = wh.fact.filter(F.col("marketing_airline_id").isNotNull() & F.col("operating_airline_id").isNotNull())
    per = (f.groupBy("marketing_airline_id")
           .agg(F.countDistinct("operating_airline_id").alias("distinct_operating_airlines")))
    out = per.join(wh.dim("dim_marketing_airline"), "marketing_airline_id")
    return (out.select("marketing_airline_id", "iata_code", "airline_name", "distinct_operating_airlines")
            .orderBy(F.col("distinct_operating_airlines").desc(), "iata_code"))


def distance_by_operator_year(wh: Warehouse) -> DataFrame:
    """Total miles per operating airline and year, cancelled flights included."""
    f = wh.fact.filter(F.col("operating_airline_id").isNotNull() & F.col("date_id").isNotNull())
    per = (f.groupBy("date_id", "operating_airline_id").agg(F.sum("distance").alias("d"))
           .join(_dates(wh, "year"), "date_id")
           .groupBy("year", "operating_airline_id").agg(F.sum("d").alias("total_distance")))
    out = per.join(wh.dim("dim_operating_airline"), "operating_airline_id")
    return (out.select("year", "operating_airline_id", "iata_code", "airline_name", "total_distance")
            .orderBy("year", _nulls_last_name(), "iata_code"))


def avg_distance_by_weekday(wh: Warehouse) -> DataFrame:
    """Mean distance per year and three-letter weekday name (ordered by name)."""
    per_day = (wh.fact.filter(F.col("date_id").isNotNull()).groupBy("date_id")
               .agg(F.sum("distance").alias("s"), F.count("distance").alias("n")))
    out = (per_day.join(_dates(wh, "year", "flight_date"), "date_id")
           .withColumn("day_name", F.date_format("flight_date", "E"))
           .groupBy("year", "day_name").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    return (out.select("year", "day_name", F.try_divide(F.col("s"), F.col("n")).alias("avg_distance"))
            .orderBy("year", "day_name"))


def monthly_delay_share(wh: Warehouse) -> DataFrame:
    """Each marketing airline's share of a month's delayed flights."""
    f = wh.fact.filter((F.col("status") == "delayed") & F.col("date_id").isNotNull()
                       & F.col("marketing_airline_id").isNotNull())
    counts = (f.groupBy("date_id", "marketing_airline_id").agg(F.count(F.lit(1)).alias("n"))
              .join(_dates(wh, "year", "month"), "date_id")
              .groupBy("year", "month", "marketing_airline_id").agg(F.sum("n").alias("delay_count")))
    month = Window.partitionBy("year", "month")
    shares = (counts.withColumn("total_delays_in_month", F.sum("delay_count").over(month))
              .withColumn("delay_pct", percent_half_up("delay_count", "total_delays_in_month")))
    out = shares.join(wh.dim("dim_marketing_airline"), "marketing_airline_id")
    return (out.select("year", "month", "marketing_airline_id", "iata_code", "airline_name",
                       "delay_count", "total_delays_in_month", "delay_pct")
            .orderBy("year", "month", F.col("delay_pct").desc(), "iata_code"))


def top_delayed_per_airline_quarter(wh: Warehouse, k: int = 3) -> DataFrame:
    """The k worst delayed flights by arrival delay per marketing airline, year and quarter."""
    f = wh.fact.filter((F.col("status") == "delayed") & F.col("date_id").isNotNull()
                       & F.col("marketing_airline_id").isNotNull())
    rows = (f.join(_dates(wh, "year", "quarter", "flight_date"), "date_id")
            .join(_airports(wh, "origin"), "origin_airport_id", "left")
            .join(_airports(wh, "dest"), "destination_airport_id", "left"))
    rank = Window.partitionBy("marketing_airline_id", "year", "quarter").orderBy(
        F.col("arr_delay_minutes").desc_nulls_last(), F.col("dep_delay_minutes").desc_nulls_last(),
        F.col("flight_date").asc_nulls_last(), F.col("origin").asc_nulls_last(),
        F.col("dest").asc_nulls_last(), F.col("tail_number").asc_nulls_last())
    top = rows.withColumn("rn", F.row_number().over(rank)).filter(F.col("rn") <= k)
    out = top.join(wh.dim("dim_marketing_airline"), "marketing_airline_id")
    return out.select("flight_id", "marketing_airline_id", "iata_code", "airline_name", "year", "quarter",
                      "flight_date", "origin", "dest", "tail_number", "dep_delay_minutes",
                      "arr_delay_minutes", "rn")


# ------------------------------------------------ business questions, part 3

def airline_flight_count(wh: Warehouse, name_like: str = "%Delta Air Lines%") -> DataFrame:
    """Flights operated by airlines whose name matches a LIKE pattern (case-sensitive)."""
    match = wh.dim("dim_operating_airline").filter(F.col("airline_name").like(name_like))
    f = wh.fact.join(match.select("operating_airline_id"), "operating_airline_id", "left_semi")
    return f.agg(F.count(F.lit(1)).alias("flight_count"))


def delayed_flights_for_tail(wh: Warehouse, tail: str = "N789SK", year: int = 2021) -> DataFrame:
    """One aircraft's delayed flights in one year, by date."""
    f = wh.fact.filter((F.col("tail_number") == tail) & (F.col("status") == "delayed") & _in_year(year))
    out = (f.join(_dates(wh, "flight_date"), "date_id")
           .join(_airports(wh, "origin"), "origin_airport_id", "left")
           .join(_airports(wh, "dest"), "destination_airport_id", "left"))
    return (out.select("flight_id", "flight_date", "tail_number", "status", "dep_delay_minutes",
                       "arr_delay_minutes", "origin", "dest")
            .orderBy("flight_date"))


def _late_departure():
    return ((F.col("status") == "delayed") | (F.col("dep_delay_minutes") > 0)
            | (F.col("arr_delay_minutes") > 0))


def state_delays_by_airport(wh: Warehouse, states: Sequence[str] = ("ca", "california")) -> DataFrame:
    """Late departures per origin airport of one state (state trimmed and lower-cased)."""
    airports = wh.dim("dim_airport").filter(F.lower(F.trim(F.col("state_name"))).isin(*states))
    per = (wh.fact.filter(_late_departure()).groupBy("origin_airport_id")
           .agg(F.count(F.lit(1)).alias("delay_count")))
    out = per.join(airports, per["origin_airport_id"] == airports["airport_id"])
    return (out.select("airport_id", F.col("airport_code").alias("iata"),
                       F.coalesce(F.col("city_name"), F.col("airport_code")).alias("city"), "delay_count")
            .orderBy(F.col("delay_count").desc(), "iata"))


def state_delays_by_city(wh: Warehouse, states: Sequence[str] = ("ca", "california")) -> DataFrame:
    """The airport counts of ``state_delays_by_airport`` summed by city."""
    per = state_delays_by_airport(wh, states)
    return (per.groupBy("city").agg(F.sum("delay_count").alias("delay_count"))
            .orderBy(F.col("delay_count").desc(), "city"))


def direct_connections(wh: Warehouse, city: str = "atlanta", code: str = "ATL", year: int = 2022) -> DataFrame:
    """Flights and distinct airports per destination city from one city in one year."""
    a = wh.dim("dim_airport")
    origins = a.filter(F.lower(F.col("city_name")).contains(city) | (F.col("airport_code") == code))
    f = (wh.fact.filter(_in_year(year))
         .join(origins.select(F.col("airport_id").alias("origin_airport_id")), "origin_airport_id", "left_semi"))
    per_dest = f.groupBy("destination_airport_id").agg(F.count(F.lit(1)).alias("n"))
    out = (per_dest.join(_airports(wh, "dest"), "destination_airport_id")
           .withColumn("dest_city", F.coalesce(F.col("dest_city"), F.col("dest")))
           .groupBy("dest_city")
           .agg(F.sum("n").alias("flight_count"), F.countDistinct("dest").alias("distinct_destination_airports")))
    return out.orderBy(F.col("flight_count").desc(), "dest_city")


def avg_dep_delay_by_quarter(wh: Warehouse) -> DataFrame:
    """Mean departure delay (half up, 2 decimals) and its count per year and quarter."""
    per_day = (wh.fact.filter(F.col("date_id").isNotNull()).groupBy("date_id")
               .agg(F.sum("dep_delay_minutes").alias("s"), F.count("dep_delay_minutes").alias("n")))
    out = (per_day.join(_dates(wh, "year", "quarter"), "date_id")
           .groupBy("year", "quarter").agg(F.sum("s").alias("s"), F.sum("n").alias("count_values")))
    return (out.select("year", "quarter", ratio_half_up("s", "count_values").alias("avg_dep_delay_minutes"),
                       "count_values")
            .orderBy("year", "quarter"))


def tail_delay_change(wh: Warehouse) -> DataFrame:
    """Change of departure delay from the same aircraft's previous flight.

    Flights of a tail are ordered by date, departure time, delays and
    airports.  The window runs per (tail, day), so one busy aircraft never
    occupies a single task; the first flight of a day takes its previous
    delay from the last flight of the tail's previous flying day, found from
    a table with one row per tail and day.
    """
    f = wh.fact.filter(F.col("tail_number").isNotNull() & F.col("date_id").isNotNull())
    rows = (f.join(_dates(wh, "flight_date"), "date_id")
            .join(_dep_times(wh, "hour", "minute"), "departure_time_id", "left")
            .join(_airports(wh, "origin"), "origin_airport_id", "left")
            .join(_airports(wh, "dest"), "destination_airport_id", "left")
            .select("flight_id", "flight_date", "tail_number", "dep_delay_minutes", "arr_delay_minutes",
                    "origin", "dest", "hour", "minute"))
    order = [("hour", True, True), ("minute", True, True), ("dep_delay_minutes", True, True),
             ("arr_delay_minutes", True, True), ("origin", True, True), ("dest", True, True)]
    position = F.struct(*[x for c, _, _ in order for x in (F.col(c).isNull(), F.col(c))])
    day_last = (rows.groupBy("tail_number", "flight_date")
                .agg(F.max_by("dep_delay_minutes", position).alias("last_dep")))
    carried = day_last.select(
        "tail_number", "flight_date",
        F.lag("last_dep").over(Window.partitionBy("tail_number").orderBy("flight_date")).alias("carried_dep"))
    w = Window.partitionBy("tail_number", "flight_date").orderBy(*order_columns(order))
    within = (rows.withColumn("rn", F.row_number().over(w))
              .withColumn("prev_in_day", F.lag("dep_delay_minutes").over(w)))
    out = (within.join(carried, ["tail_number", "flight_date"])
           .withColumn("prev_dep_delay", F.when(F.col("rn") == 1, F.col("carried_dep"))
                       .otherwise(F.col("prev_in_day")))
           .filter(F.col("prev_dep_delay").isNotNull())
           .withColumn("dep_delay_diff", F.col("dep_delay_minutes") - F.col("prev_dep_delay")))
    return out.select("flight_id", "flight_date", "tail_number", "dep_delay_minutes", "arr_delay_minutes",
                      "origin", "dest", "prev_dep_delay", "dep_delay_diff")


# ------------------------------------------------ business questions, part 2

def winter_cancellations(wh: Warehouse, months: Sequence[int] = (12, 1, 2)) -> DataFrame:
    """Cancelled flights per winter month, all years pooled."""
    per_day = (wh.fact.filter((F.col("status") == "cancelled") & F.col("date_id").isNotNull())
               .groupBy("date_id").agg(F.count(F.lit(1)).alias("n")))
    out = (per_day.join(_dates(wh, "month").filter(F.col("month").isin(*months)), "date_id")
           .groupBy("month").agg(F.sum("n").alias("cancelled_count")))
    return out.orderBy("month")


def night_on_time_count(wh: Warehouse, from_hour: int = 22) -> DataFrame:
    """On-time flights departing at or after ``from_hour`` (2400 counts, after midnight does not)."""
    late = _dep_times(wh, "hour").filter(F.col("hour") >= from_hour)
    f = (wh.fact.filter(F.col("status") == "on_time")
         .join(late.select("departure_time_id"), "departure_time_id", "left_semi"))
    return f.agg(F.count(F.lit(1)).alias("on_time_night_flights"))


def night_on_time_by_hour(wh: Warehouse, start: int = 21, end: int = 3) -> DataFrame:
    """Per night departure hour: flights, on-time flights and their ratio."""
    per_time = (wh.fact.filter(F.col("departure_time_id").isNotNull()).groupBy("departure_time_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "on_time").alias("ok")))
    hours = _dep_times(wh, "hour").filter((F.col("hour") >= start) | (F.col("hour") <= end))
    out = (per_time.join(hours, "departure_time_id").groupBy("hour")
           .agg(F.sum("n").alias("total_flights"), F.sum("ok").alias("on_time_flights")))
    return (out.withColumn("on_time_ratio", F.col("on_time_flights") / F.col("total_flights"))
            .orderBy("hour"))


def _weekend_counts(wh: Warehouse, year: int | None = None) -> DataFrame:
    """Weekend flights per (operating airline name, year, month); null names form one group."""
    per = (wh.fact.filter(F.col("date_id").isNotNull() if year is None else _in_year(year))
           .groupBy("date_id", "operating_airline_id").agg(F.count(F.lit(1)).alias("n")))
    weekend = wh.dim("dim_date").filter(F.col("is_weekend")).select("date_id", "year", "month")
    names = wh.dim("dim_operating_airline").select("operating_airline_id", "airline_name")
    return (per.join(weekend, "date_id").join(names, "operating_airline_id", "left")
            .groupBy("airline_name", "year", "month").agg(F.sum("n").alias("n")))


def weekend_flights_pivot(wh: Warehouse) -> DataFrame:
    """Weekend flights per operating airline name and year in month columns 1..12 (null when none)."""
    months = list(range(1, 13))
    piv = _weekend_counts(wh).groupBy("airline_name", "year").pivot("month", months).agg(F.sum("n"))
    return (piv.select("airline_name", "year", *[F.col(m).cast("bigint").alias(m) for m in MONTH_COLUMNS])
            .orderBy("year", _nulls_last_name()))


def weekend_flight_totals(wh: Warehouse) -> DataFrame:
    """Weekend flights per operating airline name over all years."""
    out = _weekend_counts(wh).groupBy("airline_name").agg(F.sum("n").alias("total_weekend_flights"))
    return out.orderBy(F.col("total_weekend_flights").desc(), _nulls_last_name())


def top_weekend_airlines(wh: Warehouse, year: int = 2019, k: int = 10) -> DataFrame:
    """The k airline names with most weekend flights in one year (empty months count 0)."""
    out = (_weekend_counts(wh, year)
           .groupBy("airline_name", "year").agg(F.sum("n").alias("total_weekend_flights")))
    return out.orderBy(F.col("total_weekend_flights").desc(), _nulls_last_name()).limit(k)


def avg_duration_by_period(wh: Warehouse) -> DataFrame:
    """Mean actual (else scheduled) duration by departure period; evening ends at 22 here."""
    dur = F.coalesce(F.col("actual_elapsed_time"), F.col("crs_elapsed_time"))
    per_time = wh.fact.groupBy("departure_time_id").agg(F.sum(dur).alias("s"), F.count(dur).alias("n"))
    out = (per_time.join(_dep_times(wh, "hour"), "departure_time_id", "left")
           .withColumn("period", period_of_day(F.col("hour"), REPORT_EVENING_END))
           .groupBy("period").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    return out.select("period", F.try_divide("s", "n").alias("avg_air_time"))


def cancel_rate_by_state(wh: Warehouse) -> DataFrame:
    """Cancellation rate (percent, half up) per origin state as stored; null state is one group."""
    per = (wh.fact.groupBy("origin_airport_id")
           .agg(F.count_if(F.col("status") == "cancelled").alias("c"), F.count(F.lit(1)).alias("t")))
    out = (per.join(_airports(wh, "origin"), "origin_airport_id", "left")
           .groupBy(F.col("origin_state").alias("state"))
           .agg(F.sum("c").alias("cancelled"), F.sum("t").alias("total")))
    return (out.withColumn("cancel_rate_pct", percent_half_up("cancelled", "total"))
            .orderBy(F.col("cancel_rate_pct").desc(), F.col("state").asc_nulls_last()))


def top_cancellation_states(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k states with the highest cancellation rates."""
    return cancel_rate_by_state(wh).limit(k)


def moving_avg_dep_delay(wh: Warehouse, size: int = 7, airports: Sequence[str] | None = None) -> DataFrame:
    """Mean departure delay of each departure and the ``size - 1`` before it at its airport.

    Departures of an airport are ordered by date, time and delay.  The window
    runs per (airport, day), so a hub airport is spread over as many tasks as
    it has days.  A day's first departures also need the last ones of earlier
    days: each airport-day keeps its last ``size - 1`` delays (a partial
    per-group limit before the shuffle bounds what moves), a window over the
    airport's days gathers those of the previous ``size - 1`` days (at most
    one row per day), and the joined totals complete the first frames.
    """
    f = wh.fact.filter(F.col("date_id").isNotNull())
    rows = (f.join(_dates(wh, "flight_date"), "date_id")
            .join(_dep_times(wh, "hour", "minute"), "departure_time_id", "left")
            .join(_airports(wh, "origin"), "origin_airport_id", "left")
            .select(F.col("origin").alias("airport"), "flight_date", "hour", "minute", "dep_delay_minutes"))
    if airports is not None:
        rows = rows.filter(F.col("airport").isin(*airports))
    back = size - 1
    order = [("hour", True, True), ("minute", True, True), ("dep_delay_minutes", True, True)]
    delay = F.col("dep_delay_minutes")
    day = Window.partitionBy("airport", "flight_date").orderBy(*order_columns(order))
    frame = day.rowsBetween(-back, 0)
    own = (rows.withColumn("i", F.row_number().over(day))
           .withColumn(FROM_END, rank_from_end(["airport"], "flight_date", order))
           .withColumn("s", F.sum(delay).over(frame)).withColumn("n", F.count(delay).over(frame)))

    # Last delays of each airport-day, newest first, then those of the previous days.
    tails = (own.filter(F.col(FROM_END) <= back)
             .groupBy("airport", "flight_date")
             .agg(F.sort_array(F.collect_list(F.struct(F.col(FROM_END).alias("k"), delay.alias("d")))).alias("t"))
             .select("airport", "flight_date", F.transform("t", lambda x: x["d"]).alias("tail")))
    earlier_days = Window.partitionBy("airport").orderBy("flight_date").rowsBetween(-back, -1)
    carried = tails.select(
        "airport", "flight_date",
        F.slice(F.flatten(F.reverse(F.collect_list("tail").over(earlier_days))), 1, back).alias("carry"))

    need = (F.lit(size) - F.col("i")).cast("int")
    first = F.slice(F.col("carry"), F.lit(1), F.greatest(need, F.lit(1)))
    carry_sum = F.aggregate(first, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    carry_n = F.size(F.filter(first, lambda x: x.isNotNull()))
    early = (F.col("i") < size) & F.col("carry").isNotNull()
    total = F.coalesce(F.col("s"), F.lit(0.0)) + F.when(early, carry_sum).otherwise(F.lit(0.0))
    count = F.col("n") + F.when(early, carry_n).otherwise(F.lit(0))
    out = (own.join(carried, ["airport", "flight_date"], "left")
           .withColumn("moving_avg_dep_delay", F.when(count > 0, ratio_half_up(total, count))))
    return out.select("airport", "flight_date", "dep_delay_minutes", "moving_avg_dep_delay")


def moving_avg_dep_delay_days(wh: Warehouse, days: int = 7) -> DataFrame:
    """Per airport and day, mean departure delay over that day and the ``days - 1`` before it.

    Flights are first summed per airport-day; the calendar window then runs
    over at most one row per day of each airport.
    """
    per_day = (wh.fact.filter(F.col("date_id").isNotNull())
               .groupBy("origin_airport_id", "date_id")
               .agg(F.sum("dep_delay_minutes").alias("s"), F.count("dep_delay_minutes").alias("n")))
    rows = (per_day.join(_dates(wh, "flight_date"), "date_id")
            .join(_airports(wh, "origin"), "origin_airport_id", "left")
            .withColumn("day", F.unix_date("flight_date")))
    w = Window.partitionBy("origin").orderBy("day").rangeBetween(-(days - 1), 0)
    out = rows.withColumn("ws", F.sum("s").over(w)).withColumn("wn", F.sum("n").over(w))
    return out.select(F.col("origin").alias("airport"), "flight_date",
                      F.when(F.col("wn") > 0, ratio_half_up("ws", "wn")).alias("moving_avg_dep_delay"))


# ------------------------------------------------------------ distributions

def _flights_per_date(wh: Warehouse) -> DataFrame:
    return (wh.fact.filter(F.col("date_id").isNotNull()).groupBy("date_id")
            .agg(F.count(F.lit(1)).alias("n")))


def _flights_by_calendar(wh: Warehouse, expr, name: str) -> DataFrame:
    out = (_flights_per_date(wh).join(wh.dim("dim_date"), "date_id")
           .groupBy(expr.alias(name)).agg(F.sum("n").alias("flights_count")))
    return out.orderBy(name)


def flights_by_year(wh: Warehouse) -> DataFrame:
    return _flights_by_calendar(wh, F.col("year"), "year")


def flights_by_quarter(wh: Warehouse) -> DataFrame:
    return _flights_by_calendar(wh, F.col("quarter"), "quarter")


def flights_by_month(wh: Warehouse) -> DataFrame:
    return _flights_by_calendar(wh, F.col("month"), "month")


def flights_by_weekday(wh: Warehouse) -> DataFrame:
    """Flights per weekday, Monday = 1 ... Sunday = 7."""
    return _flights_by_calendar(wh, (F.weekday("flight_date") + 1).cast("int"), "day_of_week")


def flights_by_season(wh: Warehouse) -> DataFrame:
    """Flights in summer, winter and other; a flight without a valid date is other."""
    per = wh.fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"))
    out = (per.join(_dates(wh, "month"), "date_id", "left")
           .groupBy(season(F.col("month")).alias("season")).agg(F.sum("n").alias("flights_count")))
    return out


def flights_by_hour(wh: Warehouse) -> DataFrame:
    """Flights per departure hour; hour 24 is its own row, missing hours are dropped."""
    per = (wh.fact.filter(F.col("departure_time_id").isNotNull()).groupBy("departure_time_id")
           .agg(F.count(F.lit(1)).alias("n")))
    out = per.join(_dep_times(wh, "hour"), "departure_time_id").groupBy("hour").agg(
        F.sum("n").alias("flights_count"))
    return out.orderBy("hour")


def status_distribution(wh: Warehouse) -> DataFrame:
    """Flights and percent (half up) per status."""
    per = wh.fact.groupBy("status").agg(F.count(F.lit(1)).alias("flights_count"))
    total = F.sum("flights_count").over(Window.partitionBy())
    return (per.withColumn("pct", percent_half_up(F.col("flights_count"), total))
            .orderBy(F.col("flights_count").desc(), "status"))


# ------------------------------------------------------------------ top-k

def top_airports(wh: Warehouse, k: int = 10) -> DataFrame:
    """Busiest airports by departures plus arrivals."""
    ends = wh.fact.select(F.explode(F.array("origin_airport_id", "destination_airport_id")).alias("airport_id"))
    per = ends.filter(F.col("airport_id").isNotNull()).groupBy("airport_id").agg(F.count(F.lit(1)).alias("count"))
    out = per.join(wh.dim("dim_airport"), "airport_id")
    return out.select("airport_code", "city_name", "count").orderBy(F.col("count").desc(), "airport_code").limit(k)


def top_airlines(wh: Warehouse, k: int = 10) -> DataFrame:
    """Operating airlines with the most flights."""
    per = (wh.fact.filter(F.col("operating_airline_id").isNotNull()).groupBy("operating_airline_id")
           .agg(F.count(F.lit(1)).alias("flights_count")))
    out = per.join(wh.dim("dim_operating_airline"), "operating_airline_id")
    return (out.select("iata_code", "airline_name", "flights_count")
            .orderBy(F.col("flights_count").desc(), "iata_code").limit(k))


def top_routes(wh: Warehouse, k: int = 10) -> DataFrame:
    """Busiest directed airport pairs with a ``CODE (city) → CODE (city)`` label."""
    per = (wh.fact.groupBy("origin_airport_id", "destination_airport_id")
           .agg(F.count(F.lit(1)).alias("flights_count")))
    out = (per.join(_airports(wh, "origin"), "origin_airport_id")
           .join(_airports(wh, "dest"), "destination_airport_id"))
    label = F.concat(F.col("origin"), F.lit(" ("), F.col("origin_city"), F.lit(") → "),
                     F.col("dest"), F.lit(" ("), F.col("dest_city"), F.lit(")"))
    return (out.select("origin", "dest", label.alias("route"), "flights_count")
            .orderBy(F.col("flights_count").desc(), "origin", "dest").limit(k))


def top_states(wh: Warehouse, k: int = 15) -> DataFrame:
    """Origin states (as stored) with the most departures; null state dropped."""
    per = wh.fact.groupBy("origin_airport_id").agg(F.count(F.lit(1)).alias("n"))
    out = (per.join(_airports(wh, "origin"), "origin_airport_id")
           .filter(F.col("origin_state").isNotNull())
           .groupBy(F.col("origin_state").alias("state_name")).agg(F.sum("n").alias("flights_count")))
    return out.orderBy(F.col("flights_count").desc(), "state_name").limit(k)


def peak_departure_hours(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k departure hours with most flights."""
    return flights_by_hour(wh).orderBy(F.col("flights_count").desc(), "hour").limit(k)


# --------------------------------------------------------- warehouse facts

def table_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of each of the six warehouse tables."""
    out = None
    for name in WAREHOUSE_TABLES:
        part = wh[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def date_range(wh: Warehouse) -> DataFrame:
    """First and last valid flight date (both null without any)."""
    return wh["dim_date"].agg(F.min("flight_date").alias("min_date"), F.max("flight_date").alias("max_date"))


# ------------------------------------------------------- operational trends

def carrier_on_time_trend(wh: Warehouse) -> DataFrame:
    """Monthly punctuality per operating carrier: flights and on-time, delayed and cancelled percent.

    Flights without a valid date or an operating code are left out.
    Percentages are half up to 2 decimals of the carrier's flights that month.
    """
    f = wh.fact.filter(F.col("date_id").isNotNull() & F.col("operating_airline_id").isNotNull())
    per = (f.groupBy("date_id", "operating_airline_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "on_time").alias("ok"),
        F.count_if(F.col("status") == "delayed").alias("late"),
        F.count_if(F.col("status") == "cancelled").alias("cx")))
    monthly = (per.join(_dates(wh, "year", "month"), "date_id")
               .groupBy("year", "month", "operating_airline_id")
               .agg(F.sum("n").alias("flights"), F.sum("ok").alias("ok"), F.sum("late").alias("late"),
                    F.sum("cx").alias("cx")))
    out = monthly.join(wh.dim("dim_operating_airline"), "operating_airline_id")
    return (out.select("year", "month", "iata_code", "airline_name", "flights",
                       percent_half_up("ok", "flights").alias("on_time_pct"),
                       percent_half_up("late", "flights").alias("delayed_pct"),
                       percent_half_up("cx", "flights").alias("cancelled_pct"))
            .orderBy("year", "month", "iata_code"))


def route_delay_ranking(wh: Warehouse, min_flights: int = 20) -> DataFrame:
    """Directed routes ranked by mean arrival delay, among routes with at least ``min_flights`` flights.

    The mean covers flights with an arrival delay; delayed_pct is the share of
    all the route's flights whose status is delayed (half up, 2 decimals).
    """
    per = (wh.fact.groupBy("origin_airport_id", "destination_airport_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("arr_delay_minutes").alias("s"), F.count("arr_delay_minutes").alias("n"),
        F.count_if(F.col("status") == "delayed").alias("late"))
        .filter(F.col("flights") >= min_flights))
    out = (per.join(_airports(wh, "origin"), "origin_airport_id")
           .join(_airports(wh, "dest"), "destination_airport_id"))
    return (out.select("origin", "dest", "flights",
                       F.when(F.col("n") > 0, ratio_half_up("s", "n")).alias("avg_arr_delay"),
                       percent_half_up("late", "flights").alias("delayed_pct"))
            .orderBy(F.col("avg_arr_delay").desc_nulls_last(), "origin", "dest"))


def airport_departure_peaks(wh: Warehouse) -> DataFrame:
    """Departures per origin airport and departure hour, to show hub congestion windows.

    Flights without a valid departure time are left out; hour 24 is its own row.
    """
    per = (wh.fact.filter(F.col("departure_time_id").isNotNull())
           .groupBy("origin_airport_id", "departure_time_id").agg(F.count(F.lit(1)).alias("n")))
    out = (per.join(_dep_times(wh, "hour"), "departure_time_id")
           .join(_airports(wh, "origin"), "origin_airport_id")
           .groupBy(F.col("origin").alias("airport"), "hour").agg(F.sum("n").alias("departures")))
    return out.orderBy("airport", "hour")


def tail_daily_utilisation(wh: Warehouse) -> DataFrame:
    """Flights and block minutes (sum of actual elapsed time) per aircraft and day.

    Tail numbers compare as stored; flights without a tail or a valid date
    are left out.  block_minutes is null when no flight of the day has an
    actual elapsed time.
    """
    per = (wh.fact.filter(F.col("tail_number").isNotNull() & F.col("date_id").isNotNull())
           .groupBy("tail_number", "date_id")
           .agg(F.count(F.lit(1)).alias("flights"), F.sum("actual_elapsed_time").alias("block_minutes")))
    out = per.join(_dates(wh, "flight_date"), "date_id")
    return out.select("tail_number", "flight_date", "flights", "block_minutes").orderBy("tail_number", "flight_date")


def diverted_flights_by_airport(flights: DataFrame) -> DataFrame:
    """Flights and diverted flights per origin airport and month, from raw records with a valid date."""
    day = parse_flight_date(F.col("FlightDate"))
    out = flights.filter(day.isNotNull()).groupBy(F.col("Origin").alias("origin"), F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count("*").alias("flights"), F.count_if("Diverted").alias("diverted_flights"))
    return out.withColumn("diverted_pct", 100 * F.col("diverted_flights") / F.col("flights"))
