"""Delays explained: their first causes, reports that don't fit their flights, and carriers compared on equal terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import parse_flight_date
from contrail.operators.journeys import DELAY_CAUSES, first_delivered, linked_flights
from contrail.operators.versions import parse_any_date
from contrail.sources.schemas import FLIGHT_KEY

# From this arrival delay on a flight must have a report of its causes.
REPORTED_FROM_MINUTES = 15
# Reported minutes may differ from the arrival delay by less than this.
TOLERANCE_MINUTES = 0.5


def fair_carrier_comparison(records: DataFrame) -> DataFrame:
    """Each operating carrier's mean arrival delay beside that of its competitors on the same routes in the same months.

    Flights are first summed up per carrier, route and month.  A carrier's
    competitors there are the route's sums less its own, so no flight is ever
    paired with another.
    """
    day = parse_flight_date("FlightDate")
    flights = first_delivered(records, "Dest", "IATA_Code_Operating_Airline", "ArrDelayMinutes").filter(
        day.isNotNull() & F.col("ArrDelayMinutes").isNotNull())
    own = flights.groupBy("Origin", "Dest", F.year(day).alias("year"), F.month(day).alias("month"),
                          F.col("IATA_Code_Operating_Airline").alias("operating_iata")).agg(
        F.count("*").alias("n"), F.sum("ArrDelayMinutes").alias("minutes"))
    route = Window.partitionBy("Origin", "Dest", "year", "month")
    others = own.select("operating_iata", "n", "minutes", (F.sum("n").over(route) - F.col("n")).alias("other_n"),
                        (F.sum("minutes").over(route) - F.col("minutes")).alias("other_minutes")).filter("other_n > 0")
    benchmark = F.col("n") * F.col("other_minutes") / F.col("other_n")
    return others.groupBy("operating_iata").agg(
        F.sum("n").alias("flights"), (F.sum("minutes") / F.sum("n")).alias("avg_arr_delay"), (F.sum(benchmark) / F.sum("n")).alias("avg_benchmark"))


def reconcile_delay_reports(causes: DataFrame, records: DataFrame) -> DataFrame:
    """Flights whose report of delay causes is missing, misplaced or doesn't add up, with the first problem that applies.

    Records and reports are brought together in one grouping by flight.  A
    flight's first delivered record counts; its reports are added up, each once.
    """
    key = [F.col("flight_date"), F.col("IATA_Code_Marketing_Airline").alias("marketing_iata"),
           F.col("Flight_Number_Marketing_Airline").cast("long").alias("flight_number"), F.col("Origin").alias("origin")]
    names = ["flight_date", "marketing_iata", "flight_number", "origin"]
    minutes = list(DELAY_CAUSES.values())
    total = F.when(F.coalesce(*minutes).isNotNull(), sum((F.coalesce(F.col(c), F.lit(0.0)) for c in minutes), F.lit(0.0)))

    def dated(df: DataFrame) -> DataFrame:
        return df.withColumn("flight_date", parse_any_date("FlightDate")).filter("flight_date is not null")

    reports = dated(causes.dropDuplicates(["report_id"])).select(*key, total.alias("minutes")).groupBy(*names).agg(F.sum("minutes").alias("minutes"))
    flights = dated(records).groupBy(*key).agg(F.min_by("ArrDelayMinutes", F.struct("ingested_at", "FlightDate")).alias("minutes"))
    both = (flights.withColumn("is_report", F.lit(False)).unionByName(reports.withColumn("is_report", F.lit(True))).groupBy(*names).agg(
        F.max(F.when(~F.col("is_report"), F.col("minutes"))).alias("arr_delay_minutes"), F.max(F.when(F.col("is_report"), F.col("minutes"))).alias("reported_minutes"),
        F.max("is_report").alias("reported"), F.max(~F.col("is_report")).alias("known")))
    due = F.coalesce(F.col("arr_delay_minutes") >= REPORTED_FROM_MINUTES, F.lit(False))
    problem = (F.when(~F.col("known"), "unknown_flight").when(due & ~F.col("reported"), "missing_report").when(F.col("reported") & ~due, "not_due")
               .when(F.col("reported") & F.col("reported_minutes").isNull(), "no_cause")
               .when(F.abs(F.col("reported_minutes") - F.col("arr_delay_minutes")) >= TOLERANCE_MINUTES, "wrong_total"))
    return both.select(*names, problem.alias("problem"), "arr_delay_minutes", "reported_minutes").filter("problem is not null")


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _follow(state: Column, flight: Column) -> Column:
    """Root minutes up to and including one more flight of a chain: those of the last flight, and their sums."""
    last, minutes = state["last"], flight["minutes"]
    before = F.aggregate(last, F.lit(0.0), lambda total, x: total + x)
    late = F.element_at(minutes, -1)
    own = F.concat(F.slice(minutes, 1, len(DELAY_CAUSES) - 1), F.array(F.lit(0.0)))
    passed_on = flight["inherits"] & (before > 0)
    root = F.when(F.coalesce(passed_on, F.lit(False)), F.zip_with(own, last, lambda x, y: x + late * y / before)).otherwise(minutes)
    return F.struct(root.alias("last"), F.when(minutes.isNull(), state["sums"]).otherwise(_add(state["sums"], root)).alias("sums"))


def root_delay_causes(causes: DataFrame, records: DataFrame) -> DataFrame:
    """Delay minutes per year and cause, as reported and traced back to their first causes.

    Minutes put down to a late aircraft are spread over the causes that made
    its flight before late, which are found in the same way.  Flights are
    followed within their chain of inherited delay, so what is held together
    is an aircraft's late flights of one day.
    """
    nothing = F.array(*[F.lit(0.0)] * len(DELAY_CAUSES))
    minutes = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in DELAY_CAUSES.values()])
    reports = causes.groupBy(*FLIGHT_KEY).agg(F.min_by(minutes, "report_id").alias("minutes"))
    flown = linked_flights(records).select(*FLIGHT_KEY, "tail_number", "flight_date", "chain", "inherits", "CRSDepTime")
    joined = reports.join(flown, FLIGHT_KEY, "full").filter("minutes is not null or tail_number is not null")
    alone = joined.filter("tail_number is null").select(F.year(parse_flight_date("FlightDate")).alias("year"), F.col("minutes").alias("reported"), F.col("minutes").alias("root"))

    order = F.struct("CRSDepTime", "IATA_Code_Marketing_Airline", "Flight_Number_Marketing_Airline", "Origin", "inherits", "minutes")
    chains = joined.filter("tail_number is not null").groupBy("tail_number", "flight_date", "chain").agg(
        F.sort_array(F.collect_list(order)).alias("flights"), F.count("minutes").alias("reports")).filter("reports > 0")
    start = F.struct(F.lit(None).cast("array<double>").alias("last"), nothing.alias("sums"))
    followed = chains.select(
        F.year("flight_date").alias("year"),
        F.aggregate("flights", nothing, lambda total, f: F.when(f["minutes"].isNull(), total).otherwise(_add(total, f["minutes"]))).alias("reported"),
        F.aggregate("flights", start, _follow)["sums"].alias("root"))
    sums = [F.sum(F.col(kind)[i]).alias(f"{kind}_{i}") for kind in ("reported", "root") for i in range(len(DELAY_CAUSES))]
    yearly = alone.unionByName(followed).groupBy("year").agg(*sums)
    rows = [F.struct(F.lit(name).alias("cause"), F.col(f"reported_{i}").alias("reported_minutes"), F.col(f"root_{i}").alias("root_minutes"))
            for i, name in enumerate(DELAY_CAUSES)]
    return yearly.select("year", F.inline(F.array(*rows)))
