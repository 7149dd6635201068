"""Flights with their revisions: every version over time, and the clean current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import clock_hour, parse_flight_date
from contrail.sources.schemas import CORRECTED_COLUMNS, FLIGHT_KEY

# Date layouts besides YYYY-MM-DD that deliveries use, each with the form its text must have.
OTHER_DATE_LAYOUTS = {"MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "yyyyMMdd": r"^[0-9]{8}$"}


def flight_revision_history(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every version of each flight with the time span in which it held.

    The first delivered record opens the first version.  A revision takes
    effect when it was made, or with that record if it was made earlier.  Of
    several at one instant the latest counts.  A delete ends a version and
    opens none.
    """
    first = records.groupBy(*FLIGHT_KEY).agg(
        F.min("ingested_at").alias("delivered"), F.min_by(F.struct(*CORRECTED_COLUMNS), "ingested_at").alias("values"))
    revisions = corrections.join(first.select(*FLIGHT_KEY, "delivered"), FLIGHT_KEY).select(
        *FLIGHT_KEY, F.greatest("revised_at", "delivered").alias("valid_from"), "revised_at", "correction_id", "action",
        F.struct(*CORRECTED_COLUMNS).alias("values"))
    opened = first.select(*FLIGHT_KEY, F.col("delivered").alias("valid_from"), F.lit(None).cast("timestamp").alias("revised_at"),
                          F.lit(None).cast("long").alias("correction_id"), F.lit("update").alias("action"), "values")
    last = F.max_by(F.struct("correction_id", "action", "values"), F.struct("revised_at", "correction_id"))
    counted = opened.unionByName(revisions).groupBy(*FLIGHT_KEY, "valid_from").agg(last.alias("version"))
    flight = Window.partitionBy(*FLIGHT_KEY).orderBy("valid_from")
    spans = counted.withColumn("valid_to", F.lead("valid_from").over(flight)).filter("version.action != 'delete'")
    return spans.select(*FLIGHT_KEY, "valid_from", "valid_to", "version.correction_id", "version.values.*")


def parse_any_date(text: str) -> Column:
    """Read a date strictly in any of the delivered layouts; other text gives null."""
    others = [F.when(F.col(text).rlike(form), F.try_to_date(text, layout)) for layout, form in OTHER_DATE_LAYOUTS.items()]
    return F.coalesce(parse_flight_date(text), *others)


def clean_flights(records: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one trustworthy row per flight, records without a readable date).

    A flight's first delivered record counts, with its latest revision
    applied.  Deleted flights are left out.  Clock times that do not exist and
    negative durations become null, and blanks around tail numbers go.
    """
    key = ["flight_date", *FLIGHT_KEY[1:]]
    dated = records.withColumn("flight_date", parse_any_date("FlightDate"))
    fixed = ["Dest", "IATA_Code_Operating_Airline", "Tail_Number", "CRSDepTime", "CRSElapsedTime", "Distance"]
    first = dated.filter("flight_date is not null").groupBy(*key).agg(
        F.min_by(F.struct(*fixed, F.struct(*CORRECTED_COLUMNS).alias("values")), F.struct("ingested_at", "FlightDate")).alias("r"))
    latest = corrections.withColumn("flight_date", parse_any_date("FlightDate")).filter("flight_date is not null").groupBy(*key).agg(
        F.max_by(F.struct("action", F.struct(*CORRECTED_COLUMNS).alias("values")), F.struct("revised_at", "correction_id")).alias("c"))
    current = first.join(latest, key, "left").filter("c is null or c.action != 'delete'").select(
        *key, "r.*", F.coalesce("c.values", "r.values").alias("now")).drop("values")

    def clock(name: str) -> Column:
        return F.when(clock_hour(f"now.{name}").isNotNull(), F.col(f"now.{name}"))

    clean = current.select(
        "flight_date", F.col("IATA_Code_Marketing_Airline").alias("marketing_iata"),
        F.col("Flight_Number_Marketing_Airline").alias("flight_number"), F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
        F.col("IATA_Code_Operating_Airline").alias("operating_iata"), F.nullif(F.trim("Tail_Number"), F.lit("")).alias("tail_number"),
        F.col("CRSDepTime").alias("crs_dep_time"), clock("DepTime").alias("dep_time"), F.col("now.DepDelayMinutes").alias("dep_delay_minutes"),
        clock("ArrTime").alias("arr_time"), F.col("now.ArrDelayMinutes").alias("arr_delay_minutes"), F.col("now.Cancelled").alias("cancelled"),
        F.col("now.Diverted").alias("diverted"), F.col("CRSElapsedTime").alias("crs_elapsed_time"),
        F.when(F.col("now.ActualElapsedTime") >= 0, F.col("now.ActualElapsedTime")).alias("actual_elapsed_time"), F.col("Distance").alias("distance"))
    return clean, dated.filter("flight_date is null").drop("flight_date")


MICROS_PER_DAY = 86_400_000_000


def _first_report_from(instant: str) -> Column:
    """The number of the first month that starts, in UTC, at or after an instant; months count from year 0."""
    micros = F.unix_micros(instant)
    day = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
    starts = (F.dayofmonth(day) == 1) & (F.pmod(micros, F.lit(MICROS_PER_DAY)) == 0)
    return F.year(day) * 12 + F.month(day) - F.when(starts, 1).otherwise(0)


def monthly_figures_as_known(records: DataFrame, corrections: DataFrame, last_report: str = "2024-02-01") -> DataFrame:
    """What each month's report said on the first day of every later month, up to ``last_report``.

    A version of a flight adds to all reports made while it held.  It enters
    the sums of the first such report and leaves those of the first one after
    it; running totals over the reports, a table of a few thousand rows, give
    the figures.  So no version is repeated for every report that it is in.
    """
    day = parse_flight_date("FlightDate")
    last = int(last_report[:4]) * 12 + int(last_report[5:7]) - 1
    cancelled = F.coalesce("Cancelled", F.lit(False))
    versions = flight_revision_history(records, corrections).filter(day.isNotNull()).select(
        (F.year(day) * 12 + F.month(day) - 1).alias("month_no"), _first_report_from("valid_from").alias("enters"),
        F.coalesce(_first_report_from("valid_to"), F.lit(last + 1)).alias("leaves"), cancelled.cast("long").alias("cancelled_flights"),
        (~cancelled & F.coalesce(F.col("ArrDelayMinutes") > 30, F.lit(False))).cast("long").alias("delayed_flights"),
        F.coalesce("DepDelayMinutes", F.lit(0.0)).cast("decimal(20,6)").alias("minutes"), F.col("DepDelayMinutes").isNotNull().cast("long").alias("with_minutes"))
    versions = versions.withColumn("enters", F.greatest("enters", F.col("month_no") + 1)).filter(F.col("enters") < F.least("leaves", F.lit(last + 1)))
    figures = ["flights", "cancelled_flights", "delayed_flights", "minutes", "with_minutes"]
    change = F.inline(F.array(F.struct(F.col("enters").alias("report"), F.lit(1).alias("sign")), F.struct(F.col("leaves").alias("report"), F.lit(-1).alias("sign"))))
    changes = (versions.withColumn("flights", F.lit(1).cast("long")).select("month_no", *figures, change).filter(F.col("report") <= last)
               .groupBy("month_no", "report").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in figures]))
    grid = changes.select("month_no").distinct().select("month_no", F.explode(F.sequence(F.col("month_no") + 1, F.lit(last))).alias("report"))
    so_far = Window.partitionBy("month_no").orderBy("report").rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.join(changes, ["month_no", "report"], "left").select("month_no", "report", *[F.sum(c).over(so_far).alias(c) for c in figures]).filter("flights > 0")
    return totals.select(
        F.floor(F.col("month_no") / 12).cast("int").alias("year"), (F.col("month_no") % 12 + 1).cast("int").alias("month"),
        F.make_date(F.floor(F.col("report") / 12).cast("int"), (F.col("report") % 12 + 1).cast("int"), F.lit(1)).alias("as_of"),
        "flights", "cancelled_flights", "delayed_flights", F.try_divide(F.col("minutes").cast("double"), F.col("with_minutes")).alias("avg_dep_delay"))
