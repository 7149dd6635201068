"""Runnable jobs: one function per query, each taking ``(spark, input_dir)``.

``input_dir`` holds the raw tables as ``flight_records.parquet``,
``flight_corrections.parquet``, ``delay_causes.parquet`` and ``carriers.parquet``.  Report jobs run on
the stored star schema.  It is built by the first job that needs it and kept
under ``spark.checkpoint.dir``, where later jobs and applications find it as
long as the raw files stay the same (``contrail.sources.catalog``).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import parse_flight_date
from contrail.operators import delays, journeys, profiling, traffic, versions
from contrail.operators.corrections import apply_corrections
from contrail.operators.corrections import correction_impact as correction_counts
from contrail.operators.dimensions import (
    dim_airport as build_dim_airport_frame,
    dim_date as build_dim_date_frame,
    dim_marketing_airline as build_dim_marketing_frame,
    dim_operating_airline as build_dim_operating_frame,
    dim_time as build_dim_time_frame,
)
from contrail.operators.fact import clean_fact_flight as clean_fact_frame
from contrail.operators.fact import fact_flight, typed_flights
from contrail.operators.quality import assert_integrity, integrity_checks, late_arrivals, split_valid
from contrail.plans import reports
from contrail.session import new_run_dir
from contrail.sources import schemas
from contrail.sources.catalog import input_state, warehouses
from contrail.sources.readers import read_carriers, read_flight_corrections, read_flight_records, table_path
from contrail.sources.sinks import read_csv, write_csv, write_table
from contrail.sources.warehouse import (
    Warehouse,
    append_to_warehouse,
    build_warehouse as store_warehouse,
    load_warehouse as open_warehouse,
    warehouse_schema_report,
)

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple[str, str, str], Warehouse] = {}


# ------------------------------------------------------------------ inputs

def flight_records(spark: SparkSession, input_dir: str, with_record_ref: bool = False) -> DataFrame:
    return read_flight_records(spark, table_path(input_dir, "flight_records"), with_record_ref)


def carriers(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_carriers(spark, table_path(input_dir, "carriers"))


def flight_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_flight_corrections(spark, table_path(input_dir, "flight_corrections"))


def delay_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, "delay_causes"))


def warehouse_for(spark: SparkSession, input_dir: str) -> Warehouse:
    """The stored warehouse of ``input_dir`` as its files are now; built if no application has stored it yet."""
    inputs = [table_path(input_dir, name) for name in ("flight_records", "carriers")]
    state = input_state(spark, inputs)
    key = (spark.sparkContext.applicationId, input_dir.rstrip("/"), state)
    with _LOCK:
        if key not in _WAREHOUSES:
            versions = warehouses(spark)
            stored = versions.find(input_dir.rstrip("/"), state)
            if stored is None:
                root = versions.new_version()
                counts = store_warehouse(spark, flight_records(spark, input_dir), carriers(spark, input_dir), root)
                stored = versions.enter(input_dir.rstrip("/"), state, root, {r["table_name"]: r["row_count"] for r in counts.collect()})
            _WAREHOUSES[key] = open_warehouse(spark, stored.root, stored.row_counts)
        return _WAREHOUSES[key]


# --------------------------------------------------------- warehouse build

def ingest_flight_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return typed_flights(flight_records(spark, input_dir))


def build_dim_airport(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dim_airport_frame(flight_records(spark, input_dir))


def build_dim_marketing_airline(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dim_marketing_frame(flight_records(spark, input_dir), carriers(spark, input_dir))


def build_dim_operating_airline(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dim_operating_frame(flight_records(spark, input_dir), carriers(spark, input_dir))


def build_dim_date(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dim_date_frame(flight_records(spark, input_dir))


def build_dim_time(spark: SparkSession, input_dir: str) -> DataFrame:
    return build_dim_time_frame(flight_records(spark, input_dir))


def build_fact_flight(spark: SparkSession, input_dir: str) -> DataFrame:
    return fact_flight(flight_records(spark, input_dir, True))


def build_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and store the whole warehouse into a fresh folder; stored row counts."""
    root = new_run_dir(spark, "warehouse")
    return store_warehouse(spark, flight_records(spark, input_dir), carriers(spark, input_dir), root)


def load_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Columns and types of the six stored tables."""
    return warehouse_schema_report(spark, warehouse_for(spark, input_dir))


def append_year_to_warehouse(spark: SparkSession, input_dir: str, year: int = 2022) -> DataFrame:
    """Build from all flights outside ``year``, then append that year's flights."""
    flights = flight_records(spark, input_dir)
    y = F.year(parse_flight_date(F.col("FlightDate")))
    is_new = F.coalesce(y == year, F.lit(False))
    root = new_run_dir(spark, "warehouse-append")
    store_warehouse(spark, flights.filter(~is_new), carriers(spark, input_dir), root).collect()
    return append_to_warehouse(spark, flights.filter(is_new), carriers(spark, input_dir), root)


def table_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.table_row_counts(warehouse_for(spark, input_dir))


def date_range(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.date_range(warehouse_for(spark, input_dir))


def clean_fact_flight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the fact and store it; the stored table is returned."""
    path = f"{new_run_dir(spark, 'clean')}/clean_fact_flight.parquet"
    write_table(clean_fact_frame(warehouse_for(spark, input_dir).fact), path)
    return spark.read.schema(schemas.FACT_FLIGHT).parquet(path)


# ------------------------------------------------------------------ reports

def _report(fn):
    def job(spark: SparkSession, input_dir: str) -> DataFrame:
        return fn(warehouse_for(spark, input_dir))
    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


cancelled_flights_in_year = _report(reports.cancelled_flights_in_year)
operating_partners = _report(reports.operating_partners)
distance_by_operator_year = _report(reports.distance_by_operator_year)
avg_distance_by_weekday = _report(reports.avg_distance_by_weekday)
monthly_delay_share = _report(reports.monthly_delay_share)
top_delayed_per_airline_quarter = _report(reports.top_delayed_per_airline_quarter)
airline_flight_count = _report(reports.airline_flight_count)
delayed_flights_for_tail = _report(reports.delayed_flights_for_tail)
state_delays_by_airport = _report(reports.state_delays_by_airport)
state_delays_by_city = _report(reports.state_delays_by_city)
direct_connections = _report(reports.direct_connections)
avg_dep_delay_by_quarter = _report(reports.avg_dep_delay_by_quarter)
tail_delay_change = _report(reports.tail_delay_change)
winter_cancellations = _report(reports.winter_cancellations)
night_on_time_count = _report(reports.night_on_time_count)
night_on_time_by_hour = _report(reports.night_on_time_by_hour)
weekend_flights_pivot = _report(reports.weekend_flights_pivot)
weekend_flight_totals = _report(reports.weekend_flight_totals)
top_weekend_airlines = _report(reports.top_weekend_airlines)
avg_duration_by_period = _report(reports.avg_duration_by_period)
cancel_rate_by_state = _report(reports.cancel_rate_by_state)
top_cancellation_states = _report(reports.top_cancellation_states)
moving_avg_dep_delay = _report(reports.moving_avg_dep_delay)
moving_avg_dep_delay_days = _report(reports.moving_avg_dep_delay_days)
flights_by_year = _report(reports.flights_by_year)
flights_by_quarter = _report(reports.flights_by_quarter)
flights_by_month = _report(reports.flights_by_month)
flights_by_weekday = _report(reports.flights_by_weekday)
flights_by_season = _report(reports.flights_by_season)
flights_by_hour = _report(reports.flights_by_hour)
status_distribution = _report(reports.status_distribution)
top_airports = _report(reports.top_airports)
top_airlines = _report(reports.top_airlines)
top_routes = _report(reports.top_routes)
top_states = _report(reports.top_states)
peak_departure_hours = _report(reports.peak_departure_hours)


# ---------------------------------------------------------------- profiling

def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return profiling.null_profile(flight_records(spark, input_dir))


def dimension_null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = warehouse_for(spark, input_dir)
    return profiling.table_null_counts({name: wh[name] for name in schemas.DIMENSION_TABLES})


def duplicate_row_count(spark: SparkSession, input_dir: str) -> DataFrame:
    return profiling.duplicate_counts(flight_records(spark, input_dir), schemas.FLIGHT_KEY)


def top_duplicate_groups(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    return profiling.top_duplicate_groups(flight_records(spark, input_dir), [*schemas.FLIGHT_KEY, "ingested_at"], k)


def _measures(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse_for(spark, input_dir).fact


def numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return profiling.numeric_summary(_measures(spark, input_dir), schemas.MEASURES)


def numeric_histogram(spark: SparkSession, input_dir: str, bins: int = 40) -> DataFrame:
    return profiling.numeric_histogram(_measures(spark, input_dir), schemas.MEASURES, bins)


QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.95, 0.99)


def numeric_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return profiling.exact_quantiles(_measures(spark, input_dir), schemas.MEASURES, QUANTILE_PROBS)


def numeric_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    return profiling.approx_quantiles(_measures(spark, input_dir), schemas.MEASURES, QUANTILE_PROBS, 0.01)


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_measures(spark, input_dir), schemas.MEASURES)


def sampled_correlation_matrix(spark: SparkSession, input_dir: str,
                               fraction: float = 0.8, seed: int = 42) -> DataFrame:
    kept = profiling.seeded_sample(_measures(spark, input_dir), fraction, seed, ["flight_id"])
    return profiling.correlation_matrix(kept, schemas.MEASURES)


def sampled_histogram(spark: SparkSession, input_dir: str, bins: int = 40,
                      fraction: float = 0.7, seed: int = 42) -> DataFrame:
    values = profiling.long_values(_measures(spark, input_dir), schemas.MEASURES, keep=["flight_id"])
    return profiling.histogram_from_values(profiling.sampled_values(values, fraction, seed, "flight_id"), bins)


def sample_rows(spark: SparkSession, input_dir: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    rows = flight_records(spark, input_dir, True)
    return profiling.seeded_sample(rows, fraction, seed, ["record_ref"]).drop("record_ref")


def cleaning_null_report(spark: SparkSession, input_dir: str) -> DataFrame:
    fact = warehouse_for(spark, input_dir).fact
    stages = {"before": fact, "after": clean_fact_frame(fact)}
    out = None
    for stage, df in stages.items():
        part = (profiling.null_counts(df)
                .select(F.lit(stage).alias("stage"), "column_name", "missing_count",
                        reports.percent_half_up("missing_count", "row_count").alias("missing_pct")))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------- quality and merges

def validate_flight_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store passing records and quarantine apart; the quarantine has a row per record and rule it breaks."""
    passing, quarantine = split_valid(flight_records(spark, input_dir))
    root = new_run_dir(spark, "validated")
    write_table(passing, f"{root}/passing")
    write_table(quarantine, f"{root}/quarantine")
    return spark.read.schema(quarantine.schema).parquet(f"{root}/quarantine")


def diverted_flights_by_airport(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.diverted_flights_by_airport(flight_records(spark, input_dir))


def warehouse_integrity_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Violation counts of the stored warehouse; raises when any real violation is found."""
    wh = warehouse_for(spark, input_dir)
    checks = integrity_checks(wh.tables, flight_records(spark, input_dir)).collect()
    assert_integrity(checks)
    return spark.createDataFrame(checks, "check_name string, violations bigint")


def export_table_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the fact as CSV into a fresh folder; the row count is read back from the folder."""
    path = f"{new_run_dir(spark, 'export')}/fact_flight.csv"
    write_csv(warehouse_for(spark, input_dir).fact, path)
    return read_csv(spark, path, schemas.FACT_FLIGHT).agg(F.count(F.lit(1)).alias("row_count"))


def upsert_flight_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the revision feed; store merged records and unmatched revisions; return the merged table."""
    out = new_run_dir(spark, "corrected")
    merged, unmatched = apply_corrections(flight_records(spark, input_dir), flight_corrections(spark, input_dir))
    write_table(unmatched, f"{out}/unmatched_corrections.parquet")
    write_table(merged, f"{out}/flight_records.parquet")
    return spark.read.schema(schemas.FLIGHT_RECORDS).parquet(f"{out}/flight_records.parquet")


# ------------------------------------------------------------------ trends

carrier_on_time_trend = _report(reports.carrier_on_time_trend)
route_delay_ranking = _report(reports.route_delay_ranking)


def late_arrival_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per delivered file, how many records arrived after the 60-day allowance."""
    return late_arrivals(flight_records(spark, input_dir))


def correction_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per flight month, flights the revision feed updates or deletes, and revisions matching nothing."""
    return correction_counts(flight_records(spark, input_dir), flight_corrections(spark, input_dir))


airport_departure_peaks = _report(reports.airport_departure_peaks)
tail_daily_utilisation = _report(reports.tail_daily_utilisation)


# ---------------------------------------------------- flights across records

def delay_cause_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delay minutes per operating carrier, year and cause."""
    return journeys.delay_cause_breakdown(delay_causes(spark, input_dir), flight_records(spark, input_dir))


def knock_on_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delays that aircraft carry into their next flights of the day."""
    return journeys.knock_on_delays(flight_records(spark, input_dir))


def one_stop_connections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where passengers can change planes on the same day, per pair of airports."""
    return journeys.one_stop_connections(flight_records(spark, input_dir))


def route_block_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scheduled and real gate-to-gate times per route and operating carrier."""
    return journeys.route_block_times(flight_records(spark, input_dir))


def fair_carrier_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Operating carriers' arrival delays against their competitors' on the same routes in the same months."""
    return delays.fair_carrier_comparison(flight_records(spark, input_dir))


def root_delay_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delay minutes per year and cause, with those of late aircraft traced back to what made them late."""
    return delays.root_delay_causes(delay_causes(spark, input_dir), flight_records(spark, input_dir))


def reconcile_delay_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flights whose report of delay causes is missing, misplaced or doesn't add up."""
    return delays.reconcile_delay_reports(delay_causes(spark, input_dir), flight_records(spark, input_dir))


def same_day_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where one can get from each airport within a day, with any number of changes."""
    return traffic.same_day_reach(flight_records(spark, input_dir))


def forecast_airport_traffic(spark: SparkSession, input_dir: str, year: int = 2022) -> DataFrame:
    """Expected and actual departures of each airport on every day of ``year``, learnt from earlier years."""
    return traffic.forecast_airport_traffic(flight_records(spark, input_dir), year)


def monthly_figures_as_known(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each month's flights, cancellations and delays as later reports gave them at the time."""
    return versions.monthly_figures_as_known(flight_records(spark, input_dir), flight_corrections(spark, input_dir))


def flight_revision_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of each flight with the time span in which it held."""
    return versions.flight_revision_history(flight_records(spark, input_dir), flight_corrections(spark, input_dir))


def publish_clean_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store one clean row per flight, and apart from them the records without a readable date; the clean table."""
    clean, quarantine = versions.clean_flights(flight_records(spark, input_dir), flight_corrections(spark, input_dir))
    root = new_run_dir(spark, "published")
    write_table(quarantine, f"{root}/quarantine")
    write_table(clean, f"{root}/flights")
    return spark.read.schema(clean.schema).parquet(f"{root}/flights")
