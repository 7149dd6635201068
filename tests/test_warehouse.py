"""Warehouse laws: row counts, unique keys, resolving foreign keys, reruns and appends."""

import uuid

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from contrail.functions.columns import parse_flight_date
from contrail.operators.quality import assert_integrity, integrity_checks
from contrail.plans import jobs
from contrail.session import shared_dir
from contrail.sources import schemas, warehouse
from contrail.sources.warehouse import append_to_warehouse, build_warehouse, load_warehouse


def _fresh(spark, label):
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:8]}"


def _inputs(spark, folder):
    src = data_dir(folder)
    return jobs.flight_records(spark, src, True), jobs.carriers(spark, src)


def test_integrity_of_built_warehouse(spark):
    flights, _ = _inputs(spark, "odd")
    wh = jobs.warehouse_for(spark, data_dir("odd"))
    checks = integrity_checks(wh.tables, flights).collect()
    assert_integrity(checks)
    names = {r["check_name"] for r in checks}
    assert "unresolved_origin_airport_id" in names and "duplicate_dim_time_natural_key" in names
    assert wh.fact.count() == flights.count()


def test_identical_records_get_distinct_ids(spark):
    flights, _ = _inputs(spark, "odd")
    fact = jobs.warehouse_for(spark, data_dir("odd")).fact
    assert fact.select("flight_id").distinct().count() == flights.count()
    dup = flights.groupBy(*schemas.FLIGHT_RECORDS.fieldNames()).count().filter("count > 1").count()
    assert dup > 0


def test_rerun_gives_identical_tables(spark):
    flights, carriers = _inputs(spark, "sf0.001")
    root = _fresh(spark, "wh")
    build_warehouse(spark, flights, carriers, root).collect()
    first = {n: sorted(map(tuple, load_warehouse(spark, root)[n].collect()), key=str) for n in schemas.WAREHOUSE_TABLES}
    build_warehouse(spark, flights, carriers, root).collect()
    second = {n: sorted(map(tuple, load_warehouse(spark, root)[n].collect()), key=str) for n in schemas.WAREHOUSE_TABLES}
    assert first == second


def test_append_equals_full_build(spark):
    flights, carriers = _inputs(spark, "odd")
    is_new = F.coalesce(F.year(parse_flight_date(F.col("FlightDate"))) == 2022, F.lit(False))
    full, inc = _fresh(spark, "full"), _fresh(spark, "inc")
    build_warehouse(spark, flights, carriers, full).collect()
    build_warehouse(spark, flights.filter(~is_new), carriers, inc).collect()
    before = {r["airport_code"]: r["airport_id"] for r in load_warehouse(spark, inc)["dim_airport"].collect()}
    counts = {r[0]: r[1] for r in append_to_warehouse(spark, flights.filter(is_new), carriers, inc).collect()}
    again = {r[0]: r[1] for r in append_to_warehouse(spark, flights.filter(is_new), carriers, inc).collect()}
    a, b = load_warehouse(spark, full), load_warehouse(spark, inc)
    for name in schemas.WAREHOUSE_TABLES:
        assert sorted(map(tuple, a[name].collect()), key=str) == sorted(map(tuple, b[name].collect()), key=str), name
    assert counts == again
    after = {r["airport_code"]: r["airport_id"] for r in b["dim_airport"].collect()}
    assert all(after[k] == v for k, v in before.items())


def test_append_survives_stops_between_writes(spark, monkeypatch):
    flights, carriers = _inputs(spark, "sf0.001")
    is_new = F.coalesce(F.year(parse_flight_date(F.col("FlightDate"))) == 2022, F.lit(False))
    full, inc = _fresh(spark, "full"), _fresh(spark, "stopped")
    build_warehouse(spark, flights, carriers, full).collect()
    build_warehouse(spark, flights.filter(~is_new), carriers, inc).collect()
    write = warehouse.write_table
    for allowed in (1, 2, 4, 6):
        left = iter(range(allowed))

        def stopping(*args, **kwargs):
            if next(left, None) is None:
                raise InterruptedError
            write(*args, **kwargs)

        monkeypatch.setattr(warehouse, "write_table", stopping)
        with pytest.raises(InterruptedError):
            append_to_warehouse(spark, flights.filter(is_new), carriers, inc)
    monkeypatch.setattr(warehouse, "write_table", write)
    append_to_warehouse(spark, flights.filter(is_new), carriers, inc).collect()
    a, b = load_warehouse(spark, full), load_warehouse(spark, inc)
    for name in schemas.WAREHOUSE_TABLES:
        assert sorted(map(tuple, a[name].collect()), key=str) == sorted(map(tuple, b[name].collect()), key=str), name
    assert sorted(warehouse._members(spark, full).collect(), key=str) == sorted(warehouse._members(spark, inc).collect(), key=str)


def test_schema_report(spark):
    rows = jobs.load_warehouse(spark, data_dir("sf0.001")).collect()
    fact = [r for r in rows if r["table_name"] == "fact_flight"]
    assert [r["column_name"] for r in sorted(fact, key=lambda r: r["ordinal"])] == schemas.FACT_FLIGHT.fieldNames()
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in rows}
    assert types[("dim_date", "year")] == "int" and types[("dim_date", "flight_date")] == "date"
    assert types[("dim_date", "is_weekend")] == "boolean" and types[("fact_flight", "distance")] == "double"


def test_clean_fact_laws(spark):
    wh = jobs.warehouse_for(spark, data_dir("odd"))
    clean = jobs.clean_fact_flight(spark, data_dir("odd"))
    from contrail.operators.fact import CLEAN_REQUIRED
    assert clean.filter(" OR ".join(f"{c} IS NULL" for c in [*CLEAN_REQUIRED, "tail_number"])).count() == 0
    assert clean.filter(F.col("status") == "cancelled").count() == 0
    dropped = wh.fact.na.drop(subset=CLEAN_REQUIRED).count()
    assert clean.count() == dropped


def test_append_job_counts_equal_full_build(spark):
    src = data_dir("sf0.001")
    appended = {r["table_name"]: r["row_count"] for r in jobs.append_year_to_warehouse(spark, src).collect()}
    full = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, src).collect()}
    assert appended == full


def test_facts_of_a_month_are_stored_together_in_even_parts(spark):
    days = [f"20{y}-{m:02}-15" for y in (20, 21) for m in range(1, 13)]
    flights = spark.range(0, 24_000, 1, 6).select(F.element_at(F.array(*map(F.lit, days)), (F.col("id") % 24 + 1).cast("int")).alias("FlightDate"), "id")
    placed = warehouse.by_month(flights).withColumn("task", F.spark_partition_id())
    assert placed.count() == 24_000 and placed.columns == ["FlightDate", "id", "task"]
    assert placed.groupBy("FlightDate").agg(F.countDistinct("task").alias("tasks")).filter("tasks > 1").count() == 0
