"""Readers bind by name; validation splits every record into passing or quarantined."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_checks import data_dir
from contrail.operators.quality import split_valid, with_broken_rules
from contrail.plans import jobs
from contrail.session import shared_dir
from contrail.sources import schemas
from contrail.sources.readers import csv_scan, read_yearly_flights
from contrail.sources.sinks import write_csv


def test_yearly_files_align_by_name(spark):
    base = f"{shared_dir(spark)}/years-{uuid.uuid4().hex[:8]}"
    records = jobs.flight_records(spark, data_dir("sf0.001")).limit(40)
    cols = schemas.FLIGHT_RECORDS.fieldNames()
    first = records.limit(20).select(*cols)
    second = records.exceptAll(first).select(*reversed(cols))
    first.write.option("header", True).csv(f"{base}/y1")
    second.write.option("header", True).csv(f"{base}/y2")
    both = read_yearly_flights(spark, [f"{base}/y1", f"{base}/y2"])
    assert both.columns == cols
    got = sorted(map(tuple, both.drop("ingested_at").collect()), key=str)
    want = sorted(map(tuple, records.drop("ingested_at").collect()), key=str)
    assert got == want


def test_csv_scan_without_schema_infers(spark):
    base = f"{shared_dir(spark)}/infer-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "a", 2.5)], "n int, s string, d double").write.option("header", True).csv(base)
    df = csv_scan(spark, base)
    assert dict(df.dtypes) == {"n": "int", "s": "string", "d": "double"}


def test_validation_law(spark):
    src = data_dir("odd")
    records = jobs.flight_records(spark, src)
    passing, quarantine = split_valid(records)
    checked = with_broken_rules(records)
    failing = checked.filter(F.size("broken_rules") > 0)
    assert failing.count() + passing.count() == records.count()
    assert quarantine.count() == failing.agg(F.sum(F.size("broken_rules"))).first()[0]
    rules = {r["rule"] for r in quarantine.select("rule").distinct().collect()}
    assert rules <= {"bad_date", "bad_dep_time", "bad_arr_time", "negative_elapsed", "missing_distance"}
    assert {"bad_date", "bad_dep_time"} <= rules


def test_warehouse_from_yearly_csv_files(spark):
    from contrail.sources.deliveries import import_deliveries
    from contrail.sources.warehouse import build_warehouse, load_warehouse

    base = f"{shared_dir(spark)}/csvwh-{uuid.uuid4().hex[:8]}"
    records = jobs.flight_records(spark, data_dir("sf0.001"))
    year = F.substring("FlightDate", 1, 4)
    cols = schemas.FLIGHT_RECORDS.fieldNames()
    paths = []
    for i, y in enumerate(["2018", "2019"]):
        part = records.filter(year == y).select(*(cols if i == 0 else list(reversed(cols))))
        part.write.option("header", True).csv(f"{base}/raw_{y}")
        paths.append(f"{base}/raw_{y}")
    flights = import_deliveries(spark, paths, f"{base}/imported")
    counts = {r[0]: r[1] for r in build_warehouse(spark, flights, jobs.carriers(spark, data_dir("sf0.001")),
                                                  f"{base}/wh").collect()}
    assert counts["fact_flight"] == records.filter(year.isin("2018", "2019")).count()
    wh = load_warehouse(spark, f"{base}/wh")
    assert wh.fact.select("flight_id").distinct().count() == counts["fact_flight"]


def test_delivered_text_and_numbers_survive(spark):
    # Texts made up for the test: everything that CSV quoting has to protect.
    texts = ['say "no"', "a,b", "two\nlines", "two\r\nlines", "back\\slash", "\\", " outer blanks ", "", None, "Zürich", "NA", '"']
    base = f"{shared_dir(spark)}/texts-{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)] + [("bad number", "NA")], "t string, n string")
    write_csv(rows.select("n", "t"), base)
    got = csv_scan(spark, base, T.StructType().add("t", "string").add("n", "integer"))
    assert {(r["n"], r["t"]) for r in got.collect()} == {*enumerate(texts), (None, "bad number")}


def test_missing_column_is_named(spark):
    base = f"{shared_dir(spark)}/short-{uuid.uuid4().hex[:8]}"
    write_csv(spark.range(3), base)
    with pytest.raises(ValueError, match="Tail_Number"):
        csv_scan(spark, base, schemas.FLIGHT_RECORDS)
