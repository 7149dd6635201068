"""CSV export round trip: commas, quotes, line breaks, nulls and empty strings survive."""

import uuid

from contrail.session import shared_dir
from contrail.sources.sinks import read_csv, write_csv

# Made-up text values chosen to stress CSV quoting.
ROWS = [
    ("plain", 1.0, None),
    ("with, comma", None, "x"),
    ('with "quotes"', 2.5, ""),
    ("line\nbreak", -3.0, "multi\r\nline"),
    (None, 0.0, "tail "),
    ("", 4.0, None),
]


def test_csv_round_trip(spark):
    df = spark.createDataFrame(ROWS, "a string, b double, c string").repartition(8)
    path = f"{shared_dir(spark)}/csv-{uuid.uuid4().hex[:8]}"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_export_job_counts_rows(spark):
    from table_checks import data_dir
    from contrail.plans import jobs

    n = jobs.export_table_csv(spark, data_dir("sf0.001")).collect()[0]["row_count"]
    assert n == jobs.flight_records(spark, data_dir("sf0.001")).count()


def test_csv_files_stay_small_enough_for_one_task(spark):
    path = f"{shared_dir(spark)}/csv-{uuid.uuid4().hex[:8]}"
    rows = spark.range(0, 1000, 1, 1)
    write_csv(rows, path, rows_per_file=300)
    back = read_csv(spark, path, rows.schema)
    assert len(back.inputFiles()) == 4 and sorted(r["id"] for r in back.collect()) == list(range(1000))
