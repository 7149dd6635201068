"""Merging revisions: latest wins, deletes remove, replays change nothing."""

from pyspark.sql import functions as F

from table_checks import data_dir
from contrail.operators.corrections import apply_corrections
from contrail.plans import jobs
from contrail.sources import schemas


def test_replay_is_idempotent(spark):
    src = data_dir("odd")
    records, feed = jobs.flight_records(spark, src), jobs.flight_corrections(spark, src)
    once, unmatched = apply_corrections(records, feed)
    twice, _ = apply_corrections(once, feed)
    shuffled, _ = apply_corrections(records, feed.orderBy(F.rand(3)))
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    assert a == sorted(map(tuple, shuffled.collect()), key=str)
    assert unmatched.count() > 0


def test_latest_revision_wins(spark):
    key = ("2020-01-01", "AA", 1, "ATL")
    cols = schemas.FLIGHT_RECORDS.fieldNames()
    base = {c: None for c in cols}
    base.update(dict(zip(schemas.FLIGHT_KEY, key)), DepDelayMinutes=5.0, Cancelled=False, Diverted=False)
    records = spark.createDataFrame([tuple(base[c] for c in cols)] * 2, schemas.FLIGHT_RECORDS)
    ts = "2020-02-01 00:00:00"
    feed = spark.createDataFrame([
        (1, *key, "update", None, 10.0, None, None, False, False, None, ts),
        (2, *key, "update", None, 20.0, None, None, True, False, None, ts),
        (2, *key, "update", None, 20.0, None, None, True, False, None, ts),
        (3, "2020-01-02", "AA", 1, "ATL", "delete", None, None, None, None, None, None, None, ts),
    ], "correction_id long, FlightDate string, IATA_Code_Marketing_Airline string, "
       "Flight_Number_Marketing_Airline int, Origin string, action string, DepTime double, "
       "DepDelayMinutes double, ArrTime double, ArrDelayMinutes double, Cancelled boolean, Diverted boolean, "
       "ActualElapsedTime double, revised_at string").withColumn("revised_at", F.to_timestamp("revised_at"))
    merged, unmatched = apply_corrections(records, feed)
    rows = merged.collect()
    assert len(rows) == 2 and all(r["DepDelayMinutes"] == 20.0 and r["Cancelled"] for r in rows)
    assert unmatched.count() == 1
