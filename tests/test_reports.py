"""Reports without reference SQL, checked against a brute-force plain window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import data_dir, same_rows
from contrail.plans import jobs


def _flight_rows(spark, folder):
    src = data_dir(folder)
    from contrail.operators.fact import typed_flights
    return typed_flights(jobs.flight_records(spark, src))


def test_tail_delay_change_matches_plain_lag(spark):
    for folder in ["sf0.001", "odd"]:
        rows = _flight_rows(spark, folder).filter(F.col("tail_number").isNotNull() & F.col("flight_date").isNotNull())
        w = Window.partitionBy("tail_number").orderBy(
            "flight_date", F.col("dep_hour").asc_nulls_last(), F.col("dep_minute").asc_nulls_last(),
            F.col("dep_delay_minutes").asc_nulls_last(), F.col("arr_delay_minutes").asc_nulls_last(),
            "origin", "dest")
        expected = (rows.withColumn("prev", F.lag("dep_delay_minutes").over(w)).filter(F.col("prev").isNotNull())
                    .select("flight_date", "tail_number", "dep_delay_minutes", "arr_delay_minutes", "origin", "dest",
                            "prev", (F.col("dep_delay_minutes") - F.col("prev")).alias("diff")))
        got = jobs.tail_delay_change(spark, data_dir(folder)).drop("flight_id")
        ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
        assert ok, (folder, why)


def test_cancelled_and_tail_lists_match_filters(spark):
    rows = _flight_rows(spark, "odd")
    got = jobs.cancelled_flights_in_year(spark, data_dir("odd"))
    want = rows.filter(F.col("cancelled") & (F.year("flight_date") == 2020))
    assert got.count() == want.count() and got.select("flight_id").distinct().count() == want.count()
    tail = jobs.delayed_flights_for_tail(spark, data_dir("odd")).collect()
    assert all(r["tail_number"] == "N789SK" and r["flight_date"].year == 2021 for r in tail)
    dates = [r["flight_date"] for r in tail]
    assert dates == sorted(dates)


def test_top_delayed_ranks(spark):
    got = jobs.top_delayed_per_airline_quarter(spark, data_dir("odd")).collect()
    groups = {}
    for r in got:
        groups.setdefault((r["iata_code"], r["year"], r["quarter"]), []).append(r)
    for rows in groups.values():
        assert sorted(r["rn"] for r in rows) == list(range(1, len(rows) + 1)) and len(rows) <= 3
        ordered = sorted(rows, key=lambda r: r["rn"])
        delays = [r["arr_delay_minutes"] for r in ordered]
        assert delays == sorted(delays, reverse=True)


def test_diverted_flights_cover_every_valid_date(spark):
    from contrail.functions.columns import parse_flight_date
    from contrail.plans import jobs
    from pyspark.sql import functions as F

    rows = jobs.diverted_flights_by_airport(spark, data_dir("odd")).collect()
    raw = jobs.flight_records(spark, data_dir("odd")).filter(parse_flight_date(F.col("FlightDate")).isNotNull())
    assert sum(r["flights"] for r in rows) == raw.count()
    assert sum(r["diverted_flights"] for r in rows) == raw.filter("Diverted").count()


def test_record_ids_do_not_depend_on_files(spark, tmp_path):
    from contrail.sources.readers import read_flight_records, table_path

    source = table_path(data_dir("sf0.001"), "flight_records")
    moved = str(tmp_path / "moved.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(moved)
    ids = [sorted(r[0] for r in read_flight_records(spark, p, True).select("record_ref").collect()) for p in (source, moved)]
    assert ids[0] == ids[1] and len(set(ids[0])) == len(ids[0])
