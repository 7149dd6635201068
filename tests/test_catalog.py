"""What was stored is found again, and only for the files it was made from."""

import pytest
from pyspark.sql import types as T

from contrail.plans import jobs
from contrail.sources import catalog, deliveries
from contrail.sources.sinks import write_csv
from table_checks import data_dir


@pytest.fixture
def input_dir(spark, tmp_path):
    for name in ("flight_records", "carriers"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_later_applications_reuse_a_stored_warehouse(spark, input_dir, monkeypatch):
    built = []
    monkeypatch.setattr(jobs, "store_warehouse", lambda *args, store=jobs.store_warehouse: built.append(args[-1]) or store(*args))
    first = jobs.table_row_counts(spark, input_dir).collect()
    for _ in range(2):
        monkeypatch.setattr(jobs, "_WAREHOUSES", {})  # as in a new application
        assert jobs.table_row_counts(spark, input_dir + "/").collect() == first
    assert len(built) == 1

    records = spark.read.parquet(f"{input_dir}/flight_records.parquet")
    records.limit(10).write.mode("append").parquet(f"{input_dir}/flight_records.parquet")
    later = {r[0]: r[1] for r in jobs.table_row_counts(spark, input_dir).collect()}
    assert len(built) == 2 and later["fact_flight"] == dict(first)["fact_flight"] + 10


def test_a_build_that_stopped_is_never_used(spark, input_dir, monkeypatch):
    def stopping(spark, flights, carriers, root):
        carriers.write.parquet(f"{root}/dim_airport.parquet")
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(jobs, "store_warehouse", stopping)
        with pytest.raises(InterruptedError):
            jobs.table_row_counts(spark, input_dir)
    state = catalog.input_state(spark, [f"{input_dir}/{n}.parquet" for n in ("flight_records", "carriers")])
    assert catalog.warehouses(spark).find(input_dir, state) is None
    assert jobs.table_row_counts(spark, input_dir).count() == 6


def test_only_changed_deliveries_are_parsed(spark, tmp_path, monkeypatch):
    schema = T.StructType().add("n", "integer").add("t", "string")
    parsed = []
    monkeypatch.setattr(deliveries, "csv_scan", lambda s, path, *a, scan=deliveries.csv_scan: parsed.append(path[-4:]) or scan(s, path, *a))

    def bring(year, rows):
        write_csv(spark.createDataFrame(rows, "t string, n int"), f"{tmp_path}/{year}")

    def run(*years):
        return sorted(map(tuple, deliveries.import_deliveries(spark, [f"{tmp_path}/{y}" for y in years], f"{tmp_path}/table", schema).collect()))

    bring(2018, [("a", 1)])
    bring(2019, [("b", 2), ("b", 2)])
    assert run(2018, 2019) == [(1, "a"), (2, "b"), (2, "b")] == run(2018, 2019)
    assert parsed == ["2018", "2019"]
    bring(2019, [("c", 3)])
    bring(2020, [("d", 4)])
    assert run(2018, 2019, 2020) == [(1, "a"), (3, "c"), (4, "d")] and parsed[2:] == ["2019", "2020"]
    assert run(2020) == [(4, "d")] and len(parsed) == 4
