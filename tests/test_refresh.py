"""Refreshes of a stored warehouse: equal to a full build, repeatable, and safe to stop part-way."""

import pytest
from pyspark.sql import functions as F

from contrail.operators.corrections import apply_corrections
from contrail.plans import jobs
from contrail.sources import refresh, schemas
from contrail.sources.warehouse import build_warehouse, load_warehouse
from table_checks import data_dir


def _rows(wh, name):
    return sorted(map(tuple, wh[name].collect()), key=str)


def test_refreshes_equal_a_full_build(spark, tmp_path, monkeypatch):
    src = data_dir("odd")
    records, corrections, carriers = jobs.flight_records(spark, src), jobs.flight_corrections(spark, src), jobs.carriers(spark, src)
    part = F.year("ingested_at"), F.year("revised_at")
    batches = [(records.filter(part[0] < 2020), corrections.filter(part[1] < 2020)),
               (records.filter(part[0] == 2020), corrections.filter(part[1] >= 2020)),  # revisions come before their records
               (records.filter(part[0] > 2020), corrections.limit(0))]
    root = str(tmp_path / "wh")
    refresh.refresh_warehouse(spark, *batches[0], carriers, root)
    first = refresh.load_refreshed(spark, root)
    airports = {r["airport_code"]: r["airport_id"] for r in first["dim_airport"].collect()}
    before = _rows(first, "fact_flight")

    for stop in ("fact_flight", "write_table"):  # part-way through the batch
        with monkeypatch.context() as m:
            m.setattr(refresh, stop, lambda *a, **k: (_ for _ in ()).throw(InterruptedError()))
            with pytest.raises(InterruptedError):
                refresh.refresh_warehouse(spark, *batches[1], carriers, root)
        assert _rows(refresh.load_refreshed(spark, root), "fact_flight") == before
    for batch in (batches[1], batches[2], batches[1], batches[0]):  # again at the end, which changes nothing
        refresh.refresh_warehouse(spark, *batch, carriers, root)

    found = refresh.load_refreshed(spark, root)
    build_warehouse(spark, apply_corrections(records, corrections)[0], carriers, str(tmp_path / "full")).collect()
    full = load_warehouse(spark, str(tmp_path / "full"))
    for name in schemas.WAREHOUSE_TABLES:
        assert _rows(found, name) == _rows(full, name), name
    assert airports.items() <= {r["airport_code"]: r["airport_id"] for r in found["dim_airport"].collect()}.items()
