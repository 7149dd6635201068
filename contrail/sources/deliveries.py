"""Import of CSV deliveries, each parsed once.

A delivery is a CSV file or folder.  Its typed rows are kept as Parquet, and a
catalog notes the state of its files.  Importing again parses only deliveries
that are new or have changed since, and the rows of a changed one replace
those it gave before.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail.sources import schemas
from contrail.sources.catalog import Catalog, input_state
from contrail.sources.readers import csv_scan
from contrail.sources.sinks import write_table


def import_deliveries(spark: SparkSession, paths: Iterable[str], folder: str, schema: T.StructType = schemas.FLIGHT_RECORDS) -> DataFrame:
    """All rows of the deliveries at ``paths``, typed by header name and kept under ``folder``.

    A delivery that lacks a column stops the import with an error that names
    it; those imported before stay imported.  A delivery that is no longer
    among ``paths`` is left out of the result.
    """
    catalog, roots = Catalog(spark, folder), []
    for path in dict.fromkeys(paths):
        state = input_state(spark, [path])
        stored = catalog.find(path, state)
        if stored is None:
            rows, root = csv_scan(spark, path, schema), catalog.new_version()
            write_table(rows, root)
            stored = catalog.enter(path, state, root, {})
        roots.append(stored.root)
    if not roots:
        raise ValueError("no deliveries given")
    return spark.read.schema(schema).parquet(*roots)
