"""Readers for the raw inputs.

All readers bind columns by name against a declared schema.  Parquet binds by
name natively; CSV binds by position, so wide CSV files are read as text and
then selected and cast by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.repeats import number_copies
from contrail.sources import schemas
from contrail.sources.sinks import CSV_READ_OPTIONS, restore_empty

# Identifies a record by content and copy number, stable across runs, files and
# partitionings, and distinct even for identical records.
RECORD_REF = "record_ref"


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_flight_records(spark: SparkSession, path: str, with_record_ref: bool = False) -> DataFrame:
    """Raw flight records with the declared schema, and with ``record_ref`` if asked for (see ``with_record_refs``)."""
    df = spark.read.schema(schemas.FLIGHT_RECORDS).parquet(path)
    return with_record_refs(df) if with_record_ref else df


def with_record_refs(flights: DataFrame) -> DataFrame:
    """``flights`` with ``record_ref``, made of a record's content and its number among identical copies.

    So it stays the same when the files are moved, split or rewritten.  Only
    repeated records are shuffled to be numbered.
    """
    if RECORD_REF in flights.columns:
        return flights
    columns = schemas.FLIGHT_RECORDS.fieldNames()
    ref = F.concat_ws("#", F.xxhash64(*columns), F.xxhash64(F.lit(RECORD_REF), *columns), "copy")
    return number_copies(flights.select(*columns)).select(*columns, ref.alias(RECORD_REF))


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CARRIERS).parquet(path)


def read_flight_corrections(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FLIGHT_CORRECTIONS).parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header.

    With a schema, every column is read as text and then cast by header name,
    so files whose columns come in another order still line up.  A missing
    column raises an error; a value that does not fit becomes null.  Text stays
    as it is, outer blanks included, and a quoted empty field is an empty text.
    Without a schema the types are inferred, which costs an extra pass.
    """
    if schema is None:
        return spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=True)
    raw = spark.read.options(**CSV_READ_OPTIONS | {"mode": "PERMISSIVE"}).csv(path)
    if missing := [f.name for f in schema.fields if f.name not in raw.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw.select(*[restore_empty(f.name) if isinstance(f.dataType, T.StringType)
                        else F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_yearly_flights(spark: SparkSession, paths: Iterable[str],
                        schema: T.StructType = schemas.FLIGHT_RECORDS) -> DataFrame:
    """Union of yearly flight files, aligned by column name, never by position."""
    frames = [csv_scan(spark, p, schema) for p in paths]
    if not frames:
        raise ValueError("no flight files given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
