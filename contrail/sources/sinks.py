"""Table sinks: Parquet tables and CSV exports with row counts.

Row counts are read back from what was written: for Parquet the count comes
from the file footers, and for CSV the read-back also proves the export
parses with its declared schema.  (An ``Observation`` on the write would
save that pass, but once used it leaves the session unable to serialize
some MLlib model transforms, so it is avoided.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect used for exports: RFC 4180 quoting (quotes doubled), a header
# row, null written as an unquoted empty field and the empty string as "".
# Blanks around values are kept as they are.
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_OPTIONS = {**_CSV_COMMON, "emptyValue": '""'}
# Reading maps a quoted empty field to a marker first, since Spark would
# otherwise take it for the (empty) null text; ``read_csv`` turns the marker
# back into the empty string.
_EMPTY_MARK = "\u0000empty\u0000"
CSV_READ_OPTIONS = {**_CSV_COMMON, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}
# Values may hold line breaks, so one task must read a CSV file from its start to its end.
CSV_FILE_ROWS = 250_000


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a DataFrame as Parquet."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = CSV_FILE_ROWS) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header.

    Every part file is kept, and none has more than ``rows_per_file`` rows.  Count the rows with ``read_csv(...).count()``.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def restore_empty(name: str) -> Column:
    """A text column read with ``CSV_READ_OPTIONS``, its marked fields turned back into empty strings."""
    return F.when(F.col(f"`{name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{name}`")).alias(name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by ``write_csv`` with its declared schema.

    Unquoted empty fields are nulls; quoted empty fields are empty strings.
    """
    raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(*[
        restore_empty(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])
