"""Which stored tables belong to which source files.

Whatever is made from source files is written as a new version into a folder
of its own.  When it is complete, an entry names the version, its source and
the state of the source's files.  The entry is one file that appears whole or
not at all, so readers go from one version to the next in one step, and a
version that was never finished is never seen.  A later application finds the
version by the state of the files, without reading any record; a changed,
added or removed file gives another state and so a new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from contrail.session import lasting_dir

# Raise it whenever a warehouse build writes other tables, columns or keys than before.
WAREHOUSE_LAYOUT = 1

ENTRY = "source string, state string, layout int, root string, row_counts map<string,bigint>"


@dataclass
class Stored:
    """A complete stored version."""

    root: str
    row_counts: dict[str, int]


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes when any file under ``paths`` changes, appears or goes.  Files are listed, not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    row = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")).agg(F.count("*").alias("n"), F.sum("h").alias("h")).first()
    return f"{row['n']}:{row['h']}"


class Catalog:
    """The versions under one folder.  ``layout`` tells apart versions written by differing code."""

    def __init__(self, spark: SparkSession, folder: str, layout: int = 1):
        self.spark, self.folder, self.layout = spark, folder.rstrip("/"), layout

    def new_version(self) -> str:
        """A folder for the tables of a new version."""
        return f"{self.folder}/versions/{uuid.uuid4().hex}"

    def find(self, source: str, state: str) -> Stored | None:
        """The latest version made from ``source`` in that state."""
        try:
            known = self.spark.read.schema(f"{ENTRY}, entered_at timestamp").parquet(f"{self.folder}/entries/*")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":  # nothing entered yet
                return None
            raise
        row = (known.filter((F.col("source") == source) & (F.col("state") == state) & (F.col("layout") == self.layout))
               .orderBy(F.col("entered_at").desc(), "root").first())
        return None if row is None else Stored(row["root"], dict(row["row_counts"]))

    def enter(self, source: str, state: str, root: str, row_counts: dict[str, int]) -> Stored:
        """Make a complete version known."""
        row = self.spark.createDataFrame([(source, state, self.layout, root, row_counts)], ENTRY)
        row.withColumn("entered_at", F.current_timestamp()).coalesce(1).write.parquet(f"{self.folder}/entries/{uuid.uuid4().hex}")
        return Stored(root, row_counts)


def warehouses(spark: SparkSession) -> Catalog:
    """The stored warehouses of all applications that share ``spark.checkpoint.dir``."""
    return Catalog(spark, f"{lasting_dir(spark)}/contrail-warehouses", WAREHOUSE_LAYOUT)
