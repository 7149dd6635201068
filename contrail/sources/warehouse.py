"""The stored star schema: build, open, extend and describe it.

Layout under a root folder: one Parquet table per name in
``schemas.WAREHOUSE_TABLES`` plus ``dimension_members``, the member counts
from which all five dimensions are derived in one scan of the records (kept
per load, so that an incremental load can merge new records, including each airport's
commonest spelling, without rereading old ones).

The flights of a month are brought together before the fact is written, sorted
by ``date_id`` within each task, so every file covers few dates and a year
filter on the date key skips most of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import date_key, parse_flight_date
from contrail.operators import dimensions as dims
from contrail.operators.fact import fact_flight, flight_id
from contrail.sources import schemas
from contrail.sources.readers import table_path, with_record_refs
from contrail.sources.sinks import write_table

MEMBERS = "dimension_members"

# Largest dimension (in rows) joined by broadcast.  Larger dimensions are
# joined by shuffle instead.  Dimension sizes are bounded by their domains
# (days, minutes of the day, airport and carrier codes), far below this.
BROADCAST_MAX_ROWS = 1_000_000


@dataclass
class Warehouse:
    """The six warehouse tables, with dimension sizes for join planning."""

    tables: dict[str, DataFrame]
    dim_rows: dict[str, int] = field(default_factory=dict)
    root: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_flight"]

    def dim(self, name: str) -> DataFrame:
        """A dimension for joining: broadcast when its known size is small."""
        df = self.tables[name]
        rows = self.dim_rows.get(name)
        if rows is not None and rows <= BROADCAST_MAX_ROWS:
            return F.broadcast(df)
        return df


def _members(spark: SparkSession, root: str) -> DataFrame:
    """Member counts over all loads."""
    return dims.merge_members(spark.read.schema(dims.MEMBERS_SCHEMA).parquet(table_path(root, MEMBERS)).drop("load"))


def stored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, row_count`` of each stored warehouse table, read back from storage."""
    parts = [
        spark.read.schema(schemas.WAREHOUSE_SCHEMAS[name]).parquet(table_path(root, name))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in schemas.WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def by_month(flights: DataFrame) -> DataFrame:
    """``flights`` spread over tasks by month, in parts of about equal size.

    A well-compressed raw file holds so many records that a task could not sort
    them in memory.  Crowded months are divided and small ones share a task.
    """
    return flights.withColumn("month", F.substring("FlightDate", 1, 7)).hint("rebalance", "month").drop("month")


def build_warehouse(spark: SparkSession, flights: DataFrame, carriers: DataFrame, root: str) -> DataFrame:
    """Build and store the five dimensions, then the fact; return stored row counts.

    Every table is written in overwrite mode and all ids are derived from the
    data, so a rerun, also after a stop part-way, leaves identical tables.
    """
    first_load = dims.dimension_members(flights).withColumn("load", F.lit("first"))
    first_load.write.partitionBy("load").mode("overwrite").parquet(table_path(root, MEMBERS))
    for name, df in dims.dimensions_from_members(_members(spark, root), carriers).items():
        write_table(df, table_path(root, name))
    write_table(fact_flight(by_month(with_record_refs(flights))).sortWithinPartitions("date_id"), table_path(root, "fact_flight"))
    return stored_row_counts(spark, root)


def load_warehouse(spark: SparkSession, root: str, dim_rows: dict[str, int] | None = None) -> Warehouse:
    """Open the six stored tables with their declared schemas.

    ``dim_rows`` (dimension row counts, as reported by the build) saves
    counting the dimensions again.
    """
    tables = {
        name: spark.read.schema(schema).parquet(table_path(root, name))
        for name, schema in schemas.WAREHOUSE_SCHEMAS.items()
    }
    if dim_rows is not None:
        return Warehouse(tables=tables, dim_rows=dict(dim_rows), root=root)
    counts = None
    for name in schemas.DIMENSION_TABLES:
        c = tables[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        counts = c if counts is None else counts.unionByName(c)
    dim_rows = {r["t"]: int(r["n"]) for r in counts.collect()}
    return Warehouse(tables=tables, dim_rows=dim_rows, root=root)


def warehouse_schema_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per column of each table, as stored: name, 1-based position and simple type name."""
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString())
        for name in schemas.WAREHOUSE_TABLES
        for i, f in enumerate(spark.read.parquet(table_path(wh.root, name)).schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def append_to_warehouse(spark: SparkSession, flights: DataFrame, carriers: DataFrame, root: str) -> DataFrame:
    """Extend a stored warehouse with more flights; return stored row counts.

    Records already in the fact (same ``flight_id``) are skipped, so appending
    the same batch twice changes nothing.  New dimension members are appended
    with their derived ids; existing ids never change.  Airport attributes are
    recomputed from the merged spelling counts so that they equal a full
    rebuild.  The fact is appended last, after every member it refers to.  The
    counts of a load are kept under a name made from its flights, so appending
    the batch again after a stop part-way replaces them and counts nothing twice.
    """
    wh = load_warehouse(spark, root)
    bounds = flights.select(date_key(parse_flight_date("FlightDate")).alias("date_id")).agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).first()
    existing = wh.fact.select("flight_id", "date_id")
    if bounds["lo"] is not None:
        existing = existing.filter(F.col("date_id").isNull() | F.col("date_id").between(bounds["lo"], bounds["hi"]))
    else:
        existing = existing.filter(F.col("date_id").isNull())
    # Freeze the batch: after the fact append below, the anti-join would find nothing.
    fresh = (with_record_refs(flights).withColumn("flight_id", flight_id())
             .join(existing.select("flight_id"), "flight_id", "left_anti").drop("flight_id").checkpoint(eager=True))

    load = fresh.select(F.xxhash64("record_ref").cast("decimal(38,0)").alias("h")).agg(F.count("*").alias("n"), F.sum("h").alias("h")).first()
    if load["n"] == 0:
        return stored_row_counts(spark, root)
    write_table(dims.dimension_members(fresh), f"{table_path(root, MEMBERS)}/load={load['n']}_{load['h']}")
    frames = dims.dimensions_from_members(_members(spark, root), carriers)
    write_table(frames["dim_airport"], table_path(root, "dim_airport"))
    for name in ["dim_marketing_airline", "dim_operating_airline", "dim_date", "dim_time"]:
        id_col = schemas.DIMENSION_KEYS[name][0]
        members = frames[name].join(wh[name].select(id_col), id_col, "left_anti")
        write_table(members, table_path(root, name), mode="append")
    write_table(fact_flight(by_month(fresh)).sortWithinPartitions("date_id"), table_path(root, "fact_flight"), mode="append")
    return stored_row_counts(spark, root)
