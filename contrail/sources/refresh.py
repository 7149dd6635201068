"""A warehouse that takes in later records and revisions without being rebuilt.

Beside its tables it keeps every delivered record and revision, by the month of
the flight.  A refresh adds its batch, works out anew only the months that the
batch touches, and writes them under the batch's own name.  A last small table
then says which months now count from this batch.  Readers follow these
tables, so they see a refresh whole or not at all.  A batch is named by its
content: applying it again changes nothing, and one that stopped part-way is
completed by applying it again.

Revisions that match no record yet stay with the others, and apply once their
record is delivered.  Ids come from natural keys, so they never change.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import parse_flight_date
from contrail.operators import dimensions as dims
from contrail.operators.corrections import apply_corrections
from contrail.operators.fact import fact_flight
from contrail.sources import schemas
from contrail.sources.readers import with_record_refs
from contrail.sources.sinks import write_table
from contrail.sources.warehouse import Warehouse

APPLIED = "number int, month string"
# Rows whose date can't be read.
NO_MONTH = "none"


def _month(text_date: str = "FlightDate") -> Column:
    return F.coalesce(F.date_format(parse_flight_date(text_date), "yyyy-MM"), F.lit(NO_MONTH))


def _batch_name(records: DataFrame, corrections: DataFrame) -> str:
    """Made from the content of a batch, whatever the order of its rows."""
    parts = []
    for df in (records, corrections):
        rows = df.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")).agg(F.count("*").alias("n"), F.coalesce(F.sum("h"), F.lit(0)).alias("h")).first()
        parts += [rows["n"], rows["h"]]
    return "_".join(map(str, parts)).replace("-", "m")


def _applied(spark: SparkSession, root: str) -> DataFrame:
    """``batch, number, month`` of all complete refreshes."""
    schema = T.StructType.fromDDL(f"{APPLIED}, batch string")
    try:
        return spark.read.schema(schema).parquet(f"{root}/applied")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _kept(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """A table kept by batch and month."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType()), T.StructField("month", T.StringType())])).parquet(f"{root}/{name}")


def _current(spark: SparkSession, root: str, name: str, schema: T.StructType, applied: DataFrame) -> DataFrame:
    """Each month of a table as the latest refresh that touched it left it."""
    latest = Window.partitionBy("month").orderBy(F.col("number").desc())
    counts = applied.withColumn("place", F.row_number().over(latest)).filter("place = 1").select("batch", "month")
    return _kept(spark, root, name, schema).join(counts, ["batch", "month"], "left_semi").select(schema.fieldNames())


def refresh_warehouse(spark: SparkSession, records: DataFrame, corrections: DataFrame, carriers: DataFrame, root: str) -> None:
    """Bring the warehouse under ``root`` up to date with a batch of records and revisions; the first batch founds it."""
    batch = _batch_name(records, corrections)
    applied = {r["batch"]: r["number"] for r in _applied(spark, root).select("batch", "number").distinct().collect()}
    if batch in applied:
        return
    for name, df in (("records", records), ("revisions", corrections)):
        df.withColumn("month", _month()).write.partitionBy("month").mode("overwrite").parquet(f"{root}/{name}/batch={batch}")

    counted = F.col("batch").isin(batch, *applied)
    delivered = _kept(spark, root, "records", schemas.FLIGHT_RECORDS).filter(counted)
    revised = _kept(spark, root, "revisions", schemas.FLIGHT_CORRECTIONS).filter(counted)
    new = F.col("batch") == batch
    months = [r["month"] for r in delivered.filter(new).select("month").union(revised.filter(new).select("month")).distinct().collect()] or [NO_MONTH]  # calendar months
    touched = F.col("month").isin(months)
    merged, _ = apply_corrections(delivered.filter(touched).select(schemas.FLIGHT_RECORDS.fieldNames()), revised.filter(touched).drop("batch", "month"))
    month_of_fact = F.coalesce(F.concat(F.substring("date_id", 1, 4), F.lit("-"), F.substring("date_id", 5, 2)), F.lit(NO_MONTH))
    fact_flight(with_record_refs(merged)).withColumn("month", month_of_fact).sortWithinPartitions("month", "date_id").write.partitionBy("month").mode("overwrite").parquet(f"{root}/facts/batch={batch}")
    dims.dimension_members(merged, _month().alias("month")).write.partitionBy("month").mode("overwrite").parquet(f"{root}/members/batch={batch}")

    now = spark.createDataFrame([(max(applied.values(), default=0) + 1, m) for m in months], APPLIED)
    seen = _applied(spark, root).unionByName(now.withColumn("batch", F.lit(batch)))
    members = dims.merge_members(_current(spark, root, "members", T.StructType.fromDDL(dims.MEMBERS_SCHEMA), seen))
    for name, df in dims.dimensions_from_members(members, carriers).items():
        write_table(df, f"{root}/dimensions/{batch}/{name}")
    now.coalesce(1).write.mode("overwrite").parquet(f"{root}/applied/batch={batch}")


def load_refreshed(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse as the last complete refresh left it."""
    applied = _applied(spark, root)
    last = applied.orderBy(F.col("number").desc()).first()
    if last is None:
        raise ValueError(f"{root} holds no complete warehouse")
    tables = {n: spark.read.schema(schemas.WAREHOUSE_SCHEMAS[n]).parquet(f"{root}/dimensions/{last['batch']}/{n}") for n in schemas.DIMENSION_TABLES}
    return Warehouse({**tables, "fact_flight": _current(spark, root, "facts", schemas.FACT_FLIGHT, applied)}, root=root)


def resolved_facts(wh: Warehouse) -> DataFrame:
    """Every fact with its keys resolved through the dimensions: date, hours, minutes and codes."""
    def times(role: str, key: str) -> DataFrame:
        return wh.dim("dim_time").select(F.col("time_id").alias(key), F.col("hour").alias(f"{role}_hour"), F.col("minute").alias(f"{role}_minute"))

    def codes(table: str, key: str, code: str, foreign: str, name: str) -> DataFrame:
        return wh.dim(table).select(F.col(key).alias(foreign), F.col(code).alias(name))

    facts = (wh.fact.join(wh.dim("dim_date").select("date_id", "flight_date"), "date_id", "left")
             .join(times("dep", "departure_time_id"), "departure_time_id", "left").join(times("arr", "arrival_time_id"), "arrival_time_id", "left")
             .join(codes("dim_airport", "airport_id", "airport_code", "origin_airport_id", "origin"), "origin_airport_id", "left")
             .join(codes("dim_airport", "airport_id", "airport_code", "destination_airport_id", "dest"), "destination_airport_id", "left")
             .join(codes("dim_marketing_airline", "marketing_airline_id", "iata_code", "marketing_airline_id", "marketing_iata"), "marketing_airline_id", "left")
             .join(codes("dim_operating_airline", "operating_airline_id", "iata_code", "operating_airline_id", "operating_iata"), "operating_airline_id", "left"))
    return facts.select("flight_date", "dep_hour", "dep_minute", "arr_hour", "arr_minute", "origin", "dest", "marketing_iata", "operating_iata", "tail_number",
                        "dep_delay_minutes", "arr_delay_minutes", "crs_elapsed_time", "actual_elapsed_time", "distance", "status", "flight_complexity_score")
