"""Data-quality operators: record validation and warehouse integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import clock_hour, parse_flight_date
from contrail.sources import schemas


def validation_rules() -> dict[str, F.Column]:
    """Format rules of raw flight records, each a predicate that is true when broken."""
    def bad_clock(c: str) -> F.Column:
        return F.col(c).isNotNull() & clock_hour(F.col(c)).isNull()

    return {
        "bad_date": parse_flight_date(F.col("FlightDate")).isNull(),
        "bad_dep_time": bad_clock("DepTime"),
        "bad_arr_time": bad_clock("ArrTime"),
        "negative_elapsed": F.coalesce(F.col("ActualElapsedTime") < 0, F.lit(False)),
        "missing_distance": F.col("Distance").isNull(),
    }


def with_broken_rules(flights: DataFrame) -> DataFrame:
    """Adds ``broken_rules``: the names of the rules each record breaks (possibly empty)."""
    names = [F.when(pred, F.lit(name)) for name, pred in validation_rules().items()]
    return flights.withColumn("broken_rules", F.filter(F.array(*names), lambda x: x.isNotNull()))


def split_valid(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing records unchanged, quarantine with one row per record and broken rule)."""
    checked = with_broken_rules(flights)
    passing = checked.filter(F.size("broken_rules") == 0).drop("broken_rules")
    quarantine = checked.filter(F.size("broken_rules") > 0).select(
        F.col("FlightDate").alias("flight_date_text"),
        F.col("IATA_Code_Marketing_Airline").alias("marketing_iata"),
        F.col("Flight_Number_Marketing_Airline").alias("flight_number"),
        F.col("Origin").alias("origin"),
        F.col("ingested_at"),
        F.explode("broken_rules").alias("rule"),
    )
    return passing, quarantine


def integrity_checks(tables: dict[str, DataFrame], input_rows: DataFrame) -> DataFrame:
    """Violation counts of a built warehouse, one row per check.

    Checks the fact's row count against the input, uniqueness of every id and
    natural key, and resolution of every fact foreign key; ``null_<key>``
    rows report null foreign keys, which are not violations.  The fact is
    scanned once for its keys: the distinct ids of each dimension are joined
    to it, and one aggregate counts nulls and misses.
    """
    fact = tables["fact_flight"]
    probe = fact.select("flight_id", *schemas.FACT_FOREIGN_KEYS)
    stats = []
    for fk, (table, pk) in schemas.FACT_FOREIGN_KEYS.items():
        hit = f"_hit_{fk}"
        ids = tables[table].select(F.col(pk).alias(fk)).distinct().withColumn(hit, F.lit(True))
        probe = probe.join(ids, fk, "left")
        stats += [F.count_if(F.col(fk).isNotNull() & F.col(hit).isNull()).alias(f"unresolved_{fk}"),
                  F.count_if(F.col(fk).isNull()).alias(f"null_{fk}")]
    fact_row = probe.agg(*stats)
    names = [c for fk in schemas.FACT_FOREIGN_KEYS for c in (f"unresolved_{fk}", f"null_{fk}")]
    fact_checks = fact_row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names])))

    signed = fact.agg(F.count(F.lit(1)).alias("n")).unionByName(
        input_rows.agg((-F.count(F.lit(1))).alias("n")))
    size_check = signed.agg(F.abs(F.sum("n")).cast("bigint").alias("violations")).select(
        F.lit("fact_rows_vs_input").alias("check_name"), "violations")

    def duplicates(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations")) \
            .select(F.lit(name).alias("check_name"), "violations")

    parts = [size_check, duplicates("duplicate_flight_id", fact, ["flight_id"])]
    for table in schemas.DIMENSION_TABLES:
        id_col, natural = schemas.DIMENSION_KEYS[table]
        parts.append(duplicates(f"duplicate_{table}_id", tables[table], [id_col]))
        parts.append(duplicates(f"duplicate_{table}_natural_key", tables[table], natural))
    parts.append(fact_checks)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_integrity(checks: list) -> None:
    """Raise when any check other than the ``null_`` reports is non-zero."""
    failed = [(r["check_name"], r["violations"]) for r in checks
              if not r["check_name"].startswith("null_") and r["violations"]]
    if failed:
        raise AssertionError(f"warehouse integrity violated: {failed}")


def late_arrivals(flights: DataFrame, allowance_days: int = 60) -> DataFrame:
    """Per delivered file: records, and records that arrived after the allowance or without a valid date.

    A record is late when it was ingested more than ``allowance_days`` after
    the start of its flight day (UTC), the rule the daily delay stream uses.
    """
    day = parse_flight_date(F.col("FlightDate"))
    deadline = (F.unix_date(day).cast("bigint") + F.lit(allowance_days)) * F.lit(86_400_000_000)
    late = day.isNull() | (F.unix_micros(F.col("ingested_at")) > deadline)
    return (flights.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"))
            .orderBy("source_file"))
