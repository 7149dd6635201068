"""Merging the revision feed into the flight records.

The feed is first reduced to one winning revision per flight key (map-side
partial aggregation, so a flight revised many times costs one row per task),
then joined to the records on the key.  The records side is never grouped:
a key repeated by many records is only a skewed join partition, which
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import parse_flight_date
from contrail.sources.schemas import CORRECTED_COLUMNS, FLIGHT_KEY


def winning_revisions(corrections: DataFrame) -> DataFrame:
    """One row per flight key: the latest revision, ties to the larger ``correction_id``.

    Rows delivered twice (same ``correction_id``) are identical, so picking a
    maximum already counts them once.
    """
    payload = F.struct("action", *CORRECTED_COLUMNS)
    order = F.struct("revised_at", "correction_id")
    best = corrections.groupBy(*FLIGHT_KEY).agg(F.max_by(payload, order).alias("w"))
    return best.select(*FLIGHT_KEY, "w.action", *[F.col(f"w.{c}").alias(c) for c in CORRECTED_COLUMNS])


def apply_corrections(records: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged records, revisions that match no record).

    ``delete`` removes every record of the key; ``update`` replaces the
    corrected columns in every record of the key, nulls included.  Other rows
    and columns are unchanged, repeats stay repeats.  Applying the same feed
    again gives the same records.
    """
    wins = winning_revisions(corrections)
    w = wins.select(*FLIGHT_KEY, F.col("action").alias("_action"),
                    *[F.col(c).alias(f"_new_{c}") for c in CORRECTED_COLUMNS])
    joined = records.join(w, FLIGHT_KEY, "left")
    kept = joined.filter(F.col("_action").isNull() | (F.col("_action") != "delete"))
    updated = [
        F.when(F.col("_action") == "update", F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in CORRECTED_COLUMNS else F.col(c)
        for c in records.columns
    ]
    merged = kept.select(*updated)
    unmatched = wins.join(records.select(*FLIGHT_KEY), FLIGHT_KEY, "left_anti")
    return merged, unmatched


def correction_impact(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per flight month (from the key's date text): keys updated, deleted, and revisions matching no record.

    Counts flight keys by their winning revision, so a key revised three
    times counts once.
    """
    wins = winning_revisions(corrections)
    present = records.select(*FLIGHT_KEY).distinct().withColumn("_present", F.lit(True))
    tagged = wins.join(present, FLIGHT_KEY, "left")
    month = F.date_format(parse_flight_date(F.col("FlightDate")), "yyyy-MM")
    return (tagged.groupBy(month.alias("flight_month")).agg(
        F.count_if(F.col("_present") & (F.col("action") == "update")).alias("updated"),
        F.count_if(F.col("_present") & (F.col("action") == "delete")).alias("deleted"),
        F.count_if(F.col("_present").isNull()).alias("unmatched"))
        .orderBy("flight_month"))
