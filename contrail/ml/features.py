"""Model inputs: feature tables, the train/validation/test split and encoders.

The feature table is the clean fact joined to its (broadcast) dimensions.
Splits are a hash of the seed and ``flight_id``, so a row's split never
depends on partitioning, and the compact and full tables agree on it.
Encoders are MLlib stages fitted on training rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import seeded_uniform
from contrail.operators.fact import clean_fact_flight
from contrail.sources.warehouse import Warehouse

# Feature sets: numeric columns and categorical columns, in assembly order.
FULL_NUMERIC = ["crs_elapsed_time", "distance", "flight_complexity_score", "year", "quarter", "month",
                "day_of_month", "week_of_year", "is_weekend_int", "dep_hour", "dep_minute"]
FULL_CATEGORICAL = ["dep_period_of_day", "origin_airport_code", "origin_state", "origin_country",
                    "dest_airport_code", "dest_state", "dest_country", "marketing_iata", "operating_iata"]
COMPACT_NUMERIC = ["distance", "crs_elapsed_time", "flight_complexity_score", "dep_hour", "dep_minute",
                   "month", "day_of_month", "week_of_year", "is_weekend_int"]
COMPACT_CATEGORICAL = ["origin_state", "dest_state", "marketing_iata", "operating_iata", "dep_period_of_day"]

FEATURE_SETS = {
    "full": {"numeric": FULL_NUMERIC, "categorical": FULL_CATEGORICAL, "threshold": 30,
             "numeric_first": True},
    "compact": {"numeric": COMPACT_NUMERIC, "categorical": COMPACT_CATEGORICAL, "threshold": 15,
                "numeric_first": False},
}
# The complexity score is computed from the departure delay, so it leaks the label.
LEAKY_FEATURES = ["flight_complexity_score"]

LABEL = "delay_flag"
TARGET = "dep_delay_minutes"
SPLITS = ("train", "validation", "test")


def delay_feature_table(wh: Warehouse, feature_set: str = "full", bounds: tuple[float, float] = (-60, 300)) -> DataFrame:
    """Clean flights with delay strictly inside ``bounds``, their attributes and two labels.

    Rows with a null in any output column are dropped; repeats are kept.
    """
    spec = FEATURE_SETS[feature_set]
    lo, hi = bounds
    clean = clean_fact_flight(wh.fact).filter((F.col(TARGET) > lo) & (F.col(TARGET) < hi))
    dates = wh.dim("dim_date").select("date_id", "year", "quarter", "month", "day_of_month", "week_of_year",
                                      F.col("is_weekend").cast("int").alias("is_weekend_int"))
    times = wh.dim("dim_time").select(F.col("time_id").alias("departure_time_id"),
                                      F.col("hour").alias("dep_hour"), F.col("minute").alias("dep_minute"),
                                      F.col("period_of_day").alias("dep_period_of_day"))

    def airports(role: str, fk: str) -> DataFrame:
        return wh.dim("dim_airport").select(
            F.col("airport_id").alias(fk), F.col("airport_code").alias(f"{role}_airport_code"),
            F.col("state_name").alias(f"{role}_state"), F.col("country").alias(f"{role}_country"))

    mk = wh.dim("dim_marketing_airline").select("marketing_airline_id", F.col("iata_code").alias("marketing_iata"))
    op = wh.dim("dim_operating_airline").select("operating_airline_id", F.col("iata_code").alias("operating_iata"))
    rows = (clean.join(dates, "date_id", "left").join(times, "departure_time_id", "left")
            .join(airports("origin", "origin_airport_id"), "origin_airport_id", "left")
            .join(airports("dest", "destination_airport_id"), "destination_airport_id", "left")
            .join(mk, "marketing_airline_id", "left").join(op, "operating_airline_id", "left")
            .withColumn(LABEL, (F.col(TARGET) > spec["threshold"]).cast("int")))
    if feature_set == "full":
        cols = ["flight_id", LABEL, TARGET, *FULL_NUMERIC, *FULL_CATEGORICAL]
    else:
        cols = ["flight_id", LABEL, TARGET, *COMPACT_NUMERIC, "origin_state", "dest_state",
                "marketing_iata", "operating_iata", "dep_period_of_day"]
    return rows.select(*cols).na.drop()


def assign_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.15, 0.15), seed: int = 42,
                 id_col: str = "flight_id") -> DataFrame:
    """Adds ``split`` (train, validation, test), drawn from a hash of the seed and the row id."""
    total = float(sum(weights))
    a = weights[0] / total
    b = a + weights[1] / total
    u = seeded_uniform(seed, F.col(id_col))
    return df.withColumn("split", F.when(u < a, "train").when(u < b, "validation").otherwise("test"))


def category_index_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Category numbering as a table: by descending frequency, ties by value.

    One row per column and value (``column_name, category, frequency,
    index``), plus one row per column with a null category and the next
    index, standing for null and unseen values.
    """
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in cols])))
    counts = (values.filter(F.col("category").isNotNull())
              .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("frequency")))
    ranked = counts.withColumn("index", (F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("category"))) - 1).cast("int"))
    unseen = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("index")).select(
        "column_name", F.lit(None).cast("string").alias("category"), F.lit(0).cast("bigint").alias("frequency"),
        "index")
    return ranked.unionByName(unseen)


def encoder_stages(categorical: Sequence[str]) -> list:
    """Index categories by frequency (unseen and null share one extra index), then one-hot encode.

    With the extra index dropped from the encoding, k known categories give k
    slots and an unseen value encodes as all zeros.
    """
    indexed = [f"{c}_index" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
    ]


def feature_stages(feature_set: str, drop_leaky: bool = False, scaled: bool | None = None,
                   encoding: str = "onehot") -> list:
    """Encoding, assembly and (for the compact set) scaling stages; output column ``features``.

    ``encoding="onehot"`` expands each category into its own slot (for linear
    models and the perceptron).  ``encoding="index"`` keeps one slot per
    categorical feature holding its frequency index, marked nominal, so tree
    learners split on the categories directly; the vector stays narrow, and a
    per-node feature subset then still sees the numeric features often.
    """
    spec = FEATURE_SETS[feature_set]
    numeric = [c for c in spec["numeric"] if not (drop_leaky and c in LEAKY_FEATURES)]
    categorical = spec["categorical"]
    if encoding == "index":
        encoded = [f"{c}_index" for c in categorical]
        encoders = encoder_stages(categorical)[:1]
    else:
        encoded = [f"{c}_vec" for c in categorical]
        encoders = encoder_stages(categorical)
    inputs = [*numeric, *encoded] if spec["numeric_first"] else [*encoded, *numeric]
    scaled = feature_set == "compact" if scaled is None else scaled
    stages = [*encoders,
              VectorAssembler(inputCols=inputs, outputCol="assembled" if scaled else "features")]
    if scaled:
        stages.append(StandardScaler(inputCol="assembled", outputCol="features", withMean=False, withStd=True))
    return stages


def fit_features(train: DataFrame, feature_set: str, drop_leaky: bool = False, encoding: str = "onehot"):
    """Fit the feature stages on training rows; returns the fitted ``PipelineModel``."""
    return Pipeline(stages=feature_stages(feature_set, drop_leaky, encoding=encoding)).fit(train)


def vector_width(df: DataFrame, col: str = "features") -> int:
    """Width of an assembled vector column, read from its metadata (no data pass)."""
    attrs = df.schema[col].metadata.get("ml_attr", {})
    if "num_attrs" in attrs:
        return int(attrs["num_attrs"])
    return sum(len(v) for v in attrs.get("attrs", {}).values())


def largest_category_count(df: DataFrame, col: str = "features") -> int:
    """Most values of any nominal slot of a vector column (0 without nominal slots)."""
    attrs = df.schema[col].metadata.get("ml_attr", {}).get("attrs", {})
    return max((len(a.get("vals", [])) for a in attrs.get("nominal", [])), default=0)


def sparse_parts(col: str) -> tuple:
    """Nonzero slot indices and values of a vector column, taken from what the vector itself holds.

    A sparse vector keeps only its filled slots, so no array of full width is made.
    """
    held = F.unwrap_udt(F.col(col))
    slots = F.coalesce(held["indices"], F.sequence(F.lit(0), F.size(held["values"]) - 1))  # a dense vector has no indices
    filled = F.filter(F.arrays_zip(slots.alias("slot"), held["values"].alias("value")), lambda x: x["value"] != 0)
    return F.transform(filled, lambda x: x["slot"]), F.transform(filled, lambda x: x["value"])
