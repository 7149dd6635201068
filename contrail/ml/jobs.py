"""Model jobs, each taking ``(spark, input_dir)`` like the report jobs.

Training jobs evaluate on the held-out splits and return ``split, metric,
value`` rows (``model`` first for the whole-notebook jobs).  Metric rows are
materialized before the persisted training data is released.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.ml import features as fx
from contrail.ml import metrics
from contrail.ml import models as ml
from contrail.ml.forecast import forecast_late_departures
from contrail.plans.jobs import flight_records, warehouse_for
from contrail.session import new_run_dir
from contrail.sources.sinks import write_table

CLASSIFIER_METRIC_SPLITS = ("validation", "test")
ALL_SPLITS = ("train", "validation", "test")


def _table(spark: SparkSession, input_dir: str, feature_set: str) -> DataFrame:
    return fx.delay_feature_table(warehouse_for(spark, input_dir), feature_set)


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a small result table and read it back, so it outlives the training data."""
    path = f"{new_run_dir(spark, label)}/result.parquet"
    write_table(df, path)
    return spark.read.parquet(path)


def delay_feature_table_full(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "full")


def delay_feature_table_compact(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "compact")


def train_val_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    return fx.assign_split(_table(spark, input_dir, "full")).select("flight_id", "split")


def index_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    return fx.category_index_table(_table(spark, input_dir, "full"), fx.FULL_CATEGORICAL)


def one_hot_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per flight and categorical feature: the category, its one-hot slot (null: all zeros) and width.

    Encoders are fitted on training rows of the full feature table and
    applied to every row.
    """
    split = fx.assign_split(_table(spark, input_dir, "full"))
    model = Pipeline(stages=fx.encoder_stages(fx.FULL_CATEGORICAL)).fit(split.filter(F.col("split") == "train"))
    encoded = model.transform(split)
    parts = []
    for c in fx.FULL_CATEGORICAL:
        width = fx.vector_width(encoded, f"{c}_vec")
        slot = F.get(fx.sparse_parts(f"{c}_vec")[0], F.lit(0))
        parts.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category"),
                              slot.cast("int").alias("slot"), F.lit(width).alias("width")))
    return encoded.select("flight_id", "split", F.inline(F.array(*parts)))


def _assembled(spark: SparkSession, input_dir: str, feature_set: str) -> DataFrame:
    prepared_table = fx.assign_split(_table(spark, input_dir, feature_set))
    model = fx.fit_features(prepared_table.filter(F.col("split") == "train"), feature_set)
    out = model.transform(prepared_table)
    idx, vals = fx.sparse_parts("features")
    return out.select("flight_id", "split", F.lit(fx.vector_width(out)).alias("width"),
                      idx.alias("indices"), vals.alias("values"))


def assemble_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full feature vectors (numerics, then one-hot categories) as width and sparse parts."""
    return _assembled(spark, input_dir, "full")


def scale_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compact feature vectors divided by training standard deviations, as width and sparse parts."""
    return _assembled(spark, input_dir, "compact")


# ------------------------------------------------------------------ models
# Each model names the categorical encoding it trains on: trees split on
# category indexes directly, the other models take one-hot slots, and so does
# whatever trains on the scaled compact features.

def _run_models(spark: SparkSession, input_dir: str, feature_set: str, plan, drop_leaky: bool = False,
                with_model: bool = True, confusion_dir: str | None = None) -> DataFrame:
    """Train each planned model on one shared split; metric rows, stored."""
    prepared = ml.prepare(_table(spark, input_dir, feature_set), feature_set, drop_leaky)
    encoded: dict[str, ml.Featurized] = {}
    try:
        out = None
        for name, encoding, make, report, splits in plan:
            if encoding not in encoded:
                encoded[encoding] = ml.featurize(prepared, encoding, many_passes=any(m[0] in MANY_PASSES and m[1] == encoding for m in plan))
            feats = encoded[encoding]
            scored = ml.score(feats, ml.fit(feats, make(feats)), splits)
            if confusion_dir is not None and report == "binary":
                test = scored.filter(F.col("split") == "test")
                write_table(metrics.confusion_matrix(spark, test, fx.LABEL, "prediction"),
                            f"{confusion_dir}/{name}_test_confusion.parquet")
            rows = (ml.classification_report(scored, report) if report in ("weighted", "binary")
                    else ml.regression_report(scored))
            rows = rows.select(F.lit(name).alias("model"), "split", "metric", "value")
            out = rows if out is None else out.unionByName(rows)
        result = _stored(spark, out, "model-metrics")
        return result if with_model else result.drop("model")
    finally:
        for feats in encoded.values():
            feats.release()
        prepared.release()


def _forest(f: ml.Featurized):
    return ml.random_forest(categories=f.categories)


FOREST = ("random_forest", "index", _forest, "weighted", CLASSIFIER_METRIC_SPLITS)
LOGISTIC = ("logistic", "onehot", lambda f: ml.logistic(), "weighted", CLASSIFIER_METRIC_SPLITS)
PERCEPTRON = ("mlp", "onehot", lambda f: ml.perceptron(f.width), "binary", ALL_SPLITS)
GBT_FULL = ("gbt_full", "index", lambda f: ml.boosted_trees("full", categories=f.categories), "regression", CLASSIFIER_METRIC_SPLITS)
GBT_COMPACT = ("gbt_compact", "onehot", lambda f: ml.boosted_trees("compact"), "regression", ALL_SPLITS)
TREE = ("decision_tree", "index", lambda f: ml.regression_tree(categories=f.categories), "regression", CLASSIFIER_METRIC_SPLITS)

# Models that go over their training rows a hundred times or so, or hold much for each.
MANY_PASSES = {"random_forest", "mlp", "gbt_full", "gbt_compact"}


def random_forest_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    return _run_models(spark, input_dir, "full", [FOREST], with_model=False)


def delay_classifier_without_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """The random forest without the complexity score, which leaks the label."""
    return _run_models(spark, input_dir, "full", [FOREST], drop_leaky=True, with_model=False)


def logistic_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    return _run_models(spark, input_dir, "full", [LOGISTIC], with_model=False)


def mlp_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    return _run_models(spark, input_dir, "compact", [PERCEPTRON], with_model=False)


def gbt_regressor_full(spark: SparkSession, input_dir: str) -> DataFrame:
    return _run_models(spark, input_dir, "full", [GBT_FULL], with_model=False)


def gbt_regressor_compact(spark: SparkSession, input_dir: str) -> DataFrame:
    return _run_models(spark, input_dir, "compact", [GBT_COMPACT], with_model=False)


def decision_tree_regressor(spark: SparkSession, input_dir: str) -> DataFrame:
    return _run_models(spark, input_dir, "full", [TREE], with_model=False)


def score_flights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test-split flights scored by a regression tree on the full features: actual and predicted delay."""
    prepared = ml.prepare(_table(spark, input_dir, "full"), "full")
    feats = ml.featurize(prepared, "index")
    try:
        model = ml.fit(feats, ml.regression_tree(categories=feats.categories))
        scored = ml.score(feats, model, ("test",)).select(
            "flight_id", "split", F.col(fx.TARGET).alias("actual"), F.col("prediction").alias("predicted"))
        return _stored(spark, scored, "scores")
    finally:
        feats.release()
        prepared.release()


def delay_models_forest_and_boosting(spark: SparkSession, input_dir: str) -> DataFrame:
    return _run_models(spark, input_dir, "full", [FOREST, GBT_FULL])


def delay_models_perceptron_and_boosting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Perceptron and boosted trees on scaled compact features; the test confusion matrix is stored too."""
    return _run_models(spark, input_dir, "compact", [PERCEPTRON, GBT_COMPACT],
                       confusion_dir=new_run_dir(spark, "confusion"))


def delay_models_logistic_and_tree(spark: SparkSession, input_dir: str) -> DataFrame:
    return _run_models(spark, input_dir, "full", [LOGISTIC, TREE])


def forecast_next_year_delays(spark: SparkSession, input_dir: str, year: int = 2022) -> DataFrame:
    """How likely each flight of ``year`` is to leave over 15 minutes late, from earlier years' flights."""
    return forecast_late_departures(flight_records(spark, input_dir), year)
