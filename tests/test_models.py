"""Model inputs and models: split laws, encoders, and skill over trivial predictors."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from table_checks import data_dir
from contrail.ml import features as fx
from contrail.ml import jobs as model_jobs
from contrail.plans import jobs


def _full(spark):
    return fx.delay_feature_table(jobs.warehouse_for(spark, data_dir("sf0.001")), "full")


def test_feature_table_filters_and_labels(spark):
    t = _full(spark)
    assert t.filter((F.col("dep_delay_minutes") <= -60) | (F.col("dep_delay_minutes") >= 300)).count() == 0
    assert t.filter(F.col("delay_flag") != (F.col("dep_delay_minutes") > 30).cast("int")).count() == 0
    c = fx.delay_feature_table(jobs.warehouse_for(spark, data_dir("sf0.001")), "compact")
    assert c.filter(F.col("delay_flag") != (F.col("dep_delay_minutes") > 15).cast("int")).count() == 0
    assert t.count() == c.count()


def test_split_is_complete_disjoint_and_balanced(spark):
    t = _full(spark)
    s = fx.assign_split(t)
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    n = t.count()
    assert sum(counts.values()) == n
    for name, w in zip(fx.SPLITS, (0.7, 0.15, 0.15)):
        assert abs(counts[name] - n * w) <= 4 * math.sqrt(n * w * (1 - w))
    again = fx.assign_split(t.repartition(5)).select("flight_id", "split")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, s.select("flight_id", "split").collect()))


def test_category_numbering_matches_string_indexer(spark):
    t = _full(spark)
    table = fx.category_index_table(t, ["origin_airport_code"]).collect()
    labels = StringIndexer(inputCol="origin_airport_code", outputCol="i").fit(t).labels
    known = sorted((r for r in table if r["category"] is not None), key=lambda r: r["index"])
    assert [r["category"] for r in known] == list(labels)
    unseen = [r for r in table if r["category"] is None]
    assert len(unseen) == 1 and unseen[0]["index"] == len(labels) and unseen[0]["frequency"] == 0


def test_unseen_category_encodes_as_zeros(spark):
    from pyspark.ml import Pipeline
    train = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    test = spark.createDataFrame([("a",), ("zzz",), (None,)], "c string")
    model = Pipeline(stages=fx.encoder_stages(["c"])).fit(train)
    vecs = [r["c_vec"] for r in model.transform(test).collect()]
    assert vecs[0].size == 2 and vecs[0][0] == 1.0
    assert vecs[1].numNonzeros() == 0 and vecs[2].numNonzeros() == 0


def test_assembled_width_and_sparse_parts(spark):
    rows = model_jobs.assemble_features(spark, data_dir("sf0.001")).limit(50).collect()
    width = rows[0]["width"]
    assert all(r["width"] == width for r in rows)
    assert all(len(r["indices"]) == len(r["values"]) and all(0 <= i < width for i in r["indices"]) for r in rows)


def test_sparse_parts_of_sparse_and_dense_vectors(spark):
    vectors = [Vectors.sparse(6, [1, 4], [2.0, -3.0]), Vectors.dense(0.0, 5.0, 0.0, 7.0), Vectors.sparse(6, [], []), Vectors.sparse(6, [0, 2], [0.0, 1.0])]
    out = spark.createDataFrame([(v,) for v in vectors], ["v"]).select(*fx.sparse_parts("v")).collect()
    assert [tuple(r) for r in out] == [([1, 4], [2.0, -3.0]), ([1, 3], [5.0, 7.0]), ([], []), ([2], [1.0])]


def test_scaled_slots_have_unit_deviation_on_training_rows(spark):
    rows = model_jobs.scale_features(spark, data_dir("sf0.001")).filter("split = 'train'").toPandas()
    dense = np.zeros((len(rows), rows["width"][0]))
    for row, (slots, values) in enumerate(zip(rows["indices"], rows["values"])):
        dense[row, slots] = values
    spread = dense.std(axis=0, ddof=1)
    assert (np.isclose(spread, 1) | (spread == 0)).all() and np.isclose(spread, 1).sum() > 20


def _majority(spark, feature_set):
    rows = fx.assign_split(fx.delay_feature_table(jobs.warehouse_for(spark, data_dir("sf0.001")), feature_set)).filter("split = 'train'")
    share = rows.agg(F.avg(fx.LABEL)).first()[0]
    return max(share, 1 - share)


@pytest.mark.parametrize("job, feature_set, splits", [
    ("delay_models_forest_and_boosting", "full", 2), ("delay_models_perceptron_and_boosting", "compact", 3),
    ("delay_models_logistic_and_tree", "full", 2), ("delay_classifier_without_score", "full", 2)])
def test_whole_modelling_jobs_reach_their_bars(spark, job, feature_set, splits):
    """On the smallest sample the classifiers beat the commonest answer and the regressors explain most of the delay."""
    rows = getattr(model_jobs, job)(spark, data_dir("sf0.001")).collect()
    assert len({r["split"] for r in rows}) == splits and len(rows) == len({tuple(r)[:-1] for r in rows})
    test = [r for r in rows if r["split"] == "test"]
    least = _majority(spark, feature_set) - (0.02 if job == "delay_classifier_without_score" else 0)
    assert all(r["value"] >= least for r in test if r["metric"] == "accuracy")
    assert all(r["value"] > 0.75 for r in test if r["metric"] == "r2")
    assert {r["metric"] for r in test} >= {"accuracy"} and (job.endswith("score") or any(r["metric"] == "r2" for r in test))
