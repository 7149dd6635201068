"""Profiles on small hand-built tables, with odd rows."""

import math
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contrail.operators import profiling as p


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v), 7.0, None) for v in range(5)], "a double, k double, e double")
    h = {(r["column_name"], r["bin"]): r for r in p.numeric_histogram(df, ["a", "k", "e"], bins=2).collect()}
    assert h[("a", 1)]["count"] == 2 and h[("a", 2)]["count"] == 3
    assert h[("a", 1)]["lower"] == 0.0 and h[("a", 2)]["upper"] == 4.0
    assert h[("k", 1)]["count"] == 5 and h[("k", 1)]["lower"] == h[("k", 1)]["upper"] == 7.0
    assert ("k", 2) not in h and not any(k[0] == "e" for k in h)


def test_histogram_keeps_empty_bins_and_sums(spark):
    vals = [0.0, 0.0, 10.0, None, 9.999, 5.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = p.numeric_histogram(df, ["x"], bins=4).collect()
    assert [r["bin"] for r in sorted(rows, key=lambda r: r["bin"])] == [1, 2, 3, 4]
    assert sum(r["count"] for r in rows) == 5
    for r in rows:
        assert r["lower"] <= r["upper"]


def test_correlation_pairwise_nulls_and_constant(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.1, 5.0), (4.0, None, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, k double")
    m = {(r["column_a"], r["column_b"]): r["corr"] for r in p.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert len(m) == 9
    assert m[("a", "a")] == 1.0 and m[("k", "k")] is None and m[("a", "k")] is None
    assert m[("a", "b")] == m[("b", "a")]
    xs, ys = [1.0, 2.0, 3.0], [2.0, 4.0, 6.1]
    mx, my = sum(xs) / 3, sum(ys) / 3
    r = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(
        sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert abs(m[("a", "b")] - r) < 1e-12


def test_quantiles_exact_and_approximate(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)] + [(None,)], "x double")
    exact = {r["prob"]: r["value"] for r in p.exact_quantiles(df, ["x"], [0.25, 0.5, 0.99]).collect()}
    assert exact == {0.25: 25.0, 0.5: 50.0, 0.99: 99.0}
    approx = {r["prob"]: r["value"] for r in p.approx_quantiles(df, ["x"], [0.5], 0.01).collect()}
    assert abs(approx[0.5] - 50.0) <= 1.0
    empty = spark.createDataFrame([(None, 1.0), (None, 1.0), (None, 3.0)], "e double, t double")
    got = {(r["column_name"], r["prob"]): r["value"] for r in p.exact_quantiles(empty, ["e", "t"], [0.5, 0.67]).collect()}
    assert got == {("e", 0.5): None, ("e", 0.67): None, ("t", 0.5): 1.0, ("t", 0.67): 3.0}


def test_duplicates_nulls_compare_equal(spark):
    rows = [("a", None, 1), ("a", None, 1), ("a", None, 2), ("b", 1.0, 3)]
    df = spark.createDataFrame(rows, "k string, v double, t int")
    r = p.duplicate_counts(df, ["k"]).collect()[0]
    assert r["exact_duplicate_rows"] == 1 and r["duplicate_flight_keys"] == 2
    top = p.top_duplicate_groups(df, ["k", "t"], k=5).collect()
    assert [(x["k"], x["t"], x["count"]) for x in top] == [("a", 1, 2)]


def test_null_profile_counts_nulls_not_empty_strings(spark):
    df = spark.createDataFrame([("", None), (None, 1.0), ("x", 2.0)], "s string, d double")
    got = {r["column_name"]: (r["missing_count"], r["missing_pct"]) for r in p.null_profile(df).collect()}
    assert got == {"s": (1, 33.33), "d": (1, 33.33)}


def test_seeded_sample_is_repeatable(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    a = sorted(r[0] for r in p.seeded_sample(df.repartition(9), 0.8, 42, ["k"]).collect())
    b = sorted(r[0] for r in p.seeded_sample(df.coalesce(1), 0.8, 42, ["k"]).collect())
    c = sorted(r[0] for r in p.seeded_sample(df, 0.8, 43, ["k"]).collect())
    assert a == b and a != c
    assert abs(len(a) - 4000) <= 4 * math.sqrt(5000 * 0.8 * 0.2)


@pytest.mark.parametrize("ranges", [2, 7, 200])
def test_exact_quantiles_of_skewed_columns(spark, ranges):
    rows = [(float(i * i % 997) if i % 4 else 5.0, None if i % 9 else -float(i), None) for i in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    probs = [0.0001, 0.25, 0.5, 0.9, 0.95, 1.0]
    found = {(r[0], r[1]): r[2] for r in p.exact_quantiles(df, ["a", "b", "c"], probs, ranges).collect()}
    for i, c in enumerate("abc"):
        values = sorted(r[i] for r in rows if r[i] is not None)
        for prob in probs:
            want = values[math.ceil(Decimal(str(prob)) * len(values)) - 1] if values else None
            assert found[c, prob] == want, (c, prob)


def test_numeric_summary_equals_plain_statistics(spark):
    rows = [(float(i % 101), None if i % 3 else i / 7, 4.0) for i in range(1001)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    found = {r["column_name"]: r for r in p.numeric_summary(df, ["a", "b", "c"]).collect()}
    for i, c in enumerate("abc"):
        values, r = [x[i] for x in rows if x[i] is not None], found[c]
        assert r["mean"] == pytest.approx(statistics.mean(values)) and r["std"] == pytest.approx(statistics.stdev(values))
        assert (r["median"], r["min"], r["max"]) == (statistics.median_low(values), min(values), max(values))
