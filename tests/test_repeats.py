"""Repeated records against a plain count, also when the bit table is far too small for them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from contrail.operators import repeats

SCHEMA = "a string, b double, `c d` int"


@pytest.fixture
def rows():
    some = [(f"x{i % 40}", None if i % 3 else float(i % 7), i % 2) for i in range(300)]
    return some + [(f"y{i}", 0.0, None) for i in range(500)] + [(None, None, None)] * 3 + [("", None, None)]


@pytest.mark.parametrize("words", [1 << 20, 3])
def test_groups_and_copy_numbers_equal_a_plain_count(spark, monkeypatch, rows, words):
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    df, count = spark.createDataFrame(rows, SCHEMA).repartition(7), Counter(rows)
    found = {tuple(r)[:3]: r[repeats.COPIES] for r in repeats.repeated_groups(df, df.columns).collect()}
    assert found == {r: n for r, n in count.items() if n > 1}
    numbered = Counter(tuple(r) for r in repeats.number_copies(df).collect())
    assert numbered == Counter((*r, i + 1) for r, n in count.items() for i in range(n))


def test_unique_records_are_not_shuffled(spark, tmp_path):
    spark.createDataFrame([(i, str(i)) for i in range(5000)] + [(1, "1")], "id long, text string").write.parquet(str(tmp_path / "t"))
    numbered = repeats.number_copies(spark.read.parquet(str(tmp_path / "t")))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    once = plan.split("Union")[1].split("HashAggregate(keys=[id")[0]
    assert numbered.count() == 5001 and numbered.filter(F.col("copy") == 2).count() == 1
    assert "hashpartitioning(id" not in once


def test_few_rows_without_repeats_are_set_apart(spark):
    """Only rows whose key occurs again, or in the other table, go on to be compared whole."""
    rows = spark.range(2000).selectExpr("if(id < 1990, id, id - 1990) AS k", "if(id % 7 = 0, null, 'a') AS t", "id AS value")
    once, again = repeats.split_repeated(rows, ["k"], repeats.hash_counts(rows, ["k"]))
    assert once.count() + again.count() == 2000
    assert {r["k"] for r in again.collect()} >= set(range(10)) and again.count() < 40
    others = spark.range(5).selectExpr("id AS k", "if(id % 7 = 0, null, 'a') AS t")
    found = repeats.possible_matches(rows, others, ["k", "t"])
    assert {r["value"] for r in found.collect()} >= set(range(5)) and found.count() < 40
