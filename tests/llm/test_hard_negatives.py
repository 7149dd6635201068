"""Hard negatives against a comparison of all rows, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, positives=5, negatives=10):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (v, label) in whole.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in whole.items() if i != a)
        for s, p in [(s, i) for s, i in scored if whole[i][1] == label][:positives]:
            fits = [(t, i) for t, i in scored if whole[i][1] != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out |= {(a, p, n + 1, i, -s, -t) for n, (t, i) in enumerate(fits)}
    return out


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ROUND_ANCHORS", 40)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((6, 8))
    x = (centres[rng.integers(0, 6, 900)] + spread * rng.standard_normal((900, 8))).astype(np.float32)
    x[100:400] = x[100]  # one very common vector, among anchors too
    x[500], x[510] = 0, -x[100]
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "clash") for i, v in enumerate(x)]
    rows += [(900, None, 1, ""), (910, [1.0] * 8, None, ""), (920, [float("nan")] * 8, 1, ""), (930, [None] * 8, 1, ""), (940, [float("-inf")] * 8, 1, ""), (950, [1.0] * 8, 77, "")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows + rows[:50], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    want = plain(rows)
    assert len(found) == len(want) > 1000 and set(map(tuple, found)) == want


def test_tables_without_anchors_give_no_rows(spark):
    for rows in ([], [(1, [1.0], 1, "")]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
