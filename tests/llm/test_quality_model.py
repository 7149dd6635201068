"""The quality model: gradients against small differences, measures against a plain count, accuracy on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import quality_model as quality

TEXTS = "doc_id long, text string, score string"


def prose(seed, n=120):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 8))) for _ in range(n)).capitalize() + "."


def test_passages_and_repeated_words_equal_a_plain_count():
    texts = ["", " \n ", "one", " \n go go go stop", prose(1, 230), "é é x 中文 中文"]
    measures, n = quality.encode(texts)
    assert (measures == np.concatenate([quality.encode([t])[0] for t in texts])).all()  # whatever else is in the batch
    assert n.tolist() == [1, 1, 1, 1, 5, 1] and not measures[:2].any()
    at, width = np.r_[0, n.cumsum()], len(quality.KINDS) ** 2
    for text, first in zip(texts, at):
        words = text.encode().split()
        for k in range(0, len(words), quality.PASSAGE_WORDS):
            part, row = words[k:k + quality.PASSAGE_WORDS], measures[first + k // quality.PASSAGE_WORDS]
            assert row[width] == pytest.approx(sum(a == b for a, b in zip(part, part[1:])) / len(part))
            assert row[width + 1] == pytest.approx(len(set(part)) / len(part))


def test_gradient_equals_small_differences():
    rng = np.random.default_rng(1)
    x, sizes, labels = rng.standard_normal((11, 9)), np.array([4, 1, 6]), np.array([1.0, 0.0, 0.0])
    model = quality.AttentionModel(np.zeros(9), np.ones(9), rng)
    model.weights = {k: v.astype(float) + 0.3 * rng.standard_normal(v.shape) for k, v in model.weights.items()}

    def loss():
        score = model.forward(x, sizes)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, g in model.gradient(x, sizes, labels).items():
        weights = model.weights[name]
        for place in list(np.ndindex(weights.shape))[::7]:
            was = weights[place]
            weights[place] = was + 1e-5
            up = loss()
            weights[place] = was - 1e-5
            slope = (up - loss()) / 2e-5
            weights[place] = was
            assert g[place] == pytest.approx(slope, abs=1e-7), name


def test_one_bad_part_of_a_document_is_found_in_held_out_rows(spark):
    # Made-up prose; every third text holds a menu in one of its passages.
    rows = []
    for i in range(400):
        menu = " | ".join(prose(1000 + i, 30).split())
        rows.append((i, f"{prose(i)} {menu if i % 3 == 0 else prose(2000 + i, 30)} {prose(3000 + i)}", "clash"))
    odd = [(900, None, ""), (901, "", ""), (902, "x" * 300_000, ""), (0, rows[0][1], ""), (None, "no id", "")]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(0, 0), (5, None), (7777, 1)], "doc_id long, label int")
    found = quality.score_quality(spark.createDataFrame(rows + odd, TEXTS), labels, F.col("doc_id") % 4 == 2).toPandas()
    assert len(found) == 405 and found["score"].between(0, 1).all() and ((found["score"] >= 0.7) == found["predicted"]).all()
    held = found[found["held_out"] & (found["doc_id"] < 400)]
    assert len(held) == 100 and (held["predicted"] == (held["doc_id"] % 3 != 0)).mean() >= 0.97


def test_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, label int")
    scores = quality.score_quality(spark.createDataFrame([(1, "text", "")], TEXTS), labels, F.lit(False)).collect()
    assert [(r["score"], r["predicted"]) for r in scores] == [(0.5, 0)]
    assert quality.score_quality(spark.createDataFrame([], TEXTS), labels, F.lit(False)).count() == 0
