"""Every pipeline stage on rows made up for the test, null, empty and repeated ones among them."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=90):
    r = random.Random(seed)
    return " ".join("".join(r.choice("bcdfglmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    out = [(i, prose(i), "en", f"s{i % 3}", 0) for i in range(30)]
    out += [(100, out[0][1], "en", "s1", 0), (101, prose(101) + " Write to jo.doe@mail.example today.", None, None, None)]
    return out + [(102, None, "en", "s0", None), (103, "", "en", "s0", 0), (104, "Home | News | Shop " * 40, "en", "s2", 0)] + [out[5]] * 2


def test_stages_keep_clean_documents_and_apply_their_decisions(spark, rows, tmp_path):
    docs, seen = spark.createDataFrame(rows, SCHEMA), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        seen[name] = docs.collect()
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")], name
    rules, near, private, *_, packed = seen.values()
    assert {r["doc_id"] for r in rules} == {*range(30), 100, 101}
    assert {r["doc_id"] for r in near} == {*range(30), 101}
    assert not any("jo.doe@" in r["text"] for r in private) and len(private) == len(near)
    assert packed


def test_empty_tables_pass_every_stage(spark, tmp_path):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0, name
