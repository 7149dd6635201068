"""Corpus operators against brute force and round trips, on rows made up for the tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import lattice, line_cleaning, mixing, packing, personal_data, shards, simhash, suffixes, tokens
from contrail.session import new_run_dir

SCHEMA = "doc_id long, text string, source string, kept string"


def words(seed, n):
    r = random.Random(seed)
    return [r.choice("abcdefgh") + r.choice("aeiou") + r.choice("lmnrst") + r.choice("aeiou") for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, exact and near copies, a shared passage, and null, empty and repeated texts; ``kept`` clashes with a result column."""
    texts = [" ".join(words(i, 120)) + "." for i in range(12)]
    near = texts[0].split()
    near[60] = "changed"
    shared = " ".join(words(99, 60))
    texts += [texts[0], " ".join(near), f"{texts[1]} {shared} {texts[2]}", f"{texts[3]} {shared.upper()}", None, "", " \n ", "One."]
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)], SCHEMA).cache()


def test_line_measures_equal_a_plain_count(docs):
    for r in line_cleaning.clean_lines(docs).collect():
        w = (r["text"] or "").split()
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        count = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(w), len(covered))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))


def test_failing_lines_go_and_a_filter_on_the_verdict_is_cheap(spark):
    prose = " ".join(words(1, 80)) + "."
    rows = [(1, prose + "\nHome | About | News | Shop | Help", None, ""), (2, "a | b | c | d " * 30, None, "")]
    kept = line_cleaning.clean_lines(spark.createDataFrame(rows, SCHEMA)).filter("kept")
    assert [(r["doc_id"], r["clean_text"]) for r in kept.collect()] == [(1, prose)]


def test_simhash_groups_equal_all_pairs(docs):
    rows = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    bits = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    assert {i: r["component_id"] for i, r in rows.items()} == group and group[12] == 0
    assert bits[16] == bits[17] == bits[18] == 0


def test_dense_fingerprint_group_is_joined(spark):
    values = np.cumsum([0] + [1 << k for k in range(12)], dtype=np.uint64)
    a, b = simhash.join_near(values, 1)
    reached = {int(values[0])}
    for _ in values:
        reached |= {int(x) for p in zip(a, b) if reached & set(map(int, p)) for x in p}
    assert reached == set(map(int, values))


def test_crowded_fingerprints_are_joined_as_all_pairs_would():
    rng = np.random.default_rng(5)
    far = rng.integers(0, 2**32, 1500, dtype=np.uint64)
    near = far[:600] ^ (np.uint64(1) << rng.integers(0, 32, 600, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 32, 600, dtype=np.uint64))
    dense = np.unique(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 32, (3, 900), dtype=np.uint64)))
    bits = np.unique(np.concatenate([far, near, dense]))
    groups = []
    for links in (simhash.join_crowd(bits, 3), simhash.join_near(bits, 3)):
        groups.append(simhash.merged(np.arange(len(bits)), *np.searchsorted(bits, links)))
    assert (groups[0] == groups[1]).all() and 600 < (groups[0] != np.arange(len(bits))).sum() < len(bits) - 600


def test_personal_data_spans_and_repeated_mentions(spark):
    # Addresses and numbers made up for the test.
    text = "Ask a.b@mail.example or +1 (743) 555-3824, 10.0.0.256 or 10.0.0.1; later (743) 555-3824."
    rows = [(0, text, None, "")] + [(i, f"Call +1 (743) 555-{i} please.", None, "") for i in range(1000, 1100)] + [(9, None, None, ""), (10, "", None, "")]
    out = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (out[0]["n_email"], out[0]["n_ip"], out[0]["n_card"], out[0]["n_phone"]) == (1, 1, 0, 1)
    assert out[0]["spans"].count("phone") == 2 and "555" not in out[0]["redacted"]
    assert out[9]["redacted"] is None and out[10]["spans"] == ""


def test_a_clear_mention_labels_all_later_ones():
    # Numbers made up for the test: as many of the shape are part numbers as make it undecided.
    others = [f"Call +1 (743) 555-{i} please." for i in range(1000, 1100)] + [f"Part (212) 444-{i} fits." for i in range(1000, 1300)]
    for repeats in (1, 30, 3000):
        text = "Call +1 (743) 555-3824. " + "Or (743) 555-3824, which is answered by day and by night all year round. " * repeats
        field = personal_data.Field(personal_data.factor_counts([text, *others]))
        assert "555" not in personal_data.redact(text, field.spans(text)[1])
        assert field.spans(others[-1])[1] == []


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == docs.count() and (rows["taken"] <= 2 * rows["size"]).all()
    assert rows.drop_duplicates("source")["target"].sum() == pytest.approx(1.5 * rows["size"].sum())
    size, share = np.arange(1, 2001), np.full(2000, 0.3)
    taken = mixing.settle(size, share, np.random.default_rng(1).random(2000))
    assert abs(size[taken].sum() - 0.3 * size.sum()) < 10 and abs(taken.sum() - 600) < 10


def test_pieces_cover_all_tokens_without_gaps(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, 256).toPandas()
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert (group["offset"].to_numpy() == np.r_[0, group["length"].cumsum()[:-1]]).all() and group["length"].sum() <= 256
    assert set(rows["doc_id"]) == {r["doc_id"] for r in docs.collect()}


def test_ids_equal_those_of_the_plain_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(5)
    parts = ["ab", "Xyz", "é", "12", "'s", ".", ",", "...", "_", "-", " ", "\n", "\t", "\r", "\u00a0", "\u2028", "\x1f", "\0", "😀", "中文", "<|endoftext|>"]
    texts = ["", " ", "\n", "a ", " a", "a\n", "\ta b"] + ["".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(3000)]
    texts += [c * n + "b" for c in ("a", " ", "\n", "=", "é", "中") for n in (3_000, 100_000)] + [" " * 1_500_000 + "b"]
    for special in (True, False):
        plain, encoder = Tokenizer.from_file(path), tokens.ByteEncoder(tokens.read_file(path), special)
        plain.encode_special_tokens = not special
        for text in texts:
            assert encoder.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text[:100]


def test_shards_give_back_every_text(spark, docs):
    from tokenizers import Tokenizer

    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), new_run_dir(spark, "shards")
    index = shards.write_training_order(docs, path, folder, sequence_tokens=64, shard_sequences=16).toPandas().sort_values("slot")
    records = list(shards.read_sequences(folder, 0, 10**6, 64, 16))
    assert len(records) == len(index) and (index["slot"].to_numpy() == np.arange(len(index))).all()
    assert (records[20] == next(shards.read_sequences(folder, 20, 1, 64, 16))).all()
    whole = Tokenizer.from_file(path).encode("One.", add_special_tokens=False).ids
    assert any(whole == r[i:i + len(whole)].tolist() for r in records for i in range(64))
    slots = shards.permute(np.arange(1000), 1000)
    assert sorted(slots) == list(range(1000)) and (shards.permute(slots, 1000, inverse=True) == np.arange(1000)).all()


def test_passages_around_a_frequent_phrase_are_found(spark):
    # In each of eight made-up groups, two documents share 15 rare words and then a phrase that 60 others hold too.
    rows = []
    for g in range(8):
        rare, phrase = words(5000 + g, 15), words(6000 + g, 45)
        for i in range(62):
            own = words(100 * g + i, 60)
            rows.append((100 * g + i, " ".join(own[:30] + rare * (i in (20, 40)) + phrase + own[30:]), None, ""))
    found = suffixes.repeated_passages(spark.createDataFrame(rows, SCHEMA)).filter("n_words >= 60").collect()
    assert {(r["doc_id"], r["other_id"]) for r in found} == {(100 * g + a, 100 * g + b) for g in range(8) for a, b in ((20, 40), (40, 20))}


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((60, 16))
    x[30:50] = x[:20] + 0.05 * rng.standard_normal((20, 16))
    x[55] = x[54]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16)]
    out = {r["vec_id"]: r for r in lattice.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert sum(out[i]["n_links"] == n for i, n in enumerate(links)) >= 58 and len(out) == 63
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i in (60, 61, 62))
