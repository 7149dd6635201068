"""Mixing sources to target weights with balanced sampling (the cube method).

Each source gets a target number of words.  Every document of the source
then has the same expected number of copies: a whole part, taken for certain,
and a fraction.  The fractions are settled to 0 or 1 by moving three at a time
along the direction that changes neither the number of documents nor the
number of words, until one of the three is settled.  So each block of
documents keeps both totals until two documents are left open.  They land by
chance, and what that changes in the number of words is made good with a few
documents of the block that have the missing size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.line_cleaning import split_words
from contrail.llm.shared import store

WEIGHTS = (5, 2, 1)  # repeating over the sources in order of their names, null last
TOTAL_SHARE = 1.5  # words to take, as a share of all words
MAX_COPIES = 2
BLOCK_DOCS = 2000
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_docs``, ``source_size`` and ``target`` for rows of ``source`` and ``size``.

    Targets share ``total_share`` of all words by weight, but stop at
    ``max_copies`` times a source's words; what is over goes to the others.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("source_docs"), F.sum("size").alias("source_size"))
    ranked = totals.sort(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(lambda x: (*x[0], weights[x[1] % len(weights)]))
    table = store(sizes.sparkSession.createDataFrame(ranked, "source string, source_docs long, source_size long, weight int"), "sources")
    most = max_copies * F.col("source_size")
    words = table.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    per_weight, full = 0.0, None
    while True:
        over = F.col("weight") * F.lit(per_weight) > most
        taken, open_weight, now_full = table.agg(
            F.sum(F.when(over, most).otherwise(0)), F.sum(F.when(over, 0).otherwise(F.col("weight"))), F.sum(over.cast("long"))).first()
        if now_full == full or not open_weight:
            break
        per_weight, full = (total_share * words - taken) / open_weight, now_full
    target = F.least(F.col("weight") * F.lit(per_weight), most.cast("double"))
    return table.select("source", "source_docs", "source_size", target.alias("target"))


def settle(size: np.ndarray, share: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Whether to take each document, so that the shares' totals of documents and words stay."""
    size, share, expected = size.tolist(), share.tolist(), float(size @ share)
    held: list[int] = []
    for i, chance in enumerate(draw.tolist()):
        if not 0 < share[i] < 1:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(step):
            step = (1, -1, 0)
        up = min(((1 - share[k]) / s if s > 0 else -share[k] / s) for k, s in zip(held, step) if s)
        down = min((share[k] / s if s > 0 else (share[k] - 1) / s) for k, s in zip(held, step) if s)
        move = up if chance * (up + down) < down else -down
        for k, s in zip(held, step):
            share[k] += move * s
            share[k] = 0.0 if share[k] < 1e-9 else 1.0 if share[k] > 1 - 1e-9 else share[k]
        held = [k for k in held if 0 < share[k] < 1]
    for k in held:
        share[k] = float(draw[k] < share[k])
    return _make_good(np.array(size), np.array(share) > 0.5, expected)


def _make_good(size: np.ndarray, taken: np.ndarray, expected: float) -> np.ndarray:
    """Swap single documents in or out while that brings the number of words nearer to ``expected``."""
    while True:
        missing = expected - float(size[taken].sum())
        miss = np.where(taken == (missing < 0), np.abs(abs(missing) - size), np.inf)
        best = int(miss.argmin())
        if not miss[best] < abs(missing):
            return taken
        taken[best] = ~taken[best]


def mix_sources(docs: DataFrame) -> DataFrame:
    """How much of every document a mix by source weights takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``copies`` (0 to 2) and ``taken`` (words).
    A null text has size 0; a null source is a source of its own.  Empty
    sources get the target 0.  Repeated rows are drawn one by one.  The draw
    hangs on ids and sizes only, so a rerun gives the same mix.
    """
    sizes = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              F.coalesce(F.size(split_words(F.col("text"))), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = store(source_targets(sizes).withColumnRenamed("source", "name"), "targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", expected.alias("expected"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("source_docs") / BLOCK_DOCS)).alias("block"))

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        whole, share = np.divmod(group["expected"].to_numpy(), 1)
        chance = np.random.default_rng([SEED, len(group), int(group["doc_id"].iloc[0]) & (2**63 - 1)]).random(len(group))
        taken = settle(group["size"].to_numpy(), share, chance)
        return group.assign(copies=whole.astype(int) + taken).drop(columns=["expected", "block"])

    drawn = rows.groupBy("source", "block").applyInPandas(
        draw, "doc_id long, source string, size long, source_size long, target double, copies int")
    return drawn.withColumn("taken", F.col("copies") * F.col("size"))
