"""Helpers that several corpus operators use: stored intermediates, sorted
groups inside a task, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import new_run_dir

# The six ASCII white-space characters that separate words, as a regex class.
WHITE_SPACE = r"[\x20\x09-\x0D]"


def store(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, with any writer ``options``, under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs no more than its own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of a partition sorted by ``keys`` so that no group is cut in two."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(last) - int(last[::-1].argmin()) if not last.all() else 0
        if start:
            yield pd.concat([*held, frame.iloc[:start]], ignore_index=True)
            held = [frame.iloc[start:]]
        elif held and not (held[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
            yield pd.concat(held, ignore_index=True)
            held = [frame]
        else:
            held.append(frame)
    if held:
        yield pd.concat(held, ignore_index=True)


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest reachable node) for links ``a``, ``b`` between long ids.

    Alternates large-star and small-star steps until the links no longer
    change, which takes about log(longest chain) turns.  Each step is a
    grouping and a join, so a node with many links is never gathered in one
    task.  Nodes without links are absent.
    """
    spark: SparkSession = links.sparkSession
    now = store(_down(links), "links")
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _down(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        hooked = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = store(_down(hooked.unionByName(least.withColumnRenamed("low", "b"))), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _down(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
