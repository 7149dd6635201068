"""Near-duplicate vectors by E8 lattice hashing.

Each hash table projects the unit vectors to eight dimensions at random and
takes the nearest point of the E8 lattice as the cell.  The nearest point of
the lattice's other half is probed as well, so a pair that a cell border parts
still meets.  Vectors that share a cell are compared by cosine in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import connected_components, store, whole_groups

MIN_COSINE = 0.95
TABLES = 8
CELL_SIZE = 1.1  # lattice unit, in standard deviations of a projected unit vector times the root of the dimension
BLOCK = 2000
SEED = 29


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even coordinate sum (the lattice D8)."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def cells_of(vectors: np.ndarray, tables: int = TABLES, cell_size: float = CELL_SIZE) -> np.ndarray:
    """For each unit vector, the hashed cells of both lattice halves in every table."""
    rng = np.random.default_rng([SEED, vectors.shape[1]])
    mix = rng.integers(-2**62, 2**62, 8) | 1
    out = np.empty((len(vectors), 2 * tables), np.int64)
    for t in range(tables):
        x = vectors @ rng.standard_normal((vectors.shape[1], 8)) / cell_size + rng.random(8)
        for half in (0, 1):
            point = 2 * nearest_even(x - half / 2) + half
            out[:, 2 * t + half] = (point.astype(np.int64) * mix).sum(1) * 2 * tables + 2 * t + half
    return out


def unit_vectors(column: pd.Series) -> np.ndarray:
    v = np.stack(column.to_list()).astype(float)
    v /= np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def compare(frame: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each member of each cell's block: how many vectors it links to, and another member that it is joined to.

    ``frame`` holds whole blocks, one after the other.  Members of a block's
    first part meet those of its second, or each other where there is one
    part.  A pair that shares several cells counts in the first of them only.
    """
    cell, low, high, own, ids, copies = (frame[c].to_numpy() for c in ("cell", "low", "high", "own", "id", "copies"))
    vectors, cells = unit_vectors(frame["vector"]), np.stack(frame["cells"].to_list())
    place = (cells == cell[:, None]).argmax(1)
    linked, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    edges = np.flatnonzero((cell[1:] != cell[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
    for start, end in zip([0, *edges], [*edges, len(ids)]):
        if low[start] == high[start]:
            block = vectors[start:end]
            a, b = np.nonzero(np.triu(block @ block.T >= min_cosine, 1))
            a, b = a + start, b + start
        else:
            first_part = own[start:end] == low[start]
            left, right = start + np.flatnonzero(first_part), start + np.flatnonzero(~first_part)
            a, b = np.nonzero(vectors[left] @ vectors[right].T >= min_cosine)
            a, b = left[a], right[b]
        if not len(a):
            continue
        first = np.ones(len(a), bool)
        for earlier in range(place[start]):
            first &= cells[a, earlier] != cells[b, earlier]
        for x, y in ((a[first], b[first]), (b[first], a[first])):
            linked[start:end] += np.bincount(x - start, copies[y], end - start).astype(np.int64)
        while (label[a] != label[b]).any():
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
    keep = (linked > 0) | (label != np.arange(len(ids)))
    return pd.DataFrame({"id": ids[keep], "linked": linked[keep], "joined": ids[label[keep]]})


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows found with a cosine of ``min_cosine`` or
    more; ``component_id`` is the smallest id reachable over such links.  Null
    or zero vectors and those with null or non-finite components link with
    nothing.  Equal vectors are linked without comparing them.  All vectors
    have the same length.  A cell of any size is compared in blocks, each a
    task's share of the work.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    size = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x))
    usable = F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))
    distinct = rows.filter(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = cells_of(unit_vectors(batch.column("vector").to_pandas()), tables)
                yield pa.record_batch([*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))], names=["vector", "id", "copies", "cells"])

    indexed = store(distinct.mapInArrow(index, "vector array<double>, id long, copies long, cells array<long>"), "cells")
    places = indexed.select("id", F.explode("cells").alias("cell"))
    shared = places.groupBy("cell").agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / BLOCK)
    met = places.join(shared, "cell").select("id", "cell", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("own")).select(
        "id", "cell", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    blocks = met.join(indexed, "id").select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                                            "own", "id", "copies", "vector", "cells")
    keys = ["cell", "low", "high"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            yield compare(frame, min_cosine)

    found = store(blocks.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "id long, linked long, joined long"), "linked")
    groups = connected_components(found.filter("id != joined").select(F.col("id").alias("a"), F.col("joined").alias("b")))
    counts = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    summary = store(indexed.select("id", "vector", "copies").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
                    .select("vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "vector-groups")
    usable_rows = rows.filter(usable).join(summary, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable_rows.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
