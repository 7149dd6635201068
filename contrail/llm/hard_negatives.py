"""Hard negatives for contrastive training, mined exactly.

Anchors that point the same way form a cluster.  For each cluster the
candidates of a block are sorted once by the largest inner product that any
member can reach with them, from the angle to the cluster's centre less the
cluster's width.  Every member walks that list and stops as soon as no later
candidate can enter its result.

The anchors are taken in rounds of bounded size.  Each round is sent to every
task, and the tasks go over all rows, block by block, so memory doesn't grow
with the table and no row is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.shared import store

ROUND_ANCHORS = 16_384
CLUSTER_ANCHORS = 256
STEP = 1024
NEVER = np.inf


@dataclass
class Cluster:
    """Anchors that point nearly the same way, their common centre, and the widest angle to it."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    width: float


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(length > 0, length, 1)[:, None], length


def cluster_anchors(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, size: int = CLUSTER_ANCHORS) -> list[Cluster]:
    """Clusters of at most ``size`` anchors, by a few turns of k-means on their directions."""
    unit, _ = _directions(vectors)
    centres = unit[:: size // 2]
    for _ in range(4):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where(np.any(sums, axis=1)[:, None], _directions(sums)[0], centres)
    out = []
    for group in np.split(order := nearest.argsort(kind="stable"), np.flatnonzero(np.diff(nearest[order])) + 1):
        for at in range(0, len(group), size):
            part = group[at:at + size]
            centre = _directions(unit[part].sum(0, keepdims=True))[0][0]
            out.append(Cluster(ids[part], labels[part], vectors[part], centre, float(np.arccos(np.clip(unit[part] @ centre, -1, 1)).max())))
    return out


class Best:
    """The ``k`` best rows of each slot so far: higher scores first, ties by smaller id."""

    def __init__(self, slots: int, k: int):
        self.k, self.floor = k, np.full(slots, -np.inf)  # what a row must reach to enter
        self.slot, self.score, self.id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add scores of some rows for some slots; minus infinity where a row is no candidate."""
        if scores.shape[1] > self.k:  # rows that a slot's own k best already shut out
            scores = np.where(scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None], scores, -np.inf)
        at, row = np.nonzero((scores >= self.floor[slots][:, None]) & (scores > -np.inf))
        slot, score, i = np.r_[self.slot, slots[at]], np.r_[self.score, scores[at, row]], np.r_[self.id, ids[row]]
        order = np.lexsort((i, -score, slot))
        slot, score, i = slot[order], score[order], i[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        self.slot, self.score, self.id = (x[rank < self.k] for x in (slot, score, i))
        last = rank == self.k - 1
        self.floor[slot[last]] = score[last]


class Block:
    """A bounded number of candidates, ready to be sorted for any cluster."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.unit, self.length = _directions(vectors)

    def walk(self, cluster: Cluster, needed, take) -> None:
        """Show each member the candidates, most promising first, until none that is left can reach what it needs.

        ``needed()`` is the least score of use to each member; ``take(members, rows, scores)`` gets what they see.
        """
        angle = np.arccos(np.clip(self.unit @ cluster.centre, -1, 1))
        reach = self.length * np.cos(np.maximum(angle - cluster.width, 0))
        order = np.argsort(-reach, kind="stable")
        length = np.linalg.norm(cluster.vectors, axis=1)
        members = np.arange(len(length))
        for at in range(0, len(order), STEP):
            most = length[members] * reach[order[at]]
            members = members[most + 1e-6 * np.abs(most) + 1e-3 >= needed()[members]]  # allows for rounding
            if not len(members):
                return
            rows = order[at:at + STEP]
            take(members, rows, cluster.vectors[members] @ self.vectors[rows].T)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    for batch in batches:
        if batch.num_rows:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            vectors = np.zeros((len(sizes), width))
            vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            yield Block(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), vectors)


def _positives(clusters: list[Cluster], block_of, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(len(c.ids), k) for c in clusters.value]
        for block in block_of(batches):
            for cluster, best in zip(clusters.value, found):
                def take(members, rows, scores):
                    fits = (cluster.labels[members, None] == block.labels[rows]) & (cluster.ids[members, None] != block.ids[rows])
                    best.add(members, np.where(fits, scores, -np.inf), block.ids[rows])
                block.walk(cluster, lambda: best.floor, take)
        for cluster, best in zip(clusters.value, found):
            yield pa.record_batch([pa.array(cluster.ids[best.slot]), pa.array(best.id), pa.array(best.score)], names=["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(clusters, block_of, k: int, low: int, high: int):
    """Each member has a slot per positive; its score must lie in that slot's band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(p.size, k) for _, _, p in clusters.value]
        for block in block_of(batches):
            for (cluster, _, positive), best in zip(clusters.value, found):
                slots = np.arange(positive.size).reshape(positive.shape)
                least = np.where(positive >= 0, low * positive, NEVER)  # a negative score has no band below it

                def needed():
                    return np.maximum(best.floor[slots] * 100, least).min(1) / 100

                def take(members, rows, scores):
                    other = cluster.labels[members, None] != block.labels[rows]
                    for j in range(positive.shape[1]):
                        fits = other & (100 * scores >= least[members, j, None]) & (100 * scores <= high * positive[members, j, None])
                        best.add(slots[members, j], np.where(fits, scores, -np.inf), block.ids[rows])
                block.walk(cluster, needed, take)
        for (cluster, positive_ids, positive), best in zip(clusters.value, found):
            member = best.slot // positive.shape[1]
            yield pa.record_batch([pa.array(x) for x in (cluster.ids[member], positive_ids.ravel()[best.slot], positive.ravel()[best.slot], best.id, best.score)],
                                  names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def _first(df: DataFrame, groups: list[str], score: str, row_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.col(score).desc(), row_id)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the nearest rows of other labels that aren't too near.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; components are
    multiplied by ``scale`` and rounded down, so that scores (inner products)
    are whole numbers and come out alike everywhere, as far as a double holds
    them exactly.  An anchor's positives are the ``positives`` other rows of
    its label with the highest scores.  Negatives are the first ``negatives``
    rows of other labels that score between ``low`` and ``high`` percent of
    the positive.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or
    vector, or with a component that is null or not finite, take no part.  Of
    rows that share an id, the one with the smallest label and then the smallest vector counts.
    Shorter vectors are filled up with zeros.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(sound).select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("is_anchor"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select("vec_id", "is_anchor", "row.label", "row.vector"))
    rows = store(rows, "vectors")
    size = rows.agg(F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width, rounds = size["width"] or 0, -(-size["anchors"] // ROUND_ANCHORS)
    candidates = rows.select("vec_id", "label", "vector")

    def block_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        return _blocks(batches, width)

    found = None
    for turn in range(rounds):
        part = rows.filter(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn)).orderBy("vec_id").select("vec_id", "label", "vector").toArrow()
        anchors = next(_blocks(iter(part.combine_chunks().to_batches(max_chunksize=None)), width), None)
        if anchors is None:
            continue
        clusters = cluster_anchors(anchors.ids, anchors.labels, anchors.vectors)
        near = _first(candidates.mapInArrow(_positives(spark.sparkContext.broadcast(clusters), block_of, positives), "anchor_id long, positive_id long, positive_score double"),
                      ["anchor_id"], "positive_score", "positive_id", positives).toPandas()
        ids, scores = np.zeros((len(anchors.ids), positives), np.int64), np.full((len(anchors.ids), positives), -1.0)
        place = np.searchsorted(anchors.ids, near["anchor_id"]), near["rank"].to_numpy() - 1
        ids[place], scores[place] = near["positive_id"], near["positive_score"]
        at = [np.searchsorted(anchors.ids, c.ids) for c in clusters]
        banded = spark.sparkContext.broadcast([(c, ids[i], scores[i]) for c, i in zip(clusters, at)])
        made = candidates.mapInArrow(_negatives(banded, block_of, negatives, low, high),
                                     "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double")
        made = store(_first(made, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
            "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"), F.col("negative_score").cast("long").alias("negative_score")), "hard-negatives")
        found = made if found is None else found.unionByName(made)
    return found if found is not None else spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
