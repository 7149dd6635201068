"""Text quality learnt from labels of whole documents.

A document is a bag of passages, and only the bag is labelled.  Every passage
of 50 words is encoded by how its characters follow one another and how its
words repeat, whatever the language.  A gated attention learns which passages
tell the quality of a document; their weighted mean gives its score.

The network is small and is fitted in one task to a bounded sample of the
labelled documents.  Scoring reads every text once, without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tokens import slices

PASSAGE_WORDS = 50
FIT_DOCUMENTS = 8000
HIDDEN, ATTENTION = 24, 12
EPOCHS, BATCH, RATE, DECAY = 25, 128, 3e-3, 1e-4

# Characters by kind: blank, line break, lower case, upper case, digit, beyond ASCII, and signs in groups.
KINDS = [" \t", "\n\r\v\f", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "", ".", ",;:", "!?", "|", "#*$%&<>^~=", "\"'()[]{}", "-_/\\@+"]
MEASURES = len(KINDS) ** 2 + 5


def _kind_of_byte() -> np.ndarray:
    table = np.full(256, len(KINDS) - 1, np.int64)
    table[128:] = 5
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    return table


KIND = _kind_of_byte()
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each passage, and the number of passages of each text; a text without words has one that is all zeros."""
    parts = [t.encode() + b"\n" if t else b"" for t in (t.lstrip(" \t\n\v\f\r") for t in texts)]
    data = np.frombuffer(b"".join(parts), np.uint8)
    blank = BLANK[data]
    first = np.flatnonzero(~blank & np.r_[True, blank[:-1]]) if len(data) else np.empty(0, np.int64)
    ends = np.cumsum([len(p) for p in parts])
    words = np.diff(np.r_[0, np.searchsorted(first, ends)])  # of each text
    n_passages = np.maximum(-(-words // PASSAGE_WORDS), 1)
    start = np.r_[0, n_passages.cumsum()]
    rank = np.arange(len(first)) - np.repeat(np.r_[0, words.cumsum()][:-1], words)
    of_word = np.repeat(start[:-1], words) + rank // PASSAGE_WORDS
    out = np.zeros((start[-1], MEASURES), np.float32)
    if not len(first):
        return out, n_passages

    # Which kind of character follows which, within a text; what follows a word up to the next one is its passage's.
    length = np.diff(np.r_[first, len(data)])
    of_byte = np.repeat(of_word, length)
    kind = KIND[data]
    width = len(KINDS) ** 2
    inside = np.ones(len(data), bool)
    inside[ends[ends > 0] - 1] = False
    before = np.flatnonzero(inside)
    pairs = np.bincount(of_byte[before] * width + kind[before] * len(KINDS) + kind[before + 1], minlength=start[-1] * width).reshape(-1, width)
    size = np.bincount(of_byte, minlength=start[-1])
    out[:, :width] = np.sqrt(pairs / np.maximum(size, 1)[:, None])

    # How words repeat: as the one before, and within the passage.
    place = np.arange(len(data)) - np.repeat(first, length)
    mixed = np.where(blank, 0, (data.astype(np.uint64) + np.uint64(1)) * ((place.astype(np.uint64) + np.uint64(7)) * np.uint64(0x9E3779B97F4A7C15)))
    word = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), first)
    found = np.bincount(of_word, minlength=start[-1])
    count = np.maximum(found, 1)
    again = np.r_[False, (word[1:] == word[:-1]) & (of_word[1:] == of_word[:-1])]
    order = np.lexsort((word, of_word))
    fresh = np.r_[True, (word[order][1:] != word[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])]
    out[:, width] = np.bincount(of_word[again], minlength=start[-1]) / count
    out[:, width + 1] = np.bincount(of_word[order][fresh], minlength=start[-1]) / count
    out[:, width + 2] = np.log1p(size / count)
    out[:, width + 3] = found / PASSAGE_WORDS
    out[:, width + 4] = found > 0
    return out, n_passages


class AttentionModel:
    """Passages are encoded, weighed by a gated attention and averaged; the average gives the chance of label 1."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, rng: np.random.Generator):
        self.mean, self.spread = mean, spread

        def scale(a: int, b: int) -> np.ndarray:
            return (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)

        self.weights = {"encode": scale(len(mean), HIDDEN), "shift": np.zeros(HIDDEN, np.float32), "view": scale(HIDDEN, ATTENTION), "gate": scale(HIDDEN, ATTENTION),
                        "attend": scale(ATTENTION, 1)[:, 0], "judge": scale(HIDDEN, 1)[:, 0], "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.r_[0, sizes.cumsum()[:-1]]
        x = (x - self.mean) / self.spread
        h = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        pull = (view * gate) @ w["attend"]
        pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, starts), sizes))
        share = pull / np.repeat(np.add.reduceat(pull, starts), sizes)
        bag = np.add.reduceat(share[:, None] * h, starts)
        return {"x": x, "h": h, "view": view, "gate": gate, "share": share, "bag": bag, "score": 1 / (1 + np.exp(-(bag @ w["judge"] + w["bias"])))}

    def gradient(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the documents."""
        w, f = self.weights, self.forward(x, sizes)
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["judge"], sizes, axis=0)
        to_share = ((f["h"] - np.repeat(f["bag"], sizes, axis=0)) * to_bag).sum(1) * f["share"]
        to_view = to_share[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        to_gate = to_share[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        to_h = (f["share"][:, None] * to_bag + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ to_h, "shift": to_h.sum(0), "view": f["h"].T @ to_view, "gate": f["h"].T @ to_gate,
                "attend": (f["view"] * f["gate"]).T @ to_share, "judge": f["bag"].T @ error, "bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 11) -> AttentionModel:
    """Adam on small groups of documents."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags)
    model = AttentionModel(every.mean(0), every.std(0) + 0.01, rng)
    del every
    pace = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    turn = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            part = order[at:at + BATCH]
            turn += 1
            found = model.gradient(np.concatenate([bags[i] for i in part]), np.array([len(bags[i]) for i in part]), labels[part])
            for k, g in found.items():
                mean, square = pace[k]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                step = mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
                model.weights[k] -= RATE * (1 - epoch / EPOCHS) * (step + DECAY * model.weights[k])
    return model


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        measures, n = encode(batch.column("text").to_pylist())
        bags = [x.tobytes() for x in np.split(measures, n.cumsum()[:-1])]
        yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(bags, pa.binary())], names=["doc_id", "label", "bag"])


def train(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> AttentionModel | None:
    """Fit the model to at most ``fit_documents`` documents of ``labels`` (``doc_id``, ``label``), picked by a hash of their id; None if there are none."""
    known = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("label").cast("double").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id", F.lit("fit")), "doc_id").limit(fit_documents)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    bags = texts.select("doc_id", "label", "text").mapInArrow(_encoded, "doc_id long, label double, bag binary")

    def fit_all(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        model = fit([np.frombuffer(b, np.float32).reshape(-1, MEASURES) for b in rows["bag"]], rows["label"].to_numpy(np.float32))
        return pd.DataFrame({"model": [pickle.dumps((model.mean, model.spread, model.weights))]})

    once = bags.groupBy("doc_id").agg(F.min("label").alias("label"), F.min("bag").alias("bag"))  # at most fit_documents rows
    made = once.groupBy().applyInPandas(fit_all, "model binary").first()
    if made is None:
        return None
    model = AttentionModel.__new__(AttentionModel)
    model.mean, model.spread, model.weights = pickle.loads(made["model"])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """The chance that each document would be labelled 1, learnt from the labels of documents that aren't ``held_out``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).  The
    score depends on the text alone; null and empty texts are scored as a text
    without words.  Of several labels of a document the smallest counts.
    Repeated rows are scored each.  Without any labels all scores are 0.5; an
    empty table gives no rows.
    """
    out = F.coalesce(held_out, F.lit(False))
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels.filter(~out), fit_documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            scores = np.full(batch.num_rows, 0.5)
            if model.value is not None:
                scores = model.value.forward(*encode(batch.column("text").to_pylist()))["score"].astype(np.float64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
