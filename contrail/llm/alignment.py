"""How the tokens of two tokenizers line up over a corpus.

Copies of a text are found by an exact shuffle on the text, so each distinct
text is tokenised and aligned once and counts as often as it occurs.  Two
tokens are linked where their bytes end at the same place.  One of the two is
then the end of the other, so the vocabularies alone bound the number of
different pairs: it is at most the summed length of all their tokens, whatever
the corpus.  That is why the table of pair counts may be sent to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import store
from contrail.llm.tokens import read_file, shared_encoder, slices

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
# Texts with more than one in so many rows are few enough to be sent to every task.
HOT_SHARE = 1000


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def _digits(size: int) -> np.ndarray:
    """Row ``i`` holds the decimal digits of ``i``, filled up with zero bytes, and room for a separator."""
    width = len(str(size))
    return np.pad(np.arange(size).astype(f"S{width}").view(np.uint8).reshape(size, width), ((0, 0), (0, 1)))


@dataclass
class Aligned:
    """One row per text: token, group and link counts, the digest of the groups, and the linked pairs as numbers."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digest: list[str]
    pairs: list[np.ndarray]


class Aligner:
    """Tokenises texts, each with a blank before it, both ways and finds where tokens end together."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.encoder = shared_encoder(tokenizer_json, special=False)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = piece_bytes(self.model)
        size_a = max(self.encoder.token_bytes) + 1
        self.length_a = np.array([len(self.encoder.token_bytes.get(i, b"")) for i in range(size_a)])
        self.length_b = np.array([len(b) for b in self.bytes_b])
        self.digits = _digits(max(size_a, len(self.bytes_b)))

    def align(self, texts: list[str]) -> Aligned:
        """Texts that the second tokenizer alters, and empty ones, have no tokens."""
        b = self.model.encode(texts, num_threads=1)
        same = [bool(t) and b"".join(map(self.bytes_b.__getitem__, x)) == b" " + t.encode() for t, x in zip(texts, b)]
        b = [x if ok else [] for x, ok in zip(b, same)]
        a = [self.encoder.ids(" " + t) if ok else np.empty(0, np.uint32) for t, ok in zip(texts, same)]
        n_a, n_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
        ids_a = np.concatenate([np.empty(0, np.uint32), *a]).astype(np.int64)
        ids_b = np.fromiter(chain.from_iterable(b), np.int64, int(n_b.sum()))

        # Both cover the same bytes, so places count on from text to text.
        ends_a, ends_b = self.length_a[ids_a].cumsum(), self.length_b[ids_b].cumsum()
        marks = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 1), bool)
        marks[0, ends_a], marks[1, ends_b] = True, True
        last_a, last_b = marks[1, ends_a], marks[0, ends_b]  # the token closes a group
        starts_a, starts_b = np.r_[0, n_a.cumsum()], np.r_[0, n_b.cumsum()]
        closed = np.r_[0, last_a.cumsum()]
        n_groups = closed[starts_a[1:]] - closed[starts_a[:-1]]
        pairs = ids_a[last_a] * len(self.bytes_b) + ids_b[last_b]
        return Aligned(n_a, n_b, n_groups, self._digests(ids_a, ids_b, last_a, last_b, starts_a + starts_b), np.split(pairs, n_groups.cumsum()[:-1]))

    def _digests(self, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, starts: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = np.r_[0, np.flatnonzero(last_a) + 1], np.r_[0, np.flatnonzero(last_b) + 1]
        group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
        written = np.empty((len(ids_a) + len(ids_b), self.digits.shape[1]), np.uint8)
        for ids, last, place, mark in ((ids_a, last_a, before_b[group_a], b"|"), (ids_b, last_b, before_a[group_b + 1], b";")):
            rows = self.digits[ids]
            rows[:, -1] = np.where(last, mark[0], b","[0])
            written[np.arange(len(ids)) + place] = rows
        used = written != 0
        ends = np.r_[0, used.sum(1).cumsum()][starts]
        text = written[used].tobytes()
        return [hashlib.sha256(text[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _shared_aligner(tokenizer_json: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in a partition, copies of texts included."""
    pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        linked = batch.column("pairs")
        times = np.repeat(batch.column("copies").to_numpy(), linked.value_lengths().to_numpy(zero_copy_only=False))
        pairs, place = np.unique(np.r_[pairs, linked.flatten().to_numpy()], return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.r_[counts, times])
        counts = total
    yield pa.record_batch([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def align_documents(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """How the tokens of each document's text line up under a byte-level (a) and a piece tokenizer (b).

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``
    (stretches between places where tokens of both end), ``n_links`` (pairs of
    tokens that end together), ``n_best`` (links whose pair is the commonest of
    its piece in the corpus, ties included), ``count_sum`` (how often the
    corpus links each pair, summed over the links) and ``groups_sha256``.

    A null or empty text, or one that the piece tokenizer alters, has zeros
    and no digest.  Repeated rows count and are returned each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(piece_model_path, "rb") as f:
        files = spark.sparkContext.broadcast((read_file(byte_tokenizer_path), f.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(*files.value)
        for batch in (part for whole in batches for part in slices(whole)):
            found = aligner.align(batch.column("text").to_pylist())
            yield pa.record_batch(
                [batch.column("text_key"), batch.column("copies"), *map(pa.array, (found.n_a, found.n_b, found.n_groups, found.digest)),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, found.n_groups.cumsum()], pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *found.pairs])))],
                names=["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    text_key = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    distinct = docs.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = store(distinct.select(text_key.alias("text_key"), "copies", "text").mapInArrow(
        align, "text_key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>"), "aligned", {"compression": "zstd"})

    counts = aligned.select("copies", "pairs").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = counts.orderBy("pair").toArrow()  # bounded by the vocabularies, as said above
    pairs, n = (table.column(c).to_numpy() for c in ("pair", "n"))
    size_b = sentencepiece.SentencePieceProcessor(model_proto=files.value[1]).get_piece_size()
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, pairs % size_b, n)
    known = spark.sparkContext.broadcast((pairs, n, n == most[pairs % size_b]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            linked = batch.column("pairs")
            place = np.searchsorted(pairs, linked.flatten().to_numpy())
            ends = np.r_[0, linked.value_lengths().to_numpy(zero_copy_only=False)].cumsum()
            sums = [np.r_[0, x[place].cumsum()][ends] if len(pairs) else ends for x in (best, n)]
            yield pa.record_batch([*(batch.column(c) for c in ("text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256")),
                                   *(pa.array(np.diff(s).astype(np.int64)) for s in sums)],
                                  names=["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"])

    measures = store(aligned.mapInArrow(weigh, "text_key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long")
                     .withColumn("n_links", F.col("n_groups")), "alignment")

    rows = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key")), "text-keys")
    hot = F.col("copies") * HOT_SHARE > F.lit(rows.count())
    frequent, others = measures.filter(hot), measures.filter(~hot)
    joined = rows.join(F.broadcast(frequent), "text_key").unionByName(
        rows.join(F.broadcast(frequent.select("text_key")), "text_key", "left_anti").join(others, "text_key", "left"))
    return joined.select("doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
