"""Packing documents into fixed-length training sequences by sum of squares.

A document longer than a sequence is cut; all else stays whole.  Each piece
goes to the open sequence, or a new one, for which the squared counts of open
sequences per remaining gap add up to the least.  That keeps gaps of all sizes
in stock, so later pieces find one that fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import store
from contrail.llm.tokens import read_file, shared_encoder, slices

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 5000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: token ids, then an end id, cut where longer than a sequence."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        end = END_ID.to_bytes(4, "little")
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = memoryview(encoder.ids(text).astype("<u4").tobytes() + end)
                n = len(data) // 4
                cuts = [0, *range(n % sequence_tokens or sequence_tokens, n + 1, sequence_tokens)] if n > sequence_tokens else [0, n]
                rows += [(doc_id, i, a, b - a, zlib.crc32(data[4 * a:4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(run, PIECES)


def sum_of_squares(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of each length, in the order given."""
    count = np.zeros(room + 1, np.int64)  # open sequences per gap; gap 0 is closed and counts for nothing
    open_by_gap: list[list[int]] = [[] for _ in range(room + 1)]
    sequence, offset, made = [], [], 0
    for n in lengths:
        gaps = np.flatnonzero(count[n:]) + n
        change = 2 * (count[gaps - n] - count[gaps]) + 1
        change[gaps > n] += 1
        fresh = 2 * count[room - n] + 1 if n < room else 0
        best = int(change.argmin()) if len(gaps) else -1
        if best >= 0 and change[best] <= fresh:
            gap = int(gaps[best])
            at = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, at = room, made
            made += 1
        sequence.append(at)
        offset.append(room - gap)
        if gap > n:
            open_by_gap[gap - n].append(at)
            count[gap - n] += 1
    return sequence, offset


def pack(rows: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``rows`` of pieces with ``sequence_id`` and ``offset`` added.

    Pieces are packed in blocks of bounded size.  The sequences that a block
    leaves less than nearly full are then packed together as pieces of their own.
    """
    rows = store(rows, "pieces")
    room = sequence_tokens

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = sum_of_squares(group["length"].tolist(), room)
        return group.assign(sequence_id=(int(group["block"].iloc[0]) << 32) + np.array(sequence, np.int64), offset=np.array(offset, np.int64)).drop(columns="block")

    def blocks(df: DataFrame) -> DataFrame:
        n = max(1, -(-df.count() // BLOCK_PIECES))
        return df.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n)))

    schema = PIECES + ", sequence_id long, offset long"
    placed = store(blocks(rows).groupBy("block").applyInPandas(place, schema), "placed")
    filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("length")).filter(F.col("length") < 0.98 * room)
    loose = store(filled.select(F.col("sequence_id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                                "length", F.lit(0).cast("long").alias("ids_crc32")), "loose")
    moved = blocks(loose).groupBy("block").applyInPandas(place, schema).select(
        F.col("doc_id").alias("sequence_id"), (-1 - F.col("sequence_id")).alias("new_id"), F.col("offset").alias("shift"))
    return placed.join(moved, "sequence_id", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("new_id", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document: where it lies in which sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of the little-endian 32-bit ids), ``sequence_id`` and ``offset``.  A null
    or empty text is one piece that holds the end id alone.  Repeated rows
    are packed each for itself; an empty table gives no rows.
    """
    return pack(pieces(docs, tokenizer_path, sequence_tokens), sequence_tokens)
