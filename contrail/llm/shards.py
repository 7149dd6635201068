"""Token sequences written to disk in training order.

Documents are tokenised and cut into sequences of equal length.  A keyed
Feistel permutation gives each sequence its slot in the training order;
results beyond the last slot are permuted again until they fall inside
(cycle-walking), so every slot is used once.  A shard holds a range of slots
as records of fixed size: slot ``s`` starts at a known byte, and training can
read on from any step.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import store
from contrail.llm.tokens import read_file, shared_encoder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
END_ID = 50256
KEY = 20_240_229
ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def permute(index: np.ndarray, n: int, key: int = KEY, inverse: bool = False) -> np.ndarray:
    """The slots of sequence numbers below ``n``, or with ``inverse`` the numbers of slots."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [(key * 1_000_003 + r) & (2**63 - 1) for r in range(ROUNDS)]
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in (reversed(keys) if inverse else keys):
            if inverse:
                left, right = right ^ (_mix(left, k) & mask), left
            else:
                left, right = right, left ^ (_mix(right, k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Texts of a batch in a row, each closed by the end id, cut into sequences; the last is filled up with end ids."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_path))
    stride = 2 * sequence_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        end = END_ID.to_bytes(2, "little")
        for batch in batches:
            texts = [encoder.ids(text).astype("<u2").tobytes() + end for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(x) for x in texts])
            data, doc_ids = b"".join(texts), batch.column("doc_id").to_numpy()
            rows = []
            for at in range(0, len(data), stride):
                ids = data[at:at + stride]
                first, last = np.searchsorted(ends, [at, at + len(ids) - 1], "right")
                rows.append((doc_ids[first:last + 1], len(ids) // 2, ids + end * (sequence_tokens - len(ids) // 2)))
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.list_(pa.int64()), pa.int32(), pa.binary()))], names=["doc_ids", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_ids array<long>, n_tokens int, ids binary")


def write_training_order(docs: DataFrame, tokenizer_path: str, folder: str, key: int = KEY, sequence_tokens: int = SEQUENCE_TOKENS,
                         shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all documents as shards under ``folder``; one row per sequence.

    Returns ``slot``, ``shard`` (file name), ``byte_offset``, ``doc_ids`` (in
    reading order), ``n_tokens`` (without filling) and ``ids_crc32`` of the
    record.  Records are little-endian 16-bit ids.  A null or empty text is an
    end id alone; an empty table writes nothing.  Repeated rows are written
    each.  A shard appears under its name only when it is whole, so a task
    that is run again leaves the same file.
    """
    made = store(sequences(docs, tokenizer_path, sequence_tokens).withColumn("part", F.spark_partition_id())
                 .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "sequences", {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"})
    sizes = sorted((r["part"], r["n"]) for r in made.groupBy("part").agg(F.count("*").alias("n")).collect())  # one number per partition
    total, starts = 0, {}
    for part, n in sizes:
        starts[part], total = total, total + n
    starts_row = np.zeros(max(starts, default=0) + 1, np.int64)
    starts_row[list(starts)] = list(starts.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            slots = permute(starts_row[batch.column("part").to_numpy()] + batch.column("place").to_numpy(), total, key)
            packed = pa.array([pack.compress(x.as_buffer()) for x in batch.column("ids")], pa.binary())
            yield pa.record_batch([pa.array(slots), batch.column("doc_ids"), batch.column("n_tokens"), packed], names=["slot", "doc_ids", "n_tokens", "ids"])

    stride = 2 * sequence_tokens

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        unpack = zstandard.ZstdDecompressor()
        name, draft, out = None, None, None

        def close() -> None:
            out.close()
            system.move(draft, posixpath.join(root, name))

        for batch in batches:
            shards, crcs = [], []
            for at, ids in zip(batch.column("slot").to_pylist(), batch.column("ids").to_pylist()):
                if f"shard-{at // shard_sequences:08d}.bin" != name:
                    if name:
                        close()
                    name = f"shard-{at // shard_sequences:08d}.bin"
                    draft = posixpath.join(root, f".{name}-{uuid.uuid4().hex}")
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(draft)
                record = unpack.decompress(ids)
                out.write(record)
                shards.append(name)
                crcs.append(zlib.crc32(record))
            slots = batch.column("slot").to_numpy()
            yield pa.record_batch([batch.column("slot"), pa.array(shards, pa.string()), pa.array(slots % shard_sequences * stride, pa.int64()),
                                   batch.column("doc_ids"), batch.column("n_tokens"), pa.array(crcs, pa.int64())],
                                  names=["slot", "shard", "byte_offset", "doc_ids", "n_tokens", "ids_crc32"])
        if name:
            close()

    placed = made.mapInArrow(place, "slot long, doc_ids array<long>, n_tokens int, ids binary")
    ranges = placed.withColumn("range", F.floor(F.col("slot") / shard_sequences)).repartition("range").sortWithinPartitions("slot").drop("range")
    # Kept as a table, so that reading the result again does not write the shards again.
    return store(ranges.mapInArrow(write, "slot long, shard string, byte_offset long, doc_ids array<long>, n_tokens int, ids_crc32 long"), "shard-index")


def read_sequences(folder: str, first_slot: int, n: int, sequence_tokens: int = SEQUENCE_TOKENS,
                   shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The ids of ``n`` sequences in training order from ``first_slot`` on, as far as there are any."""
    system, root = fs.FileSystem.from_uri(folder)
    stride, at = 2 * sequence_tokens, first_slot
    while at < first_slot + n:
        path = posixpath.join(root, f"shard-{at // shard_sequences:08d}.bin")
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return
        with system.open_input_file(path) as f:
            f.seek(at % shard_sequences * stride)
            while at < first_slot + n and (record := f.read(stride)):
                yield np.frombuffer(record, "<u2")
                at += 1
            if at % shard_sequences:
                return
