"""SimHash near-duplicate detection with deletion-variant signatures.

A document's fingerprint has a bit for each position that is set in more than
half of its shingle hashes.  Fingerprints within ``max_bits`` of each other
are near-duplicates.  To find them, the 64 bits are cut into so few segments
that at least one segment of such a pair differs by one bit at most.  Each
segment is indexed once per bit with that bit masked out: two segments within
one bit of each other then agree on a masked variant, and an equality shuffle
brings them together for verification.  Where very many share a variant, they
are split again by what the rest of their bits has in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import connected_components, store, whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CROWD = 1024  # fingerprints of a variant that are compared without splitting them again
PAIRS = 32  # fingerprints compared pair by pair
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits over the XXH64 hashes of all word shingles; zero for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e - 1], HASH_SEED) for s, e in zip(starts, ends[width - 1:])), "<u8", len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x.as_py() or b"", shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "bits": pa.array(bits.view(np.int64))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints ``bits`` within ``max_bits``, directly or over others."""
    parts = max_bits // 2 + 1  # then one part of a near pair differs by one bit at most
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [(low, high, bit) for low, high in zip(cuts, cuts[1:]) for bit in range(low, high)]

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for place, (low, high, bit) in enumerate(masks):
                kept = (((1 << high) - (1 << low)) & ~(1 << bit)) & (2**64 - 1)
                yield pa.record_batch({"place": pa.array(np.full(len(bits), place, np.int16)),
                                       "part": pa.array((bits & np.uint64(kept)).view(np.int64)), "bits": batch.column("bits")})

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["place", "part"]):
            place, part = frame["place"].to_numpy(), frame["part"].to_numpy()
            bits = frame["bits"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (part[1:] != part[:-1])])
            sizes = np.diff(np.r_[starts, len(bits)])
            two = starts[sizes == 2]
            two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits]
            found = [np.stack([bits[two], bits[two + 1]])]
            found += [join_crowd(bits[s:s + n], max_bits) for s, n in zip(starts[sizes > 2], sizes[sizes > 2])]
            a, b = np.concatenate(found, axis=1).view(np.int64)
            yield pd.DataFrame({"a": a, "b": b})

    index = distinct.select("bits").mapInArrow(variants, "place short, part long, bits long")
    return index.repartition("place", "part").sortWithinPartitions("place", "part").mapInPandas(links, "a long, b long").distinct()


def join_near(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (as two rows) that connect what is connected by distances up to ``max_bits``.

    The value nearest to the common majority goes first.  Members already
    joined to it need no comparison among themselves, so a dense group of
    copies takes time in proportion to its size.
    """
    centre = np.packbits(2 * np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64) > len(bits)).view(np.uint64)[0]
    bits = bits[np.argsort(np.bitwise_count(bits ^ centre), kind="stable")]
    label = np.arange(len(bits))
    for i, x in enumerate(bits):
        if i and label[i] == 0:
            continue
        met = np.unique(label[np.bitwise_count(bits ^ x) <= max_bits])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    moved = label != np.arange(len(bits))
    return np.stack([bits[moved], bits[label[moved]]])


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the least member of each one's group, after joining the groups of ``a`` and ``b``."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def join_crowd(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """The links of ``join_near`` for groups of any size.

    The bits in which the group varies are cut into twice ``max_bits`` pieces.
    Two near values agree on half of the pieces at least, so for each choice of
    that many pieces only values that agree on them are compared.
    """
    if len(bits) <= CROWD or not max_bits:
        return join_near(bits, max_bits)
    varying = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bits ^ bits[0], keepdims=True).view(np.uint8), bitorder="little"))
    label = np.arange(len(bits))
    for pieces in combinations(np.array_split(varying, 2 * max_bits), max_bits):
        key = bits & np.uint64(sum(1 << int(i) for piece in pieces for i in piece))
        order = np.argsort(key)
        key, here = key[order], bits[order]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(bits)])
        few = np.repeat(sizes <= PAIRS, sizes)
        for gap in range(1, min(PAIRS, sizes.max())):
            at = np.flatnonzero(few[gap:] & (key[gap:] == key[:-gap]) & (np.bitwise_count(here[gap:] ^ here[:-gap]) <= max_bits))
            label = merged(label, order[at], order[at + gap])
        for start, size in zip(starts[sizes > PAIRS], sizes[sizes > PAIRS]):
            members = order[start:start + size]
            if (label[members] == label[members[0]]).all():
                continue
            by_value = members[np.argsort(bits[members])]
            label = merged(label, *(by_value[np.searchsorted(bits[by_value], x)] for x in join_near(bits[members], max_bits)))
    moved = label != np.arange(len(bits))
    return np.stack([bits[moved], bits[label[moved]]])


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    links of ``max_bits`` differing bits or fewer, itself included.  Null,
    empty and blank texts have the fingerprint zero and are linked like any
    other.  Exact copies share one fingerprint and are compared once.  A
    repeated row gives a repeated result row; an empty table gives no rows.
    Only ``doc_id`` and ``text`` are read.
    """
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct, max_bits))
    joined = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = store(joined.join(least, "component").select("bits", "component_id"), "fingerprint-groups")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
