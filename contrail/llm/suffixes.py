"""Passages that documents share, found with a sparse suffix array.

Of all suffixes only those are kept that start at a minimiser: the least hash
among the word groups around it.  Equal passages choose equal minimisers, so a
repeated passage always keeps a suffix in each of its copies.  Sorting puts the
suffixes of copies next to each other; matches with the neighbours are then
extended to the right and to the left.  Where more suffixes start alike than
are compared, copies may lie far apart; there, all word windows around the
minimiser are grouped by their hash, which finds every copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.shared import store
from contrail.llm.word_arrays import BASE, INVERSE, hashed_words, minimisers, powers, scramble, window_hashes

MIN_WORDS = 50
GROUP_WORDS = 8  # words that a minimiser looks at
NEIGHBOURS = 4  # documents compared on either side; more than one, as the nearest may differ to the left
SUFFIX = "ahead binary, behind binary, n_ahead int, n_behind int, doc_id long, word int"
MATCH = "doc_id long, start int, stop int, other_id long"


def sparse_suffixes(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Suffixes at minimisers, with 16-bit codes of ``min_words`` words ahead and as many behind (nearest first)."""
    span = min_words - GROUP_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for first, counts, words, _ in hashed_words(batch.column("text")):
                at = minimisers(window_hashes(words, counts, GROUP_WORDS), span)
                doc = np.repeat(np.arange(len(counts)), counts)[at]
                ends = np.cumsum(counts)
                codes = np.r_[np.zeros(min_words, ">u2"), (words >> np.uint64(48)).astype(">u2"), np.zeros(min_words, ">u2")]
                ahead = codes[at[:, None] + min_words + np.arange(min_words)]
                behind = codes[at[:, None] + min_words - 1 - np.arange(min_words)]
                left, right = at - (ends - counts)[doc], ends[doc] - at
                yield pa.record_batch([fixed(ahead), fixed(behind), pa.array(np.minimum(right, min_words), pa.int32()),
                                       pa.array(np.minimum(left, min_words), pa.int32()), pa.array(doc_ids[first + doc]), pa.array(left, pa.int32())],
                                      names=["ahead", "behind", "n_ahead", "n_behind", "doc_id", "word"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, SUFFIX)


def fixed(rows: np.ndarray) -> pa.Array:
    """The rows of a two-byte matrix as a binary column."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * 2)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def matches(table: pa.Table, min_words: int) -> pa.RecordBatch:
    """What each suffix shares with the nearest suffixes of other documents on either side."""
    width = len(table.column("ahead")[0].as_py()) // 2 if len(table) else 1
    codes = [np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint16).reshape(-1, width) for c in ("ahead", "behind")]
    n_ahead, n_behind, doc, word = (table.column(c).to_numpy() for c in ("n_ahead", "n_behind", "doc_id", "word"))
    cuts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1], True])
    run = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    out = []
    far = np.r_[np.zeros(NEIGHBOURS, int), cuts, np.full(NEIGHBOURS, len(doc))]
    for other in [f(k) for k in range(NEIGHBOURS) for f in (lambda k: far[run + NEIGHBOURS - k] - 1, lambda k: far[run + NEIGHBOURS + 1 + k])]:
        me = np.flatnonzero((other >= 0) & (other < len(doc)))
        other = other[me]
        ahead, behind = (np.minimum(np.minimum(n[me], n[other]), first_change(c[me] != c[other])) for c, n in zip(codes, (n_ahead, n_behind)))
        hit = (ahead + behind >= min_words) & (doc[me] != doc[other])
        out.append((doc[me][hit], (word[me] - behind)[hit], (word[me] + ahead)[hit], doc[other][hit]))
    return pa.record_batch([pa.array(np.concatenate(c), t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                           names=["doc_id", "start", "stop", "other_id"])


def crowded_windows(table: pa.Table, min_words: int) -> pa.RecordBatch:
    """All windows of ``min_words`` words around suffixes that start like more others than are compared.

    ``table`` is a piece of the sorted suffixes.  Its first and last suffixes
    may have more like them outside, so they count as crowded.
    """
    ahead, behind = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint16).reshape(-1, min_words) for c in ("ahead", "behind"))
    cuts = np.flatnonzero(np.r_[True, (ahead[1:, :GROUP_WORDS] != ahead[:-1, :GROUP_WORDS]).any(1), True])
    crowded = np.diff(cuts) > NEIGHBOURS + 1
    crowded[[0, -1]] = True
    at = np.flatnonzero(np.repeat(crowded, np.diff(cuts)))
    n_ahead, n_behind, doc, word = (table.column(c).to_numpy()[at] for c in ("n_ahead", "n_behind", "doc_id", "word"))
    codes = scramble(np.concatenate([behind[at, ::-1], ahead[at]], axis=1).astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([np.zeros((len(at), 1), np.uint64), np.cumsum(codes * powers(BASE, 2 * min_words), axis=1, dtype=np.uint64)], axis=1)
    back = np.arange(min_words - GROUP_WORDS + 1)  # words of the window before the minimiser
    first = min_words - back
    windows = scramble((sums[:, first + min_words] - sums[:, first]) * powers(INVERSE, min_words + 1)[first])
    row, k = np.nonzero((back <= n_behind[:, None]) & (min_words - back <= n_ahead[:, None]))
    return pa.record_batch([pa.array(doc[row]), pa.array(word[row] - back[k], pa.int32()), pa.array(windows[row, k].view(np.int64))], names=["doc_id", "start", "window"])


def shared_windows(windows: DataFrame, min_words: int) -> DataFrame:
    """Matches of the windows that several documents hold, each with the smallest other document."""
    windows = windows.select("window", "doc_id", "start").distinct()
    low = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("window", "low")
    shared = store(windows.join(low, "window"), "windows")
    following = shared.filter("doc_id > low").groupBy("window").agg(F.min("doc_id").alias("next"))
    return shared.join(following, "window").select("doc_id", "start", (F.col("start") + min_words).alias("stop"),
                                                   F.when(F.col("doc_id") > F.col("low"), F.col("low")).otherwise(F.col("next")).alias("other_id"))


def first_change(differs: np.ndarray) -> np.ndarray:
    return np.where(differs.any(1), differs.argmax(1), differs.shape[1])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage of ``min_words`` words or more that another document holds too.

    Returns ``doc_id``, ``start_word``, ``end_word`` (exclusive), ``n_words``
    and ``other_id``, the smallest document id that it was matched with.
    Overlapping matches form one passage.  Letter case and white space do not
    count.  Null, empty and short texts have no passages; rows with equal ids
    count as one document.  Words are compared by 16-bit codes, so one end in
    some ten thousand may lie a word too far.
    """
    order = ["ahead", "behind", "doc_id", "word"]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ends = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            ends = outer_runs(table if ends is None else pa.concat_tables([ends, table]))
            # The last documents' suffixes stay for comparison with the next batch.
            yield both(matches(table if held is None else pa.concat_tables([held, table]), min_words), None)
            yield both(None, None, crowded_windows(table, min_words))
            held = outer_runs(table)
        if ends is not None:
            yield both(None, ends)

    def both(match: pa.RecordBatch | None, ends: pa.Table | None, windows: pa.RecordBatch | None = None) -> pa.RecordBatch:
        given = next(x for x in (match, ends, windows) if x is not None)
        n = len(given)
        parts = [(match if match is not None else windows, ["start"], [pa.int32()]), (match, ["stop", "other_id"], [pa.int32(), pa.int64()]),
                 (ends, ["ahead", "behind", "n_ahead", "n_behind", "word"], [pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int32()]),
                 (windows, ["window"], [pa.int64()])]
        columns = {"doc_id": given.column("doc_id")}
        for part, names, types in parts:
            columns |= {c: part.column(c) if part is not None else pa.nulls(n, t) for c, t in zip(names, types)}
        return pa.record_batch({c: x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for c, x in columns.items()})

    suffixes = sparse_suffixes(docs, min_words).repartitionByRange(*order).sortWithinPartitions(*order)
    found = store(suffixes.mapInArrow(neighbours, "doc_id long, start int, stop int, other_id long, ahead binary, behind binary, "
                                                  "n_ahead int, n_behind int, word int, window long"), "matches")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
        if tables:
            yield matches(pa.concat_tables(tables), min_words)

    # Pairs that the borders of the sorted partitions part: a few suffixes from each.
    borders = found.filter("ahead is not null").select("ahead", "behind", "n_ahead", "n_behind", "doc_id", "word")
    parted = borders.coalesce(1).sortWithinPartitions(*order).mapInArrow(across, MATCH)
    every = found.filter("stop is not null").select("doc_id", "start", "stop", "other_id").unionByName(parted).unionByName(
        shared_windows(found.filter("window is not null"), min_words))
    before = Window.partitionBy("doc_id").orderBy("start", "stop", "other_id")
    islands = every.withColumn("reach", F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "island", F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("doc_id", "island").agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"), F.min("other_id").alias("other_id")).select(
        "doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id")


def outer_runs(table: pa.Table) -> pa.Table:
    """One suffix of each of the first and last few documents."""
    doc = table.column("doc_id").to_numpy()
    cuts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1], True])
    return table.take(np.unique(np.r_[cuts[:-1][:NEIGHBOURS + 1], cuts[1:][-NEIGHBOURS - 1:] - 1]))
