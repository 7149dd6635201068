"""Repeated records, found without shuffling the ones that occur once.

Most records of a delivery are unique, yet counting copies by grouping whole
records moves every one of them.  Here a first pass groups short hashes.  The
hashes that occur again are noted in a table of bits that never has more than
``FILTER_WORDS`` rows, whatever the input, so it can be sent to every task.  A
second pass lets only records with a noted bit into the grouping of whole
records.  A unique record that shares a bit with a repeated one is grouped
too, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of the bit table, with 64 bits each.
FILTER_WORDS = 1 << 20

COPIES = "copies"


def _hash(columns: Sequence[str], salt: str = "") -> Column:
    return F.xxhash64(*([F.lit(salt)] if salt else []), *[F.col(f"`{c}`") for c in columns])


def hash_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``h, g, n``: how often each record occurs, by two hashes of it; once-only records are left out."""
    return (df.select(_hash(columns).alias("h"), _hash(columns, "second").alias("g"))
            .groupBy("h", "g").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))


def _noted(df: DataFrame, columns: Sequence[str], hashes: DataFrame) -> DataFrame:
    """``df`` with ``_noted``: true for every record whose hash is in ``hashes``, and for few others."""
    def word(h: Column) -> Column:
        return F.pmod(h, F.lit(FILTER_WORDS))

    def bit(h: Column) -> Column:
        return F.pmod(F.shiftrightunsigned(h, 20), F.lit(64)).cast("int")

    one_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("h")))
    bits = hashes.groupBy(word(F.col("h")).alias("_word")).agg(F.bit_or(one_bit).alias("_bits"))
    h = _hash(columns)
    return (df.withColumns({"_word": word(h), "_bit": bit(h)}).join(F.broadcast(bits), "_word", "left")
            .withColumn("_noted", F.coalesce(F.bit_get("_bits", F.col("_bit")) == 1, F.lit(False))).drop("_word", "_bit", "_bits"))


def repeated_groups(df: DataFrame, columns: Sequence[str], hashes: DataFrame | None = None) -> DataFrame:
    """The distinct ``columns`` of records that occur more than once, with their number in ``copies``; nulls compare equal.

    ``hashes`` (rows of ``hash_counts``) narrows the search to some of them.
    """
    narrowed = _noted(df.select(*columns), columns, hash_counts(df, columns) if hashes is None else hashes).filter("_noted")
    return narrowed.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES)).filter(F.col(COPIES) > 1)


def possible_matches(df: DataFrame, others: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All rows of ``df`` that equal a row of ``others`` in ``columns``, and few besides; ``df`` isn't shuffled."""
    return _noted(df, columns, others.select(_hash(columns).alias("h"))).filter("_noted").drop("_noted")


def split_repeated(df: DataFrame, columns: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``columns`` aren't among ``hashes`` (rows of ``hash_counts``), and the rest."""
    noted = _noted(df, columns, hashes)
    return noted.filter("NOT _noted").drop("_noted"), noted.filter("_noted").drop("_noted")


def number_copies(df: DataFrame, name: str = "copy") -> DataFrame:
    """``df`` with the number of each record among its identical copies, from 1 on."""
    columns = df.columns
    noted = _noted(df, columns, hash_counts(df, columns))
    once = noted.filter("NOT _noted").select(*columns, F.lit(1).cast("long").alias(name))
    again = noted.filter("_noted").groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))
    return once.unionByName(again.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), COPIES)).alias(name)))
