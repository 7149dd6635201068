"""Line-first cleaning of documents.

Every line is judged by itself: navigation bars, symbol noise, shouting, text
without any punctuation and standing boilerplate are taken out.  A document
that loses too large a part of its words that way is rejected, as are
documents that are very short or mostly repeat themselves.

Everything is built from Spark column functions and stays inside one scan:
there is no shuffle, so a source or copy of any size costs only its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.shared import WHITE_SPACE

SYMBOLS = r"[#*$%&|<>]"
# Lines that say nothing about the page they stand on.
BOILERPLATE = (
    r"(?i)^\s*(all rights reserved|copyright\b|©|licensed under\b|released under\b|terms of (use|service)\b"
    r"|privacy policy\b|cookie (policy|settings)\b|(we|this site) uses? cookies\b|please enable javascript\b"
    r"|skip to (main )?content\b|click here\b|read more\b|share (on|this)\b|subscribe\b|sign (in|up)\b)"
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.3


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE + "+"), "")


def line_fails(line: Column, words: Column) -> Column:
    """Whether a line with this many words is not running text."""
    return (
        (4 * F.regexp_count(line, F.lit(r"[|»›•·]")) >= F.greatest(words, F.lit(12)))
        | (2 * F.regexp_count(line, F.lit(SYMBOLS)) >= F.greatest(words, F.lit(6)))
        | (3 * F.regexp_count(line, F.lit(r"!!")) >= F.greatest(words, F.lit(9)))
        | ((words > 30) & ~line.rlike(r"[.,;:!?…。、，！？।؟]"))
        | ((words <= 20) & line.rlike(BOILERPLATE))
    )


def clean_lines(docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """``docs`` with its measures, the cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` and ``kept``.
    ``n_repeat_words`` counts words inside three-word windows that occur twice
    or more in the text.  A null text has no words, gives zero counts, a null
    ``clean_text`` and is rejected; so is an empty one.  Repeated rows are
    judged alike.  Other columns pass through; those named like an added
    column are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    kept_columns = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), split_words(x).alias("words")))
    row = docs.select(F.struct(*kept_columns).alias("row"), text.alias("text"), lines.alias("lines"))
    row = row.select("row", "text", F.flatten("lines.words").alias("words"),
                     F.transform("lines", lambda x: F.struct(x["line"].alias("line"), F.size(x["words"]).alias("words"))).alias("lines"))
    judged = F.transform("lines", lambda x: F.struct(
        x["line"].alias("line"), x["words"].alias("words"), ((x["words"] > 0) & line_fails(x["line"], x["words"])).alias("fails")))
    row = row.select("row", "text", "words", F.size("words").cast("long").alias("n_words"),
                     judged.alias("lines"), _window_hashes(F.col("words")).alias("windows"))
    room = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("windows"))))
    row = row.select("*", room.alias("room"))
    row = row.select("*", _by_hash(F.col("windows"), F.col("room")).alias("ordered"))
    row = row.select("*", _neighbours_alike(F.col("ordered"), F.col("room")).alias("alike"))
    row = row.select("*", _repeated(F.col("alike"), F.col("windows"), F.col("room")).alias("repeated"))
    full_lines = F.transform(F.filter("lines", lambda x: x["words"] > 0), lambda x: x["line"])
    row = row.select(
        "*", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.aggregate("lines", F.lit(0), lambda a, x: a + (x["words"] > 0).cast("int")).alias("n_lines"),
        F.size(F.array_distinct(full_lines)).alias("n_distinct_lines"),
        _covered(F.col("repeated")).alias("n_repeat_words"),
        # Always true.  Spark moves no filter below a row number, and so doesn't repeat
        # all of the above inside a filter on the verdict.
        F.when(F.monotonically_increasing_id() >= 0, F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + F.when(x["fails"], x["words"]).otherwise(0))).alias("lost"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    clean = F.when(F.col("lost") == 0, F.col("row.text")).otherwise(
        F.array_join(F.transform(F.filter("lines", lambda x: ~x["fails"]), lambda x: x["line"]), "\n"))
    return row.select("row.*", "n_words", "word_chars", "n_symbols",
                      (F.col("n_lines") - F.col("n_distinct_lines")).cast("long").alias("n_dup_lines"), "n_repeat_words",
                      base_failed.alias("base_failed"), clean.alias("clean_text"),
                      (~base_failed & (F.col("lost") <= max_lost_share * F.col("n_words"))).alias("kept"))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window of three words."""
    heads = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(heads, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))


def _by_hash(windows: Column, room: Column) -> Column:
    """Window positions in order of their hash: the hash's upper bits with the position below them."""
    return F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long"))))


def _neighbours_alike(ordered: Column, room: Column) -> Column:
    """The entries that share their hash's upper bits with the entry before or after them."""
    same = lambda x, y: x.bitwiseXOR(y).bitwiseAND(-room) == 0
    return F.filter(ordered, lambda x, k: same(x, F.get(ordered, k - 1)) | same(x, F.get(ordered, k + 1)))


def _repeated(alike: Column, windows: Column, room: Column) -> Column:
    """Sorted positions of those entries whose whole hash equals a neighbour's."""
    at = lambda x: F.get(windows, x.bitwiseAND(room - 1).cast("int"))
    hits = F.filter(alike, lambda x, k: (at(x) == at(F.get(alike, k - 1))) | (at(x) == at(F.get(alike, k + 1))))
    return F.sort_array(F.transform(hits, lambda x: x.bitwiseAND(room - 1)))


def _covered(starts: Column) -> Column:
    """Words under the windows of three that begin at ``starts``."""
    new = F.transform(starts, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(x - F.get(starts, i - 1), F.lit(3).cast("long"))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)
