"""Table profiling: missing values, repeats, numeric statistics and samples.

Each profile is one aggregation pass over its input (many aggregates in one
``agg``), followed by an unpivot of the one-row result.  Nothing is collected
to the driver: results stay DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import percent_half_up, seeded_uniform
from contrail.operators.repeats import COPIES, hash_counts, repeated_groups


def _unpivot(row: DataFrame, names: Sequence[str], value_cols: dict[str, str], label: str) -> DataFrame:
    """Turn one wide row into one row per name: ``label`` plus the given value columns.

    ``value_cols`` maps output column to an alias prefix: column ``<prefix><i>``
    of ``row`` holds that value for the i-th name.
    """
    structs = [
        F.struct(F.lit(n).alias(label), *[F.col(f"{p}{i}").alias(out) for out, p in value_cols.items()])
        for i, n in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, missing_count, row_count`` for every column, in one pass."""
    cols = list(columns or df.columns)
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(cols)]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    out = _unpivot(row.select("*", *[F.col("rows").alias(f"r{i}") for i in range(len(cols))]),
                   cols, {"missing_count": "m", "row_count": "r"}, "column_name")
    return out


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column with percent (half up), most missing first."""
    out = null_counts(df).withColumn("missing_pct", percent_half_up("missing_count", "row_count"))
    return (out.select("column_name", "missing_count", "missing_pct")
            .orderBy(F.col("missing_count").desc(), "column_name"))


def table_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, missing_count`` for each column of each table."""
    out = None
    for name, df in tables.items():
        part = null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "missing_count")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_counts(df: DataFrame, key: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Rows repeating an earlier row, and rows repeating an earlier key; nulls compare equal.

    Only rows whose short hash occurs again are grouped by their content.
    """
    def extra(columns: Sequence[str], name: str) -> DataFrame:
        return repeated_groups(df, columns).agg(F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("bigint").alias(name))

    exact = extra([c for c in df.columns if c not in set(ignore)], "exact_duplicate_rows")
    keyed = extra(key, "duplicate_flight_keys")
    return exact.select("exact_duplicate_rows", keyed.scalar().alias("duplicate_flight_keys"))


def top_duplicate_groups(df: DataFrame, shown: Sequence[str], k: int = 5, ignore: Sequence[str] = ()) -> DataFrame:
    """The k most repeated rows (count > 1), shown by some columns, ties by those columns.

    Counts of short hashes tell which rows may be among them; only those are read whole.
    """
    cols = [c for c in df.columns if c not in set(ignore)]
    counts = hash_counts(df, cols)
    least = counts.orderBy(F.col("n").desc()).limit(k).agg(F.min("n"))
    groups = repeated_groups(df, cols, counts.filter(F.col("n") >= least.scalar())).withColumnRenamed(COPIES, "count")
    return (groups.select(*shown, "count")
            .orderBy(F.col("count").desc(), *[F.col(c).asc_nulls_last() for c in shown]).limit(k))


def numeric_summary(df: DataFrame, cols: Sequence[str], median_accuracy: int = 10_000) -> DataFrame:
    """Mean, approximate median, sample deviation, min and max per column, in one pass.

    The median is an actual value whose rank is within ``n / median_accuracy``
    of the middle.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"a{i}"), F.percentile_approx(x, 0.5, median_accuracy).alias(f"p{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    return _unpivot(row, cols, {"mean": "a", "median": "p", "std": "s", "min": "lo", "max": "hi"}, "column_name")


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``column_name, value`` (nulls dropped), keeping some columns."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(*keep, F.inline(F.array(*structs))).filter(F.col("value").isNotNull())


def _bin_lower(i: Column) -> Column:
    return F.col("lo") + (i - 1) * F.col("w")


def histogram_from_values(values: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histograms of ``column_name, value`` rows.

    Bin i spans [lo + (i-1) w, lo + i w) with w = (hi - lo) / bins; the
    maximum falls in the last bin.  Empty bins are kept with count 0.  A
    constant column gives one bin with lower = upper.  The bounds table has
    one row per column, so it is broadcast.
    """
    bounds = (values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
              .withColumn("nb", F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))))
    b = bounds.alias("b")
    v = values.join(F.broadcast(b), "column_name")
    guess = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    bin_expr = (F.when(F.col("nb") == 1, F.lit(1))
                .otherwise(F.least(F.greatest(
                    F.when(F.col("value") < _bin_lower(F.col("g")), F.col("g") - 1)
                    .when(F.col("value") >= _bin_lower(F.col("g") + 1), F.col("g") + 1)
                    .otherwise(F.col("g")), F.lit(1)), F.lit(bins))))
    counts = (v.withColumn("g", F.when(F.col("nb") > 1, guess)).withColumn("bin", bin_expr)
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("column_name", "lo", "w", "nb", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left")
    lower = F.when(F.col("nb") == 1, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w"))
    upper = F.when(F.col("nb") == 1, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("w"))
    return out.select("column_name", F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                      upper.alias("upper"), F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def numeric_histogram(df: DataFrame, cols: Sequence[str], bins: int = 40) -> DataFrame:
    return histogram_from_values(long_values(df, cols), bins)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], ranges: int = 200) -> DataFrame:
    """Smallest value with at least a fraction p of values at or below it (no interpolation).

    Approximate quantiles cut each column into ``ranges`` of like weight.
    Running totals of the ranges, a table of ``ranges`` rows per column, tell
    in which range a wanted rank lies, and only those ranges are sorted.  So no
    task sorts a whole column, and the cuts affect the work but not the
    result.  Ranks are compared in exact decimal arithmetic.
    """
    cuts = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [i / ranges for i in range(1, ranges)], 5 * ranges).alias(f"q{i}")
                    for i, c in enumerate(cols)]).first()
    spark = df.sparkSession
    borders = spark.createDataFrame([(c, sorted(set(cuts[i] or []))) for i, c in enumerate(cols)], "column_name string, cuts array<double>")
    counts = (long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
              .join(F.broadcast(borders), "column_name")
              .select("column_name", "value", "c", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("range")))

    totals = counts.groupBy("column_name", "range").agg(F.sum("c").alias("c"))
    in_order = Window.partitionBy("column_name").orderBy("range")
    totals = (totals.withColumn("upto", F.sum("c").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.sum("c").over(Window.partitionBy("column_name"))))
    wanted = F.inline(F.array(*[F.struct(F.lit(float(p)).alias("prob"), F.lit(str(p)).cast("decimal(20,10)").alias("p")) for p in probs]))
    rank = F.col("p") * F.col("n").cast("decimal(38,10)")
    places = (totals.select("*", wanted).filter(F.col("upto").cast("decimal(38,10)") >= rank)
              .groupBy("column_name", "prob").agg(F.min(F.struct("range", (F.col("upto") - F.col("c")).alias("before"), rank.alias("rank"))).alias("at"))
              .select("column_name", "prob", "at.*"))

    looked_into = counts.join(F.broadcast(places.select("column_name", "range").distinct()), ["column_name", "range"])
    within = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    hits = (looked_into.withColumn("upto", F.sum("c").over(within)).join(F.broadcast(places), ["column_name", "range"])
            .filter((F.col("before") + F.col("upto")).cast("decimal(38,10)") >= F.col("rank"))
            .groupBy("column_name", "prob").agg(F.min("value").alias("value")))
    grid = spark.createDataFrame([(c, float(p)) for c in cols for p in probs], "column_name string, prob double")
    return grid.join(hits, ["column_name", "prob"], "left")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     relative_error: float = 0.01) -> DataFrame:
    """Quantiles from Spark's sketch, each an actual value within the stated rank error."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(map(float, probs)), accuracy).alias(f"q{i}")
            for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("prob"),
                        F.col(f"q{i}")[j].alias("value"))
               for i, c in enumerate(cols) for j, p in enumerate(probs)]
    return row.select(F.inline(F.array(*structs)))


def _pair_corr(a: str, b: str) -> Column:
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    if a == b:
        sxx = F.regr_sxx(x, x)
        return F.when(sxx > 0, F.lit(1.0))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(r.isNotNull() & ~F.isnan(r), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, skipping nulls pair by pair.

    All pairs are computed in one aggregation; each unordered pair once, so
    the matrix is exactly symmetric.  Null for fewer than two complete rows
    or a constant column.
    """
    cols = list(cols)
    aggs, cells = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = (i, j) if i <= j else (j, i)
            name = f"c{lo}_{hi}"
            if i <= j:
                aggs.append(_pair_corr(cols[lo], cols[hi]).alias(name))
            cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                  F.col(name).alias("corr")))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def seeded_sample(df: DataFrame, fraction: float, seed: int, identity: Sequence[str | Column]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's identity, so the same seed
    keeps the same rows whatever the partitioning, run or task retry.
    """
    return df.filter(seeded_uniform(seed, *identity) < F.lit(float(fraction)))


def sampled_values(values: DataFrame, fraction: float, seed: int, identity: str) -> DataFrame:
    """Keep each (row, column) value independently with probability ``fraction``."""
    return values.filter(seeded_uniform(seed, F.col(identity), F.col("column_name")) < F.lit(float(fraction)))


__all__ = [
    "null_counts", "null_profile", "table_null_counts", "duplicate_counts", "top_duplicate_groups",
    "numeric_summary", "long_values", "histogram_from_values", "numeric_histogram", "exact_quantiles",
    "approx_quantiles", "correlation_matrix", "seeded_sample", "sampled_values"
]
