"""Profiling aggregates: summaries, histograms, box statistics, correlations, shares.

Exact quantiles use Spark's ``percentile`` aggregate, which keeps one (value, count)
entry per distinct value per group and merges partial maps before the shuffle, so its
state grows with distinct values, not rows. All quantiles interpolate linearly between
order statistics at position p x (n - 1).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def numeric_summary(df: DataFrame, value: str, group_cols: list[str]) -> DataFrame:
    """n, mean, sample std (null below 2 rows), min, q1, median, q3, max per group."""
    q = F.percentile(F.col(value).cast("double"), [0.25, 0.5, 0.75])
    return (df.groupBy(*group_cols)
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                 q.alias("_q"), F.max(value).alias("max"))
            .select(*group_cols, "n", "mean", "std", "min",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))


def complete_grid(spark: SparkSession, stats: DataFrame, keys: dict[str, list],
                  fill: dict[str, object]) -> DataFrame:
    """Left-join ``stats`` onto every combination of the given key values (a small grid)."""
    names = list(keys)
    grid = spark.createDataFrame(list(product(*keys.values())), names)
    out = grid.join(stats, names, "left")
    for col, value in fill.items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def equal_width_histogram(df: DataFrame, value: str, bins: int, lo: float, hi: float,
                          group_col: str | None = None) -> DataFrame:
    """``bin, lower, upper, count`` over ``bins`` equal bins of [lo, hi]; the top edge is in the last bin.

    Values outside the range are not counted; empty bins are listed with count 0. With
    ``group_col`` (for example a class label) there is one histogram per group value.
    """
    if bins <= 0 or not hi > lo:
        raise ValueError("need bins > 0 and hi > lo")
    step = (hi - lo) / bins
    keys = [group_col] if group_col else []
    v, b = F.col("_v"), F.col("_b")
    # Each step is a column of its own, so that the next one does not work it out again wherever it is named.
    placed = df.select(*keys, F.col(value).cast("double").alias("_v")).where((v >= F.lit(lo)) & (v <= F.lit(hi))) \
        .withColumn("_b", F.least(F.floor((v - F.lit(lo)) * F.lit(bins / (hi - lo))).cast("long"), F.lit(bins - 1))) \
        .withColumn("_b", F.when(v < b.cast("double") * F.lit(step) + F.lit(lo), b - 1).otherwise(b)) \
        .withColumn("_b", F.when((v >= (b + 1).cast("double") * F.lit(step) + F.lit(lo)) & (b != bins - 1), b + 1).otherwise(b))
    counts = placed.groupBy(*keys, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    if group_col:
        # One histogram per group value: each group lists every bin number.
        slots = df.select(group_col).distinct().select(
            group_col, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("id"))
    else:
        slots = spark.range(bins)
    edges = slots.select(
        *keys, F.col("id").cast("int").alias("bin"),
        (F.col("id").cast("double") * F.lit(step) + F.lit(lo)).alias("lower"),
        F.when(F.col("id") == bins - 1, F.lit(float(hi)))
        .otherwise((F.col("id") + 1).cast("double") * F.lit(step) + F.lit(lo)).alias("upper"))
    return (edges.join(counts, [*keys, "bin"], "left")
            .select(*keys, "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR of the box) and outliers per group."""
    quart = (df.groupBy(group)
             .agg(F.count(value).alias("n"),
                  F.percentile(F.col(value).cast("double"), [0.25, 0.5, 0.75]).alias("_q"))
             .select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    v = F.col(value)
    # The per-group quartile table has one row per group: a small broadcast side.
    joined = df.select(group, value).join(F.broadcast(quart), group)
    whisk = joined.groupBy(group).agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"))
    outl = joined.join(whisk.select(group, "whisker_low", "whisker_high"), group).groupBy(group).agg(
        F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("outliers"))
    return whisk.join(outl, group)


def pearson_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """``a, b, corr`` for every ordered pair of columns in one aggregate; null for a constant column."""
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            exprs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}|{b}"))
    row = df.agg(*exprs).first()
    spark = df.sparkSession
    out = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            val = row[f"{a}|{b}"]
            if val is not None and val != val:
                val = None
            if a == b and val is not None:
                val = 1.0
            out.append((a, b, val))
            if a != b:
                out.append((b, a, val))
    return spark.createDataFrame(out, "a string, b string, corr double")


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, non-null values, distinct non-null values, smallest and largest value as text.

    All columns are profiled in one aggregate pass. Exact distinct counts expand the rows
    once per column; ``approx=True`` uses HyperLogLog++ sketches (relative error ``rsd``)
    that merge map-side, for very wide or very large tables.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        distinct = F.approx_count_distinct(F.col(f"`{c}`"), rsd) if approx else F.count_distinct(F.col(f"`{c}`"))
        aggs += [F.count(F.col(f"`{c}`")).alias(f"nn_{c}"),
                 distinct.alias(f"d_{c}"),
                 F.min(F.col(f"`{c}`")).cast("string").alias(f"min_{c}"),
                 F.max(F.col(f"`{c}`")).cast("string").alias(f"max_{c}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_n").alias("n_rows"),
                 F.col(f"nn_{c}").alias("non_null"), F.col(f"d_{c}").alias("distinct"),
                 F.col(f"min_{c}").alias("min_value"), F.col(f"max_{c}").alias("max_value"))
        for c in cols]))
    return wide.select(stack.alias("s")).select("s.*")
