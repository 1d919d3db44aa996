"""Seeded sampling and dataset splits that do not depend on partitioning.

Every draw is a function of (seed, row key) only (see ``quarry.functions.hashing``).
Exact per-group ranks in seeded random order are computed without putting a whole
group into one task: rows are spread over ``buckets`` sub-groups by their draw, the
per-bucket counts (a small table) give each bucket's offset, and rows are ranked only
inside their bucket. A class holding a third of all rows is thus ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_uniform

DEFAULT_BUCKETS = 1024


def seeded_rank(df: DataFrame, group_cols: list[str], key_cols: list[str], seed: int | str,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_rank`` (1-based rank in seeded random order within the group) and ``_group_n``.

    Ranking many small groups needs no buckets, so pass a small ``buckets`` there; a few
    large groups (classes, draws) use many.
    """
    u = seeded_uniform(seed, *key_cols)
    df = df.withColumn("_u", u).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * buckets).cast("int"), F.lit(buckets - 1)))
    counts = df.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = (counts
               .withColumn("_offset", F.sum("_bn").over(w) - F.col("_bn"))
               .withColumn("_group_n", F.sum("_bn").over(Window.partitionBy(*group_cols)))
               .drop("_bn"))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy("_u", *key_cols)
    ranked = df.withColumn("_local", F.row_number().over(local))
    # The offsets table has at most (groups x buckets) rows; adaptive execution broadcasts
    # it when its measured size is small and shuffles it otherwise.
    out = ranked.join(offsets, [*group_cols, "_bucket"])
    return (out.withColumn("_rank", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_u", "_bucket", "_offset", "_local"))


def round_half_up(x):
    return F.floor(x + F.lit(0.5))


def stratified_split(df: DataFrame, label: str, key_cols: list[str], test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``is_train``: exactly round-half-up(test_share x class count) test rows per class."""
    r = seeded_rank(df, [label], key_cols, seed)
    n_test = round_half_up(F.col("_group_n") * F.lit(test_share))
    return r.withColumn("is_train", F.col("_rank") > n_test).drop("_rank", "_group_n")


def sample_exact(df: DataFrame, n: int, key_cols: list[str], seed: int = 42,
                 group_cols: list[str] | None = None) -> DataFrame:
    """Exactly min(n, size) rows (per group when given) in a seeded random choice."""
    r = seeded_rank(df, group_cols or [], key_cols, seed)
    return r.where(F.col("_rank") <= n).drop("_rank", "_group_n")


def balanced_folds(df: DataFrame, k: int, label: str | None, key_cols: list[str],
                   seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class fold sizes differ by at most one."""
    r = seeded_rank(df, [label] if label else [], key_cols, seed)
    return r.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_group_n")


def independent_split(df: DataFrame, key_cols: list[str], train_share: float = 0.8,
                      seed: int = 42) -> DataFrame:
    """Add ``split``: an independent seeded train/test draw per row."""
    return df.withColumn("split", F.when(seeded_uniform(seed, *key_cols) < F.lit(train_share), "train")
                         .otherwise("test"))
