"""Seeded, partition-independent randomness.

Random draws are a function of ``(seed, key)`` only: the first 15 hex digits of
``md5(seed:key)`` scaled to [0, 1). The same seed gives the same draw on any cluster
size or partitioning, and any engine with MD5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(16 ** 15)


def seeded_uniform(seed: int | str, *keys) -> Column:
    """A uniform draw in [0, 1) determined by ``seed`` and the key columns."""
    parts = [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"),
                        F.lit("\u0000")) for k in keys]
    text = F.concat_ws("\u0001", F.lit(str(seed)), *parts)
    hexed = F.substring(F.md5(text), 1, 15)
    return F.conv(hexed, 16, 10).cast("double") / F.lit(_SCALE)


def seeded_order(seed: int | str, *keys) -> Column:
    """A 60-bit integer for ordering rows in a seeded random order (ties broken by the keys)."""
    parts = [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"),
                        F.lit("\u0000")) for k in keys]
    text = F.concat_ws("\u0001", F.lit(str(seed)), *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
