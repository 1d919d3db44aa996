"""A filter of fixed size that tells which whole numbers may be in a table column.

It never misses a number of the column and lets others pass now and then, the more the fuller it
is. Tasks use it to leave rows behind that a later join would drop anyway.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def member_bits(values: DataFrame, column: str) -> np.ndarray:
    """One bit for each of 2**BITS slots (16 MB in all), set where a number of the column falls."""
    slot = F.pmod(F.col(column), F.lit(1 << BITS)) + 1
    bits = np.zeros(1 << BITS >> 3, np.uint8)
    blocks = values.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    for r in blocks.toLocalIterator():
        bits[(r.block - 1) * 4096: r.block * 4096] = np.frombuffer(r.bits, np.uint8)
    return bits


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mask of the values that may be in the column behind ``bits``."""
    at = values.astype(np.int64) & ((1 << BITS) - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
