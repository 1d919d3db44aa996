"""Cumulative counter readings: keys, cleaning, per-device deltas and jump filters.

Every per-device step runs over one hash partitioning by device: the readings are
repartitioned by the device columns once, and both the exact de-duplication and the
ordered window reuse that partitioning, so the whole chain costs a single shuffle.
A device holds a handful of readings per day, so no window partition grows large even
when one station holds a big share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import strip_non_alnum_key, timestamp_from_us_date_time
from quarry.session import checked_broadcast

DEVICE = ["control_area", "unit", "scp", "station"]
RAW_COLUMNS = ["control_area", "unit", "scp", "station", "linename", "division",
               "date", "time", "desc", "entries", "exits"]
# Order of readings within a device: time first, then the remaining raw fields so that
# distinct readings sharing a timestamp still get a repeatable order.
READING_ORDER = ["ts", "entries", "exits", "linename", "division", "desc", "date", "time"]

# Station names are compared after removing these characters.
NAME_NOISE = " -."
MAX_STATION_DIMENSION_ROWS = 200_000
# About as many readings are sorted by one task.
TASK_READINGS = 1_000_000


def raw_station_text(station="station", linename="linename") -> Column:
    return F.concat(F.col(station), F.lit(" - "), F.col(linename))


def station_name_index(geo: DataFrame, name_col: str = "name") -> DataFrame:
    """Geocoded station names by their loose key (one name per key, the smallest)."""
    return (geo.where(F.col(name_col).isNotNull())
            .groupBy(strip_non_alnum_key(F.col(name_col), NAME_NOISE).alias("_name_key"))
            .agg(F.min(name_col).alias("_geo_name")))


def attach_station_key(readings: DataFrame, geo: DataFrame) -> DataFrame:
    """Add ``station_key``: the geocoded name matching ``station - linename`` loosely, else that text trimmed.

    The geocoded names are a fixed dimension; they are broadcast after a size check,
    so the readings are never shuffled for this lookup.
    """
    names = checked_broadcast(station_name_index(geo), MAX_STATION_DIMENSION_ROWS)
    text = raw_station_text()
    keyed = readings.withColumn("_name_key", strip_non_alnum_key(text, NAME_NOISE))
    return (keyed.join(names, "_name_key", "left")
            .withColumn("station_key", F.coalesce(F.col("_geo_name"), F.trim(text)))
            .withColumn("matched", F.col("_geo_name").isNotNull())
            .drop("_name_key", "_geo_name"))


def with_timestamp(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", timestamp_from_us_date_time("date", "time"))


def valid_reading(c_entries="entries", c_exits="exits", c_ts="ts") -> Column:
    return F.col(c_entries).isNotNull() & F.col(c_exits).isNotNull() & F.col(c_ts).isNotNull()


def by_device(df: DataFrame, n_readings: int) -> DataFrame:
    """Hash-partition rows by device; later de-duplication and windows reuse it.

    Long logs get a partition for every ``TASK_READINGS``, which are not merged again, so that what a
    task sorts does not grow with the log.
    """
    spark = df.sparkSession
    parts = -(-n_readings // TASK_READINGS)
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(parts, *DEVICE) if parts > usual else df.repartition(*DEVICE)


def drop_adjacent_repeats(readings: DataFrame) -> DataFrame:
    """Remove exact repeated rows within each device.

    The device window orders by every raw column, so exact repeats sit next to each
    other; a row equal to its predecessor is dropped. This reuses the window's sort
    instead of hashing all columns in a separate aggregate, and the delta window that
    follows needs no new sort.
    """
    w = device_window()
    others = [c for c in RAW_COLUMNS if c not in DEVICE]
    same = None
    for c in others:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else (same & eq)
    first = F.lag(F.lit(1)).over(w).isNull()
    return readings.withColumn("_repeat", ~first & same).where(~F.col("_repeat")).drop("_repeat")


def clean_readings(raw: DataFrame) -> DataFrame:
    """Readings with both counters and a parseable timestamp, exact repeated rows once."""
    return drop_adjacent_repeats(by_device(with_timestamp(raw).where(valid_reading()), raw.count()))


def device_window() -> Window:
    return Window.partitionBy(*DEVICE).orderBy(*READING_ORDER)


def with_deltas(readings: DataFrame) -> DataFrame:
    """Change from the previous reading of the same device, 0 on a device's first reading."""
    w = device_window()
    return (readings
            .withColumn("entries_delta",
                        F.coalesce(F.col("entries") - F.lag("entries").over(w), F.lit(0)))
            .withColumn("exits_delta",
                        F.coalesce(F.col("exits") - F.lag("exits").over(w), F.lit(0))))


def filter_deltas(df: DataFrame, low: int = -3000, high: int = 8000, mode: str = "range",
                  cap: int = 3600) -> DataFrame:
    """Turn deltas into per-reading traffic, zeroing implausible jumps.

    ``range``: if either delta is below ``low`` or above ``high`` both become 0 (a bound
    itself passes); then absolute values. ``cap``: absolute values first, both zeroed
    when either exceeds ``cap``. ``traffic`` is the sum of the two.
    """
    e, x = F.col("entries_delta"), F.col("exits_delta")
    if mode == "range":
        bad = (e < low) | (e > high) | (x < low) | (x > high)
        ea = F.when(bad, F.lit(0)).otherwise(F.abs(e))
        xa = F.when(bad, F.lit(0)).otherwise(F.abs(x))
    elif mode == "cap":
        bad = (F.abs(e) > cap) | (F.abs(x) > cap)
        ea = F.when(bad, F.lit(0)).otherwise(F.abs(e))
        xa = F.when(bad, F.lit(0)).otherwise(F.abs(x))
    else:
        raise ValueError(f"unknown filter mode {mode!r}")
    return (df.withColumn("entries_abs", ea.cast("bigint"))
            .withColumn("exits_abs", xa.cast("bigint"))
            .withColumn("traffic", (F.col("entries_abs") + F.col("exits_abs")).cast("bigint")))


def anomaly_kind(low: int = -3000, high: int = 8000) -> Column:
    e, x = F.col("entries_delta"), F.col("exits_delta")
    return (F.when((e < low) | (x < low), F.lit("drop"))
            .when((e > high) | (x > high), F.lit("spike")))


def anomaly_context(deltas: DataFrame, k: int = 2, low: int = -3000, high: int = 8000) -> DataFrame:
    """Readings within ``k`` readings of an anomalous one on the same device.

    ``offset`` is the reading's position minus that of its nearest anomalous reading
    (the earlier one on a tie). Bounded frames keep each window evaluation local.
    """
    w = device_window()
    pos = F.row_number().over(w)
    df = deltas.withColumn("kind", anomaly_kind(low, high)).withColumn("_pos", pos)
    anomalous_pos = F.when(F.col("kind").isNotNull(), F.col("_pos"))
    df = (df.withColumn("_prev", F.max(anomalous_pos).over(w.rowsBetween(-k, 0)))
          .withColumn("_next", F.min(anomalous_pos).over(w.rowsBetween(0, k))))
    d_prev = F.col("_pos") - F.col("_prev")
    d_next = F.col("_next") - F.col("_pos")
    nearest = (F.when(F.col("_prev").isNull(), F.col("_next"))
               .when(F.col("_next").isNull(), F.col("_prev"))
               .when(d_prev <= d_next, F.col("_prev"))
               .otherwise(F.col("_next")))
    return (df.where(F.col("_prev").isNotNull() | F.col("_next").isNotNull())
            .withColumn("offset", (F.col("_pos") - nearest).cast("int"))
            .drop("_pos", "_prev", "_next"))
