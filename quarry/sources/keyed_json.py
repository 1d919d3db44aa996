"""Keyed JSON: one object ``{name: [latitude, longitude], ...}`` in text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTS_PER_OBJECT = 1_000_000


def write_keyed_points(points: DataFrame, path: str, name: str = "name", lat: str = "latitude",
                       lng: str = "longitude") -> None:
    """Write the point set as JSON objects keyed by name, one to a file.

    A million points or so share an object, as one task builds it; fewer points give a single one.
    """
    part = F.pmod(F.xxhash64(name), F.lit(points.count() // POINTS_PER_OBJECT + 1)).alias("part")
    objects = points.groupBy(part).agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(
        F.col(name), F.array(F.col(lat).cast("double"), F.col(lng).cast("double")))))).alias("value"))
    objects.write.partitionBy("part").mode("overwrite").text(path)


def read_keyed_points(spark: SparkSession, path: str, name: str = "name", lat: str = "latitude",
                      lng: str = "longitude") -> DataFrame:
    """One row per key of the stored object(s): name, latitude, longitude."""
    text = spark.read.option("wholetext", True).text(path)
    parsed = text.select(F.explode(F.from_json("value", "map<string,array<double>>")).alias("k", "v"))
    return parsed.select(F.col("k").alias(name), F.col("v")[0].alias(lat), F.col("v")[1].alias(lng))
