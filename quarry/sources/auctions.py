"""Auction sales and building permits: declared schemas, NOT NULL checks, money parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import money

# Declared schema of an auction sale as published; the first three are NOT NULL.
AUCTION_SCHEMA = T.StructType([
    T.StructField("address", T.StringType(), False),
    T.StructField("parcelid", T.StringType(), False),
    T.StructField("price", T.StringType(), False),
    T.StructField("closingdate", T.DateType()),
    T.StructField("salestatus", T.StringType()),
    T.StructField("buyerstatus", T.StringType()),
    T.StructField("purchasertype", T.StringType()),
    T.StructField("program", T.StringType()),
    T.StructField("councildistrict", T.IntegerType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("latitude", T.DecimalType(8, 6)),
    T.StructField("longitude", T.DecimalType(8, 6)),
    T.StructField("location", T.StringType()),
])
AUCTION_NOT_NULL = ["address", "parcelid", "price"]

# The modelling columns kept after ingest, in order.
AUCTION_MODEL_COLUMNS = ["purchasertype", "parcelid", "address", "price", "closingdate",
                         "councildistrict", "neighborhood", "latitude", "longitude"]

LABELS = {"Investor": 1, "Homebuyer": 0}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns by name and type; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    return df.select(*[F.col(f.name) if df.schema[f.name].dataType == f.dataType
                       else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_auctions_csv(spark, paths: list[str]) -> DataFrame:
    """Sales CSV files under the declared schema, matched by trimmed, lower-cased header names.

    Each file is read with its own header; values are cast with ``try_cast`` so bad text
    becomes null and is then rejected or kept by the NOT NULL rules of ``split_rejects``.
    """
    frames = []
    for path in paths:
        raw = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True) \
            .option("escape", '"').csv(path)
        renamed = raw.select(*[F.col(f"`{c}`").alias(c.strip().lower()) for c in raw.columns])
        frames.append(conform(renamed, AUCTION_SCHEMA))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): NOT NULL columns present and price parseable; rejects carry a reason."""
    reason = F.lit(None).cast("string")
    for c in reversed(AUCTION_NOT_NULL):
        reason = F.when(F.col(c).isNull(), F.lit(f"null {c}")).otherwise(reason)
    reason = F.when(reason.isNull() & money("price").isNull(), F.lit("unparseable price")).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def typed_auctions(accepted: DataFrame) -> DataFrame:
    """Modelling columns with price as decimal(14,2) and coordinates as double."""
    return accepted.select(
        "purchasertype", "parcelid", "address", money("price").alias("price"), "closingdate",
        "councildistrict", "neighborhood", F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"))


CLEAN_REQUIRED = ["parcelid", "address", "price", "closingdate", "councildistrict", "neighborhood",
                  "latitude", "longitude"]


def clean_auctions(auctions: DataFrame) -> DataFrame:
    """Labelled sales with every modelling field present, one row per (parcelid, closingdate).

    Label 1 = Investor, 0 = Homebuyer; other purchaser types are dropped.
    """
    return complete_sales(auctions.where(F.col("purchasertype").isin(*LABELS)))


def open_auctions(auctions: DataFrame) -> DataFrame:
    """Sales whose purchaser type is not known, complete and unique like ``clean_auctions``; ``label`` is null."""
    known = F.coalesce(F.col("purchasertype").isin(*LABELS), F.lit(False))
    return complete_sales(auctions.where(~known)).withColumn("label", F.lit(None).cast("int"))


def complete_sales(auctions: DataFrame) -> DataFrame:
    """Sales with every modelling field present, one row per (parcelid, closingdate).

    Rows sharing (parcelid, closingdate) keep the smallest (address, price). The
    de-duplication is one aggregate with map-side combining, so a parcel sold many times
    costs no skew.
    """
    typed = auctions.select(
        "parcelid", "address", money("price").alias("price"), "closingdate", "purchasertype",
        "councildistrict", "neighborhood", F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.when(F.col("purchasertype") == "Investor", 1).otherwise(0).alias("label"))
    for c in CLEAN_REQUIRED:
        typed = typed.where(F.col(c).isNotNull())
    best = F.min(F.struct("address", "price", "label", "councildistrict", "neighborhood",
                          "latitude", "longitude", "purchasertype")).alias("b")
    return typed.groupBy("parcelid", "closingdate").agg(best).select("parcelid", "closingdate", "b.*")
