"""Turnstile audit readers: weekly CSV files or a stored table, under one declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a turnstile audit row (cumulative entry and exit counters per device).
TURNSTILE_SCHEMA = T.StructType([
    T.StructField("control_area", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("scp", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("linename", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("entries", T.LongType()),
    T.StructField("exits", T.LongType()),
])

# Raw header spellings that differ from the declared names once trimmed and lower-cased.
HEADER_ALIASES = {"c/a": "control_area"}


def conform_columns(df: DataFrame, schema: T.StructType,
                    aliases: dict[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by header name, trimmed and lower-cased.

    Values are cast to the declared types with ``try_cast`` (unparseable text gives null,
    which validation then rejects). A declared column missing from the input is an error.
    """
    aliases = aliases or {}
    by_key = {}
    for name in df.columns:
        key = name.strip().lower()
        by_key.setdefault(aliases.get(key, key), name)
    cols = []
    for field in schema.fields:
        if field.name not in by_key:
            raise ValueError(f"input lacks declared column {field.name!r}; has {df.columns}")
        src = F.col(f"`{by_key[field.name]}`")
        src_type = df.schema[by_key[field.name]].dataType
        if src_type == field.dataType:
            cols.append(src.alias(field.name))
        else:
            cols.append(src.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_turnstile_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All weekly audit CSV files as one table under the declared schema.

    Headers may be padded or upper-case, ordered differently from week to week, and the
    first may be ``C/A``; each file is matched by its own trimmed, lower-cased header
    names, never by position, and the weeks are combined by name. Text is kept exactly
    as given. (A single multi-file CSV read would apply the first file's header to all.)
    """
    frames = []
    for path in paths:
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
        frames.append(conform_columns(raw, TURNSTILE_SCHEMA, HEADER_ALIASES))
    if not frames:
        return spark.createDataFrame([], TURNSTILE_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_turnstile_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored audit table (Parquet) under the declared schema."""
    return conform_columns(spark.read.parquet(path), TURNSTILE_SCHEMA, HEADER_ALIASES)
