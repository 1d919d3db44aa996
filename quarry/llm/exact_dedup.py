"""Exact duplicate texts by most-significant-digit radix partitioning.

Texts are split by their length and then by successive stretches of bytes. After each split
the groups of one text are finished, and so are the groups whose bytes have run out: these
hold copies. Only texts that still share everything read so far move on, so unique texts cost
one short key and no digest decides equality. Stretches grow from level to level, which
bounds the number of levels by the logarithm of the longest text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, run_folder, write_and_reload

FIRST_BYTES = 64
GROWTH = 16


def bare_text(text: Column) -> Column:
    """The text without its blanks, by which texts are equal; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that each row belongs to, and the row of it to keep.

    Texts are equal when identical without their blanks (space, tab, LF, VT, FF, CR); null counts
    as empty. The row with the most code points stays, then the smallest id (null first). Rows
    repeated with the same id and text are all ``kept``. Columns: the id, keep_id, group_size,
    kept, text_sha256 (of the text without blanks). Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact_dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("n_chars"),
                       bare_text(F.col(text_col)).alias("bare"))
    rows = rows.select("id", "n_chars", F.sha2("bare", 256).alias("sha"), F.octet_length("bare").alias("size"),
                       F.col("bare").cast("binary").alias("rest"))
    # A row's name tells rows with a repeated id apart; the least name of a group is the group's.
    rows = rows.withColumn("name", F.concat_ws(":", F.col("id").cast("string"), "sha"))
    rows = rows.withColumn("group", F.col("size").cast("string"))

    levels, width = [], FIRST_BYTES
    while True:
        digit = rows.withColumn("digit", F.substring("rest", 1, width))
        groups = digit.groupBy("group", "digit").agg(F.count("*").alias("n"), F.min("name").alias("next_group"))
        split = digit.join(groups, ["group", "digit"]).select(
            "id", "n_chars", "sha", "name", F.col("next_group").alias("group"), "n",
            F.when((F.col("n") > 1) & (F.octet_length("rest") > width),
                   F.substring("rest", width + 1, 2**31 - 1)).alias("rest"))
        level = write_and_reload(split, f"{folder}/level_{len(levels)}")
        levels.append(level.where("rest is null").drop("rest", "name"))
        rows = level.where("rest is not null").drop("n")
        if rows.isEmpty():
            break
        width *= GROWTH

    done = reduce(DataFrame.unionByName, levels)
    copies = done.where("n > 1")
    keep = copies.groupBy("group").agg(F.min(F.struct(-F.col("n_chars"), F.col("id"))).alias("best"))
    copies = copies.join(keep.select("group", F.col("best.id").alias("keep_id")), "group")
    alone = done.where("n = 1").withColumn("keep_id", F.col("id"))
    return alone.unionByName(copies).select(
        F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups of all documents: one row each, dropped ones too."""
    return copy_groups(read_table(spark, data_dir, "documents"))
