"""From raw documents to packed training sequences, in five stored stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what is left of ``docs`` with the same
columns; the last returns the packed pieces. Decisions name documents by ``doc_id``, and by their text too
where several rows share an id, so that each text is judged for itself. Rows without an id cannot be named
and pass, but for exact copies. Stages take any further columns, whatever their names, and empty tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import bare_text, copy_groups
from quarry.llm.mixing import mix_sources
from quarry.llm.near_dedup import near_duplicates
from quarry.llm.packing import pack_sequences
from quarry.llm.quality_model import score_quality
from quarry.session import read_table, run_folder, write_and_reload


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells texts apart, and its name.

    It holds the id, or a hash below 0 where rows share it. If no rows do, it is ``doc_id`` itself.
    """
    spark, key, n = docs.sparkSession, free_name(docs, "_key"), free_name(docs, "_rows")
    shared = docs.groupBy("doc_id").agg(F.count("*").alias(n)).where((F.col(n) > 1) & F.col("doc_id").isNotNull())
    shared = write_and_reload(shared, f"{run_folder(spark, 'corpus')}/shared_ids")
    if shared.isEmpty():
        return docs, "doc_id"
    text = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    return docs.join(shared, "doc_id", "left").withColumn(
        key, F.when(F.col(n).isNull(), F.col("doc_id").cast("long")).otherwise(-1 - F.shiftrightunsigned(text, 1))), key


def without(docs: DataFrame, keyed: DataFrame, key: str, decisions: DataFrame, dropped: str) -> DataFrame:
    """The rows of ``keyed`` for which no row of ``decisions`` meets ``dropped``, with the columns of ``docs``."""
    return keyed.join(decisions.where(dropped).select(key).distinct(), key, "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; without labels it rejects none."""
    keyed, key = with_key(docs)
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias(key), "quality")
    return without(docs, keyed, key, score_quality(keyed, labels, id_col=key), "predicted = 0")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of each document and text."""
    own, doc, sha = (free_name(docs, name) for name in ("_text", "_id", "_sha"))
    dropped = copy_groups(docs).where("not kept").select(F.col("doc_id").alias(doc), F.col("text_sha256").alias(sha)).distinct()
    rows = docs.withColumn(own, F.sha2(bare_text(F.col("text")), 256))
    left = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col(doc)) & (F.col(own) == F.col(sha)), "left_anti")
    return left.dropDuplicates(["doc_id", own]).select(*docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; texts without words are classes of their own."""
    keyed, key = with_key(docs)
    return without(docs, keyed, key, near_duplicates(keyed, id_col=key), "not kept")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights; documents without words stay."""
    keyed, key = with_key(docs)
    copies, copy = free_name(keyed, "_copies"), free_name(keyed, "_copy")
    taken = mix_sources(keyed, id_col=key).where(F.col(key).isNotNull()).dropDuplicates([key]).select(
        key, F.col("copies").cast("int").alias(copies))
    return keyed.join(taken, key, "left").withColumn(
        copy, F.explode(F.array_repeat(F.lit(0), F.coalesce(copies, F.lit(1))))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of 4096 tokens; null texts hold their end mark only."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each stored before the next one reads it."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/stage_{step}")
    return docs
