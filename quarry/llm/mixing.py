"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``most`` copies. Among all rates that give each source
its target number of words, and each language its share of the corpus as far as the sources
allow, the chosen ones lie closest in relative entropy to reading everything equally often.
They have the form ``most / (1 + exp(-(a + b)))`` with a number ``a`` for the document's source
and ``b`` for its language, which Newton's method finds on the convex dual: each iteration sums
gradient and curvature over the corpus in Spark. Rates are then rounded to whole copies, largest
documents first, so that the smallest ones settle each source's remainder.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table, run_folder, write_and_reload

CHUNK_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space, tab, LF, VT, FF, CR."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that each source gives to the mix: columns source, source_size, n_docs, target.

    Sources in code point order, null last, take ``weights`` in turn. They share ``share`` times
    all words by weight; a source gives at most ``most`` times its own words, and what that
    leaves over goes to the others by weight. A source is at its limit exactly when raising
    all sources evenly to its level would not use up the words to be shared.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                        (place % len(weights) + 1).cast("int")))
    weighted = weighted.withColumn("cap", most * F.col("source_size")).withColumn("level", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    upto = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    shared = F.sum("source_size").over(everything) * share
    weighted = weighted.withColumn("shared", shared).withColumn(
        "full", F.sum("cap").over(upto) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(upto))
        <= F.col("shared"))
    spare = F.col("shared") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return weighted.select("source", "source_size", "n_docs", F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", spare * F.col("weight") / open_weight)).alias("target"))


def balanced_rates(cells: DataFrame, targets: DataFrame, most: float, iterations: int = 30,
                   tolerance: float = 1e-6) -> DataFrame:
    """Copies per document for each (source, language) cell, by Newton's method on the dual.

    ``cells`` has columns source, lang and words. The dual variables are one number per source
    and language; Spark sums each iteration's gradient and curvature per pair. A little ridge
    keeps a source at its limit, or a language that the sources cannot serve, from running off.
    """
    spark = cells.sparkSession
    goal = {(0, r.source): r.target for r in targets.collect()}
    n_words = sum(r.words for r in cells.groupBy("lang").agg(F.sum("words").alias("words")).collect())
    share = sum(goal.values()) / max(n_words, 1)
    goal |= {(1, r.lang): r.words * share for r in cells.groupBy("lang").agg(F.sum("words").alias("words")).collect()}
    names = list(goal)
    index = {name: i for i, name in enumerate(names)}
    wanted = np.array([goal[name] for name in names], float) / max(n_words, 1)
    ridge = np.array([1e-9 if kind == 0 else 1e-4 for kind, _ in names])
    dual = np.zeros(len(names))

    def with_rates() -> DataFrame:
        known = spark.createDataFrame([(k, n, float(dual[i])) for i, (k, n) in enumerate(names)], "kind int, name string, dual double")
        of_source = known.where("kind = 0").select(F.col("name").alias("s"), F.col("dual").alias("a"))
        of_lang = known.where("kind = 1").select(F.col("name").alias("l"), F.col("dual").alias("b"))
        joined = cells.join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("s"))).join(
            F.broadcast(of_lang), F.col("lang").eqNullSafe(F.col("l")))
        return joined.withColumn("rate", most / (1 + F.exp(-(F.col("a") + F.col("b"))))).select(*cells.columns, "rate")

    for _ in range(iterations if n_words else 0):
        rate = F.col("rate")
        sums = with_rates().groupBy("source", "lang").agg(
            F.sum(F.col("words") * rate).alias("given"), F.sum(F.col("words") * rate * (1 - rate / most)).alias("curve")).collect()
        slope, curve = -wanted + ridge * dual, np.diag(ridge + 1e-12)
        for r in sums:
            i, j = index[0, r.source], index[1, r.lang]
            for x in (i, j):
                slope[x] += r.given / n_words
                curve[x, x] += r.curve / n_words
            curve[i, j] += r.curve / n_words
            curve[j, i] += r.curve / n_words
        step = np.clip(np.linalg.lstsq(curve, -slope, rcond=None)[0], -2, 2)
        dual += step
        if np.abs(step).max() < tolerance:
            break
    return with_rates()


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Whole copies of each document, so that sources give their target numbers of words.

    Columns: the id, size (words), source_size, target (its source's), copies (0 to ``most``),
    taken (copies times size). Null texts have size 0 and documents without words are taken once,
    null sources and languages are groups like others, repeated rows are decided one by one, an
    empty table gives no rows. A rerun over the same rows decides alike. The number of sources and
    languages is that of a mix's settings: their sums pass through Spark's driver.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mixing")
    sizes = write_and_reload(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.col(lang_col).cast("string").alias("lang"), word_count(F.col(text_col)).alias("size")), f"{folder}/sizes")
    targets = write_and_reload(source_targets(sizes, weights, share, most), f"{folder}/targets")
    cells = write_and_reload(sizes.groupBy("source", "lang").agg(F.sum("size").alias("words")), f"{folder}/cells")
    rates = balanced_rates(cells, targets, most)

    # The language side is only met as far as possible, so each source is brought to its target.
    given = rates.groupBy("source").agg(F.sum(F.col("rate") * F.col("words")).alias("given"))
    t, g, r = targets.alias("t"), given.alias("g"), rates.alias("r")
    plan = r.join(t, F.col("r.source").eqNullSafe(F.col("t.source"))).join(
        g, F.col("r.source").eqNullSafe(F.col("g.source"))).select(
        F.col("r.source").alias("s"), F.col("r.lang").alias("l"), "source_size", "n_docs", "target",
        F.least(F.lit(float(most)), F.when(F.col("target") >= most * F.col("source_size"), F.lit(float(most))).otherwise(
            F.col("rate") * F.col("target") / F.col("given"))).alias("rate"))
    plan = write_and_reload(plan, f"{folder}/rates")
    rated = sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("s")) & F.col("lang").eqNullSafe(F.col("l")))
    # A large source is rounded in chunks of bounded size, each to its own part of the target.
    chunk = F.pmod(F.xxhash64("id", F.lit("chunk")), F.ceil(F.col("n_docs") / CHUNK_ROWS)).cast("int")
    kind = sizes.schema["id"].dataType.simpleString()

    def round_copies(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("order", "ascending"), ("id", "ascending")])
        copies, owed = [], 0.0
        for size, rate in zip(table.column("size").to_pylist(), table.column("rate").to_pylist()):
            if size == 0:
                copies.append(1)
                continue
            owed += rate * size
            n = min(most, max(0, math.floor(owed / size + 0.5)))
            owed -= n * size
            copies.append(n)
        return table.select(["id", "size", "source_size", "target"]).append_column("copies", pa.array(copies, pa.int64()))

    return (rated.select("id", "size", "source_size", "target", "rate", "source", chunk.alias("chunk"),
                         F.xxhash64("id").alias("order"))
            .groupBy("source", "chunk")
            .applyInArrow(round_copies, f"id {kind}, size long, source_size long, target double, copies long")
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    return mix_sources(read_table(spark, data_dir, "documents"))
