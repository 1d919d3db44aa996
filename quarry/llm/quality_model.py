"""A quality classifier made of a few readable rules.

Shallow trees are grown on text statistics of labelled documents. Every path in them is a rule: a
set of limits that a document meets or not. Logistic regression with a lasso penalty weighs the
rules and drops most of them; what is left is compiled into one Spark expression that scores any
number of documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.statistics import with_class_counts, with_words
from quarry.session import read_table, run_folder, write_and_reload

FEATURES = ["log_words", "word_length", "distinct_words", "short_words", "repeated_lines", "upper", "mark", "symbol",
            "digit", "other"]
#: One limit of a rule: feature, exclusive lower bound, inclusive upper bound.
Limit = tuple[str, float, float]


@dataclass
class RuleModel:
    """Weights of conjunctive rules over ``FEATURES``."""

    intercept: float
    rules: list[tuple[tuple[Limit, ...], float]]

    def score(self) -> Column:
        """Probability of good quality as a column expression."""
        margin = reduce(lambda a, r: a + F.when(holds(r[0]), F.lit(r[1])).otherwise(F.lit(0.0)), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-margin))


def holds(rule: tuple[Limit, ...]) -> Column:
    limits = []
    for name, low, high in rule:
        if low != float("-inf"):
            limits.append(F.col(name) > low)
        if high != float("inf"):
            limits.append(F.col(name) <= high)
    return reduce(lambda a, b: a & b, limits)


def text_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``FEATURES`` of every text, none of them null: shares are 0 for a text without words."""
    rows = with_class_counts(with_words(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text"))
    rows = rows.withColumn("n", F.size("_words")).withColumn("lines", F.split("_text", "\n"))
    chars, n = F.greatest("n_chars", F.lit(1)), F.greatest("n", F.lit(1))
    return rows.select(
        "id", F.log1p("n").alias("log_words"), ((F.col("n_chars") - F.col("n_blank")) / n).alias("word_length"),
        (F.size(F.array_distinct("_words")) / n).alias("distinct_words"),
        (F.size(F.filter("_words", lambda w: F.octet_length(w) <= 3)) / n).alias("short_words"),
        (1 - F.size(F.array_distinct("lines")) / F.size("lines")).alias("repeated_lines"),
        *[(F.col(f"n_{c}") / chars).alias(c) for c in ("upper", "mark", "symbol", "digit", "other")])


def tree_rules(description: str) -> set[tuple[Limit, ...]]:
    """The path to every node of a tree, as merged limits, from its printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        path = [x for x in path if x[0] < len(found[1])]
        path.append((len(found[1]), FEATURES[int(found[2])], found[3], float(found[4])))
        limits: dict[str, tuple[float, float]] = {}
        for _, name, sign, value in path:
            low, high = limits.get(name, (float("-inf"), float("inf")))
            limits[name] = (low, min(high, value)) if sign == "<=" else (max(low, value), high)
        rules.add(tuple(sorted((name, *bounds) for name, bounds in limits.items())))
    return rules


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Fit on rows with ``FEATURES`` and a 0/1 column ``label``.

    Without rows of both labels there is nothing to tell apart: the model then scores all
    documents alike, 1 without any labels.
    """
    seen = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleModel(-40.0 if 0.0 in seen else 40.0, [])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled).select("features", "label", *FEATURES)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(rows)
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))
    if not rules:
        return RuleModel(40.0 if seen[1.0] > seen[0.0] else -40.0, [])
    met = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(met)
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6])


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_training_rows: int = 50_000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a rule model learnt from ``labels`` (id, quality 0 or 1).

    Documents whose id's CRC-32 is a multiple of 5 are held out of training. Of the others, at
    most ``max_training_rows`` labelled ones are learnt from, chosen by a hash of the id. Only the
    text is scored. Columns: the id, held_out, score (0 to 1), predicted (1 from ``threshold`` on).
    Null texts count as empty and are scored, null labels are ignored, repeated rows and null ids
    give a row each, an empty table gives no rows, other columns are ignored.
    """
    features = write_and_reload(text_features(docs, id_col, text_col).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("id").cast("string")) % 5 == 0, F.lit(False))),
        f"{run_folder(docs.sparkSession, 'quality_model')}/features")
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col(id_col).alias("id"), F.col("quality").cast("double").alias("label"))
    labelled = features.where(~F.col("held_out")).join(known.dropDuplicates(["id"]), "id")
    labelled = labelled.orderBy(F.xxhash64("id"), "id").limit(max_training_rows).persist()
    try:
        model = fit_rules(labelled)
    finally:
        labelled.unpersist()
    return features.withColumn("score", model.score()).select(
        F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
