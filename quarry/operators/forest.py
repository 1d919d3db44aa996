"""Random forests whose trees know which rows they have not seen.

Every tree weighs every row by a draw that is a hash of the row's key and the tree's number, so the
unseen rows of a tree (those of weight 0) are known at any time and nowhere stored. All trees grow
together, one level at a time: tasks count their rows by tree, node, feature and class, the counts of a
tree are summed, and its best splits go back to the driver. What moves has the size of the forest, not
of the table. A forest cut back to fewer trees or levels is the forest that would have been grown with
these limits, so one forest serves a whole grid of settings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import run_folder, write_and_reload

BINS = 32
#: Chances of a row being drawn at most 0, 1, 2, ... times in a sample as large as the table (Poisson with mean 1).
DRAWN = np.cumsum([0.36787944117, 0.36787944117, 0.18393972059, 0.06131324020, 0.01532831005, 0.00306566201, 0.00051094367])
#: The same by the leading 16 bits of a hash, and whether further bits decide.
DRAWN_BY_BITS = np.searchsorted(DRAWN, np.arange(1 << 16) / (1 << 16), side="right")
UNDECIDED = DRAWN_BY_BITS != np.searchsorted(DRAWN, np.arange(1, (1 << 16) + 1) / (1 << 16), side="right")


@dataclass
class Forest:
    """Trees as arrays (tree, node); node i has children 2i + 1 and 2i + 2.

    ``feature`` is -1 at leaves, rows with a bin above ``bound`` go right, ``share`` is the weighted
    share of class 1 among the rows that a tree drew into a node.
    """

    feature: np.ndarray
    bound: np.ndarray
    share: np.ndarray
    seed: int

    def descend(self, tree: int, bins: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Nodes one level below ``node``; rows in leaves stay where they are."""
        feature = self.feature[tree][node]
        right = bins[np.arange(len(bins)), feature] > self.bound[tree][node]
        return np.where(feature >= 0, 2 * node + 1 + right, node)

    def shares(self, tree: int, columns: np.ndarray, node: int = 0) -> np.ndarray | float:
        """Share of class 1 in the leaf that each row reaches from ``node``; ``columns`` holds a row for each feature."""
        feature = self.feature[tree, node]
        if feature < 0:
            return self.share[tree, node]
        right, left = (self.shares(tree, columns, 2 * node + side) for side in (2, 1))
        return np.where(columns[feature] > self.bound[tree, node], right, left)


def drawn_weights(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often the sample of ``tree`` holds each row."""
    with np.errstate(over="ignore"):
        h = keys.astype(np.uint64) + np.uint64(((seed << 20) + tree + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        h ^= h >> np.uint64(31)
    bits = (h >> np.uint64(48)).view(np.int64)
    drawn, unsure = DRAWN_BY_BITS.take(bits), np.flatnonzero(UNDECIDED.take(bits))
    drawn[unsure] = np.searchsorted(DRAWN, (h[unsure] >> np.uint64(11)) / float(1 << 53), side="right")
    return drawn


def candidates(tree: int, level: int, n_features: int, tried: int, seed: int) -> np.ndarray:
    """Features that each node of a level may split by, chosen by seed, tree and level."""
    draws = np.random.default_rng([seed, tree, level]).random((1 << level, n_features))
    return np.argsort(draws, axis=1)[:, :tried]


def best_splits(counts: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, bound and (node, left, right) shares of class 1 for weighted counts (node, feature, bin, class).

    A split must lower the Gini impurity; nodes without such a split get feature -1. Ties go to the
    feature tried first, then to the lowest bound.
    """
    left = np.cumsum(counts, axis=2)
    whole = left[:, :1, -1:, :]
    right = whole - left

    def purity(part):
        n = part.sum(axis=-1)
        return np.divide((part ** 2).sum(axis=-1), n, out=np.zeros_like(n), where=n > 1e-9)

    gain = purity(left) + purity(right) - purity(whole)
    gain[(left.sum(axis=-1) <= 1e-9) | (right.sum(axis=-1) <= 1e-9)] = 0
    flat = np.round(gain.reshape(len(gain), -1), 9)
    best = flat.argmax(axis=1)
    node = np.arange(len(gain))
    slot, bound = np.divmod(best, counts.shape[2])

    def share(part):
        return np.divide(part[:, 1], part.sum(axis=1), out=np.full(len(part), 0.5), where=part.sum(axis=1) > 0)

    shares = np.stack([share(whole[:, 0, 0]), share(left[node, slot, bound]), share(right[node, slot, bound])], axis=1)
    return np.where(flat[node, best] > 1e-7, tried[node, slot], -1), bound, shares


def bin_cuts(rows: DataFrame, features: str) -> list[list[float]]:
    """Cuts of each feature of an array column into at most ``BINS`` ranges with about equally many rows.

    Features with fewer values keep them apart.
    """
    size = rows.select(F.size(features)).first()
    size = size[0] if size else 0
    parts = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    cuts = rows.agg(*[F.percentile_approx(F.col(features)[i], parts, F.lit(10_000)).alias(f"c{i}") for i in range(size)]).first() if size else []
    return [sorted(set(c or [])) for c in cuts]


def bins_of(features: Column, cuts: list[list[float]]) -> Column:
    """The bin of each feature: the number of cuts below its value, so a cut is the greatest value of its bin."""
    bins = [sum((F.when(features[i] > c, 1).otherwise(0) for c in own), F.lit(0)).cast("byte") for i, own in enumerate(cuts)]
    return F.array(*bins).cast("array<byte>")


def binned_rows(rows: DataFrame, key_cols: list[str], features: str, label: str, cuts: list[list[float]] | None = None) -> DataFrame:
    """Columns key, label and bins (by ``cuts``, or those of the rows themselves)."""
    cuts = bin_cuts(rows, features) if cuts is None else cuts
    return rows.select(F.xxhash64(*key_cols).alias("key"), F.col(label).cast("int").alias("label"), bins_of(F.col(features), cuts).alias("bins"))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bins = batch.column("bins")
    values = bins.flatten().to_numpy().reshape(len(bins), -1).astype(np.int64)
    return batch.column("key").to_numpy(), batch.column("label").to_numpy().astype(np.int64), values


def grow_forest(binned: DataFrame, class_weights: tuple[float, float], trees: int, depth: int, seed: int = 42) -> Forest:
    """Grow ``trees`` trees of ``depth`` levels on the rows of ``binned_rows``."""
    spark = binned.sparkSession
    first = binned.select(F.size("bins")).first()
    n_features = first[0] if first else 0
    tried = max(1, int(np.sqrt(n_features)))
    nodes = (1 << depth + 1) - 1
    forest = Forest(np.full((trees, nodes), -1, np.int16), np.zeros((trees, nodes), np.int16), np.full((trees, nodes), 0.5), seed)

    for level in range(depth if n_features else 0):
        start, width = (1 << level) - 1, 1 << level
        shared = spark.sparkContext.broadcast(forest)

        def count(batches):
            forest = shared.value
            totals: dict[int, np.ndarray] = {}
            tries = [candidates(tree, level, n_features, tried, seed) for tree in range(trees)]
            for batch in batches:
                if not batch.num_rows:
                    continue
                keys, label, bins = _arrays(batch)
                columns = np.ascontiguousarray((bins * 2 + label[:, None]).T)
                for tree in range(trees):
                    weight = drawn_weights(keys, tree, seed)
                    node = np.zeros(len(keys), np.int64)
                    for _ in range(level):
                        node = forest.descend(tree, bins, node)
                    here = np.flatnonzero((weight > 0) & (node >= start))
                    if not len(here):
                        continue
                    node = node[here] - start
                    if width <= 4:  # With few nodes it is faster to count them one by one.
                        parts = [here[node == k] for k in range(width)] if level else [here]
                        n = np.concatenate([np.bincount(columns[f].take(part), weight.take(part), BINS * 2)
                                            for part, chosen in zip(parts, tries[tree]) for f in chosen]).astype(np.int64)
                    else:
                        chosen = tries[tree][node]
                        cell = ((node[:, None] * tried + np.arange(tried)) * BINS + bins[here[:, None], chosen]) * 2 + label[here, None]
                        n = np.bincount(cell.ravel(), np.repeat(weight[here], tried), width * tried * BINS * 2).astype(np.int64)
                    totals[tree] = totals[tree] + n if tree in totals else n
            for tree, n in totals.items():
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree], pa.int32()), pa.array([some.astype("<i4").tobytes()], pa.binary()), pa.array([n[some].tobytes()], pa.binary())],
                    ["tree", "cells", "n"])

        def split(table: pa.Table) -> pa.Table:
            tree = table.column("tree")[0].as_py()
            counts = np.zeros(width * tried * BINS * 2)
            for cells, n in zip(table.column("cells").to_pylist(), table.column("n").to_pylist()):
                counts[np.frombuffer(cells, "<i4")] += np.frombuffer(n, np.int64)
            feature, bound, shares = best_splits(
                counts.reshape(width, tried, BINS, 2) * np.array(class_weights), candidates(tree, level, n_features, tried, seed))
            return pa.table([pa.array([tree], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in (feature.astype("<i2"), bound.astype("<i2"), shares)]],
                            ["tree", "feature", "bound", "shares"])

        found = binned.mapInArrow(count, "tree int, cells binary, n binary").groupBy("tree").applyInArrow(
            split, "tree int, feature binary, bound binary, shares binary").collect()
        for r in found:
            feature, shares = np.frombuffer(r.feature, "<i2"), np.frombuffer(r.shares).reshape(-1, 3)
            own = slice(start, start + width)
            forest.feature[r.tree, own], forest.bound[r.tree, own] = feature, np.frombuffer(r.bound, "<i2")
            if not level:
                forest.share[r.tree, 0] = shares[0, 0]
            inner = start + np.flatnonzero(feature >= 0)
            forest.share[r.tree, 2 * inner + 1], forest.share[r.tree, 2 * inner + 2] = shares[inner - start, 1], shares[inner - start, 2]
        shared.unpersist()
        if not any((np.frombuffer(r.feature, "<i2") >= 0).any() for r in found):
            break
    return forest


def grid_accuracy(binned: DataFrame, forest: Forest, sizes: tuple[int, ...], depths: tuple[int, ...]) -> DataFrame:
    """Accuracy of the forest cut back to each number of trees and levels, on all rows and on unseen ones.

    A row's class is 1 if the mean share over its leaves is above one half. Out of bag, only trees that did
    not draw the row have a say; rows that all trees drew are left out. Columns: n_trees, max_depth, train_acc, oob_acc.
    """
    shared = binned.sparkSession.sparkContext.broadcast(forest)

    def judge(batches):
        forest = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, label, bins = _arrays(batch)
            everyone, unseen = (np.zeros((len(depths), len(keys))) for _ in range(2))
            voters, rows = np.zeros(len(keys)), []
            for tree in range(max(sizes)):
                free = drawn_weights(keys, tree, forest.seed) == 0
                voters += free
                node = np.zeros(len(keys), np.int64)
                for level in range(1, max(depths) + 1):
                    node = forest.descend(tree, bins, node)
                    if level in depths:
                        share = forest.share[tree][node]
                        everyone[depths.index(level)] += share
                        unseen[depths.index(level)] += share * free
                if tree + 1 in sizes:
                    some = voters > 0
                    for d, depth in enumerate(depths):
                        right = (everyone[d] > (tree + 1) / 2) == label
                        out = (unseen[d] > voters / 2) == label
                        rows.append((tree + 1, depth, len(keys), int(right.sum()), int(some.sum()), int(out[some].sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["n_trees", "max_depth", "n", "right", "n_oob", "right_oob"])

    counted = binned.mapInArrow(judge, "n_trees long, max_depth long, n long, right long, n_oob long, right_oob long")
    return counted.groupBy(F.col("n_trees").cast("int").alias("n_trees"), F.col("max_depth").cast("int").alias("max_depth")).agg(
        (F.sum("right") / F.sum("n")).alias("train_acc"), F.try_divide(F.sum("right_oob"), F.sum("n_oob")).alias("oob_acc"))


def forest_grid(rows: DataFrame, key_cols: list[str], features: str, label: str, class_weights: tuple[float, float],
                sizes: tuple[int, ...], depths: tuple[int, ...], seed: int = 42) -> DataFrame:
    """``grid_accuracy`` of one forest grown on ``rows``; no rows give an empty result."""
    binned = write_and_reload(binned_rows(rows, key_cols, features, label), f"{run_folder(rows.sparkSession, 'forest')}/binned")
    return grid_accuracy(binned, grow_forest(binned, class_weights, max(sizes), max(depths), seed), sizes, depths)


@dataclass
class ForestModel:
    """A grown forest with the cuts of its features."""

    forest: Forest
    cuts: list[list[float]]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` (of classes 0 and 1, the mean share over all trees) and ``prediction`` to rows with a vector ``features``."""
        shared = rows.sparkSession.sparkContext.broadcast(self.forest)

        @F.pandas_udf("double")
        def share(bins: pd.Series) -> pd.Series:
            forest, columns = shared.value, np.ascontiguousarray(np.stack(bins.to_numpy()).T) if len(bins) else np.zeros((0, 0))
            total = np.zeros(len(bins))
            for tree in range(len(forest.feature)):
                total += forest.shares(tree, columns)
            return pd.Series(total / len(forest.feature))

        p = F.col("_share")
        return rows.withColumn("_share", share(bins_of(vector_to_array("features"), self.cuts))).withColumns({
            "probability": array_to_vector(F.array(1 - p, p)), "prediction": (p > 0.5).cast("double")}).drop("_share")

    def save(self, rows: DataFrame, path: str) -> None:
        """Write a row for each tree, and the cuts."""
        f, spark = self.forest, rows.sparkSession
        trees = [(t, f.feature[t].tolist(), f.bound[t].tolist(), f.share[t].tolist()) for t in range(len(f.feature))]
        spark.createDataFrame(trees, "tree int, feature array<int>, bound array<int>, share array<double>").write.mode("overwrite").parquet(f"{path}/trees")
        spark.createDataFrame(list(enumerate(self.cuts)), "feature int, cuts array<double>").write.mode("overwrite").parquet(f"{path}/cuts")


@dataclass
class ForestClassifier:
    """Fits a forest to rows with columns ``features`` (vector), ``label`` and ``w``, a weight for each class."""

    key_cols: list[str]
    trees: int
    depth: int
    seed: int = 42

    def fit(self, rows: DataFrame) -> ForestModel:
        weights = {r["label"]: r["w"] for r in rows.groupBy("label").agg(F.first("w").alias("w")).collect()}
        plain = rows.select(*self.key_cols, "label", vector_to_array("features").alias("x"))
        cuts = bin_cuts(plain, "x")
        binned = write_and_reload(binned_rows(plain, self.key_cols, "x", "label", cuts), f"{run_folder(rows.sparkSession, 'forest')}/binned")
        return ForestModel(grow_forest(binned, (weights.get(0, 0.0), weights.get(1, 0.0)), self.trees, self.depth, self.seed), cuts)
