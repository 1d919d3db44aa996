"""Penalised logistic regression for many settings and folds in shared passes over the rows.

Newton's method: one pass sums loss, slope and curvature of all models at once, so the number of passes
is that of the slowest model, however many there are. The sums are small (models x features squared)
and solved on the driver: in closed form for the ridge, coordinate by coordinate for the lasso.
Every model minimises ``sum(weight x loss) + penalty / c`` with a free intercept, over the rows outside
its fold; classes weigh alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 60


class Setting(NamedTuple):
    """One model: its penalty (``l1`` or ``l2``), its strength ``c``, and the fold it does not see."""

    penalty: str
    c: float
    fold: int


def class_weights(rows: DataFrame, settings: list[Setting]) -> np.ndarray:
    """Weights of classes 0 and 1 for each model, balanced over the rows it sees; 0 for a class it never sees."""
    counts = rows.groupBy("fold", "label").agg(F.count("*").alias("n")).collect()
    seen = np.array([[sum(r.n for r in counts if r.label == label and r.fold != s.fold) for label in (0, 1)] for s in settings], float)
    return np.where(seen > 0, seen.sum(axis=1, keepdims=True) / np.maximum(2 * seen, 1), 0.0)


def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs with a last column of ones, labels and folds of a batch."""
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return np.column_stack([x, np.ones(len(x))]), batch.column("label").to_numpy(), batch.column("fold").to_numpy()


def curvatures(x: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """``x.T @ diag(b) @ x`` for each column b of ``bend``, as one row each.

    Products of inputs are the same for all models, so they are made once and summed by one matrix product.
    """
    width = x.shape[1]
    one, other = np.triu_indices(width)
    half = np.zeros((bend.shape[1], len(one)))
    for i in range(0, len(x), 2048):
        part = x[i: i + 2048].T
        half += bend[i: i + 2048].T @ (part[one] * part[other]).T
    full = np.empty((len(half), width, width))
    full[:, one, other] = full[:, other, one] = half
    return full.reshape(len(half), -1)


def newton_sums(rows: DataFrame, models: np.ndarray, weights: np.ndarray, folds: np.ndarray) -> np.ndarray:
    """Loss, slope and curvature of each model, side by side in its row."""
    n_models, width = models.shape

    def partial(batches):
        sums = np.zeros((n_models, 1 + width + width * width))
        for batch in batches:
            if not batch.num_rows:
                continue
            x, label, fold = columns(batch)
            weight = weights[:, label].T * (fold[:, None] != folds)
            margin = x @ models.T
            surprise = np.logaddexp(0, -margin)  # of class 1; that of class 0 is greater by the margin
            p = np.exp(-surprise)
            sums[:, 0] += (weight * (surprise + (1 - label[:, None]) * margin)).sum(axis=0)
            sums[:, 1: 1 + width] += (weight * (p - label[:, None])).T @ x
            sums[:, 1 + width:] += curvatures(x, weight * p * (1 - p))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

    total = np.zeros(n_models * (1 + width + width * width))
    for r in rows.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow().to_batches():
        total[r.column("cell").to_numpy()] = r.column("value").to_numpy()
    return total.reshape(n_models, -1)


def lasso_minimum(at: np.ndarray, slope: np.ndarray, curvature: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Minimum of each model's quadratic around ``at`` plus ``strength`` times the sizes of its coefficients."""
    best = at.copy()
    pull = slope.copy()
    for _ in range(1000):
        largest = 0.0
        for j in range(at.shape[1]):
            bend = curvature[:, j, j] + 1e-12
            free = best[:, j] - pull[:, j] / bend
            new = np.sign(free) * np.maximum(np.abs(free) - strength[:, j] / bend, 0)
            step = new - best[:, j]
            pull += curvature[:, :, j] * step[:, None]
            best[:, j] = new
            largest = max(largest, np.abs(step).max(initial=0))
        if largest < 1e-9:
            break
    return best


def fit_settings(rows: DataFrame, settings: list[Setting], tolerance: float = 1e-6) -> np.ndarray:
    """Coefficients of every setting, the intercept last; ``rows`` has columns x (numbers), label (0, 1) and fold.

    A step that raises a model's objective is halved. Models whose objective or step has settled leave
    the passes. A model that sees one class only always says that class. Without rows there is nothing
    to fit, and all coefficients are missing.
    """
    first = rows.select(F.size("x").alias("n")).first()
    if first is None:
        return np.empty((len(settings), 0))
    width = first.n + 1
    weights, folds = class_weights(rows, settings), np.array([s.fold for s in settings])
    lasso = np.array([s.penalty == "l1" for s in settings])
    strength = np.repeat([[1 / s.c] for s in settings], width, axis=1)
    strength[:, -1] = 0

    at, step = np.zeros((len(settings), width)), np.zeros((len(settings), width))
    at[:, -1] = np.sign(weights[:, 1]) - np.sign(weights[:, 0])
    value, going = np.full(len(settings), np.inf), np.flatnonzero(weights.all(axis=1))
    for _ in range(PASSES if len(going) else 0):
        trial = at[going] + step[going]
        sums = newton_sums(rows, trial, weights[going], folds[going])
        size = np.where(lasso[going, None], np.abs(trial), trial ** 2 / 2)
        objective = sums[:, 0] + (strength[going] * size).sum(axis=1)
        moved = np.abs(objective - value[going]) > 1e-11 * objective
        better = objective <= value[going]
        step[going[~better]] /= 2
        took = going[better]
        at[took], value[took] = trial[better], objective[better]
        slope, curvature = sums[better, 1: 1 + width], sums[better, 1 + width:].reshape(-1, width, width)
        for kind in (True, False):
            of = lasso[took] == kind
            models = took[of]
            if kind:
                step[models] = lasso_minimum(at[models], slope[of], curvature[of], strength[models]) - at[models]
            elif len(models):
                bend = curvature[of] + np.eye(width) * (strength[models] + 1e-12)[:, None, :]
                step[models] = -np.linalg.solve(bend, (slope[of] + strength[models] * at[models])[:, :, None])[:, :, 0]
        going = going[moved & (np.abs(step[going]).max(axis=1) > tolerance)]
        if not len(going):
            break
    return at


def held_out_f1(rows: DataFrame, settings: list[Setting], models: np.ndarray) -> np.ndarray:
    """F1 of class 1 for each model over the fold it has not seen; 0 where it finds none."""
    folds = np.array([s.fold for s in settings])

    def partial(batches):
        hits = np.zeros((3, len(folds)), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, label, fold = columns(batch)
                held, said, true = fold[:, None] == folds, x @ models.T > 0, label[:, None] == 1
                hits += np.array([(held & said & true).sum(axis=0), (held & said).sum(axis=0), (held & true).sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(folds))), *map(pa.array, hits)], ["model", "both", "said", "true"])

    found = np.zeros(len(folds))
    if models.shape[1]:
        for r in rows.mapInArrow(partial, "model long, both long, said long, true long").groupBy("model").agg(
                *[F.sum(c).alias(c) for c in ("both", "said", "true")]).collect():
            found[r.model] = 2 * r.both / max(r.said + r.true, 1)
    return found
