"""Least-squares regression on one-hot and numeric features by the normal equations.

The Gram matrix X'X and X'y are summed in one distributed aggregate (p(p+1)/2 + p sums,
with map-side combining); only that p x p state reaches the driver, where it is solved.
Levels of categorical columns are fitted on the fitting rows; the first sorted level is
dropped and an unseen level encodes as all zeros.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


@dataclass
class LinearModel:
    categorical: list[str]
    numeric: list[str]
    levels: dict[str, list] = field(default_factory=dict)
    coef: list[float] | None = None  # intercept first; None when the fit was rank-deficient

    @property
    def n_features(self) -> int:
        return sum(len(v) - 1 for v in self.levels.values()) + len(self.numeric)

    def design(self) -> list[Column]:
        """Feature columns (without intercept), in order: categorical indicators, then numeric."""
        cols = []
        for c in self.categorical:
            for lv in self.levels[c][1:]:
                cols.append(F.when(F.col(c) == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)))
        cols += [F.col(c).cast("double") for c in self.numeric]
        return cols

    def predict(self) -> Column:
        if self.coef is None:
            return F.lit(None).cast("double")
        terms = [F.lit(self.coef[0])] + [x * F.lit(b) for x, b in zip(self.design(), self.coef[1:])]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    def to_json(self) -> str:
        return json.dumps({"categorical": self.categorical, "numeric": self.numeric,
                           "levels": self.levels, "coef": self.coef})

    @staticmethod
    def from_json(text: str) -> "LinearModel":
        d = json.loads(text)
        return LinearModel(d["categorical"], d["numeric"], d["levels"], d["coef"])


def fit_levels(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Sorted distinct non-null values per categorical column (bounded by their cardinality)."""
    out = {}
    for c in cols:
        out[c] = sorted(r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().collect())
    return out


def fit_ols(df: DataFrame, y: str, categorical: list[str], numeric: list[str]) -> LinearModel:
    """Ordinary least squares with intercept; ``coef`` is None for a rank-deficient design.

    Rows are first summed by their distinct inputs, so the products are formed once per combination.
    """
    cells = df.groupBy(*categorical, *numeric).agg(F.count(y).alias("_n"), F.sum(F.col(y).cast("double")).alias("_y")).where("_n > 0")
    cells = stored(cells)
    model = LinearModel(categorical, numeric, fit_levels(cells, categorical))
    xs = [F.lit(1.0)] + model.design()
    p = len(xs)
    aggs = [F.sum(xs[i] * xs[j] * F.col("_n")).alias(f"g_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(xs[i] * F.col("_y")).alias(f"b_{i}") for i in range(p)]
    row = cells.agg(*aggs).first()
    gram = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            gram[i, j] = gram[j, i] = row[f"g_{i}_{j}"] or 0.0
    rhs = np.array([row[f"b_{i}"] or 0.0 for i in range(p)])
    if np.linalg.matrix_rank(gram) < p:
        return model
    model.coef = [float(v) for v in np.linalg.solve(gram, rhs)]
    return model


def regression_metrics(df: DataFrame, y: str, pred: str, group_cols: list[str], p: int) -> DataFrame:
    """n, p, mse, rmse, mae, r2 and adjusted r2 = 1 - (1 - r2)(n - 1)/(n - p - 1) per group."""
    yy, pp = F.col(y).cast("double"), F.col(pred)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg((yy - pp) * (yy - pp)).alias("mse"),
        F.avg(F.abs(yy - pp)).alias("mae"), F.var_pop(yy).alias("_vy"))
    r2 = F.when(F.col("_vy") > 0, F.lit(1.0) - F.col("mse") / F.col("_vy"))
    denom = F.col("n") - F.lit(p) - 1
    adj = F.when(denom > 0, F.lit(1.0) - (F.lit(1.0) - r2) * (F.col("n") - 1) / denom)
    return agg.select(*group_cols, "n", F.lit(p).cast("int").alias("p"), "mse",
                      F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"), adj.alias("adj_r2"))
