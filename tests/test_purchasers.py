"""Purchaser models against closed forms, optimality conditions and brute force, on made-up rows and sales."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from quarry.plans.auctions import class_scores


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up model inputs: small whole numbers, so that many distances tie."""
    r = np.random.default_rng(3)
    rows = [(f"p{i:03d}", "2015-01-01", int(i % 3), int(x.sum() + r.integers(0, 4) > 6), 1.0 + i % 2, x.astype(float).tolist())
            for i, x in enumerate(r.integers(0, 5, (150, 3)))]
    df = spark.createDataFrame(rows, "parcelid string, closingdate string, fold int, label int, w double, x array<double>")
    return df.withColumn("features", array_to_vector("x")).drop("x").repartition(4).cache()


def as_arrays(df):
    rows = df.select("parcelid", "fold", "label", "w", vector_to_array("features").alias("x")).orderBy("parcelid").collect()
    return np.array([r.x for r in rows]), np.array([r.label for r in rows]), np.array([r.w for r in rows]), [r.fold for r in rows]


def test_class_scores_by_hand(spark):
    pairs = [(1, 1)] * 3 + [(0, 1)] * 2 + [(0, 0)] * 4 + [(1, 0)]
    got = class_scores(spark.createDataFrame(pairs, "y int, p int"), "y", "p", []).first()
    assert (got.tp, got.fp, got.tn, got.fn) == (3, 2, 4, 1)
    assert [got.accuracy, got.precision, got.recall, got.f1, got.specificity] == pytest.approx([0.7, 0.6, 0.75, 2 / 3, 2 / 3])
