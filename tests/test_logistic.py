"""Logistic regressions fitted together against single fits and the conditions of a minimum, on made-up rows."""

import numpy as np
import pytest

from quarry.operators.logistic import Setting, class_weights, curvatures, fit_settings, held_out_f1

SETTINGS = [Setting(p, c, f) for p in ("l1", "l2") for c in (0.01, 1.0, 100.0) for f in (0, 1, 2)]


@pytest.fixture(scope="module")
def rows(spark):
    r = np.random.default_rng(5)
    x = np.column_stack([r.normal(size=(400, 4)), r.integers(0, 2, 400), np.zeros(400)])
    label = (x[:, 0] - x[:, 1] + r.normal(size=400) > 0.5).astype(int)
    return spark.createDataFrame([(a.tolist(), int(b), i % 3) for i, (a, b) in enumerate(zip(x, label))],
                                 "x array<double>, label int, fold int").repartition(5).cache()


def test_every_model_is_at_its_minimum(rows):
    models, weights = fit_settings(rows, SETTINGS), class_weights(rows, SETTINGS)
    data = rows.collect()
    x, y, fold = np.array([[*r.x, 1] for r in data]), np.array([r.label for r in data]), np.array([r.fold for r in data])
    for s, beta, weight in zip(SETTINGS, models, weights):
        seen = fold != s.fold
        slope = (weight[y] * (1 / (1 + np.exp(-x @ beta)) - y))[seen] @ x[seen]
        assert abs(slope[-1]) < 1e-4
        if s.penalty == "l2":
            assert np.abs(slope + beta / s.c)[:-1].max() < 1e-4
        else:
            # A coefficient is 0 where the slope cannot outweigh the penalty, and balances it elsewhere.
            assert (np.where(beta == 0, np.maximum(np.abs(slope) - 1 / s.c, 0), np.abs(slope + np.sign(beta) / s.c))[:-1] < 1e-4).all()


def test_missing_rows_and_classes(rows):
    assert held_out_f1(rows.limit(0), SETTINGS, fit_settings(rows.limit(0), SETTINGS)).tolist() == [0.0] * len(SETTINGS)
    assert held_out_f1(rows.where("label = 0"), SETTINGS[-1:], fit_settings(rows.where("label = 0"), SETTINGS[-1:])).tolist() == [0.0]


def test_curvatures_of_all_models_come_from_shared_products():
    r = np.random.default_rng(8)
    x, bend = r.normal(size=(5000, 6)), r.random((5000, 9))
    got = curvatures(x, bend).reshape(9, 6, 6)
    assert np.allclose(got, [(x * b[:, None]).T @ x for b in bend.T], rtol=1e-10, atol=1e-8)
    assert not curvatures(x[:0], bend[:0]).any()
