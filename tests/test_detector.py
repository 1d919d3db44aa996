import os

import numpy as np
import pytest

from quarry.plans.detector import class_probabilities, detector_network_scores


def _slow_layer(x, weights, bias):
    height, width = (x.shape[1] - 5) // 2 + 1, (x.shape[2] - 5) // 2 + 1
    y = np.zeros((len(weights), height, width))
    for u, w in enumerate(weights):
        for i in range(height):
            for j in range(width):
                y[u, i, j] = max(0.0, bias[u] + np.dot(w, x[:, 2 * i:2 * i + 5, 2 * j:2 * j + 5].ravel()))
    return np.array([[[y[u, 2 * i:2 * i + 2, 2 * j:2 * j + 2].max() for j in range(width // 2)]
                      for i in range(height // 2)] for u in range(len(weights))])


def test_probabilities_equal_a_plain_walk_through_the_network():
    rng = np.random.default_rng(5)
    layers = {name: (rng.normal(size=shape) * 0.1, rng.normal(size=shape[0]))
              for name, shape in {"c1": (10, 25), "c2": (20, 250), "f1": (100, 700), "f2": (2, 100)}.items()}
    db = -80 * rng.random((2, 128 * 108))
    got = class_probabilities(db, layers)
    for row, p in zip(db, got):
        x = _slow_layer(_slow_layer((row.reshape(1, 128, 108) + 40) / 40, *layers["c1"]), *layers["c2"]).ravel()
        for name in ("f1", "f2"):
            x = np.maximum(0, layers[name][0] @ x + layers[name][1])
        assert np.allclose(p, np.exp(x) / np.exp(x).sum())


def test_a_silent_network_is_undecided():
    layers = {name: (np.zeros(shape), np.zeros(shape[0]))
              for name, shape in {"c1": (10, 25), "c2": (20, 250), "f1": (100, 700), "f2": (2, 100)}.items()}
    assert class_probabilities(np.zeros((1, 128 * 108)), layers).tolist() == [[0.5, 0.5]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_spectrogram_is_scored_or_rejected(spark, data_root, tmp_path, folder):
    data = os.path.join(data_root, folder)
    scores = detector_network_scores(spark, data, str(tmp_path)).toPandas()
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert len(scores) and rejected.where("reason is null").count() == 0
    assert len(scores) + rejected.count() == spark.read.parquet(f"{data}/labelled_spectrograms.parquet").count()
    assert np.allclose(scores["p0"] + scores["p1"], 1)
