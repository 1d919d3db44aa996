"""Mini-batch training on made-up rows and on stored spectrograms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import minibatch
from quarry.operators.minibatch import Network, probabilities, score_folds, train_folds, unpacked
from quarry.plans import detector


def test_a_step_follows_the_gradient():
    r = np.random.default_rng(1)
    x, label = r.normal(size=(16, 5)), r.integers(0, 2, 16)
    network = Network(5, [1], penalty=0.0)
    before = [w.copy() for w in network.weights]

    def loss(weights):
        return -np.log(probabilities(x, weights)[np.arange(16), label]).mean()

    assert network.update(x, label) == pytest.approx(loss(before))
    for w, old, k in zip(network.weights, before, range(4)):
        for at in list(np.ndindex(old.shape))[:10]:
            up, down = ([v.copy() for v in before] for _ in range(2))
            up[k][at] += 1e-5
            down[k][at] -= 1e-5
            slope = (loss(up) - loss(down)) / 2e-5
            if abs(slope) > 1e-6:
                assert (w[at] - old[at]) == pytest.approx(-network.rate * np.sign(slope), rel=1e-2)
    assert all((a == b).all() for a, b in zip(unpacked(network.packed()), network.weights))


def test_every_pass_takes_all_full_batches(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(103, 4))
    rows = spark.createDataFrame([(i, int(v[0] + v[1] > 0), i % 3, v.tolist()) for i, v in enumerate(x)], "id long, label int, fold int, x array<double>").repartition(7)
    trained = train_folds(rows, "id", [0, 1, 2], 30, batch_size=8)
    batches = {(r.fold, r.epoch): r.n for r in trained.where("weights is null").groupBy("fold", "epoch").agg(F.max("batch").alias("n")).collect()}
    assert batches == {(f, e): (103 - len(range(f, 103, 3))) // 8 for f in range(3) for e in range(1, 31)}
    assert trained.where("weights is null").count() == sum(batches.values())
    scored = score_folds(rows, "id", trained).toPandas()
    assert len(scored) == 309 and ((scored.id % 3 == scored.fold) == (scored.split == "test")).all()
    assert ((scored.p1 > 0.5) == (scored.label == 1)).mean() > 0.9
    assert train_folds(rows.limit(0), "id", [0, 1], 2).count() == 0 and train_folds(rows.limit(5), "id", [0, 1], 2).count() == 0


def test_large_tables_train_pass_by_pass_with_the_same_result(spark, monkeypatch):
    r = np.random.default_rng(4)
    rows = spark.createDataFrame([(i, int(v[0] > 0), i % 2, v.tolist()) for i, v in enumerate(r.normal(size=(50, 3)))], "id long, label int, fold int, x array<double>")
    at_once = train_folds(rows, "id", [0, 1], 5, batch_size=4).collect()
    sorted_passes, plain = [], minibatch._train_passes

    def noted(rows, key, folds, first, last, *rest):
        sorted_passes.append(last - first + 1)
        return plain(rows, key, folds, first, last, *rest)
    monkeypatch.setattr(minibatch, "_train_passes", noted)
    monkeypatch.setattr(minibatch, "SORTED_ROWS", 100)
    in_parts = train_folds(rows, "id", [0, 1], 5, batch_size=4).collect()
    assert sorted_passes == [2, 2, 1]
    assert sorted(map(str, in_parts)) == sorted(map(str, at_once)) and len(at_once) == 2 * 5 * 6 + 2


def test_detector_learns_from_stored_spectrograms(spark, sf001, tmp_path):
    losses = detector.detector_crossval_losses(spark, sf001, out_dir=str(tmp_path)).toPandas()
    assert np.isfinite(losses.loss).all() and (losses.loss >= 0).all()
    assert losses.groupby(["fold", "epoch"]).batch.apply(lambda b: sorted(b) == list(range(1, len(b) + 1))).all()
    assert (losses.groupby("fold").apply(lambda f: f.groupby("epoch").size().nunique()) == 1).all() and set(losses.epoch) == set(range(1, 13))
    by_epoch = losses.groupby("epoch").loss.mean()
    assert by_epoch[12] < 0.6 * by_epoch[1]
    held = spark.read.parquet(f"{tmp_path}/held_out")
    used = detector.checked_spectrograms(spark, sf001).where("reason is null and actual in (0, 1)").count()
    assert held.count() == held.select("spec_id").distinct().count() == used
    assert held.agg(F.avg((F.col("pred") == F.col("label")).cast("double"))).first()[0] > 0.7
