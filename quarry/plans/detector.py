"""Saxophone detectors on stored spectrograms: scores of a supplied network, and training in mini-batches.

Inputs: ``labelled_spectrograms`` (decibels, band by band) and ``detector_weights`` (one row per
output unit of the layers c1, c2, f1 and f2).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.minibatch import score_folds, train_folds
from quarry.operators.sampling import balanced_folds
from quarry.plans.audio import pooled_inputs, small_batches
from quarry.plans.auctions import class_scores
from quarry.session import read_table, run_folder, write_and_reload

BANDS, FRAMES = 128, 108
FILTER = 5


def network_layers(weights: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """(weights, biases) per layer, a row per unit. The network's fixed shape bounds its size."""
    layers: dict[str, list] = {}
    for r in weights.select("layer", "unit", "bias", "weights").orderBy("layer", "unit").collect():
        layers.setdefault(r["layer"], []).append(r)
    return {name: (np.array([r["weights"] for r in rows]), np.array([r["bias"] for r in rows]))
            for name, rows in layers.items()}


def _filtered(x: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Filters at every second place, negative results set to 0, then the maximum of each 2 x 2 square."""
    places = np.lib.stride_tricks.sliding_window_view(x, (FILTER, FILTER), axis=(2, 3))[:, :, ::2, ::2]
    kernels = weights.reshape(len(weights), x.shape[1], FILTER, FILTER)
    y = np.maximum(np.tensordot(places, kernels, axes=([1, 4, 5], [1, 2, 3])) + bias, 0)
    n, height, width, units = y.shape
    y = y[:, : height // 2 * 2, : width // 2 * 2].reshape(n, height // 2, 2, width // 2, 2, units).max(axis=(2, 4))
    return y.transpose(0, 3, 1, 2)


def class_probabilities(db: np.ndarray, layers: dict[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Probabilities of both classes for each row of decibels."""
    x = (db.reshape(-1, 1, BANDS, FRAMES) + 40.0) / 40.0
    x = _filtered(_filtered(x, *layers["c1"]), *layers["c2"]).reshape(len(x), -1)
    for name in ("f1", "f2"):
        weights, bias = layers[name]
        x = np.maximum(x @ weights.T + bias, 0)
    odds = np.exp(x - x.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def checked_spectrograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spectrograms with ``reason``, null for those that are whole and finite."""
    whole = (F.col("n_mels") == BANDS) & (F.col("n_frames") == FRAMES) & (F.size("db") == BANDS * FRAMES)
    finite = F.forall("db", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return read_table(spark, data_dir, "labelled_spectrograms").withColumn(
        "reason", F.when(~F.coalesce(whole, F.lit(False)), f"not {BANDS} x {FRAMES} values")
        .when(~finite, "a value is missing or not finite"))


def detector_network_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per whole spectrogram: actual class, predicted class and both probabilities under the supplied network.

    Spectrograms of another shape or with missing values are written to ``rejected`` with a reason.
    """
    out = out_dir or run_folder(spark, "detector_network_scores")
    layers = network_layers(read_table(spark, data_dir, "detector_weights"))
    checked = checked_spectrograms(spark, data_dir)
    checked.where("reason is not null").select("spec_id", "n_mels", "n_frames", "reason").write.mode(
        "overwrite").parquet(f"{out}/rejected")

    def score(batches):
        for pdf in batches:
            if len(pdf):
                p = class_probabilities(np.stack(pdf["db"].to_numpy()).astype(float), layers)
                yield pdf[["spec_id", "actual"]].assign(pred=(p[:, 1] > p[:, 0]).astype("int32"), p0=p[:, 0], p1=p[:, 1])
    with small_batches(spark):
        return write_and_reload(
            checked.where("reason is null").select("spec_id", "actual", "db").mapInPandas(
                score, "spec_id bigint, actual int, pred int, p0 double, p1 double"), f"{out}/scores")


def detector_crossval_losses(spark: SparkSession, data_dir: str, folds: int = 6, passes: int = 12, batch_size: int = 16,
                             seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Training loss of every mini-batch by fold and pass, with cross-validated scores written beside it.

    ``scores`` holds train and test scores per fold and their means (fold -1), ``held_out`` the prediction
    of every labelled spectrogram by the model that has not seen it.
    """
    out = out_dir or run_folder(spark, "detector_crossval_losses")
    usable = checked_spectrograms(spark, data_dir).where(F.col("reason").isNull() & F.col("actual").isin(0, 1))
    with small_batches(spark):
        rows = pooled_inputs(usable.select("spec_id", F.col("actual").alias("label"), F.transform(
            "db", lambda v: (v + 40) / 40).alias("values")), "spec_id")
        rows = write_and_reload(balanced_folds(rows, folds, "label", ["spec_id"], seed), f"{out}/inputs")
    trained = train_folds(rows, "spec_id", list(range(folds)), passes, batch_size, seed)
    scored = score_folds(rows, "spec_id", trained).withColumn("pred", (F.col("p1") > F.col("p0")).cast("int"))
    write_and_reload(scored.where(F.col("split") == "test"), f"{out}/held_out")
    scores = class_scores(scored, "label", "pred", ["fold", "split"])
    metrics = ("accuracy", "precision", "recall", "f1", "specificity")
    means = scores.groupBy("split").agg(F.sum("n").alias("n"), *[F.avg(c).alias(c) for c in metrics]).withColumn("fold", F.lit(-1))
    scores.select("fold", "split", "n", *metrics).unionByName(means).write.mode("overwrite").parquet(f"{out}/scores")
    return trained.where("weights is null").select("fold", "epoch", "batch", "loss")
