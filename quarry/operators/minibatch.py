"""A small two-class network trained in mini-batches, one model for each fold of a table.

Each model sees the rows of all other folds once a pass, in a new seeded order, and is updated after
every batch. Rows reach a fold's task sorted by pass and draw, so the task holds the network and one
batch, whatever the size of the table; folds train side by side. Small tables are trained in one job,
large ones in a job for each pass or a few, so that no task sorts all passes at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_order
from quarry.session import run_folder, write_and_reload

HIDDEN = 16
# A task sorts about as many rows at a time, or those of one pass.
SORTED_ROWS = 100_000


class Network:
    """One hidden layer with rectified units and a softmax over two classes, updated by Adam."""

    def __init__(self, inputs: int, seed: list[int], rate: float = 0.002, penalty: float = 1e-3):
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, np.sqrt(2 / inputs), (inputs, HIDDEN)), np.zeros(HIDDEN),
                        draw.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, 2)), np.zeros(2)]
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        self.rate, self.penalty, self.steps = rate, penalty, 0

    def update(self, x: np.ndarray, label: np.ndarray) -> float:
        """Mean cross-entropy of a batch, then one step down its gradient."""
        a, b, c, d = self.weights
        hidden = np.maximum(x @ a + b, 0)
        p = probabilities(x, self.weights)
        own = np.arange(len(x)), label
        loss = -np.log(np.maximum(p[own], 1e-300)).mean()
        p[own] -= 1
        p /= len(x)
        back = (p @ c.T) * (hidden > 0)
        gradients = [x.T @ back + self.penalty * a, back.sum(axis=0), hidden.T @ p + self.penalty * c, p.sum(axis=0)]
        self.steps += 1
        for w, g, (mean, spread) in zip(self.weights, gradients, self.moments):
            mean += 0.1 * (g - mean)
            spread += 0.001 * (g * g - spread)
            w -= self.rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(spread / (1 - 0.999 ** self.steps)) + 1e-8)
        return float(loss)

    def packed(self) -> bytes:
        return np.concatenate([w.ravel() for w in self.weights]).tobytes()


def unpacked(data: bytes) -> list[np.ndarray]:
    """The weights behind ``Network.packed``."""
    flat = np.frombuffer(data)
    inputs = (len(flat) - 3 * HIDDEN - 2) // HIDDEN
    parts = np.split(flat, np.cumsum([inputs * HIDDEN, HIDDEN, 2 * HIDDEN]))
    return [parts[0].reshape(inputs, HIDDEN), parts[1], parts[2].reshape(HIDDEN, 2), parts[3]]


def probabilities(x: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Probabilities of both classes for each row of ``x``."""
    a, b, c, d = weights
    score = np.maximum(x @ a + b, 0) @ c + d
    odds = np.exp(score - score.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def inputs_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(float)


def train_folds(rows: DataFrame, key: str, folds: list[int], passes: int, batch_size: int = 16, seed: int = 42) -> DataFrame:
    """Train a model for each of ``folds`` on the rows (key, fold, label, x) of all other folds.

    Columns: fold, epoch, batch (both from 1), loss (mean cross-entropy of the batch before its update);
    a fold's last row has nulls there and the trained ``weights``. The rows left over at the end of a
    pass that do not fill a batch are not used in it. Folds without a full batch have no rows.
    """
    together = min(passes, max(1, SORTED_ROWS // max(rows.count(), 1)))
    path, networks = f"{run_folder(rows.sparkSession, 'minibatch')}/trained", {}
    for first in range(1, passes + 1, together):
        last = min(first + together - 1, passes)
        part = write_and_reload(_train_passes(rows, key, folds, first, last, networks, batch_size, seed), f"{path}/until={last}")
        networks = {r["fold"]: pickle.loads(r["network"]) for r in part.where("network is not null").collect()}  # one small network a fold
    trained = rows.sparkSession.read.parquet(path)
    return trained.where((F.col("until") == passes) | F.col("network").isNull()).drop("until", "network")


def _train_passes(rows: DataFrame, key: str, folds: list[int], first: int, last: int, networks: dict[int, Network],
                  batch_size: int, seed: int) -> DataFrame:
    """Passes ``first`` to ``last`` of ``train_folds``, going on from the state of ``networks``; the new state is in column ``network``."""
    others = rows.select("label", "x", F.col(key).alias("key"), "fold").withColumn(
        "model", F.explode(F.filter(F.array(*map(F.lit, folds)), lambda f: f != F.col("fold")))).withColumn(
        "epoch", F.explode(F.sequence(F.lit(first), F.lit(last))))
    ordered = others.select("model", "epoch", seeded_order(seed, "model", "epoch", "key").alias("draw"), "key", "label", "x").repartitionByRange(
        len(folds), "model").sortWithinPartitions("model", "epoch", "draw", "key")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, at, done = None, (None, None), 0
        x, label = np.zeros((0, 0)), np.zeros(0, np.int64)
        names = ["fold", "epoch", "batch", "loss", "weights", "network"]
        types = [pa.int32()] * 3 + [pa.float64(), pa.binary(), pa.binary()]

        def emit(found):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            model, epoch = batch.column("model").to_numpy(), batch.column("epoch").to_numpy()
            values, labels = inputs_of(batch), batch.column("label").to_numpy().astype(np.int64)
            begins = np.flatnonzero((np.diff(model, prepend=-1) != 0) | (np.diff(epoch, prepend=-1) != 0))
            found = []
            for begin, end in zip(begins, np.append(begins[1:], len(model))):
                if (model[begin], epoch[begin]) != at:
                    if model[begin] != at[0]:
                        if network is not None and network.steps:
                            found.append((at[0], None, None, None, network.packed(), pickle.dumps(vars(network))))
                        network = Network(values.shape[1], [seed, int(model[begin])])
                        vars(network).update(networks.get(int(model[begin]), {}))
                    at, done = (int(model[begin]), int(epoch[begin])), 0
                    x, label = values[:0], labels[:0]
                x, label = np.concatenate([x, values[begin:end]]), np.concatenate([label, labels[begin:end]])
                while len(x) >= batch_size:
                    done += 1
                    found.append((*at, done, network.update(x[:batch_size], label[:batch_size]), None, None))
                    x, label = x[batch_size:], label[batch_size:]
            if found:
                yield emit(found)
        if network is not None and network.steps:
            yield emit([(at[0], None, None, None, network.packed(), pickle.dumps(vars(network)))])

    return ordered.mapInArrow(train, "fold int, epoch int, batch int, loss double, weights binary, network binary")


def score_folds(rows: DataFrame, key: str, trained: DataFrame) -> DataFrame:
    """Class probabilities of every row under the model of every fold of ``train_folds``.

    Columns: the key, label, fold (the model's), split (test where the model has not seen the row), p0, p1.
    """
    models = {r["fold"]: r["weights"] for r in trained.where("weights is not null").collect()}  # one small network a fold
    kind = rows.schema[key].dataType.simpleString()

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                own, x = batch.column("fold").to_numpy(), inputs_of(batch)
                for fold, weights in models.items():
                    p = probabilities(x, unpacked(weights))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key"), batch.column("label"), pa.array([fold] * len(x), pa.int32()),
                         pa.array(np.where(own == fold, "test", "train").tolist(), pa.string()), pa.array(p[:, 0]), pa.array(p[:, 1])],
                        ["key", "label", "fold", "split", "p0", "p1"])

    return rows.select(F.col(key).alias("key"), F.col("label").cast("int").alias("label"), "fold", "x").mapInArrow(
        score, f"key {kind}, label int, fold int, split string, p0 double, p1 double").withColumnRenamed("key", key)
