"""Forests against plain Python on made-up rows."""

import numpy as np
import pytest

from quarry.operators import forest as forests


@pytest.fixture(scope="module")
def binned(spark):
    """Made-up rows: class 1 where the first feature is large, with some noise."""
    r = np.random.default_rng(8)
    x = np.column_stack([r.random(400), r.integers(0, 2, 400), r.integers(0, 3, 400), r.random(400), np.ones(400)])
    y = (x[:, 0] + 0.2 * x[:, 1] + 0.3 * r.random(400) > 0.75).astype(int)
    rows = spark.createDataFrame([(i, int(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))], "id long, y int, x array<double>")
    return forests.binned_rows(rows.repartition(5), ["id"], "x", "y").cache()


def gini(rows, weights):
    n = [sum(w * weights[c] for c, w, _ in rows if c == k) for k in (0, 1)]
    return sum(v * v for v in n) / sum(n) if sum(n) else 0.0


def plain_tree(rows, tree, level, place, depth, tried, weights, seed):
    """Nested (share, feature, bound, left, right) by trying every split of rows (class, weight, bins)."""
    total = sum(w * weights[c] for c, w, _ in rows)
    share = sum(w * weights[1] for c, w, _ in rows if c) / total if total else 0.5
    if level == depth:
        return (share,)
    best = (1e-7, None)
    for f in forests.candidates(tree, level, 5, tried, seed)[place]:
        for bound in range(forests.BINS):
            left, right = [r for r in rows if r[2][f] <= bound], [r for r in rows if r[2][f] > bound]
            if left and right:
                gain = round(gini(left, weights) + gini(right, weights) - gini(rows, weights), 9)
                if gain > best[0]:
                    best = (gain, (f, bound, left, right))
    if best[1] is None:
        return (share,)
    f, bound, left, right = best[1]
    return (share, f, bound, *(plain_tree(part, tree, level + 1, 2 * place + k, depth, tried, weights, seed) for k, part in enumerate((left, right))))


def leaf_share(node, bins, depth):
    while depth and len(node) > 1:
        node, depth = node[3 + (bins[node[1]] > node[2])], depth - 1
    return node[0]


def test_grid_equals_plain_forests(binned):
    weights, seed, sizes, depths = (0.8, 1.3), 5, (3, 6), (1, 3)
    forest = forests.grow_forest(binned, weights, 6, 3, seed)
    got = {(r.n_trees, r.max_depth): r for r in forests.grid_accuracy(binned, forest, sizes, depths).collect()}
    rows = [(r.key, r.label, list(r.bins)) for r in binned.collect()]
    keys = np.array([k for k, *_ in rows])
    drawn = [forests.drawn_weights(keys, t, seed) for t in range(6)]
    trees = [plain_tree([(y, w, b) for (_, y, b), w in zip(rows, drawn[t]) if w], t, 0, 0, 3, 2, weights, seed) for t in range(6)]
    assert len(got) == 4
    for (n, depth), r in got.items():
        shares = np.array([[leaf_share(tree, b, depth) for tree in trees[:n]] for _, _, b in rows])
        free = np.array(drawn[:n]).T == 0
        label = np.array([y for _, y, _ in rows])
        some = free.any(axis=1)
        out = (shares * free).sum(axis=1)[some] > free.sum(axis=1)[some] / 2
        assert r.train_acc == pytest.approx(np.mean((shares.mean(axis=1) > 0.5) == label))
        assert r.oob_acc == pytest.approx(np.mean(out == label[some]))
    assert got[6, 3].train_acc > 0.85


def test_weights_are_those_of_a_random_sample():
    w = forests.drawn_weights(np.arange(200_000), 3, 1)
    assert abs(w.mean() - 1) < 0.01 and abs((w == 0).mean() - np.exp(-1)) < 0.01
    assert abs(np.corrcoef(w, forests.drawn_weights(np.arange(200_000), 4, 1))[0, 1]) < 0.01


def test_no_rows_and_one_class(spark, binned):
    rows = spark.createDataFrame([(1, 1, [0.5]), (2, 1, [0.7])], "id long, y int, x array<double>")
    assert forests.forest_grid(rows.limit(0), ["id"], "x", "y", (1.0, 1.0), (2,), (2,)).count() == 0
    assert forests.forest_grid(rows, ["id"], "x", "y", (0.0, 1.0), (2,), (2,)).first().train_acc == 1.0


def test_a_fitted_forest_scores_new_rows_by_its_own_bins(spark, tmp_path):
    from pyspark.ml.functions import array_to_vector, vector_to_array

    r = np.random.default_rng(9)
    x = r.random((300, 3))
    rows = spark.createDataFrame([(i, int(a[0] > 0.6), 1.0 + int(a[0] > 0.6), a.tolist()) for i, a in enumerate(x)], "id long, label int, w double, x array<double>")
    rows = rows.withColumn("features", array_to_vector("x")).drop("x").repartition(3)
    model = forests.ForestClassifier(["id"], trees=1500, depth=2, seed=3).fit(rows.where("id < 200"))
    got = model.transform(rows).select("id", "label", "prediction", vector_to_array("probability")[1].alias("p")).orderBy("id").toPandas()
    bins = np.array([[sum(v > c for c in cuts) for v, cuts in zip(a, model.cuts)] for a in x])
    want = np.zeros(300)
    for tree in range(1500):
        node = np.zeros(300, np.int64)
        for _ in range(2):
            node = model.forest.descend(tree, bins, node)
        want += model.forest.share[tree][node] / 1500
    assert got.p.to_numpy() == pytest.approx(want) and (got.prediction == (got.p > 0.5)).all()
    assert (got.prediction == got.label)[200:].mean() > 0.9
    model.save(rows, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/trees").count() == 1500
