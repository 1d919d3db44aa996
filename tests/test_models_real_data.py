import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import auctions, delays


def test_delay_regression_matches_numpy_least_squares(spark, sf001):
    t = delays.trimmed(spark, sf001).collect()
    train = [r for r in t if str(r.date) <= "2024-04-15"]
    test = [r for r in t if str(r.date) > "2024-04-15"]
    hours = sorted({r.hour for r in train})

    def design(rows):
        return np.array([[1.0] + [1.0 if r.hour == h else 0.0 for h in hours[1:]] for r in rows])
    beta, *_ = np.linalg.lstsq(design(train), np.array([r.late_arr for r in train], float), rcond=None)
    y = np.array([r.late_arr for r in test], float)
    pred = design(test) @ beta
    mse = float(np.mean((y - pred) ** 2))
    r2 = 1 - mse / float(np.var(y))
    got = {(r.model, r.split): r for r in delays.delay_regression(spark, sf001).collect()}
    a = got[("A", "test")]
    assert a.n == len(test) and a.p == len(hours) - 1
    assert abs(a.mse - mse) < 1e-6 * max(1.0, mse) and abs(a.r2 - r2) < 1e-6
    n, p = len(test), len(hours) - 1
    if n - p - 1 > 0:
        assert abs(a.adj_r2 - (1 - (1 - r2) * (n - 1) / (n - p - 1))) < 1e-6
    m = got[("mean", "test")]
    assert abs(m.mse - float(np.mean((y - np.mean([r.late_arr for r in train])) ** 2))) < 1e-6


def test_stratified_split_counts_on_sales(spark, sf001):
    s = auctions.auction_stratified_split(spark, sf001, seed=11)
    per = {r.label: (r.n, r.test) for r in s.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_train")).alias("test")).collect()}
    for n, test in per.values():
        assert test == math.floor(0.2 * n + 0.5)
    assert s.select("parcelid", "closingdate").distinct().count() == s.count()


def test_null_band_permutation_law(spark, sf001):
    rows = auctions.neighborhood_rate_null_band(spark, sf001).collect()
    clean = auctions.clean(spark, sf001)
    p = clean.agg(F.avg("label")).first()[0]
    for r in rows:
        assert abs(r.perm_rate - p) <= 4 * math.sqrt(p * (1 - p) / (200 * r.n)) + 1e-12
        assert abs(r.low - (p - 2 * math.sqrt(p * (1 - p) / r.n))) < 1e-12
        assert r.outside == (r.rate < r.low or r.rate > r.high)


def test_feature_set_cv_matches_per_fold_refits(spark, sf001, tmp_path):
    from quarry.operators.regression import fit_ols
    from quarry.operators.sampling import balanced_folds
    got = {(r.feature_set, r.fold): r for r in delays.delay_feature_set_cv(spark, sf001, out_dir=str(tmp_path)).collect()}
    t = balanced_folds(delays.trimmed(spark, sf001), 5, None, ["f_num", "date", "late_arr", "late_land", "taxi_act"], 42).cache()
    for name, (cats, nums) in delays.FEATURE_SETS.items():
        vals = []
        for fold in range(5):
            m = fit_ols(t.where(F.col("fold") != fold), "late_arr", cats, nums)
            r = t.where(F.col("fold") == fold).agg(F.count(F.lit(1)).alias("n"),
                                                   F.sqrt(F.avg(F.pow(F.col("late_arr") - m.predict(), 2))).alias("e")).first()
            assert got[(name, fold)].n_test == r["n"] and abs(got[(name, fold)].rmse - r["e"]) < 1e-6
            vals.append(r["e"])
        assert abs(got[(name, -1)].rmse - sum(vals) / 5) < 1e-6
        assert got[(name, -1)].n_test == t.count()


def test_feature_table_uses_training_rows_only(spark, sf001, tmp_path):
    from quarry.functions.geo import vincenty_miles_np
    feats = auctions.build_feature_table(spark, sf001, out_dir=str(tmp_path)).collect()
    clean = {(r.parcelid, r.closingdate): r for r in auctions.clean(spark, sf001).collect()}
    train = [r for r in feats if r.is_train]
    lat = np.array([clean[(r.parcelid, r.closingdate)].latitude for r in train])
    lng = np.array([clean[(r.parcelid, r.closingdate)].longitude for r in train])
    lab = np.array([r.label for r in train])
    pid = np.array([r.parcelid for r in train])
    rates = {}
    for r in train:
        nb = clean[(r.parcelid, r.closingdate)].neighborhood
        rates.setdefault(nb, []).append(r.label)
    bounds = [0, 0.1, 0.25, 0.33, 0.45, 0.75]
    for r in feats[::4]:
        c = clean[(r.parcelid, r.closingdate)]
        d = vincenty_miles_np(np.full(len(train), c.latitude), np.full(len(train), c.longitude), lat, lng)
        other = pid != r.parcelid
        for k, rad in enumerate([0.1, 0.2, 0.5]):
            m = (d < rad) & other
            assert (r[f"tcount_{k}"], r[f"ip_{k}"]) == (m.sum(), (m & (lab == 1)).sum())
        if c.neighborhood in rates:
            rate = sum(rates[c.neighborhood]) / len(rates[c.neighborhood])
            assert r.nbin == max(sum(1 for b in bounds if b < rate) - 1, 0)
        else:
            assert r.nbin == 3
        assert r.p_bin == (0 if c.price <= 5000 else 1 if c.price <= 20000 else 2)


def test_delay_one_hot_matches_python(spark, sf001):
    rows = delays.trimmed(spark, sf001).collect()
    train = [r for r in rows if str(r.date) <= "2024-04-15"]
    levels = {c: sorted({getattr(r, c) for r in train}) for c in ("hour", "quarter", "weekday")}
    want = {}
    for r in rows:
        feats = []
        for c in ("hour", "quarter", "weekday"):
            feats += [1 if getattr(r, c) == lv else 0 for lv in levels[c][1:]]
        want.setdefault((r.f_num, r.date, r.late_arr), []).append((str(r.date) <= "2024-04-15", feats))
    got = {}
    for r in delays.delay_one_hot(spark, sf001).collect():
        got.setdefault((r.f_num, r.date, r.late_arr), []).append((r.is_train, list(r.features)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_standardize_uses_train_mean_and_population_std(spark, sf001, tmp_path):
    feats = auctions.build_feature_table(spark, sf001, out_dir=str(tmp_path)).collect()
    z = {(r.parcelid, r.closingdate): r.z for r in auctions.auction_standardize(spark, sf001).collect()}
    train = [r for r in feats if r.is_train]
    for i, c in enumerate(auctions.Z_COLUMNS):
        vals = np.array([float(getattr(r, c)) for r in train])
        m, s = vals.mean(), vals.std()
        for r in feats[::25]:
            want = 0.0 if s == 0 else (float(getattr(r, c)) - m) / s
            assert abs(z[(r.parcelid, r.closingdate)][i] - want) < 1e-9


def test_independent_split_share_law(spark):
    from quarry.operators.sampling import independent_split
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    n_train = independent_split(df, ["k"], 0.8, seed=3).where(F.col("split") == "train").count()
    assert abs(n_train - 0.8 * 20000) <= 4 * math.sqrt(0.16 * 20000)
