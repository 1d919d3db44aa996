"""Flight arrival jobs: tracker pages, crawl bookkeeping, lateness cleaning, statistics and regressions.

Inputs: ``flight_pages`` (stored tracker pages, one fetch per row) and ``flight_arrivals``
(arrivals saved by an earlier crawl, actual times stamped on the scheduled date).
Lateness is whole minutes (seconds floor-divided by 60) between actual and scheduled
times; a lateness below -120 minutes means the arrival was after midnight, so a day is
added to that actual time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import minutes_between
from quarry.operators.profile import box_stats, equal_width_histogram, pearson_pairs
from quarry.operators.regression import LinearModel, fit_levels, fit_ols
from quarry.operators.sampling import balanced_folds
from quarry.session import read_table, run_folder, write_and_reload
from quarry.sources.pages import latest_fetch, parse_pages

FENCE = 51
CUTOFF = "2024-04-15"
# Candidate feature sets of the lateness regression: (categorical, numeric) columns.
FEATURE_SETS = {
    "A": (["hour"], []),
    "B": (["quarter", "weekday"], []),
    "C": (["hour", "weekday"], []),
    "D": (["quarter", "weekday"], ["taxi_sch"]),
}
ARRIVAL_COLUMNS = ["airline", "f_num", "origin", "dest", "date", "land_act", "arr_act", "land_sch", "arr_sch"]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_pages")


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_arrivals")


# --- pages and crawl bookkeeping -------------------------------------------------------

def flight_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored page: flight fields from the URL, status and the four arrival times."""
    return parse_pages(_pages(spark, data_dir)).select(
        "page_id", "f_num", "flight_date", "route", "origin", "dest", "airline", "status",
        "land_act", "arr_act", "land_sch", "arr_sch")


def crawl_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs whose latest fetch failed, with the number of attempts and the last fetch time."""
    latest = latest_fetch(parse_pages(_pages(spark, data_dir)), ["url"])
    return latest.where(F.col("status") == "error").select(
        "url", "f_num", "flight_date", "attempts", F.col("fetched_at").alias("last_fetched_at"))


def dedupe_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per (f_num, date): exact repeats collapse; differing rows keep the greatest (land_act, arr_act)."""
    rest = [c for c in ARRIVAL_COLUMNS if c not in ("f_num", "date", "land_act", "arr_act")]
    best = F.max(F.struct("land_act", "arr_act", *rest)).alias("b")
    return arrivals.groupBy("f_num", "date").agg(best).select("f_num", "date", "b.*")


def flight_arrivals_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the latest arrived page per (flight, date) into the arrivals; list failed URLs for retry.

    Writes the merged snapshot, the retry list and a report of rows inserted and replaced.
    """
    out = out_dir or run_folder(spark, "flight_arrivals_upsert")
    parsed = parse_pages(_pages(spark, data_dir))
    latest = latest_fetch(parsed, ["f_num", "flight_date"])
    arrived = latest.where(F.col("status") == "arrived").select(
        "airline", "f_num", "origin", "dest", F.col("flight_date").alias("date"),
        "land_act", "arr_act", "land_sch", "arr_sch")
    existing = dedupe_arrivals(_arrivals(spark, data_dir))
    kept = existing.join(arrived.select("f_num", "date"), ["f_num", "date"], "left_anti")
    merged = write_and_reload(kept.select(*ARRIVAL_COLUMNS).unionByName(arrived.select(*ARRIVAL_COLUMNS)),
                              f"{out}/arrivals")
    by_url = latest_fetch(parsed, ["url"])
    by_url.where(F.col("status") == "error").select("url", "f_num", "flight_date", "attempts") \
        .write.mode("overwrite").parquet(f"{out}/retry")
    replaced = arrived.join(existing.select("f_num", "date"), ["f_num", "date"], "left_semi").count()
    inserted = arrived.count() - replaced
    spark.createDataFrame([(inserted, replaced)], "inserted long, replaced long") \
        .write.mode("overwrite").json(f"{out}/report")
    return merged


def flight_request_grid(spark: SparkSession, data_dir: str, start: str = "2024-06-30", days: int = 14) -> DataFrame:
    """One tracker URL per known flight and day, counting back ``days`` days from ``start``."""
    flights = parse_pages(_pages(spark, data_dir)).select("base_url", "f_num", "route", "origin", "dest") \
        .where(F.col("f_num") != "").distinct()
    grid = flights.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))) \
        .withColumn("request_date", F.date_sub(F.lit(start).cast("date"), F.col("_i")))
    url = F.concat_ws("/", F.col("base_url"), F.lit("live/flight"), F.col("f_num"), F.lit("history"),
                      F.date_format("request_date", "yyyyMMdd"), F.col("route"), F.col("origin"), F.col("dest"))
    return grid.select(url.alias("url"), "f_num", "route", "request_date")


def miss_streak_cutoff(spark: SparkSession, data_dir: str, max_misses: int = 7) -> DataFrame:
    """Per flight, dates from newest to oldest until the ``max_misses``-th consecutive no-flight day.

    Gaps and islands: a running count of resets (arrived or cancelled) splits the walk into
    islands, misses are counted inside each island, and the walk stops at the first row
    whose count reaches the limit. 'error' days neither count nor reset.
    """
    latest = latest_fetch(parse_pages(_pages(spark, data_dir)), ["f_num", "flight_date"])
    w = Window.partitionBy("f_num").orderBy(F.col("flight_date").desc())
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    reset = F.col("status").isin("arrived", "cancelled").cast("int")
    df = latest.select("f_num", "flight_date", "status").withColumn("_island", F.sum(reset).over(upto))
    island = Window.partitionBy("f_num", "_island").orderBy(F.col("flight_date").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("misses", F.sum((F.col("status") == "no flight").cast("int")).over(island).cast("int"))
    df = df.withColumn("_pos", F.row_number().over(w))
    stop = F.min(F.when(F.col("misses") >= max_misses, F.col("_pos"))).over(Window.partitionBy("f_num"))
    return df.withColumn("_stop", stop).where(F.col("_stop").isNull() | (F.col("_pos") <= F.col("_stop"))) \
        .select("f_num", "flight_date", "status", "misses")


# --- lateness ---------------------------------------------------------------------------

def clean_delays(arrivals: DataFrame, fence: int = FENCE) -> DataFrame:
    """Lateness, taxi times and calendar features per clean arrival, with ``trimmed`` = late_arr <= fence."""
    a = arrivals.dropDuplicates()
    for c in ("land_act", "arr_act", "land_sch", "arr_sch"):
        a = a.where(F.col(c).isNotNull())
    raw_land = minutes_between("land_sch", "land_act")
    raw_arr = minutes_between("arr_sch", "arr_act")
    a = (a.withColumn("_rl", raw_land).withColumn("_ra", raw_arr)
         .withColumn("land_act", F.when(F.col("_rl") < -120, F.col("land_act") + F.expr("INTERVAL 1 DAY"))
                     .otherwise(F.col("land_act")))
         .withColumn("arr_act", F.when(F.col("_ra") < -120, F.col("arr_act") + F.expr("INTERVAL 1 DAY"))
                     .otherwise(F.col("arr_act")))
         .withColumn("late_land", F.when(F.col("_rl") < -120, F.col("_rl") + 1440).otherwise(F.col("_rl")).cast("int"))
         .withColumn("late_arr", F.when(F.col("_ra") < -120, F.col("_ra") + 1440).otherwise(F.col("_ra")).cast("int"))
         .withColumn("taxi_act", minutes_between("land_act", "arr_act"))
         .withColumn("taxi_sch", minutes_between("land_sch", "arr_sch"))
         .where(F.col("taxi_sch") >= 0)
         .withColumn("hour", F.hour("arr_sch").cast("int"))
         .withColumn("quarter", F.floor(F.col("hour") / 6).cast("int"))
         .withColumn("weekday", F.weekday("arr_sch").cast("int"))
         .withColumn("trimmed", F.col("late_arr") <= fence))
    return a.select("f_num", "date", "airline", "late_land", "late_arr", "taxi_act", "taxi_sch", "hour",
                    "quarter", "weekday", "trimmed")


def delays(spark: SparkSession, data_dir: str, fence: int = FENCE) -> DataFrame:
    return clean_delays(_arrivals(spark, data_dir), fence)


def trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays(spark, data_dir).where("trimmed")


def flight_delay_clean(spark: SparkSession, data_dir: str, fence: int = FENCE,
                       out_dir: str | None = None) -> DataFrame:
    """Clean lateness table; writes the full table and the trimmed (late_arr <= fence) table."""
    out = out_dir or run_folder(spark, "flight_delay_clean")
    full = write_and_reload(delays(spark, data_dir, fence), f"{out}/full")
    full.where("trimmed").write.mode("overwrite").parquet(f"{out}/trimmed")
    return full


def lateness_iqr_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean arrivals with gate lateness at or below the upper Tukey fence; the removed count is written."""
    out = out_dir or run_folder(spark, "lateness_iqr_filter")
    d = delays(spark, data_dir)
    q = d.agg(F.percentile(F.col("late_arr").cast("double"), [0.25, 0.75]).alias("q"), F.count(F.lit(1)).alias("n")).first()
    fence = q["q"][1] + 1.5 * (q["q"][1] - q["q"][0]) if q["q"] else None
    kept = d.where(F.col("late_arr") <= F.lit(fence)).select("f_num", "date", "late_arr", F.lit(fence).alias("fence"))
    kept = write_and_reload(kept, f"{out}/kept")
    spark.createDataFrame([(q["n"] - kept.count(), fence)], "removed long, fence double") \
        .write.mode("overwrite").json(f"{out}/report")
    return kept


def lateness_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gate lateness and counts by date, weekday, quarter of day and hour, with a count-scaled mean."""
    t = trimmed(spark, data_dir)
    long = t.select("late_arr", F.explode(F.array(
        F.struct(F.lit("date").alias("dim"), F.date_format("date", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("weekday").alias("dim"), F.col("weekday").cast("string").alias("value")),
        F.struct(F.lit("quarter").alias("dim"), F.col("quarter").cast("string").alias("value")),
        F.struct(F.lit("hour").alias("dim"), F.col("hour").cast("string").alias("value")))).alias("d"))
    g = long.groupBy("d.dim", "d.value").agg(F.count(F.lit(1)).alias("n"), F.avg("late_arr").alias("mean_late"))
    total = F.sum("n").over(Window.partitionBy("dim"))
    return g.select("dim", "value", "n", "mean_late", (F.col("mean_late") * F.col("n") / total).alias("scaled"))


def lateness_histogram(spark: SparkSession, data_dir: str, bins: int = 30, lo: float | None = None,
                       hi: float | None = None) -> DataFrame:
    """Equal-width histogram of gate lateness over all clean arrivals (range defaults to min..max)."""
    d = delays(spark, data_dir)
    if lo is None or hi is None:
        mm = d.agg(F.min("late_arr"), F.max("late_arr")).first()
        lo = float(mm[0]) if lo is None else lo
        hi = float(mm[1]) if hi is None else hi
    return equal_width_histogram(d, "late_arr", bins, lo, hi)


def lateness_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of gate lateness per weekday (trimmed rows)."""
    b = box_stats(trimmed(spark, data_dir), "late_arr", "weekday")
    return b.select("weekday", F.col("n").cast("bigint"), "q1", "median", "q3",
                    F.col("whisker_low").cast("int"), F.col("whisker_high").cast("int"),
                    F.col("outliers").cast("bigint"))


DELAY_COLUMNS = ["late_land", "late_arr", "taxi_act", "taxi_sch", "hour", "quarter", "weekday"]


def delay_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of lateness, taxi and calendar columns."""
    return pearson_pairs(trimmed(spark, data_dir), DELAY_COLUMNS)


def delay_temporal_split(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Trimmed arrivals labelled 'train' up to ``cutoff`` and 'test' after it."""
    t = trimmed(spark, data_dir)
    return t.select("f_num", "date", "late_arr", F.when(F.col("date") <= F.lit(cutoff).cast("date"), "train")
                    .otherwise("test").alias("split"))


def delay_one_hot(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Indicators of hour, quarter and weekday levels fitted on training dates (first level dropped)."""
    t = trimmed(spark, data_dir).withColumn("is_train", F.col("date") <= F.lit(cutoff).cast("date"))
    model = LinearModel(["hour", "quarter", "weekday"], [])
    model.levels = fit_levels(t.where("is_train"), model.categorical)
    feats = F.array(*[x.cast("int") for x in model.design()]) if model.n_features else F.array().cast("array<int>")
    return t.select("f_num", "date", "late_arr", "is_train", feats.alias("features"))


def fit_feature_sets(train: DataFrame, y: str = "late_arr") -> dict[str, LinearModel]:
    """OLS for every candidate feature set from one Gram aggregate over a superset design.

    Levels come from the fitting rows (one aggregate); each set's normal equations are a
    sub-matrix of the shared Gram matrix, so all sets cost two passes over the rows.
    """
    cats = sorted({c for cs, _ in FEATURE_SETS.values() for c in cs})
    nums = sorted({c for _, ns in FEATURE_SETS.values() for c in ns})
    seen = train.agg(*[F.collect_set(c).alias(c) for c in cats]).first()
    levels = {c: sorted(v for v in (seen[c] or []) if v is not None) for c in cats}
    names, grams = _fold_grams(train.withColumn("fold", F.lit(0)), cats, nums, levels, y)
    index = {n: i for i, n in enumerate(names)}
    models = {}
    for name, (scats, snums) in FEATURE_SETS.items():
        m = LinearModel(scats, snums, {c: levels[c] for c in scats})
        if 0 in grams:
            g, b = grams[0][0], grams[0][1]
            cols = [index["_one"]] + [index[f"{c}={lv}"] for c in scats for lv in levels[c][1:]] + \
                [index[c] for c in snums]
            sub = g[np.ix_(cols, cols)]
            if np.linalg.matrix_rank(sub) == len(cols):
                m.coef = [float(v) for v in np.linalg.solve(sub, b[cols])]
        models[name] = m
    return models


def _fit_and_score(train: DataFrame, scored: DataFrame, y: str = "late_arr") -> tuple[dict, DataFrame]:
    """Fit every feature set on ``train``; add one prediction column per model to ``scored``."""
    models = fit_feature_sets(train, y)
    mean = train.agg(F.avg(y)).first()[0]
    out = scored
    for name, m in models.items():
        out = out.withColumn(f"pred_{name}", m.predict())
    out = out.withColumn("pred_mean", F.lit(mean).cast("double"))
    return models, out


def _all_metrics(scored: DataFrame, models: dict, y: str = "late_arr") -> DataFrame:
    """n, p, mse, rmse, mae, r2 and adjusted r2 of every model per split, in one aggregate."""
    names = list(models) + ["mean"]
    yy = F.col(y).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(yy).alias("vy")]
    for nm in names:
        err = yy - F.col(f"pred_{nm}")
        aggs += [F.avg(err * err).alias(f"mse_{nm}"), F.avg(F.abs(err)).alias(f"mae_{nm}")]
    rows = []
    for r in scored.groupBy("split").agg(*aggs).collect():
        for nm in names:
            p = models[nm].n_features if nm in models else 0
            mse, mae, n, vy = r[f"mse_{nm}"], r[f"mae_{nm}"], r["n"], r["vy"]
            r2 = (1.0 - mse / vy) if (mse is not None and vy) else None
            adj = (1.0 - (1.0 - r2) * (n - 1) / (n - p - 1)) if (r2 is not None and n - p - 1 > 0) else None
            rows.append((nm, r["split"], n, p, mse, None if mse is None else float(np.sqrt(mse)), mae, r2, adj))
    return scored.sparkSession.createDataFrame(
        rows, "model string, split string, n bigint, p int, mse double, rmse double, mae double, r2 double, adj_r2 double")


def delay_regression(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """OLS lateness models per feature set, fitted on training dates; hold-out metrics against the train mean.

    All sets are fitted from one Gram aggregate and scored in one metrics aggregate.
    """
    out = out_dir or run_folder(spark, "delay_regression")
    t = trimmed(spark, data_dir).withColumn(
        "split", F.when(F.col("date") <= F.lit(cutoff).cast("date"), "train").otherwise("test"))
    t = write_and_reload(t, f"{out}/input")
    models, scored = _fit_and_score(t.where(F.col("split") == "train"), t)
    spark.createDataFrame([(k, m.to_json()) for k, m in models.items()], "model string, spec string") \
        .write.mode("overwrite").json(f"{out}/models")
    scored.where(F.col("split") == "test").write.mode("overwrite").parquet(f"{out}/test_predictions")
    return _all_metrics(scored, models)


def _fold_grams(t, cats: list[str], nums: list[str], levels: dict, y: str = "late_arr"):
    """Per fold, the Gram matrix of [1, all category indicators, numeric columns] and X'y, y'y, n.

    Rows are first summed by fold and distinct inputs, then one aggregate grouped by fold forms the
    products; every candidate design is a subset of these columns.
    """
    names = ["_one"] + [f"{c}={lv}" for c in cats for lv in levels[c]] + list(nums)
    xs = [F.lit(1.0)] + [F.when(F.col(c) == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0))
                         for c in cats for lv in levels[c]] + [F.col(c).cast("double") for c in nums]
    p = len(xs)
    yy = F.col(y).cast("double")
    cells = t.groupBy("fold", *cats, *nums).agg(F.count(F.lit(1)).alias("_n"), F.sum(yy).alias("_y"), F.sum(yy * yy).alias("_yy"))
    aggs = [F.sum(xs[i] * xs[j] * F.col("_n")).alias(f"g_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(xs[i] * F.col("_y")).alias(f"b_{i}") for i in range(p)]
    aggs += [F.sum("_yy").alias("yy"), F.sum("_n").alias("n")]
    out = {}
    for row in cells.groupBy("fold").agg(*aggs).collect():
        g = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
        out[row["fold"]] = (g, np.array([row[f"b_{i}"] or 0.0 for i in range(p)]), row["yy"] or 0.0, row["n"])
    return names, out


def delay_feature_set_cv(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    """Cross-validated RMSE per fold (and their mean as fold -1) for each candidate feature set.

    One aggregate gives each fold's Gram matrix over all candidate columns. A fold's fit
    uses the other folds' summed Gram restricted to its design (levels seen in the fitting
    rows, first dropped), and its held-out RMSE follows from the fold's own sums:
    ||y - Xb||^2 = y'y - 2 b'X'y + b'X'Xb (an unseen level contributes nothing).
    """
    out = out_dir or run_folder(spark, "delay_feature_set_cv")
    t = balanced_folds(trimmed(spark, data_dir), k, None, ["f_num", "date", "late_arr", "late_land", "taxi_act"], seed)
    t = write_and_reload(t, f"{out}/folds")
    cats = sorted({c for cs, _ in FEATURE_SETS.values() for c in cs})
    nums = sorted({c for _, ns in FEATURE_SETS.values() for c in ns})
    present = {}
    for row in t.groupBy("fold").agg(*[F.collect_set(c).alias(c) for c in cats]).collect():
        present[row["fold"]] = {c: set(row[c]) for c in cats}
    levels = {c: sorted(set().union(*[present[f][c] for f in present])) for c in cats}
    names, grams = _fold_grams(t, cats, nums, levels)
    index = {n: i for i, n in enumerate(names)}
    rows = []
    for name, (scats, snums) in FEATURE_SETS.items():
        fold_rmse = []
        for fold in range(k):
            fit_folds = [f for f in grams if f != fold]
            cols = [index["_one"]]
            for c in scats:
                seen = sorted(set().union(*[present[f][c] for f in fit_folds]))
                cols += [index[f"{c}={lv}"] for lv in seen[1:]]
            cols += [index[c] for c in snums]
            g = sum(grams[f][0] for f in fit_folds)[np.ix_(cols, cols)]
            b = sum(grams[f][1] for f in fit_folds)[cols]
            n_test = grams[fold][3] if fold in grams else 0
            rmse = None
            if np.linalg.matrix_rank(g) == len(cols) and n_test:
                beta = np.linalg.solve(g, b)
                gf, bf, yy = grams[fold][0][np.ix_(cols, cols)], grams[fold][1][cols], grams[fold][2]
                sse = yy - 2.0 * float(beta @ bf) + float(beta @ gf @ beta)
                rmse = float(np.sqrt(max(sse, 0.0) / n_test))
            rows.append((name, fold, int(n_test), rmse))
            fold_rmse.append(rmse)
        ok = [v for v in fold_rmse if v is not None]
        rows.append((name, -1, sum(r[2] for r in rows if r[0] == name and r[1] >= 0),
                     sum(ok) / len(ok) if ok and len(ok) == len(fold_rmse) else None))
    return spark.createDataFrame(rows, "feature_set string, fold int, n_test bigint, rmse double")


def delay_holdout_gain(spark: SparkSession, data_dir: str, last_days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Refit hour + weekday OLS on all but the last ``last_days`` dates; hold-out RMSE gain over the mean."""
    out = out_dir or run_folder(spark, "delay_holdout_gain")
    t = trimmed(spark, data_dir)
    dates = [r[0] for r in t.select("date").distinct().orderBy(F.col("date").desc()).limit(last_days).collect()]
    first_holdout = min(dates)
    t = t.withColumn("_hold", F.col("date") >= F.lit(first_holdout))
    fit = t.where(~F.col("_hold"))
    m = fit_ols(fit, "late_arr", ["hour", "weekday"], [])
    mean = fit.agg(F.avg("late_arr")).first()[0]
    spark.createDataFrame([("ols", m.to_json())], "model string, spec string").write.mode("overwrite").json(f"{out}/model")
    hold = t.where("_hold").select("f_num", "date", "late_arr", m.predict().alias("pred_ols"),
                                   F.lit(mean).cast("double").alias("pred_mean"))
    hold = write_and_reload(hold, f"{out}/holdout_predictions")
    r = hold.agg(F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg(F.pow(F.col("late_arr") - F.col("pred_ols"), 2))).alias("ols"),
                 F.sqrt(F.avg(F.pow(F.col("late_arr") - F.col("pred_mean"), 2))).alias("mean")).first()
    gain = (r["mean"] - r["ols"]) if r["mean"] is not None and r["ols"] is not None else None
    return spark.createDataFrame([("ols", r["n"], r["ols"]), ("mean", r["n"], r["mean"]), ("gain", r["n"], gain)],
                                 "model string, n_test bigint, rmse double")


def forecast_new_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lateness forecast for every arrival crawled after the history ends, beside what really happened.

    The model (taxi time, weekday and hour) is fitted on the trimmed history alone and saved; the error of
    the forecast and that of always predicting the history's mean are written to ``report``. ``expected`` is
    null everywhere if the history does not determine the model.
    """
    out = out_dir or run_folder(spark, "forecast_new_arrivals")
    history = write_and_reload(trimmed(spark, data_dir), f"{out}/history")
    model = fit_ols(history, "late_arr", ["weekday", "hour"], ["taxi_sch"])
    spark.createDataFrame([("ols", model.to_json())], "model string, spec string").write.mode("overwrite").json(f"{out}/model")
    mean = history.agg(F.avg("late_arr")).first()[0]

    last = _arrivals(spark, data_dir).agg(F.max("date")).first()[0]
    latest = latest_fetch(parse_pages(_pages(spark, data_dir)).where("flight_date is not null"), ["f_num", "flight_date"])
    new = latest.where(F.col("status") == "arrived").withColumnRenamed("flight_date", "date")
    if last is not None:
        new = new.where(F.col("date") > F.lit(last))
    rows = write_and_reload(clean_delays(new.select(*ARRIVAL_COLUMNS)).select(
        "f_num", F.col("date").alias("flight_date"), "weekday", "hour", "taxi_sch", "late_arr", model.predict().alias("expected")),
        f"{out}/forecast")
    rows.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("late_arr") - F.col("expected"), 2))).alias("rmse_forecast"),
             F.sqrt(F.avg(F.pow(F.col("late_arr") - F.lit(mean).cast("double"), 2))).alias("rmse_mean")).write.mode(
        "overwrite").json(f"{out}/report")
    return rows


def flight_reliability_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per flight number, how often it is cancelled or late and how late it usually is.

    History and latest crawl are merged first; a day whose latest page says cancelled is no arrival.
    """
    out = out_dir or run_folder(spark, "flight_reliability_report")
    arrivals = clean_delays(flight_arrivals_upsert(spark, data_dir, out)).select("f_num", "date", "late_arr")
    latest = latest_fetch(parse_pages(_pages(spark, data_dir)).where("flight_date is not null"), ["f_num", "flight_date"])
    cancelled = latest.where(F.col("status") == "cancelled").select("f_num", F.col("flight_date").alias("date"))
    days = arrivals.join(cancelled, ["f_num", "date"], "left_anti").unionByName(cancelled, allowMissingColumns=True)
    late, n = F.col("late_arr"), F.count("late_arr")
    stats = days.groupBy("f_num").agg(
        n.alias("n_arrived"), F.count_if(late.isNull()).alias("n_cancelled"), F.percentile(late.cast("double"), 0.5).alias("median_late"),
        F.avg((late > 0).cast("double")).alias("late_share"), F.avg((late > FENCE).cast("double")).alias("very_late_share"))
    return stats.select("f_num", "n_arrived", "n_cancelled", (F.col("n_cancelled") / (F.col("n_arrived") + F.col("n_cancelled"))).alias(
        "cancelled_share"), "median_late", "late_share", "very_late_share")


# --- reference SQL (DuckDB dialect, tables as views named like the inputs) ------------------

FLIGHT_DELAY_CLEAN_SQL = """
WITH a AS (
  SELECT DISTINCT * FROM flight_arrivals
  WHERE land_act IS NOT NULL AND arr_act IS NOT NULL AND land_sch IS NOT NULL AND arr_sch IS NOT NULL),
r AS (
  SELECT *, CAST(floor(date_diff('microsecond', land_sch, land_act) / 60000000.0) AS INTEGER) AS rl,
            CAST(floor(date_diff('microsecond', arr_sch, arr_act) / 60000000.0) AS INTEGER) AS ra
  FROM a),
s AS (
  SELECT f_num, date, airline, land_sch, arr_sch,
         CASE WHEN rl < -120 THEN land_act + INTERVAL 1 DAY ELSE land_act END AS land_act,
         CASE WHEN ra < -120 THEN arr_act + INTERVAL 1 DAY ELSE arr_act END AS arr_act,
         CASE WHEN rl < -120 THEN rl + 1440 ELSE rl END AS late_land,
         CASE WHEN ra < -120 THEN ra + 1440 ELSE ra END AS late_arr
  FROM r)
SELECT f_num, date, airline, late_land, late_arr,
       CAST(floor(date_diff('microsecond', land_act, arr_act) / 60000000.0) AS INTEGER) AS taxi_act,
       CAST(floor(date_diff('microsecond', land_sch, arr_sch) / 60000000.0) AS INTEGER) AS taxi_sch,
       CAST(hour(arr_sch) AS INTEGER) AS hour, CAST(floor(hour(arr_sch) / 6) AS INTEGER) AS quarter,
       CAST((dayofweek(arr_sch) + 6) % 7 AS INTEGER) AS weekday, late_arr <= 51 AS trimmed
FROM s
WHERE floor(date_diff('microsecond', land_sch, arr_sch) / 60000000.0) >= 0
"""

LATENESS_BY_CALENDAR_SQL = """
WITH d AS (""" + FLIGHT_DELAY_CLEAN_SQL + """), t AS (SELECT * FROM d WHERE trimmed),
long AS (
  SELECT 'date' AS dim, strftime(date, '%Y-%m-%d') AS value, late_arr FROM t
  UNION ALL SELECT 'weekday', CAST(weekday AS VARCHAR), late_arr FROM t
  UNION ALL SELECT 'quarter', CAST(quarter AS VARCHAR), late_arr FROM t
  UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), late_arr FROM t)
SELECT dim, value, CAST(count(*) AS BIGINT) AS n, avg(late_arr) AS mean_late,
       avg(late_arr) * count(*) / (SELECT count(*) FROM t) AS scaled
FROM long GROUP BY dim, value
"""

DELAY_TEMPORAL_SPLIT_SQL = """
WITH d AS (""" + FLIGHT_DELAY_CLEAN_SQL + """)
SELECT f_num, date, late_arr, CASE WHEN date <= DATE '2024-04-15' THEN 'train' ELSE 'test' END AS split
FROM d WHERE trimmed
"""

LATENESS_IQR_FILTER_SQL = """
WITH d AS (""" + FLIGHT_DELAY_CLEAN_SQL + """),
q AS (SELECT quantile_cont(late_arr, 0.25) AS q1, quantile_cont(late_arr, 0.75) AS q3 FROM d),
f AS (SELECT CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS fence FROM q)
SELECT f_num, date, late_arr, f.fence FROM d, f WHERE late_arr <= f.fence
"""

LATENESS_BOX_STATS_SQL = """
WITH d AS (""" + FLIGHT_DELAY_CLEAN_SQL + """), t AS (SELECT * FROM d WHERE trimmed),
q AS (SELECT weekday, count(*) AS n, quantile_cont(late_arr, 0.25) AS q1, quantile_cont(late_arr, 0.5) AS median,
             quantile_cont(late_arr, 0.75) AS q3 FROM t GROUP BY weekday),
w AS (SELECT t.weekday, min(late_arr) FILTER (WHERE late_arr >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(late_arr) FILTER (WHERE late_arr <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM t JOIN q ON q.weekday = t.weekday GROUP BY t.weekday)
SELECT q.weekday, CAST(q.n AS BIGINT) AS n, CAST(q.q1 AS DOUBLE) AS q1, CAST(q.median AS DOUBLE) AS median,
       CAST(q.q3 AS DOUBLE) AS q3, CAST(w.whisker_low AS INTEGER) AS whisker_low,
       CAST(w.whisker_high AS INTEGER) AS whisker_high,
       CAST((SELECT count(*) FROM t WHERE t.weekday = q.weekday
             AND (t.late_arr < w.whisker_low OR t.late_arr > w.whisker_high)) AS BIGINT) AS outliers
FROM q JOIN w ON w.weekday = q.weekday
"""
