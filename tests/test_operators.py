import io
import struct
import wave

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import counters as C
from quarry.operators.neighbors import radius_counts
from quarry.operators.sampling import balanced_folds, seeded_rank, stratified_split
from quarry.functions.geo import vincenty_miles_np
from quarry.plans.auctions import rate_bin, p_bin
from quarry.plans.clips import apply_events, event_updates
from quarry.plans.delays import clean_delays

DEV = ("A1", "R1", "00-00-01", "ST")


def _reading(date, time, e, x, desc="REGULAR"):
    return (*DEV, "1A", "IRT", date, time, desc, e, x)


def test_deltas_first_zero_and_repeats_once(spark):
    rows = [_reading("03/02/2024", "08:00:00", 130, 10), _reading("03/02/2024", "04:00:00", 100, 5),
            _reading("03/02/2024", "12:00:00", 125, 12), _reading("03/02/2024", "12:00:00", 125, 12),
            _reading("03/02/2024", "16:00:00", None, 1), _reading("02/31/2024", "16:00:00", 1, 1)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in C.RAW_COLUMNS[:9]) + ", entries bigint, exits bigint")
    d = C.with_deltas(C.clean_readings(df)).orderBy("ts").collect()
    assert [r.entries_delta for r in d] == [0, 30, -5] and [r.exits_delta for r in d] == [0, 5, 2]


def test_delta_filter_examples(spark):
    df = spark.createDataFrame([(-3000, 8000), (-3001, 5), (5, 8001), (-10, 20)], "entries_delta long, exits_delta long")
    assert [r.traffic for r in C.filter_deltas(df).collect()] == [11000, 0, 0, 30]


def _auction_points(spark):
    # Made-up sales: repeated spots, one parcel sold twice, a parcel far away and odd values.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(120):
        lat, lng = 42.35 + rng.random() * 0.02, -83.1 + rng.random() * 0.02
        rows.append((f"P{i % 100}", f"2020-01-{1 + i % 28:02d}", float(round(lat, 6)), float(round(lng, 6)), int(i % 3 == 0)))
    rows += [("SAME", "2020-02-01", 42.36, -83.09, 1), ("SAME", "2020-03-01", 42.36, -83.09, 0),
             ("TWIN", "2020-02-01", 42.36, -83.09, 1), ("FAR", "2020-02-01", 43.5, -80.0, 0)]
    return rows


def test_radius_counts_match_brute_force(spark):
    rows = _auction_points(spark)
    df = spark.createDataFrame(rows, "parcelid string, closingdate string, latitude double, longitude double, label int")
    got = {(r.parcelid, r.closingdate): r for r in radius_counts(df, df, [0.1, 0.2, 0.5]).collect()}
    arr = np.array([(r[2], r[3]) for r in rows])
    for i, r in enumerate(rows):
        d = vincenty_miles_np(np.full(len(rows), r[2]), np.full(len(rows), r[3]), arr[:, 0], arr[:, 1])
        other = np.array([x[0] != r[0] for x in rows])
        lab = np.array([x[4] for x in rows])
        for k, rad in enumerate([0.1, 0.2, 0.5]):
            m = (d < rad) & other
            assert got[(r[0], r[1])][f"tcount_{k}"] == m.sum()
            assert got[(r[0], r[1])][f"ip_{k}"] == (m & (lab == 1)).sum()
    assert got[("SAME", "2020-02-01")].tcount_0 >= 1


def test_stratified_split_exact_and_repeatable(spark):
    df = spark.range(1003).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    a = stratified_split(df, "label", ["k"], 0.2, seed=5)
    counts = {r["label"]: r["c"] for r in a.where(~F.col("is_train")).groupBy("label").agg(F.count("*").alias("c")).collect()}
    assert counts == {1: 67, 0: 134}
    b = stratified_split(df.repartition(7), "label", ["k"], 0.2, seed=5)
    assert sorted(a.where("is_train").select("k").collect()) == sorted(b.where("is_train").select("k").collect())


def test_seeded_rank_is_a_permutation_and_folds_balance(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"), (F.col("id") % 4 == 0).cast("int").alias("c"))
    r = seeded_rank(df, ["c"], ["k"], 1, buckets=16)
    ranks = sorted(x[0] for x in r.where("c = 1").select("_rank").collect())
    assert ranks == list(range(1, 126))
    f = balanced_folds(df, 5, "c", ["k"], 3).groupBy("c", "fold").count().collect()
    for cls in (0, 1):
        sizes = [x["count"] for x in f if x["c"] == cls]
        assert max(sizes) - min(sizes) <= 1




def test_rate_and_price_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.25,), (0.3,), (0.75,), (1.0,)], "r double")
    assert [x[0] for x in df.select(rate_bin("r")).collect()] == [0, 0, 1, 2, 4, 5]
    p = spark.createDataFrame([(5000.0,), (5001.0,), (20000.0,), (20001.0,)], "p double")
    assert [x[0] for x in p.select(p_bin("p")).collect()] == [0, 1, 1, 2]


def test_delay_clean_examples(spark):
    rows = [("A", "F1", "X", "Y", "2017-08-24", "2017-08-24 22:56:00", "2017-08-24 23:01:00", "2017-08-24 22:25:00", "2017-08-24 23:09:00"),
            ("A", "F2", "X", "Y", "2017-09-30", "2017-09-30 22:32:00", "2017-09-30 22:45:00", "2017-09-30 22:59:00", "2017-09-30 23:09:00"),
            ("A", "F3", "X", "Y", "2017-09-30", "2017-09-30 00:10:00", "2017-09-30 00:30:00", "2017-09-30 17:46:00", "2017-09-30 17:54:00")]
    df = spark.createDataFrame(rows, "airline string, f_num string, origin string, dest string, date string, land_act string, "
                                     "arr_act string, land_sch string, arr_sch string")
    df = df.select("airline", "f_num", "origin", "dest", F.col("date").cast("date"),
                   *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("land_act", "arr_act", "land_sch", "arr_sch")])
    out = {r.f_num: r for r in clean_delays(df).collect()}
    a = out["F1"]
    assert (a.late_land, a.late_arr, a.taxi_act, a.taxi_sch, a.hour, a.quarter, a.weekday) == (31, -8, 5, 44, 23, 3, 3)
    b = out["F2"]
    assert (b.late_land, b.late_arr, b.taxi_act, b.taxi_sch, b.weekday) == (-27, -24, 13, 10, 5)
    assert out["F3"].late_land == 384 and out["F3"].trimmed is False


def test_label_events_last_write_wins(spark):
    clips = spark.createDataFrame([("000001", "s", None, None, None, None, None), ("000002", "s", True, False, 0, 0, 0)],
                                  "chunk_id string, song_name string, labeled boolean, skipped boolean, sax int, piano int, vocals int")
    ev = spark.createDataFrame([(1, 2, 1, 0, False, 1), (1, None, None, None, True, 2), (1, 2, 1, 0, False, 1),
                                (2, 1, 1, 1, False, 3), (2, 0, 0, 0, False, 4), (77, 1, 1, 1, False, 5)],
                               "chunk_id int, sax int, pno int, vox int, skip boolean, seq long")
    got = {r.chunk_id: r for r in apply_events(clips, event_updates(ev)).collect()}
    assert (got["000001"].labeled, got["000001"].skipped, got["000001"].sax) == (True, True, 2)
    assert (got["000002"].sax, got["000002"].piano) == (0, 0) and len(got) == 2


def _wav(seconds, rate=22050, channels=1):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        t = np.arange(int(seconds * rate)) / rate
        tone = (np.sin(2 * np.pi * 440 * t) * 8000).astype("<i2")
        w.writeframes(np.repeat(tone, channels).tobytes())
    return buf.getvalue()


def test_radius_counts_dense_spots_and_antimeridian(spark):
    # Made-up sales: a dense block, a hot spot of identical coordinates, a far northern
    # group and a pair straddling the antimeridian.
    rng = np.random.default_rng(21)
    rows = []
    for i in range(400):
        rows.append((f"D{i}", "2021-01-01", float(round(40.0 + rng.random() * 0.01, 6)),
                     float(round(-75.0 + rng.random() * 0.012, 6)), int(rng.random() < 0.3)))
    rows += [(f"H{i % 7}", f"2021-02-{1 + i % 20:02d}", 40.005, -74.994, i % 2) for i in range(60)]
    rows += [(f"N{i}", "2021-01-01", float(70.0 + rng.random() * 0.004), float(20.0 + rng.random() * 0.02), 1)
             for i in range(30)]
    rows += [("E1", "2021-01-01", 10.0, 179.9995, 1), ("E2", "2021-01-01", 10.0, -179.9995, 0)]
    df = spark.createDataFrame(rows, "parcelid string, closingdate string, latitude double, longitude double, label int")
    got = {(r.parcelid, r.closingdate): r for r in radius_counts(df, df, [0.1, 0.2, 0.5]).collect()}
    arr = np.array([(r[2], r[3]) for r in rows])
    lab = np.array([r[4] for r in rows])
    for r in rows[::7] + rows[-32:]:
        d = vincenty_miles_np(np.full(len(rows), r[2]), np.full(len(rows), r[3]), arr[:, 0], arr[:, 1])
        other = np.array([x[0] != r[0] for x in rows])
        for k, rad in enumerate([0.1, 0.2, 0.5]):
            m = (d < rad) & other
            assert got[(r[0], r[1])][f"tcount_{k}"] == m.sum(), (r, rad)
            assert got[(r[0], r[1])][f"ip_{k}"] == (m & (lab == 1)).sum()
    assert got[("E1", "2021-01-01")].tcount_0 == 1


def test_dense_tiles_are_counted_in_parts(spark, monkeypatch):
    from quarry.operators import neighbors
    monkeypatch.setattr(neighbors, "TILE_ROWS", 150)
    rng = np.random.default_rng(5)
    spots = np.round(np.column_stack([42.3 + rng.random(700) * 0.02, -83.1 + rng.normal(size=700) * 0.01]), 6)
    rows = [(f"P{i}", "2020-01-01", float(a), float(b), i % 2) for i, (a, b) in enumerate(spots)]
    sales = spark.createDataFrame(rows, "parcelid string, closingdate string, latitude double, longitude double, label int")
    got = {r.parcelid: (r.tcount_0, r.ip_0) for r in radius_counts(sales, sales, [0.3]).collect()}
    for i, (a, b) in enumerate(spots):
        near = np.flatnonzero(vincenty_miles_np(a, b, spots[:, 0], spots[:, 1]) < 0.3)
        assert got[f"P{i}"] == (len(near) - 1, (near % 2).sum() - i % 2)


def test_long_logs_are_dealt_to_more_tasks(spark, monkeypatch):
    """A log of 600 made-up readings, with at most about 20 for a task."""
    from quarry.operators import counters

    rows = [("A", "R", f"{i % 150:03d}", "S", "L", "D", "01/01/2020", f"0{i // 150}:00:00", "REGULAR", i, i) for i in range(600)]
    log = spark.createDataFrame(rows + rows[:9], ", ".join(f"{c} {'long' if c in ('entries', 'exits') else 'string'}" for c in counters.RAW_COLUMNS))
    usual = sorted(counters.clean_readings(log).collect())
    monkeypatch.setattr(counters, "TASK_READINGS", 20)
    parts = [len(p) for p in counters.clean_readings(log).rdd.glom().collect()]
    assert sum(parts) == len(usual) == 600 and max(parts) < 80 and len(parts) == 31
    assert sorted(counters.clean_readings(log).collect()) == usual


def test_health_of_long_logs_is_judged_in_more_tasks(spark, tmp_path, monkeypatch):
    """600 made-up readings of 150 turnstiles, with at most about 20 for a task."""
    from quarry.operators import counters
    from quarry.plans import turnstiles

    rows = [("A", "R", f"{i % 150:03d}", "S", "L", "D", "01/01/2020", f"0{i // 150}:00:00", "REGULAR", i, i) for i in range(600)]
    spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c in ('entries', 'exits') else 'string'}" for c in counters.RAW_COLUMNS)).write.parquet(f"{tmp_path}/turnstile_log.parquet")
    spark.createDataFrame([("S - L", 40.7, -74.0)], "name string, latitude double, longitude double").write.parquet(f"{tmp_path}/station_geo.parquet")
    monkeypatch.setattr(counters, "TASK_READINGS", 20)
    report = turnstiles.turnstile_health_report(spark, str(tmp_path))
    assert report.rdd.getNumPartitions() == 30
    assert {(r.n_readings, r.n_reset, r.n_jump, r.n_backward, r.longest_gap_hours) for r in report.collect()} == {(4, 0, 0, 0, 1.0)} and report.count() == 150


def test_crowded_tiles_are_counted_by_several_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from quarry.operators import neighbors

    monkeypatch.setattr(neighbors, "PART_QUERIES", 40)
    spots = spark.range(300).select((F.lit(42.3) + F.col("id") * 1e-6).alias("_lat"), F.lit(-83.1).alias("_lng"), F.lit(1).alias("_n"), F.lit(0).alias("_p"))
    seen, plain = spark.sparkContext.accumulator(0), neighbors.sums_within

    def counted(at, *rest):
        seen.add(1)
        return plain(at, *rest)
    monkeypatch.setattr(neighbors, "sums_within", counted)
    got = neighbors._counts_near(spots.select("_lat", "_lng"), spots, [0.5]).collect()
    assert len(got) == 300 and {r._all_0 for r in got} == {300} and seen.value >= 8


def test_histogram_places_each_value_in_one_small_step(spark):
    """The plan names a value a few times for each row, not once for every branch of every step."""
    from quarry.operators.profile import equal_width_histogram

    rows = spark.range(100).selectExpr("hash(id) % 1000 as costly")
    plan = equal_width_histogram(rows, "costly", 7, -900.0, 900.0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FLOOR") <= 2


def test_neighbours_are_counted_without_measuring_every_pair(monkeypatch):
    """Near a pole and across the date line too; only pairs at a radius, to the last bits, need the long formula."""
    from quarry.operators import neighbors

    rng = np.random.default_rng(3)
    measured, plain = [], neighbors.vincenty_miles_np
    monkeypatch.setattr(neighbors, "vincenty_miles_np", lambda *places: measured.append(np.broadcast(*places).size) or plain(*places))
    for lat, lng, stretch in ((42.3, -83.1, 1), (60, 180, 2), (89.9, 0, 500)):
        spots = np.column_stack([lat + rng.normal(size=900) * 0.01, (lng + rng.normal(size=900) * 0.01 * stretch + 180) % 360 - 180])
        weights = np.column_stack([rng.integers(1, 4, 900), rng.integers(0, 2, 900)])
        got = neighbors.sums_within(spots, spots, weights, [0.1, 0.5])
        for i, (a, b) in enumerate(spots):
            miles = plain(a, b, spots[:, 0], spots[:, 1])
            assert np.array_equal(got[i], [weights[miles < r].sum(axis=0) for r in (0.1, 0.5)])
    assert sum(measured) < 900
