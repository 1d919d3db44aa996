from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import (clean_text, geodesic_miles, local_miles, minutes_between, money, smooth_kernel,
                              step_kernel, title_from_path, timestamp_from_us_date_time)
from quarry.functions.geo import geodesic_miles_expr, vincenty_miles_np, within_miles


def test_geodesic_known_distances(spark):
    df = spark.createDataFrame([(42.3, -83.1, 42.315, -83.1), (42.3, -83.1, 42.3, -83.12), (42.3, -83.1, 42.3, -83.1),
                                (None, -83.1, 42.3, -83.1)], "a double, b double, c double, d double")
    r = df.select(geodesic_miles("a", "b", "c", "d").alias("g"), geodesic_miles_expr("a", "b", "c", "d").alias("e")).collect()
    assert round(r[0].g, 4) == 1.0353 and round(r[1].g, 4) == 1.0248
    assert r[2].g == 0.0 and r[3].g is None and r[3].e is None
    assert abs(r[0].g - r[0].e) < 1e-9 and abs(r[1].g - r[1].e) < 1e-9


def test_local_distance_is_exact_enough_for_thresholds(spark):
    rng = np.random.default_rng(3)
    lat = 42 + rng.random(300)
    dlat, dlng = (rng.random(300) - 0.5) * 0.03, (rng.random(300) - 0.5) * 0.03
    rows = [(float(a), -83.0, float(a + b), float(-83.0 + c)) for a, b, c in zip(lat, dlat, dlng)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = np.array([r[0] for r in df.select(local_miles("a", "b", "c", "d")).collect()])
    exact = vincenty_miles_np(*np.array(rows).T)
    assert np.max(np.abs(got - exact)) < 1e-7


def test_within_is_strict_and_exact_at_threshold(spark):
    d = float(vincenty_miles_np(42.3, -83.1, 42.315, -83.1))
    df = spark.createDataFrame([(42.3, -83.1, 42.315, -83.1)], "a double, b double, c double, d double")
    r = df.select(within_miles("a", "b", "c", "d", d).alias("eq"), within_miles("a", "b", "c", "d", d + 1e-9).alias("above"),
                  within_miles("a", "b", "c", "d", d - 1e-9).alias("below")).first()
    assert (r.eq, r.above, r.below) == (False, True, False)


def test_kernels(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 0.25, 0.26, 0.75, 1.0, 1.01]], "d double")
    assert [r[0] for r in df.select(step_kernel("d")).collect()] == [0, 1, 0.75, 0.5, 0.25, 0]
    s = spark.createDataFrame([(0.0,), (1.0,)], "d double").select(smooth_kernel("d")).collect()
    assert s[0][0] == 1.0 and abs(s[1][0] - 0.07763184) < 1e-8


def test_money_and_minutes(spark):
    r = spark.createDataFrame([("$1,234.50",), (None,), ("n/a",)], "p string").select(money("p")).collect()
    assert [x[0] for x in r] == [Decimal("1234.50"), None, None]
    m = spark.sql("select timestamp_ntz'2024-01-01 10:00:30' a, timestamp_ntz'2024-01-01 10:00:00' b") \
        .select(minutes_between("a", "b"), minutes_between("b", "a")).first()
    assert tuple(m) == (-1, 0)


def test_timestamps_ignore_zone_and_reject_bad_text(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("03/10/2024", "02:30:00"), ("13/01/2024", "00:00:00"), ("03/02/2024", "25:00:00")],
                                     "d string, t string").select(timestamp_from_us_date_time("d", "t").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in rows] == ["2024-03-10 02:30:00", None, None]


def test_clean_text_and_titles(spark):
    t = spark.createDataFrame([(" hey 2nd  time, baby! ",), ("café – naïve",)], "t string").select(clean_text("t")).collect()
    assert t[0][0] == "hey time baby" and t[1][0] == "café – naïve"
    p = spark.createDataFrame([("../audio/chunk_queue/Way Out West/08 Way Out West.mp3",), ("x/07.wav",)], "p string")
    assert [r[0] for r in p.select(title_from_path("p")).collect()] == ["Way Out West", "07"]
