"""Operators that must hold up on many rows, long chains, reruns and odd pages."""

import json

import numpy as np
from pyspark.sql import functions as F

from quarry.functions.geo import vincenty_miles_np
from quarry.operators.components import connected_components
from quarry.operators.neighbors import radius_counts
from quarry.operators.spatial import with_every_point
from quarry.plans import clips
from quarry.session import run_folder
from quarry.sources import keyed_json


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1200)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(chain + star + star[:5] + [(7, 7)], "a long, b long"), run_folder(spark, "components")).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), run_folder(spark, "components")).count() == 0


def test_only_the_newest_status_is_last(spark, sf001):
    out = run_folder(spark, "status")
    for _ in range(2):
        clips.label_status(spark, sf001, out)
    history = clips.status_history(spark, out)
    assert (history.count(), history.where("last").count()) == (4, 1)


def test_radius_counts_near_poles_and_the_date_line(spark):
    rng = np.random.default_rng(3)
    spots = [(42.0, -83.0), (0.0, 180.0), (89.99, 10.0), (-60.0, -179.999), (90.0, 0.0)]
    rows = [(f"p{i}", i, min(90.0, a + rng.normal() * 0.004), (b + rng.normal() * 0.006 + 180) % 360 - 180, int(i % 3 == 0))
            for i, (a, b) in enumerate(spots * 40)]
    sales = spark.createDataFrame(rows, "parcelid string, closingdate int, latitude double, longitude double, label int")
    got = {r.parcelid: (r.tcount_0, r.ip_0, r.tcount_1, r.ip_1) for r in radius_counts(sales, sales, [0.2, 0.5]).collect()}
    lat, lng, label = (np.array([r[i] for r in rows]) for i in (2, 3, 4))
    for i, r in enumerate(rows):
        miles = vincenty_miles_np(np.full(len(rows), r[2]), np.full(len(rows), r[3]), lat, lng)
        near = [(miles < limit) & (np.arange(len(rows)) != i) for limit in (0.2, 0.5)]
        assert got[r[0]] == tuple(int(x) for n in near for x in (n.sum(), label[n].sum()))


def test_more_points_than_fit_into_a_plan(spark):
    points = spark.range(12_000).select(F.col("id").alias("point"))
    pairs = with_every_point(spark.range(3), points)
    assert pairs.distinct().count() == pairs.count() == 36_000


def test_large_point_sets_are_dealt_into_several_objects(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_json, "POINTS_PER_OBJECT", 100)
    points = spark.range(450).select(F.col("id").cast("string").alias("name"), F.lit(1.5).alias("latitude"), F.col("id").cast("double").alias("longitude"))
    keyed_json.write_keyed_points(points, str(tmp_path / "points"))
    assert {tuple(r) for r in keyed_json.read_keyed_points(spark, str(tmp_path / "points")).collect()} == {tuple(r) for r in points.collect()}
