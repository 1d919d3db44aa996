"""Fitted models put to use on new rows: forecasts of arrivals, scores of sales without a purchaser type."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import delays


def only(spark, source, target, *names):
    os.makedirs(target)
    for n in names:
        os.symlink(os.path.join(source, f"{n}.parquet"), os.path.join(target, f"{n}.parquet"))
    return str(target)


def test_forecast_follows_history_alone(spark, sf001, tmp_path):
    got = {(r.f_num, r.flight_date): r for r in delays.forecast_new_arrivals(spark, sf001, f"{tmp_path}/out").collect()}
    history = delays.trimmed(spark, sf001).collect()
    days, hours = (sorted({r[c] for r in history}) for c in ("weekday", "hour"))

    def design(rows):
        return np.array([[1.0, r.taxi_sch, *(r.weekday == d for d in days[1:]), *(r.hour == h for h in hours[1:])] for r in rows], float)

    late = np.array([r.late_arr for r in history], float)
    beta = np.linalg.lstsq(design(history), late, rcond=None)[0]
    rows = list(got.values())
    assert len(rows) > 20 and np.allclose([r.expected for r in rows], design(rows) @ beta, atol=1e-6)
    assert min(r.flight_date for r in rows) > spark.read.parquet(f"{sf001}/flight_arrivals.parquet").agg(F.max("date")).first()[0]
    report = json.loads(next(open(os.path.join(tmp_path, "out/report", f)).read() for f in os.listdir(f"{tmp_path}/out/report") if f.endswith(".json")))
    actual = np.array([r.late_arr for r in rows], float)
    assert report["n"] == len(rows)
    assert report["rmse_mean"] == pytest.approx(np.sqrt(np.mean((actual - late.mean()) ** 2)))
    assert report["rmse_forecast"] == pytest.approx(np.sqrt(np.mean((actual - design(rows) @ beta) ** 2)))

    # Half of the pages: the same forecasts for the flights that are left.
    folder = only(spark, sf001, f"{tmp_path}/half", "flight_arrivals")
    spark.read.parquet(f"{sf001}/flight_pages.parquet").where("crc32(url) % 2 = 0").write.parquet(f"{folder}/flight_pages.parquet")
    fewer = delays.forecast_new_arrivals(spark, folder).collect()
    assert 0 < len(fewer) < len(rows) and all(r == got[r.f_num, r.flight_date] for r in fewer)
