import io
import os
import wave
from datetime import date, datetime

import numpy as np

from quarry.functions.geo import vincenty_miles_np
from quarry.plans import delays, turnstiles
from quarry.sources.keyed_json import read_keyed_points, write_keyed_points
from quarry.sources.turnstiles import read_turnstile_csv


def test_weekly_csv_headers_are_matched_by_trimmed_name(spark, tmp_path):
    # Made-up audit rows in two weekly files with padded, upper-case headers in different orders.
    (tmp_path / "w1.csv").write_text(
        "C/A,UNIT,SCP,STATION,LINENAME,DIVISION,DATE,TIME,DESC,ENTRIES,EXITS                                                               \n"
        "A1,R1,00-00-01,ST A,1A,IRT,03/02/2024,04:00:00,REGULAR,100,5\n")
    (tmp_path / "w2.csv").write_text(
        " EXITS , ENTRIES ,DESC,TIME,DATE,DIVISION,LINENAME,STATION,SCP,UNIT,C/A\n"
        "9,130,REGULAR,08:00:00,03/02/2024,IRT,1A,ST A,00-00-01,R1,A1\n"
        "x,140,REGULAR,12:00:00,03/02/2024,IRT,1A,ST A,00-00-01,R1,A1\n")
    df = read_turnstile_csv(spark, [str(tmp_path / "w1.csv"), str(tmp_path / "w2.csv")])
    rows = sorted(df.collect(), key=lambda r: r.time)
    assert df.columns[0] == "control_area" and [r.entries for r in rows] == [100, 130, 140]
    assert [r.exits for r in rows] == [5, 9, None] and rows[1].station == "ST A"


def test_keyed_json_round_trip_is_exact(spark, tmp_path, sf001):
    lm = spark.read.parquet(os.path.join(sf001, "landmarks.parquet")).select("name", "latitude", "longitude")
    extra = spark.createDataFrame([("Café ü  ", 1.0 / 3.0, -0.1), ('Quote "x"', 89.999999, 179.5)],
                                  "name string, latitude double, longitude double")
    pts = lm.unionByName(extra)
    write_keyed_points(pts, str(tmp_path / "pts"))
    back = read_keyed_points(spark, str(tmp_path / "pts"))
    assert sorted(back.collect()) == sorted(pts.collect())


def test_station_landmark_distances_match_numpy(spark, sf001):
    got = turnstiles.station_landmark_distances(spark, sf001).collect()
    geo = {r.name: (r.latitude, r.longitude) for r in spark.read.parquet(os.path.join(sf001, "station_geo.parquet")).collect()}
    lm = {r.name: (r.latitude, r.longitude) for r in spark.read.parquet(os.path.join(sf001, "landmarks.parquet")).collect()}
    located = [n for n, (a, b) in geo.items() if a is not None and b is not None]
    assert len(got) == len(located) * len(lm)
    for r in got[::97]:
        (a, b), (c, d) = geo[r.station], lm[r.landmark]
        assert abs(r.miles - float(vincenty_miles_np(a, b, c, d))) < 1e-9


def _page(cells, airline="Made-up Air"):
    # Made-up tracker markup for the test.
    meta = f'<meta name="airline" content="{airline}">' if airline else ""
    tds = "".join(f'<div class="flightPageTimeData"><span>{c}</span></div>' for c in cells)
    return f'<html><head>{meta}</head><body><div class="flightPageSummary">Arrived</div>{tds}</body></html>'


def test_arrivals_upsert_rules(spark, tmp_path):
    base = "https://tracker.invalid/live/flight"
    arrived = _page(["x"] * 9 + ["1:05PM EST", "x", "1:20PM EST", "1:00PM EST", "x", "1:15PM EST"])
    pages = [(1, f"{base}/F1/history/20240501/1300Z/AAA/BBB", datetime(2024, 5, 2), 200, arrived),
             (2, f"{base}/F1/history/20240502/1300Z/AAA/BBB", datetime(2024, 5, 3), 200, arrived),
             (3, f"{base}/F1/history/20240502/1300Z/AAA/BBB", datetime(2024, 5, 4), 503, None)]
    spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string") \
        .write.parquet(str(tmp_path / "flight_pages.parquet"))
    t = lambda h, m: datetime(2024, 5, 1, h, m)
    arr = [("Old Air", "F1", "AAA", "BBB", date(2024, 5, 1), t(9, 0), t(9, 5), t(9, 0), t(9, 10)),
           ("Old Air", "F1", "AAA", "BBB", date(2024, 5, 2), None, None, t(9, 0), t(9, 10)),
           ("Old Air", "F1", "AAA", "BBB", date(2024, 5, 2), t(8, 0), t(8, 5), t(9, 0), t(9, 10)),
           ("Old Air", "F1", "AAA", "BBB", date(2024, 5, 2), t(8, 0), t(8, 5), t(9, 0), t(9, 10)),
           ("Old Air", "F2", "AAA", "BBB", date(2024, 5, 3), t(7, 0), t(7, 5), t(7, 0), t(7, 10))]
    spark.createDataFrame(arr, "airline string, f_num string, origin string, dest string, date date, land_act timestamp_ntz, "
                               "arr_act timestamp_ntz, land_sch timestamp_ntz, arr_sch timestamp_ntz") \
        .write.parquet(str(tmp_path / "flight_arrivals.parquet"))
    got = {(r.f_num, r.date): r for r in delays.flight_arrivals_upsert(spark, str(tmp_path)).collect()}
    assert len(got) == 3
    assert got[("F1", date(2024, 5, 1))].airline == "Made-up Air"
    assert got[("F1", date(2024, 5, 1))].land_act == datetime(2024, 5, 1, 13, 5)
    assert got[("F1", date(2024, 5, 2))].airline == "Old Air" and got[("F1", date(2024, 5, 2))].land_act == t(8, 0)
    assert ("F2", date(2024, 5, 3)) in got


def _wav(seconds, rate=22050, channels=1):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(rate)
        t = np.arange(int(seconds * rate)) / rate
        tone = (np.sin(2 * np.pi * 330 * t) * 6000).astype("<i2")
        w.writeframes(np.repeat(tone, channels).tobytes())
    return buf.getvalue()


def test_sales_csv_read_matches_table(spark, data_root, tmp_path):
    import duckdb
    from quarry.sources.auctions import AUCTION_SCHEMA, conform, read_auctions_csv, split_rejects
    src = os.path.join(data_root, "odd", "auctions.parquet")
    cols = ", ".join(f'"{f.name}" AS "  {f.name.upper()} "' for f in AUCTION_SCHEMA.fields)
    duckdb.sql(f"COPY (SELECT {cols} FROM read_parquet('{src}')) TO '{tmp_path / 'sales.csv'}' (HEADER, DELIMITER ',')")
    from_csv = read_auctions_csv(spark, [str(tmp_path / "sales.csv")])
    from_table = conform(spark.read.parquet(src), AUCTION_SCHEMA)
    assert sorted(from_csv.collect(), key=repr) == sorted(from_table.collect(), key=repr)
    ok, bad = split_rejects(from_csv)
    assert ok.count() + bad.count() == from_table.count()


def test_profile_approx_and_grouped_histogram(spark):
    from quarry.operators.profile import column_profile, equal_width_histogram
    df = spark.createDataFrame([(i % 7, float(i), "a" if i % 2 else None) for i in range(100)], "k int, v double, s string")
    exact = {r.column: r.distinct for r in column_profile(df).collect()}
    approx = {r.column: r.distinct for r in column_profile(df, approx=True).collect()}
    assert exact == {"k": 7, "v": 100, "s": 1} and abs(approx["v"] - 100) <= 3 and approx["k"] == 7
    h = equal_width_histogram(df, "v", 4, 0.0, 99.0, group_col="k").collect()
    assert len(h) == 7 * 4 and sum(r["count"] for r in h) == 100
    for k in range(7):
        assert sum(r["count"] for r in h if r.k == k) == len([i for i in range(100) if i % 7 == k])
