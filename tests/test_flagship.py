import glob
import os

import duckdb
import numpy as np
import pytest

from quarry.functions.geo import vincenty_miles_np
from quarry.plans import turnstiles


def _step(d):
    return np.select([d <= 0, d <= 0.25, d <= 0.5, d <= 0.75, d <= 1.0], [0.0, 1.0, 0.75, 0.5, 0.25], 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_relevance_ranking_equals_independent_computation(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    totals = {k: t for k, _e, _x, t in con.execute(turnstiles.STATION_TRAFFIC_TOTALS_SQL).fetchall()}
    geo = {n: (a, b) for n, a, b in con.execute("SELECT name, latitude, longitude FROM station_geo").fetchall()}
    lm = np.array(con.execute("SELECT latitude, longitude FROM landmarks").fetchall(), dtype=float)
    scored = []
    for key, traffic in totals.items():
        a, b = geo.get(key, (None, None))
        if a is None or b is None or a != a or b != b:
            w = None
        else:
            d = vincenty_miles_np(np.full(len(lm), a), np.full(len(lm), b), lm[:, 0], lm[:, 1])
            w = float(_step(d).sum())
        scored.append((key, traffic, w, None if w is None else traffic * w / 1e7))
    scored.sort(key=lambda r: (r[3] is None, -(r[3] or 0.0), r[0]))
    want = [(i + 1, k, t, w, rel) for i, (k, t, w, rel) in enumerate(scored[:30])]
    got = [tuple(r) for r in turnstiles.station_relevance_ranking(spark, data).orderBy("rank").collect()]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) < 1e-12
        assert (g[4] is None and w[4] is None) or abs(g[4] - w[4]) < 1e-12


def test_multi_radius_features_equal_all_pairs(spark, data_root):
    from quarry.plans import auctions
    data = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW auctions AS SELECT * FROM read_parquet('{os.path.join(data, 'auctions.parquet')}')")
    rows = con.execute(auctions.CLEAN_AUCTIONS_CTE + " SELECT parcelid, closingdate, latitude, longitude, label FROM clean").fetchall()
    lat = np.array([r[2] for r in rows])
    lng = np.array([r[3] for r in rows])
    lab = np.array([r[4] for r in rows])
    pid = np.array([r[0] for r in rows])
    got = {(r.parcelid, r.closingdate): r for r in auctions.multi_radius_features(spark, data).collect()}
    assert len(got) == len(rows)
    for i in range(0, len(rows), 3):
        d = vincenty_miles_np(np.full(len(rows), lat[i]), np.full(len(rows), lng[i]), lat, lng)
        other = pid != pid[i]
        g = got[(rows[i][0], rows[i][1])]
        for k, rad in enumerate([0.1, 0.2, 0.5]):
            m = (d < rad) & other
            assert (g[f"tcount_{k}"], g[f"ip_{k}"], g[f"thr_{k}"]) == (m.sum(), (m & (lab == 1)).sum(), bool(m.any()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_anomaly_context_equals_python_walk(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(turnstiles.CLEAN_READINGS_CTE + """
        SELECT control_area, unit, scp, station, ts, entries_delta, exits_delta FROM deltas
        ORDER BY control_area, unit, scp, station, ts, entries, exits, linename, division, "desc", date, time""").fetchall()
    want = {}
    devices = {}
    for r in rows:
        devices.setdefault(r[:4], []).append(r)
    for dev, rs in devices.items():
        kinds = [("drop" if (e < -3000 or x < -3000) else "spike" if (e > 8000 or x > 8000) else None) for *_, e, x in rs]
        anomalous = [i for i, kd in enumerate(kinds) if kd]
        for i, r in enumerate(rs):
            near = [a for a in anomalous if abs(a - i) <= 2]
            if near:
                best = min(near, key=lambda a: (abs(a - i), a))
                want[(dev, r[4])] = (kinds[i], i - best)
    got = {((r.control_area, r.unit, r.scp, r.station), r.ts): (r.kind, r.offset)
           for r in turnstiles.counter_anomaly_context(spark, data).collect()}
    assert got == want


def test_station_locate_overrides_and_keeps_unlocated(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    base = {r.station_key: (r.latitude, r.longitude) for r in turnstiles.station_locate(spark, data).collect()}
    missing = sorted(k for k, v in base.items() if v[0] is None)
    located = sorted(k for k, v in base.items() if v[0] is not None)
    assert missing and located
    overrides = spark.createDataFrame([(missing[0], 40.5, -74.5), (located[0], None, -70.25)],
                                      "name string, latitude double, longitude double")
    got = {r.station_key: (r.latitude, r.longitude) for r in turnstiles.station_locate(spark, data, overrides).collect()}
    assert set(got) == set(base)
    assert got[missing[0]] == (40.5, -74.5)
    assert got[located[0]] == (base[located[0]][0], -70.25)
