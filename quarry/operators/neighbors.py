"""Counts of fitted points within radii of each query row, skipping the row's own parcel.

Fitted points are collapsed to one weighted row per coordinate, and query rows to their
distinct coordinates. Both are dealt into square tiles, each with the points in reach of
it, and tiles are counted side by side. Within a tile, points are summed along the rows of
a grid as fine as they are dense, and neighbouring queries share what lies inside all their
circles: a few running sums. Only the points along their rims are measured, all with one
matrix product. The work for a query thus grows with the rim of its circle, not with the
number of points inside. Points of the query's own parcel within each radius
are found by an equi-join on the parcel id and subtracted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.geo import METRES_PER_MILE, WGS84_A, WGS84_E2, threshold_miles, vincenty_miles_np
from quarry.operators.spatial import with_cell, with_cells_in_reach

# Tiles are this many times the largest radius wide, and a mile at least.
TILE_REACHES = 2
# A tile with more points or queries than this is counted in parts, whose counts add up.
TILE_ROWS = 250_000
# Queries are dealt out sooner than that, into a few parts, so that a crowded tile does not keep one task busy.
PART_QUERIES, QUERY_PARTS = 20_000, 8
# Pairs of queries and grid rows, or of queries and points, that are held at a time.
BLOCK = 1 << 17
# Queries that are counted together.
GROUP = 32
# Beyond this distance in miles the earth is too round for a flat grid.
FLAT_MILES = 50.0


def _sums_by_pairs(at: np.ndarray, points: np.ndarray, weights: np.ndarray, radii: list[float]) -> np.ndarray:
    """``sums_within`` by the distance of every pair, for very long radii and places far apart."""
    out = np.zeros((len(at), len(radii), weights.shape[1]))
    step = max(1, BLOCK // len(points))
    for i in range(0, len(at), step):
        miles = vincenty_miles_np(at[i: i + step, :1], at[i: i + step, 1:], points[:, 0], points[:, 1])
        for k, radius in enumerate(radii):
            out[i: i + step, k] = (miles < radius) @ weights
    return out


def _miles_from(centre: np.ndarray, spots: np.ndarray) -> np.ndarray:
    """Places in space as miles along, across and above the ground at ``centre``, itself a place in space."""
    _, _, (up, along, across) = np.linalg.svd(centre[None])
    return (spots - centre) @ np.column_stack([along, across, up])


def _in_space(spots: np.ndarray) -> np.ndarray:
    """Latitudes and longitudes as miles from the middle of the earth."""
    lat, lng = np.radians(spots).T
    radius = WGS84_A / METRES_PER_MILE / np.sqrt(1 - WGS84_E2 * np.sin(lat) ** 2)
    return np.column_stack([radius * np.cos(lat) * np.cos(lng), radius * np.cos(lat) * np.sin(lng), radius * (1 - WGS84_E2) * np.sin(lat)])


def sums_within(at: np.ndarray, points: np.ndarray, weights: np.ndarray, radii: list[float]) -> np.ndarray:
    """Sums of ``weights`` (a row for each point) over the points closer than each radius to each place.

    ``at`` and ``points`` hold latitudes and longitudes. The result is indexed by place, radius and
    weight, and agrees with the geodesic distance: pairs too close to a radius to tell are measured by it.
    """
    place, known = _in_space(at), _in_space(points)
    centre = place.mean(axis=0)
    if max(radii) > FLAT_MILES or max(np.abs(x - centre).max() for x in (place, known)) > 10 * FLAT_MILES:
        return _sums_by_pairs(at, points, weights, radii)
    place, known = _miles_from(centre, place), _miles_from(centre, known)
    tilt = max(np.hypot(x[:, 0], x[:, 1]).max() for x in (place, known)) / 3900  # of the ground, against that at the centre

    side = int(np.sqrt(2 * len(points))) + 1
    x0, y0 = known[:, :2].min(axis=0)
    wide, high = np.maximum(np.ptp(known[:, :2], axis=0) / side, 1e-6)
    cell = np.minimum((known[:, 1] - y0) / high, side - 1).astype(np.int64) * side + np.minimum((known[:, 0] - x0) / wide, side - 1).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    start = np.searchsorted(cell[order], np.arange(side * side + 1))
    points, weights, known = points[order], weights[order], known[order]
    running = np.vstack([np.zeros(weights.shape[1]), np.cumsum(weights, axis=0)])
    light = np.ascontiguousarray(weights.T, np.float32 if weights.sum() < 1 << 24 else float)
    square = np.square(known).sum(axis=1)
    rounding = 1e-14 * square.max()
    known = np.column_stack([known, square, np.ones(len(known))])

    # Places are cut into strips, and these into groups of neighbours with a box around each.
    strip = GROUP * int(np.ceil(np.sqrt(len(at) / GROUP)))
    near_first = np.argsort(place[:, 0], kind="stable")
    near_first = near_first[np.lexsort((place[near_first, 1], np.arange(len(at)) // strip))]
    at, place = at[near_first], place[near_first]
    groups = np.arange(0, len(at), GROUP)
    (left, low), (right, top) = (f.reduceat(place[:, :2], groups).T[:, :, None] for f in (np.minimum, np.maximum))

    out = np.zeros((len(at), len(radii), weights.shape[1]))
    for k, radius in enumerate(radii):
        chord = 2 * 3950 * np.sin(radius / (2 * 3950))
        far, near = chord * (1 + 1e-6) + 1e-9, chord * (1 - 1e-6) * np.sqrt(1 - tilt ** 2)
        first, last = (np.clip((y - y0) / high, 0, side - 1).astype(np.int64) for y in (low - far, top + far))
        rows = np.arange((last - first).max() + 1)
        unsure = []
        step = max(1, BLOCK // len(rows))
        for i in range(0, len(groups), step):
            some = slice(i, i + step)
            row = np.minimum(first[some] + rows, side - 1)
            nearest = np.maximum(np.maximum(y0 + row * high - top[some], low[some] - y0 - (row + 1) * high), 0)
            farthest = np.maximum(y0 + (row + 1) * high - low[some], top[some] - y0 - row * high)
            touched = (first[some] + rows <= last[some]) & (nearest <= far)
            reach, sure = np.sqrt(np.maximum(far ** 2 - nearest ** 2, 0)), np.sqrt(np.maximum(near ** 2 - farthest ** 2, 0))
            # Cells from a to d touch a circle of the group; those from b to c lie inside all of them.
            a = np.clip((left[some] - reach - x0) / wide, 0, side).astype(np.int64)
            d = np.where(touched, np.clip((right[some] + reach - x0) / wide + 1, a, side).astype(np.int64), a)
            b = np.clip(np.ceil((right[some] - sure - x0) / wide).astype(np.int64), a, d)
            c = np.clip(np.floor((left[some] + sure - x0) / wide).astype(np.int64), b, d)
            a, b, c, d = (start[row * side + edge] for edge in (a, b, c, d))
            inner = (running[c] - running[b]).sum(axis=1)
            begin, size = np.hstack([a, c]), np.hstack([b - a, d - c])
            begin -= np.cumsum(size, axis=1) - size
            for g, (whole, skip, n) in enumerate(zip(inner, begin, size), i):
                own = slice(g * GROUP, (g + 1) * GROUP)
                out[own, k] += whole
                rim = np.repeat(skip, n)
                rim += np.arange(len(rim))
                middle = place[own].mean(axis=0)
                q = place[own] - middle
                moved = np.eye(5)  # Single precision will do for places seen from the middle of the group.
                moved[:3, 4], moved[3] = -middle, [*(2 * middle), -1, -(middle @ middle)]
                q = np.column_stack([2 * q, np.ones(len(q)), chord ** 2 - np.square(q).sum(axis=1)]).astype(np.float32)
                for j in range(0, len(rim), BLOCK // GROUP):
                    p = rim[j: j + BLOCK // GROUP]
                    x = (moved @ known.take(p, axis=0).T).astype(np.float32)
                    room = q @ x  # chord ** 2 - distance ** 2
                    error = 1e-6 * (chord ** 2 - x[3].min()) + rounding
                    inside = room > error
                    counted = inside.astype(light.dtype)
                    for w, weight in enumerate(light):
                        out[own, k, w] += counted @ weight.take(p)
                    doubtful = inside != (room > -error)
                    columns = np.flatnonzero(doubtful.any(axis=0))
                    if len(columns):
                        o, at_column = np.nonzero(doubtful[:, columns])
                        unsure.append((o + own.start, p[columns[at_column]]))
        if unsure:
            o, p = np.hstack(unsure)
            inside = vincenty_miles_np(*at[o].T, *points[p].T) < radius
            np.add.at(out[:, k], o[inside], weights[p[inside]])
    result = np.empty_like(out)
    result[near_first] = out
    return result


def _counts_near(places: DataFrame, points: DataFrame, radii: list[float]) -> DataFrame:
    """``_lat, _lng`` of each place with ``_all_i`` and ``_pos_i``: sums of ``_n`` and ``_p`` of the points within radii[i]."""
    reach = max(radii)
    tile = max(TILE_REACHES * reach, 1.0)
    rows = with_cell(places, "_lat", "_lng", tile, reach).withColumn("_place", F.lit(True)).unionByName(
        with_cells_in_reach(points, "_lat", "_lng", tile, reach).withColumn("_place", F.lit(False)), allowMissingColumns=True)
    queries = F.count_if("_place")
    parts = rows.groupBy("_gx", "_gy").agg(
        F.greatest(F.ceil(queries / TILE_ROWS), F.least(F.ceil(queries / PART_QUERIES), F.lit(QUERY_PARTS))).alias("_places"),
        F.ceil(F.count_if(~F.col("_place")) / TILE_ROWS).alias("_points")) \
        .where((F.col("_places") > 0) & (F.col("_points") > 0))
    deal = F.xxhash64("_lat", "_lng")
    own = F.when(F.col("_place"), F.pmod(deal, "_places")).otherwise(F.pmod(deal, "_points"))
    dealt = rows.join(parts, ["_gx", "_gy"]).withColumn("_own", own).withColumn("_other", F.explode(
        F.sequence(F.lit(0).cast("long"), F.when(F.col("_place"), F.col("_points")).otherwise(F.col("_places")) - 1)))
    dealt = dealt.select("_gx", "_gy", F.when(F.col("_place"), F.col("_own")).otherwise(F.col("_other")).alias("_a"),
                         F.when(F.col("_place"), F.col("_other")).otherwise(F.col("_own")).alias("_b"),
                         "_place", "_lat", "_lng", "_n", "_p")
    # Tiles are small but take long to count, so they are not gathered into few tasks by their size.
    dealt = dealt.repartition(int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_gx", "_gy", "_a", "_b")
    names = [f"{kind}_{i}" for i in range(len(radii)) for kind in ("_all", "_pos")]

    def count(table: pa.Table) -> pa.Table:
        place = table["_place"].to_numpy()
        spots = np.column_stack([table["_lat"].to_numpy(), table["_lng"].to_numpy()])
        at, known = spots[place], table.filter(pa.array(~place))
        sums = np.zeros((len(at), len(names)), np.int64)
        if len(at) and len(known):
            weights = np.column_stack([known["_n"].to_numpy(), known["_p"].to_numpy()])
            sums[:] = sums_within(at, spots[~place], weights, radii).reshape(len(at), -1)
        return pa.table([at[:, 0], at[:, 1], *sums.T], ["_lat", "_lng", *names])
    counted = dealt.groupBy("_gx", "_gy", "_a", "_b").applyInArrow(
        count, "_lat double, _lng double, " + ", ".join(f"{c} long" for c in names))
    return counted.groupBy("_lat", "_lng").agg(*[F.sum(c).alias(c) for c in names])


def radius_counts(queries: DataFrame, fitted: DataFrame, radii: list[float], id_col: str = "parcelid",
                  label_col: str = "label", lat: str = "latitude", lng: str = "longitude",
                  key_cols: list[str] | None = None) -> DataFrame:
    """Per query row (``key_cols``): ``tcount_i`` (fitted points of another id at distance < radii[i])
    and ``ip_i`` (those with label 1), and ``thr_i``, whether there are any."""
    key_cols = key_cols or [id_col, "closingdate"]
    spot = [F.col(lat).cast("double").alias("_lat"), F.col(lng).cast("double").alias("_lng")]
    points = fitted.groupBy(*spot).agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(label_col), F.lit(0)).cast("long").alias("_p"))
    near = _counts_near(queries.select(*spot).distinct(), points, radii)

    fit_id = fitted.groupBy(F.col(id_col).alias("_fid"), F.col(lat).cast("double").alias("_slat"),
                            F.col(lng).cast("double").alias("_slng")).agg(
        F.count(F.lit(1)).alias("_sn"), F.sum(F.col(label_col)).alias("_sp"))
    q_id = queries.select(F.col(id_col).alias("_qid"), *spot).distinct()
    own = q_id.join(fit_id, F.col("_qid") == F.col("_fid")).withColumn(
        "_d", threshold_miles("_lat", "_lng", "_slat", "_slng", radii))
    own = own.groupBy("_qid", "_lat", "_lng").agg(
        *[F.sum(F.when(F.col("_d") < F.lit(float(r)), F.col("_sn")).otherwise(0)).alias(f"_oall_{i}")
          for i, r in enumerate(radii)],
        *[F.sum(F.when(F.col("_d") < F.lit(float(r)), F.col("_sp")).otherwise(0)).alias(f"_opos_{i}")
          for i, r in enumerate(radii)])

    out = queries.select(*key_cols, F.col(id_col).alias("_qid"), *spot).join(near, ["_lat", "_lng"], "left") \
        .join(own, ["_qid", "_lat", "_lng"], "left")
    cols = [F.col(c) for c in key_cols]

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))
    for i in range(len(radii)):
        t = (z(f"_all_{i}") - z(f"_oall_{i}")).cast("bigint")
        p = (z(f"_pos_{i}") - z(f"_opos_{i}")).cast("bigint")
        cols += [(t > 0).alias(f"thr_{i}"), t.alias(f"tcount_{i}"), p.alias(f"ip_{i}")]
    return out.select(*cols)
