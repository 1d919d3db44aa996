"""Distances on the WGS-84 ellipsoid and the distance kernels built on them.

All functions return Spark ``Column`` expressions, so they run inside the JVM.

* ``geodesic_miles`` is Vincenty's inverse solution (Vincenty 1975), vectorised with
  numpy over Arrow batches in a pandas UDF: exact to well under a millimetre.
* ``geodesic_miles_expr`` is the same solution as a pure JVM expression (a fixed number
  of iterations in a higher-order ``aggregate``). It is interpreted, so it is only used
  where it is rarely evaluated.
* ``local_miles`` uses the meridional and prime-vertical radii of curvature at the
  mean latitude. It is plain arithmetic (whole-stage code generation) and agrees with
  the geodesic to about 1e-8 relative at a mile, so it drives the radius joins.
* ``within_miles`` decides ``distance < t`` with ``local_miles`` and only consults the
  exact geodesic for pairs within a hair of the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening; the statute mile in metres.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)
METRES_PER_MILE = 1609.344

_RAD = math.pi / 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped_dlng(lng1: Column, lng2: Column) -> Column:
    """Longitude difference in radians, wrapped into [-pi, pi) across the antimeridian."""
    d = (lng2 - lng1) * _RAD
    return F.pmod(d + F.lit(math.pi), F.lit(2 * math.pi)) - F.lit(math.pi)


def local_miles(lat1, lng1, lat2, lng2) -> Column:
    """Short-range ellipsoidal distance in miles (radii of curvature at the mean latitude)."""
    lat1, lng1, lat2, lng2 = map(_col, (lat1, lng1, lat2, lng2))
    phi = (lat1 + lat2) / 2 * _RAD
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    n = F.lit(WGS84_A) / F.sqrt(w)
    north = m * (lat2 - lat1) * _RAD
    east = n * F.cos(phi) * _wrapped_dlng(lng1, lng2)
    return F.sqrt(north * north + east * east) / METRES_PER_MILE


_PHASES = 5


def geodesic_miles_expr(lat1, lng1, lat2, lng2, iterations: int = 12) -> Column:
    """Geodesic distance on the WGS-84 ellipsoid in miles, as a JVM expression (Vincenty).

    Each Vincenty iteration is split into five small phases over the fields of one
    struct accumulator, so no sub-expression is repeated and the plan stays compact.
    """
    lat1, lng1, lat2, lng2 = (_col(c).cast("double") for c in (lat1, lng1, lat2, lng2))
    f = WGS84_F
    u1 = F.atan(F.lit(1 - f) * F.tan(lat1 * _RAD))
    u2 = F.atan(F.lit(1 - f) * F.tan(lat2 * _RAD))
    big_l = _wrapped_dlng(lng1, lng2)
    zero = F.lit(0.0)
    init = F.struct(F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"), F.sin(u2).alias("su2"),
                    F.cos(u2).alias("cu2"), big_l.alias("L"), big_l.alias("lam"),
                    zero.alias("sl"), zero.alias("cl"), zero.alias("ss"), zero.alias("cs"),
                    zero.alias("sg"), zero.alias("sa"), zero.alias("c2a"), zero.alias("c2m"))

    def phase(acc, i):
        su1, cu1, su2, cu2 = acc["su1"], acc["cu1"], acc["su2"], acc["cu2"]
        p0 = acc.withField("sl", F.sin(acc["lam"])).withField("cl", F.cos(acc["lam"]))
        t2 = cu1 * su2 - su1 * cu2 * acc["cl"]
        p1 = (acc.withField("ss", F.sqrt(F.pow(cu2 * acc["sl"], 2) + t2 * t2))
              .withField("cs", su1 * su2 + cu1 * cu2 * acc["cl"]))
        p2 = (acc.withField("sg", F.atan2(acc["ss"], acc["cs"]))
              .withField("sa", F.when(acc["ss"] == 0, zero).otherwise(cu1 * cu2 * acc["sl"] / acc["ss"])))
        c2a = F.lit(1.0) - acc["sa"] * acc["sa"]
        p3 = (acc.withField("c2a", c2a)
              .withField("c2m", F.when(c2a == 0, zero).otherwise(acc["cs"] - F.lit(2.0) * su1 * su2 / c2a)))
        c = F.lit(f / 16) * acc["c2a"] * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * acc["c2a"]))
        lam = acc["L"] + (F.lit(1.0) - c) * F.lit(f) * acc["sa"] * (
            acc["sg"] + c * acc["ss"] * (acc["c2m"] + c * acc["cs"] * (F.lit(-1.0) + F.lit(2.0) * F.pow(acc["c2m"], 2))))
        p4 = acc.withField("lam", lam)
        k = F.pmod(i, F.lit(_PHASES))
        return (F.when(k == 0, p0).when(k == 1, p1).when(k == 2, p2).when(k == 3, p3).otherwise(p4))

    def finish(acc):
        u2sq = acc["c2a"] * F.lit((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
        a_coef = F.lit(1.0) + u2sq / 16384 * (
            F.lit(4096.0) + u2sq * (F.lit(-768.0) + u2sq * (F.lit(320.0) - F.lit(175.0) * u2sq)))
        b_coef = u2sq / 1024 * (
            F.lit(256.0) + u2sq * (F.lit(-128.0) + u2sq * (F.lit(74.0) - F.lit(47.0) * u2sq)))
        ss, cs, c2m = acc["ss"], acc["cs"], acc["c2m"]
        d_sigma = b_coef * ss * (c2m + b_coef / 4 * (
            cs * (F.lit(-1.0) + F.lit(2.0) * c2m * c2m)
            - b_coef / 6 * c2m * (F.lit(-3.0) + F.lit(4.0) * ss * ss) * (F.lit(-3.0) + F.lit(4.0) * c2m * c2m)))
        metres = F.lit(WGS84_B) * a_coef * (acc["sg"] - d_sigma)
        return F.when(ss == 0, F.lit(0.0)).otherwise(metres / METRES_PER_MILE)

    steps = F.sequence(F.lit(0), F.lit(_PHASES * iterations + _PHASES - 2))
    dist = F.aggregate(steps, init, phase, finish)
    any_null = lat1.isNull() | lng1.isNull() | lat2.isNull() | lng2.isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(dist)


def vincenty_miles_np(lat1, lng1, lat2, lng2, tol: float = 1e-13, max_iter: int = 200) -> np.ndarray:
    """Vincenty's inverse geodesic distance in miles for numpy arrays of degrees."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    lat1, lng1, lat2, lng2 = (np.asarray(x, dtype=np.float64) for x in (lat1, lng1, lat2, lng2))
    big_l = np.mod(np.radians(lng2 - lng1) + np.pi, 2 * np.pi) - np.pi
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sl, cl = np.sin(lam), np.cos(lam)
            sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
            cos_s = su1 * su2 + cu1 * cu2 * cl
            sigma = np.arctan2(sin_s, cos_s)
            sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / np.where(sin_s == 0, 1.0, sin_s))
            cos2a = 1 - sin_a ** 2
            cos2sm = np.where(cos2a == 0, 0.0, cos_s - 2 * su1 * su2 / np.where(cos2a == 0, 1.0, cos2a))
            c = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
            prev = lam
            lam = big_l + (1 - c) * f * sin_a * (
                sigma + c * sin_s * (cos2sm + c * cos_s * (-1 + 2 * cos2sm ** 2)))
            if not np.any(np.abs(lam - prev) > tol):
                break
        sl, cl = np.sin(lam), np.cos(lam)
        sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        cos_s = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(sin_s, cos_s)
        sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / np.where(sin_s == 0, 1.0, sin_s))
        cos2a = 1 - sin_a ** 2
        cos2sm = np.where(cos2a == 0, 0.0, cos_s - 2 * su1 * su2 / np.where(cos2a == 0, 1.0, cos2a))
        u_sq = cos2a * (a ** 2 - b ** 2) / b ** 2
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_s * (cos2sm + big_b / 4 * (
            cos_s * (-1 + 2 * cos2sm ** 2) - big_b / 6 * cos2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * cos2sm ** 2)))
        metres = b * big_a * (sigma - d_sigma)
    return np.where(sin_s == 0, 0.0, metres) / METRES_PER_MILE


def _geodesic_batch(lat1: pd.Series, lng1: pd.Series, lat2: pd.Series, lng2: pd.Series) -> pd.Series:
    missing = (lat1.isna() | lng1.isna() | lat2.isna() | lng2.isna()).to_numpy()
    out = vincenty_miles_np(lat1.fillna(0.0), lng1.fillna(0.0), lat2.fillna(0.0), lng2.fillna(0.0))
    return pd.Series(pd.array(np.where(missing, np.nan, out), dtype="Float64")).mask(missing, pd.NA)


_UDFS: dict = {}


def _geodesic_udf():
    if "geodesic" not in _UDFS:
        _UDFS["geodesic"] = F.pandas_udf(_geodesic_batch, "double")
    return _UDFS["geodesic"]


def geodesic_miles(lat1, lng1, lat2, lng2) -> Column:
    """Geodesic distance on the WGS-84 ellipsoid in miles (Vincenty), null if any input is null."""
    lat1, lng1, lat2, lng2 = (_col(c).cast("double") for c in (lat1, lng1, lat2, lng2))
    return _geodesic_udf()(lat1, lng1, lat2, lng2)


# Beyond this latitude the local approximation is not used.
POLAR_LATITUDE = 85.0


def threshold_miles(lat1, lng1, lat2, lng2, thresholds: list[float], band: float = 1e-6) -> Column:
    """A distance that compares with every threshold exactly as the geodesic does.

    It is ``local_miles`` unless that lies within ``band`` of a threshold or close to a pole,
    where the exact geodesic is used instead; ``threshold_miles(...) < t`` then equals
    ``geodesic < t``. Add it as a column once and compare it with each threshold.
    """
    approx = local_miles(lat1, lng1, lat2, lng2)
    near = F.abs(_col(lat1)) > F.lit(POLAR_LATITUDE)
    for t in thresholds:
        near = near | (F.abs(approx - F.lit(float(t))) <= F.lit(band))
    return F.when(near, geodesic_miles_expr(lat1, lng1, lat2, lng2)).otherwise(approx)


def within_miles(lat1, lng1, lat2, lng2, threshold: float, band: float = 1e-6) -> Column:
    """``geodesic distance < threshold``, exact, evaluated cheaply away from the threshold."""
    return threshold_miles(lat1, lng1, lat2, lng2, [threshold], band) < F.lit(float(threshold))


def step_kernel(miles) -> Column:
    """Quarter-mile step weights: 1, 0.75, 0.5, 0.25 on right-closed quarter miles up to 1 mile.

    A distance of exactly 0 weighs 0, as does anything beyond a mile.
    """
    d = _col(miles)
    return (F.when(d.isNull(), F.lit(None).cast("double"))
            .when(d <= 0, F.lit(0.0))
            .when(d <= 0.25, F.lit(1.0))
            .when(d <= 0.5, F.lit(0.75))
            .when(d <= 0.75, F.lit(0.5))
            .when(d <= 1.0, F.lit(0.25))
            .otherwise(F.lit(0.0)))


STEP_KERNEL_REACH_MILES = 1.0
# Distances at which the step kernel changes value.
STEP_KERNEL_BREAKPOINTS = [0.25, 0.5, 0.75, 1.0]


def smooth_kernel(miles) -> Column:
    """Smooth weight ``1 - (1 - 50^-d)^4``: 1 at distance 0, about 0.078 at one mile."""
    d = _col(miles)
    return F.lit(1.0) - F.pow(F.lit(1.0) - F.pow(F.lit(50.0), -d), 4)
