"""Distance joins: grid-cell equi-joins instead of Cartesian products.

Points are put in cells at least one search radius wide (in degrees, sized from the
radius and the latitude of the cell's row). One side is exploded to its 3 x 3
neighbourhood of cells, so a plain equi-join on the cell finds every pair within the
radius; an exact distance test then removes the false candidates. Longitude cells wrap
at the antimeridian. A cell holding a large share of the points is a skewed join key,
which adaptive execution splits across tasks; callers should first collapse points that
share coordinates into weighted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.geo import geodesic_miles, threshold_miles

# Lower bounds of miles per degree of latitude, and of longitude at the equator (WGS-84).
MIN_MILES_PER_DEG_LAT = 68.0
MIN_MILES_PER_DEG_LNG_EQUATOR = 69.0
# Rows with fewer cells round the globe than this (near the poles) are one cell.
MIN_CELLS_ROUND = 32
# Parts into which a point set is dealt before every row is paired with every point.
POINT_BLOCKS = 64


def _grid_row(lat: Column, cell_miles: float) -> Column:
    return F.floor(lat.cast("double") / F.lit(cell_miles / MIN_MILES_PER_DEG_LAT)).cast("long")


def cells_round(row: Column, cell_miles: float, reach_miles: float) -> Column:
    """Longitude cells round the globe in a grid row, each at least ``cell_miles`` wide.

    The width holds wherever a point within reach of the row may lie, and depends on that
    row alone, so a stray point near a pole leaves all other cells as they are.
    """
    edge = (F.greatest(F.abs(row), F.abs(row + 1)) * F.lit(cell_miles / MIN_MILES_PER_DEG_LAT)
            + F.lit(reach_miles / MIN_MILES_PER_DEG_LAT))
    n = F.floor(F.cos(F.radians(F.least(edge, F.lit(90.0))))
                * F.lit(360.0 * MIN_MILES_PER_DEG_LNG_EQUATOR / cell_miles)).cast("long")
    return F.when(n < MIN_CELLS_ROUND, F.lit(1).cast("long")).otherwise(n)


def _grid_column(lng: Column, n: Column) -> Column:
    return F.pmod(F.floor((lng.cast("double") + F.lit(180.0)) / F.lit(360.0) * n).cast("long"), n)


def with_cell(points: DataFrame, lat: str, lng: str, cell_miles: float, reach_miles: float) -> DataFrame:
    """Add the grid cell (``_gx``, ``_gy``) of each located point; the others are left out."""
    located = points.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
    return located.withColumn("_gx", _grid_row(F.col(lat), cell_miles)).withColumn(
        "_gy", _grid_column(F.col(lng), cells_round(F.col("_gx"), cell_miles, reach_miles)))


def with_cells_in_reach(points: DataFrame, lat: str, lng: str, cell_miles: float, reach_miles: float) -> DataFrame:
    """Each located point once per cell (``_gx``, ``_gy``) that may hold points within reach of it."""
    cells = F.lit(reach_miles / cell_miles + 1e-9)

    def around(place: Column) -> Column:
        """The cells within reach of a place that is given in cells."""
        return F.sequence(F.floor(place - cells).cast("long"), F.floor(place + cells).cast("long"))
    along = (F.col(lng).cast("double") + F.lit(180.0)) / F.lit(360.0) * F.col("_round")
    out = (points.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
           .withColumn("_gx", F.explode(around(F.col(lat).cast("double") / F.lit(cell_miles / MIN_MILES_PER_DEG_LAT))))
           .withColumn("_round", cells_round(F.col("_gx"), cell_miles, reach_miles))
           .withColumn("_gy", F.explode(F.when(F.col("_round") > 1, around(along)).otherwise(F.array(F.lit(0).cast("long"))))))
    return out.withColumn("_gy", F.pmod("_gy", "_round")).drop("_round")


def grid_candidates(left: DataFrame, right: DataFrame, reach_miles: float,
                    left_lat: str, left_lng: str, right_lat: str, right_lng: str) -> DataFrame:
    """All (left, right) row pairs that may lie within ``reach_miles``; a superset of them.

    Rows with a null coordinate never pair. Column names of the two sides must differ.
    """
    return with_cell(left, left_lat, left_lng, reach_miles, reach_miles).join(
        with_cells_in_reach(right, right_lat, right_lng, reach_miles, reach_miles), ["_gx", "_gy"]).drop("_gx", "_gy")


def with_every_point(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Each row beside each point, for results that need them all: points are dealt into blocks and joined by block."""
    block = F.pmod(F.xxhash64(*points.columns), F.lit(POINT_BLOCKS)).cast("int")
    return rows.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(POINT_BLOCKS - 1)))).join(
        points.withColumn("_block", block), "_block").drop("_block")


def kernel_sum_over_points(targets: DataFrame, points: DataFrame, kernel, reach_miles: float | None,
                           t_lat: str, t_lng: str, p_lat: str, p_lng: str, key: str,
                           breakpoints: list[float] | None = None) -> DataFrame:
    """``key, weight``: per target row, the sum of ``kernel(distance)`` over all points.

    With a finite ``reach_miles`` (the kernel is 0 beyond it) the sum runs over a grid
    join. A kernel without cut-off needs every target beside every point.
    Targets with a null coordinate get a null weight. A kernel that is piecewise constant
    between ``breakpoints`` only needs distances that compare exactly with them, which
    the JVM-side ``threshold_miles`` gives without a Python UDF.
    """
    located = targets.where(F.col(t_lat).isNotNull() & F.col(t_lng).isNotNull())
    places = located.select(key, t_lat, t_lng)
    pts = points.where(F.col(p_lat).isNotNull() & F.col(p_lng).isNotNull()).select(
        F.col(p_lat).alias("_plat"), F.col(p_lng).alias("_plng"))
    if reach_miles is not None:
        pairs = grid_candidates(places, pts, reach_miles, t_lat, t_lng, "_plat", "_plng")
    else:
        pairs = with_every_point(places, pts)
    dist = threshold_miles(t_lat, t_lng, "_plat", "_plng", breakpoints) if breakpoints \
        else geodesic_miles(t_lat, t_lng, "_plat", "_plng")
    # The distance is a column of its own, so the kernel's branches share one evaluation.
    sums = pairs.withColumn("_miles", dist).withColumn("_w", kernel("_miles")) \
        .groupBy(key).agg(F.sum("_w").alias("_wsum"))
    weights = located.select(key).join(sums, key, "left").select(
        key, F.coalesce(F.col("_wsum"), F.lit(0.0)).alias("weight"))
    unlocated = targets.where(F.col(t_lat).isNull() | F.col(t_lng).isNull()).select(
        key, F.lit(None).cast("double").alias("weight"))
    return weights.unionByName(unlocated)
