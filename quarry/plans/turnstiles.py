"""Turnstile counter jobs: clean cumulative audits, derive traffic, rank stations near landmarks.

Inputs (tables of the data folder): ``turnstile_log`` (cumulative entry/exit counters per
device, weekly audits), ``station_geo`` (geocoded station names) and ``landmarks``.

A device is (control_area, unit, scp, station); a reading's timestamp is its date and
time text. Each station is known by its canonical ``station_key``: the geocoded name
that equals ``station - linename`` once spaces, hyphens and periods are ignored, else
that text trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.geo import (STEP_KERNEL_BREAKPOINTS, STEP_KERNEL_REACH_MILES, geodesic_miles, smooth_kernel,
                                  step_kernel)
from quarry.operators import counters as C
from quarry.operators.profile import complete_grid, equal_width_histogram, numeric_summary
from quarry.operators.spatial import kernel_sum_over_points, with_every_point
from quarry.session import checked_broadcast, read_table, run_folder, write_and_reload
from quarry.sources.keyed_json import read_keyed_points, write_keyed_points
from quarry.sources.turnstiles import TURNSTILE_SCHEMA, conform_columns, HEADER_ALIASES

MAX_GEO_ROWS = 200_000


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_columns(read_table(spark, data_dir, "turnstile_log"), TURNSTILE_SCHEMA, HEADER_ALIASES)


def _geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_geo")


def _landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landmarks")


def clean_keyed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings (valid counters and timestamp, exact repeats once) with their station_key."""
    return C.attach_station_key(C.clean_readings(_raw(spark, data_dir)), _geo(spark, data_dir))


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_deltas(clean_keyed_readings(spark, data_dir))


def reading_traffic(spark: SparkSession, data_dir: str, low: int = -3000, high: int = 8000,
                    mode: str = "range") -> DataFrame:
    return C.filter_deltas(reading_deltas(spark, data_dir), low, high, mode)


# --- jobs -----------------------------------------------------------------------------

def turnstile_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, key and de-duplicate the audits; write clean readings by date and a quarantine.

    Rows with a null counter or an unparseable date/time, and every row of a (device, ts)
    shared by distinct rows, go to quarantine with a reason. Exact repeats are kept once.
    """
    out = out_dir or run_folder(spark, "turnstile_ingest")
    raw = C.with_timestamp(_raw(spark, data_dir))
    reason = (F.when(F.col("entries").isNull() | F.col("exits").isNull(), F.lit("null counter"))
              .when(F.col("ts").isNull(), F.lit("bad date or time")))
    tagged = raw.withColumn("reason", reason)
    valid = C.drop_adjacent_repeats(C.by_device(tagged.where(F.col("reason").isNull()).drop("reason"), _raw(spark, data_dir).count())) \
        .withColumn("reason", F.lit(None).cast("string"))
    per_key = Window.partitionBy(*C.DEVICE, "ts")
    valid = valid.withColumn("_copies", F.count(F.lit(1)).over(per_key))
    conflicts = valid.where(F.col("_copies") > 1).drop("_copies").withColumn(
        "reason", F.lit("conflicting duplicate"))
    quarantine = tagged.where(F.col("reason").isNotNull()).unionByName(conflicts)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = C.attach_station_key(valid.where(F.col("_copies") == 1).drop("_copies", "reason"),
                                 _geo(spark, data_dir))
    clean = clean.select("control_area", "unit", "scp", "station", "linename", "division",
                         "station_key", "ts", "desc", "entries", "exits",
                         F.to_date("ts").alias("reading_date"))
    stored = write_and_reload(clean, f"{out}/readings", partition_by=["reading_date"])
    return stored.select("control_area", "unit", "scp", "station", "linename", "division",
                         "station_key", "ts", "desc", "entries", "exits")


def station_canonical_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw (station, linename) pair with its station_key and whether it matched a geocoded name."""
    pairs = _raw(spark, data_dir).select("station", "linename").distinct()
    return C.attach_station_key(pairs, _geo(spark, data_dir)).select(
        "station", "linename", "station_key", "matched")


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean reading, the change of each counter since the device's previous reading (0 first)."""
    return reading_deltas(spark, data_dir).select(
        "control_area", "unit", "scp", "station", "station_key", "ts", "entries", "exits",
        F.col("entries_delta").cast("bigint"), F.col("exits_delta").cast("bigint"))


def counter_delta_filter(spark: SparkSession, data_dir: str, low: int = -3000, high: int = 8000,
                         mode: str = "range") -> DataFrame:
    """Per clean reading, absolute deltas with implausible jumps zeroed, and their sum as traffic."""
    return reading_traffic(spark, data_dir, low, high, mode).select(
        "control_area", "unit", "scp", "station", "station_key", "ts",
        "entries_abs", "exits_abs", "traffic")


def _station_totals(traffic: DataFrame, geo: DataFrame) -> DataFrame:
    """Totals per station_key: partial sums per raw (station, linename) first, keyed afterwards.

    Summing before the key lookup keeps the lookup on a few rows per station.
    """
    per_pair = traffic.groupBy("station", "linename").agg(
        F.sum("entries_abs").alias("entries"), F.sum("exits_abs").alias("exits"))
    keyed = C.attach_station_key(per_pair, geo)
    return keyed.groupBy("station_key").agg(
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("exits").cast("bigint").alias("exits")).withColumn(
        "traffic", (F.col("entries") + F.col("exits")).cast("bigint"))


def _traffic_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_deltas(C.with_deltas(C.clean_readings(_raw(spark, data_dir))))


def station_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered entries, exits and traffic summed per canonical station over the whole log."""
    return _station_totals(_traffic_unkeyed(spark, data_dir), _geo(spark, data_dir))


def _top_k(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows in ``order`` with rank 1..k (a bounded top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most total traffic, ties by station_key."""
    totals = station_traffic_totals(spark, data_dir)
    return _top_k(totals, k, [F.col("traffic").desc(), F.col("station_key").asc()]).select(
        "rank", "station_key", "traffic")


def _located(totals: DataFrame, geo: DataFrame) -> DataFrame:
    loc = checked_broadcast(geo.select(F.col("name").alias("station_key"), "latitude", "longitude"),
                            MAX_GEO_ROWS)
    return totals.join(loc, "station_key", "left")


def station_relevance_ranking(spark: SparkSession, data_dir: str, k: int = 30,
                              out_dir: str | None = None) -> DataFrame:
    """Top stations by traffic x landmark proximity weight / 1e7 (the flagship counters job).

    Writes the station totals and the ranked stations; weights use the quarter-mile step
    kernel over geodesic distances, via a grid join (the kernel is 0 beyond a mile).
    Stations without coordinates get a null weight and rank last.
    """
    out = out_dir or run_folder(spark, "station_relevance_ranking")
    geo = _geo(spark, data_dir)
    totals = write_and_reload(_station_totals(_traffic_unkeyed(spark, data_dir), geo),
                              f"{out}/station_totals")
    located = _located(totals, geo)
    weights = kernel_sum_over_points(located, _landmarks(spark, data_dir), step_kernel,
                                     STEP_KERNEL_REACH_MILES, "latitude", "longitude",
                                     "latitude", "longitude", "station_key", breakpoints=STEP_KERNEL_BREAKPOINTS)
    scored = (located.join(weights, "station_key", "left")
              .withColumn("relevance", F.col("traffic") * F.col("weight") / F.lit(1e7)))
    ranked = _top_k(scored, k, [F.col("relevance").desc_nulls_last(), F.col("station_key").asc()])
    ranked = ranked.select("rank", "station_key", "traffic", "weight", "relevance")
    return write_and_reload(ranked, f"{out}/ranked_stations")


def counter_anomaly_context(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Readings within ``k`` readings of a reset/backward count ('drop') or catch-up spike ('spike')."""
    ctx = C.anomaly_context(C.with_deltas(C.clean_readings(_raw(spark, data_dir))), k)
    return ctx.select("control_area", "unit", "scp", "station", "ts", "entries", "exits",
                      F.col("entries_delta").cast("bigint"), F.col("exits_delta").cast("bigint"),
                      "kind", "offset")


def turnstile_health_report(spark: SparkSession, data_dir: str, low: int = -3000, high: int = 8000) -> DataFrame:
    """Per turnstile, how often its counters reset, jump or run backwards, and its longest silence in hours.

    A reading is a reset if either counter fell by more than ``-low``, else a jump if either
    rose by more than ``high``, else backward if either fell. Sound turnstiles are listed too.
    """
    w = Window.partitionBy(*C.DEVICE).orderBy("ts")
    changes = [F.coalesce(F.col(c) - F.lag(c).over(w), F.lit(0)) for c in ("entries", "exits")]
    readings = turnstile_ingest(spark, data_dir)
    steps = C.by_device(readings.select(*C.DEVICE, "ts", "entries", "exits"), readings.count()).select(
        *C.DEVICE, F.least(*changes).alias("_low"), F.greatest(*changes).alias("_high"),
        (F.unix_timestamp("ts") - F.lag(F.unix_timestamp("ts")).over(w)).alias("_gap"))
    kind = F.when(F.col("_low") < low, "reset").when(F.col("_high") > high, "jump").when(F.col("_low") < 0, "backward")
    return steps.withColumn("_kind", kind).groupBy(*C.DEVICE).agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.count_if(F.col("_kind") == k).alias(f"n_{k}") for k in ("reset", "jump", "backward")],
        (F.count_if(F.col("_kind") == "backward") / F.count(F.lit(1))).alias("backward_share"),
        (F.max("_gap") / 3600).alias("longest_gap_hours"))


def counter_delta_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, std, min, quartiles and max of raw deltas per measure, overall and by sign."""
    d = C.with_deltas(C.clean_readings(_raw(spark, data_dir)))
    long = d.select(F.explode(F.array(
        F.struct(F.lit("entries").alias("measure"), F.col("entries_delta").alias("v")),
        F.struct(F.lit("exits").alias("measure"), F.col("exits_delta").alias("v")))).alias("m")
    ).select("m.measure", "m.v")
    sign = F.when(F.col("v") < 0, "negative").when(F.col("v") == 0, "zero").otherwise("positive")
    parts = long.select("measure", "v", F.explode(F.array(F.lit("all"), sign)).alias("part"))
    stats = numeric_summary(parts, "v", ["measure", "part"])
    full = complete_grid(spark, stats, {"measure": ["entries", "exits"],
                                        "part": ["all", "negative", "zero", "positive"]}, {"n": 0})
    return full.select("measure", "part", F.col("n").cast("bigint"), "mean", "std",
                       F.col("min").cast("bigint"), "q1", "median", "q3", F.col("max").cast("bigint"))


def entries_exits_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered entry and exit deltas stacked into one ``measure, value`` column pair."""
    t = _traffic_unkeyed(spark, data_dir).select(
        "control_area", "unit", "scp", "station", "ts", "entries_abs", "exits_abs")
    return t.unpivot(["control_area", "unit", "scp", "station", "ts"],
                     ["entries_abs", "exits_abs"], "measure", "value").select(
        "control_area", "unit", "scp", "station", "ts",
        F.regexp_replace("measure", "_abs$", "").alias("measure"), F.col("value").cast("bigint"))


def traffic_histogram(spark: SparkSession, data_dir: str, bins: int = 50, lo: float = 0.0,
                      hi: float = 16000.0) -> DataFrame:
    """Equal-width histogram of per-reading filtered traffic over [lo, hi]."""
    return equal_width_histogram(_traffic_unkeyed(spark, data_dir), "traffic", bins, lo, hi)


def readings_sorted_page(spark: SparkSession, data_dir: str, offset: int = 0,
                         limit: int = 1000) -> DataFrame:
    """One page (offset, limit) of clean readings sorted by raw station text, device and time."""
    r = C.clean_readings(_raw(spark, data_dir)).withColumn("station_key", C.raw_station_text())
    cols = ["station_key", "control_area", "unit", "scp", "station", "ts"]
    order = [F.col(c).asc_nulls_last() for c in cols] + [F.col(c).asc_nulls_last() for c in
                                                         ("entries", "exits", "linename", "division", "desc")]
    page = r.orderBy(*order).offset(offset).limit(limit)
    return page.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint")) \
        .select("pos", "station_key", "control_area", "unit", "scp", "station", "ts", "entries", "exits")


def station_locate(spark: SparkSession, data_dir: str, overrides: DataFrame | None = None) -> DataFrame:
    """Coordinates for every canonical station of the log; stations never geocoded keep nulls.

    Non-null values of an optional ``(name, latitude, longitude)`` override table win.
    """
    geo = _geo(spark, data_dir)
    keys = C.attach_station_key(_raw(spark, data_dir).select("station", "linename").distinct(), geo) \
        .select("station_key").distinct()
    located = _located(keys, geo)
    if overrides is not None:
        o = overrides.select(F.col("name").alias("station_key"), F.col("latitude").alias("_olat"),
                             F.col("longitude").alias("_olng"))
        located = (located.join(o, "station_key", "left")
                   .withColumn("latitude", F.coalesce("_olat", "latitude"))
                   .withColumn("longitude", F.coalesce("_olng", "longitude")))
    return located.select("station_key", F.col("latitude").cast("double"), F.col("longitude").cast("double"))


def station_landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geodesic miles from every geocoded station to every landmark."""
    places = _landmarks(spark, data_dir).select(
        F.col("name").alias("landmark"), F.col("latitude").alias("_plat"), F.col("longitude").alias("_plng"))
    stations = _geo(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pairs = with_every_point(stations.select(F.col("name").alias("station"), "latitude", "longitude"), places)
    return pairs.select("station", "landmark", geodesic_miles("latitude", "longitude", "_plat", "_plng").alias("miles"))


def station_proximity_weight(spark: SparkSession, data_dir: str, kernel: str = "step") -> DataFrame:
    """Per geocoded station row, the summed distance kernel over all landmarks (null if unlocated)."""
    geo = _geo(spark, data_dir).select(F.col("name").alias("station"), "latitude", "longitude")
    if kernel == "step":
        fn, reach, bps = step_kernel, STEP_KERNEL_REACH_MILES, STEP_KERNEL_BREAKPOINTS
    elif kernel == "smooth":
        fn, reach, bps = smooth_kernel, None, None
    else:
        raise ValueError(f"unknown kernel {kernel!r}")
    return kernel_sum_over_points(geo, _landmarks(spark, data_dir), fn, reach, "latitude", "longitude",
                                  "latitude", "longitude", "station", breakpoints=bps).select("station", "weight")


def landmark_keyed_json_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write landmarks as one ``{name: [lat, lng]}`` JSON object and read the rows back."""
    out = out_dir or run_folder(spark, "landmark_keyed_json")
    write_keyed_points(_landmarks(spark, data_dir), f"{out}/landmarks_json")
    return read_keyed_points(spark, f"{out}/landmarks_json")


# --- reference SQL (DuckDB dialect, tables as views named like the inputs) ------------------

CLEAN_READINGS_CTE = """
WITH raw AS (
  SELECT DISTINCT control_area, unit, scp, station, linename, division, date, time, "desc", entries, exits
  FROM turnstile_log),
timed AS (
  SELECT *, try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S') AS ts FROM raw
  WHERE entries IS NOT NULL AND exits IS NOT NULL),
geo AS (
  SELECT regexp_replace(name, '[ .-]', '', 'g') AS k, min(name) AS geo_name
  FROM station_geo WHERE name IS NOT NULL GROUP BY 1),
clean AS (
  SELECT t.*, coalesce(g.geo_name, trim(t.station || ' - ' || t.linename)) AS station_key
  FROM timed t LEFT JOIN geo g
    ON g.k = regexp_replace(t.station || ' - ' || t.linename, '[ .-]', '', 'g')
  WHERE t.ts IS NOT NULL),
deltas AS (
  SELECT *,
    coalesce(entries - lag(entries) OVER w, 0) AS entries_delta,
    coalesce(exits - lag(exits) OVER w, 0) AS exits_delta
  FROM clean
  WINDOW w AS (PARTITION BY control_area, unit, scp, station
               ORDER BY ts, entries, exits, linename, division, "desc", date, time)),
traffic AS (
  SELECT *,
    CASE WHEN entries_delta < -3000 OR entries_delta > 8000 OR exits_delta < -3000 OR exits_delta > 8000
         THEN 0 ELSE abs(entries_delta) END AS entries_abs,
    CASE WHEN entries_delta < -3000 OR entries_delta > 8000 OR exits_delta < -3000 OR exits_delta > 8000
         THEN 0 ELSE abs(exits_delta) END AS exits_abs
  FROM deltas)
"""

COUNTER_DELTAS_SQL = CLEAN_READINGS_CTE + """
SELECT control_area, unit, scp, station, station_key, CAST(ts AS TIMESTAMP) AS ts, entries, exits,
       CAST(entries_delta AS BIGINT) AS entries_delta, CAST(exits_delta AS BIGINT) AS exits_delta
FROM deltas
"""

STATION_TRAFFIC_TOTALS_SQL = CLEAN_READINGS_CTE + """
SELECT station_key, CAST(sum(entries_abs) AS BIGINT) AS entries, CAST(sum(exits_abs) AS BIGINT) AS exits,
       CAST(sum(entries_abs + exits_abs) AS BIGINT) AS traffic
FROM traffic GROUP BY station_key
"""

BUSIEST_STATIONS_SQL = CLEAN_READINGS_CTE + """
, totals AS (SELECT station_key, CAST(sum(entries_abs + exits_abs) AS BIGINT) AS traffic
             FROM traffic GROUP BY station_key)
SELECT CAST(row_number() OVER (ORDER BY traffic DESC, station_key) AS INTEGER) AS rank, station_key, traffic
FROM totals ORDER BY traffic DESC, station_key LIMIT 10
"""

STATION_CANONICAL_KEY_SQL = """
WITH pairs AS (SELECT DISTINCT station, linename FROM turnstile_log),
geo AS (SELECT regexp_replace(name, '[ .-]', '', 'g') AS k, min(name) AS geo_name
        FROM station_geo WHERE name IS NOT NULL GROUP BY 1)
SELECT p.station, p.linename, coalesce(g.geo_name, trim(p.station || ' - ' || p.linename)) AS station_key,
       g.geo_name IS NOT NULL AS matched
FROM pairs p LEFT JOIN geo g ON g.k = regexp_replace(p.station || ' - ' || p.linename, '[ .-]', '', 'g')
"""

COUNTER_DELTA_FILTER_SQL = CLEAN_READINGS_CTE + """
SELECT control_area, unit, scp, station, station_key, CAST(ts AS TIMESTAMP) AS ts,
       CAST(entries_abs AS BIGINT) AS entries_abs, CAST(exits_abs AS BIGINT) AS exits_abs,
       CAST(entries_abs + exits_abs AS BIGINT) AS traffic
FROM traffic
"""

ENTRIES_EXITS_STACKED_SQL = CLEAN_READINGS_CTE + """
SELECT control_area, unit, scp, station, CAST(ts AS TIMESTAMP) AS ts, 'entries' AS measure,
       CAST(entries_abs AS BIGINT) AS value FROM traffic
UNION ALL
SELECT control_area, unit, scp, station, CAST(ts AS TIMESTAMP) AS ts, 'exits' AS measure,
       CAST(exits_abs AS BIGINT) AS value FROM traffic
"""

TRAFFIC_HISTOGRAM_SQL = CLEAN_READINGS_CTE + """
, t AS (SELECT entries_abs + exits_abs AS v FROM traffic WHERE entries_abs + exits_abs BETWEEN 0 AND 16000),
b AS (SELECT CAST(least(floor(v / 320.0), 49) AS INTEGER) AS bin, count(*) AS c FROM t GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(50) r(i))
SELECT bins.bin, CAST(bins.bin * 320.0 AS DOUBLE) AS lower,
       CAST(CASE WHEN bins.bin = 49 THEN 16000.0 ELSE (bins.bin + 1) * 320.0 END AS DOUBLE) AS upper,
       CAST(coalesce(b.c, 0) AS BIGINT) AS count
FROM bins LEFT JOIN b ON b.bin = bins.bin
"""

READINGS_SORTED_PAGE_SQL = """
WITH raw AS (
  SELECT DISTINCT control_area, unit, scp, station, linename, division, date, time, "desc", entries, exits
  FROM turnstile_log),
clean AS (
  SELECT *, try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S') AS ts, station || ' - ' || linename AS station_key
  FROM raw WHERE entries IS NOT NULL AND exits IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY station_key, control_area, unit, scp, station, ts, entries, exits,
                                        linename, division, "desc") AS pos
  FROM clean WHERE ts IS NOT NULL)
SELECT CAST(pos AS BIGINT) AS pos, station_key, control_area, unit, scp, station, CAST(ts AS TIMESTAMP) AS ts,
       entries, exits
FROM ordered WHERE pos <= 1000
"""

COUNTER_DELTA_SUMMARY_SQL = CLEAN_READINGS_CTE + """
, long AS (
  SELECT 'entries' AS measure, entries_delta AS v FROM deltas
  UNION ALL SELECT 'exits', exits_delta FROM deltas),
parts AS (
  SELECT measure, 'all' AS part, v FROM long
  UNION ALL
  SELECT measure, CASE WHEN v < 0 THEN 'negative' WHEN v = 0 THEN 'zero' ELSE 'positive' END, v FROM long),
grid AS (
  SELECT m.measure, p.part FROM (VALUES ('entries'), ('exits')) m(measure),
       (VALUES ('all'), ('negative'), ('zero'), ('positive')) p(part)),
stats AS (
  SELECT measure, part, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
         max(v) AS max
  FROM parts GROUP BY measure, part)
SELECT g.measure, g.part, CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.mean, s.std, CAST(s.min AS BIGINT) AS min,
       CAST(s.q1 AS DOUBLE) AS q1, CAST(s.median AS DOUBLE) AS median, CAST(s.q3 AS DOUBLE) AS q3,
       CAST(s.max AS BIGINT) AS max
FROM grid g LEFT JOIN stats s ON s.measure = g.measure AND s.part = g.part
"""

TURNSTILE_HEALTH_REPORT_SQL = """
WITH raw AS (
  SELECT DISTINCT control_area, unit, scp, station, linename, division, date, time, "desc", entries, exits
  FROM turnstile_log WHERE entries IS NOT NULL AND exits IS NOT NULL),
timed AS (
  SELECT *, try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S') AS ts FROM raw),
readings AS (
  SELECT * FROM timed WHERE ts IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY control_area, unit, scp, station, ts) = 1),
steps AS (
  SELECT control_area, unit, scp, station,
         coalesce(entries - lag(entries) OVER w, 0) AS e, coalesce(exits - lag(exits) OVER w, 0) AS x,
         epoch(ts) - epoch(lag(ts) OVER w) AS gap
  FROM readings WINDOW w AS (PARTITION BY control_area, unit, scp, station ORDER BY ts)),
kinds AS (
  SELECT *, CASE WHEN e < -3000 OR x < -3000 THEN 'reset' WHEN e > 8000 OR x > 8000 THEN 'jump'
                 WHEN e < 0 OR x < 0 THEN 'backward' END AS kind FROM steps)
SELECT control_area, unit, scp, station, count(*) AS n_readings,
       count(*) FILTER (kind = 'reset') AS n_reset, count(*) FILTER (kind = 'jump') AS n_jump,
       count(*) FILTER (kind = 'backward') AS n_backward,
       count(*) FILTER (kind = 'backward') / count(*) AS backward_share, max(gap) / 3600 AS longest_gap_hours
FROM kinds GROUP BY control_area, unit, scp, station
"""
