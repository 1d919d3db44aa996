"""Clip labelling jobs: apply label events, status counts, pending work and balanced datasets.

Inputs: ``clips`` (catalogue of 5-second clips with labelled/skipped flags and ordinal
labels 0 none, 1 background, 2 foreground for sax, piano, vocals) and ``label_events``
(label and skip actions after the catalogue snapshot, ordered by ``seq``; an event's
numeric clip id matches the catalogue id written with at least 6 digits).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sampling import balanced_folds, independent_split, seeded_rank
from quarry.session import read_table, run_folder, write_and_reload

CLIP_COLUMNS = ["chunk_id", "song_name", "labeled", "skipped", "sax", "piano", "vocals"]


def _clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clips")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_events")


def clip_id_text(c) -> F.Column:
    """A numeric clip id as catalogue text: at least 6 digits, zero-padded."""
    s = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(F.length(s) >= 6, s).otherwise(F.lpad(s, 6, "0"))


def event_updates(events: DataFrame) -> DataFrame:
    """Per clip id: the fields its events set, last write (by seq) winning per field.

    One aggregate with ``max_by``: a clip relabelled many times costs no sort or skew.
    """
    e = events.distinct().withColumn("chunk_id", clip_id_text("chunk_id"))
    label_seq = F.when(~F.col("skip"), F.col("seq"))
    return e.groupBy("chunk_id").agg(
        F.max_by(F.col("skip"), F.col("seq")).alias("_skipped"),
        F.max_by(F.struct(F.col("sax"), F.col("pno"), F.col("vox")), label_seq).alias("_ord"),
        F.count(label_seq).alias("_n_labels"))


def apply_events(clips: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalogue after the updates; fields no event sets keep their catalogue value."""
    j = clips.join(updates, "chunk_id", "left")
    has = F.col("_skipped").isNotNull()
    labelled = F.col("_n_labels") > 0
    return j.select(
        "chunk_id", "song_name",
        F.when(has, F.lit(True)).otherwise(F.col("labeled")).alias("labeled"),
        F.when(has, F.col("_skipped")).otherwise(F.col("skipped")).alias("skipped"),
        F.when(labelled, F.col("_ord.sax")).otherwise(F.col("sax")).cast("int").alias("sax"),
        F.when(labelled, F.col("_ord.pno")).otherwise(F.col("piano")).cast("int").alias("piano"),
        F.when(labelled, F.col("_ord.vox")).otherwise(F.col("vocals")).cast("int").alias("vocals"))


def current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_events(_clips(spark, data_dir), event_updates(_events(spark, data_dir)))


def apply_label_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue with label and skip events applied (last write wins); writes the snapshot and reports."""
    out = out_dir or run_folder(spark, "apply_label_events")
    clips = _clips(spark, data_dir)
    updates = event_updates(_events(spark, data_dir))
    snap = write_and_reload(apply_events(clips, updates), f"{out}/catalogue")
    updates.join(clips.select("chunk_id"), "chunk_id", "left_anti").select("chunk_id") \
        .write.mode("overwrite").parquet(f"{out}/unknown_event_ids")
    modified = updates.join(clips.select("chunk_id"), "chunk_id", "left_semi").count()
    spark.createDataFrame([(modified,)], "clips_modified long").write.mode("overwrite").json(f"{out}/report")
    return snap.select(*CLIP_COLUMNS)


STATUS_METRICS = ["total", "labeled", "skipped", "vox_fg", "vox_bg", "sax_fg", "sax_bg", "pno_fg", "pno_bg"]


def status_counts(cat: DataFrame) -> DataFrame:
    """The nine labelling counts of a catalogue as one row."""
    return cat.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("labeled")).alias("labeled"),
        F.count_if(F.col("skipped")).alias("skipped"),
        F.count_if(F.col("vocals") == 2).alias("vox_fg"), F.count_if(F.col("vocals") == 1).alias("vox_bg"),
        F.count_if(F.col("sax") == 2).alias("sax_fg"), F.count_if(F.col("sax") == 1).alias("sax_bg"),
        F.count_if(F.col("piano") == 2).alias("pno_fg"), F.count_if(F.col("piano") == 1).alias("pno_bg"))


def status_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """All stored snapshots; ``last`` marks the newest one alone."""
    history = spark.read.parquet(f"{out_dir}/status")
    newest = history.agg(F.max("timestamp")).first()[0]
    return history.withColumn("last", F.col("timestamp") == F.lit(newest))


def label_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts after the events, their change since the catalogue snapshot and share of labelled clips.

    Appends the previous and new snapshots to a status table; see ``status_history``.
    """
    out = out_dir or run_folder(spark, "label_status")
    prev = status_counts(_clips(spark, data_dir)).first()
    cur = status_counts(current_catalogue(spark, data_dir)).first()
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    snaps = [tuple(int(prev[m]) for m in STATUS_METRICS) + (now - timedelta(microseconds=1),),
             tuple(int(cur[m]) for m in STATUS_METRICS) + (now,)]
    schema = ", ".join(f"{m} long" for m in STATUS_METRICS) + ", timestamp timestamp_ntz"
    spark.createDataFrame(snaps, schema).write.mode("append").parquet(f"{out}/status")
    rows = []
    for m in STATUS_METRICS:
        c = int(cur[m])
        pct = 100.0 * c / cur["labeled"] if cur["labeled"] else None
        rows.append((m, c, c - int(prev[m]), pct))
    return spark.createDataFrame(rows, "metric string, count bigint, change bigint, pct double")


def unlabeled_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clips still waiting for a label after the events are applied."""
    cat = current_catalogue(spark, data_dir)
    return cat.where(~F.coalesce(F.col("labeled"), F.lit(False))).select("chunk_id", "song_name")


def next_clips_to_label(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly min(n, pool) unlabelled clips in a seeded random choice."""
    pool = unlabeled_clips(spark, data_dir)
    r = seeded_rank(pool, [], ["chunk_id"], seed)
    return r.where(F.col("_rank") <= n).select("chunk_id", "song_name")


def _eligible(cat: DataFrame) -> DataFrame:
    """Labelled, not skipped clips with sax foreground (actual 1) or no sax (actual 0)."""
    ok = F.coalesce(F.col("labeled"), F.lit(False)) & ~F.coalesce(F.col("skipped"), F.lit(False))
    return cat.where(ok & F.col("sax").isin(0, 2)).select(
        "chunk_id", F.when(F.col("sax") == 2, 1).otherwise(0).alias("actual"))


def draw_balanced(eligible: DataFrame, group_name: str, n: int | None, seed: int) -> DataFrame:
    """``n`` rows of each class (default: the positives, at most the smaller class), seeded."""
    counts = {r["actual"]: r["c"] for r in eligible.groupBy("actual").agg(F.count(F.lit(1)).alias("c")).collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    size = min(pos, neg) if n is None else min(n, pos, neg)
    r = seeded_rank(eligible, ["actual"], ["chunk_id"], seed)
    return r.where(F.col("_rank") <= size).select(F.lit(group_name).alias("group_name"), "chunk_id",
                                                  F.col("actual").cast("int"))


def build_datagroup(spark: SparkSession, data_dir: str, group_name: str = "sax_fg", n: int | None = None,
                    seed: int = 42) -> DataFrame:
    return draw_balanced(_eligible(current_catalogue(spark, data_dir)), group_name, n, seed)


def balanced_datagroup(spark: SparkSession, data_dir: str, group_name: str = "sax_fg", n: int | None = None,
                       seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """A named group of n foreground-sax clips (class 1) and n no-sax clips (class 0); writes membership."""
    out = out_dir or run_folder(spark, "balanced_datagroup")
    return write_and_reload(build_datagroup(spark, data_dir, group_name, n, seed), f"{out}/membership")


def disjoint_holdout(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """A balanced 'holdout' group drawn only from eligible clips in no existing group."""
    existing = build_datagroup(spark, data_dir)
    free = _eligible(current_catalogue(spark, data_dir)).join(existing.select("chunk_id"), "chunk_id", "left_anti")
    return draw_balanced(free, "holdout", n, seed)


def clip_train_test_split(spark: SparkSession, data_dir: str, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """An independent seeded train/test draw per member of the clip group."""
    g = build_datagroup(spark, data_dir)
    return independent_split(g, ["chunk_id"], train_share, seed).select("group_name", "chunk_id", "actual", "split")


def clip_fold_assignment(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Members with a fold in 0..k-1 balanced within class, plus the class x fold count table."""
    g = balanced_folds(build_datagroup(spark, data_dir), k, "actual", ["chunk_id"], seed)
    members = g.select(F.lit("member").alias("kind"), "chunk_id", "actual", "fold", F.lit(None).cast("bigint").alias("n"))
    table = g.groupBy("actual", "fold").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("table").alias("kind"), F.lit(None).cast("string").alias("chunk_id"), "actual", "fold", "n")
    return members.unionByName(table)


# --- reference SQL (DuckDB dialect, tables as views named like the inputs) ------------------

UNLABELED_CLIPS_SQL = """
WITH e AS (
  SELECT DISTINCT CASE WHEN length(CAST(chunk_id AS VARCHAR)) >= 6 THEN CAST(chunk_id AS VARCHAR)
                       ELSE lpad(CAST(chunk_id AS VARCHAR), 6, '0') END AS chunk_id, seq
  FROM label_events)
SELECT c.chunk_id, c.song_name
FROM clips c
WHERE NOT coalesce(c.labeled, false) AND c.chunk_id NOT IN (SELECT chunk_id FROM e)
"""

APPLY_LABEL_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT CASE WHEN length(CAST(chunk_id AS VARCHAR)) >= 6 THEN CAST(chunk_id AS VARCHAR)
                       ELSE lpad(CAST(chunk_id AS VARCHAR), 6, '0') END AS chunk_id, sax, pno, vox, skip, seq
  FROM label_events),
last_any AS (SELECT chunk_id, arg_max(skip, seq) AS skipped FROM e GROUP BY chunk_id),
last_label AS (SELECT chunk_id, arg_max({'sax': sax, 'pno': pno, 'vox': vox}, seq) AS o
               FROM e WHERE NOT skip GROUP BY chunk_id)
SELECT c.chunk_id, c.song_name,
       CASE WHEN a.chunk_id IS NOT NULL THEN true ELSE c.labeled END AS labeled,
       CASE WHEN a.chunk_id IS NOT NULL THEN a.skipped ELSE c.skipped END AS skipped,
       CAST(CASE WHEN l.chunk_id IS NOT NULL THEN l.o.sax ELSE c.sax END AS INTEGER) AS sax,
       CAST(CASE WHEN l.chunk_id IS NOT NULL THEN l.o.pno ELSE c.piano END AS INTEGER) AS piano,
       CAST(CASE WHEN l.chunk_id IS NOT NULL THEN l.o.vox ELSE c.vocals END AS INTEGER) AS vocals
FROM clips c LEFT JOIN last_any a ON a.chunk_id = c.chunk_id LEFT JOIN last_label l ON l.chunk_id = c.chunk_id
"""

LABEL_STATUS_SQL = """
WITH cur AS (""" + APPLY_LABEL_EVENTS_SQL + """),
counts AS (
  SELECT 'cur' AS snap, count(*) AS total, count(*) FILTER (WHERE labeled) AS labeled,
         count(*) FILTER (WHERE skipped) AS skipped,
         count(*) FILTER (WHERE vocals = 2) AS vox_fg, count(*) FILTER (WHERE vocals = 1) AS vox_bg,
         count(*) FILTER (WHERE sax = 2) AS sax_fg, count(*) FILTER (WHERE sax = 1) AS sax_bg,
         count(*) FILTER (WHERE piano = 2) AS pno_fg, count(*) FILTER (WHERE piano = 1) AS pno_bg FROM cur
  UNION ALL
  SELECT 'prev', count(*), count(*) FILTER (WHERE labeled), count(*) FILTER (WHERE skipped),
         count(*) FILTER (WHERE vocals = 2), count(*) FILTER (WHERE vocals = 1),
         count(*) FILTER (WHERE sax = 2), count(*) FILTER (WHERE sax = 1),
         count(*) FILTER (WHERE piano = 2), count(*) FILTER (WHERE piano = 1) FROM clips),
long AS (UNPIVOT counts ON total, labeled, skipped, vox_fg, vox_bg, sax_fg, sax_bg, pno_fg, pno_bg
         INTO NAME metric VALUE cnt),
lab AS (SELECT cnt AS lab FROM long WHERE snap = 'cur' AND metric = 'labeled')
SELECT c.metric, CAST(c.cnt AS BIGINT) AS count, CAST(c.cnt - p.cnt AS BIGINT) AS change,
       CASE WHEN (SELECT lab FROM lab) = 0 THEN NULL ELSE 100.0 * c.cnt / (SELECT lab FROM lab) END AS pct
FROM long c JOIN long p ON p.metric = c.metric AND p.snap = 'prev'
WHERE c.snap = 'cur'
"""
