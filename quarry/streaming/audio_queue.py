"""Incremental audio queue: chunk each newly arrived file exactly once, surviving restarts.

Files arrive as Parquet rows (path, content) in a landing folder. A file stream with a
checkpoint tracks which landing files were consumed; each micro-batch cuts its new audio
files into clips and computes their spectrograms inside ``foreachBatch``. Every output of
a batch is written under ``batch=<id>`` with overwrite, so a batch replayed after a crash
replaces its own partial output instead of duplicating it. Files already processed by an
earlier batch are skipped by an anti join on the processed-files table.

Clip ids are assigned when the catalogue is read, in (path, clip index) order after the
catalogue's largest id, so the result does not depend on arrival order or batching.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import title_from_path
from quarry.plans.audio import cut_clips, next_clip_id, number_clips, visible, _exists, small_batches
from quarry.sources.audio import mel_db

LANDING_SCHEMA = "path string, content binary"


def _clip_spectra(batches):
    for pdf in batches:
        rows = []
        for path, idx, samples in zip(pdf["path"], pdf["clip_index"], pdf["samples"]):
            db = mel_db(np.asarray(samples, dtype=np.float32))
            rows.append((path, idx, db.shape[0], db.shape[1], db.astype(np.float32).ravel()))
        yield pd.DataFrame(rows, columns=["path", "clip_index", "n_mels", "n_frames", "values"])


def _process(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with small_batches(spark):
            new = visible(batch).where(F.col("path").contains("/queue/")).dropDuplicates(["path"])
            done_path = f"{out_dir}/processed_files"
            if _exists(spark, done_path):
                earlier = spark.read.parquet(done_path).where(F.col("batch") != batch_id).select("path")
                new = new.join(earlier, "path", "left_anti")
            clips = cut_clips(new).withColumn("song_name", title_from_path(F.col("path")))
            clips.write.mode("overwrite").parquet(f"{out_dir}/clips/batch={batch_id}")
            stored = spark.read.parquet(f"{out_dir}/clips/batch={batch_id}")
            stored.select("path", "clip_index", "samples").mapInPandas(
                _clip_spectra, "path string, clip_index int, n_mels int, n_frames int, values array<float>") \
                .write.mode("overwrite").parquet(f"{out_dir}/spectrograms/batch={batch_id}")
            new.select("path").write.mode("overwrite").parquet(f"{done_path}/batch={batch_id}")
    return handle


def run_queue(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Process every file now in ``landing_dir`` that the checkpoint has not seen, then stop."""
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing_dir)
    query = (stream.writeStream.foreachBatch(_process(out_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def queue_catalogue(spark: SparkSession, out_dir: str, catalogue: DataFrame) -> DataFrame:
    """The clips cut so far, numbered after the catalogue's largest id in (path, clip index) order."""
    if not _exists(spark, f"{out_dir}/clips"):
        return spark.createDataFrame([], "chunk_id string, song_name string, path string, clip_index int")
    stored = spark.read.parquet(f"{out_dir}/clips").select("path", "clip_index", "song_name")
    return number_clips(stored, next_clip_id(catalogue)).select(
        "chunk_id", "song_name", "path", F.col("clip_index").cast("int"))
