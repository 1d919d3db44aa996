"""Session, table and output-folder helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "quarry",
                  driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, UI off.

    ``checkpoint_dir`` is only applied when the cluster has not named one already;
    on a cluster it must be a shared folder (HDFS, S3, ...), never a local path.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    root = checkpoint_root(spark)
    if root is None:
        if fallback is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and outputs")
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/quarry/{job}/{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table and return the re-read table.

    Writing cuts the lineage, so later stages and retries after a lost executor
    start from the stored table instead of recomputing the whole plan.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def stored(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` once into the shared checkpoint folder and continue from it.

    Used to cut lineage in loops. The plan is cached while the reliable checkpoint is
    written, so it is computed once (a bare ``checkpoint()`` would compute it a second
    time for the write); the returned frame reads the checkpoint, which survives lost
    executors, and the cache is released at once.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        run_folder(df.sparkSession, label)
    df.persist()
    try:
        out = df.checkpoint(eager=True)
    finally:
        df.unpersist()
    return out


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the planner falls back to a shuffle join.
    Use for dimension tables whose size is bounded but should still be verified.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
