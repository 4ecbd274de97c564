"""Session helpers: where a job may write intermediate tables."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset.

    Jobs that cut lineage or keep streaming progress write below this folder,
    which every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        return None
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def require_checkpoint_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run's intermediate table."""
    return f"{require_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a reused intermediate result.

    With a shared checkpoint folder the rows are written there (a reliable
    checkpoint survives the loss of executors and keeps later plans short);
    without one they are persisted in memory and on local disk, and a lost
    block is recomputed from its lineage.
    """
    if checkpoint_root(df.sparkSession) is None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.count()
        return df
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the cluster has cores.

    A delivery written as one large Parquet row group is read by one task; a
    round-robin repartition before a multi-column pass lets every core share
    it. An input that already spans the cluster is left as it is, so large
    tables take no extra shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    try:
        parts = df.rdd.getNumPartitions()
    except Exception:
        return df
    if parts >= cores:
        return df
    return df.repartition(cores)


BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a reference table for broadcast only after checking it is small.

    At most ``limit + 1`` rows are counted; a larger table is joined by an
    ordinary shuffle join instead, so a reference table that grows cannot
    exhaust executor memory.
    """
    from pyspark.sql import functions as F

    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def shuffled_if_large(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` for joins that must not broadcast it when it has more than ``limit`` rows.

    Spark takes the size of compressed files for that of a table. Millions of keys can
    pass as small that way, and a broadcast of them fills the driver's memory.
    """
    return df if df.limit(limit + 1).count() <= limit else df.hint("merge")
