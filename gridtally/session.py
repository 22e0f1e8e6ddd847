"""Session preparation and table access shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Times are naive UTC throughout, so the session time zone must be UTC for
    casts between TIMESTAMP and TIMESTAMP_NTZ to keep wall-clock values.
    Maps built from key/value lines keep the last value of a repeated key.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Key/value records repeat keys; building a map keeps the last value.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``; only when that is unset (as in
    local tests) a folder under the warehouse directory is chosen and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        wh = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = f"{wh.rstrip('/')}/gridtally-checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
