"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage, so later steps neither compute ``df`` again nor depend on
    the executors that made it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove a table that this run wrote under ``scratch_path`` and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
