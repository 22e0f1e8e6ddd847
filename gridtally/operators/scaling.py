"""Per-host CPU and wall-time multipliers for Grid Engine execution hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import float_text


def host_multipliers(host_factors: DataFrame) -> DataFrame:
    """One row per host with ``cputmult`` and ``wallmult``; non-numeric values are skipped."""
    num = host_factors.select("host", "resource", float_text(F.col("value")).alias("v")).where(F.col("v").isNotNull())
    return num.groupBy("host").agg(
        F.max(F.when(F.col("resource") == "cputmult", F.col("v"))).alias("cputmult"),
        F.max(F.when(F.col("resource") == "wallmult", F.col("v"))).alias("wallmult"),
    )


def scale_by_host(events: DataFrame, host_factors: DataFrame) -> DataFrame:
    """Multiply parsed SGE durations by the execution host's multipliers (default 1), truncating.

    Rows that are not parsed SGE lines pass through unchanged.
    """
    mult = host_multipliers(host_factors).withColumnRenamed("host", "_mhost")
    joined = events.join(mult, events["exec_host"] == mult["_mhost"], "left")
    sge = (F.col("outcome") == "parsed") & F.col("exec_host").isNotNull()
    return joined.withColumn(
        "WallDuration",
        F.when(sge, (F.col("WallDuration") * F.coalesce(F.col("wallmult"), F.lit(1.0))).try_cast("bigint"))
        .otherwise(F.col("WallDuration")),
    ).withColumn(
        "CpuDuration",
        F.when(sge, (F.col("CpuDuration") * F.coalesce(F.col("cputmult"), F.lit(1.0))).try_cast("bigint"))
        .otherwise(F.col("CpuDuration")),
    ).drop("_mhost", "cputmult", "wallmult")
