"""Record validation: each rule adds to the record's first error; valid rows keep NULL."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.fqan import vo_parts
from gridtally.functions.times import month_start
from gridtally.operators.benchmarks import fold_level_type

# Jobs may end at most this far after the validation time (clock skew allowance).
FUTURE_ALLOWANCE = timedelta(days=2)

# Level types a job may carry, in lower case.
JOB_LEVEL_TYPES = ["hepspec", "si2k"]


def _add_error(df: DataFrame, rule: Column) -> DataFrame:
    return df.withColumn("error", F.coalesce(F.col("error"), rule))


def attribute_from_fqan(df: DataFrame, keep_without_fqan: bool = True) -> DataFrame:
    """VO, VOGroup and VORole from the FQAN when there is one; NULL parts become ``'None'``.

    With ``keep_without_fqan`` rows without an FQAN keep the values they came with.
    """
    has = F.col("FQAN").isNotNull() & (F.col("FQAN") != "None")
    vo, group, role = vo_parts(F.col("FQAN"))
    out = {"VO": vo, "VOGroup": group, "VORole": role}
    for name, c in out.items():
        other = F.col(name) if keep_without_fqan else F.lit("None")
        df = df.withColumn(name, F.when(has, F.coalesce(c, F.lit("None"))).otherwise(other))
    return df


def validate_jobs(jobs: DataFrame, as_of: datetime) -> DataFrame:
    """Job rules: end not before start, end at most two days after ``as_of``, level and type together.

    The type is folded to ``HEPSPEC`` or ``si2k``; with neither given the job
    gets ``('custom', 1)``, which is valid input too: exported jobs carry it.
    """
    limit = F.lit(as_of + FUTURE_ALLOWANCE).cast("timestamp_ntz")
    t = F.col("ServiceLevelType")
    level = F.col("ServiceLevel")
    no_type = t.isNull() | (t == "None")
    custom = (t == "custom") & (level == 1)
    df = _add_error(jobs, F.when(F.col("EndTime") < F.col("StartTime"), F.lit("EndTime is before StartTime")))
    df = _add_error(df, F.when(F.col("EndTime") > limit, F.lit("EndTime is in the future")))
    df = _add_error(df, F.when(level.isNull() & ~no_type, F.lit("level type given without a level")))
    df = _add_error(df, F.when(level.isNotNull() & no_type, F.lit("level given without a level type")))
    df = _add_error(df, F.when(level.isNotNull() & ~no_type & ~custom & ~F.lower(t).isin(JOB_LEVEL_TYPES),
                               F.lit("invalid level type")))
    neither = level.isNull() & no_type
    df = df.withColumns({
        "ServiceLevelType": F.when(neither, F.lit("custom")).otherwise(fold_level_type(t)),
        "ServiceLevel": F.when(neither, F.lit(1).cast("decimal(10,3)")).otherwise(level),
    })
    df = df.withColumn("Processors", F.coalesce(F.col("Processors"), F.lit(0)))
    df = df.withColumn("NodeCount", F.coalesce(F.col("NodeCount"), F.lit(0)))
    return attribute_from_fqan(df)


def _month_rules(df: DataFrame, as_of: datetime, durations: list[str]) -> DataFrame:
    start = month_start(F.col("Year"), F.col("Month"))
    nxt = F.timestamp_add("MONTH", F.lit(1), start)
    ee, le = F.col("EarliestEndTime"), F.col("LatestEndTime")
    as_of_month = F.lit(as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)).cast("timestamp_ntz")
    df = _add_error(df, F.when(start.isNull(), F.lit("invalid month and year")))
    df = _add_error(df, F.when(start > as_of_month, F.lit("month is in the future")))
    for d in durations:
        df = _add_error(df, F.when(F.col(d) < 0, F.lit(f"negative {d}")))
    df = _add_error(df, F.when(ee.isNotNull() & ((ee < start) | (ee > nxt)), F.lit("EarliestEndTime not within the month")))
    df = _add_error(df, F.when(ee.isNotNull() & le.isNotNull() & ((le < start) | (le > nxt)),
                               F.lit("LatestEndTime not within the month")))
    df = _add_error(df, F.when(ee.isNotNull() & le.isNotNull() & (ee > le),
                               F.lit("LatestEndTime is earlier than EarliestEndTime")))
    return df


def validate_summaries(df: DataFrame, as_of: datetime) -> DataFrame:
    """Summary rules; missing counts and level become 0 and the level type is folded."""
    out = _month_rules(df, as_of, ["WallDuration", "CpuDuration"])
    return out.withColumns({
        "ServiceLevelType": fold_level_type(F.col("ServiceLevelType")),
        "ServiceLevel": F.coalesce(F.col("ServiceLevel"), F.lit(0).cast("decimal(10,3)")),
        "NodeCount": F.coalesce(F.col("NodeCount"), F.lit(0)),
        "Processors": F.coalesce(F.col("Processors"), F.lit(0)),
    })


def validate_normalised_summaries(df: DataFrame, as_of: datetime) -> DataFrame:
    """Summary rules plus non-negative normalised durations."""
    out = _month_rules(df, as_of, ["WallDuration", "CpuDuration", "NormalisedWallDuration", "NormalisedCpuDuration"])
    return out.withColumns({
        "NodeCount": F.coalesce(F.col("NodeCount"), F.lit(0)),
        "Processors": F.coalesce(F.col("Processors"), F.lit(0)),
    })


def conform_cloud_records(df: DataFrame) -> DataFrame:
    """Missing Benchmark and CpuCount become 0; VO columns always come from the FQAN."""
    out = df.withColumns({
        "Benchmark": F.coalesce(F.col("Benchmark"), F.lit(0).cast("decimal(10,3)")),
        "CpuCount": F.coalesce(F.col("CpuCount"), F.lit(0)),
    })
    return attribute_from_fqan(
        out.withColumns({"VO": F.lit("None"), "VOGroup": F.lit("None"), "VORole": F.lit("None")}),
        keep_without_fqan=True,
    )
