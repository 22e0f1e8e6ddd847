"""Monthly summaries and reports.

Every summary is a plain GROUP BY that Spark runs as a partial (map-side) and
a final hash aggregate, so a hot site is reduced before the shuffle.
Normalised durations use exact decimals: the factor is the level for HEPSPEC
and level / 250 (= level * 0.004) for every other type.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Si2k units per HEPSPEC unit.
SI2K_PER_HEPSPEC = 250

# Types of summary columns that aren't strings.
_TYPES = {
    "Month": "int", "Year": "int", "NodeCount": "int", "Processors": "int", "ServiceLevel": "decimal(10,3)",
    "EarliestEndTime": "timestamp_ntz", "LatestEndTime": "timestamp_ntz", "WallDuration": "bigint",
    "CpuDuration": "bigint", "NormalisedWallDuration": "bigint", "NormalisedCpuDuration": "bigint",
    "NumberOfJobs": "bigint"}

USER_KEY = ["Site", "Month", "Year", "GlobalUserName", "VO", "VOGroup", "VORole", "SubmitHost",
            "NodeCount", "Processors"]
LEVEL_KEY = ["ServiceLevelType", "ServiceLevel"]
SITE_SUMMARY_KEY = USER_KEY + LEVEL_KEY + ["InfrastructureType"]
HYBRID_KEY = USER_KEY + LEVEL_KEY + ["Infrastructure"]
RECEIVED_SUMMARY_KEY = USER_KEY + LEVEL_KEY
NORMALISED_RECEIVED_KEY = USER_KEY

HYBRID_COLUMNS = HYBRID_KEY + ["EarliestEndTime", "LatestEndTime", "WallDuration", "CpuDuration",
                               "NormalisedWallDuration", "NormalisedCpuDuration", "NumberOfJobs"]
HYBRID_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in HYBRID_COLUMNS)
SITE_SUMMARY_COLUMNS = SITE_SUMMARY_KEY + ["EarliestEndTime", "LatestEndTime", "WallDuration",
                                           "CpuDuration", "NumberOfJobs"]


def factor(level_type: Column, level: Column) -> Column:
    """Benchmark factor in HEPSPEC units, as an exact decimal."""
    return F.when(level_type == "HEPSPEC", level.cast("decimal(16,6)")).otherwise(
        (level.cast("decimal(16,6)") * F.lit("0.004").cast("decimal(4,3)")).cast("decimal(16,6)")
    )


def _norm(duration: Column, f: Column) -> Column:
    return F.greatest(F.coalesce(duration, F.lit(0)), F.lit(0)).cast("decimal(20,0)") * f


def _round_whole(c: Column) -> Column:
    return F.round(c, 0).cast("bigint")


def _with_month(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("Month", F.month("EndTime").cast("int")).withColumn("Year", F.year("EndTime").cast("int"))


def summarise_jobs(jobs: DataFrame) -> DataFrame:
    """Site-side monthly summary by user, community, gateway, size, benchmark and infrastructure."""
    return _with_month(jobs).groupBy(*SITE_SUMMARY_KEY).agg(
        F.min("EndTime").alias("EarliestEndTime"),
        F.max("EndTime").alias("LatestEndTime"),
        F.sum("WallDuration").cast("bigint").alias("WallDuration"),
        F.sum("CpuDuration").cast("bigint").alias("CpuDuration"),
        F.count(F.lit(1)).cast("bigint").alias("NumberOfJobs"),
    ).select(*SITE_SUMMARY_COLUMNS)


def summarise_jobs_normalised(jobs: DataFrame) -> DataFrame:
    """Monthly job summary with normalised wall and CPU time, rounded once after summing."""
    f = factor(F.col("ServiceLevelType"), F.col("ServiceLevel"))
    j = _with_month(jobs).withColumn("Infrastructure", F.col("InfrastructureType")).select(
        *HYBRID_KEY, "EndTime", "WallDuration", "CpuDuration",
        _norm(F.col("WallDuration"), f).alias("_nw"), _norm(F.col("CpuDuration"), f).alias("_nc"),
    )
    return j.groupBy(*HYBRID_KEY).agg(
        F.min("EndTime").alias("EarliestEndTime"),
        F.max("EndTime").alias("LatestEndTime"),
        F.sum("WallDuration").cast("bigint").alias("WallDuration"),
        F.sum("CpuDuration").cast("bigint").alias("CpuDuration"),
        _round_whole(F.sum("_nw")).alias("NormalisedWallDuration"),
        _round_whole(F.sum("_nc")).alias("NormalisedCpuDuration"),
        F.count(F.lit(1)).cast("bigint").alias("NumberOfJobs"),
    ).select(*HYBRID_COLUMNS)


def normalise_summaries(summaries: DataFrame) -> DataFrame:
    """Normalised durations for each received summary row."""
    f = factor(F.col("ServiceLevelType"), F.col("ServiceLevel"))
    return summaries.select(
        *USER_KEY, *LEVEL_KEY, F.col("InfrastructureType").alias("Infrastructure"),
        "EarliestEndTime", "LatestEndTime", "WallDuration", "CpuDuration",
        _round_whole(_norm(F.col("WallDuration"), f)).alias("NormalisedWallDuration"),
        _round_whole(_norm(F.col("CpuDuration"), f)).alias("NormalisedCpuDuration"),
        "NumberOfJobs",
    ).select(*HYBRID_COLUMNS)


def prenormalised_rows(normalised: DataFrame) -> DataFrame:
    """Pre-normalised summaries in hybrid shape: level type ``''`` and level 0."""
    return normalised.select(
        *USER_KEY, F.lit("").alias("ServiceLevelType"), F.lit(0).cast("decimal(10,3)").alias("ServiceLevel"),
        "Infrastructure", "EarliestEndTime", "LatestEndTime", "WallDuration", "CpuDuration",
        "NormalisedWallDuration", "NormalisedCpuDuration", "NumberOfJobs",
    ).select(*HYBRID_COLUMNS)


def _typed_hybrid(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(_TYPES.get(c, "string")).alias(c) for c in HYBRID_COLUMNS])


def hybrid_summaries(job_summaries: DataFrame, received: DataFrame, prenormalised: DataFrame) -> DataFrame:
    """Union with precedence: a later source replaces an earlier row with an equal key."""
    parts = [
        _typed_hybrid(job_summaries).withColumn("_src", F.lit(0)),
        _typed_hybrid(received).withColumn("_src", F.lit(1)),
        _typed_hybrid(prenormalised).withColumn("_src", F.lit(2)),
    ]
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy(*HYBRID_KEY).orderBy(F.col("_src").desc())
    return allrows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*HYBRID_COLUMNS)


def normalised_super_summaries(hybrid: DataFrame) -> DataFrame:
    """Hybrid summaries with the benchmark rolled away."""
    key = USER_KEY + ["Infrastructure"]
    return hybrid.groupBy(*key).agg(
        F.min("EarliestEndTime").alias("EarliestEndTime"),
        F.max("LatestEndTime").alias("LatestEndTime"),
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("WallDuration", "CpuDuration", "NormalisedWallDuration", "NormalisedCpuDuration", "NumberOfJobs")],
    )


def _hours(c: Column, divisor: int, places: int) -> Column:
    return F.round(F.sum(c).cast("decimal(38,0)") / F.lit(divisor), places)


def user_summaries(hybrid: DataFrame) -> DataFrame:
    """Per user and month at each site: seconds, normalised hours to two places, jobs, end range."""
    key = ["Year", "Month", "Site", "VO", "GlobalUserName", "VOGroup", "VORole"]
    return hybrid.groupBy(*key).agg(
        F.sum("WallDuration").cast("bigint").alias("TotalWallDuration"),
        F.sum("CpuDuration").cast("bigint").alias("TotalCpuDuration"),
        _hours(F.col("NormalisedWallDuration"), 3600, 2).cast("decimal(20,2)").alias("NormalisedWallDuration"),
        _hours(F.col("NormalisedCpuDuration"), 3600, 2).cast("decimal(20,2)").alias("NormalisedCpuDuration"),
        F.sum("NumberOfJobs").cast("bigint").alias("TotalNumberOfJobs"),
        F.min("EarliestEndTime").alias("EarliestEndTime"),
        F.max("LatestEndTime").alias("LatestEndTime"),
    )


def _cpu_report(hybrid: DataFrame, extra: list[tuple[str, str]]) -> DataFrame:
    key = [F.col("Site").alias("ExecutingSite"), F.col("VO").alias("LCGUserVO")]
    key += [F.col(src).alias(dst) for src, dst in extra]
    key += [F.col("Month"), F.col("Year")]
    return hybrid.where(F.col("NumberOfJobs") > 0).groupBy(*key).agg(
        F.sum("NumberOfJobs").cast("bigint").alias("Njobs"),
        _hours(F.col("CpuDuration"), 3600, 0).cast("bigint").alias("SumCPU"),
        _hours(F.col("NormalisedCpuDuration"), 3600 * 4, 0).cast("bigint").alias("NormSumCPU"),
        _hours(F.col("WallDuration"), 3600, 0).cast("bigint").alias("SumWCT"),
        _hours(F.col("NormalisedWallDuration"), 3600 * 4, 0).cast("bigint").alias("NormSumWCT"),
        F.to_date(F.min("EarliestEndTime")).alias("RecordStart"),
        F.to_date(F.max("LatestEndTime")).alias("RecordEnd"),
    )


def site_vo_cpu(hybrid: DataFrame) -> DataFrame:
    """Jobs, whole CPU and wall hours, and hours normalised to the legacy unit (HEPSPEC / 4)."""
    return _cpu_report(hybrid, [])


def user_cpu(hybrid: DataFrame) -> DataFrame:
    """The site and community CPU report, by user, group and role as well."""
    return _cpu_report(hybrid, [("GlobalUserName", "UserDN"), ("VOGroup", "PrimaryGroup"), ("VORole", "PrimaryRole")])


def specint_history(hybrid: DataFrame) -> DataFrame:
    """Jobs and date range per site, month and rounded Si2k score."""
    score = F.when(F.col("ServiceLevelType") == "HEPSPEC", F.col("ServiceLevel") * SI2K_PER_HEPSPEC).otherwise(
        F.col("ServiceLevel"))
    return hybrid.where(F.col("ServiceLevelType") != "").groupBy(
        F.col("Site").alias("ExecutingSite"), F.round(score, 0).cast("bigint").alias("SpecInt2000"), "Year", "Month",
    ).agg(
        F.sum("NumberOfJobs").cast("bigint").alias("Njobs"),
        F.to_date(F.min("EarliestEndTime")).alias("RecordStart"),
        F.to_date(F.max("LatestEndTime")).alias("RecordEnd"),
    )


def hepspec_history(hybrid: DataFrame) -> DataFrame:
    """Jobs and date range per site, month and exact HEPSPEC score."""
    score = factor(F.col("ServiceLevelType"), F.col("ServiceLevel")).cast("decimal(14,6)")
    return hybrid.where(F.col("ServiceLevelType") != "").groupBy(
        "Site", score.alias("HepSpec06"), "Year", "Month",
    ).agg(
        F.sum("NumberOfJobs").cast("bigint").alias("NumberOfJobs"),
        F.to_date(F.min("EarliestEndTime")).alias("EarliestEndDate"),
        F.to_date(F.max("LatestEndTime")).alias("LatestEndDate"),
    )


def sync_counts(summaries: DataFrame) -> DataFrame:
    """Jobs per site, gateway and month, for the receiver's completeness check."""
    return summaries.groupBy("Site", "SubmitHost", "Month", "Year").agg(
        F.sum("NumberOfJobs").cast("bigint").alias("NumberOfJobs"))


def site_sync_totals(sync: DataFrame) -> DataFrame:
    """Declared jobs per ``site-year-month`` with the date and time of the latest update."""
    ident = F.concat_ws("-", F.col("Site"), F.col("Year").cast("string"), F.col("Month").cast("string"))
    agg = sync.groupBy(ident.alias("RecordIdentity")).agg(
        F.max("Site").alias("ExecutingSite"),
        F.sum("NumberOfJobs").cast("bigint").alias("Njobs"),
        F.max("UpdateTime").alias("_u"),
    )
    return agg.select(
        "RecordIdentity", "ExecutingSite", "Njobs",
        F.lit(None).cast("int").alias("Ndays"),
        F.lit(None).cast("date").alias("RecordStart"),
        F.lit(None).cast("date").alias("RecordEnd"),
        F.to_date("_u").alias("MeasurementDate"),
        F.date_format("_u", "HH:mm:ss").alias("MeasurementTime"),
    )


def sync_completeness(sync: DataFrame, hybrid: DataFrame) -> DataFrame:
    """Declared against held job counts per site, gateway and month (either side may be absent)."""
    key = ["Site", "SubmitHost", "Month", "Year"]
    declared = sync.select(*key, F.col("NumberOfJobs").alias("_d"), F.lit(None).cast("bigint").alias("_h"))
    held = hybrid.select(*key, F.lit(None).cast("bigint").alias("_d"), F.col("NumberOfJobs").alias("_h"))
    both = declared.unionByName(held).groupBy(*key).agg(
        F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("declared_jobs"),
        F.coalesce(F.sum("_h"), F.lit(0)).cast("bigint").alias("held_jobs"),
    )
    return both.withColumn("difference", (F.col("declared_jobs") - F.col("held_jobs")).cast("bigint"))


def dual_route_sites(jobs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Sites present both among stored jobs and among stored summaries."""
    return jobs.select("Site").distinct().join(summaries.select("Site").distinct(), ["Site"], "left_semi")


def recent_summaries(summaries: DataFrame, as_of: datetime) -> DataFrame:
    """Summaries whose earliest end time is on or after the first of the previous month."""
    bound = F.trunc(F.add_months(F.lit(as_of.date()), -1), "month").cast("timestamp_ntz")
    return summaries.where(F.col("EarliestEndTime") >= bound)
