"""Site-side runs: log ingest, benchmark history, job building, summaries and publishing.

Each function takes a SparkSession and the folder holding the input tables,
and returns DataFrames; nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import benchmarks as bm
from gridtally.operators import joins, summaries
from gridtally.operators.merges import keep_first
from gridtally.operators.scaling import scale_by_host
from gridtally.session import prepare_session, read_table
from gridtally.sources import gateway, logfiles, scheduler

EVENT_COLUMNS = [
    ("Site", "string"), ("MachineName", "string"), ("JobName", "string"), ("EndTime", "timestamp_ntz"),
    ("LocalUserID", "string"), ("LocalUserGroup", "string"), ("WallDuration", "bigint"),
    ("CpuDuration", "bigint"), ("StartTime", "timestamp_ntz"), ("Infrastructure", "string"),
    ("Queue", "string"), ("MemoryReal", "bigint"), ("MemoryVirtual", "bigint"), ("Processors", "int"),
    ("NodeCount", "int"), ("Status", "int"),
]


@dataclass
class LogIngest:
    """Outputs of one log-ingest run."""

    rows: DataFrame          # one parsed row per line read, with outcome and error
    stored: DataFrame        # deduplicated events or submissions
    ledger: DataFrame        # one ledger row per file read
    report: DataFrame        # per-file line counts by outcome
    errors: DataFrame        # per-file counts per error message


def _kept(rows: DataFrame, store: str | None, name: str) -> DataFrame:
    """``rows`` as stored under ``store``, so that nothing is read or parsed twice; as they are without one."""
    if store is None:
        return rows
    rows.write.mode("overwrite").parquet(f"{store}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{store}/{name}")


def _new_lines(lines: DataFrame, ledger: DataFrame, reparse: bool, store: str | None) -> tuple[DataFrame, DataFrame]:
    digests = logfiles.file_digests(lines)
    fresh = _kept(logfiles.new_files(digests, ledger, reparse), store, "new_files")
    # One row per file: adaptive execution broadcasts it when small, without computing the digests twice.
    chosen = lines.join(fresh.select("host", "file_name"), ["host", "file_name"], "left_semi")
    return chosen, fresh


def parse_scheduler_lines(lines: DataFrame, host_factors: DataFrame) -> DataFrame:
    """Every line parsed by its configured format; SGE durations scaled by host multipliers."""
    return scale_by_host(scheduler.parse_configured(lines), host_factors)


def _report(rows: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    per_file = rows.groupBy("host", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("outcome") == "parsed").alias("n_parsed"),
        F.count_if(F.col("outcome") == "ignored").alias("n_ignored"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed"),
    ).withColumn("empty", F.col("n_parsed") == 0)
    ledger = fresh.join(per_file.select("host", "file_name", "n_parsed"), ["host", "file_name"], "left").select(
        F.col("host").alias("host_name"), "file_name", "hash", F.col("n_lines").alias("stop_line"),
        F.coalesce(F.col("n_parsed"), F.lit(0)).alias("parsed"),
    )
    errors = rows.where(F.col("error").isNotNull()).groupBy("host", "file_name", "error").count()
    return per_file, ledger, errors


def ingest_scheduler_logs(spark: SparkSession, data_dir: str, reparse: bool = False,
                          store: str | None = None) -> LogIngest:
    """Read new scheduler files, parse each line by its format, keep the first event per key.

    With ``store`` the parsed rows, the events and the ledger rows are stored there.
    """
    prepare_session(spark)
    lines = read_table(spark, data_dir, "scheduler_logs")
    chosen, fresh = _new_lines(lines, read_table(spark, data_dir, "file_ledger"), reparse, store)
    rows = _kept(parse_scheduler_lines(chosen, read_table(spark, data_dir, "host_factors")), store, "parsed")
    stored = _kept(events_from_rows(rows), store, "events")
    per_file, ledger, errors = _report(rows, fresh)
    return LogIngest(rows, stored, _kept(ledger, store, "ledger"), per_file, errors)


def events_from_rows(rows: DataFrame) -> DataFrame:
    """Batch events from parsed rows: one per (MachineName, JobName, EndTime), first line wins."""
    parsed = rows.where(F.col("outcome") == "parsed").withColumn("Status", F.lit(0))
    first = keep_first(parsed, joins.EVENT_KEY, ["file_name", "line_no"])
    return first.select(*[F.col(n).cast(t).alias(n) for n, t in EVENT_COLUMNS])


def ingest_gateway_logs(spark: SparkSession, data_dir: str, reparse: bool = False,
                        store: str | None = None) -> LogIngest:
    """Read new gateway files into submissions with validity windows, one per key; ``store`` as for scheduler logs."""
    prepare_session(spark)
    lines = read_table(spark, data_dir, "gateway_logs")
    chosen, fresh = _new_lines(lines, read_table(spark, data_dir, "file_ledger"), reparse, store)
    rows = _kept(gateway.parse_blah(chosen), store, "parsed")
    stored = _kept(submissions_from_rows(rows), store, "submissions")
    per_file, ledger, errors = _report(rows, fresh)
    return LogIngest(rows, stored, _kept(ledger, store, "ledger"), per_file, errors)


def submissions_from_rows(rows: DataFrame) -> DataFrame:
    """Submissions from parsed gateway rows: one per (TimeStamp, Site, LrmsId, CE), first line wins."""
    parsed = rows.where(F.col("outcome") == "parsed")
    first = keep_first(parsed, ["TimeStamp", "Site", "LrmsId", "CE"], ["file_name", "line_no"])
    return first.select(*gateway.SUBMISSION_COLUMNS)


def benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark validity history from the polled feed."""
    prepare_session(spark)
    return bm.benchmark_history(read_table(spark, data_dir, "spec_observations"))


@dataclass
class ClientRun:
    """Outputs of one client run."""

    events: DataFrame
    submissions: DataFrame
    benchmarks: DataFrame
    jobs: DataFrame
    status: DataFrame


def client_run(spark: SparkSession, data_dir: str) -> ClientRun:
    """Benchmark history first, then local jobs replaced by grid jobs, then event status."""
    ev = ingest_scheduler_logs(spark, data_dir).stored
    subs = ingest_gateway_logs(spark, data_dir).stored
    bench = benchmarks(spark, data_dir)
    jobs = joins.site_jobs(ev, subs, bench)
    status = joins.event_status(ev, jobs)
    return ClientRun(ev, subs, bench, jobs, status)


def site_summaries(jobs: DataFrame) -> DataFrame:
    """Monthly site summaries of built jobs."""
    return summaries.summarise_jobs(jobs)


def grid_sync_counts(site_sums: DataFrame) -> DataFrame:
    """Sync counts from the grid summaries (local ones are not published)."""
    return summaries.sync_counts(site_sums.where(F.lower(F.col("InfrastructureType")) == "grid"))


def recent(site_sums: DataFrame, as_of: datetime) -> DataFrame:
    return summaries.recent_summaries(site_sums, as_of)


# Query entry points: each takes the session and the folder of input tables.

PARSE_COLUMNS = ["Site", "file_name", "line_no", "outcome", "error"] + [n for n, _ in scheduler.EVENT_COLUMNS]


def _parsed_format(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    prepare_session(spark)
    return scheduler.parse_by_format(read_table(spark, data_dir, "scheduler_logs"), fmt)


def parse_pbs_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed_format(spark, data_dir, "PBS").select(*PARSE_COLUMNS)


def parse_lsf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed_format(spark, data_dir, "LSF").select(*PARSE_COLUMNS)


def parse_sge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed_format(spark, data_dir, "SGE").select(*PARSE_COLUMNS, "exec_host")


def parse_slurm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed_format(spark, data_dir, "SLURM").select(*PARSE_COLUMNS)


def parse_htcondor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed_format(spark, data_dir, "HTCondor").select(*PARSE_COLUMNS)


def scale_sge_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed_format(spark, data_dir, "SGE").where(F.col("outcome") == "parsed")
    scaled = scale_by_host(parsed, read_table(spark, data_dir, "host_factors"))
    return scaled.select("file_name", "line_no", "exec_host", "WallDuration", "CpuDuration")


def scheduler_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_scheduler_logs(spark, data_dir).stored


def gateway_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_gateway_logs(spark, data_dir).stored


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why batch jobs are missing from the grid accounts, one row per such event."""
    return joins.unmatched_events(scheduler_events(spark, data_dir), gateway_submissions(spark, data_dir),
                                  benchmarks(spark, data_dir))


def new_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    cols = ["host", "file_name", "line_no", "line"]
    lines = read_table(spark, data_dir, "scheduler_logs").select(*cols).unionByName(
        read_table(spark, data_dir, "gateway_logs").select(*cols))
    digests = logfiles.file_digests(lines)
    return logfiles.new_files(digests, read_table(spark, data_dir, "file_ledger"))


def log_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    lines = read_table(spark, data_dir, "scheduler_logs")
    rows = scheduler.parse_configured(lines)
    lrms = lines.groupBy("host", "file_name").agg(F.max("lrms").alias("lrms"))
    per_file = rows.groupBy("host", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("outcome") == "parsed").alias("n_parsed"),
        F.count_if(F.col("outcome") == "ignored").alias("n_ignored"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed"),
    )
    return per_file.join(lrms, ["host", "file_name"]).select(
        "host", "file_name", "lrms", "n_lines", "n_parsed", "n_ignored", "n_failed",
        (F.col("n_parsed") == 0).alias("empty"))


def log_ingest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side table of the ingest report: per file and error message, how many lines failed."""
    prepare_session(spark)
    rows = scheduler.parse_configured(read_table(spark, data_dir, "scheduler_logs"))
    return rows.where(F.col("error").isNotNull()).groupBy("host", "file_name", "error").count()


# Formats tried by format detection, in tie-break order.
DETECT_FORMATS = ["PBS", "LSF", "SGE", "SLURM", "HTCondor", "BLAH"]


def detect_log_format(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    cols = ["site", "host", "file_name", "line_no", "line"]
    lines = read_table(spark, data_dir, "scheduler_logs").select(*cols).unionByName(
        read_table(spark, data_dir, "gateway_logs").select(*cols))
    tried = None
    for fmt in DETECT_FORMATS:
        out = gateway.parse_blah(lines) if fmt == "BLAH" else scheduler.PARSERS[fmt](lines)
        part = out.select("host", "file_name", F.lit(fmt).alias("fmt"), (F.col("outcome") == "parsed").alias("ok"))
        tried = part if tried is None else tried.unionByName(part)
    counts = tried.groupBy("host", "file_name").agg(
        F.count_if(F.col("fmt") == "PBS").alias("n_lines"),
        *[F.count_if((F.col("fmt") == fmt) & F.col("ok")).alias("n_" + fmt.lower()) for fmt in DETECT_FORMATS],
    )
    ranked = F.array(*[F.struct(F.col("n_" + fmt.lower()).alias("n"), F.lit(-i).alias("p"), F.lit(fmt).alias("f"))
                       for i, fmt in enumerate(DETECT_FORMATS)])
    best = F.array_max(ranked)
    return counts.select(
        "host", "file_name", "n_lines", *["n_" + fmt.lower() for fmt in DETECT_FORMATS],
        F.when(best["n"] > 0, best["f"]).alias("best"),
    )


def benchmark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks(spark, data_dir)


# Time at which the open benchmark levels are looked up.
CURRENT_BENCHMARKS_AT = datetime(2024, 7, 1)


def current_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return bm.current_benchmarks(benchmarks(spark, data_dir), CURRENT_BENCHMARKS_AT)


def resolve_ce_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return bm.resolve_ce_benchmarks(read_table(spark, data_dir, "glue_entries"))


def grid_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = scheduler_events(spark, data_dir)
    return joins.grid_jobs(ev, gateway_submissions(spark, data_dir), benchmarks(spark, data_dir))


def local_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.local_jobs(scheduler_events(spark, data_dir), benchmarks(spark, data_dir))


def build_site_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_run(spark, data_dir).jobs


def event_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_run(spark, data_dir).status


def site_summaries_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_summaries(client_run(spark, data_dir).jobs)


def sync_counts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_sync_counts(site_summaries_of(spark, data_dir))


# Export time for the resend selection: summaries from the first of the previous month.
RECENT_SUMMARIES_AS_OF = datetime(2024, 12, 15)


def recent_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent(site_summaries_of(spark, data_dir), RECENT_SUMMARIES_AS_OF).select(
        "Site", "Month", "Year", "GlobalUserName", "VO", "SubmitHost", "ServiceLevelType", "ServiceLevel",
        "InfrastructureType", "NodeCount", "Processors", "VOGroup", "VORole", "EarliestEndTime", "NumberOfJobs")


def vo_monthly_normalised_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from raw logs: normalised CPU hours per community, site and month."""
    jobs = client_run(spark, data_dir).jobs
    return summaries.site_vo_cpu(summaries.summarise_jobs_normalised(jobs))


# Reference SQL (DuckDB) for the benchmark history: the fold written as a recursive query.
BENCHMARK_HISTORY_SQL = """
WITH RECURSIVE obs AS (
  SELECT site, ce, t, observed_at, lvl,
         row_number() OVER (PARTITION BY site, ce, t ORDER BY observed_at, lvl) AS rn
  FROM (
    SELECT site, ce,
           CASE WHEN lower(service_level_type) = 'hepspec' THEN 'HEPSPEC'
                WHEN lower(service_level_type) = 'si2k' THEN 'si2k'
                ELSE service_level_type END AS t,
           observed_at, min(service_level) AS lvl
    FROM spec_observations WHERE service_level IS NOT NULL GROUP BY ALL
  )
),
fold AS (
  SELECT site, ce, t, rn, lvl AS stored, TIMESTAMP '1970-01-01 00:00:00' AS start, true AS opens
  FROM obs WHERE rn = 1
  UNION ALL
  SELECT o.site, o.ce, o.t, o.rn,
         CASE WHEN abs(o.lvl - f.stored) > 0.001 THEN o.lvl ELSE f.stored END,
         CASE WHEN abs(o.lvl - f.stored) > 0.001 THEN o.observed_at ELSE f.start END,
         abs(o.lvl - f.stored) > 0.001
  FROM fold f JOIN obs o ON o.site = f.site AND o.ce = f.ce AND o.t = f.t AND o.rn = f.rn + 1
)
SELECT site AS Site, ce AS CE, start AS StartTime,
       lead(start) OVER (PARTITION BY site, ce, t ORDER BY start) AS StopTime,
       t AS ServiceLevelType, CAST(stored AS DECIMAL(10,3)) AS ServiceLevel
FROM fold WHERE opens
"""

CURRENT_BENCHMARKS_SQL = f"""
SELECT Site, CE, ServiceLevelType, ServiceLevel FROM ({BENCHMARK_HISTORY_SQL})
WHERE StopTime IS NULL AND StartTime < TIMESTAMP '2024-07-01 00:00:00'
"""
