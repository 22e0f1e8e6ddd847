"""Repeated site runs on stored state: each works on unfinished events only and sends only what is new.

Under ``store``, what a run adds lies under the run's own name, and its mark is
written last; a run that broke off can be repeated and leaves the same result.

* ``submissions`` and ``readings``: all that came in, by run
* ``open_events``: events without a grid job after the run, with their status
* ``made``: the run's jobs; ``outgoing``: the same as text messages
* ``jobs``: the job table by month, the latest job per key
* ``sync_counts``: grid jobs stored per site, gateway and month
* ``marks``: how far jobs have been sent
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import benchmarks as bm
from gridtally.operators import export, joins
from gridtally.operators.merges import merge_keep_last
from gridtally.plans import client, tables
from gridtally.session import read_table, scratch_path
from gridtally.sources.versions import read_folder, read_stored, replace_partitions

JOB_MONTH = ("EndYear", "EndMonth")
MARKS = "run_time timestamp_ntz"


def _moment(time: datetime):
    return F.lit(time).cast("timestamp_ntz")


def last_run(spark: SparkSession, store: str, before: datetime) -> datetime | None:
    """When the latest finished run before a given time took place."""
    marks = read_folder(spark, f"{store}/marks", MARKS)
    return marks.where(F.col("run_time") < _moment(before)).agg(F.max("run_time")).first()[0]


def _kept(rows: DataFrame, store: str, name: str, run: str) -> DataFrame:
    """Store what a run adds to a table, and return that."""
    rows.write.mode("overwrite").parquet(f"{store}/{name}/{run}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{store}/{name}/{run}")


def newly_matchable(new: DataFrame, known: DataFrame, history: DataFrame, earlier: DataFrame) -> DataFrame:
    """Submissions that no earlier run could match: new ones, and known ones whose gateway has its first benchmark now.

    A gateway's first benchmark counts from 1970 on and its last one has no end,
    so with one benchmark it has one at any time.
    """
    first = history.join(earlier, ["Site", "CE"], "left_anti")
    return new.unionByName(known.join(first, ["Site", "CE"], "left_semi"))


def to_retry(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Of open events, those without any job, and those that ended late enough for one of the submissions."""
    since = submissions.agg(F.min("ValidFrom")).scalar()
    return events.where((F.col("Status") == 0) | (F.col("EndTime") >= since))


def open_after(events: DataFrame, made: DataFrame) -> DataFrame:
    """Events that have no grid job yet, with status 1 where a local job was made.

    Those that ended before all of the jobs stay as they are, and are not joined.
    """
    since = made.agg(F.min("EndTime")).scalar()
    found = made.select("MachineName", F.col("LocalJobId").alias("JobName"), "EndTime",
                        (F.col("InfrastructureType") == "grid").alias("_grid"))
    status = F.when(F.col("_grid").isNotNull(), 1).otherwise(F.col("Status")).cast("int")
    joined = events.where(F.col("EndTime") >= since).join(found, joins.EVENT_KEY, "left")
    return joined.where("_grid is null or not _grid").withColumn("Status", status).select(*events.columns).unionByName(
        events.where(F.coalesce(F.col("EndTime") < since, F.lit(True))))


def site_run(store: str, run_time: datetime, events: DataFrame, submissions: DataFrame, readings: DataFrame) -> DataFrame:
    """One run: add new events, submissions and benchmark readings to the stored ones and return the jobs made.

    An event without any job gets a local one if its batch server has a
    benchmark, and a grid job as soon as a submission matches, however late that
    comes.  A grid job replaces the local one and is final.  New events meet all
    submissions still valid for them, earlier ones only what they have not met.
    """
    spark, run = events.sparkSession, f"run={run_time:%Y%m%dT%H%M%S}"
    before = last_run(spark, store, run_time)
    added = {name: _kept(rows, store, name, run) for name, rows in (("submissions", submissions), ("readings", readings))}
    history = _kept(bm.benchmark_history(spark.read.schema(readings.schema).parquet(f"{store}/readings/*")),
                    store, "benchmarks", run)
    known = spark.read.schema(submissions.schema).parquet(f"{store}/submissions/*")
    ended = events.agg(F.min("EndTime")).scalar()
    jobs, waiting = joins.site_jobs(events, known.where(F.col("ValidUntil") > ended), history), events
    if before is not None:
        held = f"run={before:%Y%m%dT%H%M%S}"
        still_open = spark.read.schema(events.schema).parquet(f"{store}/open_events/{held}")
        fresh = newly_matchable(added["submissions"], known, history,
                                spark.read.schema(history.schema).parquet(f"{store}/benchmarks/{held}"))
        jobs = jobs.unionByName(joins.site_jobs(to_retry(still_open, fresh), fresh, history))
        waiting = events.unionByName(still_open)
    made = _kept(jobs.withColumns({
        "EndYear": F.year("EndTime"), "EndMonth": F.month("EndTime"), "UpdateTime": _moment(run_time)}), store, "made", run)

    def store_jobs() -> None:
        months = tables.touched_partitions(made, JOB_MONTH)
        if months:
            held = tables.in_partitions(read_stored(spark, f"{store}/jobs", made.schema), JOB_MONTH, months)
            merged = merge_keep_last(held, made, joins.JOB_KEY, ["UpdateTime"])
            replace_partitions(merged, f"{store}/jobs", JOB_MONTH, placed=True)  # one shuffle, by key
        grid = read_stored(spark, f"{store}/jobs", made.schema).where("InfrastructureType = 'grid'")
        _kept(grid.groupBy("Site", "SubmitHost", F.col("EndMonth").alias("Month"), F.col("EndYear").alias("Year")).agg(
            F.count(F.lit(1)).alias("NumberOfJobs")), store, "sync_counts", run)

    def send() -> None:
        _kept(export.export_text(made, "job", ["Site", *JOB_MONTH], joins.JOB_KEY), store, "outgoing", run)

    def keep_open() -> None:
        _kept(open_after(waiting, made), store, "open_events", run)

    with ThreadPoolExecutor(3) as pool:
        for step in [pool.submit(store_jobs), pool.submit(send), pool.submit(keep_open)]:
            step.result()
    _kept(spark.createDataFrame([(run_time,)], MARKS), store, "marks", run)
    return made


SITE_RUNS = tables.monthly_runs(datetime(2024, 2, 1), datetime(2025, 4, 1))

#: How long gateway logs take to arrive.
GATEWAY_DELAY = timedelta(days=7)


def repeated_site_runs(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Monthly runs over a site's logs as they come in, gateway logs a week late: one row per run and job made in it.

    A run knows what happened before it, the last one everything.  ``store``
    must be new or empty.
    """
    store = store or scratch_path(spark, "site-runs")
    with ThreadPoolExecutor(2) as pool:
        events = pool.submit(client.ingest_scheduler_logs, spark, data_dir, store=f"{store}/scheduler_logs")
        submissions = pool.submit(client.ingest_gateway_logs, spark, data_dir, store=f"{store}/gateway_logs")
    readings = read_table(spark, data_dir, "spec_observations")
    since = None
    for run_time in SITE_RUNS:
        last = run_time == SITE_RUNS[-1]

        def new(rows: DataFrame, column: str, delay: timedelta = timedelta(0)) -> DataFrame:
            if since is not None:
                rows = rows.where(F.col(column) >= _moment(since - delay))
            return rows if last else rows.where(F.col(column) < _moment(run_time - delay))

        site_run(store, run_time, new(events.result().stored, "EndTime"),
                 new(submissions.result().stored, "TimeStamp", GATEWAY_DELAY), new(readings, "observed_at"))
        since = run_time
    schema = ", ".join(f"{n} {t}" for n, t in joins.JOB_COLUMNS) + ", UpdateTime timestamp_ntz"
    return read_folder(spark, f"{store}/made/*", schema).select(
        F.col("UpdateTime").alias("run_time"), *joins.JOB_KEY, "Site", "InfrastructureType", "SubmitHost",
        "GlobalUserName", "VO", "WallDuration", "CpuDuration")
