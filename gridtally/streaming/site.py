"""A site's job table kept current while its logs and benchmark readings stream in.

Scheduler logs, gateway logs and readings are three streams, each at its own
pace.  A micro-batch first merges its rows into a stored table, then the end
months whose jobs may change are built anew from the stored tables.  So an event
waits for its submission and a submission for its event, and when all is read
the job table equals that of one batch run.  Every step can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import benchmarks as bm
from gridtally.operators import joins
from gridtally.plans.tables import in_partitions, touched_partitions
from gridtally.session import prepare_session
from gridtally.sources.versions import read_folder, read_stored, replace_partitions
from gridtally.streaming import logs

READINGS_SCHEMA = ("observed_at timestamp_ntz, site string, ce string, service_level_type string, "
                   "service_level decimal(10,3)")
JOBS_SCHEMA = ", ".join(f"{n} {t}" for n, t in joins.JOB_COLUMNS) + ", StoredYear int, StoredMonth int"


def _months_around(months: Iterable[tuple]) -> list[tuple]:
    """The given months, those before and those after."""
    numbers = {year * 12 + month - 1 + shift for year, month in months for shift in (-1, 0, 1)}
    return [(n // 12, n % 12 + 1) for n in sorted(numbers)]


def matched_months(submissions: DataFrame) -> list[tuple]:
    """Months in which an event may end that one of the submissions is valid for: a validity spans three at most."""
    moments = F.explode(F.array("ValidFrom", "TimeStamp", "ValidUntil"))
    return touched_partitions(submissions.select(moments.alias("t")).select(
        F.year("t").alias("StoredYear"), F.month("t").alias("StoredMonth")), logs.MONTH)


def changed_since(before: DataFrame, after: DataFrame):
    """The earliest time at which two benchmark histories differ; None if they are the same."""
    key = [*bm.HISTORY_KEY, "StartTime", "ServiceLevel"]
    old, new = (h.select(*key, F.coalesce("StopTime", F.lit("9999-12-31").cast("timestamp_ntz")).alias(name))
                for h, name in ((before, "old"), (after, "new")))
    both = old.join(new, key, "full_outer").where("not old <=> new")
    since = F.when(F.col("old").isNull() | F.col("new").isNull(), F.col("StartTime")).otherwise(F.least("old", "new"))
    return both.agg(F.min(since)).first()[0]


def refresh_jobs(spark: SparkSession, store: str, months: list[tuple]) -> None:
    """Build the jobs that ended in the given months anew from all that is stored, and replace them at once."""
    if not months:
        return
    events = in_partitions(logs.read_table(spark, f"{store}/events", logs.EVENTS), logs.MONTH, months)
    submissions = in_partitions(
        logs.read_table(spark, f"{store}/submissions", logs.SUBMISSIONS), logs.MONTH, _months_around(months))
    history = bm.benchmark_history(read_folder(spark, f"{store}/readings/*", READINGS_SCHEMA)).persist()
    history.count()  # so that its size is known, and it is broadcast where it is small
    jobs = joins.site_jobs(events, submissions, history).withColumns(
        {"StoredYear": F.year("EndTime"), "StoredMonth": F.month("EndTime")})
    replace_partitions(jobs, f"{store}/jobs", logs.MONTH, emptied=months)
    history.unpersist()


def add_readings(readings: DataFrame, batch_id: int, store: str) -> list[tuple]:
    """Store one batch of benchmark readings; returns the months of stored events whose benchmarks it changes."""
    spark = readings.sparkSession
    readings.write.mode("overwrite").parquet(f"{store}/readings/batch_id={batch_id}")
    known = read_folder(spark, f"{store}/readings", f"{READINGS_SCHEMA}, batch_id bigint")
    since = changed_since(bm.benchmark_history(known.where(F.col("batch_id") != batch_id)), bm.benchmark_history(known))
    if since is None:
        return []
    held = touched_partitions(logs.read_table(spark, f"{store}/events", logs.EVENTS), logs.MONTH)
    return [month for month in held if month >= (since.year, since.month)]


class SharedMonths:
    """Months to build anew, put together by several streams and taken by whichever comes first."""

    def __init__(self) -> None:
        self._months: set[tuple] = set()
        self._lock = Lock()

    def add(self, months: Iterable[tuple]) -> None:
        with self._lock:
            self._months |= set(months)

    @contextmanager
    def taken(self) -> Iterator[list[tuple]]:
        """All months so far; they are put back if the work on them fails."""
        with self._lock:
            due, self._months = self._months, set()
        try:
            yield sorted(due)
        except BaseException:
            self.add(due)
            raise


def start_site_streams(spark: SparkSession, scheduler_dir: str, gateway_dir: str, readings_dir: str, ledger: DataFrame,
                       host_factors: DataFrame, store: str, checkpoint: str, files_per_trigger: tuple[int, int, int] = (1, 1, 1)):
    """Start the three streams over Parquet files; returns their StreamingQueries.

    They run side by side; only the job table is written by one at a time, for
    all micro-batches that wait for it by then.  One program at a time may run
    them on a ``store``.
    """
    prepare_session(spark)
    one_at_a_time, waiting = Lock(), SharedMonths()

    def refresh(batch: DataFrame, months: list[tuple]) -> None:
        waiting.add(months)
        with one_at_a_time, waiting.taken() as due:
            refresh_jobs(batch.sparkSession, store, due)

    def load_events(batch: DataFrame, batch_id: int) -> None:
        rows = logs.ingest_scheduler_batch(batch, batch_id, ledger, host_factors, store)
        refresh(batch, touched_partitions(rows, logs.MONTH))
        rows.unpersist()

    def load_submissions(batch: DataFrame, batch_id: int) -> None:
        rows = logs.ingest_gateway_batch(batch, batch_id, ledger, store)
        refresh(batch, matched_months(rows))
        rows.unpersist()

    def load_readings(batch: DataFrame, batch_id: int) -> None:
        refresh(batch, add_readings(batch, batch_id, store))

    sources = [("scheduler", scheduler_dir, logs.LINES_SCHEMA, load_events),
               ("gateway", gateway_dir, logs.GATEWAY_SCHEMA, load_submissions),
               ("readings", readings_dir, READINGS_SCHEMA, load_readings)]
    return [logs.start_file_stream(spark, folder, schema, load, f"{checkpoint}/{name}", files)
            for (name, folder, schema, load), files in zip(sources, files_per_trigger)]


def stored_jobs(spark: SparkSession, store: str) -> DataFrame:
    """The job table as the last micro-batch left it."""
    return read_stored(spark, f"{store}/jobs", JOBS_SCHEMA).select(*joins.JOB_NAMES)
