"""How busy sites are: processor time and the most processors in use at once, day by day.

Jobs are never spread over their days one by one.  Each gives two steps, one up
at its start and one down at its end, which are summed per site and second.  A
running sum over a day's steps gives that day's peak, and one over days what
was in use at midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.times import to_epoch

DAY_SECONDS = 86_400


def _steps(jobs: DataFrame) -> DataFrame:
    """By how much each (Site, day, second of the day) changes the processors in use and the running jobs."""
    width = F.greatest(F.coalesce("Processors", F.lit(1)), F.lit(1)).cast("bigint")
    ends = F.array(
        F.struct(to_epoch(F.col("StartTime")).alias("at"), width.alias("processors"), F.lit(1).cast("bigint").alias("jobs")),
        F.struct(to_epoch(F.col("EndTime")).alias("at"), (-width).alias("processors"), F.lit(-1).cast("bigint").alias("jobs")))
    steps = jobs.where(F.col("StartTime") < F.col("EndTime")).select("Site", F.inline(ends))
    second = F.pmod(F.col("at"), F.lit(DAY_SECONDS))
    return steps.groupBy("Site", ((F.col("at") - second) / DAY_SECONDS).cast("int").alias("day"), second.alias("second")).agg(
        F.sum("processors").alias("processors"), F.sum("jobs").alias("jobs"),
        F.count_if(F.col("jobs") > 0).alias("started"))


def site_load_by_day(jobs: DataFrame) -> DataFrame:
    """Per site and UTC day on which its jobs use anything: processor seconds, peak processors and number of jobs.

    A job uses its ``Processors``, at least one, from its start until just
    before its end, and counts on every day in between.
    """
    in_day = Window.partitionBy("Site", "day").orderBy("second")
    steps = _steps(jobs).withColumn("level", F.sum("processors").over(in_day))
    at_midnight = F.col("second") == 0
    days = steps.groupBy("Site", "day").agg(
        F.sum("processors").alias("processors"), F.sum("jobs").alias("jobs"),
        F.sum(F.col("processors") * (DAY_SECONDS - F.col("second"))).alias("used"),
        F.greatest(F.max("level"), F.when(F.min("second") > 0, 0)).alias("peak"),
        # Jobs that end at midnight use nothing on the day that begins.
        (F.sum("started") + F.coalesce(F.sum(F.when(at_midnight, F.col("jobs") - F.col("started"))), F.lit(0))).alias("n"))
    by_day = Window.partitionBy("Site").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "*", F.lead("day").over(by_day).alias("next"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("processors", "jobs")])

    def row(day, processors, jobs, used=0, peak=0, n=0):
        return F.struct(
            F.date_from_unix_date(day).alias("day"),
            (processors * DAY_SECONDS + used).cast("bigint").alias("processor_seconds"),
            (processors + peak).cast("bigint").alias("peak_processors"), (jobs + n).cast("bigint").alias("n_jobs"))

    own = row(F.col("day"), F.col("processors_before"), F.col("jobs_before"), F.col("used"), F.col("peak"), F.col("n"))
    processors, running = F.col("processors_before") + F.col("processors"), F.col("jobs_before") + F.col("jobs")
    quiet = F.when((running > 0) & (F.col("next") > F.col("day") + 1), F.transform(
        F.sequence(F.col("day") + 1, F.col("next") - 1), lambda day: row(day, processors, running)))
    return carried.select("Site", F.inline(F.concat(F.array(own), F.coalesce(quiet, F.array())))).where("n_jobs > 0")
