"""What each load changed: monthly tables brought up to date batch by batch, and the changes told to their readers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import cloud
from gridtally.operators.summaries import HYBRID_SCHEMA
from gridtally.plans import tables
from gridtally.plans.server import RECORD_TABLES
from gridtally.session import scratch_path
from gridtally.sources.versions import latest_version, read_folder, read_stored, replace_partitions

USAGE = {"jobs": "NumberOfJobs", "cpu": "CpuDuration", "normalised_cpu": "NormalisedCpuDuration"}
SITE_MONTH = ["Site", "Year", "Month"]

USAGE_PERIOD = ("MeasurementYear", "MeasurementMonth")
VM_VALUES = ["EarliestStartTime", "LatestStartTime", *cloud.COUNTERS, "Memory", "Disk", "NumberOfVMs"]


def _in_batch(year: int, month: int) -> list[Column]:
    return [F.lit(year).cast("int").alias("batch_year"), F.lit(month).cast("int").alias("batch_month")]


class _Reports:
    """Writes a report per batch while later batches run: the versions that it compares don't change any more."""

    def __init__(self, path: str) -> None:
        self._path, self._pool, self._running = path, ThreadPoolExecutor(2), []

    def write(self, rows: DataFrame, year: int, month: int) -> None:
        dated = rows.select(*_in_batch(year, month), "*")
        self._running.append(self._pool.submit(dated.write.parquet, f"{self._path}/batch={year}-{month}"))

    def __enter__(self) -> _Reports:
        return self

    def __exit__(self, *problem: object) -> None:
        self._pool.shutdown()
        for report in self._running:
            report.result()


def usage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Site months whose usage differs between two versions of the monthly summaries, with the sums of both."""
    sides = {"before": before, "after": after}
    rows = [table.select(*SITE_MONTH, *[F.col(c).alias(f"{name}_{side}") for name, c in USAGE.items()])
            for side, table in sides.items()]
    columns = [f"{name}_{side}" for name in USAGE for side in sides]
    sums = rows[0].unionByName(rows[1], allowMissingColumns=True).groupBy(*SITE_MONTH).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])
    return sums.where(" or ".join(f"{name}_before <> {name}_after" for name in USAGE))


def restated_usage(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How each load changed the published usage of sites: one row per month of arrival and site month that it changed.

    After each month's messages the central summary table is stored in a new
    version; earlier ones stay readable.  Only months that a batch touches are
    summarised and compared.  ``store`` must be new or empty.
    """
    store = store or scratch_path(spark, "summary-versions")
    arrivals = tables.store_arrivals(spark, data_dir, store, tables.SUMMARY_TABLES)
    schemas = {name: tables.table_schema(spark, name) for name in tables.SUMMARY_TABLES}
    path = f"{store}/monthly_summaries"
    with _Reports(f"{store}/restated") as reports:
        for year, month in tables.arrival_months(arrivals.values()):
            batch = {name: tables.arrived_in(rows, year, month) for name, rows in arrivals.items()}
            touched = tables.merge_side_by_side(batch, store)
            months = sorted({m for found in touched.values() for m in found})
            if not months:
                continue
            tables.refresh_summaries(spark, store, schemas, months)
            after = latest_version(spark, path)
            reports.write(usage_changes(*[
                tables.in_partitions(read_stored(spark, path, HYBRID_SCHEMA, version), tables.SUMMARY_MONTH, months)
                for version in (after - 1, after)]), year, month)
    values = ", ".join(f"{name}_{side} bigint" for name in USAGE for side in ("before", "after"))
    return read_folder(spark, f"{store}/restated/*",
                       f"batch_year int, batch_month int, Site string, Year int, Month int, {values}")


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of monthly machine summaries that were added, changed or removed, with their new values; NULLs are equal."""
    old, new = (table.select(*cloud.SUMMARY_KEY, F.struct(*VM_VALUES).alias(name))
                for table, name in ((before, "old"), (after, "new")))
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*cloud.SUMMARY_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *cloud.SUMMARY_KEY, change.alias("change"), *[F.col("new")[c].alias(c) for c in VM_VALUES])


def update_machine_usage(store: str, snapshots: DataFrame) -> list[tuple]:
    """Merge new machine snapshots and work out anew the usage of their machines; returns the months touched.

    A late snapshot also changes the usage of the machine's next one, in
    whichever month that lies.  Machines without new snapshots are left alone:
    their rows are copied where a month is rewritten, not worked out again.
    """
    spark = snapshots.sparkSession
    table, usage = RECORD_TABLES["cloud_records"], f"{store}/machine_usage"
    tables.merge_rows(table, snapshots, f"{store}/cloud_records")
    machines = snapshots.select("VMUUID").distinct()
    held = read_stored(spark, f"{store}/cloud_records", snapshots.schema).join(machines, ["VMUUID"], "left_semi")
    worked_out = f"{store}/worked-out/{latest_version(spark, usage) + 1}"
    deltas = cloud.vm_usage_deltas(held)
    deltas.write.mode("overwrite").parquet(worked_out)
    new = spark.read.schema(deltas.schema).parquet(worked_out)
    old = read_stored(spark, usage, deltas.schema)
    equal = [new[c] == old[c] for c in cloud.CLOUD_KEY] + [new[c].eqNullSafe(old[c]) for c in deltas.columns]
    changed = new.join(old, reduce(and_, equal), "left_anti")
    months = tables.touched_partitions(changed, USAGE_PERIOD)
    if months:
        rest = tables.in_partitions(old, USAGE_PERIOD, months).join(machines, ["VMUUID"], "left_anti")
        replace_partitions(rest.unionByName(tables.in_partitions(new, USAGE_PERIOD, months)), usage, USAGE_PERIOD)
    return months


def refresh_machine_summaries(store: str, snapshots: DataFrame) -> DataFrame | None:
    """Bring the monthly machine summaries under ``store`` up to date with new snapshots; the groups that changed.

    Only months whose usage changed are summarised; None if there are none.
    """
    spark, path = snapshots.sparkSession, f"{store}/summaries"
    months = update_machine_usage(store, snapshots)
    if not months:
        return None
    before = latest_version(spark, path)
    usage = read_stored(spark, f"{store}/machine_usage", cloud.vm_usage_deltas(snapshots).schema)
    summaries = cloud.summarise_vms(tables.in_partitions(usage, USAGE_PERIOD, months))
    replace_partitions(summaries, path, tables.SUMMARY_MONTH, emptied=months)
    return summary_changes(*[
        tables.in_partitions(read_stored(spark, path, summaries.schema, version), tables.SUMMARY_MONTH, months)
        for version in (before, before + 1)])


def update_cloud_summaries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring stored monthly machine summaries up to date after each month's messages; one row per group that changed.

    A batch works out only the machines it has snapshots of, and summarises only
    the months whose usage changed.  ``store`` must be new or empty.
    """
    store = store or scratch_path(spark, "machine-summaries")
    arrivals = tables.store_arrivals(spark, data_dir, store, ["cloud_records"])
    with _Reports(f"{store}/changes") as reports:
        for year, month in tables.arrival_months(arrivals.values()):
            changes = refresh_machine_summaries(store, tables.arrived_in(arrivals["cloud_records"], year, month))
            if changes is not None:
                reports.write(changes, year, month)
    empty = cloud.vm_usage_deltas(spark.createDataFrame([], tables.table_schema(spark, "cloud_records")))
    none = summary_changes(*[cloud.summarise_vms(empty)] * 2)
    return read_folder(spark, f"{store}/changes/*", none.select(*_in_batch(0, 0), "*").schema)
