"""Virtual-machine usage: measurement periods, snapshot merges, deltas and monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.merges import keep_last

CLOUD_KEY = ["VMUUID", "MeasurementMonth", "MeasurementYear"]
COUNTERS = ["WallDuration", "CpuDuration", "NetworkInbound", "NetworkOutbound"]
SUMMARY_KEY = ["SiteName", "CloudComputeService", "Month", "Year", "GlobalUserName", "VO", "VOGroup", "VORole",
               "Status", "CloudType", "ImageId", "CpuCount", "BenchmarkType", "Benchmark"]
SUMMARISER_PUBLISHER = "summariser"


def _elapsed_end():
    return F.timestamp_add(
        "SECOND",
        F.coalesce(F.col("SuspendDuration"), F.lit(0)) + F.coalesce(F.col("WallDuration"), F.lit(0)),
        F.col("StartTime"),
    )


def assign_measurement_period(cloud: DataFrame) -> DataFrame:
    """Measurement time, month and year of each snapshot.

    Completed VMs are measured at their end; others at the record's creation
    time, else at start + suspend + wall.  Without a time the snapshot falls in
    month 0 of year 0.  A missing creation time takes the measurement time.
    """
    completed = F.lower(F.col("Status")) == "completed"
    mt = F.when(completed, F.col("EndTime")).otherwise(F.coalesce(F.col("RecordCreateTime"), _elapsed_end()))
    return cloud.withColumn("MeasurementTime", mt).withColumns({
        "MeasurementMonth": F.coalesce(F.month("MeasurementTime"), F.lit(0)).cast("int"),
        "MeasurementYear": F.coalesce(F.year("MeasurementTime"), F.lit(0)).cast("int"),
        "RecordCreateTime": F.coalesce(F.col("RecordCreateTime"), F.col("MeasurementTime")),
    })


def latest_measurement(records: DataFrame) -> DataFrame:
    """Earlier policy: the greatest measurement time wins per VM and month; ties go to the later arrival."""
    return keep_last(records, CLOUD_KEY, ["MeasurementTime", "seq", "record_no"])


def vm_usage_deltas(cloud: DataFrame) -> DataFrame:
    """Monthly usage from cumulative counters: each snapshot minus the VM's previous one.

    The previous snapshot is the latest earlier measurement of the same VM, at
    any site and across skipped months; zero-date snapshots are never a
    predecessor and report their full counters.  A NULL counter gives NULL.
    The window is partitioned by VM, so one VM's snapshots meet in one task.
    """
    dated = F.col("MeasurementYear") != 0
    w = Window.partitionBy("VMUUID", dated).orderBy("MeasurementTime")
    out = cloud
    for c in COUNTERS:
        prev = F.when(dated, F.lag(c).over(w))
        out = out.withColumn(c, (F.col(c) - F.coalesce(prev, F.lit(0))).cast("bigint"))
    return out


def summarise_vms(deltas: DataFrame) -> DataFrame:
    """Monthly VM usage by site, service, user, image, size and benchmark."""
    g = deltas.withColumn("Month", F.col("MeasurementMonth")).withColumn("Year", F.col("MeasurementYear"))
    return g.groupBy(*SUMMARY_KEY).agg(
        F.min("StartTime").alias("EarliestStartTime"),
        F.max("StartTime").alias("LatestStartTime"),
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS],
        F.sum("Memory").cast("bigint").alias("Memory"),
        F.sum("Disk").cast("bigint").alias("Disk"),
        F.count(F.lit(1)).cast("bigint").alias("NumberOfVMs"),
    ).withColumn("Publisher", F.lit(SUMMARISER_PUBLISHER))


def summary_completeness(received: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Received against rebuilt summaries per site and month; a side without rows counts as 0."""
    measures = {"vms": "NumberOfVMs", "wall": "WallDuration", "cpu": "CpuDuration"}
    sides = {"received": received, "rebuilt": rebuilt}
    rows = None
    for side, table in sides.items():
        part = table.select("SiteName", "Month", "Year",
                            *[F.col(c).alias(f"{side}_{name}") for name, c in measures.items()])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(f"{side}_{name}"), F.lit(0)).cast("bigint").alias(f"{side}_{name}")
            for name in measures for side in sides]
    return rows.groupBy("SiteName", "Month", "Year").agg(*sums).select(
        "SiteName", "Month", "Year", "received_vms", "rebuilt_vms",
        (F.col("received_vms") - F.col("rebuilt_vms")).alias("vm_difference"),
        "received_wall", "rebuilt_wall", "received_cpu", "rebuilt_cpu")


def combined_summaries(received: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Received and rebuilt monthly summaries in one table; on an equal key the rebuilt row counts."""
    rows = received.withColumn("_source", F.lit(0)).unionByName(rebuilt.withColumn("_source", F.lit(1)))
    return keep_last(rows, SUMMARY_KEY, ["_source"]).drop("_source")


def backfill_cloud_records(old: DataFrame) -> DataFrame:
    """Upgrade rows stored before measurement columns existed.

    Measurement and creation time are start + suspend + wall whatever the
    status (NULL without a start); CpuCount 0 and CloudComputeService ``'None'``.
    """
    mt = _elapsed_end()
    return old.withColumn("MeasurementTime", mt).withColumns({
        "RecordCreateTime": F.col("MeasurementTime"),
        "MeasurementMonth": F.coalesce(F.month("MeasurementTime"), F.lit(0)).cast("int"),
        "MeasurementYear": F.coalesce(F.year("MeasurementTime"), F.lit(0)).cast("int"),
        "CpuCount": F.lit(0),
        "CloudComputeService": F.lit("None"),
    })
