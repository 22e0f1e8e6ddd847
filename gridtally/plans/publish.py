"""Export runs: selections of stored tables rendered as outgoing messages."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import cloud as vm
from gridtally.operators import export, selection
from gridtally.plans import client, server
from gridtally.session import prepare_session, scratch_path
from gridtally.sources import messages as msg

# Export time written into XML records.
EXPORT_AS_OF = datetime(2025, 4, 1)

JOB_GROUP = ["Site", "EndYear", "EndMonth"]
JOB_ORDER = ["LocalJobId", "EndTime"]
SELECTION_COLUMNS = ["Site", "LocalJobId", "EndTime", "VO", "InfrastructureType"]


def stored_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return server.upsert_jobs_table(spark, data_dir)


def _made_once(records: DataFrame) -> DataFrame:
    """``records`` written once and read back, as packing them into messages reads them twice."""
    path = scratch_path(records.sparkSession, "records-to-send")
    records.write.parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = stored_jobs(spark, data_dir).select(*JOB_GROUP, *JOB_ORDER)
    batched = export.batch_records(_made_once(jobs), JOB_GROUP, JOB_ORDER)
    return batched.groupBy(*JOB_GROUP, "batch").agg(F.count(F.lit(1)).cast("bigint").alias("n_records")).select(
        *JOB_GROUP, "n_records")


def export_text_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_text(_made_once(stored_jobs(spark, data_dir)), "job", JOB_GROUP, JOB_ORDER).select(
        "msg_id", "n_records", "body")


def export_server_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured export: all stored jobs, local ones included, as text messages."""
    jobs = selection.publishable(stored_jobs(spark, data_dir), local=True)
    return export.export_text(_made_once(jobs), "job", JOB_GROUP, JOB_ORDER).select("msg_id", "n_records", "body")


# Record tables forwarded to other servers: the kind of their messages, their site, year and month, and their key.
FORWARDED = {
    "summaries": ("summary", ("Site", "Year", "Month"), server.SUMMARY_KEY),
    "normalised_summaries": ("normalised", ("Site", "Year", "Month"), server.NORMALISED_KEY),
    "sync_records": ("sync", ("Site", "Year", "Month"), server.SYNC_KEY),
    "cloud_records": ("cloud", ("SiteName", "MeasurementYear", "MeasurementMonth"), vm.CLOUD_KEY),
    "cloud_summaries": ("cloud_summary", ("SiteName", "Year", "Month"), vm.SUMMARY_KEY),
}


def forwarded_messages(records: DataFrame, name: str) -> DataFrame:
    """Text messages with all rows of one record table, packed by site and month."""
    kind, group, key = FORWARDED[name]
    site, year, month = (F.col(c) for c in group)
    return export.export_text(records, kind, group, key).select(
        F.lit(kind).alias("kind"), F.concat(F.lit(kind + "-"), "msg_id").alias("msg_id"),
        site.alias("Site"), year.alias("Year"), month.alias("Month"), "n_records", "body")


def forward_server_records(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Send all stored records but jobs and storage on as text messages that another server can load.

    ``store``, a fresh folder by default, gets ``outgoing`` with a text file per
    message, ``messages``, and ``counts`` of messages and records per kind.
    """
    prepare_session(spark)
    store = store or scratch_path(spark, "forwarded")

    def forward(name: str) -> DataFrame:
        records = server.record_table(spark, data_dir, name)
        records.write.parquet(f"{store}/records/{name}")
        stored = spark.read.schema(records.schema).parquet(f"{store}/records/{name}")
        made = forwarded_messages(stored, name)
        made.write.parquet(f"{store}/messages/{name}")
        return spark.read.schema(made.schema).parquet(f"{store}/messages/{name}")

    with ThreadPoolExecutor(len(FORWARDED)) as pool:
        messages = reduce(DataFrame.unionByName, pool.map(forward, FORWARDED))
    export.write_messages(messages, f"{store}/outgoing")
    messages.groupBy("kind").agg(F.count(F.lit(1)).alias("n_messages"), F.sum("n_records").alias("n_records")).write.parquet(
        f"{store}/counts")
    return messages.select("kind", "Site", "Year", "Month", "n_records", "body")


def export_car(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_car(_made_once(stored_jobs(spark, data_dir)), EXPORT_AS_OF, JOB_GROUP, JOB_ORDER).select(
        "msg_id", "n_records", "body")


def export_star(spark: SparkSession, data_dir: str) -> DataFrame:
    table, attrs = server.upsert_storage_table(spark, data_dir)
    nested = attrs.groupBy("StarRecordID").agg(
        F.array_sort(F.collect_list(F.struct("AttributeType", "AttributeValue"))).alias("attributes"))
    full = table.drop("attributes").join(nested, table["RecordId"] == nested["StarRecordID"], "left").drop("StarRecordID")
    return export.export_star(_made_once(full), EXPORT_AS_OF, ["Site"], ["RecordId"]).select("msg_id", "n_records", "body")


def export_aur(spark: SparkSession, data_dir: str) -> DataFrame:
    hybrid = server.hybrid_table(spark, data_dir)
    order = ["GlobalUserName", "VO", "VOGroup", "VORole", "SubmitHost", "NodeCount", "Processors",
             "ServiceLevelType", "ServiceLevel", "Infrastructure"]
    return export.export_aur(_made_once(hybrid), ["Site", "Year", "Month"], order).select("msg_id", "n_records", "body")


def roundtrip_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored jobs exported as text and parsed back: the keys whose restored row is missing, doubled or differs."""
    prepare_session(spark)
    jobs = _made_once(stored_jobs(spark, data_dir))
    bodies = export.export_text(jobs, "job", JOB_GROUP, JOB_ORDER).select(
        "msg_id", F.lit(0).cast("bigint").alias("seq"), F.lit("export").alias("signer"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"), "body")
    restored = server.text_job_records(msg.route(bodies))
    cols = [f.name for f in msg.SPECS["job"]]
    key = server.JOB_KEY
    back = restored.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*[c for c in cols if c not in key])).alias("_r"),
        F.max(F.col("error")).alias("_err"))
    orig = jobs.select(*key, F.struct(*[c for c in cols if c not in key]).alias("_o"))
    j = orig.join(back, key, "full_outer")
    problem = F.when(F.col("_r").isNull() | F.col("_err").isNotNull(), F.lit("missing")).when(F.col("_o").isNull() | (F.col("_n") > 1), F.lit("extra"))
    for c in cols:
        if c in key:
            continue
        problem = problem.when(~F.col("_o")[c].eqNullSafe(F.col("_r")[c]), F.lit(c))
    return j.select(*key, problem.alias("problem")).where(F.col("problem").isNotNull())


def publishable_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = selection.publishable(stored_jobs(spark, data_dir), include_vos=(), exclude_vos=("golf",), local=False)
    return jobs.select(*SELECTION_COLUMNS)


# Gap to republish: jobs that ended after the start date and up to the end of the end date.
GAP_START = date(2024, 3, 1)
GAP_END = date(2024, 3, 31)


def gap_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_gap(stored_jobs(spark, data_dir), GAP_START, GAP_END).select(*SELECTION_COLUMNS)


# Last-sent mark of the jobs table.
JOBS_MARK = datetime(2024, 10, 1)


def jobs_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_since(stored_jobs(spark, data_dir), JOBS_MARK).select(
        *SELECTION_COLUMNS, "UpdateTime", "new_mark")


def select_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example of the record filter: stored grid jobs of 2024 with at least one processor, some communities out."""
    return selection.select_records(
        stored_jobs(spark, data_dir),
        ("EndYear", "=", 2024), ("InfrastructureType", "in", ["grid"]), ("Processors", ">=", 1),
        ("VO", "not in", ["golf"]),
    ).select(*SELECTION_COLUMNS, "Processors")


def publish_site_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client export: grid jobs since the last mark (none yet), as individual-job messages."""
    jobs = client.client_run(spark, data_dir).jobs
    grid = selection.publishable(jobs, local=False).withColumns({
        "EndYear": F.year("EndTime").cast("int"), "EndMonth": F.month("EndTime").cast("int")})
    return export.export_text(_made_once(grid), "job", JOB_GROUP, ["MachineName", "LocalJobId", "EndTime"]).select(
        "msg_id", "n_records", "body")


def named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored job table as readers expect it: names, not ids, and the normalised level."""
    jobs = stored_jobs(spark, data_dir)
    return jobs.select(
        "Site", "SubmitHost", "MachineName", "Queue", "LocalJobId", "LocalUserId", "GlobalUserName", "FQAN",
        "VO", "VOGroup", "VORole", "WallDuration", "CpuDuration", "Processors", "NodeCount", "StartTime",
        "EndTime", "InfrastructureDescription", "InfrastructureType", "MemoryReal", "MemoryVirtual",
        "ServiceLevelType", "ServiceLevel", "Publisher", "EndYear", "EndMonth", "UpdateTime")
