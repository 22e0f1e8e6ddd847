"""Central-server runs: load the inbox, keep the record tables, summarise and report.

The inbox is routed, authorised and parsed by record kind; a message is
accepted only when all of its records are valid, and accepted records are
merged into their tables with the last arrival, in ``(seq, record_no)``
order, winning per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.dn import valid_dn
from gridtally.functions.fqan import vo_parts
from gridtally.operators import cloud as vm
from gridtally.operators import load as site_load
from gridtally.operators import summaries, validation
from gridtally.operators.dimensions import build_dimension
from gridtally.operators.merges import keep_last
from gridtally.operators.storage import monthly_storage_usage
from gridtally.session import prepare_session, read_table
from gridtally.sources import messages as msg

# Validation time of the server load.
LOAD_AS_OF = datetime(2025, 4, 1)

JOB_KEY = ["Site", "LocalJobId", "EndTime"]
SUMMARY_KEY = summaries.RECEIVED_SUMMARY_KEY
NORMALISED_KEY = summaries.NORMALISED_RECEIVED_KEY
SYNC_KEY = ["Site", "SubmitHost", "Month", "Year"]
ARRIVAL = ["seq", "record_no"]

JOB_RECORD_COLUMNS = [f.name for f in msg.SPECS["job"]] + ["Publisher"]


def allowed_dns(dn_lists: DataFrame) -> DataFrame:
    """Valid DNs of the registry and extra lists, minus banned ones."""
    lists = dn_lists.select("list_name", F.trim(F.col("dn")).alias("dn"))
    wanted = lists.where(F.col("list_name").isin("registry", "extra") & valid_dn(F.col("dn"))).select("dn")
    banned = lists.where(F.col("list_name") == "banned").select("dn")
    return wanted.distinct().join(banned, ["dn"], "left_anti")


def invalid_dns(dn_lists: DataFrame) -> DataFrame:
    """Names dropped from the allowed list for being malformed."""
    lists = dn_lists.select("list_name", F.trim(F.col("dn")).alias("dn"))
    return lists.where(F.col("list_name").isin("registry", "extra") & ~valid_dn(F.col("dn"))).distinct()


def authorise(messages: DataFrame, allowed: DataFrame) -> DataFrame:
    """Messages whose signer equals an allowed DN exactly."""
    return messages.join(allowed.withColumnRenamed("dn", "signer"), ["signer"], "left_semi")


def _signed(df: DataFrame) -> DataFrame:
    return df.withColumn("Publisher", F.col("signer"))


def job_records(routed: DataFrame, as_of: datetime = LOAD_AS_OF) -> DataFrame:
    """Validated job records from text and CAR messages, one row per record with its error."""
    text = msg.conform_text(msg.text_records(routed, "job"), "job")
    car = msg.car_records(routed)
    both = text.unionByName(car.select(*text.columns))
    return _signed(validation.validate_jobs(both, as_of))


def text_job_records(routed: DataFrame, as_of: datetime = LOAD_AS_OF) -> DataFrame:
    return _signed(validation.validate_jobs(msg.conform_text(msg.text_records(routed, "job"), "job"), as_of))


def car_job_records(routed: DataFrame, as_of: datetime = LOAD_AS_OF) -> DataFrame:
    return _signed(validation.validate_jobs(msg.car_records(routed), as_of))


def summary_records(routed: DataFrame, as_of: datetime = LOAD_AS_OF) -> DataFrame:
    recs = msg.conform_text(msg.text_records(routed, "summary"), "summary")
    return _signed(validation.validate_summaries(recs, as_of))


def normalised_summary_records(routed: DataFrame, as_of: datetime = LOAD_AS_OF) -> DataFrame:
    recs = msg.conform_text(msg.text_records(routed, "normalised"), "normalised")
    return _signed(validation.validate_normalised_summaries(recs, as_of))


def aur_summary_records(routed: DataFrame, as_of: datetime = LOAD_AS_OF) -> DataFrame:
    recs = msg.aur_records(routed).withColumnRenamed("_parse_error", "error")
    return _signed(validation.validate_normalised_summaries(recs, as_of))


def sync_records(routed: DataFrame) -> DataFrame:
    return _signed(msg.conform_text(msg.text_records(routed, "sync"), "sync"))


def cloud_records(routed: DataFrame) -> DataFrame:
    recs = msg.conform_text(msg.text_records(routed, "cloud"), "cloud")
    return _signed(validation.conform_cloud_records(recs))


def cloud_summary_records(routed: DataFrame) -> DataFrame:
    return _signed(msg.conform_text(msg.text_records(routed, "cloud_summary"), "cloud_summary"))


def storage_records(routed: DataFrame) -> DataFrame:
    return msg.star_records(routed)


# Record parsers per kind, and the XML element that holds one record.
RECORD_PARSERS = {
    "job": text_job_records,
    "car": car_job_records,
    "summary": summary_records,
    "normalised": normalised_summary_records,
    "sync": sync_records,
    "cloud": cloud_records,
    "cloud_summary": cloud_summary_records,
    "star": storage_records,
    "aur": aur_summary_records,
}
XML_RECORD_ELEMENT = {"car": "UsageRecord", "star": "StorageUsageRecord", "aur": "SummaryRecord"}


def parse_records(routed: DataFrame, kinds: Iterable[str]) -> dict[str, DataFrame]:
    """Typed records of each kind, valid or not, with the first error of each."""
    return {kind: RECORD_PARSERS[kind](routed) for kind in kinds}


def message_outcomes(routed: DataFrame, kinds: list[str] | None = None, allowed: DataFrame | None = None,
                     parsed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Accept or reject each message whole: first bad record, its error, record count.

    An XML document without records is an error; a text message with only a
    header is accepted with no records.  AUR messages are rejected.  With
    ``allowed`` given, messages signed by others are rejected too.  ``parsed``
    holds the records where they were read before.  Messages and the errors of
    their records meet in one aggregation on ``msg_id``.
    """
    kinds = kinds or list(RECORD_PARSERS)
    parsed = parsed or parse_records(routed, kinds)
    messages = routed.where(F.col("kind").isNull() | F.col("kind").isin(kinds))
    if allowed is None:
        messages = messages.withColumn("_auth", F.lit(True))
    else:
        names = allowed.select(F.col("dn").alias("signer"), F.lit(True).alias("_auth"))
        messages = messages.join(names, ["signer"], "left")
    rows = messages.select(
        "msg_id", F.struct("seq", "signer", "received_at", "kind", "error", "_auth").alias("_m"),
        F.lit(None).cast("int").alias("record_no"), F.lit(None).cast("string").alias("error"))
    for records in parsed.values():
        rows = rows.unionByName(records.select("msg_id", "record_no", "error"), allowMissingColumns=True)
    j = rows.groupBy("msg_id").agg(
        F.max("_m").alias("_m"), F.max("record_no").alias("_n"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("record_no", "error"))).alias("_first"),
    ).select("msg_id", "_m.*", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_records"), "_first")
    empty_xml = F.col("kind").isin(*XML_RECORD_ELEMENT) & (F.col("n_records") == 0)
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("kind") == "aur", F.lit("aggregated usage records are not accepted"))
        .when(empty_xml, F.lit("document holds no records"))
        .when(F.col("_first").isNotNull(), F.col("_first")["error"])
        .when(F.col("_auth").isNull(), F.lit("signer not authorised"))
    )
    return j.select(
        "msg_id", "seq", "signer", "received_at", "kind", "n_records",
        error.isNull().alias("accepted"),
        F.when(F.col("error").isNull() & (F.col("kind") != "aur") & ~empty_xml,
               F.col("_first")["record_no"]).cast("int").alias("first_bad_record"),
        error.alias("error"),
    )


def routed_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return msg.route(read_table(spark, data_dir, "inbox"))


def allowed_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return allowed_dns(read_table(spark, data_dir, "dn_lists"))


def valid_messages_only(records: DataFrame) -> DataFrame:
    """Records of messages that hold no bad record; a message's records are few and meet in one task."""
    bad = F.max(F.col("error").isNotNull()).over(Window.partitionBy("msg_id"))
    return records.withColumn("_bad", bad).where("not _bad").drop("_bad")


def accepted_records(spark: SparkSession, data_dir: str, kinds: Iterable[str]) -> DataFrame:
    """Records of the given kinds from messages that load accepts, each message parsed once."""
    return accepted_of(parse_records(authorise(routed_inbox(spark, data_dir), allowed_senders(spark, data_dir)), kinds))


def accepted_of(parsed: dict[str, DataFrame]) -> DataFrame:
    """Records of accepted messages among ``parsed`` ones of allowed senders."""
    first, *rest = parsed.values()
    for more in rest:
        first = first.unionByName(more.select(*first.columns))
    return valid_messages_only(first)


# Parts that tables without a month in their key are stored in.
STORE_PARTS = 64


def _updated(records: DataFrame) -> DataFrame:
    return records.withColumn("UpdateTime", F.col("received_at").cast("timestamp_ntz"))


def _job_rows(records: DataFrame) -> DataFrame:
    return _updated(records).select(
        *JOB_RECORD_COLUMNS,
        F.year("EndTime").cast("int").alias("EndYear"), F.month("EndTime").cast("int").alias("EndMonth"),
        "UpdateTime", *ARRIVAL)


def _sync_rows(records: DataFrame) -> DataFrame:
    return _updated(records).select(*SYNC_KEY, "NumberOfJobs", "Publisher", "UpdateTime", *ARRIVAL)


def _part_of(record_id: str) -> Column:
    return F.pmod(F.xxhash64(record_id), F.lit(STORE_PARTS)).cast("int")


@dataclass(frozen=True)
class RecordTable:
    """A central record table: the message kinds that feed it, its key, and the columns it is stored by.

    ``rows`` turns accepted records into the table's rows, which keep their
    arrival; per key the last one counts.  All rows of a key share a partition.
    """

    kinds: tuple[str, ...]
    key: tuple[str, ...]
    partition: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]


RECORD_TABLES = {
    "jobs": RecordTable(("job", "car"), tuple(JOB_KEY), ("EndYear", "EndMonth"), _job_rows),
    "summaries": RecordTable(("summary",), tuple(SUMMARY_KEY), ("Year", "Month"), _updated),
    "normalised_summaries": RecordTable(("normalised",), tuple(NORMALISED_KEY), ("Year", "Month"), _updated),
    "sync_records": RecordTable(("sync",), tuple(SYNC_KEY), ("Year", "Month"), _sync_rows),
    "cloud_records": RecordTable(
        ("cloud",), tuple(vm.CLOUD_KEY), ("MeasurementYear", "MeasurementMonth"),
        lambda records: _updated(vm.assign_measurement_period(records))),
    "cloud_summaries": RecordTable(("cloud_summary",), tuple(vm.SUMMARY_KEY), ("Year", "Month"), _updated),
    "storage_records": RecordTable(
        ("star",), ("RecordId",), ("Part",), lambda records: records.withColumn("Part", _part_of("RecordId"))),
    "storage_attributes": RecordTable(
        ("star",), ("StarRecordID", "AttributeType"), ("Part",),
        lambda records: msg.star_group_attributes(records).withColumn("Part", _part_of("StarRecordID"))),
}


def xml_usage(messages: DataFrame) -> DataFrame:
    """Job and storage records of XML messages in one table: what was used, where, until when, and each record's error."""
    routed = msg.route(messages)
    jobs = car_job_records(routed).select(
        "msg_id", "record_no", F.lit("car").alias("kind"), "error", "Site", F.col("LocalJobId").alias("record_id"),
        F.col("GlobalUserName").alias("user"), "VO", "EndTime", F.col("CpuDuration").alias("used"))
    storage = storage_records(routed).select(
        "msg_id", "record_no", F.lit("star").alias("kind"), "error", "Site", F.col("RecordId").alias("record_id"),
        F.col("UserIdentity").alias("user"), F.col("Group").alias("VO"), F.col("EndTime"), F.col("ResourceCapacityUsed").alias("used"))
    return jobs.unionByName(storage)


def record_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A central table as it stands once the whole inbox is loaded."""
    table = RECORD_TABLES[name]
    return keep_last(table.rows(accepted_records(spark, data_dir, table.kinds)), table.key, ARRIVAL)


def upsert_jobs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_table(spark, data_dir, "jobs").drop(*ARRIVAL)


def upsert_summaries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_table(spark, data_dir, "summaries")


def upsert_normalised_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_table(spark, data_dir, "normalised_summaries")


def upsert_sync_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_table(spark, data_dir, "sync_records").drop(*ARRIVAL)


def cloud_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted cloud records with their measurement period."""
    return vm.assign_measurement_period(accepted_records(spark, data_dir, ["cloud"]))


def upsert_cloud_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_table(spark, data_dir, "cloud_records")


def upsert_cloud_summaries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_table(spark, data_dir, "cloud_summaries")


def upsert_storage_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (record_table(spark, data_dir, "storage_records").drop("Part"),
            record_table(spark, data_dir, "storage_attributes").drop("Part"))


def hybrid_of(jobs: DataFrame, received: DataFrame, prenormalised: DataFrame) -> DataFrame:
    """Whole server summariser: job summaries, then normalised received ones, then pre-normalised."""
    return summaries.hybrid_summaries(
        summaries.summarise_jobs_normalised(jobs),
        summaries.normalise_summaries(received),
        summaries.prenormalised_rows(prenormalised),
    )


def hybrid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid_of(upsert_jobs_table(spark, data_dir), upsert_summaries_table(spark, data_dir),
                     upsert_normalised_table(spark, data_dir))


def cloud_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return vm.vm_usage_deltas(upsert_cloud_table(spark, data_dir))


# Columns named in a dimension, and the dimension they belong to.
DIMENSION_COLUMNS = {
    "Site": "Site", "SiteName": "Site", "SubmitHost": "SubmitHost", "MachineName": "MachineName",
    "Queue": "Queue", "GlobalUserName": "GlobalUserName", "VO": "VO", "VOGroup": "VOGroup", "VORole": "VORole",
    "InfrastructureType": "InfrastructureType", "ServiceLevelType": "ServiceLevelType",
}


def dimension_names(tables: list[DataFrame]) -> DataFrame:
    """``(dimension, name)`` pairs of all lookup columns, each table read once."""
    out = None
    for t in tables:
        pairs = F.array(*[
            F.struct(F.lit(dim).alias("dimension"), F.col(col).cast("string").alias("name"))
            for col, dim in DIMENSION_COLUMNS.items() if col in t.columns])
        part = t.select(F.inline(pairs))
        out = part if out is None else out.unionByName(part)
    return out


def dimensions(spark: SparkSession, data_dir: str, existing: DataFrame | None = None) -> DataFrame:
    tables = [upsert_jobs_table(spark, data_dir), upsert_summaries_table(spark, data_dir),
              upsert_cloud_table(spark, data_dir), upsert_storage_table(spark, data_dir)[0]]
    if existing is None:
        existing = spark.createDataFrame([], "dimension string, name string, id bigint")
    return build_dimension(existing, dimension_names(tables))


def fqan_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct FQANs of gateway lines and of job, cloud and CAR records, with VO, group and role."""
    from gridtally.sources.gateway import parse_blah

    prepare_session(spark)
    gw = parse_blah(read_table(spark, data_dir, "gateway_logs")).where("outcome = 'parsed'").select(
        F.col("FQAN").alias("fqan"))
    routed = routed_inbox(spark, data_dir)
    fq = [gw]
    for kind in ("job", "car", "cloud"):
        recs = RECORD_PARSERS[kind](routed).where(F.col("FQAN") != "None")
        fq.append(recs.select(F.col("FQAN").alias("fqan")))
    allf = fq[0]
    for p in fq[1:]:
        allf = allf.unionByName(p)
    distinct = allf.where(F.col("fqan").isNotNull()).distinct()
    vo, group, role = vo_parts(F.col("fqan"))
    return distinct.select("fqan", vo.alias("VO"), group.alias("VOGroup"), role.alias("VORole"))


# Query entry points: each takes the session and the folder of input tables.

def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed_inbox(spark, data_dir).select("msg_id", "kind", "error")


def authorise_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    inbox = read_table(spark, data_dir, "inbox")
    return authorise(inbox, allowed_dns(read_table(spark, data_dir, "dn_lists"))).select("msg_id", "seq", "signer")


def allowed_dn_list(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return allowed_dns(read_table(spark, data_dir, "dn_lists"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = routed_inbox(spark, data_dir)
    return message_outcomes(routed).select("msg_id", "accepted", "first_bad_record", "error")


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = routed_inbox(spark, data_dir)
    out = message_outcomes(routed, allowed=allowed_senders(spark, data_dir))
    return out.select("msg_id", "seq", "kind", "accepted", "n_records")


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages kept apart with their first error."""
    routed = routed_inbox(spark, data_dir)
    out = message_outcomes(routed, allowed=allowed_senders(spark, data_dir))
    return out.where(~F.col("accepted")).join(routed.select("msg_id", "body"), ["msg_id"])


def _records(kind: str, cols: list[str]):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return RECORD_PARSERS[kind](routed_inbox(spark, data_dir)).select(*cols)
    run.__name__ = f"{kind}_records"
    return run


JOB_QUERY_COLUMNS = ["msg_id", "record_no", "error"] + JOB_RECORD_COLUMNS
text_job_records_of = _records("job", JOB_QUERY_COLUMNS)
car_job_records_of = _records("car", JOB_QUERY_COLUMNS)
summary_records_of = _records("summary", [
    "msg_id", "record_no", "error", "Site", "Month", "Year", "GlobalUserName", "VO", "VOGroup", "VORole",
    "SubmitHost", "InfrastructureType", "ServiceLevelType", "ServiceLevel", "NodeCount", "Processors",
    "EarliestEndTime", "LatestEndTime", "WallDuration", "CpuDuration", "NumberOfJobs", "Publisher"])
normalised_summary_records_of = _records("normalised", [
    "msg_id", "record_no", "error", "Site", "Month", "Year", "GlobalUserName", "VO", "VOGroup", "VORole",
    "SubmitHost", "Infrastructure", "NodeCount", "Processors", "EarliestEndTime", "LatestEndTime",
    "WallDuration", "CpuDuration", "NormalisedWallDuration", "NormalisedCpuDuration", "NumberOfJobs", "Publisher"])
sync_records_of = _records("sync", [
    "msg_id", "record_no", "error", "Site", "SubmitHost", "NumberOfJobs", "Month", "Year", "Publisher"])
CLOUD_QUERY_COLUMNS = [
    "msg_id", "record_no", "error", "VMUUID", "SiteName", "CloudComputeService", "MachineName", "LocalUserId",
    "LocalGroupId", "GlobalUserName", "FQAN", "VO", "VOGroup", "VORole", "Status", "RecordCreateTime",
    "StartTime", "EndTime", "SuspendDuration", "WallDuration", "CpuDuration", "CpuCount", "NetworkType",
    "NetworkInbound", "NetworkOutbound", "PublicIPCount", "Memory", "Disk", "BenchmarkType", "Benchmark",
    "StorageRecordId", "ImageId", "CloudType", "Publisher"]
cloud_records_of = _records("cloud", CLOUD_QUERY_COLUMNS)
cloud_summary_records_of = _records("cloud_summary", [
    "msg_id", "record_no", "error", "SiteName", "CloudComputeService", "Month", "Year", "GlobalUserName", "VO",
    "VOGroup", "VORole", "Status", "CloudType", "ImageId", "EarliestStartTime", "LatestStartTime",
    "WallDuration", "CpuDuration", "CpuCount", "NetworkInbound", "NetworkOutbound", "Memory", "Disk",
    "BenchmarkType", "Benchmark", "NumberOfVMs", "Publisher"])
storage_records_of = _records("star", ["msg_id", "record_no", "error"] + [n for n, _ in msg.STORAGE_COLUMNS])
aur_summary_records_of = _records("aur", [
    "msg_id", "record_no", "error", "Site", "Month", "Year", "Infrastructure", "WallDuration", "CpuDuration",
    "NormalisedWallDuration", "NormalisedCpuDuration", "NumberOfJobs"])


def storage_group_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = routed_inbox(spark, data_dir)
    star = storage_records(routed)
    bad = star.where(F.col("error").isNotNull()).select("msg_id").distinct()
    valid = star.where(F.col("error").isNull()).join(bad, ["msg_id"], "left_anti")
    attrs = msg.star_group_attributes(valid)
    return keep_last(attrs, ["msg_id", "record_no", "AttributeType"], ARRIVAL).select(
        "msg_id", "record_no", "StarRecordID", "AttributeType", "AttributeValue")


def attribute_vo(spark: SparkSession, data_dir: str) -> DataFrame:
    return fqan_attribution(spark, data_dir)


def measurement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = cloud_records(routed_inbox(spark, data_dir)).where(F.col("error").isNull())
    return vm.assign_measurement_period(recs).select(
        "msg_id", "record_no", "VMUUID", "MeasurementTime", "MeasurementMonth", "MeasurementYear", "RecordCreateTime")


def withhold_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridtally.operators.selection import withhold_identities as withhold

    recs = text_job_records(routed_inbox(spark, data_dir)).where(F.col("error").isNull())
    return withhold(recs, "job").select("msg_id", "record_no", "Site", "LocalJobId", "EndTime", "GlobalUserName",
                                        "FQAN", "VO")


def upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_jobs_table(spark, data_dir).select(
        "Site", "LocalJobId", "EndTime", "MachineName", "WallDuration", "CpuDuration", "StartTime", "Processors",
        "NodeCount", "ServiceLevelType", "ServiceLevel", "InfrastructureType", "VO", "GlobalUserName",
        "SubmitHost", "Publisher", "EndYear", "EndMonth", "UpdateTime")


def upsert_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_summaries_table(spark, data_dir).select(
        *SUMMARY_KEY, "InfrastructureType", "EarliestEndTime", "LatestEndTime", "WallDuration", "CpuDuration",
        "NumberOfJobs", "Publisher")


def upsert_normalised_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_normalised_table(spark, data_dir).select(
        *NORMALISED_KEY, "Infrastructure", "EarliestEndTime", "LatestEndTime", "WallDuration", "CpuDuration",
        "NormalisedWallDuration", "NormalisedCpuDuration", "NumberOfJobs", "Publisher")


def upsert_sync_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_sync_table(spark, data_dir)


CLOUD_TABLE_COLUMNS = [
    "VMUUID", "MeasurementMonth", "MeasurementYear", "MeasurementTime", "SiteName", "Status", "StartTime",
    "WallDuration", "CpuDuration", "NetworkInbound", "NetworkOutbound", "Memory", "Disk", "VO", "GlobalUserName",
    "Publisher"]


def upsert_cloud_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_cloud_table(spark, data_dir).select(*CLOUD_TABLE_COLUMNS)


def latest_measurement_cloud_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return vm.latest_measurement(cloud_snapshots(spark, data_dir)).select(*CLOUD_TABLE_COLUMNS)


def upsert_cloud_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_cloud_summaries_table(spark, data_dir).select(
        *vm.SUMMARY_KEY, "WallDuration", "CpuDuration", "NumberOfVMs")


def upsert_storage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_storage_table(spark, data_dir)[0].select(
        "RecordId", "CreateTime", "StorageSystem", "Site", "StorageShare", "Group", "SubGroup", "Role",
        "StartTime", "EndTime", "ResourceCapacityUsed", "LogicalCapacityUsed", "ResourceCapacityAllocated",
        "FileCount")


def storage_attributes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert_storage_table(spark, data_dir)[1].select("StarRecordID", "AttributeType", "AttributeValue")


def vm_usage_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return cloud_deltas(spark, data_dir).select(
        "VMUUID", "MeasurementMonth", "MeasurementYear", "SiteName", *vm.COUNTERS)


def summarise_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    return vm.summarise_vms(cloud_deltas(spark, data_dir)).select(
        *vm.SUMMARY_KEY, "EarliestStartTime", "LatestStartTime", *vm.COUNTERS, "Memory", "Disk", "NumberOfVMs",
        "Publisher")


def anonymous_cloud_records(spark: SparkSession, data_dir: str) -> DataFrame:
    table = upsert_cloud_table(spark, data_dir)
    users = build_dimension(
        spark.createDataFrame([], "dimension string, name string, id bigint"),
        table.select(F.lit("GlobalUserName").alias("dimension"), F.col("GlobalUserName").alias("name")),
    ).select(F.col("name").alias("GlobalUserName"), F.col("id").alias("GlobalUserNameID"))
    return table.join(users, ["GlobalUserName"], "left").select(
        "VMUUID", "SiteName", "GlobalUserNameID", "VO", "Status", "WallDuration", "CpuDuration",
        "MeasurementMonth", "MeasurementYear")


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions(spark, data_dir)


def dual_route_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.dual_route_sites(upsert_jobs_table(spark, data_dir), upsert_summaries_table(spark, data_dir))


def normalised_job_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.summarise_jobs_normalised(upsert_jobs_table(spark, data_dir))


def normalise_received_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.normalise_summaries(upsert_summaries_table(spark, data_dir))


def hybrid_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid_table(spark, data_dir)


def summarise_server(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid_table(spark, data_dir)


def normalised_super_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.normalised_super_summaries(hybrid_table(spark, data_dir))


def user_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.user_summaries(hybrid_table(spark, data_dir))


def site_vo_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.site_vo_cpu(hybrid_table(spark, data_dir))


def user_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.user_cpu(hybrid_table(spark, data_dir))


def specint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.specint_history(hybrid_table(spark, data_dir))


def hepspec_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hepspec_history(hybrid_table(spark, data_dir))


def site_sync_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.site_sync_totals(upsert_sync_table(spark, data_dir))


def sync_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.sync_completeness(upsert_sync_table(spark, data_dir), hybrid_table(spark, data_dir))


def sync_completeness_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against held jobs per site and month, over all gateways together."""
    return sync_completeness(spark, data_dir).groupBy("Site", "Month", "Year").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("declared_jobs", "held_jobs", "difference")])


def cloud_summary_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud summaries received from each site against those rebuilt from its stored snapshots, by month."""
    return vm.summary_completeness(upsert_cloud_summaries_table(spark, data_dir), summarise_cloud(spark, data_dir))


def summarise_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-seconds used per site, storage system, group and month."""
    return monthly_storage_usage(upsert_storage_table(spark, data_dir)[0])


def site_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor time, peak processors and jobs per site and day, from the central job table."""
    return site_load.site_load_by_day(upsert_jobs_table(spark, data_dir))


# Reference SQL (DuckDB, over the input tables as views) for the sender list and its use.
ALLOWED_DNS_SQL = """
WITH l AS (SELECT list_name, trim(dn) AS dn FROM dn_lists),
ok AS (
  SELECT DISTINCT dn FROM l
  WHERE list_name IN ('registry', 'extra')
    AND starts_with(dn, '/')
    AND len(list_filter(string_split(dn, '/'), lambda x: x <> '')) >= 2
    AND position(', ' IN dn) = 0
)
SELECT dn FROM ok WHERE dn NOT IN (SELECT dn FROM l WHERE list_name = 'banned')
"""

AUTHORISED_MESSAGES_SQL = f"""
WITH allowed AS ({ALLOWED_DNS_SQL})
SELECT msg_id, seq, signer FROM inbox WHERE signer IN (SELECT dn FROM allowed)
"""
