"""Inbox messages to typed records.

A message body is either a text message (a header line, then records of
``Key: value`` lines each ended by ``%%``) or an XML document of compute (CAR),
storage (StAR) or aggregated (AUR) usage records.  Records are exploded with
``posexplode`` and every field is read with column expressions, so a message
never leaves the task that reads it and one bad record only marks its row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import xml
from gridtally.functions.barrier import emit
from gridtally.functions.durations import iso_duration_seconds
from gridtally.functions.numbers import decimal_text, int_text
from gridtally.functions.times import epoch_or_iso_z, iso_utc

# Text message headers: the part before the first ':' for kinds of any version,
# the whole trimmed header for the two summary kinds, whose version matters.
HEADER_PREFIXES = {
    "ACCT-individual-job-message": "job",
    "ACCT-sync-message": "sync",
    "ACCT-cloud-message": "cloud",
    "ACCT-cloud-summary-message": "cloud_summary",
}
HEADER_EXACT = {
    "ACCT-summary-job-message: v0.2": "summary",
    "ACCT-summary-job-message: v0.3": "normalised",
}
SUMMARY_HEADER_PREFIX = "ACCT-summary-job-message"

# Root namespaces of the XML record formats.
XML_NAMESPACES = {
    "http://eu-emi.eu/namespaces/2012/11/computerecord": "car",
    "http://eu-emi.eu/namespaces/2011/02/storagerecord": "star",
    "http://eu-emi.eu/namespaces/2012/11/aggregatedcomputerecord": "aur",
}

# Header written on exported messages, per kind.
EXPORT_HEADERS = {
    "job": "ACCT-individual-job-message: v0.3",
    "summary": "ACCT-summary-job-message: v0.2",
    "normalised": "ACCT-summary-job-message: v0.3",
    "sync": "ACCT-sync-message: v0.1",
    "cloud": "ACCT-cloud-message: v0.4",
    "cloud_summary": "ACCT-cloud-summary-message: v0.4",
}

# Values that mean "missing", compared in lower case.
MISSING_VALUES = ["none", "null", ""]
LONGEST_MISSING = max(map(len, MISSING_VALUES))


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"        # string, bigint, int, decimal, timestamp
    mandatory: bool = False


def _fields(spec: str) -> tuple[Field, ...]:
    """Parse ``Name:type!`` tokens (``!`` marks mandatory, no type means string)."""
    out = []
    for tok in spec.split():
        mandatory = tok.endswith("!")
        tok = tok.rstrip("!")
        name, _, type_ = tok.partition(":")
        out.append(Field(name, type_ or "string", mandatory))
    return tuple(out)


# Record specs in message order.
SPECS = {
    "job": _fields(
        "Site! SubmitHost MachineName Queue LocalJobId! LocalUserId GlobalUserName FQAN VO VOGroup VORole "
        "WallDuration:bigint! CpuDuration:bigint! Processors:int NodeCount:int StartTime:timestamp! "
        "EndTime:timestamp! InfrastructureDescription InfrastructureType MemoryReal:bigint MemoryVirtual:bigint "
        "ServiceLevelType ServiceLevel:decimal"),
    "summary": _fields(
        "Site! Month:int! Year:int! GlobalUserName VO VOGroup VORole SubmitHost InfrastructureType "
        "ServiceLevelType ServiceLevel:decimal NodeCount:int Processors:int EarliestEndTime:timestamp "
        "LatestEndTime:timestamp WallDuration:bigint! CpuDuration:bigint! NumberOfJobs:bigint!"),
    "normalised": _fields(
        "Site! Month:int! Year:int! GlobalUserName VO VOGroup VORole SubmitHost Infrastructure NodeCount:int "
        "Processors:int EarliestEndTime:timestamp LatestEndTime:timestamp WallDuration:bigint! CpuDuration:bigint! "
        "NormalisedWallDuration:bigint! NormalisedCpuDuration:bigint! NumberOfJobs:bigint!"),
    "sync": _fields("Site! SubmitHost NumberOfJobs:bigint! Month:int! Year:int!"),
    "cloud": _fields(
        "RecordCreateTime:timestamp VMUUID! SiteName! CloudComputeService MachineName LocalUserId LocalGroupId "
        "GlobalUserName FQAN Status StartTime:timestamp EndTime:timestamp SuspendDuration:bigint "
        "WallDuration:bigint CpuDuration:bigint CpuCount:int NetworkType NetworkInbound:bigint "
        "NetworkOutbound:bigint PublicIPCount:int Memory:bigint Disk:bigint BenchmarkType Benchmark:decimal "
        "StorageRecordId ImageId CloudType"),
    "cloud_summary": _fields(
        "SiteName! CloudComputeService Month:int! Year:int! GlobalUserName VO VOGroup VORole Status CloudType "
        "ImageId EarliestStartTime:timestamp LatestStartTime:timestamp WallDuration:bigint CpuDuration:bigint "
        "CpuCount:int NetworkInbound:bigint NetworkOutbound:bigint Memory:bigint Disk:bigint BenchmarkType "
        "Benchmark:decimal NumberOfVMs:bigint!"),
}

# Fields accepted in messages but not stored.
IGNORED_FIELDS = {
    "job": ["UpdateTime", "SubmitHostType"],
    "summary": ["UpdateTime"],
    "normalised": ["UpdateTime"],
    "sync": ["UpdateTime"],
    "cloud": ["UpdateTime", "MeasurementTime", "MeasurementMonth", "MeasurementYear"],
    "cloud_summary": ["UpdateTime"],
}

TEXT_KINDS = list(SPECS)
XML_KINDS = ["car", "star", "aur"]


# Characters stripped from both ends of bodies, records, keys and values.
WHITESPACE = " \t\r\n\f\u000b"


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


def route(messages: DataFrame) -> DataFrame:
    """Add ``kind`` and ``error``: the record type from the header line or the XML root namespace."""
    body = _strip(F.col("body"))
    is_xml = body.startswith("<")
    header = _strip(F.substring_index(body, "\n", 1))
    prefix = F.trim(F.substring_index(header, ":", 1))
    text_kind = None
    for h, k in HEADER_EXACT.items():
        cond = header == h
        text_kind = F.when(cond, F.lit(k)) if text_kind is None else text_kind.when(cond, F.lit(k))
    for p, k in HEADER_PREFIXES.items():
        text_kind = text_kind.when((F.instr(header, ":") > 0) & (prefix == p), F.lit(k))
    ns = xml.root_namespace(body)
    xml_kind = F.create_map(*[F.lit(x) for kv in XML_NAMESPACES.items() for x in kv])[ns]
    kind = F.when(is_xml, xml_kind).otherwise(text_kind)
    error = F.when(kind.isNotNull(), F.lit(None).cast("string")).when(
        is_xml, F.lit("XML format not recognised")).when(
        (F.instr(header, ":") > 0) & (prefix == SUMMARY_HEADER_PREFIX), F.lit("unsupported summary version")).otherwise(
        F.lit("message type not recognised"))
    return messages.withColumn("kind", kind).withColumn("error", error)


def text_records(routed: DataFrame, kind: str) -> DataFrame:
    """One row per non-blank record of text messages of ``kind``, with its ``Key: value`` pairs.

    Records are numbered from 1 in message order.  A line without ``:`` marks
    the record bad; a repeated key keeps its last value.
    """
    msgs = routed.where(F.col("kind") == kind)
    body = _strip(F.col("body"))
    rest = F.when(F.instr(body, "\n") > 0, F.substring(body, F.instr(body, "\n") + 1, 1 << 30)).otherwise(F.lit(""))
    chunks = F.filter(F.split(rest, r"(?m)^[ \t]*%%[ \t]*\r?$"), lambda r: _strip(r) != "")
    exploded = msgs.select(
        "msg_id", "seq", "signer", "received_at", F.posexplode(chunks).alias("pos", "rec"))
    lines = F.split(_strip(F.col("rec")), r"\r?\n")
    kv = F.transform(lines, lambda ln: F.struct(
        _strip(F.substring_index(ln, ":", 1)).alias("k"),
        _strip(F.substring(ln, F.instr(ln, ":") + 1, 1 << 30)).alias("v"),
        (F.instr(ln, ":") > 0).alias("ok"),
    ))
    return exploded.select(
        "msg_id", "seq", "signer", "received_at", (F.col("pos") + 1).cast("int").alias("record_no"),
        kv.alias("kv"),
    )


def _last_value(kv: Column, key: str) -> Column:
    return F.try_element_at(F.filter(kv, lambda x: x["k"] == key), F.lit(-1))["v"]


def _missing_to_null(c: Column) -> Column:
    """NULL for a missing value; longer ones, nearly all, are told by their length, as lower-casing every field is slow."""
    return F.when((F.octet_length(c) > LONGEST_MISSING) | ~F.lower(c).isin(MISSING_VALUES), c)


def _typed(raw: Column, type_: str) -> Column:
    if type_ == "bigint":
        return int_text(raw, "bigint")
    if type_ == "int":
        return int_text(raw, "int")
    if type_ == "decimal":
        return decimal_text(raw)
    if type_ == "timestamp":
        return epoch_or_iso_z(raw)
    return raw


def conform_text(records: DataFrame, kind: str) -> DataFrame:
    """Typed fields and a first error per record, by the kind's spec.

    Missing (``none``, ``null`` or empty, any case) mandatory fields, values
    that do not parse and unknown fields are errors; ignored fields are dropped.
    Missing strings become ``'None'``; missing numbers and times stay NULL.
    """
    spec = SPECS[kind]
    allowed = [f.name for f in spec] + IGNORED_FIELDS[kind]
    records = records.withColumn(
        "_map", F.map_from_entries(F.transform("kv", lambda x: F.struct(x["k"], x["v"]))))
    raw = {f.name: _missing_to_null(F.try_element_at(F.col("_map"), F.lit(f.name))) for f in spec}
    staged = records.select(
        "*",
        F.exists("kv", lambda x: ~x["ok"]).alias("_badline"),
        F.try_element_at(F.filter("kv", lambda x: ~F.array_contains(F.lit(allowed), x["k"])),
                         F.lit(1))["k"].alias("_unknown"),
        *[c.alias("_raw_" + n) for n, c in raw.items()],
    )
    typed = staged.select(
        "*", *[_typed(F.col("_raw_" + f.name), f.type).alias("_t_" + f.name) for f in spec])
    error = F.when(F.col("_badline"), F.lit("record contains a line without a key-value pair")).when(
        F.col("_unknown").isNotNull(), F.concat(F.lit("unknown field: "), F.col("_unknown")))
    for f in spec:
        if f.mandatory:
            error = error.when(F.col("_raw_" + f.name).isNull(), F.lit(f"missing mandatory field: {f.name}"))
    for f in spec:
        if f.type != "string":
            error = error.when(F.col("_raw_" + f.name).isNotNull() & F.col("_t_" + f.name).isNull(),
                               F.lit(f"invalid {f.type} value in field {f.name}"))
    cols = [
        F.col("_t_" + f.name).alias(f.name) if f.type != "string"
        else F.coalesce(F.col("_t_" + f.name), F.lit("None")).alias(f.name)
        for f in spec
    ]
    return emit(typed, [F.col("msg_id"), F.col("seq"), F.col("signer"), F.col("received_at"),
                        F.col("record_no"), error.alias("error"), *cols])


# --- XML ---------------------------------------------------------------------

def _xml_records(routed: DataFrame, kind: str, record: str) -> DataFrame:
    msgs = routed.where(F.col("kind") == kind)
    return msgs.select(
        "msg_id", "seq", "signer", "received_at",
        F.posexplode(xml.records(xml.plain(F.col("body")), record)).alias("pos", "rec"),
    ).select("msg_id", "seq", "signer", "received_at", (F.col("pos") + 1).cast("int").alias("record_no"), "rec")



def _attr_text(items: Column, *types: str) -> Column:
    return F.try_element_at(F.filter(items, lambda x: x["attr"].isin(*types)), F.lit(1))["text"]


def _str_or_none(c: Column) -> Column:
    return F.coalesce(_missing_to_null(c), F.lit("None"))


def car_records(routed: DataFrame) -> DataFrame:
    """Compute usage records (CAR) to job columns, before job validation."""
    recs = _xml_records(routed, "car", "UsageRecord")
    r = F.col("rec")
    groups = xml.elements_with_attr(r, "GroupAttribute", "type")
    cpus = xml.elements_with_attr(r, "CpuDuration", "usageType")
    # Read once each, in a stage of their own: later stages use them several times.
    texts = ["Site", "SubmitHost", "MachineName", "Queue", "LocalJobId", "LocalUserId", "GlobalUserName", "Group"]
    read = recs.select("*", *[xml.element_text(r, n).alias(f"_raw_{n}") for n in texts])
    staged = read.select(
        "*", groups.alias("_groups"), cpus.alias("_cpus"),
        xml.element_attr(r, "ServiceLevel", "type").alias("_level_type"),
        xml.element_attr(r, "Infrastructure", "description").alias("_infra"),
        xml.element_attr(r, "Infrastructure", "type").alias("_infra_type"),
        xml.element_text(r, "WallDuration").alias("_wall_t"),
        xml.element_text(r, "ServiceLevel").alias("_level_t"),
        xml.element_text(r, "StartTime").alias("_start_t"),
        xml.element_text(r, "EndTime").alias("_end_t"),
        xml.element_text(r, "NodeCount").alias("_nodes_t"),
        xml.element_text(r, "Processors").alias("_procs_t"),
        *[_missing_to_null(F.col(f"_raw_{n}")).alias(f"_{n}") for n in texts],
    )
    all_cpu = F.filter("_cpus", lambda x: x["attr"] == "all")
    cpu_text = F.when(F.size(all_cpu) >= 1, F.get(all_cpu, 0)["text"]).otherwise(F.get(F.col("_cpus"), 0)["text"])
    s = staged.select(
        "*",
        F.size(all_cpu).alias("_n_all"),
        iso_duration_seconds(F.col("_wall_t")).alias("_wall"),
        iso_duration_seconds(cpu_text).alias("_cpu"),
        iso_utc(F.col("_start_t")).alias("_start"),
        iso_utc(F.col("_end_t")).alias("_end"),
        decimal_text(F.col("_level_t")).alias("_level"),
        int_text(F.col("_nodes_t"), "int").alias("_nodes"),
        int_text(F.col("_procs_t"), "int").alias("_procs"),
    )
    error = (
        F.when(F.col("_n_all") > 1, F.lit("more than one CpuDuration with usageType all"))
        .when(F.col("_Site").isNull(), F.lit("missing mandatory field: Site"))
        .when(F.col("_LocalJobId").isNull(), F.lit("missing mandatory field: LocalJobId"))
        .when(F.col("_wall").isNull(), F.lit("missing or invalid WallDuration"))
        .when(F.col("_cpu").isNull(), F.lit("missing or invalid CpuDuration"))
        .when(F.col("_start").isNull(), F.lit("missing or invalid StartTime"))
        .when(F.col("_end").isNull(), F.lit("missing or invalid EndTime"))
        .when(F.col("_level_t").isNotNull() & F.col("_level").isNull(), F.lit("invalid ServiceLevel"))
        .when(F.col("_nodes_t").isNotNull() & F.col("_nodes").isNull(), F.lit("invalid NodeCount"))
        .when(F.col("_procs_t").isNotNull() & F.col("_procs").isNull(), F.lit("invalid Processors"))
    )
    cols = [
        F.col("msg_id"), F.col("seq"), F.col("signer"), F.col("received_at"), F.col("record_no"),
        error.alias("error"),
        *[F.coalesce(f"_{n}", F.lit("None")).alias(n) for n in texts[:-1]],
        _str_or_none(_attr_text(F.col("_groups"), "FQAN")).alias("FQAN"),
        F.coalesce("_Group", F.lit("None")).alias("VO"),
        _str_or_none(_attr_text(F.col("_groups"), "vo-group", "group")).alias("VOGroup"),
        _str_or_none(_attr_text(F.col("_groups"), "vo-role", "role")).alias("VORole"),
        F.col("_wall").alias("WallDuration"),
        F.col("_cpu").alias("CpuDuration"),
        F.col("_procs").alias("Processors"),
        F.col("_nodes").alias("NodeCount"),
        F.col("_start").alias("StartTime"),
        F.col("_end").alias("EndTime"),
        _str_or_none(F.col("_infra")).alias("InfrastructureDescription"),
        _str_or_none(F.col("_infra_type")).alias("InfrastructureType"),
        F.lit(None).cast("bigint").alias("MemoryReal"),
        F.lit(None).cast("bigint").alias("MemoryVirtual"),
        _str_or_none(F.col("_level_type")).alias("ServiceLevelType"),
        F.col("_level").alias("ServiceLevel"),
    ]
    return emit(s, cols)


STORAGE_COLUMNS = [
    ("RecordId", "string"), ("CreateTime", "timestamp"), ("StorageSystem", "string"), ("Site", "string"),
    ("StorageShare", "string"), ("StorageMedia", "string"), ("StorageClass", "string"), ("FileCount", "bigint"),
    ("DirectoryPath", "string"), ("LocalUser", "string"), ("LocalGroup", "string"), ("UserIdentity", "string"),
    ("Group", "string"), ("SubGroup", "string"), ("Role", "string"), ("StartTime", "timestamp"),
    ("EndTime", "timestamp"), ("ResourceCapacityUsed", "bigint"), ("LogicalCapacityUsed", "bigint"),
    ("ResourceCapacityAllocated", "bigint"),
]
STORAGE_MANDATORY = ["RecordId", "CreateTime", "StorageSystem", "StartTime", "EndTime", "ResourceCapacityUsed"]


def star_records(routed: DataFrame) -> DataFrame:
    """Storage usage records (StAR) to 20 storage columns with a first error per record."""
    recs = _xml_records(routed, "star", "StorageUsageRecord")
    r = F.col("rec")
    attrs = xml.elements_with_attr(r, "GroupAttribute", "attributeType")
    raw = {
        "RecordId": xml.element_attr(r, "RecordIdentity", "recordId"),
        "CreateTime": xml.element_attr(r, "RecordIdentity", "createTime"),
        "SubGroup": _attr_text(attrs, "subgroup"),
        "Role": _attr_text(attrs, "role"),
    }
    for name, _ in STORAGE_COLUMNS:
        raw.setdefault(name, xml.element_text(r, name))
    staged = recs.select("*", attrs.alias("_attrs"), *[_missing_to_null(c).alias("_raw_" + n) for n, c in raw.items()])

    def typed(name: str, type_: str) -> Column:
        c = F.col("_raw_" + name)
        if type_ == "bigint":
            return int_text(c)
        if type_ == "timestamp":
            return iso_utc(c)
        return c

    t = staged.select("*", *[typed(n, ty).alias("_t_" + n) for n, ty in STORAGE_COLUMNS])
    error = None
    for name in STORAGE_MANDATORY:
        cond = F.col("_t_" + name).isNull()
        msg = F.lit(f"missing or invalid mandatory field: {name}")
        error = F.when(cond, msg) if error is None else error.when(cond, msg)
    for name, type_ in STORAGE_COLUMNS:
        if type_ != "string" and name not in STORAGE_MANDATORY:
            error = error.when(F.col("_raw_" + name).isNotNull() & F.col("_t_" + name).isNull(),
                               F.lit(f"invalid {type_} value in field {name}"))
    cols = [F.col("msg_id"), F.col("seq"), F.col("signer"), F.col("received_at"), F.col("record_no"),
            error.alias("error")]
    for name, type_ in STORAGE_COLUMNS:
        c = F.col("_t_" + name)
        cols.append((F.coalesce(c, F.lit("None")) if type_ == "string" else c).alias(name))
    cols.append(F.col("_attrs").alias("attributes"))
    return emit(t, cols)


def star_group_attributes(star: DataFrame) -> DataFrame:
    """Group attributes other than subgroup and role, one row per record and attribute."""
    return star.select(
        "msg_id", "seq", "record_no", F.col("RecordId").alias("StarRecordID"), F.explode("attributes").alias("a"),
    ).where(~F.col("a")["attr"].isin("subgroup", "role") & F.col("a")["attr"].isNotNull()).select(
        "msg_id", "seq", "record_no", "StarRecordID", F.col("a")["attr"].alias("AttributeType"),
        F.col("a")["text"].alias("AttributeValue"),
    )


def aur_records(routed: DataFrame) -> DataFrame:
    """Aggregated summary records (AUR) to normalised-summary columns, before validation."""
    recs = _xml_records(routed, "aur", "SummaryRecord")
    r = F.col("rec")
    groups = xml.elements_with_attr(r, "GroupAttribute", "type")
    ints = {n: xml.element_text(r, n) for n in ("Month", "Year", "NodeCount", "Processors", "NumberOfJobs")}
    durs = {n: xml.element_text(r, n) for n in
            ("WallDuration", "CpuDuration", "NormalisedWallDuration", "NormalisedCpuDuration")}
    staged = recs.select(
        "*", groups.alias("_groups"),
        *[c.alias("_raw_" + n) for n, c in {**ints, **durs}.items()],
        xml.element_text(r, "EarliestEndTime").alias("_raw_EarliestEndTime"),
        xml.element_text(r, "LatestEndTime").alias("_raw_LatestEndTime"),
    )
    cols = [F.col("msg_id"), F.col("seq"), F.col("signer"), F.col("received_at"), F.col("record_no"),
            F.lit(None).cast("string").alias("_parse_error")]
    cols += [
        _str_or_none(xml.element_text(r, "Site")).alias("Site"),
        int_text(F.col("_raw_Month"), "int").alias("Month"),
        int_text(F.col("_raw_Year"), "int").alias("Year"),
        _str_or_none(xml.element_text(r, "GlobalUserName")).alias("GlobalUserName"),
        _str_or_none(xml.element_text(r, "Group")).alias("VO"),
        _str_or_none(_attr_text(F.col("_groups"), "vo-group", "group")).alias("VOGroup"),
        _str_or_none(_attr_text(F.col("_groups"), "vo-role", "role")).alias("VORole"),
        _str_or_none(xml.element_text(r, "SubmitHost")).alias("SubmitHost"),
        _str_or_none(xml.element_attr(r, "Infrastructure", "type")).alias("Infrastructure"),
        int_text(F.col("_raw_NodeCount"), "int").alias("NodeCount"),
        int_text(F.col("_raw_Processors"), "int").alias("Processors"),
        iso_utc(F.col("_raw_EarliestEndTime")).alias("EarliestEndTime"),
        iso_utc(F.col("_raw_LatestEndTime")).alias("LatestEndTime"),
        *[iso_duration_seconds(F.col("_raw_" + n)).alias(n) for n in durs],
        int_text(F.col("_raw_NumberOfJobs")).alias("NumberOfJobs"),
    ]
    missing = None
    for n in ["Month", "Year", "NumberOfJobs", *durs]:
        cond = F.col(n).isNull()
        missing = cond if missing is None else missing | cond
    return emit(staged, cols).withColumn("_parse_error", F.when(
        missing | (F.col("Site") == "None"), F.lit("missing or invalid mandatory field")))
