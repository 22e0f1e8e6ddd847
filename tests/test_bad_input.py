"""A number or time that is out of range fails its own row and no other."""

from datetime import datetime
from decimal import Decimal

import pytest
from log_lines import lines_df
from pyspark.sql import functions as F
from test_parsers import HTCONDOR, LSF, PBS, SGE, SLURM

from gridtally.functions import xml
from gridtally.operators.benchmarks import benchmark_history, resolve_ce_benchmarks
from gridtally.operators.numbering import number_within
from gridtally.plans import server
from gridtally.sources import messages as msg
from gridtally.sources import scheduler

HUGE = "9" * 18


@pytest.mark.parametrize("parse, lrms, line, old, new", [
    (scheduler.parse_pbs, "PBS", PBS, "end=1700003600", f"end={HUGE}"),
    (scheduler.parse_lsf, "LSF", LSF, '"" 0 2 ', '"" 2147483647 2 '),
    (scheduler.parse_sge, "SGE", SGE, ":1700003600:", f":{HUGE}:"),
    (scheduler.parse_sge, "SGE", SGE, ":1700003600:", ":1e300:"),
    (scheduler.parse_slurm, "SLURM", SLURM, "01:00:00", HUGE + "9999:00:00"),
    (scheduler.parse_htcondor, "HTCondor", HTCONDOR, "|1700003600|", f"|{HUGE}|"),
])
def test_log_lines(spark, parse, lrms, line, old, new):
    assert old in line
    rows = parse(lines_df(spark, [line, line.replace(old, new), line], lrms)).orderBy("line_no").collect()
    assert [r.outcome for r in rows] == ["parsed", "failed", "parsed"]


@pytest.mark.parametrize("parse, lrms, line, old", [(scheduler.parse_sge, "SGE", SGE, "4096.0"), (scheduler.parse_slurm, "SLURM", SLURM, "1.5M")])
def test_memory_out_of_range_stops_nothing(spark, parse, lrms, line, old):
    rows = parse(lines_df(spark, [line, line.replace(old, "1e300"), line], lrms)).orderBy("line_no").collect()
    assert [rows[0].outcome, rows[2].outcome] == ["parsed", "parsed"]


def test_text_job_record(spark):
    record = (
        "Site: S\nLocalJobId: {}\nLocalUserId: u\nWallDuration: 1\nCpuDuration: 1\nStartTime: 1700000000\nEndTime: {}\nMachineName: m\n"
        "ServiceLevelType: hepspec\nServiceLevel: 10\n%%\n"
    )
    header = msg.EXPORT_HEADERS["job"]
    body = header + "\n" + record.format("a", 1700000001) + record.format("b", HUGE) + record.format("c", 1700000001)
    inbox = spark.createDataFrame([("m1", 1, "/O=x/CN=y", None, body)], "msg_id string, seq bigint, signer string, received_at timestamp_ntz, body string")
    rows = server.text_job_records(msg.route(inbox)).orderBy("record_no").collect()
    assert [r.error is None for r in rows] == [True, False, True]


def test_benchmarks(spark):
    entries = [
        ("a", "GlueCE", "S", ["GlueCEUniqueID: ce1", f"GlueCECapability: CPUScalingReferenceSI00={HUGE}"]),
        ("b", "GlueCE", "S", ["GlueCEUniqueID: ce2", "GlueCECapability: CPUScalingReferenceSI00=2400"]),
    ]
    found = resolve_ce_benchmarks(spark.createDataFrame(entries, "entry_dn string, object_class string, site string, attributes array<string>"))
    assert [(r.ce, r.ServiceLevel) for r in found.collect()] == [("ce2", Decimal(2400))]
    at = datetime(2024, 1, 1)
    readings = spark.createDataFrame(
        [(at, "S", "ce", "si2k", Decimal(2)), (at, "S", "ce", "SI2K", Decimal(1)), (datetime(2024, 2, 1), "S", "ce", "si2k", Decimal(3)), (datetime(2024, 2, 1), "S", "ce", "si2k", Decimal(4))],
        "observed_at timestamp_ntz, site string, ce string, service_level_type string, service_level decimal(10,3)")
    assert [r.ServiceLevel for r in benchmark_history(readings).orderBy("StartTime").collect()] == [1, 3]


def test_numbering_keeps_every_row_whatever_the_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(200_000).select(
            F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("site"), F.sha2(F.col("id").cast("string"), 512).alias("key"),
            F.repeat(F.lit("x"), 50).alias("wide"),
        ).repartition("key")
        numbered = number_within(rows, ["site"], ["key"])
        sizes = numbered.groupBy("site").agg(F.count("*"), F.countDistinct("row_no"), F.min("row_no"), F.max("row_no")).collect()
        assert sorted(tuple(r)[1:] for r in sizes) == [(66667, 66667, 1, 66667), (133333, 133333, 1, 133333)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_xml_quotes_and_character_references(spark):
    text = "<r:a xmlns:r='urn:x'><r:b r:type='one &#38; &#x20AC;'>caf&#233; &amp;#65; &lt;</r:b></r:a>"
    found = spark.createDataFrame([(text,)], "body string").select(
        xml.root_namespace(F.col("body")), xml.element_attr(F.col("body"), "b", "type"), xml.element_text(F.col("body"), "b"),
        xml.elements_with_attr(F.col("body"), "b", "type")[0]["attr"],
    ).first()
    assert tuple(found) == ("urn:x", "one & €", "café &#65; <", "one & €")
