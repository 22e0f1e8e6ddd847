from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from gridtally.operators import cloud, summaries
from gridtally.operators.benchmarks import benchmark_history
from gridtally.plans import server
from gridtally.sources import messages as msg


def test_benchmark_history_keeps_stored_value(spark):
    obs = spark.createDataFrame([
        (datetime(2024, 1, 1), "S", "ce", "hepspec", Decimal("1.000")),
        (datetime(2024, 2, 1), "S", "ce", "HEPSPEC", Decimal("1.001")),
        (datetime(2024, 3, 1), "S", "ce", "HepSpec", Decimal("1.002")),
        (datetime(2024, 3, 8), "S", "ce", "HEPSPEC", Decimal("1.002")),
        (datetime(2024, 4, 1), "S", "ce", "HEPSPEC", None),
    ], "observed_at timestamp_ntz, site string, ce string, service_level_type string, service_level decimal(10,3)")
    rows = benchmark_history(obs).orderBy("StartTime").collect()
    assert [(r.StartTime, r.StopTime, r.ServiceLevelType, r.ServiceLevel) for r in rows] == [
        (datetime(1970, 1, 1), datetime(2024, 3, 1), "HEPSPEC", Decimal("1.000")),
        (datetime(2024, 3, 1), None, "HEPSPEC", Decimal("1.002")),
    ]


def _snap(vm, month, wall, status="started"):
    t = datetime(2024, month, 15) if month else None
    return (vm, "S", status, t, month or 0, 2024 if month else 0, wall, 1, 1, 1)


def test_vm_deltas(spark):
    rows = [_snap("a", 1, 100), _snap("a", 3, 250), _snap("b", 1, 100), _snap("b", 2, None), _snap("b", 3, 300),
            _snap("c", 0, 50, "completed")]
    df = spark.createDataFrame(rows, "VMUUID string, SiteName string, Status string, MeasurementTime timestamp_ntz, "
                                     "MeasurementMonth int, MeasurementYear int, WallDuration bigint, "
                                     "CpuDuration bigint, NetworkInbound bigint, NetworkOutbound bigint")
    got = {(r.VMUUID, r.MeasurementMonth): r.WallDuration for r in cloud.vm_usage_deltas(df).collect()}
    assert got == {("a", 1): 100, ("a", 3): 150, ("b", 1): 100, ("b", 2): None, ("b", 3): 300, ("c", 0): 50}


def _job(end, wall, level_type="si2k", level="125"):
    return ("S", "ce", "m", "q", f"j{end.second}", "u", "dn", None, "vo", "/vo", "None", wall, wall, 1, 1,
            end, end, "d", "grid", 0, 0, level_type, Decimal(level), "p")


JOB_SCHEMA = ("Site string, SubmitHost string, MachineName string, Queue string, LocalJobId string, "
              "LocalUserId string, GlobalUserName string, FQAN string, VO string, VOGroup string, VORole string, "
              "WallDuration bigint, CpuDuration bigint, Processors int, NodeCount int, StartTime timestamp_ntz, "
              "EndTime timestamp_ntz, InfrastructureDescription string, InfrastructureType string, MemoryReal bigint, "
              "MemoryVirtual bigint, ServiceLevelType string, ServiceLevel decimal(10,3), Publisher string")


def test_normalised_rounds_after_summing(spark):
    jobs = spark.createDataFrame([_job(datetime(2024, 1, 1, 0, 0, 1), 1), _job(datetime(2024, 1, 1, 0, 0, 2), 1)],
                                 JOB_SCHEMA)
    r = summaries.summarise_jobs_normalised(jobs).collect()[0]
    assert (r.NumberOfJobs, r.WallDuration, r.NormalisedWallDuration, r.NormalisedCpuDuration) == (2, 2, 1, 1)


def test_hybrid_later_source_replaces(spark):
    jobs = spark.createDataFrame([_job(datetime(2024, 1, 1, 0, 0, 1), 3600, "HEPSPEC", "10")], JOB_SCHEMA)
    js = summaries.summarise_jobs_normalised(jobs)
    received = js.withColumn("NumberOfJobs", F.lit(7).cast("bigint"))
    empty = js.limit(0)
    out = summaries.hybrid_summaries(js, received, empty).collect()
    assert len(out) == 1 and out[0].NumberOfJobs == 7 and out[0].NormalisedWallDuration == 36000


# Made-up messages for the test: one bad record among three, and one header-only message.
GOOD = "Site: S\nLocalJobId: {n}\nWallDuration: 10\nCpuDuration: 5\nStartTime: 1700000000\nEndTime: 1700000010\n"
BODIES = [
    ("m1", 1, "ACCT-individual-job-message: v0.3\n" + GOOD.format(n=1) + "%%\n" + GOOD.format(n=2)
     + "WallDuration: -x\n%%\n" + GOOD.format(n=3) + "%%\n"),
    ("m2", 2, "ACCT-individual-job-message: v0.3\n"),
    ("m3", 3, "ACCT-individual-job-message: v0.3\n" + GOOD.format(n=4) + "ServiceLevelType: HEPSPEC\n"
     "ServiceLevel: 10\nFQAN: /vo/grp/Role=x\n%%\n"),
    ("m4", 4, "XYZ-unknown-message: v1\n"),
]


def test_one_bad_record_rejects_its_message(spark):
    inbox = spark.createDataFrame([(m, s, "/CN=a/CN=b", b, datetime(2024, 1, 1)) for m, s, b in BODIES],
                                  "msg_id string, seq bigint, signer string, body string, received_at timestamp_ntz")
    routed = msg.route(inbox)
    out = {r.msg_id: r for r in server.message_outcomes(routed, ["job", "car"]).collect()}
    assert (out["m1"].accepted, out["m1"].first_bad_record, out["m1"].n_records) == (False, 2, 3)
    assert (out["m2"].accepted, out["m2"].n_records) == (True, 0)
    assert out["m3"].accepted and not out["m4"].accepted and out["m4"].kind is None
    recs = {r.LocalJobId: r for r in server.text_job_records(routed).collect()}
    assert (recs["1"].ServiceLevelType, recs["1"].ServiceLevel, recs["1"].Processors) == ("custom", Decimal("1.000"), 0)
    assert (recs["4"].VO, recs["4"].VOGroup, recs["4"].VORole) == ("vo", "/vo/grp", "Role=x")
