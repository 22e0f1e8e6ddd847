"""Monthly tables brought up to date batch by batch, on machine snapshots and summaries made up for the tests."""

from datetime import datetime
from decimal import Decimal
from gridtally.operators.summaries import HYBRID_COLUMNS, HYBRID_SCHEMA
from gridtally.plans import restatements

SNAPSHOT = ("VMUUID string, SiteName string, CloudComputeService string, GlobalUserName string, VO string, VOGroup string, "
            "VORole string, Status string, CloudType string, ImageId string, CpuCount int, BenchmarkType string, "
            "Benchmark decimal(10,3), StartTime timestamp_ntz, MeasurementTime timestamp_ntz, MeasurementMonth int, "
            "MeasurementYear int, WallDuration bigint, CpuDuration bigint, NetworkInbound bigint, NetworkOutbound bigint, "
            "Memory bigint, Disk bigint, seq bigint, record_no int")


def _snapshot(machine, month, wall, seq, user="u"):
    return (machine, "S", None, user, "vo", "g", "r", "started", "t", "i", 1, "b", Decimal(0), datetime(2024, 1, 1),
            datetime(2024, month, 20), month, 2024, wall, None, 1, 1, 1, 1, seq, 1)


def test_usage_compared_between_versions(spark):
    def version(*rows):
        whole = [{"Site": site, "Year": 2024, "Month": month, "NumberOfJobs": jobs, "CpuDuration": cpu} for site, month, jobs, cpu in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in HYBRID_COLUMNS) for r in whole], HYBRID_SCHEMA)

    changes = restatements.usage_changes(version(("S", 1, 2, 5), ("S", 2, 1, 1), ("T", 1, 1, 1)),
                                         version(("S", 1, 1, 5), ("S", 1, 1, 0), ("S", 2, 1, 2), ("U", 1, 3, None)))
    assert {tuple(r)[:7] for r in changes.collect()} == {
        ("S", 2024, 2, 1, 1, 1, 2), ("T", 2024, 1, 1, 0, 1, 0), ("U", 2024, 1, 0, 3, 0, 0)}
