"""Stored record tables, exports from them, and reports over several tables, on hand-made rows."""
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from gridtally.operators import cloud

INBOX = "msg_id string, seq bigint, signer string, body string, received_at timestamp_ntz"
SENDER = "/C=XX/CN=made-up sender"


def _job_message(seq, received, *jobs, signer=SENDER):
    """A job message made up for the test; each job is (id, end as epoch seconds, wall seconds)."""
    records = [f"Site: S\nLocalJobId: {name}\nWallDuration: {wall}\nCpuDuration: 1\nStartTime: {end - 10}\n"
               f"EndTime: {end}\n%%\n" for name, end, wall in jobs]
    return f"m{seq}", seq, signer, "ACCT-individual-job-message: v0.3\n" + "".join(records), received


JANUARY, FEBRUARY = 1705000000, 1707500000


def _files(jobs, month):
    return sorted(f for f in jobs.inputFiles() if f"/EndYear=2024/EndMonth={month}/" in f)


def test_cloud_summaries_compared_and_combined(spark):
    schema = ", ".join(f"{c} {'int' if c in ('Month', 'Year', 'CpuCount') else 'string'}" for c in cloud.SUMMARY_KEY)
    schema += ", WallDuration bigint, CpuDuration bigint, NumberOfVMs bigint"

    def table(*rows):
        return spark.createDataFrame(
            [(site, "c", 1, 2024, "u", None, "g", "r", "s", "t", "i", 1, "b", None, wall, None, n)
             for site, wall, n in rows], schema)

    received, rebuilt = table(("S", 5, 1), ("T", 7, 2)), table(("S", 6, 3))
    sums = {r.SiteName: r[3:] for r in cloud.summary_completeness(received, rebuilt).collect()}
    assert sums == {"S": (1, 3, -2, 5, 6, 0, 0), "T": (2, 0, 2, 7, 0, 0, 0)}
    combined = cloud.combined_summaries(received, rebuilt).collect()
    assert sorted((r.SiteName, r.WallDuration) for r in combined) == [("S", 6), ("T", 7)]
