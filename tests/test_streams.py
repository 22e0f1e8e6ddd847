"""Streams of logs and benchmark readings, on lines made up for the test."""

from datetime import datetime
from decimal import Decimal

import pytest

from gridtally.streaming import logs, site
from test_parsers import BLAH, PBS

LEDGER = "host_name string, file_name string, hash string, stop_line bigint, parsed bigint"
FACTORS = "host string, resource string, value string"
OTHER = PBS.replace("71.lrms", "72.lrms")
NO_TIME = datetime(2023, 1, 1)


def _reading(ce, level, at=NO_TIME):
    return at, "SITE-1", ce, "HEPSPEC", Decimal(level)


def test_jobs_follow_whatever_comes_first(spark, tmp_path):
    root = str(tmp_path)
    schemas = {"scheduler": logs.LINES_SCHEMA, "gateway": logs.GATEWAY_SCHEMA, "readings": site.READINGS_SCHEMA}

    def deliver(name, rows):
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}")

    def run():
        for stream in site.start_site_streams(
                spark, *[f"{root}/{name}" for name in schemas], spark.createDataFrame([], LEDGER),
                spark.createDataFrame([], FACTORS), f"{root}/store", f"{root}/checkpoint"):
            stream.awaitTermination()
        return {(r.LocalJobId, r.InfrastructureType, int(r.ServiceLevel)) for r in site.stored_jobs(spark, f"{root}/store").collect()}

    def log(name, *lines):
        return [("SITE-1", "lrms.example", "PBS", name, n, line) for n, line in enumerate(lines, 1)]

    deliver("scheduler", log("/logs/a", PBS, OTHER))
    deliver("gateway", [])
    deliver("readings", [_reading("lrms.example", 10)])
    assert run() == {("71.lrms", "local", 10), ("72.lrms", "local", 10)}

    deliver("gateway", [("SITE-1", "ce1", "/logs/b", 1, BLAH)])      # its gateway has no benchmark yet
    deliver("scheduler", log("/logs/a", PBS, OTHER))                  # delivered twice
    assert run() == {("71.lrms", "local", 10), ("72.lrms", "local", 10)}

    # A late reading from before the jobs' end, and one from after it.
    deliver("readings", [_reading("lrms.example", 12, datetime(2023, 2, 1)), _reading("lrms.example", 14, datetime(2024, 2, 1)),
                         _reading(BLAH.split("ceID=")[1].split('"')[0], 20)])
    assert run() == {("71.lrms", "grid", 20), ("72.lrms", "local", 12)}
    assert run() == {("71.lrms", "grid", 20), ("72.lrms", "local", 12)}


def test_first_line_wins_in_any_order_of_batches(spark, tmp_path):
    ledger, factors = spark.createDataFrame([], LEDGER), spark.createDataFrame([], FACTORS)
    changed = PBS.replace("walltime=3600", "walltime=3000")
    files = {"/logs/a": [PBS], "/logs/b": [changed], "/logs/c": [OTHER, PBS]}

    def load(store, batches):
        for number, names in enumerate(batches):
            rows = [("S", "h", "PBS", name, n, line) for name in names for n, line in enumerate(files[name], 1)]
            logs.ingest_scheduler_batch(
                spark.createDataFrame(rows, logs.LINES_SCHEMA), number, ledger, factors, f"{tmp_path}/{store}").unpersist()
        return sorted((r.JobName, r.WallDuration) for r in logs.stored_events(spark, f"{tmp_path}/{store}").collect())

    expected = [("71.lrms", 3600), ("72.lrms", 3600)]
    assert load("once", [["/logs/a", "/logs/b", "/logs/c"]]) == expected
    assert load("late", [["/logs/c"], ["/logs/b"], ["/logs/a"]]) == expected
    ledgers = spark.read.parquet(f"{tmp_path}/late/events_ledger")
    assert {(r.file_name, r.stop_line, r.parsed) for r in ledgers.collect()} == {
        ("/logs/a", 1, 1), ("/logs/b", 1, 1), ("/logs/c", 2, 2)}


def test_one_refresh_serves_all_that_wait_and_a_failed_one_leaves_their_months():
    waiting = site.SharedMonths()
    waiting.add([(2024, 2)])
    waiting.add([(2024, 1), (2024, 2)])
    with pytest.raises(OSError), waiting.taken() as due:
        assert due == [(2024, 1), (2024, 2)]
        waiting.add([(2024, 3)])
        raise OSError
    with waiting.taken() as due:
        assert due == [(2024, 1), (2024, 2), (2024, 3)]
    with waiting.taken() as due:
        assert due == []
