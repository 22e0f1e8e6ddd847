"""Repeated site runs on events, submissions and readings made up for the test."""

from datetime import datetime, timedelta
from gridtally.plans import client, siteruns

EVENTS = ", ".join(f"{n} {t}" for n, t in client.EVENT_COLUMNS)
SUBMISSIONS = ("TimeStamp timestamp_ntz, Site string, LrmsId string, CE string, GlobalUserName string, FQAN string, VO string, "
               "VOGroup string, VORole string, GlobalJobId string, ValidFrom timestamp_ntz, ValidUntil timestamp_ntz, Processed int")
READINGS = "observed_at timestamp_ntz, site string, ce string, service_level_type string, service_level decimal(10,3)"


def _event(job, end):
    return ("S", "lrms", job, end, "u", "g", 10, 5, end - timedelta(seconds=10), "i", "q", 1, 1, 1, 1, 0)


def _submission(job, at):
    return (at, "S", job, "ce", "dn", "/vo", "vo", "/vo", None, "g", at - timedelta(days=1), at + timedelta(days=28), 0)


def test_a_later_run_retries_only_what_may_get_a_job_now(spark):
    """Otherwise each run joins all events still open with all submissions so far."""
    old, late = datetime(2024, 1, 20), datetime(2024, 3, 20)
    opened = spark.createDataFrame(
        [(*_event(job, end)[:-1], status) for job, end, status in [("a", old, 1), ("b", old, 0), ("c", late, 1)]], EVENTS)
    new = spark.createDataFrame([_submission("c", late)], SUBMISSIONS)
    known = new.unionByName(spark.createDataFrame([_submission("a", old)], SUBMISSIONS))
    history = spark.createDataFrame([("S", "ce")], "Site string, CE string")

    fresh = siteruns.newly_matchable(new, known, history, history)
    assert {r.LrmsId for r in fresh.collect()} == {"c"}
    assert {r.JobName for r in siteruns.to_retry(opened, fresh).collect()} == {"b", "c"}
    # With the gateway's first benchmark, earlier submissions count too.
    fresh = siteruns.newly_matchable(new, known, history, history.limit(0))
    assert {r.LrmsId for r in fresh.collect()} == {"a", "c"}
    assert {r.JobName for r in siteruns.to_retry(opened, fresh).collect()} == {"a", "b", "c"}
