"""Daily site load against a count of every second, on jobs made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from gridtally.operators.load import site_load_by_day

JOBS = "Site string, StartTime timestamp_ntz, EndTime timestamp_ntz, Processors int"


def _rows(spark, jobs):
    return {(r.Site, r.day.isoformat()): (r.processor_seconds, r.peak_processors, r.n_jobs)
            for r in site_load_by_day(spark.createDataFrame(jobs, JOBS)).collect()}


def test_job_over_midnight(spark):
    assert _rows(spark, [("S", datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 1, 0, 2), 8)]) == {
        ("S", "2024-01-31"): (480, 8, 1), ("S", "2024-02-01"): (960, 8, 1)}
    assert _rows(spark, []) == {}
    assert _rows(spark, [("S", datetime(2024, 1, 1), datetime(2024, 1, 1), 8)]) == {}


def test_equals_count_by_the_minute(spark):
    pick = random.Random(3)
    origin = datetime(1969, 12, 29)
    jobs = []
    for _ in range(120):
        # Starts and ends often fall on midnight or meet; some jobs last for days.
        start = pick.choice([0, 1440, 2880, 1439, 1441, pick.randrange(12000), pick.randrange(12000)])
        length = pick.choice([0, 1, 60, 1440, 2880, pick.randrange(6000)])
        jobs.append((pick.choice([None, "S", "s"]), start, start + length, pick.choice([None, -1, 0, 1, 4, 16])))
    busy, running = defaultdict(lambda: defaultdict(int)), defaultdict(set)
    for number, (site, start, end, processors) in enumerate(jobs):
        for minute in range(start, end):
            key = (site, (origin + timedelta(minutes=minute)).date().isoformat())
            busy[key][minute] += max(processors or 1, 1)
            running[key].add(number)
    expected = {key: (60 * sum(used.values()), max(used.values()), len(running[key])) for key, used in busy.items()}
    assert _rows(spark, [(site, origin + timedelta(minutes=start), origin + timedelta(minutes=end), processors)
                         for site, start, end, processors in jobs]) == expected
