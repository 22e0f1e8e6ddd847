from pyspark.sql import functions as F

from gridtally.functions.durations import clock_seconds, iso_duration_seconds
from gridtally.functions.fqan import vo_parts


def test_fqan_parts(spark):
    df = spark.createDataFrame([("plain",), ("/a/b",), ("/a/ROLE=x;/b",), ("/vo/Role=NULL/Capability=NULL",)], "f string")
    vo, group, role = vo_parts(F.col("f"))
    got = [tuple(r) for r in df.select(vo, group, role).collect()]
    assert got == [("plain", None, None), ("a", "/a/b", None), ("a", "/a", "ROLE=x"), ("vo", "/vo", "Role=NULL")]


def test_iso_durations(spark):
    df = spark.createDataFrame([("P1M",), ("PT1M",), ("PT2,5S",), ("PT3600S",), ("P1Y",), ("junk",)], "d string")
    got = [r[0] for r in df.select(iso_duration_seconds(F.col("d"))).collect()]
    assert got == [2628000, 60, 3, 3600, 31536000, None]


def test_clock_durations(spark):
    df = spark.createDataFrame([("01:00:00",), ("1-00:00:01",), ("49:59.6",), ("1:2",)], "c string")
    got = [r[0] for r in df.select(clock_seconds(F.col("c"))).collect()]
    assert got == [3600, 86401, 3000, None]
