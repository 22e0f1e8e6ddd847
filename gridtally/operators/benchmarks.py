"""Benchmark (service level) history: slowly changing intervals per site, CE and type."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import is_all_digits

# Smallest change of level that opens a new validity interval.
LEVEL_TOLERANCE = "0.001"

HISTORY_KEY = ["Site", "CE", "ServiceLevelType"]


def fold_level_type(t):
    """``HEPSPEC`` for any case of hepspec, ``si2k`` for any case of si2k, else unchanged."""
    return (
        F.when(F.lower(t) == "hepspec", F.lit("HEPSPEC"))
        .when(F.lower(t) == "si2k", F.lit("si2k"))
        .otherwise(t)
    )


def benchmark_history(observations: DataFrame) -> DataFrame:
    """SCD type 2 history from polled ``(observed_at, site, ce, service_level_type, service_level)``.

    Per key, readings are taken in time order; of several at one time the lowest
    counts.  The first opens a row from
    1970-01-01.  A later reading opens a new row, closing the open one, only if
    it differs from the open row's stored level by more than 0.001; so 1.000,
    1.001, 1.002 give two rows.  The decision depends on the stored value, so
    it is a fold; exact repeats of the previous reading can never change it and
    are dropped first with ``lag``, leaving only the few change points per key
    for the fold.
    """
    obs = observations.where(F.col("service_level").isNotNull()).select(
        F.col("site").alias("Site"),
        F.col("ce").alias("CE"),
        fold_level_type(F.col("service_level_type")).alias("ServiceLevelType"),
        F.col("observed_at").cast("timestamp_ntz").alias("t"),
        F.col("service_level").cast("decimal(10,3)").alias("level"),
    ).groupBy(*HISTORY_KEY, "t").agg(F.min("level").alias("level"))
    w = Window.partitionBy(*HISTORY_KEY).orderBy("t", "level")
    changes = obs.withColumn("_prev", F.lag("level").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("level"))
    )
    points = changes.groupBy(*HISTORY_KEY).agg(
        F.array_sort(F.collect_list(F.struct("t", "level"))).alias("pts")
    )
    epoch = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")
    first = F.get(F.col("pts"), 0)
    init = F.array(F.struct(epoch.alias("t"), first["level"].alias("level")))
    rows = F.aggregate(
        F.slice(F.col("pts"), 2, F.greatest(F.size("pts") - 1, F.lit(1))),
        init,
        lambda acc, p: F.when(
            F.abs(p["level"] - F.element_at(acc, -1)["level"]) > F.lit(LEVEL_TOLERANCE).cast("decimal(10,3)"),
            F.concat(acc, F.array(p)),
        ).otherwise(acc),
    )
    rows = F.when(F.size("pts") > 1, rows).otherwise(init)
    return (
        points.select(*HISTORY_KEY, rows.alias("rows"))
        .select(*HISTORY_KEY, "rows", F.posexplode("rows").alias("i", "r"))
        .select(
            "Site",
            "CE",
            F.col("r")["t"].alias("StartTime"),
            F.get(F.col("rows"), F.col("i") + 1)["t"].alias("StopTime"),
            "ServiceLevelType",
            F.col("r")["level"].alias("ServiceLevel"),
        )
    )


def current_benchmarks(history: DataFrame, at: datetime) -> DataFrame:
    """The open level per key: ``StopTime`` NULL and ``StartTime`` before ``at``."""
    return history.where(
        F.col("StopTime").isNull() & (F.col("StartTime") < F.lit(at).cast("timestamp_ntz"))
    ).select("Site", "CE", "ServiceLevelType", "ServiceLevel")


def _attr_values(name: str):
    """Values of ``Name: value`` attributes with the given name, in order."""
    prefix = name + ":"
    return F.transform(
        F.filter(F.col("attributes"), lambda a: a.startswith(prefix)),
        lambda a: F.trim(F.substring(a, len(prefix) + 1, 1 << 30)),
    )


def resolve_ce_benchmarks(glue: DataFrame) -> DataFrame:
    """Si2k level per ``(site, ce)`` from a directory dump of CEs, clusters and subclusters.

    A CE's own ``CPUScalingReferenceSI00=v`` capability wins; otherwise the
    greatest ``GlueHostBenchmarkSI00`` of the subclusters of any cluster that
    lists the CE as a foreign key.
    """
    entries = glue.dropDuplicates(["entry_dn"])
    ces = entries.where(F.col("object_class") == "GlueCE").select(
        "site",
        F.get(_attr_values("GlueCEUniqueID"), 0).alias("ce"),
        F.filter(
            F.transform(
                F.filter(_attr_values("GlueCECapability"), lambda c: c.startswith("CPUScalingReferenceSI00=")),
                lambda c: F.substring(c, len("CPUScalingReferenceSI00=") + 1, 1 << 30),
            ),
            lambda v: is_all_digits(v) & v.try_cast("decimal(10,3)").isNotNull(),
        ).alias("own"),
    )
    own = ces.where(F.size("own") > 0).select("site", "ce", F.get(F.col("own"), 0).try_cast("decimal(10,3)").alias("own"))
    subs = entries.where(F.col("object_class") == "GlueSubCluster").select(
        "site",
        F.explode(F.filter(_attr_values("GlueChunkKey"), lambda k: k.startswith("GlueClusterUniqueID="))).alias("ck"),
        F.get(_attr_values("GlueHostBenchmarkSI00"), 0).alias("bench"),
    ).where(is_all_digits(F.col("bench")) & F.col("bench").try_cast("decimal(10,3)").isNotNull()).select(
        "site",
        F.substring(F.col("ck"), len("GlueClusterUniqueID=") + 1, 1 << 30).alias("cluster"),
        F.col("bench").try_cast("decimal(10,3)").alias("bench"),
    )
    clusters = entries.where(F.col("object_class") == "GlueCluster").select(
        "site",
        F.explode(_attr_values("GlueClusterName")).alias("cluster"),
        F.filter(_attr_values("GlueForeignKey"), lambda k: k.startswith("GlueCEUniqueID=")).alias("fks"),
    ).select("site", "cluster", F.explode("fks").alias("fk")).select(
        "site", "cluster", F.substring(F.col("fk"), len("GlueCEUniqueID=") + 1, 1 << 30).alias("ce")
    )
    via = clusters.join(subs, ["site", "cluster"]).select("site", "ce", F.lit(1).alias("rank"), "bench")
    candidates = own.select("site", "ce", F.lit(0).alias("rank"), F.col("own").alias("bench")).unionByName(via)
    best = candidates.groupBy("site", "ce").agg(F.min_by("bench", F.struct(F.col("rank"), -F.col("bench"))).alias("b"))
    return best.select(
        "site", "ce", F.lit("si2k").alias("ServiceLevelType"), F.col("b").cast("decimal(10,3)").alias("ServiceLevel")
    )
