"""Contiguous numbering within groups without sorting a whole group in one task.

Rows are first numbered inside each (group, bucket), the bucket being a hash of
the columns that order them, then shifted by the sizes of the group's earlier
buckets.  A hot group is therefore numbered by many tasks at once, and a row's
bucket depends on the row alone, however Spark lays out its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that each group is numbered in.
BUCKETS = 256


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Add ``name``: 1..n per group, contiguous; ``order`` fixes the order inside a bucket.  NULL groups count as groups."""
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    keys = [*group, "_bucket"]
    sizes = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return local.join(offsets, same).withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_offset", *[f"_of_{k}" for k in keys])
