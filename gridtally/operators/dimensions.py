"""Lookup dimensions: stable integer ids for the distinct names of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.numbering import number_within


def build_dimension(existing: DataFrame, names: DataFrame) -> DataFrame:
    """``(dimension, name, id)`` for every name, keeping issued ids; new ones above each maximum.

    ``names`` holds ``(dimension, name)``.  New names are numbered without
    sorting a whole dimension in one task (see ``number_within``).
    """
    fresh = names.where(F.col("name").isNotNull()).distinct().join(
        existing.select("dimension", "name"), ["dimension", "name"], "left_anti")
    top = existing.groupBy("dimension").agg(F.max("id").alias("_top"))
    numbered = number_within(fresh, ["dimension"], ["name"], "_n").join(top, ["dimension"], "left").select(
        "dimension", "name", (F.coalesce(F.col("_top"), F.lit(0)) + F.col("_n")).cast("bigint").alias("id"),
    )
    return existing.select("dimension", "name", F.col("id").cast("bigint")).unionByName(numbered)
