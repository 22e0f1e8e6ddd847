"""Keyed merges on plain tables: keep the first or the last arrival per key.

Arrival order is data (``(seq, record_no)`` or ``(file_name, line_no)``), so
the result does not depend on how Spark orders rows.  ``row_number() == 1``
lets Spark insert a partial group limit before the shuffle, so repeated rows
are dropped map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc_nulls_last() if descending else c.asc_nulls_last() for c in cols]


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the earliest by ``order``."""
    w = Window.partitionBy(*key).orderBy(*_order(order, False))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the latest by ``order`` (a whole-row replace)."""
    w = Window.partitionBy(*key).orderBy(*_order(order, True))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_keep_last(table: DataFrame, batch: DataFrame, key: Sequence[str],
                    order: Sequence[str | Column]) -> DataFrame:
    """Whole-row upsert: of stored and new rows with an equal key, NULLs included, the latest by ``order`` stays."""
    return keep_last(table.unionByName(batch), key, order)
