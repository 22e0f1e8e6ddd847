"""Export selections: record filters, community lists, date gaps and last-sent marks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Record kinds whose global user name may be withheld on export.
WITHHOLDABLE_KINDS = ("job", "sync", "cloud")
WITHHELD = "withheld"

_OPS = {
    "=": lambda c, v: c == v,
    "<": lambda c, v: c < v,
    ">": lambda c, v: c > v,
    "<=": lambda c, v: c <= v,
    ">=": lambda c, v: c >= v,
    "in": lambda c, v: c.isin(list(v)),
    "not in": lambda c, v: ~c.isin(list(v)),
}


def select_records(df: DataFrame, *conditions: tuple[str, str, object]) -> DataFrame:
    """Rows meeting every ``(column, op, value)``; ops are ``= < > <= >= in``, ``not in``.

    The conjunction is one Column, so Catalyst pushes it to the Parquet scan and
    prunes month partitions when the table is stored by month.
    """
    if not conditions:
        return df
    preds: list[Column] = [_OPS[op.lower()](F.col(col), value) for col, op, value in conditions]
    return df.where(reduce(lambda a, b: a & b, preds))


def publishable(df: DataFrame, include_vos: Sequence[str] = (), exclude_vos: Sequence[str] = (),
                local: bool = False, infrastructure_col: str = "InfrastructureType") -> DataFrame:
    """The full export selection: an include list overrides an exclude list; grid rows only unless ``local``."""
    out = df
    if include_vos:
        out = out.where(F.col("VO").isin(list(include_vos)))
    elif exclude_vos:
        out = out.where(~F.col("VO").isin(list(exclude_vos)))
    if not local:
        out = out.where(F.lower(F.col(infrastructure_col)) == "grid")
    return out


def select_gap(jobs: DataFrame, start: date, end: date) -> DataFrame:
    """Jobs with ``start 00:00 < EndTime <= (end + 1 day) 00:00``, pruning month partitions."""
    lo = datetime(start.year, start.month, start.day)
    hi = datetime(end.year, end.month, end.day) + timedelta(days=1)
    cond = (F.col("EndTime") > F.lit(lo).cast("timestamp_ntz")) & (F.col("EndTime") <= F.lit(hi).cast("timestamp_ntz"))
    if "EndYear" in jobs.columns:
        ym = F.col("EndYear") * 100 + F.col("EndMonth")
        cond = cond & (ym >= lo.year * 100 + lo.month) & (ym <= hi.year * 100 + hi.month)
    return jobs.where(cond)


def select_since(df: DataFrame, mark: datetime | None) -> DataFrame:
    """Rows updated after the last-sent mark (all rows with no mark), with the new mark on each row.

    The new mark is the greatest exported update time, so rows written while
    the export runs are not skipped next time.
    """
    kept = df if mark is None else df.where(F.col("UpdateTime") > F.lit(mark).cast("timestamp_ntz"))
    new_mark = kept.agg(F.max("UpdateTime").alias("new_mark"), F.lit(1).alias("_one"))
    return kept.withColumn("_one", F.lit(1)).join(F.broadcast(new_mark), "_one").drop("_one")


def withhold_identities(df: DataFrame, kind: str) -> DataFrame:
    """Replace GlobalUserName with ``withheld``; only job, sync and cloud records allow it."""
    if kind not in WITHHOLDABLE_KINDS:
        raise ValueError(f"identities cannot be withheld for {kind} records")
    return df.withColumn("GlobalUserName", F.lit(WITHHELD))


def purge_before(jobs: DataFrame, months: int, as_of: datetime) -> DataFrame:
    """Retention: keep jobs that ended on or after the first of the month ``months`` back."""
    y, m = as_of.year, as_of.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    bound = datetime(y, m, 1)
    cond = F.col("EndTime") >= F.lit(bound).cast("timestamp_ntz")
    if "EndYear" in jobs.columns:
        cond = cond & (F.col("EndYear") * 100 + F.col("EndMonth") >= y * 100 + m)
    return jobs.where(cond)
