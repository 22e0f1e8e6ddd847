"""Projection barrier for rule-heavy projections.

Parsers build columns in stages that refer to one another many times.  A
filter on a later column (``outcome = 'parsed'``) would be pushed down through
the stages with every reference inlined, multiplying the work.  Emitting the
final columns through a one-element ``inline`` keeps such filters above the
stages, so each stage is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def emit(df: DataFrame, cols: list[Column]) -> DataFrame:
    """``df.select(*cols)``, with later filters unable to inline the column definitions."""
    return df.select(F.inline(F.array(F.struct(*cols))))
