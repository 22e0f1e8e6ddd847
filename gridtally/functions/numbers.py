"""Strict number parsing for text fields (guards against lenient casts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_RE = r"^\s*[+-]?[0-9]+\s*$"
FLOAT_RE = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


# Largest integers read from text, so that sums and differences of a record's fields can't overflow.
LARGEST = {"bigint": 10**18, "int": 10**9}


def int_text(c: Column, type_: str = "bigint") -> Column:
    """Integer from text such as ``42`` or ``-3``; NULL for anything else, and beyond the ``LARGEST`` of its type."""
    value = F.trim(c).try_cast(type_)
    return F.when(c.rlike(INT_RE) & value.between(-LARGEST[type_], LARGEST[type_]), value)


def float_text(c: Column) -> Column:
    """Double from decimal or scientific text; NULL for anything else."""
    return F.when(c.rlike(FLOAT_RE), F.trim(c).try_cast("double"))


def decimal_text(c: Column, precision: int = 10, scale: int = 3) -> Column:
    """Decimal from numeric text, rounded to the scale; NULL if unparsable or too big."""
    return F.when(c.rlike(FLOAT_RE), F.trim(c).try_cast("double")).try_cast(f"decimal({precision},{scale})")


def is_all_digits(c: Column) -> Column:
    return c.rlike(r"^[0-9]+$")
