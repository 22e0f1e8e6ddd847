"""Certificate distinguished names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_dn(dn: Column) -> Column:
    """A DN starts with ``/``, has two or more non-empty ``/`` parts and no ``', '``."""
    parts = F.filter(F.split(dn, "/"), lambda p: p != "")
    return dn.startswith("/") & (F.size(parts) >= 2) & (F.instr(dn, ", ") == 0)
