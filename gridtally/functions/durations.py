"""Durations written as clock text or ISO 8601, converted to whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HMS = r"^(?:([0-9]+)-)?([0-9]+):([0-9]+):([0-9]+)$"
_MS = r"^(?:([0-9]+)-)?([0-9]+):([0-9]+[.][0-9]*|[.][0-9]+)$"

# ISO 8601 duration: years, months, weeks, days, then T and hours, minutes, seconds.
_ISO = r"^P(?:([0-9]+)Y)?(?:([0-9]+)M)?(?:([0-9]+)W)?(?:([0-9]+)D)?T?(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+[.,]?[0-9]*)S)?$"

# Seconds per ISO unit: a year is 365 days and a month 2,628,000 s (a twelfth of it).
ISO_UNIT_SECONDS = (31536000, 2628000, 604800, 86400, 3600, 60)


def _group(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i)


def _num(text: Column) -> Column:
    value = text.try_cast("bigint")
    return F.when(text.isNull() | (text == ""), F.lit(0).cast("bigint")).when(value < 10**12, value)


def clock_seconds(c: Column) -> Column:
    """Seconds from ``[d-]h:m:s``, or ``[d-]m:s.f`` with the seconds rounded.

    Rounding is half away from zero.  Any other text gives NULL.
    """
    hms = (
        _num(_group(c, _HMS, 1)) * 86400
        + _num(_group(c, _HMS, 2)) * 3600
        + _num(_group(c, _HMS, 3)) * 60
        + _num(_group(c, _HMS, 4))
    )
    ms = (
        _num(_group(c, _MS, 1)) * 86400
        + _num(_group(c, _MS, 2)) * 60
        + F.round(_group(c, _MS, 3).try_cast("double")).try_cast("bigint")
    )
    return F.when(c.rlike(_MS), ms).when(c.rlike(_HMS), hms).try_cast("bigint")


def clock_or_seconds(c: Column) -> Column:
    """A clock duration when the text holds ``:``, otherwise whole (signed) seconds."""
    return F.when(F.instr(c, ":") > 0, clock_seconds(c)).otherwise(
        F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))
    )


def iso_duration_seconds(c: Column) -> Column:
    """Seconds of an ISO 8601 duration such as ``PT3600S``, ``P1M`` or ``PT2,5S``.

    Fractional seconds are rounded half away from zero; text that is not a
    duration gives NULL.
    """
    t = F.trim(c)
    parts = [_num(_group(t, _ISO, i + 1)) * mult for i, mult in enumerate(ISO_UNIT_SECONDS)]
    secs_text = F.regexp_replace(_group(t, _ISO, 7), ",", ".")
    secs = F.coalesce(F.round(F.when(secs_text != "", secs_text).try_cast("double")).try_cast("bigint"), F.lit(0))
    total = parts[0] + parts[1] + parts[2] + parts[3] + parts[4] + parts[5] + secs
    return F.when(t.rlike(_ISO), total.try_cast("bigint"))


def iso_duration_text(seconds: Column) -> Column:
    """``PT<n>S`` for whole seconds."""
    return F.concat(F.lit("PT"), seconds.cast("string"), F.lit("S"))
