"""Timestamps: epoch seconds, ISO text and naive UTC values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


# First second of year 1 and last second of year 9999.
EPOCH_RANGE = (-62135596800, 253402300799)


def from_epoch(seconds: Column) -> Column:
    """Naive UTC timestamp from epoch seconds, independent of the session zone; NULL outside years 1 to 9999."""
    low, high = (F.lit(x).cast("bigint") for x in EPOCH_RANGE)
    whole = seconds.try_cast("bigint")
    return F.when(whole.between(low, high), F.timestamp_add("SECOND", F.least(F.greatest(whole, low), high), _epoch()))


def to_epoch(ts: Column) -> Column:
    """Epoch seconds of a naive UTC timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), ts)


def epoch_text(text: Column) -> Column:
    """Timestamp from text holding whole epoch seconds; NULL otherwise."""
    return F.when(text.rlike(INT_TEXT), from_epoch(F.trim(text).try_cast("bigint")))


def epoch_or_iso_z(text: Column) -> Column:
    """Timestamp from epoch seconds or ``YYYY-MM-DDTHH:MM:SSZ`` text; NULL otherwise."""
    iso = F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
    return F.when(text.rlike(INT_TEXT), epoch_text(text)).when(text.rlike(ISO_Z), iso)


def iso_utc(text: Column) -> Column:
    """Naive UTC timestamp, whole seconds, from ISO 8601 text.

    An offset or ``Z`` is honoured and text without one is taken as UTC; the
    compact form ``20100101T100102Z`` is accepted too.  Needs a UTC session.
    """
    t = F.trim(text)
    compact = F.regexp_replace(
        t, r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})", "$1-$2-$3T$4:$5:$6"
    )
    aware = compact.try_cast("timestamp")
    naive = F.when(compact.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), aware.cast("timestamp_ntz")).otherwise(
        compact.try_cast("timestamp_ntz")
    )
    return F.date_trunc("second", naive).cast("timestamp_ntz")


def iso_z_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` text of a naive UTC timestamp."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def month_start(year: Column, month: Column) -> Column:
    """First instant of a month, NULL when year and month do not form one."""
    return F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
