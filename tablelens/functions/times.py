"""Calendar dates in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int"))


def utc_month(time: Column) -> Column:
    """The first day of the month."""
    return F.trunc(utc_day(time), "month")


def micros_since(day: Column, time: Column) -> Column:
    """Microseconds from the start of ``day`` to ``time``."""
    return F.unix_micros(time) - F.unix_date(day).cast("long") * DAY_MICROS
