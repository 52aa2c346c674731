"""Column expressions for elapsed time, deadlines and calendar parts.

Elapsed time is taken in microseconds and divided exactly, so results are
the true interval in the requested unit (not a count of unit boundaries).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tambon.functions.numeric import ratio_half_up


def ts_lit(value: str | dt.datetime) -> Column:
    """A zone-free timestamp literal, e.g. ``ts_lit('2026-07-01 00:00:00')``."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds (bigint)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def minutes_between(start: Column | str, end: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """end - start in minutes as decimal(precision, scale), rounded half up."""
    return micros_as_minutes(micros_between(start, end), precision, scale)


def micros_as_minutes(micros: Column, precision: int = 12, scale: int = 2) -> Column:
    """Microseconds as minutes in decimal(precision, scale), rounded half up once."""
    return ratio_half_up(micros, F.lit(60_000_000), scale, precision)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """end - start in hours as double."""
    return micros_between(start, end).cast("double") / 3_600_000_000.0


def add_minutes(ts: Column | str, minutes: Column | str) -> Column:
    """ts + minutes, keeping a zone-free timestamp."""
    return F.timestamp_add("MINUTE", _c(minutes), _c(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the hour, kept zone-free."""
    return F.date_trunc("hour", _c(ts)).cast("timestamp_ntz")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
