"""Parsing of the log's text dates and clock times, independent of time zone.

``action_time`` is a plain local clock time ``yyyy-MM-dd HH:mm:ss`` and
``date`` a ``yyyy-MM-dd`` filing day.  Seconds are computed from the calendar
day number and the clock fields, so no session time zone or daylight-saving
rule can shift a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def valid_date(c: str | Column) -> Column:
    """True when ``c`` is a real calendar day written ``yyyy-MM-dd``."""
    c = _col(c)
    return F.coalesce(
        c.rlike(_DATE_SHAPE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def valid_time(c: str | Column) -> Column:
    """True when ``c`` is a real clock time written ``yyyy-MM-dd HH:mm:ss``."""
    c = _col(c)
    shape = c.rlike(_TIME_SHAPE)
    fields_ok = (
        F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
        & (_field(c, 12, 2) < 24)
        & (_field(c, 15, 2) < 60)
        & (_field(c, 18, 2) < 60)
    )
    return F.coalesce(F.when(shape, fields_ok), F.lit(False))


def day_of(c: str | Column) -> Column:
    """The date part of a valid clock time, as a DATE; null when invalid."""
    c = _col(c)
    return F.when(valid_time(c), F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def clock_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a plain clock time; null when invalid."""
    c = _col(c)
    days = F.unix_date(F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd")).cast("long")
    secs = (
        days * F.lit(86400)
        + _field(c, 12, 2) * F.lit(3600)
        + _field(c, 15, 2) * F.lit(60)
        + _field(c, 18, 2)
    )
    return F.when(valid_time(c), secs)


def _floor_div(value: Column, unit: int) -> Column:
    """Whole units in a long, rounded down; exact for every long."""
    return F.call_function("div", value, F.lit(unit)) - F.when(value % unit < 0, 1).otherwise(0)


def epoch_ms_day(ts_ms: str | Column) -> Column:
    """UTC calendar day ``yyyy-MM-dd`` of epoch milliseconds, zone-free; null beyond the days a date can hold."""
    return F.date_from_unix_date(_floor_div(_col(ts_ms), 86_400_000).try_cast("int")).cast("string")


def epoch_ms_hour_start(ts_ms: str | Column) -> Column:
    """The whole UTC hour an epoch-millisecond instant falls in, as a timestamp; null beyond the range of one."""
    hour = _floor_div(_col(ts_ms), 3_600_000)
    return F.when(F.abs(hour) < (1 << 63) // 3_600_000_000, F.timestamp_seconds(hour * 3600))
