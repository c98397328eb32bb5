"""Calendar expressions on ``date`` and ``timestamp_ntz`` columns.

None of them depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A zone-free timestamp literal, e.g. ``ts_literal("2024-01-01 00:00:00")``."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | _dt.date) -> Column:
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def date_key(c: Column | str) -> Column:
    """Integer day key yyyymmdd, e.g. 20240229."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(c), "month")


def epoch_seconds(d: Column | str) -> Column:
    """Seconds from 1970-01-01 to midnight UTC of the day, as bigint."""
    return F.unix_date(F.to_date(d)).cast("long") * F.lit(86400)


def iso_day_of_week(d: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    return F.weekday(d).isin(5, 6)


def day_name(d: Column | str) -> Column:
    """Three-letter English day name, e.g. Thu."""
    return F.date_format(d, "EEE")


def month_name(d: Column | str) -> Column:
    """Three-letter English month name, e.g. Feb."""
    return F.date_format(d, "MMM")


def truncate_to_hour(c: Column | str) -> Column:
    """Zero minutes, seconds and microseconds of a zone-free timestamp."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (bigint)."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def whole_years_between(born: Column, day: Column) -> Column:
    """Completed years from the day ``born`` to the day ``day``."""
    before_birthday = (F.month(day) < F.month(born)) | (
        (F.month(day) == F.month(born)) & (F.dayofmonth(day) < F.dayofmonth(born)))
    return (F.year(day) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")
