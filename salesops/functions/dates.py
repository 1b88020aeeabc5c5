"""Calendar expressions over zone-less UTC timestamps and dates.

The tables hold UTC wall-clock time as `timestamp_ntz`, so these expressions never depend on the
session time zone: dates come from casts and `trunc`, never from `date_trunc`, which returns a
zoned timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesops.config import DEFAULT_AS_OF


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC timestamp (a date passes through)."""
    return col(ts).cast("date")


def midnight(d: Column | str) -> Column:
    """A date as the timestamp of its midnight."""
    return col(d).cast("timestamp_ntz")


def monday_week(d: Column | str) -> Column:
    """The Monday on or before a date or timestamp; a Monday is its own week start."""
    return F.trunc(utc_date(d), "week")


def sunday_week(d: Column | str) -> Column:
    """The Sunday on or before a date or timestamp."""
    day = utc_date(d)
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(utc_date(d), "month")


def hour_start(ts: Column | str) -> Column:
    """A timestamp truncated to its clock hour, staying zone-less."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed calendar days from `start` to `end`, as a long; null if either is null."""
    return F.datediff(utc_date(end), utc_date(start)).cast("long")


def add_days(d: Column | str, days: int) -> Column:
    return F.date_add(utc_date(d), int(days))


def resolve_as_of(as_of: dt.datetime | dt.date | str | None) -> dt.datetime:
    """The run time as a naive UTC datetime; 'now' reads the clock, once, here."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        if as_of == "now":
            return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of
    return dt.datetime(as_of.year, as_of.month, as_of.day)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal (PySpark turns a bare datetime into a zoned one)."""
    v = resolve_as_of(value)
    return F.lit(v.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    v = dt.date.fromisoformat(value) if isinstance(value, str) else value
    if isinstance(v, dt.datetime):
        v = v.date()
    return F.lit(v.isoformat()).cast("date")


def trailing_weeks_cutoff(as_of: dt.datetime, weeks: int) -> dt.date:
    """First Monday-week start kept by a look-back of `weeks` from the Sunday week of `as_of`.

    A lead is kept when the Monday on or before its creation day is on or after S - 7 * weeks,
    where S is the Sunday on or before `as_of`. Week starts are Mondays, so the bound becomes the
    first Monday on or after S - 7 * weeks, which is S - 7 * weeks + 1; the creation day itself
    can then be compared with it directly, and that comparison is pushed into the Parquet scan.
    """
    day = as_of.date()
    sunday = day - dt.timedelta(days=(day.weekday() + 1) % 7)
    return sunday - dt.timedelta(days=7 * weeks - 1)
