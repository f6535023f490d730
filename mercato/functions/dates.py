"""Calendar keys and time arithmetic on ``TIMESTAMP_NTZ`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default span of the calendar dimension, both ends included.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2020, 1, 1)


def yyyymmdd(d: Column) -> Column:
    """Integer ``yyyyMMdd`` of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key(ts: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Calendar key of a timestamp's date, NULL outside the calendar or for NULL input.

    Equivalent to looking the date up in the calendar dimension, but computed in
    place: a range test replaces a join per role-playing date column.
    """
    d = F.to_date(ts)
    return F.when(d.between(F.lit(start), F.lit(end)), yyyymmdd(d)).cast("int")


def key_to_date(key: Column) -> Column:
    """The date of a ``yyyyMMdd`` key."""
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int"))


def key_year(key: Column) -> Column:
    return (key / 10000).cast("int")


def key_month(key: Column) -> Column:
    return ((key / 100) % 100).cast("int")


def month_name(month_number: Column) -> Column:
    """English month name of a month number."""
    return F.date_format(F.make_date(F.lit(2000), month_number, F.lit(1)), "MMMM")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ``, independent of time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), ts)
