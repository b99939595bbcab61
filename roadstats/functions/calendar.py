"""Calendar expressions: week index, noon timestamps, weekday and range labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ORIGIN = dt.date(2025, 1, 1)

# Short Italian weekday names, Monday first, used as chart labels.
WEEKDAY_LABELS = ["lun", "mar", "mer", "gio", "ven", "sab", "dom"]


def monday_on_or_before(origin: dt.date) -> dt.date:
    return origin - dt.timedelta(days=origin.weekday())


def week_index(date: Column, origin: dt.date = DEFAULT_ORIGIN) -> Column:
    """Monday-based week number since ``origin``; every earlier day is week 1.

    Weeks never reset at a year end: week = greatest(1, floor(days since the
    Monday on or before origin / 7) + 1).
    """
    monday = F.lit(monday_on_or_before(origin))
    return F.greatest(F.lit(1), (F.floor(F.datediff(date, monday) / 7) + 1).cast("int"))


def iso_weekday(date: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


def noon(date: Column) -> Column:
    """The day pinned to 12:00:00, without a time zone."""
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                F.lit(12), F.lit(0), F.lit(0))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def weekday_label(day_of_week: Column) -> Column:
    """'lun' to 'dom' for 1 to 7; null for any other value."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.when(day_of_week.between(1, 7), F.get(labels, day_of_week - 1))


def week_range_label(week: Column, origin: dt.date = DEFAULT_ORIGIN) -> Column:
    """'dd/MM/yy - dd/MM/yy' for a week index, clamped to start at ``origin``."""
    monday = F.lit(monday_on_or_before(origin))
    start = F.greatest(F.lit(origin), F.date_add(monday, 7 * (week - 1)))
    end = F.date_add(monday, 7 * week - 1)
    return F.concat_ws(" - ", F.date_format(start, "dd/MM/yy"), F.date_format(end, "dd/MM/yy"))
