"""Zone-free calendar and clock expressions over wall-clock trip times.

Trip times are ``timestamp_ntz``: no session time zone or daylight rule ever
applies to them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar import rules


def duration_seconds(start: Column, end: Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``, each truncated to the second.

    ``unix_timestamp`` over ``timestamp_ntz`` floors to the second and ignores
    the session zone, so 01:59:59.9 to 03:00:00.1 is 3601 on any day.
    """
    return (F.unix_timestamp(end) - F.unix_timestamp(start)).cast("bigint")


def calendar_day(ts: Column) -> Column:
    return ts.cast("date")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def date_sk(day: Column) -> Column:
    """The day as a yyyymmdd integer."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def year_month_key(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def day_of_week_iso(day: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("int")


def day_of_week_name(day: Column) -> Column:
    """Three-letter English day name, 'Mon' to 'Sun'."""
    return F.dayname(day)


def time_slot(hour: Column) -> Column:
    expr = None
    for first, last, label in rules.TIME_SLOTS:
        cond = hour.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rules.MADRUGADA)


def day_night_band(hour: Column) -> Column:
    first, last = rules.DAY_BAND_HOURS
    return F.when(hour.between(first, last), rules.DAY_BAND).otherwise(rules.NIGHT_BAND)
