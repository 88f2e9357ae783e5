"""Calendar attributes of a date, as column expressions.

Two weekday numberings exist in the warehouse and must not be mixed: the date
dimension numbers Monday 0 to Sunday 6, while the weekday report numbers
Sunday 1 to Saturday 7.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer key yyyymmdd of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_monday0(d: Column) -> Column:
    """Monday = 0 ... Sunday = 6, as the date dimension stores it."""
    return F.weekday(d).cast("int")


def weekday_sunday1(d: Column) -> Column:
    """Sunday = 1 ... Saturday = 7, as the weekday report numbers days."""
    return F.dayofweek(d).cast("int")


def day_name(d: Column) -> Column:
    """English full day name, e.g. 'Monday'."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """English full month name, e.g. 'January'."""
    return F.date_format(d, "MMMM")


def quarter_label(d: Column) -> Column:
    """'Q1' ... 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(d) >= 5


def is_month_end(d: Column) -> Column:
    """Last day of its month."""
    return d == F.last_day(d)


def month_start(d: Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(d, "month")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def in_year(d: Column, year: int | None) -> Column:
    """Dates of one calendar year, as a range so the scan can prune row groups."""
    if year is None:
        return F.lit(True)
    return d.between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def in_quarter(d: Column, quarter: str, year: int | None) -> Column:
    """Dates of one quarter ('Q1'..'Q4'); of every year when ``year`` is None."""
    q = int(quarter.strip().upper().lstrip("Q"))
    if year is None:
        return F.quarter(d) == q
    first = dt.date(year, 3 * q - 2, 1)
    last = (dt.date(year + 1, 1, 1) if q == 4 else dt.date(year, 3 * q + 1, 1)) - dt.timedelta(days=1)
    return d.between(F.lit(first), F.lit(last))
