"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(day: Column) -> Column:
    """yyyymmdd of a date as a long (2010-01-31 gives 20100131)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from the date of ``earlier`` to the date of ``later``, as a long."""
    return F.datediff(later.cast("date"), earlier.cast("date")).cast("long")


def sunday_week_of_year(day: Column) -> Column:
    """Week number with weeks starting on Sunday, 0 before the year's first Sunday."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("long")
