"""Calendar column expressions used by the date dimensions and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month names are English and blank-padded on the right to nine
# characters, the width of the longest name ("Wednesday", "September").
NAME_WIDTH = 9


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an int, e.g. 2024-03-05 -> 20240305."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ")


def month_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ")


def iso_day_of_week(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    return iso_day_of_week(d) >= 6


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later`` (dates of timestamps)."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("int")


def date_series(start: Column, end: Column) -> Column:
    """Array of every date from ``start`` to ``end``, both included."""
    return F.sequence(F.to_date(start), F.to_date(end), F.expr("INTERVAL 1 DAY"))
