"""Date helpers for trends and refresh schedules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_period(date: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(date, "yyyy-MM")


def months_before(date: Column, months: int) -> Column:
    """``date`` minus whole calendar months, the day clamped to month end."""
    return F.add_months(date, -months)


def refresh_display(date: Column) -> Column:
    """Date as 'dd-MMM-yyyy' with English month abbreviations."""
    return F.date_format(date, "dd-MMM-yyyy")


def next_refresh_date(date: Column) -> Column:
    """The next 1st or 15th strictly after ``date``."""
    month_start = F.trunc(date, "month")
    return F.when(F.dayofmonth(date) < 15, F.date_add(month_start, 14)).otherwise(
        F.add_months(month_start, 1))
