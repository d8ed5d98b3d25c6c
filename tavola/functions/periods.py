"""Calendar periods and elapsed time, free of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def monday_week(d: Column) -> Column:
    """The Monday on or before a date (or timestamp)."""
    return F.trunc(F.to_date(d), "week")


def anchored_week(d: Column, anchor: dt.date) -> Column:
    """Start of the seven-day period containing ``d``, periods starting on ``anchor``.

    The latest date on or before ``d`` whose day distance from the anchor is a multiple of 7.
    """
    day = F.to_date(d)
    offset = F.pmod(F.datediff(day, F.lit(anchor)), F.lit(7))
    return F.date_sub(day, offset)


def month_start(d: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.to_date(d), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` for wall-clock (``timestamp_ntz``) values."""
    return (end - start).cast("long")
