"""Volumes per period of time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.periods import anchored_week, monday_week, month_start


def period_expression(time: str, period: str, anchor: dt.date | None = None):
    column = F.col(time)
    if period == "hour":
        return F.hour(column).cast("long")
    if period == "weekday":
        return F.dayname(column)
    if period == "date":
        return F.to_date(column)
    if period == "week":
        return monday_week(column)
    if period == "month":
        return month_start(column)
    if period == "anchored_week":
        if anchor is None:
            raise ValueError("anchored_week needs an anchor date")
        return anchored_week(column, anchor)
    raise ValueError(f"unknown period {period!r}")


def count_by_period(df: DataFrame, time: str, period: str, name: str = "period",
                    count_name: str = "count", anchor: dt.date | None = None,
                    distinct: str | None = None) -> DataFrame:
    """Rows (or distinct values of ``distinct``) per hour, weekday, date, week or month.

    ``week`` starts on Monday; ``anchored_week`` uses seven-day periods through ``anchor``.
    Periods without rows are absent.
    """
    counted = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return (df.groupBy(period_expression(time, period, anchor).alias(name))
              .agg(counted.cast("long").alias(count_name)))
