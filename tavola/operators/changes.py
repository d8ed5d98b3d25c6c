"""Days on which the level of a daily series shifted."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

LEAST_DAYS = 7


def level_periods(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Cut a series into periods of at least ``least`` values, each with a level of its own.

    Returns the first index of every period. The cut has the smallest sum of squared deviations from
    the period means plus a penalty per period, ``3 ln(n)`` times half the mean squared step from one
    value to the next. Equal costs go to fewer periods, then to earlier shifts. With fewer than two
    times ``least`` values there is one period. Takes time and memory in proportion to n squared.
    """
    n = len(values)
    if n < 2 * least:
        return [0] if n else []
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values**2)])
    # Best way to cut everything from i on: its cost, its periods, and where its second period starts.
    cost, periods, then = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        equal = ends[total <= total.min() + 1e-9 * (1 + squares[n])]
        then[i] = min(equal, key=lambda end: (periods[end], end))
        cost[i], periods[i] = total[then[i] - i - least], periods[then[i]] + 1
    starts = [0]
    while then[starts[-1]] < n:
        starts.append(int(then[starts[-1]]))
    return starts


def period_table(days: pd.Series, units: pd.Series, first: dt.date, last: dt.date) -> pd.DataFrame:
    """Periods of a daily series from ``first`` to ``last``; days not given count as 0."""
    values = np.zeros((last - first).days + 1)
    np.add.at(values, [(day - first).days for day in days], units)
    starts = level_periods(values)
    ends = [*starts[1:], len(values)]
    return pd.DataFrame({
        "period_start": [first + dt.timedelta(days=a) for a in starts],
        "period_end": [first + dt.timedelta(days=b - 1) for b in ends],
        "mean_units": [values[a:b].mean() for a, b in zip(starts, ends)]})
