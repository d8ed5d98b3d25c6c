"""Exact rounding of ratios.

Rounding a double quotient such as 1.005 depends on its binary form; these reports instead
round the exact ratio of two integers half away from zero, with integer arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` decimals, as double.

    Both inputs are integral and the denominator positive; NULL when either is NULL or the
    denominator is 0. ``(2|n|·10^k + d) div 2d`` is the rounded magnitude in units of 10^-k.
    """
    scale = 10 ** digits
    num = numerator.cast("long")
    den = denominator.cast("long")
    twice = den * 2
    magnitude = F.abs(num) * (2 * scale) + den
    units = (magnitude - F.pmod(magnitude, twice)) / twice
    signed = F.when(num < 0, -units).otherwise(units)
    return F.when(den > 0, signed / F.lit(float(scale)))
