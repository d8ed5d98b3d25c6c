"""Loyalty points: amount times a rate times the first multiplier whose condition holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def points_expression(amount: Column, rate: int,
                      multipliers: Sequence[tuple[Column, int]] = ()) -> Column:
    """Per-row points: ``amount * rate * m`` with ``m`` from the first true condition, else 1."""
    factor = F.lit(1)
    for condition, m in reversed(list(multipliers)):
        factor = F.when(condition, F.lit(m)).otherwise(factor)
    return amount * F.lit(rate) * factor


def score_points(df: DataFrame, keys: Sequence[str], amount: Column, rate: int,
                 multipliers: Sequence[tuple[Column, int]] = (),
                 name: str = "total_points") -> DataFrame:
    """Sum of per-row points per group; bonuses never stack, the first match wins."""
    points = points_expression(amount, rate, multipliers)
    return df.groupBy(*keys).agg(F.sum(points).cast("decimal(38,2)").alias(name))
