"""Counts and shares of rows meeting conditions, in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.numbers import round_ratio


def condition_rates(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column],
                    total: str = "total", shares: Mapping[str, str] | None = None,
                    digits: int = 2) -> DataFrame:
    """Per group: the row count, the count of rows meeting each condition, and shares.

    ``shares`` maps an output name to the condition whose count is divided by the total,
    rounded half away from zero on the exact ratio. A NULL condition counts as not met.
    """
    aggregates = [F.count(F.lit(1)).alias(total)]
    aggregates += [F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name)
                   for name, cond in conditions.items()]
    out = df.groupBy(*keys).agg(*aggregates)
    for share, of in (shares or {}).items():
        out = out.withColumn(share, round_ratio(F.col(of), F.col(total), digits))
    return out
