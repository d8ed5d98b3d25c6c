"""Seconds between a start event and an end event that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.periods import seconds_between


def elapsed_between(starts: DataFrame, ends: DataFrame, key: str, start: str, end: str,
                    per_key: bool = False, name: str = "seconds") -> DataFrame:
    """Join starts to ends on ``key`` and add whole seconds from ``start`` to ``end``.

    At line grain every start row is kept (an order of n lines yields n values). With
    ``per_key`` starts are first reduced to the earliest start per key, so each key yields
    one value. Both times are wall-clock ``timestamp_ntz`` values.
    """
    if per_key:
        starts = starts.groupBy(key).agg(F.min(start).alias(start))
    joined = starts.join(ends, key)
    return joined.withColumn(name, seconds_between(F.col(start), F.col(end)))
