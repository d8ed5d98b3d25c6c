"""Events placed relative to a per-key milestone date (an as-of style lookup)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators.ranking import top_per_group


def around_milestone(events: DataFrame, milestones: DataFrame, key: str, time: str, at: str,
                     side: str, nearest: bool = False) -> DataFrame:
    """Events of keys that have a milestone, on one side of it.

    ``side='before'`` keeps events with ``time < at``; ``side='on_or_after'`` keeps
    ``time >= at``. With ``nearest`` only the events on the closest such time per key are
    kept (the latest before, the earliest on or after), ties included. Keys without a
    milestone are dropped. The join is an equi-join on ``key`` with the inequality as a
    residual condition.
    """
    if side == "before":
        condition = F.col(time) < F.col(at)
    elif side == "on_or_after":
        condition = F.col(time) >= F.col(at)
    else:
        raise ValueError(f"unknown side {side!r}")
    placed = events.join(milestones.select(key, at), key).filter(condition)
    if nearest:
        placed = top_per_group(placed, [key], time, descending=(side == "before"))
    return placed
