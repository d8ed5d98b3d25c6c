"""Ranking operators: top rows per group, most frequent keys, ranks on a subset of rows, and
gap-free global row numbers.

Top rows come from a window whose partial form drops rows that can't place before the shuffle, so a
customer or product holding a large share of rows never lands in one task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_METHODS = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}


def top_per_group(df: DataFrame, keys: Sequence[str], order: str, n: int = 1,
                  method: str = "rank", descending: bool = False,
                  small_groups: bool = False) -> DataFrame:
    """Rows ranked within the top ``n`` of their group by ``order``.

    ``method`` is ``rank`` (ties share a place, gaps follow), ``dense_rank`` or
    ``row_number``. With ``n == 1`` and a tie-keeping method every row holding the group's
    extreme value is returned; rows with a NULL ``order`` value never qualify then.

    Spark drops rows that can't place before it deals them out by group, so a group of any
    size costs little. Pass ``small_groups`` to let rows with a NULL ``order`` take part.
    """
    if method not in _METHODS:
        raise ValueError(f"unknown ranking method {method!r}")
    keys = list(keys)
    if n == 1 and method in ("rank", "dense_rank") and not small_groups:
        df = df.filter(F.col(order).isNotNull())
    ordering = F.col(order).desc() if descending else F.col(order).asc()
    window = Window.partitionBy(*keys).orderBy(ordering)
    place = "__place"
    return (df.withColumn(place, _METHODS[method]().over(window))
              .filter(F.col(place) <= n).drop(place))


def most_frequent(df: DataFrame, keys: Sequence[str], k: int = 1,
                  count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent key combinations with their row counts.

    Ties on the count go to the smallest key, so the answer is deterministic. Counting is a
    partial aggregation; the top-k runs as a bounded ``TakeOrderedAndProject``.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), *[F.col(c).asc() for c in keys]).limit(k)


def rank_where(df: DataFrame, condition: Column, keys: Sequence[str], order: str,
               name: str = "ranking") -> DataFrame:
    """Dense rank of ``order`` within ``keys`` among rows meeting ``condition``; NULL elsewhere.

    Rows without a value in ``keys`` or ``order`` get no rank. Every row travels once, to the task of its
    key, and not at all where ``df`` is dealt out by key already.
    """
    keys = list(keys)
    flag = "__qualifies"
    tagged = df.withColumn(flag, F.coalesce(condition, F.lit(False)))
    place = F.dense_rank().over(Window.partitionBy(*keys, flag).orderBy(order)).cast("long")
    ranked = F.col(flag)
    for column in [*keys, order]:
        ranked = ranked & F.col(column).isNotNull()
    return tagged.withColumn(name, F.when(ranked, place)).drop(flag)


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "rn",
                partitions: int | None = None) -> DataFrame:
    """Gap-free row numbers 1..n in ``order`` (ascending, NULLs first), without one partition.

    Rows are range-partitioned and sorted on the order plus a unique tie-breaker, so even a
    key shared by a third of the rows is spread over several tasks. The sorted partitions are
    checkpointed, which fixes their contents for the two uses that follow: a count per
    partition (one small row each) whose running totals give offsets, and the final numbers
    ``offset + position in partition``. The offset table has one row per partition and is
    broadcast.
    """
    from tavola.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    tie, part, pos = "__tie", "__part", "__pos"
    ordering = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    ordering.append(F.col(tie).asc())
    # Without an explicit count, adaptive execution may merge neighbouring ranges; merged
    # partitions stay contiguous and in order, so the numbering is unaffected.
    spread = [partitions] if partitions else []
    staged = (df.withColumn(tie, F.monotonically_increasing_id())
                .repartitionByRange(*spread, *ordering)
                .sortWithinPartitions(*ordering)
                .withColumn(part, F.spark_partition_id())
                .withColumn(pos, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = staged.groupBy(part).agg(F.count(F.lit(1)).alias("__n"),
                                     F.min(pos).alias("__first"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    numbered = staged.join(F.broadcast(offsets.select(part, "__first", "__offset")), part)
    value = (F.col("__offset") + (F.col(pos) - F.col("__first")) + 1).cast("long")
    return numbered.withColumn(name, value).drop(tie, part, pos, "__first", "__offset")
