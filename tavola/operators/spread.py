"""Dealing large tables out to enough tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 2_000_000


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as it takes for each to get about two million rows.

    Whatever is then grouped, joined or ranked by ``keys`` and further columns stays in these tasks, so the
    rows travel once and the memory of a task doesn't grow with the table. A table that the tasks running at
    once can hold is left as it is: there, counting before rows travel costs less.
    """
    spark = df.sparkSession
    tasks = -(-df.count() // TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
