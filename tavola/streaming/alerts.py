"""Alerts for orders that no courier has taken up in time, from two tables read as streams.

The clock of the alerts is the latest order time seen so far. What a micro-batch brings up to date is
kept as plain appended Parquet under the target folder:

* ``waiting``: orders that were not due yet, by the day on which they will be. When the clock moves on,
  only the days it passed are read again.
* ``alerts``: alerts raised and withdrawn. The latest entry of an order holds.
* ``clock``: the clock after each micro-batch.

A micro-batch that is run again after a stop writes the same entries again; equal ones count once.

Rows of both tables may come late, by any time and in any order: an order's lines and courier record are
kept in the stream's state for good, so the alerts end up the same however the rows arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import read_wall_clock
from tavola.session import work_dir
from tavola.streaming.streams import FILES_PER_BATCH, stream_table

PATIENCE = dt.timedelta(minutes=45)

ORDER = "order_id long, ordered_at timestamp_ntz, due_at timestamp_ntz, pickup_at timestamp_ntz, late boolean"


def order_progress(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    """When every order was placed and taken up, from rows of both tables in any order. ``times`` holds
    the times of its lines, which are normally one; the earliest readable pickup counts."""
    no_time = F.lit(None).cast("timestamp_ntz")
    placed = lines.select("order_id", "order_time", no_time.alias("pickup_at"), F.lit(False).alias("taken"))
    taken = couriers.select("order_id", no_time.alias("order_time"),
                            read_wall_clock("pickup_time").alias("pickup_at"), F.lit(True).alias("taken"))
    return placed.union(taken).groupBy("order_id").agg(
        F.collect_set("order_time").alias("times"), F.min("pickup_at").alias("pickup_at"),
        F.max("taken").alias("taken"))


def wall_clock(at: dt.datetime | None):
    """A time as a constant without a zone."""
    return F.lit(at and at.isoformat(" ")).cast("timestamp_ntz")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All entries appended to ``path`` so far, with the number of their micro-batch."""
    schema = f"{schema}, batch long, day date"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append(entries: DataFrame, path: str, batch: int, day: str) -> None:
    """Add entries to ``path``, one file for each day: a file from every task for every day would soon take
    longer to write than all else. (A stream ignores the hint to rebalance.)"""
    dated = entries.withColumns({"batch": F.lit(batch).cast("long"), "day": F.to_date(day)})
    dated.repartition("day").write.mode("append").partitionBy("batch", "day").parquet(path)


def latest_alerts(log: DataFrame) -> DataFrame:
    """The latest entry of every order in a log of alerts."""
    entry = F.struct("batch", "ordered_at", "due_at", "pickup_at", "late")
    return log.groupBy("order_id").agg(F.max(entry).alias("e")).select("order_id", "e.*")


def alert_writer(spark: SparkSession, target: str, patience: dt.timedelta):
    """A ``foreachBatch`` function that raises and withdraws alerts for the orders that changed and for
    those that fell due since the micro-batch before."""
    waiting, alerts, clocks = (f"{target}/{name}" for name in ("waiting", "alerts", "clock"))

    def update(changed: DataFrame, batch: int) -> None:
        known = read_log(spark, clocks, "clock timestamp_ntz")
        before = known.filter(F.col("batch") == batch - 1).agg(F.max("clock")).first()[0]
        due = F.array_min("times") + F.lit(patience)
        late = ~F.col("taken") | F.coalesce(F.col("pickup_at") > F.col("due_at"), F.lit(False))
        changed = changed.filter(F.size("times") > 0).withColumn("due_at", due).select(
            "order_id", F.array_min("times").alias("ordered_at"), "due_at", "pickup_at", late.alias("late"),
            "times").persist()
        try:
            latest, oldest = changed.agg(F.max(F.array_max("times")), F.min("ordered_at")).first()
            clock = max((t for t in (before, latest) if t), default=None)
            if clock:
                update_alerts(changed, batch, before or dt.datetime.min, clock, oldest)
            append(spark.range(1).select(wall_clock(clock).alias("clock")), clocks, batch, "clock")
        finally:
            changed.unpersist()

    def update_alerts(changed: DataFrame, batch: int, before: dt.datetime, clock: dt.datetime,
                      oldest: dt.datetime | None) -> None:
        # An order whose lines differ in time waits under each of them, so that its latest state is found
        # under any time at which an earlier state of it was to fall due.
        slots = changed.withColumn("slot", F.explode(F.transform(
            "times", lambda t: t + F.lit(patience)))).drop("times")
        append(slots.filter(F.col("slot") > wall_clock(clock)), waiting, batch, "slot")
        passed = read_log(spark, waiting, f"{ORDER}, slot timestamp_ntz").filter(
            (F.col("batch") < batch) & (F.col("day") >= F.to_date(wall_clock(before)))
            & (F.col("day") <= F.to_date(wall_clock(clock))) & (F.col("slot") > wall_clock(before))
            & (F.col("slot") <= wall_clock(clock)))
        last = F.max(F.struct("batch", "ordered_at", "due_at", "pickup_at", "late")).alias("e")
        fell_due = passed.groupBy("order_id", "slot").agg(last).filter("e.due_at = slot").select(
            "order_id", "e.ordered_at", "e.due_at", "e.pickup_at", "e.late").join(
            changed.select("order_id"), "order_id", "left_anti")
        judged = changed.filter(F.col("due_at") <= wall_clock(clock)).drop("times").unionByName(fell_due)
        since = min(t for t in (oldest, before, clock) if t and t > dt.datetime.min)
        raised = latest_alerts(read_log(spark, alerts, ORDER).filter(
            (F.col("batch") < batch) & (F.col("day") >= F.to_date(wall_clock(since))))).select(
            "order_id", F.struct("ordered_at", "due_at", "pickup_at", "late").alias("was"))
        now = F.struct("ordered_at", "due_at", "pickup_at", "late")
        news = judged.join(raised, "order_id", "left").filter(
            (F.col("late") & ~F.col("was").eqNullSafe(now)) | (~F.col("late") & F.col("was.late"))).drop("was")
        append(news, alerts, batch, "due_at")

    return update


def run_late_order_alerts(spark: SparkSession, source: str, target: str, patience: dt.timedelta = PATIENCE,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Bring the alerts at ``target`` up to date with both tables of ``source`` and return those that
    stand. Calling it again with the same ``target`` goes on where the last call ended or was stopped."""
    progress = order_progress(stream_table(spark, source, "customer_orders", files_per_batch),
                              stream_table(spark, source, "runner_orders", files_per_batch))
    query = (progress.writeStream.outputMode("update").foreachBatch(alert_writer(spark, target, patience))
             .option("checkpointLocation", f"{target}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return standing_alerts(spark, target)


def standing_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Alerts raised and not withdrawn so far; can be read while the stream runs."""
    return latest_alerts(read_log(spark, f"{target}/alerts", ORDER)).filter("late").select(
        "order_id", "ordered_at", "due_at", "pickup_at")


def late_order_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Orders that no courier had taken up 45 minutes after they were placed: those without a courier
    record, and those picked up later. Orders not due by the latest order time are not judged yet."""
    return run_late_order_alerts(spark, root, work_dir(spark, "late_order_alerts"))


LATE_ORDER_ALERTS_SQL = """
WITH l AS (SELECT order_id, MIN(order_time) AS ordered_at FROM customer_orders GROUP BY 1),
r AS (SELECT order_id,
             MIN(CASE WHEN regexp_full_match(pickup_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                      THEN TRY_CAST(pickup_time AS TIMESTAMP) END) AS pickup_at
      FROM runner_orders GROUP BY 1)
SELECT l.order_id, ordered_at, ordered_at + INTERVAL 45 MINUTE AS due_at, pickup_at
FROM l LEFT JOIN r ON l.order_id = r.order_id
WHERE (r.order_id IS NULL OR pickup_at > ordered_at + INTERVAL 45 MINUTE)
  AND ordered_at + INTERVAL 45 MINUTE <= (SELECT MAX(order_time) FROM customer_orders)
"""
