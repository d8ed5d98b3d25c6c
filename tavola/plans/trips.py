"""Courier trips in time: deliveries that overlap, and the way from order to door by drop-off scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import delivered, first_number, read_wall_clock
from tavola.session import work_dir
from tavola.sources import query, read_table
from tavola.sources.outputs import ReportRun


def trips(runner_orders: DataFrame) -> DataFrame:
    """Deliveries with a readable pickup time and a duration above 0, as the time from ``pickup_at``
    (included) to ``back_at`` (excluded)."""
    minutes = first_number("duration", "decimal(12,4)")
    return runner_orders.select(
        "order_id", "runner_id", read_wall_clock("pickup_time").alias("pickup_at"),
        minutes.alias("minutes")).filter("pickup_at IS NOT NULL AND minutes > 0").select(
        "order_id", "runner_id", "pickup_at",
        (F.col("pickup_at") + F.make_dt_interval(secs=F.col("minutes") * 60)).alias("back_at"))


def earlier_marks(marks: DataFrame, key: str) -> DataFrame:
    """For every start, how many trips of the same ``key`` had ended by then; for every end, how many had
    started before it.

    ``marks`` holds ``at`` and ``is_start``. Counting runs within each hour and adds what the hours
    before hold, so that the window of a busy key is cut into hours.
    """
    hour = F.date_trunc("hour", F.col("at"))
    marks = marks.withColumn("hour", hour)
    starts, ends = F.count_if("is_start"), F.count_if(~F.col("is_start"))
    before = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy(key, "hour").agg(starts.alias("starts"), ends.alias("ends")).select(
        key, "hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("starts", "ends")])
    # At the same moment ends come first: a trip that starts as another ends doesn't overlap with it.
    so_far = Window.partitionBy(key, "hour").orderBy("at", "is_start")
    counted = marks.withColumns({"started": starts.over(so_far), "ended": ends.over(so_far)})
    return counted.join(hours, [key, "hour"]).withColumn(
        "earlier", F.when(F.col("is_start"), F.col("ends") + F.col("ended"))
        .otherwise(F.col("starts") + F.col("started"))).drop("hour", "starts", "ends", "started", "ended")


@query("runner_orders")
def courier_double_bookings(runner_orders: DataFrame) -> DataFrame:
    """Deliveries that overlap with others of the same courier, with the number of these.

    No pairs are built: a delivery overlaps with all that started before its end, less those that had
    ended by its start and itself. Rows without a courier overlap with nothing; equal rows overlap.
    """
    ends = F.array(F.struct(F.col("pickup_at").alias("at"), F.lit(True).alias("is_start")),
                   F.struct(F.col("back_at").alias("at"), F.lit(False).alias("is_start")))
    columns = ["order_id", "runner_id", "pickup_at", "back_at"]
    marks = trips(runner_orders).filter("runner_id IS NOT NULL").select(*columns, F.inline(ends))
    signed = F.when(F.col("is_start"), -F.col("earlier")).otherwise(F.col("earlier"))
    trip = earlier_marks(marks, "runner_id").groupBy(*columns).agg(
        F.sum(signed).alias("met"), F.count_if("is_start").alias("copies"))
    return trip.withColumn("overlaps", F.expr("met div copies - 1")).filter("overlaps > 0").select(
        *columns, "overlaps", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


COURIER_DOUBLE_BOOKINGS_SQL = """
WITH t AS (
  SELECT row_number() OVER () AS i, order_id, runner_id, TRY_CAST(pickup_time AS TIMESTAMP) AS s,
         TRY_CAST(NULLIF(regexp_extract(duration, '[0-9]+([.][0-9]+)?'), '') AS DOUBLE) AS m
  FROM runner_orders
  WHERE regexp_full_match(pickup_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')),
d AS (SELECT *, s + to_microseconds((m * 60000000)::BIGINT) AS e FROM t WHERE m > 0 AND s IS NOT NULL)
SELECT a.order_id, a.runner_id, a.s AS pickup_at, a.e AS back_at, COUNT(*) AS overlaps
FROM d a JOIN d b ON a.runner_id = b.runner_id AND a.s < b.e AND b.s < a.e AND a.i <> b.i
GROUP BY a.i, 1, 2, 3, 4
"""


def matched_scans(customer_orders: DataFrame, runner_orders: DataFrame, dropoffs: DataFrame) -> DataFrame:
    """Every drop-off scan and every delivered order without one, with times from order to door.

    ``reason`` says why a row can't be measured, else it is NULL: no lines, no courier record, no
    readable pickup time, a scan before pickup, or a delivered order that nobody scanned.
    """
    placed = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("ordered_at"))
    couriers = runner_orders.select(
        "order_id", "runner_id", read_wall_clock("pickup_time").alias("pickup_at"),
        first_number("duration").alias("recorded_min"), delivered("pickup_time").alias("delivered"),
        F.lit(True).alias("recorded"))
    scans = dropoffs.select("order_id", "dropped_at", F.lit(True).alias("scanned"))
    rows = scans.join(couriers, "order_id", "full").filter("scanned OR delivered").join(
        placed, "order_id", "left")
    reason = (F.when(F.col("scanned").isNull(), "not scanned").when(F.col("ordered_at").isNull(), "no lines")
              .when(F.col("recorded").isNull(), "no courier record")
              .when(F.col("pickup_at").isNull(), "no pickup time")
              .when(F.col("dropped_at").isNull(), "no scan time")
              .when(F.col("pickup_at") > F.col("dropped_at"), "scanned before pickup"))

    def minutes(start: str):
        return F.timestamp_diff("MICROSECOND", F.col(start), F.col("dropped_at")) / F.lit(60e6)

    return rows.select(
        "order_id", "runner_id", "ordered_at", "pickup_at", "dropped_at",
        minutes("ordered_at").alias("door_min"), minutes("pickup_at").alias("drive_min"), "recorded_min",
        (minutes("pickup_at") - F.col("recorded_min")).alias("deviation_min"), reason.alias("reason"))


def run_delivery_time_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the delivery times, the scans and orders set aside with a reason, and deliveries and mean
    deviation from the written minutes per courier, as one committed run under ``target``; return the
    delivery times."""
    run = ReportRun(spark, target)
    tables = [read_table(spark, source, t) for t in ("customer_orders", "runner_orders", "dropoffs")]
    run.write(matched_scans(*tables), "scans")
    scans = run.read("scans")
    run.write(scans.filter("reason IS NULL").drop("reason"), "delivery_times")
    run.write(scans.filter("reason IS NOT NULL"), "set_aside")
    times = run.read("delivery_times")
    run.write(times.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg("deviation_min").alias("mean_deviation_min")),
        "deviation_by_courier")
    run.commit()
    return times


def delivery_time_job(spark: SparkSession, root: str) -> DataFrame:
    """The delivery-time report over ``root``; returns the delivery times."""
    return run_delivery_time_report(spark, root, work_dir(spark, "delivery_time_job"))


DELIVERY_TIME_JOB_SQL = """
WITH l AS (SELECT order_id, MIN(order_time) AS o FROM customer_orders GROUP BY 1),
r AS (SELECT order_id, runner_id, TRY_CAST(pickup_time AS TIMESTAMP) AS p,
             NULLIF(regexp_extract(duration, '[0-9]+([.][0-9]+)?'), '')::DOUBLE AS m
      FROM runner_orders
      WHERE regexp_full_match(pickup_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}'))
SELECT order_id, runner_id, o AS ordered_at, p AS pickup_at, dropped_at,
       date_diff('microsecond', o, dropped_at) / 60e6 AS door_min,
       date_diff('microsecond', p, dropped_at) / 60e6 AS drive_min, m AS recorded_min,
       date_diff('microsecond', p, dropped_at) / 60e6 - m AS deviation_min
FROM dropoffs JOIN l USING (order_id) JOIN r USING (order_id) WHERE p <= dropped_at
"""
