"""Running totals kept up to date from tables read as unbounded streams.

The input folder is watched with a file stream source of a declared schema. The rows of each micro-batch
are totalled by themselves and added to a table keyed by the group, so the stream keeps nothing in memory
from one micro-batch to the next, however many groups there are, and a late row still counts in its own
group. The micro-batch id is the batch number in the table: a micro-batch replayed after a restart is
recognised and skipped, and none is lost or counted twice.

Every ``run_*`` function takes the folder to write to; calling it again with that folder goes on
where the last call ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import delivered
from tavola.session import work_dir
from tavola.sources import SCHEMAS, read_table
from tavola.sources.outputs import KeyedTable

FILES_PER_BATCH = 64


def stream_table(spark: SparkSession, root: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A table of ``root`` read as a stream, in file order."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{root.rstrip('/')}/{name}.parquet*"))


def add_up(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Sum all columns but ``keys`` of rows that hold totals; their types stay."""
    def add(totals: DataFrame) -> DataFrame:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals.schema if f.name not in keys]
        return totals.groupBy(*keys).agg(*sums)
    return add


def run_running_totals(rows: DataFrame, total: Callable[[DataFrame], DataFrame], keys: list[str], target: str,
                       until_caught_up: bool = True, add: Callable[[DataFrame], DataFrame] | None = None):
    """Start a stream that adds the totals of its new ``rows`` to ``target/table``, with its checkpoint in
    ``target/checkpoint``. ``total`` makes one row per key of any rows, ``add`` one row per key of several
    such totals (by default, their sums). With ``until_caught_up`` it processes what is available and
    returns the final table; otherwise it returns the running query."""
    table = KeyedTable(rows.sparkSession, f"{target}/table", keys, total(rows).schema)
    add = add or add_up(keys)

    def merge(new: DataFrame, batch_id: int) -> None:
        done = table.last_batch()
        if done is None or batch_id > done:
            table.merge(batch_id, total(new), lambda current, changes: add(current.unionByName(changes)))

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", f"{target}/checkpoint")
    if not until_caught_up:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.read()


def hourly_order_volume(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.to_date("order_time").alias("order_date"),
                         F.hour("order_time").cast("long").alias("time_hour")).agg(
        F.count(F.lit(1)).alias("ordered_zzas"))


def run_hourly_order_volume(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Pizzas per order date and hour in the table at ``target``, brought up to date."""
    lines = stream_table(spark, source, "customer_orders")
    return run_running_totals(lines, hourly_order_volume, ["order_date", "time_hour"], target)


def stream_hourly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Pizzas per order date and hour, maintained from order lines read as a stream."""
    return run_hourly_order_volume(spark, root, work_dir(spark, "stream_hourly_order_volume"))


STREAM_HOURLY_ORDER_VOLUME_SQL = """
SELECT CAST(order_time AS DATE) AS order_date, hour(order_time)::BIGINT AS time_hour,
       COUNT(*) AS ordered_zzas
FROM customer_orders GROUP BY 1, 2
"""


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    return (purchases.join(menu.select("product_id", "price"), "product_id")
            .groupBy("customer_id").agg(F.sum("price").cast("decimal(22,2)").alias("total_spent"),
                                        F.count(F.lit(1)).alias("items")))


def run_customer_spend(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Spend and items per customer in the table at ``target``, brought up to date."""
    menu = read_table(spark, source, "menu")
    return run_running_totals(stream_table(spark, source, "purchases"), lambda new: customer_spend(new, menu),
                              ["customer_id"], target)


def stream_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running spend and items per customer from purchases read as a stream, priced from
    the static menu."""
    return run_customer_spend(spark, root, work_dir(spark, "stream_customer_spend"))


STREAM_CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, SUM(m.price) AS total_spent, COUNT(*) AS items
FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY 1
"""


def runner_outcomes(runner_orders: DataFrame) -> DataFrame:
    def tally(condition):
        return F.sum(F.when(condition, 1).otherwise(0)).cast("long")

    return runner_orders.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        tally(delivered("pickup_time")).alias("delivered_orders"),
        tally(F.col("pickup_time") == "null").alias("cancelled_orders"))


def run_runner_outcomes(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Outcomes per courier in the table at ``target``, brought up to date."""
    return run_running_totals(stream_table(spark, source, "runner_orders"), runner_outcomes, ["runner_id"],
                              target)


def stream_runner_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Orders handled, delivered and cancelled per courier from courier rows read as a
    stream."""
    return run_runner_outcomes(spark, root, work_dir(spark, "stream_runner_outcomes"))


STREAM_RUNNER_OUTCOMES_SQL = """
SELECT runner_id, COUNT(*) AS total_orders,
       COUNT(*) FILTER (WHERE pickup_time IS NOT NULL AND pickup_time <> 'null') AS delivered_orders,
       COUNT(*) FILTER (WHERE pickup_time = 'null') AS cancelled_orders
FROM runner_orders GROUP BY 1
"""


def order_entries(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    """Order lines and courier records as entries of one kind, which may come in any order and any time
    apart."""
    outcome = (F.when(F.col("pickup_time").isNull(), "unrecorded")
               .when(F.col("pickup_time") == "null", "cancelled").otherwise("delivered"))
    placed = lines.select("order_id", F.col("order_time").alias("ordered_at"), F.lit(1).cast("long").alias("pizzas"),
                          F.lit(None).cast("long").alias("runner_id"), F.lit("unassigned").alias("status"))
    taken = couriers.select("order_id", F.lit(None).cast("timestamp_ntz").alias("ordered_at"),
                            F.lit(0).cast("long").alias("pizzas"), "runner_id", outcome.alias("status"))
    return placed.union(taken)


def order_board(entries: DataFrame) -> DataFrame:
    """One entry per order that says what all of its entries say."""
    record = F.when(F.col("status") != "unassigned", F.struct("runner_id", "status"))
    orders = entries.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.sum("pizzas").alias("pizzas"), F.max(record).alias("record"))
    return orders.select("order_id", "ordered_at", "pizzas", "record.runner_id",
                         F.coalesce("record.status", F.lit("unassigned")).alias("status"))


def order_status(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    """Lines and courier record of every order found in either table."""
    return order_board(order_entries(lines, couriers))


def run_order_status(spark: SparkSession, source: str, target: str) -> DataFrame:
    """The status of every order in the table at ``target``, brought up to date."""
    entries = order_entries(stream_table(spark, source, "customer_orders"),
                            stream_table(spark, source, "runner_orders"))
    return run_running_totals(entries, order_board, ["order_id"], target, add=order_board)


def stream_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Live order board: when each order was placed, its pizzas, its courier and its status, from
    order lines and courier records both read as streams."""
    return run_order_status(spark, root, work_dir(spark, "stream_order_status"))


STREAM_ORDER_STATUS_SQL = """
WITH l AS (SELECT order_id, MIN(order_time) AS ordered_at, COUNT(*) AS pizzas
           FROM customer_orders GROUP BY 1)
SELECT order_id, l.ordered_at, COALESCE(l.pizzas, 0) AS pizzas, r.runner_id,
       CASE WHEN r.order_id IS NULL THEN 'unassigned' WHEN r.pickup_time IS NULL THEN 'unrecorded'
            WHEN r.pickup_time = 'null' THEN 'cancelled' ELSE 'delivered' END AS status
FROM l FULL JOIN runner_orders r USING (order_id)
"""
