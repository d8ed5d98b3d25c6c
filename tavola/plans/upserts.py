"""Keyed merges of arriving batches into maintained tables.

Each batch is merged into the parts of the table that hold its keys (see
``tavola.sources.outputs.KeyedTable``), and the input files and rows it covered are recorded with
it. So every input row is applied exactly once, also when a run was stopped or when a new file's
name sorts before those already merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.plans.cleaning import clean_courier_rows
from tavola.plans.insights import monthly_revenue
from tavola.session import work_dir
from tavola.sources import read_table
from tavola.sources.batches import read_batch, table_batches
from tavola.sources.outputs import KeyedTable, replace_rows

DELIVERIES = ("order_id long, runner_id long, pickup_at timestamp_ntz, distance_km double, "
              "duration_min double, delivered boolean")
MONTHLY_REVENUE = "month date, product_id long, items long, revenue decimal(22,2)"

merge_deliveries = replace_rows(["order_id"])


def latest_per_key(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last record (in arrival order) of each key within one batch."""
    record = F.struct(*[F.col(c) for c in columns])
    arrival = F.struct("__file", "__row")
    return rows.groupBy(key).agg(F.max_by(record, arrival).alias("r")).select("r.*")


def run_upsert_deliveries(spark: SparkSession, source: str, target: str,
                          batches: int = 4) -> DataFrame:
    """Merge the courier rows not merged yet into the delivery table at ``target``. Within one
    run the later row in file order wins, and rows of a later run win over earlier ones."""
    table = KeyedTable(spark, target, ["order_id"], DELIVERIES)
    last = table.last_batch()
    todo = table_batches(spark, source, "runner_orders", batches, table.applied())
    for number, batch in enumerate(todo, 0 if last is None else last + 1):
        records = clean_courier_rows(read_batch(spark, batch))
        latest = latest_per_key(records, "order_id", table.schema.names)
        table.merge(number, latest, merge_deliveries, batch.applied)
    return table.read()


def upsert_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The delivery table after merging every batch of courier rows from ``root``."""
    return run_upsert_deliveries(spark, root, work_dir(spark, "upsert_deliveries"))


UPSERT_DELIVERIES_SQL = """
SELECT order_id, runner_id,
  CASE WHEN regexp_matches(pickup_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
       THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_at,
  TRY_CAST(NULLIF(regexp_extract(distance, '([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS distance_km,
  TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS duration_min,
  COALESCE(pickup_time IS NOT NULL AND pickup_time <> 'null', FALSE) AS delivered
FROM runner_orders
"""


def merge_revenue(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's monthly counts and amounts to the table; new pairs are inserted."""
    return current.unionByName(batch).groupBy("month", "product_id").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def run_upsert_monthly_revenue(spark: SparkSession, source: str, target: str,
                               batches: int = 4) -> DataFrame:
    """Merge the purchases not merged yet into the monthly revenue table at ``target``; late
    rows update the month of their own order date."""
    table = KeyedTable(spark, target, ["month", "product_id"], MONTHLY_REVENUE)
    menu, last = read_table(spark, source, "menu"), table.last_batch()
    todo = table_batches(spark, source, "purchases", batches, table.applied())
    for number, batch in enumerate(todo, 0 if last is None else last + 1):
        rows = read_batch(spark, batch).select("customer_id", "order_date", "product_id")
        table.merge(number, monthly_revenue(rows, menu), merge_revenue, batch.applied)
    return table.read()


def upsert_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue table after merging every batch of purchases from ``root``."""
    return run_upsert_monthly_revenue(spark, root, work_dir(spark, "upsert_monthly_revenue"))


UPSERT_MONTHLY_REVENUE_SQL = """
SELECT date_trunc('month', p.order_date)::DATE AS month, p.product_id,
       COUNT(*) AS items, SUM(m.price) AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY 1, 2
"""
