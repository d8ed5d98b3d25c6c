"""Cleaning and validated loading of the raw tables.

Raw text columns are always kept beside their parsed values, so reports that depend on
the exact raw spelling (the original reports do) can still be answered from cleaned data.
Rows that fail validation are written aside with a reason instead of being dropped. Each run
writes into a fresh run folder committed at the end (``tavola.sources.outputs``), so a rerun
after a stop replaces the outputs without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import delivered, id_values, read_wall_clock
from tavola.operators import clean_missing, number_rows, parse_quantity
from tavola.plans.ingredients import LINE_ORDER
from tavola.session import work_dir
from tavola.sources import read_table
from tavola.sources.outputs import ReportRun

CLEAN_LINE_COLUMNS = ["line_no", "order_id", "customer_id", "pizza_id", "order_time",
                      "exclusions", "extras", "exclusion_ids", "extra_ids"]


def clean_lines(customer_orders: DataFrame) -> DataFrame:
    """Lines numbered 1..n (order id, pizza id, exclusions, extras; NULLs first) with the
    id lists parsed to ``array<bigint>`` beside the raw text."""
    parsed = customer_orders.withColumns({"exclusion_ids": id_values("exclusions"),
                                          "extra_ids": id_values("extras")})
    return number_rows(parsed, list(LINE_ORDER), name="line_no").select(*CLEAN_LINE_COLUMNS)


def line_problems(lines: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Lines whose pizza is unknown or whose lists name unknown toppings, one row per
    problem: ``line_no, order_id, reason, bad_id``."""
    unknown_pizza = (lines.join(pizza_names.select("pizza_id"), "pizza_id", "left_anti")
                     .select("line_no", "order_id", F.lit("unknown pizza").alias("reason"),
                             F.col("pizza_id").alias("bad_id")))
    ids = lines.select("line_no", "order_id",
                       F.explode(F.concat("exclusion_ids", "extra_ids")).alias("topping_id"))
    unknown_topping = (ids.join(pizza_toppings.select("topping_id"), "topping_id", "left_anti")
                       .select("line_no", "order_id", F.lit("unknown topping").alias("reason"),
                               F.col("topping_id").alias("bad_id")).distinct())
    return unknown_pizza.unionByName(unknown_topping)


def run_clean_customer_orders(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write cleaned lines (table ``lines``) and the problem report (``problems``) as one
    committed run under ``target``; return the cleaned lines as written."""
    run = ReportRun(spark, target)
    run.write(clean_lines(read_table(spark, source, "customer_orders")), "lines")
    written = run.read("lines")
    problems = line_problems(written, read_table(spark, source, "pizza_names"),
                             read_table(spark, source, "pizza_toppings"))
    run.write(problems, "problems")
    run.commit()
    return written


def clean_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, numbered pizza lines from ``root`` (written under the shared folder)."""
    return run_clean_customer_orders(spark, root, work_dir(spark, "clean_customer_orders"))


CLEAN_CUSTOMER_ORDERS_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY order_id, pizza_id, exclusions NULLS FIRST,
                               extras NULLS FIRST, customer_id, order_time) AS line_no
  FROM customer_orders)
SELECT line_no, order_id, customer_id, pizza_id, order_time, exclusions, extras,
  CASE WHEN exclusions IS NULL OR exclusions IN ('', 'null') THEN []::BIGINT[]
       ELSE list_filter(list_transform(string_split(exclusions, ', '), lambda x: TRY_CAST(x AS BIGINT)),
                        lambda x: x IS NOT NULL) END AS exclusion_ids,
  CASE WHEN extras IS NULL OR extras IN ('', 'null') THEN []::BIGINT[]
       ELSE list_filter(list_transform(string_split(extras, ', '), lambda x: TRY_CAST(x AS BIGINT)),
                        lambda x: x IS NOT NULL) END AS extra_ids
FROM n
"""


def clean_courier_rows(runner_orders: DataFrame) -> DataFrame:
    """Courier rows with pickup time, distance and duration parsed beside the raw text, the
    delivered flag and the trimmed cancellation reason (NULL for blank spellings)."""
    rows = runner_orders.withColumn("pickup_at", read_wall_clock("pickup_time"))
    rows = parse_quantity(rows, "distance", "decimal", "distance_km")
    rows = parse_quantity(rows, "duration", "decimal", "duration_min").withColumns({
        "delivered": delivered("pickup_time"),
        "cancel_reason": F.trim("cancellation"),
    })
    return clean_missing(rows, ["cancel_reason"])


def parse_failures(clean: DataFrame) -> DataFrame:
    """Rows whose text is present (not SQL NULL, not 'null') but does not parse, per column."""
    checks = [("pickup_time", "pickup_at"), ("distance", "distance_km"),
              ("duration", "duration_min")]
    failures = [
        clean.filter(F.col(raw).isNotNull() & (F.col(raw) != "null") & F.col(parsed).isNull())
        .select("order_id", F.lit(raw).alias("column_name"), F.col(raw).alias("value"))
        for raw, parsed in checks]
    out = failures[0]
    for f in failures[1:]:
        out = out.unionByName(f)
    return out


def run_clean_runner_orders(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write cleaned courier rows (table ``rows``) and unparsable text (``problems``) as one
    committed run under ``target``; return the cleaned rows as written."""
    run = ReportRun(spark, target)
    run.write(clean_courier_rows(read_table(spark, source, "runner_orders")), "rows")
    written = run.read("rows")
    run.write(parse_failures(written), "problems")
    run.commit()
    return written


def clean_runner_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned courier rows from ``root`` (written under the shared folder)."""
    return run_clean_runner_orders(spark, root, work_dir(spark, "clean_runner_orders"))


CLEAN_RUNNER_ORDERS_SQL = """
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation,
  CASE WHEN regexp_matches(pickup_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
       THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_at,
  TRY_CAST(NULLIF(regexp_extract(distance, '([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS distance_km,
  TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS duration_min,
  COALESCE(pickup_time IS NOT NULL AND pickup_time <> 'null', FALSE) AS delivered,
  CASE WHEN trim(cancellation) NOT IN ('', 'null') THEN trim(cancellation) END AS cancel_reason
FROM runner_orders
"""

SALES_COLUMNS = ["customer_id", "order_date", "product_id", "product_name", "price"]


def classify_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase with its menu name and price and an ``outcome``: 'valid', or
    'quarantine' with a ``reason`` ('missing product' or 'unknown product')."""
    joined = purchases.join(menu.select("product_id", "product_name", "price"), "product_id",
                            "left")
    reason = (F.when(F.col("product_id").isNull(), "missing product")
              .when(F.col("product_name").isNull(), "unknown product"))
    return (joined.withColumn("reason", reason)
            .withColumn("outcome", F.when(F.col("reason").isNull(), "valid")
                        .otherwise("quarantine"))
            .select(*SALES_COLUMNS, "reason", "outcome"))


def run_ingest_purchases(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load purchases in one pass into the run's table ``sales``, partitioned by outcome:
    valid rows under ``outcome=valid``, rows with a missing or unknown product under
    ``outcome=quarantine`` with their reason. Returns the valid sales table."""
    classified = classify_purchases(read_table(spark, source, "purchases"),
                                    read_table(spark, source, "menu"))
    run = ReportRun(spark, target)
    path = run.write(classified, "sales", partition_by=["outcome"])
    run.commit()
    return spark.read.parquet(f"{path}/outcome=valid").select(*SALES_COLUMNS)


def ingest_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Validated sales from ``root`` (written under the shared folder)."""
    return run_ingest_purchases(spark, root, work_dir(spark, "ingest_purchases"))


INGEST_PURCHASES_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""
