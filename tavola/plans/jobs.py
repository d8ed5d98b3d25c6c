"""Whole-report jobs: read the input tables with their declared schemas, write every answer
of a report as its own table, write a summary table, and return the summary.

Each ``run_*`` entry point takes an input folder and an output folder. A run writes all its
tables into a fresh run folder and commits them together (``tavola.sources.outputs``), so a
rerun replaces the outputs as a whole and a stopped run is never seen: no row is lost or
doubled. The growing tables are read from their files once per report; all answers and the
summary use the copy that the executors keep while the report runs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import delivered, id_tokens, round_ratio
from tavola.operators.spread import spread_by
from tavola.plans import delivery, ingredients, loyalty, orders
from tavola.plans.cleaning import clean_courier_rows
from tavola.plans.ingredients import topping_units
from tavola.session import work_dir
from tavola.sources import read_table
from tavola.sources.outputs import ReportRun

LOYALTY_ANSWERS = [
    loyalty.customer_total_spend, loyalty.customer_visit_days, loyalty.customer_first_items,
    loyalty.top_item_by_customer, loyalty.customer_favorite_items, loyalty.member_first_items,
    loyalty.member_last_items_before, loyalty.member_spend_before, loyalty.loyalty_points,
    loyalty.loyalty_points_promo, loyalty.member_purchase_ranking,
]
ORDER_ANSWERS = [
    orders.items_ordered, orders.unique_orders, orders.runner_delivered_orders,
    orders.delivered_by_type, orders.customer_orders_by_type, orders.largest_delivered_order,
    orders.customer_changed_items, orders.items_with_both_changes, orders.volume_by_hour,
    orders.volume_by_weekday,
]
DELIVERY_ANSWERS = [
    delivery.runner_signups_by_week, delivery.runner_avg_pickup_minutes,
    delivery.order_prep_time, delivery.prep_time_by_order_size,
    delivery.customer_avg_distance, delivery.delivery_duration_range, delivery.delivery_speed,
    delivery.runner_success_rate,
]
RECIPE_ANSWERS = [
    ingredients.standard_ingredients, ingredients.most_common_extra,
    ingredients.most_common_exclusion, ingredients.order_item_labels,
    ingredients.order_ingredient_lists, ingredients.ingredient_usage,
]

MONEY = "decimal(22,2)"
POINTS = "decimal(38,2)"


# Answers are independent Spark jobs; this many are submitted at once so that small answers
# overlap instead of leaving most executors idle.
CONCURRENT_ANSWERS = 4


def reading_once(*tables: str) -> Callable:
    """Make a report read each of the named input tables from its files only once.

    While the report runs, executors keep the rows in memory and, where that is short, on their
    disks. Spark answers every read of these tables from there, and reads again what a lost
    executor held.
    """
    def wrap(report: Callable[[SparkSession, str, str], DataFrame]):
        @functools.wraps(report)
        def run(spark: SparkSession, source: str, target: str) -> DataFrame:
            kept = [read_table(spark, source, name).persist() for name in tables]
            try:
                for table in kept:
                    table.count()
                return report(spark, source, target)
            finally:
                for table in kept:
                    table.unpersist()
        return run
    return wrap


def write_answers(spark: SparkSession, source: str, run: ReportRun, answers,
                  tables: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Run each query over ``source`` and write it as the run's table ``<query name>``. Tables given in
    ``tables`` are taken from there."""
    def write(q):
        found = {name: (tables or {}).get(name) for name in q.tables}
        rows = [read_table(spark, source, name) if df is None else df for name, df in found.items()]
        return q.__name__, run.write(q.transform(*rows), q.__name__)

    with ThreadPoolExecutor(max_workers=CONCURRENT_ANSWERS) as pool:
        return dict(pool.map(write, answers))


def _read(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    return spark.read.parquet(paths[name])


def _finish(run: ReportRun, summary: DataFrame, name: str) -> DataFrame:
    run.write(summary, name)
    run.commit()
    return run.read(name)


@reading_once("members")
def run_loyalty_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the eleven loyalty answers and a per-customer summary; return the summary.

    One row per customer found in purchases or members: total spend, visit days and points
    (0 when none), join date, spend before joining and first-week promotion points (0 for
    members without such purchases, NULL for non-members).

    Executors keep a large table of purchases dealt out by customer, as most answers need it.
    """
    run = ReportRun(spark, target)
    purchases = spread_by(read_table(spark, source, "purchases"), "customer_id").persist()
    try:
        purchases.count()
        paths = write_answers(spark, source, run, LOYALTY_ANSWERS, {"purchases": purchases})
    finally:
        purchases.unpersist()
    members = read_table(spark, source, "members").select("customer_id", "join_date")
    visits = _read(spark, paths, "customer_visit_days")
    customers = visits.select("customer_id").join(members, "customer_id", "full")
    summary = (customers
               .join(_read(spark, paths, "customer_total_spend"), "customer_id", "left")
               .join(visits, "customer_id", "left")
               .join(_read(spark, paths, "loyalty_points"), "customer_id", "left")
               .join(_read(spark, paths, "member_spend_before")
                     .select("customer_id", F.col("total_amount").alias("before")),
                     "customer_id", "left")
               .join(_read(spark, paths, "loyalty_points_promo")
                     .select("customer_id", F.col("total_points").alias("promo")),
                     "customer_id", "left"))
    member = F.col("join_date").isNotNull()
    summary = summary.select(
        "customer_id",
        F.coalesce("total_spent", F.lit(0)).cast(MONEY).alias("total_spent"),
        F.coalesce("no_days_visited", F.lit(0)).cast("long").alias("visit_days"),
        F.coalesce("total_points", F.lit(0)).cast(POINTS).alias("total_points"),
        "join_date",
        F.when(member, F.coalesce("before", F.lit(0))).cast(MONEY).alias("spend_before_join"),
        F.when(member, F.coalesce("promo", F.lit(0))).cast(POINTS).alias("promo_points"))
    return _finish(run, summary, "customer_summary")


CUSTOMER_LOYALTY_JOB_SQL = """
WITH c AS (SELECT p.customer_id, p.order_date, m.product_name, m.price
           FROM purchases p JOIN menu m ON p.product_id = m.product_id),
ids AS (SELECT customer_id FROM purchases UNION SELECT customer_id FROM members),
spend AS (SELECT customer_id, SUM(price) AS s,
                 SUM(price * 10 * CASE WHEN product_name = 'sushi' THEN 2 ELSE 1 END) AS pts
          FROM c GROUP BY 1),
visits AS (SELECT customer_id, COUNT(DISTINCT order_date) AS v FROM purchases GROUP BY 1),
mem AS (
  SELECT b.customer_id, b.join_date,
         COALESCE(SUM(c.price) FILTER (WHERE c.order_date < b.join_date), 0) AS before,
         COALESCE(SUM(c.price * 10 * CASE WHEN c.product_name = 'sushi'
                   OR c.order_date BETWEEN b.join_date AND b.join_date + 6 THEN 2 ELSE 1 END)
                  FILTER (WHERE c.order_date < DATE '2021-02-01'), 0) AS promo
  FROM members b LEFT JOIN c ON b.customer_id = c.customer_id
  GROUP BY 1, 2)
SELECT i.customer_id, COALESCE(s.s, 0) AS total_spent, COALESCE(v.v, 0) AS visit_days,
       COALESCE(s.pts, 0) AS total_points, m.join_date,
       m.before AS spend_before_join, m.promo AS promo_points
FROM ids i LEFT JOIN spend s USING (customer_id) LEFT JOIN visits v USING (customer_id)
LEFT JOIN mem m USING (customer_id)
"""


def customer_loyalty_job(spark: SparkSession, root: str) -> DataFrame:
    """The loyalty report over ``root``, written under a fresh folder of the shared
    checkpoint location; returns the per-customer summary."""
    return run_loyalty_report(spark, root, work_dir(spark, "customer_loyalty_job"))


@reading_once("customer_orders", "runner_orders")
def run_order_volume_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the ten order-volume answers and a per-customer summary; return the summary."""
    run = ReportRun(spark, target)
    write_answers(spark, source, run, ORDER_ANSWERS)
    lines = read_table(spark, source, "customer_orders")
    runner_orders = read_table(spark, source, "runner_orders")
    done = runner_orders.select("order_id", delivered("pickup_time").alias("__delivered"))
    tagged = lines.join(done, "order_id", "left").withColumn(
        "__delivered", F.coalesce("__delivered", F.lit(False)))
    is_done = F.col("__delivered")

    def tally(condition):
        return F.sum(F.when(condition, 1).otherwise(0)).cast("long")

    per_order = tagged.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        tally(is_done).alias("delivered"),
        tally(is_done & ~orders.unchanged_as_recorded()).alias("changed"),
        tally(is_done & orders.unchanged_as_recorded()).alias("unchanged"),
        tally(is_done & orders.both_changes()).alias("both"))
    summary = per_order.groupBy("customer_id").agg(
        F.sum("lines").cast("long").alias("pizzas_ordered"),
        F.count(F.lit(1)).alias("unique_orders"),
        F.sum("delivered").cast("long").alias("delivered_pizzas"),
        F.sum("changed").cast("long").alias("changed_pizzas"),
        F.sum("unchanged").cast("long").alias("unchanged_pizzas"),
        F.sum("both").cast("long").alias("both_changes"))
    return _finish(run, summary, "customer_summary")


ORDER_VOLUME_JOB_SQL = """
WITH t AS (
  SELECT c.*, COALESCE(r.pickup_time IS NOT NULL AND r.pickup_time <> 'null', FALSE) AS done
  FROM customer_orders c LEFT JOIN runner_orders r ON c.order_id = r.order_id),
f AS (
  SELECT *, exclusions IN ('', 'null') AND (extras IS NULL OR extras IN ('', 'null')) AS plain,
         (exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')
          AND extras IS NOT NULL AND extras NOT IN ('', 'null')) AS both_lists
  FROM t)
SELECT customer_id, COUNT(*) AS pizzas_ordered, COUNT(DISTINCT order_id) AS unique_orders,
       COUNT(*) FILTER (WHERE done) AS delivered_pizzas,
       COUNT(*) FILTER (WHERE done AND NOT COALESCE(plain, FALSE)) AS changed_pizzas,
       COUNT(*) FILTER (WHERE done AND COALESCE(plain, FALSE)) AS unchanged_pizzas,
       COUNT(*) FILTER (WHERE done AND both_lists) AS both_changes
FROM f GROUP BY customer_id
"""


def order_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """The order-volume report over ``root``; returns the per-customer summary."""
    return run_order_volume_report(spark, root, work_dir(spark, "order_volume_job"))


@reading_once("customer_orders", "runner_orders")
def run_delivery_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the cleaned courier rows (raw text beside parsed values), the delivery answers
    and a per-courier summary; return the summary."""
    runner_orders = read_table(spark, source, "runner_orders")
    run = ReportRun(spark, target)
    run.write(clean_courier_rows(runner_orders), "clean_runner_orders")
    paths = write_answers(spark, source, run, DELIVERY_ANSWERS)
    runners = read_table(spark, source, "runners")
    rates = _read(spark, paths, "runner_success_rate").select("runner_id", "total_orders",
                                                              "success")
    minutes = _read(spark, paths, "runner_avg_pickup_minutes")
    counts = (runner_orders.filter(delivered("pickup_time")).groupBy("runner_id")
              .agg(F.count_distinct("order_id").alias("delivered_orders")))
    ids = runners.select("runner_id").union(rates.select("runner_id")).distinct()
    summary = (ids.join(runners, "runner_id", "left").join(rates, "runner_id", "left")
               .join(counts, "runner_id", "left").join(minutes, "runner_id", "left"))
    total = F.coalesce("total_orders", F.lit(0)).cast("long")
    summary = summary.select(
        "runner_id", "registration_date", total.alias("total_orders"),
        F.coalesce("delivered_orders", F.lit(0)).cast("long").alias("delivered_orders"),
        F.coalesce("success", F.lit(0)).cast("long").alias("success"),
        round_ratio(F.col("success"), total, 2).alias("success_perc"),
        "avg_min")
    return _finish(run, summary, "runner_summary")


DELIVERY_PERFORMANCE_JOB_SQL = """
WITH ids AS (SELECT runner_id FROM runners UNION SELECT runner_id FROM runner_orders),
r AS (
  SELECT runner_id, COUNT(*) AS total_orders,
         COUNT(DISTINCT order_id) FILTER (WHERE pickup_time IS NOT NULL AND pickup_time <> 'null')
           AS delivered_orders,
         SUM(CASE WHEN pickup_time = 'null' THEN 0 ELSE 1 END)::BIGINT AS success
  FROM runner_orders GROUP BY 1),
s AS (
  SELECT r.runner_id,
         trunc((epoch_us(CASE WHEN regexp_matches(r.pickup_time,
                 '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
               THEN TRY_CAST(r.pickup_time AS TIMESTAMP) END) - epoch_us(c.order_time))
               / 1000000)::BIGINT AS sec
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'),
a AS (SELECT runner_id, SUM(sec) AS num, COUNT(sec) * 60 AS den FROM s GROUP BY 1)
SELECT i.runner_id, x.registration_date, COALESCE(r.total_orders, 0) AS total_orders,
       COALESCE(r.delivered_orders, 0) AS delivered_orders, COALESCE(r.success, 0) AS success,
       CASE WHEN r.total_orders > 0 THEN
         ((2 * r.success * 100 + r.total_orders) // (2 * r.total_orders)) / 100.0 END
         AS success_perc,
       CASE WHEN a.den > 0 THEN sign(a.num) * ((2 * abs(a.num) * 10 + a.den) // (2 * a.den)) / 10.0
         END AS avg_min
FROM ids i LEFT JOIN runners x USING (runner_id) LEFT JOIN r USING (runner_id)
LEFT JOIN a USING (runner_id)
"""


def delivery_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """The courier report over ``root``; returns the per-courier summary."""
    return run_delivery_report(spark, root, work_dir(spark, "delivery_performance_job"))


@reading_once("customer_orders", "runner_orders")
def run_recipe_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the six recipe answers and a per-topping summary; return the summary.

    Per topping: how many recipe tokens, extra tokens and exclusion tokens (all lines,
    repeats counting) refer to it, and the units used by delivered lines.
    """
    run = ReportRun(spark, target)
    write_answers(spark, source, run, RECIPE_ANSWERS)
    toppings = read_table(spark, source, "pizza_toppings")
    recipes = read_table(spark, source, "pizza_recipes")
    lines = read_table(spark, source, "customer_orders")
    runner_orders = read_table(spark, source, "runner_orders")

    def token_counts(df, column, name):
        spread = df.select(F.explode(id_tokens(column)).alias("t"))
        return (spread.select(F.col("t").try_cast("long").alias("topping_id"))
                .groupBy("topping_id").agg(F.count(F.lit(1)).alias(name)))

    used = (topping_units(orders.delivered_lines(lines, runner_orders), recipes, toppings)
            .select("topping_id", F.col("units").alias("units_used")))
    summary = (toppings.join(token_counts(recipes, "toppings", "in_recipes"), "topping_id", "left")
               .join(token_counts(lines, "extras", "times_extra"), "topping_id", "left")
               .join(token_counts(lines, "exclusions", "times_excluded"), "topping_id", "left")
               .join(used, "topping_id", "left"))
    summary = summary.select("topping_id", "topping_name",
                             *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("in_recipes", "times_extra", "times_excluded",
                                         "units_used")])
    return _finish(run, summary, "topping_summary")


RECIPE_INGREDIENT_JOB_SQL = """
WITH rt AS (SELECT TRY_CAST(unnest(string_split(toppings, ', ')) AS BIGINT) AS id
            FROM pizza_recipes WHERE toppings NOT IN ('', 'null')),
et AS (SELECT TRY_CAST(unnest(string_split(extras, ', ')) AS BIGINT) AS id FROM customer_orders
       WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')),
xt AS (SELECT TRY_CAST(unnest(string_split(exclusions, ', ')) AS BIGINT) AS id
       FROM customer_orders WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')),
lines AS (
  SELECT c.*, row_number() OVER () AS line
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'),
recipe AS (SELECT r.pizza_id, t.token FROM pizza_recipes r,
           unnest(string_split(r.toppings, ', ')) AS t(token)),
excl AS (SELECT DISTINCT line, unnest(string_split(exclusions, ', ')) AS token FROM lines
         WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')),
units AS (
  SELECT l.line, r.token FROM lines l JOIN recipe r ON l.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.line = l.line AND e.token = r.token)
  UNION ALL
  SELECT line, unnest(string_split(extras, ', ')) FROM lines
  WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')),
u AS (SELECT TRY_CAST(token AS BIGINT) AS id, COUNT(*) AS n FROM units GROUP BY 1)
SELECT p.topping_id, p.topping_name,
       (SELECT COUNT(*) FROM rt WHERE rt.id = p.topping_id) AS in_recipes,
       (SELECT COUNT(*) FROM et WHERE et.id = p.topping_id) AS times_extra,
       (SELECT COUNT(*) FROM xt WHERE xt.id = p.topping_id) AS times_excluded,
       COALESCE((SELECT n FROM u WHERE u.id = p.topping_id), 0) AS units_used
FROM pizza_toppings p
"""


def recipe_ingredient_job(spark: SparkSession, root: str) -> DataFrame:
    """The recipe report over ``root``; returns the per-topping summary."""
    return run_recipe_report(spark, root, work_dir(spark, "recipe_ingredient_job"))
