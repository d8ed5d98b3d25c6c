"""Order volumes of the pizza business.

``customer_orders`` has one row per pizza (a *line*); identical lines are separate pizzas.
An order is *delivered* when its courier row's pickup text is neither SQL NULL nor 'null'.
Delivered lines are found with a semi join on ``order_id``, which never multiplies lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions import delivered, is_blank_list
from tavola.operators import condition_rates, count_by_period, most_frequent, top_per_group
from tavola.sources import query


def delivered_orders(runner_orders: DataFrame) -> DataFrame:
    """Courier rows of delivered orders."""
    return runner_orders.filter(delivered("pickup_time"))


def delivered_lines(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Lines of orders whose courier row is delivered; every line is kept once."""
    return customer_orders.join(delivered_orders(runner_orders).select("order_id"),
                                "order_id", "left_semi")


def unchanged_as_recorded():
    """No change as the original report decides it: exclusions exactly '' or 'null' (a SQL
    NULL exclusion falls through to "changed") and extras NULL, '' or 'null'."""
    return F.coalesce(F.col("exclusions").isin("", "null"), F.lit(False)) & is_blank_list("extras")


def unchanged_any_spelling():
    """No change when both lists are blank in any of the three spellings."""
    return is_blank_list("exclusions") & is_blank_list("extras")


def both_changes():
    """A real exclusion and a real extra: both texts are non-blank."""
    return ~is_blank_list("exclusions") & ~is_blank_list("extras")


@query("customer_orders")
def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Total number of pizzas (lines) ordered, cancelled orders included."""
    return customer_orders.agg(F.count(F.lit(1)).alias("pizzas_ordered"))


ITEMS_ORDERED_SQL = "SELECT COUNT(*) AS pizzas_ordered FROM customer_orders"


@query("customer_orders")
def unique_orders(customer_orders: DataFrame) -> DataFrame:
    """Number of distinct orders with at least one line."""
    return customer_orders.agg(F.count_distinct("order_id").cast("long").alias("unique_orders"))


UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_orders FROM customer_orders"


@query("runner_orders")
def runner_delivered_orders(runner_orders: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier; couriers with none are absent."""
    return (delivered_orders(runner_orders).groupBy("runner_id")
            .agg(F.count_distinct("order_id").cast("long").alias("delivered_orders")))


RUNNER_DELIVERED_ORDERS_SQL = """
SELECT runner_id, COUNT(DISTINCT order_id) AS delivered_orders
FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
GROUP BY runner_id
"""


@query("customer_orders", "runner_orders", "pizza_names")
def delivered_by_type(customer_orders: DataFrame, runner_orders: DataFrame,
                      pizza_names: DataFrame) -> DataFrame:
    """Delivered pizzas (lines, not orders) per pizza name."""
    lines = delivered_lines(customer_orders, runner_orders)
    return (lines.join(pizza_names, "pizza_id").groupBy("pizza_name")
            .agg(F.count(F.lit(1)).alias("delivered_orders")))


DELIVERED_BY_TYPE_SQL = """
SELECT n.pizza_name, COUNT(*) AS delivered_orders
FROM customer_orders c
JOIN runner_orders r ON c.order_id = r.order_id
JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY n.pizza_name
"""


@query("customer_orders", "pizza_names")
def customer_orders_by_type(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Pizzas ordered by each customer per pizza name, delivered or not, in long format."""
    return (customer_orders.join(pizza_names, "pizza_id")
            .groupBy("customer_id", "pizza_name")
            .agg(F.count(F.lit(1)).alias("pizzas_ordered")))


CUSTOMER_ORDERS_BY_TYPE_SQL = """
SELECT c.customer_id, n.pizza_name, COUNT(*) AS pizzas_ordered
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY c.customer_id, n.pizza_name
"""


@query("customer_orders", "runner_orders")
def largest_delivered_order(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """The delivered order with the most lines; equal counts go to the smallest order id."""
    return most_frequent(delivered_lines(customer_orders, runner_orders), ["order_id"], k=1,
                         count_name="pizzas")


LARGEST_DELIVERED_ORDER_SQL = """
SELECT c.order_id, COUNT(*) AS pizzas
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY c.order_id ORDER BY pizzas DESC, c.order_id LIMIT 1
"""


def _changed_items(customer_orders, runner_orders, unchanged):
    lines = delivered_lines(customer_orders, runner_orders)
    rates = condition_rates(lines, ["customer_id"], {"unchanged_zza": unchanged},
                            total="__lines")
    return rates.select("customer_id",
                        (F.col("__lines") - F.col("unchanged_zza")).alias("changed_zza"),
                        "unchanged_zza")


@query("customer_orders", "runner_orders")
def customer_changed_items(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with and without a change, as originally reported:
    a SQL NULL exclusion counts as a change."""
    return _changed_items(customer_orders, runner_orders, unchanged_as_recorded())


CUSTOMER_CHANGED_ITEMS_SQL = """
SELECT c.customer_id,
       SUM(CASE WHEN c.exclusions IN ('', 'null')
                 AND (c.extras IS NULL OR c.extras IN ('', 'null')) THEN 0 ELSE 1 END)::BIGINT
         AS changed_zza,
       SUM(CASE WHEN c.exclusions IN ('', 'null')
                 AND (c.extras IS NULL OR c.extras IN ('', 'null')) THEN 1 ELSE 0 END)::BIGINT
         AS unchanged_zza
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY c.customer_id
"""


@query("customer_orders", "runner_orders")
def customer_changed_items_fixed(customer_orders: DataFrame,
                                 runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with and without a change, every spelling of nothing
    (NULL, '', 'null') meaning no change."""
    return _changed_items(customer_orders, runner_orders, unchanged_any_spelling())


CUSTOMER_CHANGED_ITEMS_FIXED_SQL = """
WITH lines AS (
  SELECT c.customer_id,
         (c.exclusions IS NULL OR c.exclusions IN ('', 'null'))
         AND (c.extras IS NULL OR c.extras IN ('', 'null')) AS plain
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null')
SELECT customer_id,
       SUM(CASE WHEN plain THEN 0 ELSE 1 END)::BIGINT AS changed_zza,
       SUM(CASE WHEN plain THEN 1 ELSE 0 END)::BIGINT AS unchanged_zza
FROM lines GROUP BY customer_id
"""


@query("customer_orders", "runner_orders")
def items_with_both_changes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra; NULL when nothing was delivered."""
    lines = delivered_lines(customer_orders, runner_orders)
    return lines.agg(F.sum(F.when(both_changes(), 1).otherwise(0)).cast("long")
                     .alias("pizzas_delivered_with_exclusions_and_extras"))


ITEMS_WITH_BOTH_CHANGES_SQL = """
SELECT SUM(CASE WHEN c.exclusions IS NOT NULL AND c.exclusions NOT IN ('', 'null')
                 AND c.extras IS NOT NULL AND c.extras NOT IN ('', 'null')
                THEN 1 ELSE 0 END)::BIGINT AS pizzas_delivered_with_exclusions_and_extras
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
"""


@query("customer_orders")
def volume_by_hour(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of day (0-23) of the stored wall-clock time."""
    return count_by_period(customer_orders, "order_time", "hour", name="time_hour",
                           count_name="ordered_zzas")


VOLUME_BY_HOUR_SQL = """
SELECT hour(order_time)::BIGINT AS time_hour, COUNT(*) AS ordered_zzas
FROM customer_orders GROUP BY 1
"""


@query("customer_orders")
def volume_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Pizzas (lines) ordered per weekday name ('Mon' .. 'Sun')."""
    return count_by_period(customer_orders, "order_time", "weekday", name="time_day",
                           count_name="ordered_zzas")


VOLUME_BY_WEEKDAY_SQL = """
SELECT strftime(order_time, '%a') AS time_day, COUNT(*) AS ordered_zzas
FROM customer_orders GROUP BY 1
"""


@query("customer_orders")
def volume_by_weekday_fixed(customer_orders: DataFrame) -> DataFrame:
    """Orders (distinct order ids) placed per weekday name."""
    return count_by_period(customer_orders, "order_time", "weekday", name="time_day",
                           count_name="ordered_zzas", distinct="order_id")


VOLUME_BY_WEEKDAY_FIXED_SQL = """
SELECT strftime(order_time, '%a') AS time_day, COUNT(DISTINCT order_id) AS ordered_zzas
FROM customer_orders GROUP BY 1
"""


@query("customer_orders", "pizza_names")
def hourly_demand_by_pizza(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of day and pizza name, for kitchen staffing."""
    return (customer_orders.join(pizza_names, "pizza_id")
            .groupBy(F.hour("order_time").cast("long").alias("time_hour"), "pizza_name")
            .agg(F.count(F.lit(1)).alias("pizzas")))


HOURLY_DEMAND_BY_PIZZA_SQL = """
SELECT hour(c.order_time)::BIGINT AS time_hour, n.pizza_name, COUNT(*) AS pizzas
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY 1, 2
"""


@query("customer_orders", "pizza_names")
def customer_favorite_pizza(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Most often ordered pizza name per customer with its count, all ties kept."""
    counts = (customer_orders.join(pizza_names, "pizza_id")
              .groupBy("customer_id", "pizza_name").agg(F.count(F.lit(1)).alias("pizzas")))
    # At most one row per customer and pizza name, so each customer's group is small.
    return top_per_group(counts, ["customer_id"], "pizzas", descending=True, small_groups=True)


CUSTOMER_FAVORITE_PIZZA_SQL = """
WITH counts AS (
  SELECT c.customer_id, n.pizza_name, COUNT(*) AS pizzas
  FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
  GROUP BY 1, 2)
SELECT customer_id, pizza_name, pizzas FROM (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY pizzas DESC) AS rk FROM counts)
WHERE rk = 1
"""


@query("customer_orders", "runner_orders")
def daily_order_funnel(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Orders placed per day (date of the earliest line) and how many were assigned to a
    courier, delivered, cancelled ('null' pickup) or left unrecorded (SQL NULL pickup)."""
    orders = customer_orders.groupBy("order_id").agg(
        F.to_date(F.min("order_time")).alias("order_date"))
    couriers = runner_orders.select("order_id", "pickup_time", F.lit(True).alias("assigned"))
    joined = orders.join(couriers, "order_id", "left")
    pickup = F.col("pickup_time")

    def tally(condition):
        return F.sum(F.when(condition, 1).otherwise(0)).cast("long")

    return joined.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        tally(F.col("assigned")).alias("assigned"),
        tally(delivered(pickup)).alias("delivered"),
        tally(pickup == "null").alias("cancelled"),
        tally(F.col("assigned") & pickup.isNull()).alias("unrecorded"))


DAILY_ORDER_FUNNEL_SQL = """
WITH orders AS (
  SELECT order_id, CAST(MIN(order_time) AS DATE) AS order_date
  FROM customer_orders GROUP BY order_id)
SELECT o.order_date, COUNT(*) AS orders,
       COUNT(r.order_id) AS assigned,
       COUNT(*) FILTER (WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null') AS delivered,
       COUNT(*) FILTER (WHERE r.pickup_time = 'null') AS cancelled,
       COUNT(*) FILTER (WHERE r.order_id IS NOT NULL AND r.pickup_time IS NULL) AS unrecorded
FROM orders o LEFT JOIN runner_orders r ON o.order_id = r.order_id
GROUP BY o.order_date
"""
