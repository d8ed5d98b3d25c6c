"""What delivered pizzas earn: prices of pizzas and extras, and pay of the couriers.

A line is charged its pizza's price and the price of every extra topping on it. Both price lists are
small and fixed; charges are plain sums, so they are combined before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import delivered, first_number, id_tokens
from tavola.plans.orders import delivered_lines
from tavola.session import work_dir
from tavola.sources import query, read_table
from tavola.sources.outputs import ReportRun

MONEY_TOTAL = "decimal(22,2)"
PAY_PER_KM = Decimal("0.30")


def line_charges(lines: DataFrame, pizza_prices: DataFrame, topping_prices: DataFrame) -> DataFrame:
    """One row per thing charged: ``is_pizza`` rows carry the line's pizza with its price (NULL if it
    has none), the others an extra topping with its price (0 if it has none)."""
    things = F.concat(F.array(F.lit(None).cast("string")), id_tokens("extras"))
    spread = lines.select("order_id", "order_time", "pizza_id", F.explode(things).alias("token"))
    extras = topping_prices.select("topping_id", F.col("price").alias("extra_price"))
    priced = (spread.withColumn("topping_id", F.col("token").try_cast("long"))
              .join(pizza_prices, "pizza_id", "left").join(extras, "topping_id", "left"))
    is_pizza = F.col("token").isNull()
    return priced.select(
        "order_id", "order_time", "pizza_id", is_pizza.alias("is_pizza"),
        F.when(is_pizza, F.col("price")).otherwise(F.coalesce("extra_price", F.lit(0)))
        .cast("decimal(12,2)").alias("charge"))


@query("customer_orders", "runner_orders", "pizza_names", "pizza_prices", "topping_prices")
def pizza_revenue(customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                  pizza_prices: DataFrame, topping_prices: DataFrame) -> DataFrame:
    """Pizzas delivered per day of order and pizza type, with what they and their extras earned.
    Pizzas without a price are left out."""
    lines = delivered_lines(customer_orders, runner_orders).join(
        pizza_prices.select("pizza_id"), "pizza_id", "left_semi")
    is_pizza, charge = F.col("is_pizza"), F.col("charge")
    sums = (line_charges(lines, pizza_prices, topping_prices)
            .groupBy(F.to_date("order_time").alias("order_date"), "pizza_id")
            .agg(F.count_if(is_pizza).alias("pizzas"),
                 F.sum(F.when(is_pizza, charge).otherwise(0)).cast(MONEY_TOTAL).alias("base_revenue"),
                 F.sum(F.when(is_pizza, 0).otherwise(charge)).cast(MONEY_TOTAL)
                 .alias("extras_revenue")))
    return sums.join(pizza_names, "pizza_id", "left").select(
        "order_date", "pizza_id", "pizza_name", "pizzas", "base_revenue", "extras_revenue",
        (F.col("base_revenue") + F.col("extras_revenue")).cast(MONEY_TOTAL).alias("revenue"))


PIZZA_REVENUE_SQL = """
WITH l AS (
  SELECT c.order_time::DATE AS order_date, c.pizza_id, b.price,
         CASE WHEN c.extras IS NULL OR c.extras IN ('', 'null') THEN 0
              ELSE COALESCE((SELECT SUM(t.price)
                             FROM (SELECT unnest(string_split(c.extras, ', ')) AS token) x
                             JOIN topping_prices t ON x.token = t.topping_id::VARCHAR), 0) END AS extra
  FROM customer_orders c JOIN pizza_prices b USING (pizza_id)
  WHERE c.order_id IN (SELECT order_id FROM runner_orders WHERE pickup_time <> 'null'))
SELECT order_date, pizza_id, ANY_VALUE(n.pizza_name) AS pizza_name, COUNT(*) AS pizzas,
       SUM(price) AS base_revenue, SUM(extra) AS extras_revenue, SUM(price + extra) AS revenue
FROM l LEFT JOIN pizza_names n USING (pizza_id) GROUP BY 1, 2
"""


def delivered_order_values(customer_orders: DataFrame, runner_orders: DataFrame,
                           pizza_prices: DataFrame, topping_prices: DataFrame) -> DataFrame:
    """Every delivered order with its revenue, courier pay and profit, and in ``reason`` why it can't
    be valued (no lines, a pizza without a price, no distance), else NULL."""
    per_order = line_charges(customer_orders, pizza_prices, topping_prices).groupBy("order_id").agg(
        F.to_date(F.min("order_time")).alias("order_date"),
        F.count_if("is_pizza").alias("pizzas"),
        F.count_if(F.col("charge").isNull()).alias("unpriced"),
        F.sum("charge").cast(MONEY_TOTAL).alias("revenue"))
    exact_km = first_number("distance", "decimal(24,10)")
    couriers = runner_orders.filter(delivered("pickup_time")).select(
        "order_id", "runner_id", first_number("distance").alias("distance_km"),
        F.round(exact_km * F.lit(PAY_PER_KM), 2).cast(MONEY_TOTAL).alias("courier_pay"))
    reason = (F.when(F.col("pizzas").isNull(), "no lines").when(F.col("unpriced") > 0, "no price")
              .when(F.col("courier_pay").isNull(), "no distance"))
    return couriers.join(per_order, "order_id", "left").select(
        "order_id", "runner_id", "order_date", "pizzas", "revenue", "distance_km", "courier_pay",
        (F.col("revenue") - F.col("courier_pay")).cast(MONEY_TOTAL).alias("profit"),
        reason.alias("reason"))


def run_delivery_profit_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the order ledger, the orders set aside with a reason, and the profit per order date and
    per courier as one committed run under ``target``; return the ledger."""
    run = ReportRun(spark, target)
    tables = [read_table(spark, source, t) for t in
              ("customer_orders", "runner_orders", "pizza_prices", "topping_prices")]
    run.write(delivered_order_values(*tables), "delivered_orders")
    valued = run.read("delivered_orders")
    run.write(valued.filter("reason IS NULL").drop("reason"), "order_ledger")
    run.write(valued.filter("reason IS NOT NULL"), "orders_set_aside")
    ledger = run.read("order_ledger")
    for key, name in (("order_date", "profit_by_date"), ("runner_id", "profit_by_courier")):
        sums = [F.sum(c).cast(MONEY_TOTAL).alias(c) for c in ("revenue", "courier_pay", "profit")]
        run.write(ledger.groupBy(key).agg(F.count(F.lit(1)).alias("orders"), *sums), name)
    run.commit()
    return ledger


def delivery_profit_job(spark: SparkSession, root: str) -> DataFrame:
    """The profit report over ``root``; returns the order ledger."""
    return run_delivery_profit_report(spark, root, work_dir(spark, "delivery_profit_job"))


DELIVERY_PROFIT_JOB_SQL = """
WITH extra AS (
  SELECT order_id, SUM(t.price) AS price
  FROM (SELECT order_id, unnest(string_split(extras, ', ')) AS token FROM customer_orders
        WHERE extras NOT IN ('', 'null')) x
  JOIN topping_prices t ON x.token = t.topping_id::VARCHAR GROUP BY 1),
o AS (
  SELECT order_id, MIN(order_time)::DATE AS order_date, COUNT(*) AS pizzas, COUNT(b.price) AS priced,
         SUM(b.price) AS price
  FROM customer_orders LEFT JOIN pizza_prices b USING (pizza_id) GROUP BY 1),
r AS (
  SELECT order_id, runner_id,
         NULLIF(regexp_extract(distance, '[0-9]+([.][0-9]+)?'), '')::DECIMAL(18,6) AS km
  FROM runner_orders WHERE pickup_time <> 'null'),
v AS (
  SELECT order_id, runner_id, order_date, pizzas, o.price + COALESCE(e.price, 0) AS revenue, km,
         ROUND(km * 0.30, 2) AS pay
  FROM r JOIN o USING (order_id) LEFT JOIN extra e USING (order_id)
  WHERE km IS NOT NULL AND priced = pizzas)
SELECT order_id, runner_id, order_date, pizzas, revenue, km::DOUBLE AS distance_km,
       pay AS courier_pay, revenue - pay AS profit FROM v
"""
