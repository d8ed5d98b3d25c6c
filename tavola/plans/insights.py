"""Further purchase analytics: recency-frequency-spend, membership effect, revenue by month
and dish, weekly activity, cohort retention, baskets, top products, and one-pass sketches.

Distinct counts per group are computed in two aggregation steps (first per group and value,
then per group), so a customer or product holding a large share of the rows is combined
map-side instead of in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions import monday_week, month_start
from tavola.operators import most_frequent
from tavola.operators.points import points_expression
from tavola.operators.pairs import co_occurrence
from tavola.operators.spread import spread_by
from tavola.plans.loyalty import (
    BONUS_PRODUCT, MONEY_TOTAL, POINTS_PER_UNIT, PROMO_DAYS, counted_purchases,
)
from tavola.sources import query


@query("purchases", "menu")
def customer_rfm(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Recency (days before the latest purchase date overall), frequency (distinct purchase
    dates) and monetary value (exact spend) per customer, for segmentation."""
    counted = counted_purchases(purchases, menu)
    per_day = counted.groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend"))
    per_customer = per_day.groupBy("customer_id").agg(
        F.max("order_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").cast(MONEY_TOTAL).alias("monetary"))
    # The latest date overall, read from the per-customer aggregate (one row per customer).
    reference_day = per_customer.agg(F.max("last_purchase")).scalar()
    return per_customer.select(
        "customer_id", "last_purchase",
        F.datediff(reference_day, F.col("last_purchase")).cast("long").alias("recency_days"),
        "frequency", "monetary")


CUSTOMER_RFM_SQL = """
WITH c AS (SELECT p.customer_id, p.order_date, m.price
           FROM purchases p JOIN menu m ON p.product_id = m.product_id)
SELECT customer_id, MAX(order_date) AS last_purchase,
       ((SELECT MAX(order_date) FROM c) - MAX(order_date))::BIGINT AS recency_days,
       COUNT(DISTINCT order_date) AS frequency, SUM(price) AS monetary
FROM c GROUP BY customer_id
"""


@query("purchases", "menu", "members")
def member_spend_before_after(purchases: DataFrame, menu: DataFrame,
                              members: DataFrame) -> DataFrame:
    """Items and exact spend of each member before and on/after joining (zeros, not NULL)."""
    rows = counted_purchases(purchases, menu).join(
        members.select("customer_id", "join_date"), "customer_id")
    before = F.col("order_date") < F.col("join_date")

    def part(condition):
        return (F.sum(F.when(condition, 1).otherwise(0)).cast("long"),
                F.coalesce(F.sum(F.when(condition, F.col("price"))),
                           F.lit(0)).cast(MONEY_TOTAL))

    items_before, spend_before = part(before)
    items_after, spend_after = part(~before)
    return rows.groupBy("customer_id", "join_date").agg(
        items_before.alias("items_before"), spend_before.alias("spend_before"),
        items_after.alias("items_after"), spend_after.alias("spend_after"))


MEMBER_SPEND_BEFORE_AFTER_SQL = """
SELECT p.customer_id, b.join_date,
       COUNT(*) FILTER (WHERE p.order_date < b.join_date) AS items_before,
       COALESCE(SUM(m.price) FILTER (WHERE p.order_date < b.join_date), 0) AS spend_before,
       COUNT(*) FILTER (WHERE p.order_date >= b.join_date) AS items_after,
       COALESCE(SUM(m.price) FILTER (WHERE p.order_date >= b.join_date), 0) AS spend_after
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
GROUP BY p.customer_id, b.join_date
"""


def monthly_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and exact revenue per calendar month and product id."""
    return (counted_purchases(purchases, menu)
            .groupBy(month_start(F.col("order_date")).alias("month"), "product_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("price").cast(MONEY_TOTAL).alias("revenue")))


@query("purchases", "menu")
def monthly_product_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items sold and exact revenue per product and calendar month, late rows in their own
    month."""
    return (monthly_revenue(purchases, menu)
            .join(menu.select("product_id", "product_name"), "product_id")
            .select("month", "product_id", "product_name", "items", "revenue"))


MONTHLY_PRODUCT_REVENUE_SQL = """
SELECT date_trunc('month', p.order_date)::DATE AS month, p.product_id, m.product_name,
       COUNT(*) AS items, SUM(m.price) AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY 1, 2, 3
"""


def dish_key(name):
    """A dish name with outer white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


@query("purchases", "menu")
def dish_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Revenue per dish, merging names that differ only in case or outer blanks."""
    counted = counted_purchases(purchases, menu).withColumn("dish", dish_key(F.col("product_name")))
    per_product = counted.groupBy("dish", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    return per_product.groupBy("dish").agg(
        F.count(F.lit(1)).alias("products"), F.sum("items").alias("items"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))


DISH_REVENUE_SQL = """
SELECT lower(trim(m.product_name)) AS dish, COUNT(DISTINCT p.product_id) AS products,
       COUNT(*) AS items, SUM(m.price) AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY 1
"""


@query("purchases", "members")
def weekly_active_customers(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Active customers, active members and items per Monday-based week."""
    rows = spread_by(purchases, "customer_id").join(
        members.select("customer_id", "join_date"), "customer_id", "left")
    as_member = F.coalesce(F.col("join_date") <= F.col("order_date"), F.lit(False))
    per_customer = rows.groupBy(monday_week(F.col("order_date")).alias("week_start"),
                                "customer_id").agg(
        F.max(as_member.cast("int")).alias("member_purchase"),
        F.count(F.lit(1)).alias("items"))
    return per_customer.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("member_purchase").cast("long").alias("active_members"),
        F.sum("items").cast("long").alias("items"))


WEEKLY_ACTIVE_CUSTOMERS_SQL = """
SELECT date_trunc('week', p.order_date)::DATE AS week_start,
       COUNT(DISTINCT p.customer_id) AS active_customers,
       COUNT(DISTINCT CASE WHEN b.join_date <= p.order_date THEN p.customer_id END)
         AS active_members,
       COUNT(*) AS items
FROM purchases p LEFT JOIN members b ON p.customer_id = b.customer_id
GROUP BY 1
"""


@query("purchases")
def purchase_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Customers active in each month after the month of their first purchase, per cohort."""
    active = purchases.select("customer_id",
                              month_start(F.col("order_date")).alias("month")).distinct()
    # One row per customer and active month: a handful per customer whatever their volume.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = active.withColumn("cohort_month", first)
    offset = F.months_between("month", "cohort_month").cast("long")
    per_offset = tagged.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return per_offset.withColumn("cohort_size", size)


PURCHASE_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
           FROM purchases),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, date_diff('month', f.cohort_month, a.month)::BIGINT AS month_offset,
       COUNT(*) AS customers, s.cohort_size
FROM a JOIN f USING (customer_id) JOIN s USING (cohort_month)
GROUP BY f.cohort_month, 2, s.cohort_size
"""


@query("purchases", "menu")
def product_pair_baskets(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Baskets (customer and day) containing each unordered pair of distinct products."""
    baskets = (counted_purchases(purchases, menu).groupBy("customer_id", "order_date")
               .agg(F.collect_set("product_id").alias("products")))
    return co_occurrence(baskets, "products", T.LongType(), names=("product_a", "product_b"),
                         count_name="baskets")


PRODUCT_PAIR_BASKETS_SQL = """
WITH b AS (SELECT DISTINCT p.customer_id, p.order_date, p.product_id
           FROM purchases p JOIN menu m ON p.product_id = m.product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date
                 AND x.product_id < y.product_id
GROUP BY 1, 2
"""


@query("purchases", "menu")
def top_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The ten most purchased menu products (ties: smaller id first) with their positions."""
    top = most_frequent(counted_purchases(purchases, menu), ["product_id", "product_name"],
                        k=10, count_name="purchases")
    # The window runs over the ten rows left after the bounded top-k.
    position = F.row_number().over(Window.orderBy(F.col("purchases").desc(), "product_id"))
    return top.select(position.cast("long").alias("position"), "product_id", "product_name",
                      "purchases")


TOP_PRODUCTS_SQL = """
WITH c AS (
  SELECT p.product_id, m.product_name, COUNT(*) AS purchases
  FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY purchases DESC, product_id) AS position,
       product_id, product_name, purchases
FROM c ORDER BY purchases DESC, product_id LIMIT 10
"""


@query("purchases", "menu", "members")
def promo_day_offset_sales(purchases: DataFrame, menu: DataFrame,
                           members: DataFrame) -> DataFrame:
    """Members' items, spend and buyers by day relative to their join date."""
    rows = counted_purchases(spread_by(purchases, "customer_id"), menu).join(
        members.select("customer_id", "join_date"), "customer_id")
    rows = rows.withColumn("day_offset",
                           F.datediff("order_date", "join_date").cast("long"))
    per_buyer = rows.groupBy("day_offset", "customer_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("spend"))
    out = per_buyer.groupBy("day_offset").agg(
        F.sum("items").cast("long").alias("items"),
        F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
        F.count(F.lit(1)).alias("buyers"))
    return out.withColumn("in_promo_week", F.col("day_offset").between(0, PROMO_DAYS - 1))


PROMO_DAY_OFFSET_SALES_SQL = """
SELECT (p.order_date - b.join_date)::BIGINT AS day_offset, COUNT(*) AS items,
       SUM(m.price) AS spend, COUNT(DISTINCT p.customer_id) AS buyers,
       (p.order_date - b.join_date) BETWEEN 0 AND 6 AS in_promo_week
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
GROUP BY 1, 5
"""

# Relative standard deviation asked of the distinct-count sketches (HyperLogLog++).
SKETCH_RSD = 0.01


@query("purchases")
def approx_daily_distinct_customers(purchases: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per day from a mergeable HyperLogLog++ sketch."""
    return purchases.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", SKETCH_RSD).cast("double")
        .alias("approx_customers"))


@query("purchases")
def approx_product_reach(purchases: DataFrame) -> DataFrame:
    """Estimated distinct customers per product id (on the menu or not)."""
    return (purchases.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.approx_count_distinct("customer_id", SKETCH_RSD).cast("double")
                 .alias("approx_customers")))


# Products reported by the frequent-items query hold at least this share of purchases.
FREQUENT_SHARE = 0.01


@query("purchases")
def approx_frequent_products(purchases: DataFrame) -> DataFrame:
    """Products making up at least 1% of purchases with a non-NULL product id.

    One pass: purchases are counted per product, and the total is the sum of these counts.
    The counts reported are exact, which meets any error bound.
    """
    counts = (purchases.filter(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total).filter(F.col("n") >= F.lit(FREQUENT_SHARE) * F.col("total"))
            .select("product_id", F.col("n").cast("double").alias("approx_purchases")))


APPROX_FREQUENT_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS n FROM purchases WHERE product_id IS NOT NULL
           GROUP BY product_id)
SELECT product_id, n::DOUBLE AS approx_purchases FROM c
WHERE n >= 0.01 * (SELECT COUNT(*) FROM purchases WHERE product_id IS NOT NULL)
"""


@query("purchases")
def customer_visit_gaps(purchases: DataFrame) -> DataFrame:
    """Days between consecutive visit dates per customer: visit count, mean and longest gap
    (NULL for a single visit). The lag runs over distinct visit dates, a few hundred at most
    per customer whatever their volume."""
    visits = purchases.select("customer_id", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = visits.withColumn("gap", F.datediff("order_date", previous))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("long").alias("max_gap_days"))


CUSTOMER_VISIT_GAPS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date FROM purchases),
g AS (SELECT customer_id,
             order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM v)
SELECT customer_id, COUNT(*) AS visits, AVG(gap)::DOUBLE AS avg_gap_days,
       MAX(gap)::BIGINT AS max_gap_days
FROM g GROUP BY customer_id
"""


@query("purchases", "menu", "members")
def member_monthly_points(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Points each member earned per calendar month (ten per currency unit, doubled for sushi
    or in the first week of membership, never more than double) and the running balance
    through that month, for statements. Months without purchases are absent."""
    rows = counted_purchases(purchases, menu).join(
        members.select("customer_id", "join_date"), "customer_id")
    bonus = (F.col("product_name") == BONUS_PRODUCT) | F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", PROMO_DAYS - 1))
    points = points_expression(F.col("price"), POINTS_PER_UNIT, [(bonus, 2)])
    monthly = rows.groupBy("customer_id", month_start(F.col("order_date")).alias("month")).agg(
        F.sum(points).cast("decimal(38,2)").alias("points"))
    # One row per member and month, so the running window is short for every member.
    running = F.sum("points").over(Window.partitionBy("customer_id").orderBy("month")
                                   .rowsBetween(Window.unboundedPreceding, 0))
    return monthly.withColumn("balance", running.cast("decimal(38,2)"))


MEMBER_MONTHLY_POINTS_SQL = """
WITH m AS (
  SELECT p.customer_id, date_trunc('month', p.order_date)::DATE AS month,
         SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi'
                                   OR p.order_date BETWEEN b.join_date AND b.join_date + 6
                                 THEN 2 ELSE 1 END) AS points
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  JOIN members b ON p.customer_id = b.customer_id
  GROUP BY 1, 2)
SELECT customer_id, month, points,
       SUM(points) OVER (PARTITION BY customer_id ORDER BY month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM m
"""


POINTS_AS_OF = dt.date(2021, 12, 31)
POINTS_VALID_MONTHS = 12


def points_balance(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """Points of every member earned up to ``as_of``, those older than twelve months by then, and
    the balance."""
    rows = counted_purchases(purchases, menu).filter(F.col("order_date") <= F.lit(as_of))
    # Summed per day first, so that a customer with very many purchases reaches the join as few rows.
    daily = rows.groupBy("customer_id", "order_date",
                         (F.col("product_name") == BONUS_PRODUCT).alias("bonus")).agg(
        F.sum("price").alias("spend"))
    first_week = F.col("order_date").between(F.col("join_date"),
                                             F.date_add("join_date", PROMO_DAYS - 1))
    points = points_expression(F.col("spend"), POINTS_PER_UNIT, [(F.col("bonus") | first_week, 2)])
    expired = F.col("order_date") < F.add_months(F.lit(as_of), -POINTS_VALID_MONTHS)

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")

    sums = members.join(daily, "customer_id", "left").groupBy("customer_id").agg(
        total(points).alias("earned_points"),
        total(F.when(expired, points)).alias("expired_points"))
    return sums.withColumn("balance", (F.col("earned_points") - F.col("expired_points"))
                           .cast("decimal(38,2)"))


@query("purchases", "menu", "members")
def member_points_expiry(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Points balance of every member at the end of 2021, points older than twelve months expired."""
    return points_balance(purchases, menu, members, POINTS_AS_OF)


MEMBER_POINTS_EXPIRY_SQL = """
WITH p AS (
  SELECT b.customer_id, s.order_date,
         m.price * 10 * CASE WHEN m.product_name = 'sushi'
                               OR s.order_date BETWEEN b.join_date AND b.join_date + 6
                             THEN 2 ELSE 1 END AS points
  FROM members b LEFT JOIN (purchases s JOIN menu m ON s.product_id = m.product_id)
    ON b.customer_id = s.customer_id AND s.order_date <= DATE '2021-12-31')
SELECT customer_id, COALESCE(SUM(points), 0) AS earned_points,
       COALESCE(SUM(points) FILTER (WHERE order_date < DATE '2020-12-31'), 0) AS expired_points,
       COALESCE(SUM(points) FILTER (WHERE order_date >= DATE '2020-12-31'), 0) AS balance
FROM p GROUP BY 1
"""
