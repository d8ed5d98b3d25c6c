"""Customer spend, favourites and loyalty points of the restaurant.

A purchase *counts* when its product is on the menu: the inner join with the (small, fixed)
menu drops NULL and unknown product ids. Identical purchase rows are separate items and are
never collapsed. Money is summed as decimals, so totals are exact and independent of
partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.operators import (
    around_milestone, most_frequent, rank_where, score_points, top_per_group,
)
from tavola.operators.spread import spread_by
from tavola.sources import query

# Points programme: points per currency unit, the product name earning double points,
# the length of the double-points week after joining, and the cutoff of the promotion report.
POINTS_PER_UNIT = 10
BONUS_PRODUCT = "sushi"
PROMO_DAYS = 7
PROMO_CUTOFF = dt.date(2021, 2, 1)

MONEY_TOTAL = "decimal(22,2)"


def counted_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with its name and price."""
    return purchases.join(menu.select("product_id", "product_name", "price"), "product_id")


@query("purchases", "menu")
def customer_total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total amount each customer spent on menu items, exact to the cent."""
    return (counted_purchases(purchases, menu).groupBy("customer_id")
            .agg(F.sum("price").cast(MONEY_TOTAL).alias("total_spent")))


CUSTOMER_TOTAL_SPEND_SQL = """
SELECT p.customer_id, SUM(m.price) AS total_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


@query("purchases")
def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer; the menu is not consulted."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").cast("long").alias("no_days_visited")))


CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS no_days_visited
FROM purchases GROUP BY customer_id
"""


@query("purchases", "menu")
def customer_first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every item bought on each customer's first purchase date; ties and repeats kept."""
    first_day = top_per_group(counted_purchases(purchases, menu), ["customer_id"], "order_date")
    return first_day.select("customer_id", "product_name")


CUSTOMER_FIRST_ITEMS_SQL = """
WITH ranked AS (
  SELECT p.customer_id, m.product_name,
         RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date) AS rk
  FROM purchases p JOIN menu m ON p.product_id = m.product_id)
SELECT customer_id, product_name FROM ranked WHERE rk = 1
"""


@query("purchases", "menu")
def top_item_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased product id overall (ties to the smallest id), counted per customer.

    The winner is found over all purchase rows without the menu; customers who never bought
    it are absent, and an off-menu winner gives an empty answer.
    """
    winner = most_frequent(purchases.filter(F.col("product_id").isNotNull()),
                           ["product_id"], k=1).select("product_id")
    bought = purchases.join(winner, "product_id", "left_semi")
    named = bought.join(menu.select("product_id", "product_name"), "product_id")
    return (named.groupBy("customer_id", "product_name")
            .agg(F.count(F.lit(1)).alias("orders")))


TOP_ITEM_BY_CUSTOMER_SQL = """
WITH winner AS (
  SELECT product_id FROM purchases WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY COUNT(*) DESC, product_id LIMIT 1)
SELECT p.customer_id, m.product_name, COUNT(*) AS orders
FROM purchases p JOIN winner w ON p.product_id = w.product_id
JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id, m.product_name
"""


@query("purchases", "menu")
def customer_favorite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Most often bought dish name per customer (names as stored), all ties kept."""
    counts = (counted_purchases(purchases, menu).groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("items")))
    # At most one row per customer and menu name, so each customer's group is small.
    return top_per_group(counts, ["customer_id"], "items", descending=True,
                         small_groups=True).select("customer_id", "product_name")


CUSTOMER_FAVORITE_ITEMS_SQL = """
WITH counts AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS n
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name),
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY n DESC) AS rk FROM counts)
SELECT customer_id, product_name FROM ranked WHERE rk = 1
"""


@query("purchases", "menu", "members")
def member_first_items(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items each member bought on the first purchase date on or after joining; ties kept."""
    placed = around_milestone(counted_purchases(purchases, menu), members, "customer_id",
                              "order_date", "join_date", "on_or_after", nearest=True)
    return placed.select("customer_id", "order_date", "product_name")


MEMBER_FIRST_ITEMS_SQL = """
WITH ranked AS (
  SELECT p.customer_id, p.order_date, m.product_name,
         RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date) AS rk
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  JOIN members b ON p.customer_id = b.customer_id AND p.order_date >= b.join_date)
SELECT customer_id, order_date, product_name FROM ranked WHERE rk = 1
"""


@query("purchases", "menu", "members")
def member_last_items_before(purchases: DataFrame, menu: DataFrame,
                             members: DataFrame) -> DataFrame:
    """Items each member bought on the last purchase date strictly before joining; ties kept."""
    placed = around_milestone(counted_purchases(purchases, menu), members, "customer_id",
                              "order_date", "join_date", "before", nearest=True)
    return placed.select("customer_id", "order_date", "product_name")


MEMBER_LAST_ITEMS_BEFORE_SQL = """
WITH ranked AS (
  SELECT p.customer_id, p.order_date, m.product_name,
         RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date DESC) AS rk
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  JOIN members b ON p.customer_id = b.customer_id AND p.order_date < b.join_date)
SELECT customer_id, order_date, product_name FROM ranked WHERE rk = 1
"""


@query("purchases", "menu", "members")
def member_spend_before(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and amount spent by each member strictly before joining."""
    before = around_milestone(counted_purchases(purchases, menu), members, "customer_id",
                              "order_date", "join_date", "before")
    return before.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("no_items"),
        F.sum("price").cast(MONEY_TOTAL).alias("total_amount"))


MEMBER_SPEND_BEFORE_SQL = """
SELECT p.customer_id, COUNT(*) AS no_items, SUM(m.price) AS total_amount
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id AND p.order_date < b.join_date
GROUP BY p.customer_id
"""


def _bonus_product():
    return F.col("product_name") == F.lit(BONUS_PRODUCT)


@query("purchases", "menu")
def loyalty_points(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Ten points per currency unit, double for the exact name 'sushi'; all customers."""
    return score_points(counted_purchases(purchases, menu), ["customer_id"], F.col("price"),
                        POINTS_PER_UNIT, [(_bonus_product(), 2)])


LOYALTY_POINTS_SQL = """
SELECT p.customer_id,
       SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


@query("purchases", "menu", "members")
def loyalty_points_promo(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' points before the cutoff, doubled for sushi or in the first week of membership.

    The promotion week runs from the join date through six days later; the two bonuses do
    not stack. Purchases before joining count at the normal rate.
    """
    rows = (counted_purchases(purchases, menu).filter(F.col("order_date") < F.lit(PROMO_CUTOFF))
            .join(members.select("customer_id", "join_date"), "customer_id"))
    in_week = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), PROMO_DAYS - 1))
    return score_points(rows, ["customer_id"], F.col("price"), POINTS_PER_UNIT,
                        [(_bonus_product() | in_week, 2)])


LOYALTY_POINTS_PROMO_SQL = """
SELECT p.customer_id,
       SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi'
                                 OR p.order_date BETWEEN b.join_date AND b.join_date + 6
                               THEN 2 ELSE 1 END) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date < DATE '2021-02-01'
GROUP BY p.customer_id
"""


@query("purchases", "menu", "members")
def member_purchase_ranking(purchases: DataFrame, menu: DataFrame,
                            members: DataFrame) -> DataFrame:
    """Every counted purchase with a member flag and a date rank among member-era purchases.

    ``member`` is 'Y' from the join date on and 'N' otherwise (always for non-members);
    ``ranking`` is the dense rank of the date among the customer's 'Y' rows, NULL on 'N'.
    """
    rows = counted_purchases(spread_by(purchases, "customer_id"), menu).join(
        members.select("customer_id", "join_date"), "customer_id", "left")
    is_member = F.coalesce(F.col("join_date") <= F.col("order_date"), F.lit(False))
    flagged = rows.withColumn("member", F.when(is_member, "Y").otherwise("N"))
    ranked = rank_where(flagged, F.col("member") == "Y", ["customer_id"], "order_date")
    return ranked.select("customer_id", "order_date", "product_name", "price", "member",
                         "ranking")


MEMBER_PURCHASE_RANKING_SQL = """
WITH rows AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price,
         COALESCE(b.join_date <= p.order_date, FALSE) AS is_member
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  LEFT JOIN members b ON p.customer_id = b.customer_id)
SELECT customer_id, order_date, product_name, price,
       CASE WHEN is_member THEN 'Y' ELSE 'N' END AS member,
       CASE WHEN is_member THEN
         DENSE_RANK() OVER (PARTITION BY customer_id, is_member ORDER BY order_date) END AS ranking
FROM rows
"""
