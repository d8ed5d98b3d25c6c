"""What membership does: its effect on spend, how soon members come back, and weekly habits.

Purchases are reduced to one row per customer and date or week before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions import monday_week
from tavola.operators.spread import spread_by
from tavola.plans.loyalty import counted_purchases
from tavola.session import checkpointed
from tavola.sources import query

COMPARED_WEEKS = 4


def weekly_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Visit days and spend of every customer per week."""
    daily = counted_purchases(spread_by(purchases, "customer_id"), menu).groupBy("customer_id", "order_date").agg(
        F.sum("price").alias("spend"))
    return daily.groupBy("customer_id", monday_week(F.col("order_date")).alias("week")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("spend").alias("spend"))


def spend_around_weeks(weekly: DataFrame, wanted: Column, weeks: int = COMPARED_WEEKS) -> DataFrame:
    """For every customer and every ``wanted`` week that could be a start (``start``): visit days and spend in
    the ``weeks`` before it, and spend in the ``weeks`` from it on. Weeks without either are absent."""
    ahead = F.explode(F.sequence(F.lit(1 - weeks), F.lit(weeks))).alias("ahead")
    spread = weekly.select("*", ahead).withColumn("start", F.expr("date_add(week, 7 * ahead)")).filter(wanted)
    before = F.col("ahead") > 0
    return spread.groupBy("customer_id", "joined", "start").agg(
        F.sum(F.when(before, F.col("days")).otherwise(0)).alias("visits"),
        F.sum(F.when(before, F.col("spend")).otherwise(0)).alias("before"),
        F.sum(F.when(before, 0).otherwise(F.col("spend"))).alias("after"))


@query("purchases", "menu", "members")
def membership_effect(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Change in spend over the four weeks after joining, against customers who never joined but had
    visited on as many days in the four weeks before.

    One row per week of joining. ``member_before`` beside ``other_before`` shows how alike the compared
    groups were; ``effect`` is the members' change less that of the others. Only weeks with four full
    weeks of data on both sides count, and members without a counterpart are left out of the means.
    """
    first, last = counted_purchases(purchases, menu).agg(F.min("order_date"), F.max("order_date")).first()
    joined = members.groupBy("customer_id").agg(
        monday_week(F.min("join_date")).alias("join_week"), F.count(F.lit(1)).alias("joined"))
    weekly = weekly_spend(purchases, menu).join(joined, "customer_id", "left").withColumn(
        "joined", F.col("joined").isNotNull())
    whole = (F.date_sub("start", 7 * COMPARED_WEEKS) >= F.lit(first).cast("date")) & (
        F.date_add("start", 7 * COMPARED_WEEKS - 1) <= F.lit(last).cast("date"))
    around = spend_around_weeks(weekly, whole & (~F.col("joined") | (F.col("start") == F.col("join_week"))))
    # Those who bought nothing around a week have no row for it, so all people are counted as well.
    everyone = weekly.select("customer_id", "join_week").distinct().groupBy("join_week").agg(
        F.count(F.lit(1)).alias("people"))
    none = F.lit(None)
    sums = checkpointed(around.groupBy("joined", "start", "visits").agg(
        F.count(F.lit(1)).alias("people"), F.sum("before").cast("double").alias("before"),
        F.sum("after").cast("double").alias("after")).unionByName(everyone.select(
            none.cast("boolean").alias("joined"), F.col("join_week").alias("start"), none.cast("long").alias("visits"),
            "people", F.lit(0.0).alias("before"), F.lit(0.0).alias("after"))))

    everyone = sums.filter("joined IS NULL")
    never_joined = everyone.filter("start IS NULL").agg(F.sum("people")).first()[0] or 0
    seen = sums.filter("joined").drop("joined")
    unseen = everyone.filter(whole).select("start", "people").join(
        seen.groupBy("start").agg(F.sum("people").alias("seen")), "start", "left").select(
        "start", F.lit(0).cast("long").alias("visits"), (F.col("people") - F.coalesce("seen", F.lit(0))).alias("people"),
        F.lit(0.0).alias("before"), F.lit(0.0).alias("after"))
    mine = seen.unionByName(unseen).groupBy(F.col("start").alias("join_week"), "visits").agg(
        *[F.sum(c).alias(c) for c in ("people", "before", "after")]).filter("people > 0")
    others = sums.filter("NOT joined").select(
        F.col("start").alias("join_week"), "visits", F.col("people").alias("others"),
        F.col("before").alias("others_before"), F.col("after").alias("others_after"))
    visitors = others.groupBy("join_week").agg(
        F.sum(F.when(F.col("visits") > 0, F.col("others"))).alias("visitors"))
    groups = (mine.join(others, ["join_week", "visits"], "left").join(visitors, "join_week", "left")
              .fillna(0, ["others", "others_before", "others_after", "visitors"])
              .withColumn("others", F.when(F.col("visits") == 0, F.lit(never_joined) - F.col("visitors"))
                          .otherwise(F.col("others"))))
    matched = F.col("others") > 0

    def mean(total):
        return F.sum(F.when(matched, total)) / F.sum(F.when(matched, F.col("people")))

    weight = F.col("people") / F.nullif(F.col("others"), F.lit(0))
    return groups.groupBy("join_week").agg(
        F.sum("people").alias("members"),
        F.sum(F.when(matched, F.col("people")).otherwise(0)).alias("matched"),
        mean(F.col("before")).alias("member_before"),
        mean(F.col("after") - F.col("before")).alias("member_change"),
        mean(weight * F.col("others_before")).alias("other_before"),
        mean(weight * (F.col("others_after") - F.col("others_before"))).alias("other_change"),
    ).filter("matched > 0").withColumn("effect", F.col("member_change") - F.col("other_change"))


MEMBERSHIP_EFFECT_SQL = """
WITH c AS (SELECT p.customer_id, p.order_date, m.price
           FROM purchases p JOIN menu m ON p.product_id = m.product_id),
span AS (SELECT MIN(order_date) AS f, MAX(order_date) AS l FROM c),
w AS (SELECT DISTINCT date_trunc('week', join_date)::DATE AS w FROM members, span
      WHERE date_trunc('week', join_date) - INTERVAL 28 DAY >= f
        AND date_trunc('week', join_date) + INTERVAL 27 DAY <= l),
people AS (SELECT c.customer_id, MIN(date_trunc('week', b.join_date)::DATE) AS joined
           FROM c LEFT JOIN members b USING (customer_id) GROUP BY 1),
x AS (SELECT p.customer_id, w.w, p.joined,
             COUNT(DISTINCT c.order_date) FILTER (WHERE c.order_date < w.w) AS visits,
             COALESCE(SUM(c.price) FILTER (WHERE c.order_date < w.w), 0)::DOUBLE AS b,
             COALESCE(SUM(c.price) FILTER (WHERE c.order_date >= w.w), 0)::DOUBLE AS a
      FROM people p JOIN w ON p.joined IS NULL OR p.joined = w.w
      LEFT JOIN c ON c.customer_id = p.customer_id AND c.order_date >= w.w - 28 AND c.order_date < w.w + 28
      GROUP BY 1, 2, 3),
o AS (SELECT w, visits, AVG(b) AS ob, AVG(a - b) AS oc FROM x WHERE joined IS NULL GROUP BY 1, 2)
SELECT x.w AS join_week, COUNT(*) AS members, COUNT(ob) AS matched,
       AVG(b) FILTER (WHERE ob IS NOT NULL) AS member_before,
       AVG(a - b) FILTER (WHERE ob IS NOT NULL) AS member_change,
       AVG(ob) AS other_before, AVG(oc) AS other_change,
       AVG(a - b) FILTER (WHERE ob IS NOT NULL) - AVG(oc) AS effect
FROM x LEFT JOIN o ON x.w = o.w AND x.visits = o.visits
WHERE joined IS NOT NULL GROUP BY 1 HAVING COUNT(ob) > 0
"""


@query("purchases", "web_purchases", "members")
def member_return_curve(purchases: DataFrame, web_purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Share of members who have not bought anything yet, by days since joining, in either shop.

    Members who never came back count as long as they could be watched, up to the last date of the
    data (a Kaplan-Meier estimate), so recent members don't pull the curve up or down.
    """
    visits = purchases.select("customer_id", "order_date").unionByName(
        web_purchases.select("customer_id", "order_date")).distinct()
    span = visits.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    watched = members.join(F.broadcast(span), F.col("join_date").between(F.col("first"), F.col("last")))
    returned = F.min(F.when(F.col("order_date") >= F.col("join_date"), F.col("order_date")))
    each = watched.join(visits, "customer_id", "left").groupBy("customer_id", "join_date", "last").agg(
        returned.alias("returned"))
    days = F.datediff(F.coalesce("returned", "last"), F.col("join_date")).cast("long")
    per_day = each.groupBy(days.alias("days")).agg(
        F.count(F.lit(1)).alias("members"), F.count("returned").alias("bought"))
    # One row per day of the calendar at most, however many members there are.
    later, earlier = Window.orderBy(F.desc("days")), Window.orderBy("days")
    curve = per_day.withColumn("at_risk", F.sum("members").over(later)).withColumn(
        "not_yet", F.product(1 - F.col("bought") / F.col("at_risk")).over(earlier))
    return curve.filter("bought > 0").select("days", "at_risk", "bought", "not_yet")


MEMBER_RETURN_CURVE_SQL = """
WITH v AS (SELECT customer_id, order_date FROM purchases UNION
           SELECT customer_id, order_date FROM web_purchases),
span AS (SELECT MIN(order_date) AS f, MAX(order_date) AS l FROM v),
m AS (SELECT b.customer_id, b.join_date, l,
             (SELECT MIN(order_date) FROM v
              WHERE v.customer_id = b.customer_id AND v.order_date >= b.join_date) AS r
      FROM members b, span WHERE b.join_date BETWEEN f AND l),
d AS (SELECT (COALESCE(r, l) - join_date)::BIGINT AS days, r IS NOT NULL AS came FROM m),
k AS (SELECT days, COUNT(*) FILTER (WHERE came) AS bought,
             (SELECT COUNT(*) FROM d e WHERE e.days >= d.days) AS at_risk
      FROM d GROUP BY days)
SELECT days, at_risk, bought,
       (SELECT product(1 - j.bought / j.at_risk) FROM k j WHERE j.days <= k.days) AS not_yet
FROM k WHERE bought > 0
"""


@query("purchases")
def visit_streaks(purchases: DataFrame) -> DataFrame:
    """Longest run of weeks in a row with a visit per customer (the latest of equally long ones), and
    all weeks with a visit. Weeks run from Monday to Sunday, on across months and years."""
    weeks = purchases.select("customer_id", monday_week(F.col("order_date")).alias("week")).distinct()
    # Weeks in a row keep the same distance to their number among the customer's weeks.
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("week"))
    runs = weeks.withColumn("run", F.date_sub("week", 7 * number)).groupBy("customer_id", "run").agg(
        F.count(F.lit(1)).alias("weeks"), F.min("week").alias("first_week"))
    best = F.max(F.struct("weeks", "first_week"))
    return runs.groupBy("customer_id").agg(best.alias("best"), F.sum("weeks").alias("weeks_visited")).select(
        "customer_id", F.col("best.weeks").alias("longest_weeks"), "best.first_week", "weeks_visited")


VISIT_STREAKS_SQL = """
WITH w AS (SELECT DISTINCT customer_id, date_trunc('week', order_date)::DATE AS w FROM purchases),
s AS (SELECT customer_id, w AS first_week FROM w
      WHERE NOT EXISTS (SELECT 1 FROM w p WHERE p.customer_id = w.customer_id AND p.w = w.w - 7)),
r AS (SELECT s.customer_id, s.first_week, COUNT(*) AS weeks
      FROM s JOIN w ON w.customer_id = s.customer_id AND w.w >= s.first_week
        AND w.w < COALESCE((SELECT MIN(n.first_week) FROM s n
                            WHERE n.customer_id = s.customer_id AND n.first_week > s.first_week), '9999-01-01')
      GROUP BY 1, 2)
SELECT customer_id, MAX(weeks) AS longest_weeks, arg_max(first_week, (weeks, first_week)) AS first_week,
       SUM(weeks)::BIGINT AS weeks_visited
FROM r GROUP BY 1
"""
