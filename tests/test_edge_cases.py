"""Edge cases on small invented tables: empty inputs, a fully excluded recipe, zero and
unreadable durations, unknown ids and one group holding a third of all rows."""

import datetime as dt

import pytest

from fixtures import pizzeria, restaurant
from tavola.plans import delivery, ingredients, loyalty, orders
from tavola.sources import SCHEMAS


def empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


@pytest.mark.parametrize("query", [
    loyalty.customer_total_spend, loyalty.customer_first_items, loyalty.member_first_items,
    loyalty.loyalty_points_promo, loyalty.member_purchase_ranking, loyalty.top_item_by_customer,
])
def test_loyalty_queries_on_empty_purchases(spark, query):
    purchases, menu, members = restaurant(spark)
    tables = {"purchases": empty(spark, "purchases"), "menu": menu, "members": members}
    assert query.transform(*(tables[t] for t in query.tables)).count() == 0


def test_keyless_aggregates_on_empty_lines(spark):
    tables = pizzeria(spark)
    tables["customer_orders"] = empty(spark, "customer_orders")
    assert orders.items_ordered.transform(tables["customer_orders"]).first()[0] == 0
    both = orders.items_with_both_changes.transform(tables["customer_orders"],
                                                    tables["runner_orders"]).first()[0]
    assert both is None
    assert orders.largest_delivered_order.transform(tables["customer_orders"],
                                                    tables["runner_orders"]).count() == 0
    assert ingredients.most_common_extra.transform(tables["customer_orders"],
                                                   tables["pizza_toppings"]).count() == 0


def _lines(spark, rows):
    base = dt.datetime(2021, 1, 11, 18, 0)
    return spark.createDataFrame([(o, 7, p, x, e, base) for o, p, x, e in rows],
                                 SCHEMAS["customer_orders"])


def test_fully_excluded_recipe_and_unknown_ids(spark):
    tables = pizzeria(spark)
    # Plain is '2, 4': line 1 excludes both; line 2 names toppings 41 and 0 that do not exist;
    # line 3 orders a pizza type with no name and no recipe.
    lines = _lines(spark, [(1, 1, "2, 4", "4"), (2, 1, "41", "0, 3, 3"), (3, 9, None, None)])
    listed = ingredients.order_ingredient_lists.transform(
        lines, tables["pizza_recipes"], tables["pizza_toppings"], tables["pizza_names"])
    assert sorted(((r.rn, r.order_name) for r in listed.collect()), key=str) == sorted(
        [(2, "Plain - Cheese, Tomato"), (3, None)], key=str)
    fixed = ingredients.order_ingredient_lists_fixed.transform(
        lines, tables["pizza_recipes"], tables["pizza_toppings"], tables["pizza_names"])
    assert sorted(((r.rn, r.order_name) for r in fixed.collect()), key=str) == sorted(
        [(1, "Plain: Tomato"), (2, "Plain: Cheese, 2xOlive, Tomato"), (3, None)], key=str)
    labels = ingredients.order_item_labels_fixed.transform(lines, tables["pizza_toppings"],
                                                           tables["pizza_names"])
    assert sorted(((r.order_id, r.customer_order) for r in labels.collect()), key=str) == sorted(
        [(1, "Plain - Exclude Cheese, Tomato - Extra Tomato"), (2, "Plain - Extra Olive"),
         (3, None)], key=str)


def test_zero_and_unreadable_durations(spark):
    couriers = spark.createDataFrame([
        (1, 1, "2021-01-11 18:10:00", "5km", "0 mins", None),
        (2, 1, "soon", "abc", "quick", None),
        (3, 2, "", "", "", ""),
    ], SCHEMAS["runner_orders"])
    speeds = {r.order_id: r.speed_km_per_min for r in
              delivery.delivery_speed_fixed.transform(couriers).collect()}
    assert speeds == {1: None, 2: None, 3: None}
    lines = _lines(spark, [(1, 1, "", ""), (2, 1, "", ""), (3, 1, "", "")])
    minutes = {r.runner_id: r.avg_min for r in
               delivery.runner_avg_pickup_minutes.transform(lines, couriers).collect()}
    assert minutes == {1: 10.0, 2: None}
    assert delivery.delivery_duration_range.transform(couriers).first()[0] == 0


def test_hot_group_with_a_third_of_the_rows(spark):
    tables = pizzeria(spark)
    hot = [(5, 1, "2", "3, 4")] * 300
    rest = [(100 + i, 1 + i % 2, "1" if i % 3 else "", "4" if i % 2 else None) for i in range(600)]
    lines = _lines(spark, hot + rest).repartition(7)
    labels = ingredients.order_item_labels.transform(lines, tables["pizza_toppings"],
                                                     tables["pizza_names"])
    row = labels.filter("order_id = 5").collect()
    assert [(r.exclusions, r.extras) for r in row] == [("Cheese", "Olive, Tomato")]
    couriers = spark.createDataFrame([(5, 1, "2021-01-11 18:30:00", "3km", "20", None)],
                                     SCHEMAS["runner_orders"])
    usage = {r.topping_name: r.topping_count for r in ingredients.ingredient_usage.transform(
        lines, couriers, tables["pizza_recipes"], tables["pizza_toppings"]).collect()}
    assert usage == {"Tomato": 600, "Olive": 300}
