"""Hand-made inputs with answers worked out by hand for every query of the original report
and its corrected variants."""

from decimal import Decimal

import pytest

from fixtures import d, pizzeria, restaurant
from tavola.plans import delivery, ingredients, loyalty, orders


def bag(df, *columns):
    cols = columns or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def shop(spark):
    return restaurant(spark)


@pytest.fixture(scope="module")
def pizza(spark):
    return pizzeria(spark)


def run(q, tables):
    return q.transform(*(tables[name] for name in q.tables))


def test_customer_total_spend(shop):
    out = loyalty.customer_total_spend.transform(shop[0], shop[1])
    assert bag(out) == [("P", Decimal("29.00")), ("Q", Decimal("11.00")), ("R", Decimal("10.00"))]


def test_customer_visit_days(shop):
    assert bag(loyalty.customer_visit_days.transform(shop[0])) == [("P", 4), ("Q", 2), ("R", 1)]


def test_customer_first_items_keeps_ties_and_repeats(shop):
    out = loyalty.customer_first_items.transform(shop[0], shop[1])
    assert bag(out) == sorted([("P", "udon"), ("P", "gyoza"), ("Q", "sushi"), ("R", "udon"),
                               ("R", "udon")])


def test_top_item_by_customer(shop):
    out = loyalty.top_item_by_customer.transform(shop[0], shop[1])
    assert bag(out) == [("P", "udon", 3), ("R", "udon", 2)]


def test_customer_favorite_items(shop):
    out = loyalty.customer_favorite_items.transform(shop[0], shop[1])
    assert bag(out) == sorted([("P", "udon"), ("Q", "sushi"), ("Q", "gyoza"), ("R", "udon")])


def test_member_first_items(shop):
    out = loyalty.member_first_items.transform(*shop)
    assert bag(out) == [("P", d(1, 10), "udon"), ("Q", d(2, 1), "gyoza")]


def test_member_last_items_before(shop):
    out = loyalty.member_last_items_before.transform(*shop)
    assert bag(out) == sorted([("P", d(1, 3), "udon"), ("P", d(1, 3), "gyoza"),
                               ("Q", d(1, 5), "sushi")])


def test_member_spend_before(shop):
    out = loyalty.member_spend_before.transform(*shop)
    assert bag(out) == [("P", 2, Decimal("8.00")), ("Q", 1, Decimal("8.00"))]


def test_loyalty_points(shop):
    out = loyalty.loyalty_points.transform(shop[0], shop[1])
    assert bag(out) == [("P", Decimal("370.00")), ("Q", Decimal("190.00")),
                        ("R", Decimal("100.00"))]


def test_loyalty_points_promo_does_not_stack(shop):
    out = loyalty.loyalty_points_promo.transform(*shop)
    assert bag(out) == [("P", Decimal("450.00")), ("Q", Decimal("160.00"))]


def test_member_purchase_ranking(shop):
    out = loyalty.member_purchase_ranking.transform(*shop)
    got = bag(out, "customer_id", "order_date", "product_name", "member", "ranking")
    expected = sorted([
        ("P", d(1, 3), "udon", "N", None), ("P", d(1, 3), "gyoza", "N", None),
        ("P", d(1, 10), "udon", "Y", 1), ("P", d(1, 16), "sushi", "Y", 2),
        ("P", d(1, 16), "gyoza", "Y", 2), ("P", d(1, 17), "udon", "Y", 3),
        ("Q", d(1, 5), "sushi", "N", None), ("Q", d(2, 1), "gyoza", "Y", 1),
        ("R", d(1, 4), "udon", "N", None), ("R", d(1, 4), "udon", "N", None),
    ], key=lambda r: tuple("" if v is None else v for v in r))
    assert sorted(got, key=lambda r: tuple("" if v is None else v for v in r)) == expected


@pytest.mark.parametrize("query,expected", [
    (orders.items_ordered, [(5,)]),
    (orders.unique_orders, [(4,)]),
    (orders.runner_delivered_orders, [(1, 2), (2, 1)]),
    (orders.delivered_by_type, [("Garden", 2), ("Plain", 2)]),
    (orders.customer_orders_by_type, [(7, "Garden", 1), (7, "Plain", 2), (8, "Garden", 1),
                                      (8, "Plain", 1)]),
    (orders.largest_delivered_order, [(1, 2)]),
    (orders.customer_changed_items, [(7, 2, 1), (8, 1, 0)]),
    (orders.customer_changed_items_fixed, [(7, 1, 2), (8, 1, 0)]),
    (orders.items_with_both_changes, [(2,)]),
    (orders.volume_by_hour, [(12, 2), (18, 3)]),
    (orders.volume_by_weekday, [("Mon", 2), ("Tue", 2), ("Wed", 1)]),
    (orders.volume_by_weekday_fixed, [("Mon", 1), ("Tue", 2), ("Wed", 1)]),
    (delivery.runner_signups_by_week, [(d(1, 1), 1), (d(1, 8), 2)]),
    (delivery.runner_signups_by_week_fixed, [(d(1, 1), 2), (d(1, 8), 1)]),
    (delivery.runner_avg_pickup_minutes, [(1, 15.0), (2, 6.0)]),
    (delivery.runner_avg_pickup_minutes_fixed, [(1, 17.5), (2, 6.0)]),
    (delivery.order_prep_time, [(1, 600, 2), (2, 1500, 1), (3, 360, 1)]),
    (delivery.prep_time_by_order_size, [(1, 15.5), (2, 10.0)]),
    (delivery.customer_avg_distance, [(7, 9.75), (8, 9.0)]),
    (delivery.delivery_duration_range, [(15,)]),
    (delivery.delivery_speed, [(1, 1, 0.6), (1, 2, 5.0), (2, 3, 0.3)]),
    (delivery.delivery_speed_fixed, [(1, 1, 0.6), (1, 2, 0.5), (2, 3, 0.3)]),
    (delivery.runner_success_rate, [(1, 2, 2, 1.0), (2, 2, 1, 0.5), (3, 1, 1, 1.0)]),
    (delivery.runner_success_rate_fixed, [(1, 2, 2, 1.0), (2, 2, 1, 0.5), (3, 1, 0, 0.0)]),
    (ingredients.standard_ingredients, [("Garden", "Basil"), ("Garden", "Cheese"),
                                        ("Garden", "Olive"), ("Plain", "Cheese"),
                                        ("Plain", "Tomato")]),
    (ingredients.most_common_extra, [("Tomato", 2)]),
    (ingredients.most_common_exclusion, [("Cheese", 2)]),
    (ingredients.ingredient_usage, [("Basil", 1), ("Cheese", 3), ("Olive", 3), ("Tomato", 3)]),
])
def test_pizza_queries(pizza, query, expected):
    out = run(query, pizza)
    rows = bag(out)
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    assert rows == sorted(expected)


def test_order_item_labels_merges_lines_and_drops_null_exclusions(pizza):
    out = run(ingredients.order_item_labels, pizza)
    assert bag(out) == [
        (1, 1, "Plain", "Cheese", "Olive, Tomato", "Plain - Exlude Cheese - Extra Olive, Tomato"),
        (3, 2, "Garden", "Basil, Cheese", "Cheese", "Garden - Exlude Basil, Cheese - Extra Cheese"),
        (4, 1, "Plain", "", "Tomato", "Plain - Extra Tomato"),
    ]


def test_order_item_labels_fixed_one_row_per_line(pizza):
    out = run(ingredients.order_item_labels_fixed, pizza)
    assert sorted(r["customer_order"] for r in out.collect()) == sorted([
        "Plain", "Plain - Exclude Cheese - Extra Olive, Tomato", "Garden",
        "Garden - Exclude Basil, Cheese - Extra Cheese", "Plain - Extra Tomato"])


def test_order_ingredient_lists(pizza):
    out = run(ingredients.order_ingredient_lists, pizza)
    assert bag(out, "rn", "order_name") == [
        (1, "Plain - Cheese, Tomato"), (2, "Plain - 2x Tomato"),
        (3, "Garden - Basil, Cheese, Olive"), (4, "Garden - Olive"),
        (5, "Plain - 2x Tomato, Cheese")]


def test_order_ingredient_lists_fixed(pizza):
    out = run(ingredients.order_ingredient_lists_fixed, pizza)
    assert bag(out, "rn", "order_name") == [
        (1, "Plain: Cheese, Tomato"), (2, "Plain: Olive, 2xTomato"),
        (3, "Garden: Basil, Cheese, Olive"), (4, "Garden: Cheese, Olive"),
        (5, "Plain: Cheese, 2xTomato")]
