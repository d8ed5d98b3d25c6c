"""Small hand-made tables with known answers; every row is invented for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tavola.sources import SCHEMAS


def d(month: int, day: int) -> dt.date:
    return dt.date(2021, month, day)


def t(month: int, day: int, hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2021, month, day, hour, minute)


def restaurant(spark):
    menu = spark.createDataFrame(
        [(1, "sushi", Decimal("8.00")), (2, "udon", Decimal("5.00")), (3, "gyoza", Decimal("3.00"))],
        SCHEMAS["menu"])
    members = spark.createDataFrame([("P", d(1, 10)), ("Q", d(1, 28))], SCHEMAS["members"])
    purchases = spark.createDataFrame([
        ("P", d(1, 3), 2), ("P", d(1, 3), 3), ("P", d(1, 10), 2), ("P", d(1, 16), 1),
        ("P", d(1, 16), 3), ("P", d(1, 17), 2), ("Q", d(1, 5), 1), ("Q", d(2, 1), 3),
        ("R", d(1, 4), 2), ("R", d(1, 4), 2),
    ], SCHEMAS["purchases"])
    return purchases, menu, members


def pizzeria(spark):
    names = spark.createDataFrame([(1, "Plain"), (2, "Garden")], SCHEMAS["pizza_names"])
    toppings = spark.createDataFrame([(1, "Basil"), (2, "Cheese"), (3, "Olive"), (4, "Tomato")],
                                     SCHEMAS["pizza_toppings"])
    recipes = spark.createDataFrame([(1, "2, 4"), (2, "1, 2, 3")], SCHEMAS["pizza_recipes"])
    runners = spark.createDataFrame([(1, d(1, 1)), (2, d(1, 4)), (3, d(1, 8))],
                                    SCHEMAS["runners"])
    lines = spark.createDataFrame([
        (1, 7, 1, "", None, t(1, 11, 18, 0)),
        (1, 7, 1, "2", "3, 4", t(1, 11, 18, 0)),
        (2, 7, 2, None, "null", t(1, 12, 12, 30)),
        (3, 8, 2, "1, 2", "2", t(1, 12, 12, 45)),
        (4, 8, 1, "null", "4", t(1, 13, 18, 10)),
    ], SCHEMAS["customer_orders"])
    couriers = spark.createDataFrame([
        (1, 1, "2021-01-11 18:10:00", "12km", "20 minutes", None),
        (2, 1, "2021-01-12 12:55:00", "7.5 km", "15mins", ""),
        (3, 2, "2021-01-12 12:51:00", "9", "30", "null"),
        (4, 2, "null", "null", "null", "customer cancelled"),
        (5, 3, None, None, None, None),
    ], SCHEMAS["runner_orders"])
    return {"pizza_names": names, "pizza_toppings": toppings, "pizza_recipes": recipes,
            "runners": runners, "customer_orders": lines, "runner_orders": couriers}
