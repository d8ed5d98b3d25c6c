"""Membership, assortment, trips and topping demand against plain versions and planted patterns. All
rows are invented for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tavola.operators.changes import level_periods, period_table
from tavola.plans import membership, trips
from tavola.sources import SCHEMAS

MONDAY = dt.date(2021, 1, 4)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def menu(spark, n=6):
    return spark.createDataFrame([(k, f"Dish {k}", Decimal(10)) for k in range(1, n + 1)], SCHEMAS["menu"])


def bought(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["purchases"])


def test_membership_effect_finds_a_planted_change(spark):
    # Everybody buys once a week; members buy a second item from the week of joining on.
    people = [f"{kind}{k}" for kind in "mo" for k in range(20)]
    rows = [(p, day(7 * week + k % 5), 1) for week in range(10) for k, p in enumerate(people)]
    rows += [(p, day(7 * week), 1) for week in range(5, 10) for p in people if p[0] == "m"]
    rows += [("o0", day(69), None)]
    members = spark.createDataFrame([(p, day(37)) for p in people if p[0] == "m"] + [("away", day(37))],
                                    SCHEMAS["members"])
    row, = membership.membership_effect.transform(bought(spark, rows), menu(spark), members).collect()
    assert (row.join_week, row.members, row.matched) == (day(35), 20, 20)
    assert row.member_before == row.other_before == 40
    assert (row.member_change, row.other_change, row.effect) == (40, 0, 40)


def test_membership_effect_without_counterparts(spark):
    members = spark.createDataFrame([("a", day(30))], SCHEMAS["members"])
    for rows in ([], [("a", day(7 * k), 1) for k in range(10)]):
        assert membership.membership_effect.transform(bought(spark, rows), menu(spark), members).count() == 0


def test_return_curve_by_hand(spark):
    members = spark.createDataFrame([(c, day(0)) for c in "abcd"] + [("late", day(6)), ("old", day(-9))],
                                    SCHEMAS["members"])
    shop = bought(spark, [("x", day(0), 1), ("a", day(2), 1), ("a", day(2), 1), ("b", day(5), None), ("x", day(8), 1)])
    web = spark.createDataFrame([("c", day(2), 1), ("b", day(6), 1)], SCHEMAS["web_purchases"])
    curve = membership.member_return_curve.transform(shop, web, members).orderBy("days").collect()
    # "late" can only be watched for two days, "d" for eight.
    assert [(r.days, r.at_risk, r.bought) for r in curve] == [(2, 5, 2), (5, 2, 1)]
    assert [r.not_yet for r in curve] == pytest.approx([0.6, 0.3])


def test_streaks_against_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(c, dt.date(2020, 12, 1) + dt.timedelta(days=rng.randrange(90)), 1) for c in "abcdef" for _ in range(9)]
    found = {r.customer_id: (r.longest_weeks, r.first_week, r.weeks_visited)
             for r in membership.visit_streaks.transform(bought(spark, rows + rows[:5])).collect()}
    for customer in "abcdef":
        weeks = sorted({d - dt.timedelta(days=d.weekday()) for c, d, _ in rows if c == customer})
        best = (0, None)
        for first in weeks:
            length = 1
            while first + dt.timedelta(days=7 * length) in weeks:
                length += 1
            best = max(best, (length, first), key=lambda b: (b[0], b[1] or dt.date.min))
        assert found[customer] == (*best, len(weeks))


def test_double_bookings_against_all_pairs(spark):
    rng = random.Random(2)
    rows = []
    for k in range(300):
        start = dt.datetime(2021, 1, 1, 22) + dt.timedelta(minutes=5 * rng.randrange(100))
        rows.append((k, rng.choice([1, 1, 1, 2]), str(start), "1km", rng.choice(["5 minutes", "30", "7.5mins", "0", "x"]), None))
    rows.append(rows[0])
    spans = [(o, r, dt.datetime.fromisoformat(p), {"5": 5, "3": 30, "7": 7.5}.get(d[0], 0)) for o, r, p, _, d, _ in rows]
    spans = [(o, r, p, p + dt.timedelta(minutes=m)) for o, r, p, m in spans if m]
    expected = Counter()
    for i, a in enumerate(spans):
        n = sum(a[1] == b[1] and a[2] < b[3] and b[2] < a[3] for j, b in enumerate(spans) if i != j)
        if n:
            expected[*a, n] += 1
    couriers = spark.createDataFrame(rows, SCHEMAS["runner_orders"])
    assert Counter(tuple(r) for r in trips.courier_double_bookings.transform(couriers).collect()) == expected


def plain_periods(values, least=7):
    """The best cut by trying all: cost, number of periods and starts."""
    n = len(values)
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    cuts = [c for k in range(n // least) for c in combinations(range(least, n - least + 1), k)]
    def cost(cut):
        edges = [0, *cut, n]
        if any(b - a < least for a, b in zip(edges, edges[1:])):
            return (np.inf,)
        return (round(sum(np.var(values[a:b]) * (b - a) + penalty for a, b in zip(edges, edges[1:])), 6), len(cut), cut)
    return [0, *min(cost(c) for c in cuts)[2]]


def test_level_periods_against_all_cuts():
    rng = np.random.default_rng(4)
    for n in (14, 20, 26, 30):
        for step in (0, 3, 30):
            values = rng.poisson(20, n) + np.where(np.arange(n) >= n // 2, step, 0).astype(float)
            assert level_periods(values) == plain_periods(values)
    assert level_periods(np.ones(40)) == [0] and level_periods(np.arange(13.0)) == [0]


def test_a_planted_shift_in_use_is_found():
    days = [day(k) for k in range(0, 60) if k != 5]
    units = [10 + k % 2 if k < 31 else 25 + k % 2 for k in range(0, 60) if k != 5]
    found = period_table(days, units, day(0), day(59))
    assert list(found.period_start) == [day(0), day(31)] and list(found.period_end) == [day(30), day(59)]
