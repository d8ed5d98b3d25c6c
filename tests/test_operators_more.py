"""The remaining operators against answers worked out by hand, and property-based checks of
numbering, top-per-group and pair counting on generated rows."""

import datetime as dt
import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions import id_tokens
from tavola.operators import (
    around_milestone, apply_recipe, clean_missing, count_by_period, elapsed_between, join_labels,
    number_rows, parse_quantity, resolve_id_list, score_points, top_per_group,
)
from tavola.plans import ingredients

PROPERTY = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_resolve_id_list_rows_and_arrays(spark):
    lines = spark.createDataFrame([(1, "2, 9, 2"), (2, None), (3, "null"), (4, "1")],
                                  "line long, ids string")
    names = spark.createDataFrame([(1, "Basil"), (2, "Cheese")], "id long, name string")
    rows = resolve_id_list(lines, "ids", names, "id", "name").collect()
    assert sorted((r.line, r.token, r.name) for r in rows) == [
        (1, "2", "Cheese"), (1, "2", "Cheese"), (1, "9", None), (4, "1", "Basil")]
    known = resolve_id_list(lines, "ids", names, "id", "name", keep_unknown=False).count()
    assert known == 3
    arrays = resolve_id_list(lines, "ids", names, "id", "name", explode=False).collect()
    assert sorted((r.line, r.name) for r in arrays) == [
        (1, ["Cheese", "Cheese"]), (2, []), (3, []), (4, ["Basil"])]


def test_join_labels_sorted_distinct(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "b"), ("a", "x"), ("b", None)],
                               "k string, v string")
    assert sorted(map(tuple, join_labels(df, ["k"], "v").collect())) == [("a", "b, x"), ("b", "")]


def test_apply_recipe_is_a_bag(spark):
    lines = spark.createDataFrame([(1, "2", "2, 2, 5"), (2, None, None), (9, "", "3")],
                                  "pizza long, ex string, add string")
    recipes = spark.createDataFrame([(1, "1, 2"), (2, "3, 3")], "pizza long, toppings string")
    out = apply_recipe(lines, recipes, "pizza", id_tokens("ex"), id_tokens("add")).collect()
    assert sorted((r.pizza, r.items) for r in out) == [
        (1, ["1", "2", "2", "5"]), (2, ["3", "3"]), (9, ["3"])]


def test_clean_missing_and_parse_quantity(spark):
    df = spark.createDataFrame([("null", "7.5 km"), ("", "12km"), ("x", "null")],
                               "a string, d string")
    cleaned = clean_missing(df, ["a"], suffix="_clean").collect()
    assert [(r.a, r.a_clean) for r in cleaned] == [("null", None), ("", None), ("x", "x")]
    parsed = [parse_quantity(df, "d", mode).collect() for mode in ("before_unit", "digits",
                                                                    "decimal")]
    assert [float(r.d_value) if r.d_value is not None else None for r in parsed[0]] == [7.5, 12.0,
                                                                                        None]
    assert [r.d_value for r in parsed[1]] == [75, 12, None]
    assert [r.d_value for r in parsed[2]] == [7.5, 12.0, None]


def test_count_by_period(spark):
    times = [dt.datetime(2021, 1, 1, 23, 59), dt.datetime(2021, 1, 4, 0, 1),
             dt.datetime(2021, 1, 7, 12, 0), dt.datetime(2021, 1, 8, 12, 0)]
    df = spark.createDataFrame([(i % 2, t) for i, t in enumerate(times)], "o long, t timestamp_ntz")
    week = sorted(map(tuple, count_by_period(df, "t", "week").collect()))
    assert week == [(dt.date(2020, 12, 28), 1), (dt.date(2021, 1, 4), 3)]
    anchored = sorted(map(tuple, count_by_period(df, "t", "anchored_week",
                                                 anchor=dt.date(2021, 1, 1)).collect()))
    assert anchored == [(dt.date(2021, 1, 1), 3), (dt.date(2021, 1, 8), 1)]
    hours = sorted(map(tuple, count_by_period(df, "t", "hour", distinct="o").collect()))
    assert hours == [(0, 1), (12, 2), (23, 1)]


def test_elapsed_between_line_and_key_grain(spark):
    starts = spark.createDataFrame([(1, dt.datetime(2021, 1, 1, 10, 0)),
                                    (1, dt.datetime(2021, 1, 1, 10, 5)),
                                    (2, dt.datetime(2021, 1, 1, 11, 0))], "k long, s timestamp_ntz")
    ends = spark.createDataFrame([(1, dt.datetime(2021, 1, 1, 10, 10)),
                                  (2, dt.datetime(2021, 1, 1, 10, 59))], "k long, e timestamp_ntz")
    lines = sorted(r.seconds for r in elapsed_between(starts, ends, "k", "s", "e").collect())
    assert lines == [-60, 300, 600]
    keys = sorted(r.seconds for r in elapsed_between(starts, ends, "k", "s", "e",
                                                     per_key=True).collect())
    assert keys == [-60, 600]


def test_around_milestone_sides(spark):
    d = dt.date
    events = spark.createDataFrame([("a", d(2021, 1, 1)), ("a", d(2021, 1, 3)),
                                    ("a", d(2021, 1, 3)), ("a", d(2021, 1, 5)),
                                    ("b", d(2021, 1, 2))], "k string, t date")
    marks = spark.createDataFrame([("a", d(2021, 1, 3))], "k string, at date")
    before = around_milestone(events, marks, "k", "t", "at", "before").collect()
    assert [r.t for r in before] == [d(2021, 1, 1)]
    after = around_milestone(events, marks, "k", "t", "at", "on_or_after", nearest=True).collect()
    assert sorted(r.t for r in after) == [d(2021, 1, 3), d(2021, 1, 3)]


def test_score_points_first_multiplier_wins(spark):
    df = spark.createDataFrame([("a", 2.0, True, True), ("a", 1.0, False, True),
                                ("b", 3.0, False, False)], "k string, p double, x boolean, y boolean")
    out = score_points(df, ["k"], F.col("p"), 10, [(F.col("x"), 2), (F.col("y"), 3)]).collect()
    assert sorted((r.k, float(r.total_points)) for r in out) == [("a", 70.0), ("b", 30.0)]


rows_strategy = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3),
                                   st.one_of(st.none(), st.sampled_from(["a", "b"]))),
                         min_size=0, max_size=60)


@PROPERTY
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_number_rows_property(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, j long, s string")
    out = number_rows(df, ["k", "j", "s"], partitions=parts).collect()
    assert sorted(r.rn for r in out) == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.j, r.s) for r in sorted(out, key=lambda r: r.rn)]
    key = lambda t: (t[0], t[1], (0, "") if t[2] is None else (1, t[2]))
    assert ordered == sorted(rows, key=key)


@PROPERTY
@given(rows=st.lists(st.tuples(st.sampled_from("xyz"), st.integers(0, 5)), max_size=40))
def test_top_per_group_property(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    got = Counter(map(tuple, top_per_group(df, ["g"], "v", descending=True).collect()))
    best = {g: max(v for gg, v in rows if gg == g) for g, _ in rows}
    assert got == Counter((g, v) for g, v in rows if v == best[g])


def test_number_rows_with_adaptive_partitioning(spark):
    rows = [(i % 7, i % 3, None if i % 5 == 0 else "x") for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, j long, s string").repartition(9)
    out = number_rows(df, ["k", "j", "s"]).collect()
    assert sorted(r.rn for r in out) == list(range(1, 2001))
    ordered = [(r.k, r.j, r.s) for r in sorted(out, key=lambda r: r.rn)]
    assert ordered == sorted(rows, key=lambda t: (t[0], t[1], (0, "") if t[2] is None else (1, t[2])))


@PROPERTY
@given(pairs=st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)),
                      min_size=1, max_size=30),
       digits=st.integers(0, 3))
def test_round_ratio_matches_exact_fractions(spark, pairs, digits):
    from fractions import Fraction

    from tavola.functions import round_ratio

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d"), digits).alias("r")).collect()]
    scale = 10 ** digits
    want = []
    for n, d in pairs:
        exact = Fraction(abs(n), d) * scale
        units = int(exact) + (1 if exact - int(exact) >= Fraction(1, 2) else 0)
        want.append((-units if n < 0 else units) / scale)
    assert got == want


def test_toppings_of_one_name_are_counted_by_id(spark):
    from fixtures import pizzeria

    t = pizzeria(spark)
    toppings = spark.createDataFrame([(1, "Basil"), (2, "Cheese"), (3, "Olive"), (4, "Cheese")],
                                     t["pizza_toppings"].schema)
    rows = ingredients.order_ingredient_lists_fixed.transform(
        t["customer_orders"], t["pizza_recipes"], toppings, t["pizza_names"]).collect()
    assert [r.order_name for r in rows if r.rn == 1] == ["Plain: Cheese, Cheese"]
