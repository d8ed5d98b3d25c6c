"""Laws that tie queries together, and plan shape checks, over the sf0.01 sample."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from tavola.plans import delivery, ingredients, insights, loyalty, orders


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_volume_breakdowns_sum_to_total(spark, root):
    lines = orders.items_ordered(spark, root).first().pizzas_ordered
    assert total(orders.volume_by_hour(spark, root), "ordered_zzas") == lines
    assert total(orders.volume_by_weekday(spark, root), "ordered_zzas") == lines
    assert orders.unique_orders(spark, root).first().unique_orders <= lines


def test_changed_plus_unchanged_is_delivered_lines(spark, root):
    lines = spark.read.parquet(f"{root}/customer_orders.parquet")
    couriers = spark.read.parquet(f"{root}/runner_orders.parquet")
    per_customer = {r.customer_id: r["count"] for r in
                    orders.delivered_lines(lines, couriers).groupBy("customer_id").count().collect()}
    for q in (orders.customer_changed_items, orders.customer_changed_items_fixed):
        got = {r.customer_id: r.changed_zza + r.unchanged_zza for r in q(spark, root).collect()}
        assert got == per_customer


def test_fixed_variants_never_exceed_recorded(spark, root):
    recorded = {r.customer_id: r.changed_zza for r in
                orders.customer_changed_items(spark, root).collect()}
    for r in orders.customer_changed_items_fixed(spark, root).collect():
        assert r.changed_zza <= recorded[r.customer_id]
    recorded = {r.runner_id: r.success for r in delivery.runner_success_rate(spark, root).collect()}
    for r in delivery.runner_success_rate_fixed(spark, root).collect():
        assert r.success <= recorded[r.runner_id]


def test_ranking_has_one_row_per_counted_purchase(spark, root):
    purchases = spark.read.parquet(f"{root}/purchases.parquet")
    menu = spark.read.parquet(f"{root}/menu.parquet")
    assert (loyalty.member_purchase_ranking(spark, root).count()
            == purchases.join(menu, "product_id").count())


def test_results_survive_repartitioning(spark, root):
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet").repartition(13)
              for name in loyalty.customer_favorite_items.tables}
    a = loyalty.customer_favorite_items.transform(*(tables[n] for n in
                                                    loyalty.customer_favorite_items.tables))
    b = loyalty.customer_favorite_items(spark, root)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_numbered_lines_are_one_to_n(spark, root):
    out = ingredients.order_ingredient_lists_fixed(spark, root)
    stats = out.agg(F.min("rn"), F.max("rn"), F.count_distinct("rn"), F.count("*")).first()
    assert tuple(stats) == (1, stats[3], stats[3], stats[3])


def test_sketch_estimates_within_bounds(spark, root):
    purchases = spark.read.parquet(f"{root}/purchases.parquet")
    exact = {r.order_date: r.n for r in purchases.groupBy("order_date").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    for r in insights.approx_daily_distinct_customers(spark, root).collect():
        assert abs(r.approx_customers - exact[r.order_date]) <= 0.05 * exact[r.order_date]
    exact = {r.product_id: r.n for r in purchases.filter("product_id is not null")
             .groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in insights.approx_product_reach(spark, root).collect():
        assert abs(r.approx_customers - exact[r.product_id]) <= 0.05 * exact[r.product_id]


def test_quantiles_within_bounds(spark, root):
    from tavola.functions import delivered, first_number
    runner_orders = spark.read.parquet(f"{root}/runner_orders.parquet")
    values = {}
    for r in (runner_orders.filter(delivered("pickup_time"))
              .select("runner_id", first_number("duration").alias("m"))
              .filter("m is not null").collect()):
        values.setdefault(r.runner_id, []).append(r.m)

    def exact(vs, q):
        vs = sorted(vs)
        need = q * len(vs)
        return next(v for i, v in enumerate(vs, 1) if i >= need)

    for r in delivery.approx_delivery_minutes_quantiles(spark, root).collect():
        vs = values[r.runner_id]
        assert r.n == len(vs)
        assert abs(r.p50_min - exact(vs, 0.5)) <= 0.05 * exact(vs, 0.5)
        assert abs(r.p90_min - exact(vs, 0.9)) <= 0.05 * exact(vs, 0.9)


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("query", [
    loyalty.customer_total_spend, loyalty.member_purchase_ranking, loyalty.member_first_items,
    orders.customer_changed_items, delivery.runner_avg_pickup_minutes,
    ingredients.ingredient_usage, ingredients.order_item_labels_fixed,
    insights.weekly_active_customers,
])
def test_plans_stay_in_the_jvm_without_products(spark, root, query):
    plan = _plan(query(spark, root))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scans_prune_columns_and_push_filters(spark, root):
    plan = _plan(orders.runner_delivered_orders(spark, root))
    assert "PushedFilters: [IsNotNull(pickup_time), Not(EqualTo(pickup_time,null))]" in plan
    assert "ReadSchema: struct<order_id:bigint,runner_id:bigint,pickup_time:string>" in plan
