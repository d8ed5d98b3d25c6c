"""Validated loading and cleaning: every input row is accounted for exactly once, and rows
that fail validation are reported with a reason."""

import os

import pytest
from pyspark.sql import functions as F

from tavola.plans.cleaning import (
    run_clean_customer_orders, run_clean_runner_orders, run_ingest_purchases,
)
from tavola.sources import read_table
from tavola.sources.outputs import read_output


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_ingest_accounts_for_every_purchase(spark, root, tmp_path):
    target = str(tmp_path / "ingest")
    valid = run_ingest_purchases(spark, root, target)
    sales = read_output(spark, target, "sales")
    purchases = read_table(spark, root, "purchases")
    menu_ids = read_table(spark, root, "menu").select("product_id")
    counts = {r.outcome: r["count"] for r in sales.groupBy("outcome").count().collect()}
    assert counts["valid"] == valid.count() == purchases.join(menu_ids, "product_id").count()
    assert sum(counts.values()) == purchases.count()
    reasons = {r.reason: r["count"] for r in
               sales.filter("outcome = 'quarantine'").groupBy("reason").count().collect()}
    assert reasons["missing product"] == purchases.filter(F.col("product_id").isNull()).count()
    unknown = purchases.filter(F.col("product_id").isNotNull()).join(menu_ids, "product_id",
                                                                       "left_anti").count()
    assert reasons.get("unknown product", 0) == unknown


def test_clean_lines_keep_every_line_and_report_unknown_ids(spark, root, tmp_path):
    target = str(tmp_path / "lines")
    lines = run_clean_customer_orders(spark, root, target)
    raw = read_table(spark, root, "customer_orders")
    assert lines.count() == raw.count()
    assert sorted(map(tuple, lines.select("order_id", "pizza_id", "exclusions", "extras")
                      .collect()), key=str) == sorted(
        map(tuple, raw.select("order_id", "pizza_id", "exclusions", "extras").collect()), key=str)
    problems = read_output(spark, target, "problems")
    toppings = read_table(spark, root, "pizza_toppings").select("topping_id")
    ids = lines.select(F.explode(F.concat("exclusion_ids", "extra_ids")).alias("topping_id"))
    unknown = {r.topping_id for r in ids.join(toppings, "topping_id", "left_anti").collect()}
    reported = {r.bad_id for r in problems.filter("reason = 'unknown topping'").collect()}
    assert reported == unknown


def test_clean_courier_rows_report_unparsable_text(spark, root, tmp_path):
    target = str(tmp_path / "couriers")
    rows = run_clean_runner_orders(spark, root, target)
    assert rows.count() == read_table(spark, root, "runner_orders").count()
    problems = read_output(spark, target, "problems")
    blank_pickups = rows.filter(F.col("pickup_time") == "").count()
    assert problems.filter((F.col("column_name") == "pickup_time") & (F.col("value") == "")
                           ).count() == blank_pickups
    assert problems.filter(F.col("value") == "null").count() == 0
