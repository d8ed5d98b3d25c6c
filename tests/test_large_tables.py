"""Large tables get more tasks, not larger ones, and travel once. What counts as large is lowered for the tests."""

import pytest

from tavola.operators import spread
from tavola.plans import jobs
from tavola.session import session_for


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tasks_grow_in_number_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 10)
    rows = spark.range(1000).withColumnRenamed("id", "k")
    out = spread.spread_by(rows, "k")
    assert out.rdd.getNumPartitions() == 100 and out.count() == 1000
    few = spark.range(10)
    assert spread.spread_by(few, "id") is few


def test_loyalty_report_deals_purchases_out_once(spark, data_dir, tmp_path, monkeypatch):
    dealt = []
    monkeypatch.setattr(jobs, "spread_by", lambda df, *keys: dealt.append(keys) or df.repartition(9, *keys))
    out = jobs.run_loyalty_report(spark, f"{data_dir}/sf0.001", str(tmp_path / "report"))
    assert dealt == [("customer_id",)] and out.count() > 0


def test_checks_get_more_tasks_for_more_rows(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = [int(session_for(spark, n).conf.get("spark.sql.shuffle.partitions")) for n in (0, 600_000_000)]
    assert tasks == [usual, 300] and int(spark.conf.get("spark.sql.shuffle.partitions")) == usual
