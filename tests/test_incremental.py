"""Exactly-once behaviour of the upserts and streams: batches merged twice, restarts after a
stop, and late rows. Input rows are invented for the tests and written as several files."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tavola.plans.upserts import (
    merge_deliveries, run_upsert_deliveries, run_upsert_monthly_revenue,
)
from tavola.plans.insights import monthly_revenue
from tavola.sources import read_table
from tavola.sources.outputs import KeyedTable
from tavola.streaming.streams import (
    customer_spend, order_status, run_customer_spend, run_hourly_order_volume, run_order_status,
    run_runner_outcomes, runner_outcomes,
)

RUNNER_SCHEMA = pa.schema([("order_id", pa.int64()), ("runner_id", pa.int64()),
                           ("pickup_time", pa.string()), ("distance", pa.string()),
                           ("duration", pa.string()), ("cancellation", pa.string())])
PURCHASE_SCHEMA = pa.schema([("customer_id", pa.string()), ("order_date", pa.date32()),
                             ("product_id", pa.int64())])
MENU_SCHEMA = pa.schema([("product_id", pa.int64()), ("product_name", pa.string()),
                         ("price", pa.decimal128(12, 2))])


def write_part(folder, name, index, rows, schema):
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(path, f"part-{index:05d}.parquet"))


FIRST = [(1, 1, "2021-01-01 10:00:00", "5km", "20 mins", None),
         (2, 1, "2021-01-01 11:00:00", "3 km", "10", ""),
         (3, 2, "null", "null", "null", "customer cancelled")]
SECOND = [(2, 1, "null", "null", "null", "shop cancelled"),
          (4, 2, "2021-01-02 09:30:00", "7.5km", "31 minutes", None)]


def deliveries(df):
    return sorted((r.order_id, r.runner_id, r.delivered, r.distance_km) for r in df.collect())


def test_upsert_replaces_and_inserts(spark, tmp_path):
    source = str(tmp_path / "in")
    write_part(source, "runner_orders", 0, FIRST, RUNNER_SCHEMA)
    write_part(source, "runner_orders", 1, SECOND, RUNNER_SCHEMA)
    out = run_upsert_deliveries(spark, source, str(tmp_path / "table"), batches=1)
    assert deliveries(out) == [(1, 1, True, 5.0), (2, 1, False, None), (3, 2, False, None),
                               (4, 2, True, 7.5)]


def test_stream_goes_on_after_a_stop_behind_the_merge(spark, tmp_path, monkeypatch):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    write_part(source, "runner_orders", 0, FIRST, RUNNER_SCHEMA)
    merge = KeyedTable.merge

    def stop_after(self, *args):
        merge(self, *args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(KeyedTable, "merge", stop_after)
    with pytest.raises(Exception, match="stopped for the test"):
        run_runner_outcomes(spark, source, target)
    monkeypatch.undo()
    write_part(source, "runner_orders", 1, SECOND, RUNNER_SCHEMA)
    out = run_runner_outcomes(spark, source, target).collect()
    assert {r.runner_id: r.total_orders for r in out} == {1: 3, 2: 2}


def test_merging_a_batch_twice_changes_nothing(spark):
    batch = spark.createDataFrame([(1, 1, True), (2, 2, False)],
                                  "order_id long, runner_id long, delivered boolean")
    current = spark.createDataFrame([(2, 9, True), (3, 3, True)],
                                    "order_id long, runner_id long, delivered boolean")
    once = merge_deliveries(current, batch)
    twice = merge_deliveries(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_resumes_after_a_stop(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "table")
    write_part(source, "runner_orders", 0, FIRST, RUNNER_SCHEMA)
    run_upsert_deliveries(spark, source, target, batches=1)
    write_part(source, "runner_orders", 1, SECOND, RUNNER_SCHEMA)
    out = run_upsert_deliveries(spark, source, target, batches=1)
    assert [r for r in deliveries(out) if r[0] == 2] == [(2, 1, False, None)]
    again = run_upsert_deliveries(spark, source, target, batches=1)
    assert deliveries(again) == deliveries(out)


def _menu(folder):
    write_part(folder, "menu", 0, [(1, "sushi", Decimal("8.00")), (2, "udon", Decimal("5.00"))],
               MENU_SCHEMA)


def test_monthly_revenue_late_rows_and_batch_sizes(spark, tmp_path):
    source = str(tmp_path / "in")
    _menu(source)
    d = dt.date
    write_part(source, "purchases", 0, [("A", d(2021, 1, 5), 1), ("A", d(2021, 2, 1), 2),
                                        ("B", d(2021, 2, 3), 1), ("B", d(2021, 2, 3), 1)],
               PURCHASE_SCHEMA)
    write_part(source, "purchases", 1, [("C", d(2021, 1, 30), 2), ("C", d(2021, 2, 9), None),
                                        ("C", d(2021, 2, 9), 99)], PURCHASE_SCHEMA)
    expected = [(d(2021, 1, 1), 1, 1, Decimal("8.00")), (d(2021, 1, 1), 2, 1, Decimal("5.00")),
                (d(2021, 2, 1), 1, 2, Decimal("16.00")), (d(2021, 2, 1), 2, 1, Decimal("5.00"))]
    for slices in (1, 2, 3):
        out = run_upsert_monthly_revenue(spark, source, str(tmp_path / f"t{slices}"),
                                         batches=slices)
        assert sorted(map(tuple, out.collect())) == expected


def test_stream_restart_neither_loses_nor_doubles(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    _menu(source)
    d = dt.date
    write_part(source, "purchases", 0, [("A", d(2021, 1, 5), 1), ("A", d(2021, 1, 5), 1),
                                        ("B", d(2021, 1, 6), 2)], PURCHASE_SCHEMA)
    menu = read_table(spark, source, "menu")
    first = run_customer_spend(spark, source, target)
    assert sorted(map(tuple, first.collect())) == [("A", Decimal("16.00"), 2),
                                                   ("B", Decimal("5.00"), 1)]
    # A later file with a late row for customer A and an unknown product.
    write_part(source, "purchases", 1, [("A", d(2021, 1, 1), 2), ("C", d(2021, 1, 9), 7)],
               PURCHASE_SCHEMA)
    second = run_customer_spend(spark, source, target)
    assert sorted(map(tuple, second.collect())) == [("A", Decimal("21.00"), 3),
                                                    ("B", Decimal("5.00"), 1)]
    batch = customer_spend(read_table(spark, source, "purchases"), menu)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, second.collect()))


LINE_SCHEMA = pa.schema([("order_id", pa.int64()), ("customer_id", pa.int64()),
                         ("pizza_id", pa.int64()), ("exclusions", pa.string()),
                         ("extras", pa.string()), ("order_time", pa.timestamp("us"))])


def test_streams_of_orders_go_on_in_their_folder(spark, tmp_path):
    source = str(tmp_path / "in")
    at = dt.datetime(2021, 1, 1, 9, 59)
    parts = [([(1, 7, 1, None, None, at), (1, 7, 1, None, None, at)], FIRST[1:]),
             ([(1, 7, 2, None, None, at), (4, 8, 1, None, None, at)], [FIRST[0], SECOND[1]])]
    for k, (lines, couriers) in enumerate(parts):
        # The second file of each table sorts before the first.
        write_part(source, "customer_orders", 9 - k, lines, LINE_SCHEMA)
        write_part(source, "runner_orders", 9 - k, couriers, RUNNER_SCHEMA)
        volume = run_hourly_order_volume(spark, source, str(tmp_path / "volume"))
        outcomes = run_runner_outcomes(spark, source, str(tmp_path / "outcomes"))
        status = run_order_status(spark, source, str(tmp_path / "status"))
        tables = [read_table(spark, source, t) for t in ("customer_orders", "runner_orders")]
        assert [r.ordered_zzas for r in volume.collect()] == [tables[0].count()]
        assert sorted(outcomes.collect()) == sorted(runner_outcomes(tables[1]).collect())
        assert (sorted(status.collect(), key=lambda r: r.order_id)
                == sorted(order_status(*tables).collect(), key=lambda r: r.order_id))


def test_upserts_take_a_new_file_that_sorts_first(spark, tmp_path):
    source = str(tmp_path / "in")
    _menu(source)
    d = dt.date
    sales = [[("A", d(2021, 1, 5), 1), ("A", d(2021, 2, 1), 2)], [("B", d(2021, 1, 9), 1)] * 3]
    for k, couriers in enumerate((FIRST, SECOND)):
        write_part(source, "runner_orders", 9 - k, couriers, RUNNER_SCHEMA)
        write_part(source, "purchases", 9 - k, sales[k], PURCHASE_SCHEMA)
        out = run_upsert_deliveries(spark, source, str(tmp_path / "deliveries"), batches=2)
        revenue = run_upsert_monthly_revenue(spark, source, str(tmp_path / "revenue"), batches=2)
    assert deliveries(out) == [(1, 1, True, 5.0), (2, 1, False, None), (3, 2, False, None),
                               (4, 2, True, 7.5)]
    whole = monthly_revenue(read_table(spark, source, "purchases"), read_table(spark, source, "menu"))
    assert sorted(map(tuple, revenue.collect())) == sorted(map(tuple, whole.collect()))


def test_a_merge_writes_only_the_parts_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], "k long, v long", parts=8)
    assert table.read().count() == 0
    replace = lambda current, changes: current.join(changes, "k", "left_anti").union(changes)
    table.merge(0, spark.range(100).selectExpr("id k", "0L v"), replace)
    table.merge(1, spark.range(1).selectExpr("id k", "1L v"), replace)
    folders = sorted((tmp_path / "t" / "data").iterdir())
    assert [len(list(f.glob("part=*"))) for f in folders] == [8, 1]
    assert sorted(map(tuple, table.read().collect())) == [(k, int(k == 0)) for k in range(100)]


def test_report_reruns_replace_outputs_and_stopped_runs_stay_unseen(spark, tmp_path):
    from tavola.sources.outputs import ReportRun, latest_run, read_output

    target = str(tmp_path / "report")
    first = ReportRun(spark, target)
    first.write(spark.createDataFrame([(1,), (2,)], "v long"), "answer")
    first.commit()
    assert sorted(r.v for r in read_output(spark, target, "answer").collect()) == [1, 2]
    stopped = ReportRun(spark, target)
    stopped.write(spark.createDataFrame([(9,)], "v long"), "answer")
    assert latest_run(spark, target).endswith(first.run_id)
    rerun = ReportRun(spark, target)
    rerun.write(spark.createDataFrame([(3,)], "v long"), "answer")
    rerun.commit()
    assert [r.v for r in read_output(spark, target, "answer").collect()] == [3]


def test_loyalty_report_rerun_gives_the_same_summary(spark, data_dir, tmp_path):
    from tavola.plans.jobs import run_loyalty_report
    from tavola.sources.outputs import read_output

    source = os.path.join(data_dir, "sf0.001")
    target = str(tmp_path / "loyalty")
    once = sorted(map(tuple, run_loyalty_report(spark, source, target).collect()))
    twice = sorted(map(tuple, run_loyalty_report(spark, source, target).collect()))
    assert once == twice
    assert sorted(map(tuple, read_output(spark, target, "customer_summary").collect())) == once
    assert read_output(spark, target, "member_purchase_ranking").count() > 0


def test_reports_read_their_growing_tables_from_files_once(spark, data_dir):
    from tavola.plans.jobs import reading_once

    def plan(spark, source, target):
        spend = read_table(spark, source, "purchases").groupBy("customer_id").count()
        return spend._jdf.queryExecution().executedPlan().toString()

    source = os.path.join(data_dir, "sf0.001")
    assert "InMemoryTableScan" in reading_once("purchases")(plan)(spark, source, "")
    assert "InMemoryTableScan" not in plan(spark, source, "")


def test_streams_keep_no_groups_in_memory_between_batches(spark, tmp_path):
    source = str(tmp_path / "in")
    at = dt.datetime(2021, 1, 1, 9, 59)
    write_part(source, "customer_orders", 0, [(1, 7, 1, None, None, at)], LINE_SCHEMA)
    write_part(source, "runner_orders", 0, FIRST, RUNNER_SCHEMA)
    status = run_order_status(spark, source, str(tmp_path / "status"))
    assert {r.order_id: (r.pizzas, r.status) for r in status.collect()} == {
        1: (1, "delivered"), 2: (0, "delivered"), 3: (0, "cancelled")}
    assert not list((tmp_path / "status" / "checkpoint").glob("state/*"))
