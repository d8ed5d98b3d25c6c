"""Alerts for late orders from files that arrive a few at a time; all rows are invented."""

import datetime as dt

import pyarrow as pa
import pytest

from test_incremental import RUNNER_SCHEMA, write_part
from tavola.streaming import alerts

LINES = pa.schema([("order_id", pa.int64()), ("customer_id", pa.int64()), ("pizza_id", pa.int64()),
                   ("exclusions", pa.string()), ("extras", pa.string()), ("order_time", pa.timestamp("us"))])
DAY = dt.datetime(2021, 1, 1)


def at(hour, minute=0):
    return DAY.replace(hour=hour, minute=minute)


def line(order, hour, minute=0):
    return (order, 1, 1, None, None, at(hour, minute))


def courier(order, pickup):
    return (order, 1, pickup, "5km", "20", None)


# Each step brings one more file of lines and of courier records.
STEPS = [
    ([line(1, 10), line(2, 10, 5), line(3, 10, 10)], [courier(2, "2021-01-01 10:20:00")]),
    ([line(4, 11), line(4, 11)], [courier(9, "2021-01-01 11:00:00")]),
    ([line(5, 11, 30), line(6, 12)], [courier(1, "2021-01-01 10:15:00"), courier(4, "2021-01-01 11:50:00"),
                                      courier(5, "null")]),
    ([line(4, 10, 59), line(7, 13), line(9, 9)], []),
]


def arrive(source, steps):
    for k, (lines, couriers) in steps:
        write_part(source, "customer_orders", k, lines, LINES)
        write_part(source, "runner_orders", k, couriers, RUNNER_SCHEMA)


def late(df):
    return {r.order_id: (r.ordered_at, r.due_at, r.pickup_at) for r in df.collect()}


def test_alerts_rise_and_are_withdrawn_as_rows_arrive(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    seen = []
    for k, step in enumerate(STEPS):
        arrive(source, [(k, step)])
        seen.append(late(alerts.run_late_order_alerts(spark, source, target)))
    assert [set(s) for s in seen] == [set(), {1, 3}, {3, 4}, {3, 4, 6, 9}]
    assert seen[2][4] == (at(11), at(11, 45), at(11, 50))
    assert seen[3][4] == (at(10, 59), at(11, 44), at(11, 50))
    assert seen[3][9] == (at(9), at(9, 45), at(11))
    log = alerts.read_log(spark, f"{target}/alerts", alerts.ORDER)
    assert sorted((r.order_id, r.batch, r.late) for r in log.collect()) == [
        (1, 1, True), (1, 2, False), (3, 1, True), (4, 2, True), (4, 3, True), (6, 3, True), (9, 3, True)]


def test_same_alerts_from_one_batch_or_many(spark, tmp_path):
    source = str(tmp_path / "in")
    arrive(source, enumerate(STEPS))
    once = alerts.run_late_order_alerts(spark, source, str(tmp_path / "once"))
    each = alerts.run_late_order_alerts(spark, source, str(tmp_path / "each"), files_per_batch=1)
    assert late(once) == late(each) and set(late(once)) == {3, 4, 6, 9}


@pytest.mark.parametrize("stopped_at", ["waiting", "alerts", "clock"])
def test_a_stop_neither_loses_nor_repeats_an_alert(spark, tmp_path, monkeypatch, stopped_at):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(source, enumerate(STEPS[:1]))
    alerts.run_late_order_alerts(spark, source, target)
    arrive(source, [(1, STEPS[1])])
    append = alerts.append

    def stop_after(entries, path, batch, day):
        append(entries, path, batch, day)
        if path.endswith(stopped_at):
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(alerts, "append", stop_after)
    with pytest.raises(Exception, match="stopped for the test"):
        alerts.run_late_order_alerts(spark, source, target)
    monkeypatch.undo()
    assert set(late(alerts.run_late_order_alerts(spark, source, target))) == {1, 3}
    arrive(source, [(2, STEPS[2])])
    assert set(late(alerts.run_late_order_alerts(spark, source, target))) == {3, 4}


def test_no_rows_give_no_alerts(spark, tmp_path):
    source = str(tmp_path / "in")
    arrive(source, [(0, ([], []))])
    assert late(alerts.run_late_order_alerts(spark, source, str(tmp_path / "out"))) == {}


def test_every_day_of_alerts_is_one_file(spark, tmp_path):
    source, target = str(tmp_path / "in"), tmp_path / "out"
    lines = [(k, 1, 1, None, None, at(10) + dt.timedelta(days=k % 3)) for k in range(60)]
    arrive(source, [(0, (lines, []))])
    assert set(late(alerts.run_late_order_alerts(spark, source, str(target)))) == {k for k in range(60) if k % 3 < 2}
    assert [len(list(day.glob("*.parquet"))) for day in (target / "alerts" / "batch=0").glob("day=*")] == [1, 1]
