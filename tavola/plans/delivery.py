"""Courier sign-ups and delivery performance.

The courier table stores times, distances and durations as text. Times are read only when
they have the exact 'YYYY-MM-DD HH:MM:SS' shape (wall-clock, no zone shift); quantities are
read by one of three rules kept apart on purpose: the text before the first 'k', all digits
concatenated (the original report's reading, which turns '7.5 km' into 75), or the first
decimal number. Averages of seconds are rounded on the exact ratio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions import (
    anchored_week, delivered, digits_value, first_number, monday_week, read_wall_clock,
    round_ratio, seconds_between, text_before,
)
from tavola.operators import condition_rates, elapsed_between
from tavola.plans.orders import delivered_orders
from tavola.sources import query

# Seven-day sign-up periods are anchored on this date (a Friday).
SIGNUP_ANCHOR = dt.date(2021, 1, 1)
# The original report labels Monday-based weeks with the day four days after their Monday.
WEEK_LABEL_SHIFT = 4


def with_pickup_seconds(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Lines joined to their courier row, with whole seconds from order to pickup."""
    couriers = runner_orders.select("order_id", "runner_id",
                                    read_wall_clock("pickup_time").alias("pickup_at"))
    joined = lines.join(couriers, "order_id")
    return joined.withColumn("time_sec", seconds_between(F.col("order_time"), F.col("pickup_at")))


def _average_minutes(df: DataFrame, keys: list[str], seconds: str = "time_sec") -> DataFrame:
    """Mean seconds / 60 per group, rounded half away from zero to one decimal."""
    totals = df.groupBy(*keys).agg(F.sum(seconds).alias("__sum"),
                                   F.count(seconds).alias("__n"))
    return totals.select(*keys, round_ratio(F.col("__sum"), F.col("__n") * 60, 1).alias("avg_min"))


@query("runners")
def runner_signups_by_week(runners: DataFrame) -> DataFrame:
    """Sign-ups per Monday-based week, labelled with that Monday plus four days (a Friday)."""
    label = F.date_add(monday_week(F.col("registration_date")), WEEK_LABEL_SHIFT)
    return runners.groupBy(label.alias("week_start")).agg(F.count(F.lit(1)).alias("no_runners"))


RUNNER_SIGNUPS_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', registration_date) AS DATE) + 4 AS week_start,
       COUNT(*) AS no_runners
FROM runners GROUP BY 1
"""


@query("runners")
def runner_signups_by_week_fixed(runners: DataFrame) -> DataFrame:
    """Sign-ups per seven-day period, periods starting on 2021-01-01 and every 7th day."""
    start = anchored_week(F.col("registration_date"), SIGNUP_ANCHOR)
    return runners.groupBy(start.alias("week_start")).agg(F.count(F.lit(1)).alias("no_runners"))


RUNNER_SIGNUPS_BY_WEEK_FIXED_SQL = """
SELECT registration_date - CAST((((registration_date - DATE '2021-01-01') % 7) + 7) % 7 AS INTEGER)
         AS week_start,
       COUNT(*) AS no_runners
FROM runners GROUP BY 1
"""

# Shared SQL fragments for the oracles below.
_PICKUP_AT = """CASE WHEN regexp_matches(r.pickup_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
  THEN TRY_CAST(r.pickup_time AS TIMESTAMP) END"""
_SECONDS = f"trunc((epoch_us({_PICKUP_AT}) - epoch_us(c.order_time)) / 1000000)::BIGINT"


def _round_sql(num: str, den: str, digits: int) -> str:
    scale = 10 ** digits
    return (f"CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * abs({num}) * {scale} + ({den})) "
            f"// (2 * ({den}))) / {float(scale)} END")


@query("customer_orders", "runner_orders")
def runner_avg_pickup_minutes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per courier over delivered lines (an order of n
    pizzas weighs n), rounded to one decimal."""
    lines = with_pickup_seconds(customer_orders, delivered_orders(runner_orders))
    return _average_minutes(lines, ["runner_id"])


RUNNER_AVG_PICKUP_MINUTES_SQL = f"""
WITH s AS (
  SELECT r.runner_id, {_SECONDS} AS sec
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null')
SELECT runner_id, {_round_sql('SUM(sec)', 'COUNT(sec) * 60', 1)} AS avg_min
FROM s GROUP BY runner_id
"""


@query("customer_orders", "runner_orders")
def runner_avg_pickup_minutes_fixed(customer_orders: DataFrame,
                                    runner_orders: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per courier, each delivered order weighing one
    (its pickup minus the earliest order time of its lines)."""
    couriers = delivered_orders(runner_orders).select(
        "order_id", "runner_id", read_wall_clock("pickup_time").alias("pickup_at"))
    per_order = elapsed_between(customer_orders.select("order_id", "order_time"), couriers,
                                "order_id", "order_time", "pickup_at", per_key=True,
                                name="time_sec")
    return _average_minutes(per_order, ["runner_id"])


RUNNER_AVG_PICKUP_MINUTES_FIXED_SQL = f"""
WITH o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id),
s AS (
  SELECT r.runner_id, {_SECONDS} AS sec
  FROM o c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null')
SELECT runner_id, {_round_sql('SUM(sec)', 'COUNT(sec) * 60', 1)} AS avg_min
FROM s GROUP BY runner_id
"""


@query("customer_orders", "runner_orders")
def order_prep_time(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per delivered order and pickup delay: the delay in seconds and the number of pizzas."""
    lines = with_pickup_seconds(customer_orders, delivered_orders(runner_orders))
    return lines.groupBy("order_id", "time_sec").agg(F.count(F.lit(1)).alias("no_pizzas"))


ORDER_PREP_TIME_SQL = f"""
SELECT c.order_id, {_SECONDS} AS time_sec, COUNT(*) AS no_pizzas
FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
GROUP BY 1, 2
"""


@query("customer_orders", "runner_orders")
def prep_time_by_order_size(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per number of pizzas in the order, one decimal."""
    per_order = order_prep_time.transform(customer_orders, runner_orders)
    return _average_minutes(per_order, ["no_pizzas"])


PREP_TIME_BY_ORDER_SIZE_SQL = f"""
WITH t AS ({ORDER_PREP_TIME_SQL})
SELECT no_pizzas, {_round_sql('SUM(time_sec)', 'COUNT(time_sec) * 60', 1)} AS avg_min
FROM t GROUP BY no_pizzas
"""


@query("customer_orders", "runner_orders")
def customer_avg_distance(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean distance per customer over their distinct orders that have a courier row.

    The distance is the text before the first 'k', trimmed; 'null' and non-numbers are
    skipped, and a customer with no readable distance gets NULL.
    """
    pairs = customer_orders.select("customer_id", "order_id").distinct()
    distances = runner_orders.select("order_id", text_before("distance", "k").alias("km"))
    return (pairs.join(distances, "order_id").groupBy("customer_id")
            .agg(F.avg(F.col("km").cast("double")).alias("avg_distance_km")))


CUSTOMER_AVG_DISTANCE_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, order_id FROM customer_orders)
SELECT p.customer_id,
       AVG(CASE WHEN r.distance <> 'null'
           THEN TRY_CAST(trim(split_part(r.distance, 'k', 1)) AS DECIMAL(20,6)) END)::DOUBLE
         AS avg_distance_km
FROM pairs p JOIN runner_orders r ON p.order_id = r.order_id
GROUP BY p.customer_id
"""


@query("runner_orders")
def delivery_duration_range(runner_orders: DataFrame) -> DataFrame:
    """Longest minus shortest duration, reading every digit of the text as one integer."""
    rows = runner_orders.filter(F.col("duration").isNotNull() & (F.col("duration") != "null"))
    value = digits_value("duration")
    return rows.agg((F.max(value) - F.min(value)).alias("duration_range"))


DELIVERY_DURATION_RANGE_SQL = """
SELECT MAX(v) - MIN(v) AS duration_range FROM (
  SELECT TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS BIGINT) AS v
  FROM runner_orders WHERE duration IS NOT NULL AND duration <> 'null')
"""


def _speed(runner_orders: DataFrame, reader) -> DataFrame:
    rows = delivered_orders(runner_orders)
    speed = F.try_divide(reader("distance").cast("double"), reader("duration").cast("double"))
    return rows.select("runner_id", "order_id",
                       F.when(reader("duration") != 0, speed).alias("speed_km_per_min"))


@query("runner_orders")
def delivery_speed(runner_orders: DataFrame) -> DataFrame:
    """Distance digits over duration digits for each delivered order (decimal points are
    dropped, so '7.5 km' reads as 75, as originally reported)."""
    return _speed(runner_orders, digits_value)


DELIVERY_SPEED_SQL = """
WITH v AS (
  SELECT runner_id, order_id,
         TRY_CAST(NULLIF(regexp_replace(distance, '[^0-9]', '', 'g'), '') AS BIGINT) AS d,
         TRY_CAST(NULLIF(regexp_replace(duration, '[^0-9]', '', 'g'), '') AS BIGINT) AS t
  FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null')
SELECT runner_id, order_id, CASE WHEN t <> 0 THEN d::DOUBLE / t END AS speed_km_per_min FROM v
"""


@query("runner_orders")
def delivery_speed_fixed(runner_orders: DataFrame) -> DataFrame:
    """Kilometres per minute for each delivered order, reading the first decimal number."""
    return _speed(runner_orders, first_number)


DELIVERY_SPEED_FIXED_SQL = """
WITH v AS (
  SELECT runner_id, order_id,
         TRY_CAST(NULLIF(regexp_extract(distance, '([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS d,
         TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS t
  FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null')
SELECT runner_id, order_id, CASE WHEN t <> 0 THEN d / t END AS speed_km_per_min FROM v
"""


def _success(runner_orders: DataFrame, success) -> DataFrame:
    rates = condition_rates(runner_orders, ["runner_id"], {"success": success},
                            total="total_orders", shares={"success_perc": "success"}, digits=2)
    return rates.select("runner_id", "total_orders", "success", "success_perc")


@query("runner_orders")
def runner_success_rate(runner_orders: DataFrame) -> DataFrame:
    """Rows, successes and their share per courier as originally reported: any pickup text
    other than 'null' is a success, including SQL NULL."""
    return _success(runner_orders, F.coalesce(F.col("pickup_time") != "null", F.lit(True)))


RUNNER_SUCCESS_RATE_SQL = f"""
WITH s AS (
  SELECT runner_id, COUNT(*) AS total_orders,
         SUM(CASE WHEN pickup_time = 'null' THEN 0 ELSE 1 END)::BIGINT AS success
  FROM runner_orders GROUP BY runner_id)
SELECT runner_id, total_orders, success, {_round_sql('success', 'total_orders', 2)} AS success_perc
FROM s
"""


@query("runner_orders")
def runner_success_rate_fixed(runner_orders: DataFrame) -> DataFrame:
    """Rows, delivered orders and their share per courier; a NULL pickup is a failure."""
    return _success(runner_orders, delivered("pickup_time"))


RUNNER_SUCCESS_RATE_FIXED_SQL = f"""
WITH s AS (
  SELECT runner_id, COUNT(*) AS total_orders,
         SUM(CASE WHEN pickup_time IS NOT NULL AND pickup_time <> 'null' THEN 1 ELSE 0 END)::BIGINT
           AS success
  FROM runner_orders GROUP BY runner_id)
SELECT runner_id, total_orders, success, {_round_sql('success', 'total_orders', 2)} AS success_perc
FROM s
"""


@query("runner_orders")
def runner_weekly_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Deliveries, kilometres and minutes per courier and Monday-based week of pickup."""
    rows = delivered_orders(runner_orders).withColumn("pickup_at", read_wall_clock("pickup_time"))
    rows = rows.filter(F.col("pickup_at").isNotNull())
    exact = "decimal(24,6)"
    return rows.groupBy("runner_id", monday_week(F.col("pickup_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(first_number("distance").cast(exact)).cast("double").alias("total_km"),
        F.sum(first_number("duration").cast(exact)).cast("double").alias("total_min"))


RUNNER_WEEKLY_DELIVERIES_SQL = """
WITH v AS (
  SELECT runner_id,
         CAST(date_trunc('week', TRY_CAST(pickup_time AS TIMESTAMP)) AS DATE) AS week_start,
         TRY_CAST(NULLIF(regexp_extract(distance, '([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS d,
         TRY_CAST(NULLIF(regexp_extract(duration, '([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS t
  FROM runner_orders
  WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
    AND regexp_matches(pickup_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
    AND TRY_CAST(pickup_time AS TIMESTAMP) IS NOT NULL)
SELECT runner_id, week_start, COUNT(*) AS deliveries, SUM(d) AS total_km, SUM(t) AS total_min
FROM v GROUP BY 1, 2
"""


@query("runners", "runner_orders")
def runner_first_delivery_lag(runners: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Days from each courier's registration to the date of their first readable pickup."""
    first = (delivered_orders(runner_orders)
             .select("runner_id", read_wall_clock("pickup_time").alias("pickup_at"))
             .groupBy("runner_id").agg(F.min("pickup_at").alias("first_pickup")))
    joined = runners.join(first, "runner_id", "left")
    lag = F.datediff(F.to_date("first_pickup"), F.col("registration_date")).cast("long")
    return joined.select("runner_id", "registration_date", "first_pickup",
                         lag.alias("days_to_first"))


RUNNER_FIRST_DELIVERY_LAG_SQL = """
WITH f AS (
  SELECT runner_id, MIN(CASE WHEN regexp_matches(pickup_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')
                        THEN TRY_CAST(pickup_time AS TIMESTAMP) END) AS first_pickup
  FROM runner_orders WHERE pickup_time IS NOT NULL AND pickup_time <> 'null'
  GROUP BY runner_id)
SELECT r.runner_id, r.registration_date, f.first_pickup,
       (CAST(f.first_pickup AS DATE) - r.registration_date)::BIGINT AS days_to_first
FROM runners r LEFT JOIN f ON r.runner_id = f.runner_id
"""


def _text_form(column: str):
    c = F.col(column)
    readable = (read_wall_clock(c).isNotNull() if column == "pickup_time"
                else c.rlike("[0-9]"))
    return (F.when(c.isNull(), "sql_null").when(c == "null", "null_text")
            .when(c.rlike(r"^\s*$"), "empty").when(readable, "parsed").otherwise("other"))


@query("runner_orders")
def delivery_text_quality(runner_orders: DataFrame) -> DataFrame:
    """How many courier rows hold each form of text (SQL NULL, 'null', blank, readable,
    other) in the pickup, distance and duration columns; a single pass over the table."""
    columns = ["pickup_time", "distance", "duration"]
    forms = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         _text_form(c).alias("form")) for c in columns]))
    return (runner_orders.select(forms.alias("f")).select("f.*")
            .groupBy("column_name", "form").agg(F.count(F.lit(1)).alias("rows")))


def _form_sql(column: str) -> str:
    readable = (f"""regexp_matches({column}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
                 AND TRY_CAST({column} AS TIMESTAMP) IS NOT NULL""" if column == "pickup_time"
                else f"regexp_matches({column}, '[0-9]')")
    return f"""SELECT '{column}' AS column_name,
       CASE WHEN {column} IS NULL THEN 'sql_null' WHEN {column} = 'null' THEN 'null_text'
            WHEN regexp_matches({column}, '^\\s*$') THEN 'empty'
            WHEN {readable} THEN 'parsed' ELSE 'other' END AS form
FROM runner_orders"""


DELIVERY_TEXT_QUALITY_SQL = f"""
SELECT column_name, form, COUNT(*) AS rows FROM (
{_form_sql('pickup_time')}
UNION ALL
{_form_sql('distance')}
UNION ALL
{_form_sql('duration')})
GROUP BY 1, 2
"""


@query("runner_orders")
def approx_delivery_minutes_quantiles(runner_orders: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery minutes per courier.

    One mergeable quantile sketch per courier (``percentile_approx``), built by partial
    aggregation, so the busiest couriers never gather their rows in one task.
    """
    rows = delivered_orders(runner_orders).withColumn("minutes", first_number("duration"))
    rows = rows.filter(F.col("minutes").isNotNull())
    sketch = F.percentile_approx("minutes", [0.5, 0.9], 10000)
    out = rows.groupBy("runner_id").agg(F.count(F.lit(1)).alias("n"), sketch.alias("q"))
    return out.select("runner_id", "n", F.col("q")[0].alias("p50_min"),
                      F.col("q")[1].alias("p90_min"))


@query("customer_orders", "runner_orders")
def runner_hourly_cancellations(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Courier orders and cancellations ('null' pickup) per hour of day of the order, with
    the cancelled share rounded to three decimals, for staffing night shifts. Orders are
    placed at the hour of their earliest line; courier rows without lines are ignored."""
    placed = customer_orders.groupBy("order_id").agg(
        F.hour(F.min("order_time")).cast("long").alias("time_hour"))
    rows = placed.join(runner_orders.select("order_id", "pickup_time"), "order_id")
    rates = condition_rates(rows, ["time_hour"], {"cancelled": F.col("pickup_time") == "null"},
                            total="orders", shares={"cancelled_share": "cancelled"}, digits=3)
    return rates.select("time_hour", "orders", "cancelled", "cancelled_share")


RUNNER_HOURLY_CANCELLATIONS_SQL = f"""
WITH o AS (SELECT order_id, hour(MIN(order_time))::BIGINT AS time_hour
           FROM customer_orders GROUP BY order_id),
s AS (SELECT o.time_hour, COUNT(*) AS orders,
             SUM(CASE WHEN r.pickup_time = 'null' THEN 1 ELSE 0 END)::BIGINT AS cancelled
      FROM o JOIN runner_orders r ON o.order_id = r.order_id GROUP BY 1)
SELECT time_hour, orders, cancelled, {_round_sql('cancelled', 'orders', 3)} AS cancelled_share
FROM s
"""


HOUR_US = 3600 * 1_000_000


@query("runner_orders")
def peak_deliveries_by_hour(runner_orders: DataFrame) -> DataFrame:
    """Per clock hour, the deliveries under way at any moment of it and the most at one moment.

    Each delivery is cut at full hours. Starts and ends are summed per moment before the running
    total, so an hour takes one row per different moment, however many deliveries it has.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start = seconds_between(epoch, read_wall_clock("pickup_time")) * 1_000_000
    length = (first_number("duration", "decimal(24,10)") * 60_000_000).cast("long")
    trips = runner_orders.select(start.alias("start"), (start + length).alias("end")).filter(
        F.col("end") > F.col("start"))
    hour = F.explode(F.sequence(F.floor(F.col("start") / HOUR_US),
                                F.floor((F.col("end") - 1) / HOUR_US))).alias("hour")
    pieces = trips.select("start", "end", hour)
    ends = F.array(
        F.struct(F.greatest("start", F.col("hour") * HOUR_US).alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    moments = (pieces.select("hour", F.inline(ends))
               .filter(F.col("at") < (F.col("hour") + 1) * HOUR_US)
               .groupBy("hour", "at").agg(F.sum("step").alias("change"),
                                          F.count_if(F.col("step") == 1).alias("started")))
    under_way = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = moments.withColumn("under_way", under_way).groupBy("hour").agg(
        F.sum("started").alias("deliveries"), F.max("under_way").alias("peak"))
    return peaks.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))
        .alias("delivery_date"), F.pmod("hour", F.lit(24)).cast("long").alias("time_hour"),
        "deliveries", "peak")


PEAK_DELIVERIES_BY_HOUR_SQL = """
WITH t AS (
  SELECT TRY_CAST(pickup_time AS TIMESTAMP) AS a,
         NULLIF(regexp_extract(duration, '[0-9]+([.][0-9]+)?'), '')::DOUBLE AS minutes
  FROM runner_orders WHERE regexp_matches(pickup_time, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$')),
d AS (SELECT row_number() OVER () AS id, a, a + to_microseconds((minutes * 60000000)::BIGINT) AS b
      FROM t WHERE a IS NOT NULL AND minutes > 0),
h AS (SELECT id, a, b, unnest(generate_series(date_trunc('hour', a),
                                              b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
      FROM d),
m AS (SELECT DISTINCT hour, greatest(a, hour) AS at FROM h),
n AS (SELECT m.hour, m.at, COUNT(*) AS under_way
      FROM m JOIN h ON m.hour = h.hour AND h.a <= m.at AND m.at < h.b GROUP BY 1, 2)
SELECT hour::DATE AS delivery_date, hour(hour)::BIGINT AS time_hour,
       (SELECT COUNT(*) FROM h WHERE h.hour = n.hour) AS deliveries, MAX(under_way) AS peak
FROM n GROUP BY hour
"""
