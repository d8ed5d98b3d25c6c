"""Declared schemas of the input tables and the reader used by every query.

Tables live as ``{root}/{name}.parquet``. They are always read with the declared schema; a missing
column is an error when the table is read, a column of another type at the scan.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    # Restaurant side
    "menu": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", _MONEY),
    ]),
    "members": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]),
    "purchases": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
    ]),
    "web_purchases": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
    ]),
    # Pizza delivery side
    "pizza_names": T.StructType([
        T.StructField("pizza_id", T.LongType()),
        T.StructField("pizza_name", T.StringType()),
    ]),
    "pizza_toppings": T.StructType([
        T.StructField("topping_id", T.LongType()),
        T.StructField("topping_name", T.StringType()),
    ]),
    "pizza_recipes": T.StructType([
        T.StructField("pizza_id", T.LongType()),
        T.StructField("toppings", T.StringType()),
    ]),
    "pizza_prices": T.StructType([
        T.StructField("pizza_id", T.LongType()),
        T.StructField("price", _MONEY),
    ]),
    "topping_prices": T.StructType([
        T.StructField("topping_id", T.LongType()),
        T.StructField("price", _MONEY),
    ]),
    "customer_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.LongType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]),
    "runner_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]),
    "dropoffs": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("dropped_at", T.TimestampNTZType()),
    ]),
    "runners": T.StructType([
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; a missing column is an error."""
    path = table_path(root, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def query(*tables: str) -> Callable:
    """Turn a function of DataFrames into a query of ``(spark, root)``.

    The decorated name reads the listed tables from ``root`` and applies the function;
    the original function stays reachable as ``.transform`` for use on any DataFrames.
    """
    def wrap(transform: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @functools.wraps(transform)
        def run(spark: SparkSession, root: str) -> DataFrame:
            return transform(*(read_table(spark, root, t) for t in tables))
        run.transform = transform
        run.tables = tables
        return run
    return wrap
