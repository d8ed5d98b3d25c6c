"""Checks of the input tables before the reports run.

All columns of all tables are counted value by value in one pass each; the report and the search for
references that lead nowhere then work on these counts, in which every value occurs once.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.session import session_for, work_dir
from tavola.sources import SCHEMAS, read_table
from tavola.sources.outputs import ReportRun
from tavola.sources.tables import table_path

# Drop-off scans are left to the delivery-time report, which sets aside those that match no order.
CHECKED = {name: schema for name, schema in SCHEMAS.items() if name != "dropoffs"}

# (table, column): the table whose column of the same name must hold the value.
REFERENCES = {
    ("purchases", "product_id"): "menu",
    ("web_purchases", "product_id"): "menu",
    ("customer_orders", "pizza_id"): "pizza_names",
    ("pizza_recipes", "pizza_id"): "pizza_names",
    ("pizza_prices", "pizza_id"): "pizza_names",
    ("topping_prices", "topping_id"): "pizza_toppings",
    ("customer_orders", "order_id"): "runner_orders",
    ("runner_orders", "order_id"): "customer_orders",
    ("runner_orders", "runner_id"): "runners",
}


def check_columns(spark: SparkSession, root: str, name: str) -> None:
    """Raise an error naming the first declared column that is missing or has another type."""
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema}
    for field in SCHEMAS[name]:
        if field.name not in found:
            raise ValueError(f"{name}.{field.name} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(f"{name}.{field.name} is {found[field.name].simpleString()}, "
                             f"not {field.dataType.simpleString()}")


def value_counts(table: DataFrame, name: str) -> DataFrame:
    """How many rows hold each value (as text) of each column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in table.columns])
    return (table.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", "n"))


def run_source_check(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the report per column, the values without a match and the rows that hold them (as JSON,
    with the column at fault) as one committed run under ``target``; return the report."""
    for name in CHECKED:
        check_columns(spark, source, name)
    caller = spark
    spark = session_for(caller, sum(read_table(caller, source, name).count() for name in CHECKED))
    tables = {name: read_table(spark, source, name) for name in CHECKED}
    run = ReportRun(spark, target)
    run.write(functools.reduce(DataFrame.unionByName, [value_counts(t, n) for n, t in tables.items()]),
              "value_counts")
    counts = run.read("value_counts")

    columns = spark.createDataFrame(
        [(t, f.name, REFERENCES.get((t, f.name))) for t, schema in CHECKED.items() for f in schema],
        "table_name string, column_name string, refers_to string")
    known = counts.select(F.col("table_name").alias("refers_to"), "column_name", "value")
    run.write(counts.filter("value IS NOT NULL").join(columns.filter("refers_to IS NOT NULL"),
                                                      ["table_name", "column_name"])
              .join(known, ["refers_to", "column_name", "value"], "left_anti")
              .select("table_name", "column_name", "value", "n"), "unmatched_values")
    unmatched = run.read("unmatched_values")

    def rows_at_fault(name, column):
        bad = unmatched.filter((F.col("table_name") == name) & (F.col("column_name") == column))
        rows = tables[name].select(F.col(column).cast("string").alias("value"),
                                   F.to_json(F.struct("*")).alias("row"))
        return rows.join(bad.select("value"), "value", "left_semi").select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "row")

    run.write(functools.reduce(DataFrame.unionByName, [rows_at_fault(*r) for r in REFERENCES]),
              "unmatched_rows")
    keys = ["table_name", "column_name"]
    sums = counts.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"))
    lost = unmatched.groupBy(*keys).agg(F.sum("n").alias("unmatched"))
    report = columns.join(sums, keys, "left").join(lost, keys, "left")
    count = {c: F.coalesce(c, F.lit(0)) for c in ("rows", "nulls", "distinct_values", "unmatched")}
    count["unmatched"] = F.when(F.col("refers_to").isNotNull(), count["unmatched"])
    run.write(report.select(*keys, *[c.cast("long").alias(n) for n, c in count.items()]), "report")
    run.commit()
    return caller.read.parquet(f"{run.folder}/report")


def source_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing values, distinct values and unmatched references of every column of ``root``."""
    return run_source_check(spark, root, work_dir(spark, "source_check_job"))


def _column_sql(table: str, column: str) -> str:
    parent = REFERENCES.get((table, column))
    unmatched = "NULL::BIGINT" if parent is None else (
        f"COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {column} FROM {parent} WHERE {column} IS NOT NULL))")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, "
            f"COUNT(*) - COUNT({column}) AS nulls, COUNT(DISTINCT {column}) AS distinct_values, "
            f"{unmatched} AS unmatched FROM {table}")


SOURCE_CHECK_JOB_SQL = "\nUNION ALL ".join(
    _column_sql(t, f.name) for t, schema in CHECKED.items() for f in schema)
