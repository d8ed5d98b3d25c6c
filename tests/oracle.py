"""Comparison of a Spark result with the same answer computed by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tavola.sources.tables import SCHEMAS, table_path


def duckdb_answer(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_bag(spark_rows, oracle_rows, columns) -> tuple[bool, str]:
    """Rows equal as multisets, numbers compared with a relative tolerance."""
    left = sorted(tuple(_norm(r[c]) for c in columns) for r in spark_rows)
    right = sorted(tuple(_norm(v) for v in r) for r in oracle_rows)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference at sorted row {i}: spark {a} vs sql {b}"
    return True, ""
