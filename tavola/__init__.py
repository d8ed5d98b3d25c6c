"""Spark analytics for a restaurant's loyalty programme and a pizza delivery business.

The package is layered:

* ``tavola.sources``   declared schemas and readers for the input tables;
* ``tavola.functions`` Column expressions: placeholder-null tests, id lists, unit text,
  wall-clock parsing, exact rounding, calendar periods;
* ``tavola.operators`` reusable DataFrame operators (top per group, as-of around a date,
  points, list resolution, recipes, rates, gap-free numbering, ...);
* ``tavola.plans``     the ready-made queries and whole-report jobs;
* ``tavola.streaming`` Structured Streaming versions of the running totals.

Every query is a function ``name(spark, root)`` that reads ``{root}/{table}.parquet`` and
returns a DataFrame (jobs, loads, streams, models and numbered lines run at once); ``name.transform(*tables)`` is the same query over DataFrames.
"""

from tavola.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
