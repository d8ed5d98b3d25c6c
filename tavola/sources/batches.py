"""Reading the rows of a table that have not been merged yet, as a few batches in file order.

The rows still to come are laid out in path order and cut into batches of about equal size, so a
batch may span many files or be a slice of one, and the number of merges does not grow with the
number of files. Late rows stay where they physically arrive. Only one small row per file comes
back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.sources.tables import SCHEMAS, table_path


@dataclass(frozen=True)
class Batch:
    """Rows of ``files``: from ``first_row`` of the first file up to ``end_row`` of the last."""
    name: str
    files: tuple[str, ...]
    first_row: int
    end_row: int
    applied: tuple[tuple[str, int], ...]


def table_batches(spark: SparkSession, root: str, name: str, batches: int = 4,
                  applied: dict[str, int] | None = None) -> list[Batch]:
    """The rows of a table beyond ``applied`` (rows merged per file) as up to ``batches`` batches.

    A file counts as new by its own path, wherever its name sorts among the others.
    """
    applied = applied or {}
    raw = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    sizes = (raw.select(F.col("_metadata.file_path").alias("file"))
             .groupBy("file").agg(F.count(F.lit(1)).alias("rows")).orderBy("file").collect())
    left = [(s.file, applied.get(s.file, 0), s.rows) for s in sizes if s.rows > applied.get(s.file, 0)]
    share = -(-sum(end - start for _, start, end in left) // batches)
    found, slices, room = [], [], share
    for file, start, end in left:
        while start < end:
            stop = min(end, start + room)
            slices.append((file, start, stop))
            room -= stop - start
            start = stop
            if room == 0:
                found.append(slices)
                slices, room = [], share
    found += [slices] if slices else []
    return [Batch(name, tuple(f for f, _, _ in s), s[0][1], s[-1][2], tuple((f, e) for f, _, e in s))
            for s in found]


def read_batch(spark: SparkSession, batch: Batch) -> DataFrame:
    """The rows of one batch, tagged with ``__file`` and ``__row`` (arrival order)."""
    rows = spark.read.schema(SCHEMAS[batch.name]).parquet(*batch.files).select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    before = (F.col("__file") == batch.files[0]) & (F.col("__row") < batch.first_row)
    after = (F.col("__file") == batch.files[-1]) & (F.col("__row") >= batch.end_row)
    return rows.filter(~before & ~after)
