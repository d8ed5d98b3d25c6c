"""Outputs that are written once and replaced by newer committed versions, never deleted.

A report run writes every table under ``{target}/runs/<run id>/<table>`` and, only after all
of them are complete, appends a commit marker to ``{target}/_commits``. Readers take the
latest committed run, so a rerun replaces a report's outputs as a whole and a run stopped
half way is simply never seen: no row is lost or doubled.

A keyed table is split into parts by a hash of its key. Merging a batch writes only the parts
that the batch touches, under ``{path}/data/<attempt>/part=<n>``, and then appends a marker that
names the current folder of every part and the input rows applied. A restart goes on from the last
marker; a half-written attempt is never read.

Nothing here removes files: earlier runs and versions stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _new_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _markers(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def _append_marker(spark: SparkSession, folder: str, **values) -> None:
    columns = [F.lit(v).alias(k) for k, v in values.items()]
    row = spark.range(1).select(*columns, F.current_timestamp().alias("committed_at"))
    row.coalesce(1).write.mode("append").parquet(folder)


class ReportRun:
    """The tables of one run of a report, committed together."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.run_id = _new_id()
        self.folder = f"{self.target}/runs/{self.run_id}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.folder}/{name}"
        writer.parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def commit(self) -> None:
        _append_marker(self.spark, f"{self.target}/_commits", run_id=self.run_id)


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the latest committed run of a report, or None."""
    markers = _markers(spark, f"{target.rstrip('/')}/_commits")
    if markers is None:
        return None
    last = markers.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).first()
    return None if last is None else f"{target.rstrip('/')}/runs/{last.run_id}"


def read_output(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of the latest committed run of the report at ``target``."""
    run = latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no committed run under {target}")
    return spark.read.parquet(f"{run}/{name}")


KEYED_MARKER = ("batch long, attempt string, committed_at timestamp, "
                "parts array<struct<part int, folder string>>, "
                "applied array<struct<file string, end_row long>>")


class KeyedTable:
    """A table kept current by merging batches, each applied exactly once.

    ``parts`` is how many parts the key's hash deals rows to: choose it so that one part is about
    the size of a file. It must stay the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str | T.StructType,
                 parts: int = 32):
        self.spark, self.path, self.keys, self.parts = spark, path.rstrip("/"), list(keys), parts
        self.schema = spark.createDataFrame([], schema).schema

    def _last(self):
        markers = _markers(self.spark, f"{self.path}/_commits")
        return None if markers is None else markers.orderBy(
            F.col("batch").desc(), F.col("committed_at").desc()).first()

    def last_batch(self) -> int | None:
        last = self._last()
        return None if last is None else last.batch

    def applied(self) -> dict[str, int]:
        """For every input file, up to which row it has been merged; one entry per file."""
        markers = _markers(self.spark, f"{self.path}/_commits")
        if markers is None:
            return {}
        ends = markers.select(F.explode("applied").alias("a")).groupBy("a.file").agg(
            F.max("a.end_row").alias("end_row"))
        return {r.file: r.end_row for r in ends.collect()}

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The table after the last merged batch."""
        last = self._last()
        return self._read([] if last is None else [p.folder for p in last.parts])

    def merge(self, batch: int, changes: DataFrame,
              combine: Callable[[DataFrame, DataFrame], DataFrame],
              applied: Iterable[tuple[str, int]] = ()) -> None:
        """Replace the parts that ``changes`` touches by ``combine(their rows, changes)``.

        ``changes`` is computed once and kept by the executors until the merge ends. ``applied``
        names the input files merged by this batch and the row up to which each was read.
        """
        last, attempt = self._last(), _new_id()
        folders = {} if last is None else {p.part: p.folder for p in last.parts}
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        changes = changes.select(*self.schema.names).persist()
        try:
            touched = [r.part for r in changes.select(part.alias("part")).distinct().collect()]
            if touched:
                current = self._read(folders[p] for p in touched if p in folders)
                merged = combine(current, changes).withColumn("part", part)
                (merged.hint("rebalance", F.col("part")).write.mode("errorifexists")
                 .partitionBy("part").parquet(f"{self.path}/data/{attempt}"))
        finally:
            changes.unpersist()
        folders |= {p: f"data/{attempt}/part={p}" for p in touched}
        marker = (batch, attempt, dt.datetime.now(), sorted(folders.items()), list(applied))
        (self.spark.createDataFrame([marker], KEYED_MARKER).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/_commits"))


def replace_rows(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that inserts new keys and replaces the rows of keys present in the changes."""
    return lambda current, changes: current.join(
        changes.select(*keys), keys, "left_anti").unionByName(changes)
