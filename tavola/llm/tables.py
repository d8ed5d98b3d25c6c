"""Reading the text tables of this package's queries, and carrying columns of any name through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tavola.session import checkpointed


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quoted(name: str) -> Column:
    """A column by its name, whatever characters that holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed_columns(docs: DataFrame, *left_out: str) -> Column:
    """All columns but some as one struct, whose fields are named by their place (``c0``, ``c1``, ...)."""
    return F.struct(*[(F.lit(None).cast("boolean") if c in left_out else quoted(c)).alias(f"c{k}")
                      for k, c in enumerate(docs.columns)])


def unpacked_columns(docs: DataFrame, packed: str, **instead: Column) -> list[Column]:
    """The columns of ``docs`` from such a struct, in their order, some with another value."""
    return [(instead[c] if c in instead else F.col(f"{packed}.c{k}")).alias(c) for k, c in enumerate(docs.columns)]


def one_row_per_id(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents with one of the rows that share an id. Without such rows nothing is moved."""
    ids = docs.groupBy(id_column).count().where("count > 1")
    return docs if ids.isEmpty() else checkpointed(docs.dropDuplicates([id_column]))
