"""Shards cut from a Hilbert curve through the documents' metadata.

Source, language and length are quantised to 16 steps each. The curve visits all cells so that
neighbours on it are close in every dimension; a shard is a run of documents along it, and a
reader can skip shards by any of the three. Shards hold equal numbers of documents, at most one
apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tavola.llm.tables import read

SHARDS = 40
BITS = 4
PARTS = 256
DIMENSIONS = 3


def turned(x: int, by: int) -> int:
    """The three bits of x, turned right."""
    by %= DIMENSIONS
    return (x >> by | x << (DIMENSIONS - by)) & 7


def curve_steps() -> list[int]:
    """For each orientation of the curve in a cube and each eighth of it: the eighth's place on
    the curve, plus eight times the orientation inside it.

    An orientation is the corner at which the curve enters and the axis along which it leaves.
    """
    gray = [k ^ k >> 1 for k in range(8)]
    entry = [0] + [gray[2 * ((k - 1) // 2)] for k in range(1, 8)]
    axis = [0] + [((~k & k + 1).bit_length() - 1 if k % 2 else (~(k - 1) & k).bit_length() - 1) % DIMENSIONS for k in range(1, 8)]
    steps = []
    for enters in range(8):
        for leaves in range(DIMENSIONS):
            for eighth in range(8):
                place = gray.index(turned(eighth ^ enters, leaves + 1))
                inside = enters ^ turned(entry[place], -(leaves + 1))
                steps.append(place + 8 * (inside * DIMENSIONS + (leaves + axis[place] + 1) % DIMENSIONS))
    return steps


def curve_index(x: Column, y: Column, z: Column, bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point with three coordinates of so many bits."""
    steps = F.array(*map(F.lit, curve_steps()))

    def deeper(state: Column, bit: Column) -> Column:
        at = [F.call_function("shiftright", c, bit).bitwiseAND(F.lit(1)) for c in (x, y, z)]
        step = F.get(steps, state["turn"] * 8 + at[0] + at[1] * 2 + at[2] * 4)
        return F.struct((state["place"] * 8 + step % 8).alias("place"), F.floor(step / 8).cast("int").alias("turn"))

    start = F.struct(F.lit(0).alias("place"), F.lit(0).alias("turn"))
    return F.aggregate(F.array(*map(F.lit, reversed(range(bits)))), start, deeper, lambda state: state["place"])


def length_step(length: Column) -> Column:
    """Steps of half a power of two, from 0 for an empty text to 15 for 23,000 bytes and more."""
    return F.greatest(F.lit(0), F.least(F.lit(15), F.floor(2 * F.log2(length + 1) - 14))).cast("int")


def shard_by_curve(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source", language_column: str = "lang", length_column: str = "n_chars") -> DataFrame:
    """Give every document a shard, and a slot in it counted from 0.

    Returns ``id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``curve``,
    ``shard`` and ``slot``. A null text is an empty one, and a null in another column is a value
    of its own. Equal cells are ordered by a hash of the id, so that even a cell with most rows is
    counted in many parts; only the counts of cells and parts, of which there is a fixed number,
    are added up along the curve. Ids must be unique integers.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    spread = [F.pmod(F.xxhash64(c), F.lit(16)).cast("int") for c in (source_column, language_column)]
    placed = docs.select(
        F.col(id_column).cast("long").alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        curve_index(*spread, length_step(F.coalesce(F.col(length_column), F.lit(0)))).alias("curve"),
        F.pmod(F.xxhash64(F.col(id_column).cast("long")), F.lit(PARTS)).cast("int").alias("part"))

    along = Window.orderBy("curve")
    parts = placed.groupBy("curve", "part").agg(F.count("*").alias("n"))
    cells = parts.groupBy("curve").agg(F.sum("n").alias("cell"))
    cells = cells.select("curve", (F.sum("cell").over(along) - F.col("cell")).alias("before"), F.sum("cell").over(Window.partitionBy()).alias("total"))
    inside = F.sum("n").over(Window.partitionBy("curve").orderBy("part")) - F.col("n")
    offsets = parts.select("curve", "part", inside.alias("inside")).join(cells, "curve").select("curve", "part", (F.col("before") + F.col("inside")).alias("before"), "total")

    rank = F.col("before") + F.row_number().over(Window.partitionBy("curve", "part").orderBy("id")) - 1
    ranked = placed.join(offsets, ["curve", "part"]).withColumn("rank", rank)
    shard = F.expr(f"(rank * {shards}) div total")
    return ranked.withColumn("shard", shard.cast("int")).select(
        "id", "size", "text_crc32", "curve", "shard", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    return shard_by_curve(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one Parquet folder for each shard, in the order of the slots."""
    placed = shard_by_curve(docs, shards).select(F.col("id").alias("doc_id"), "shard", "slot")
    docs.drop("shard", "slot").join(placed, "doc_id").repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
