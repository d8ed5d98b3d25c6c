"""Removal of passages that repeat across documents, whole texts compared.

Every run of 50 consecutive words is a window with a Rabin-Karp hash. A window is repeated if its
words also start in a document with a smaller id, and each word that a repeated window covers
goes. Texts with equal words need no windows: all but the first lose every word. For the others,
each window names the smallest hash of the 16-word runs in it, which equal windows share. Windows
whose name occurs in one document alone can't be repeated; the rest are counted by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tavola.llm.tables import one_row_per_id, packed_columns, read, unpacked_columns
from tavola.llm.words import find_words, mixed, text_slices, window_hashes, windows_inside
from tavola.session import checkpoint_root

WINDOW_WORDS = 50
RUN_WORDS = 16


def smallest_runs(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window, the smallest hash of the shorter runs of words in it."""
    least, run = window_hashes(hashes, min(RUN_WORDS, window)), 1
    width = window - min(RUN_WORDS, window) + 1
    while run < width:
        step = min(run, width - run)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        run += step
    return least


def summaries(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) to (id, number of words, two checksums of their sequence, names of the windows)."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                counts = np.diff(words.bounds)
                sums = np.zeros((2, len(counts)), np.uint64)
                for k, (first, last) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    if last > first:
                        own = words.hashes[first:last]
                        sums[:, k] = window_hashes(own, last - first)[0], window_hashes(mixed(own), last - first)[0]
                at, rows = windows_inside(words.bounds, window)
                names = smallest_runs(words.hashes, window)[at]
                new = np.ones(len(names), bool)
                new[1:] = (names[1:] != names[:-1]) | (rows[1:] != rows[:-1])
                ends = np.searchsorted(rows[new], np.arange(len(counts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(counts)), pa.array(counts), *(pa.array(x.view(np.int64)) for x in sums),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names[new].view(np.int64)))],
                    ["id", "n_words", "sum1", "sum2", "names"])
    return summarise


def windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text, names) to (id, first word, hash) of each window that has one of the names."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                least, hashes = smallest_runs(words.hashes, window), window_hashes(words.hashes, window)
                found = []
                for k in range(len(words.bounds) - 1):
                    first, last = words.bounds[k], max(words.bounds[k], words.bounds[k + 1] - window + 1)
                    names = batch.column(2)[texts.first + k].values.to_numpy().view(np.uint64)
                    found.append(first + np.flatnonzero(np.isin(least[first:last], names)))
                rows, at = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[texts.first + rows]), pa.array((at - words.bounds[rows]).astype(np.int32)), pa.array(hashes[at].view(np.int64))],
                    ["id", "word", "hash"])
    return find


def cuts(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text, whole, first words of repeated windows, rest) to (id, text without them, two counts, rest)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(2).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                n_words = np.diff(words.bounds)
                n_removed, kept = np.zeros(len(n_words), np.int64), []
                for k, (first, last) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    low, high = texts.offsets[k : k + 2].tolist()
                    starts = batch.column(3)[texts.first + k].values
                    if whole[texts.first + k]:
                        n_removed[k] = last - first
                        kept.append(b"")
                    elif starts is None:
                        kept.append(texts.data[low:high].tobytes())
                    else:
                        parts, done = [], low
                        for start, end in intervals(np.sort(starts.to_numpy()), window):
                            n_removed[k] += end - start
                            parts.append(texts.data[done : words.starts[first + start]].tobytes())
                            done = int(words.starts[first + end]) if first + end < last else high
                        kept.append(b"".join([*parts, texts.data[done:high].tobytes()]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(kept)), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words), pa.array(n_removed),
                     batch.column(4).slice(texts.first, len(kept))],
                    ["id", "text", "n_words", "n_removed", "rest"])
    return cut


def intervals(starts: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Merge windows, given by their sorted first words, into the longest intervals they cover."""
    breaks = np.flatnonzero(np.diff(starts) > window) + 1
    for run in np.split(starts, breaks):
        yield int(run[0]), int(run[-1]) + window


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS,
                             other_columns: Sequence[str | Column] = ()) -> DataFrame:
    """Cut from each text the passages that an earlier document holds too.

    Returns ``id``, ``text`` (what is left, with its own white space), ``n_words``, ``n_removed``
    and ``rest`` (a struct of the given other columns, null without any) for every row with an id. Null counts as an
    empty text, and texts shorter than a window stay whole. Ids must be unique integers.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.where(F.col(id_column).isNotNull())
    rest = docs.select(F.col(id_column).cast("long").alias("id"), (F.struct(*other_columns) if other_columns else F.lit(None).cast("boolean")).alias("rest"))
    # Both joins of the texts see the same columns and rows, so Spark deals the texts out once.
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    found = docs.mapInArrow(summaries(window), "id long, n_words long, sum1 long, sum2 long, names array<long>").checkpoint()
    found = found.where(F.col("n_words") >= window)
    same = ["n_words", "sum1", "sum2"]
    firsts = found.groupBy(same).agg(F.min("id").alias("first"))
    copies = found.select("id", *same).join(firsts, same).select("id", (F.col("id") > F.col("first")).alias("whole"))

    names = found.select("id", "names").join(copies.where("not whole"), "id").select("id", F.explode("names").alias("name"))
    shared = names.groupBy("name").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("name")
    wanted = names.join(shared, "name").groupBy("id").agg(F.collect_set("name").alias("names"))
    placed = docs.join(wanted, "id").select("id", "text", "names").mapInArrow(windows(window), "id long, word int, hash long")

    owners = placed.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = placed.join(owners, "hash").where("id > first").groupBy("id").agg(F.collect_list("word").alias("words"))
    marks = copies.where("whole").withColumn("words", F.lit(None).cast("array<int>")).unionByName(repeated.withColumn("whole", F.lit(False)))
    schema = StructType([StructField("id", LongType()), StructField("text", StringType()), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("rest", rest.schema["rest"].dataType)])
    marked = docs.join(marks, "id", "left").join(rest, "id", "left")
    return marked.select("id", "text", F.coalesce("whole", F.lit(False)).alias("whole"), "words", "rest").mapInArrow(cuts(window), schema)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many go as repeated passages, and a digest of what is left."""
    words = F.array_join(F.array_remove(F.split("text", "[ \\t\\n\\x0B\\f\\r]+"), ""), " ")
    return remove_repeated_passages(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut repeated passages from the documents; one of which nothing is left goes altogether.

    All columns stay, whatever their names, with ``n_chars`` (if there) counted anew. Of rows that share a
    ``doc_id`` one stays; those without one are rejected. Null and blank texts stay as empty ones.
    """
    docs = one_row_per_id(docs.where("doc_id is not null"))
    kept = remove_repeated_passages(docs, other_columns=[packed_columns(docs, "text").alias("row")]).where("n_removed = 0 or n_removed < n_words")
    return kept.select(unpacked_columns(docs, "rest.row", text=F.col("text"), n_chars=F.length("text").cast("long")))
