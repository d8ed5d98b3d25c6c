"""Text quality by a vote of the nearest labelled texts in a latent semantic space.

A text's terms are its words, hashed, and their forms: which kinds of characters a word has and
whether it repeats the word before. Term weights use document frequencies over all documents. A
bounded sample of labelled texts spans the latent space and is sent to every task, where each
document is compared with all of the sample in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tavola.llm.tables import read
from tavola.llm.words import Texts, find_words, text_slices

WORD_TERMS = 1024
FORM_TERMS = 256
TERMS = WORD_TERMS + FORM_TERMS
DIMENSIONS = 64
SAMPLE_TEXTS = 4000
NEIGHBOURS = 25
THRESHOLD = 0.7

KINDS = np.full(256, 64, np.uint8)
KINDS[128:] = KINDS[97:123] = 1
KINDS[65:91] = 2
KINDS[48:58] = 4
KINDS[list(b".,;:'\"-()")] = 8
KINDS[list(b"!?")] = 16
KINDS[list(b"|/\\_=<>")] = 32
KINDS[[9, 10, 11, 12, 13, 32]] = 0


def term_counts(texts: Texts) -> np.ndarray:
    """How often each text has each term, one row for each text."""
    words, n = find_words(texts, lower=True), len(texts.offsets) - 1
    if not len(words.starts):
        return np.zeros((n, TERMS), np.float32)
    rows = np.repeat(np.arange(n), np.diff(words.bounds)) * TERMS
    repeats = np.append(False, words.hashes[1:] == words.hashes[:-1])
    forms = np.bitwise_or.reduceat(KINDS[texts.data], words.starts).astype(np.int64) + 128 * repeats
    terms = np.concatenate([rows + (words.hashes % np.uint64(WORD_TERMS)).astype(np.int64), rows + WORD_TERMS + forms])
    return np.bincount(terms, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (term, number of texts with it), added up for the task."""
    totals = np.zeros(TERMS, np.int64)
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            totals += (term_counts(texts) > 0).sum(0)
    terms = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(totals[terms])], ["term", "n"])


def weighted_rows(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(label, text) to (label, weighted terms as bytes)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                rows = [x.tobytes() for x in unit(np.sqrt(term_counts(texts)) * weights)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(rows)), pa.array(rows, pa.binary())], ["label", "terms"])
    return weigh


class Voters:
    """Labelled texts in the latent space."""

    def __init__(self, weights: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        _, axes = np.linalg.eigh(rows.T.astype(np.float64) @ rows)
        self.axes = (weights[:, None] * axes[:, : -DIMENSIONS - 1 : -1]).astype(np.float32)
        self.vectors = unit(rows @ axes[:, : -DIMENSIONS - 1 : -1]).astype(np.float32)
        self.labels = labels.astype(np.float32)

    def scores(self, texts: Texts) -> np.ndarray:
        """Mean label of each text's nearest neighbours, by similarity; of all, if it has no words."""
        counts = term_counts(texts)
        near = unit(np.sqrt(counts) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
        weights = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(np.float64)
        scores = (weights * self.labels[best]).sum(1) / weights.sum(1)
        scores[~counts.any(1)] = self.labels.mean()
        return np.clip(scores, 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Score every document between 0 and 1 by how likely its label is 1.

    ``labels`` has the id and a label 0 or 1 for some documents; at most ``sample`` of them, those
    with the smallest hashes of their ids, take part in votes, and rows with a null are ignored.
    Returns ``id`` and ``score`` for every row. Texts that are null or have no word get the mean
    label, and without any label all get 0.5. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    frequencies = docs.select("text").mapInArrow(document_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(TERMS)
    for term, n in frequencies.collect():
        found[term] = n
    weights = np.log((1 + found.max()) / (1 + found)).astype(np.float32) + 0.1

    labels = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    chosen = labels.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = docs.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(weighted_rows(weights), "label int, terms binary").toArrow()
    if not len(rows):
        return docs.select("id", F.lit(0.5).alias("score"))
    terms = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float32).reshape(len(rows), TERMS)
    voters = spark.sparkContext.broadcast(Voters(weights, terms, rows["label"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                scores = voters.value.scores(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(scores)), pa.array(scores)], ["id", "score"])

    return docs.mapInArrow(score, "id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read(spark, folder, "labels").where(~held_out)
    scores = score_quality(read(spark, folder, "documents"), labels).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
