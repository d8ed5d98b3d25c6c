"""Ranked search of all documents for many texts at once, sharing the work that they have in common.

Documents are ranked by a term-frequency and document-length formula in whole numbers (BM25 in thousandths).
Many items share terms, so their sums share parts. Before the search, pairs of terms that several items
hold become partial sums of their own, then pairs of these, and so on: a graph in which every partial sum is
worked out once for a block of documents and then added up for all items that need it.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.tables import read
from tavola.llm.words import IS_TERM, Texts, find_words, text_slices

ITEMS_AT_ONCE = 1000
# Partial sums held at once: those of one document times the documents in a slice.
CELLS_AT_ONCE = 4_000_000
BEST = 10


class SharedSums(NamedTuple):
    """How to add up the values of items. Sum number ``n + k`` (of ``n`` terms) is that of its two
    ``parts``; a level needs only the levels before it. ``parts_of`` lists what is left to add per item,
    from ``starts`` on."""

    levels: list[np.ndarray]
    parts_of: np.ndarray
    starts: np.ndarray


def share_sums(items: list[np.ndarray], terms: int) -> SharedSums:
    """Find partial sums that at least two items share; ``items`` hold numbers of terms below ``terms``."""
    held = np.zeros((len(items), terms), np.float32)
    for k, item in enumerate(items):
        held[k, item] = 1
    columns, count, levels = np.arange(terms), terms, []
    while True:
        shared = np.flatnonzero(held.sum(0) > 1)
        together = np.triu(held[:, shared].T @ held[:, shared], 1)
        a, b = np.nonzero(together > 1)
        order = np.argsort(-together[a, b], kind="stable")
        free, pairs = np.ones(len(shared), bool), []
        for x, y in zip(a[order], b[order]):
            if free[x] and free[y]:
                free[x] = free[y] = False
                pairs.append((shared[x], shared[y]))
        if not pairs:
            break
        first, second = np.array(pairs).T
        both = held[:, first] * held[:, second]
        held[:, first] -= both
        held[:, second] -= both
        levels.append(np.stack([columns[first], columns[second]]))
        held = np.hstack([held, both])
        columns = np.concatenate([columns, count + np.arange(len(pairs))])
        count += len(pairs)
        used = held.any(0)
        held, columns = held[:, used], columns[used]
    rows, left = np.nonzero(held)
    return SharedSums(levels, columns[left], np.searchsorted(rows, np.arange(len(items))))


def item_scores(values: np.ndarray, sums: SharedSums) -> np.ndarray:
    """Sum of term values per item (rows) and document (columns) from values per term and document."""
    for first, second in sums.levels:
        values = np.vstack([values, values[first] + values[second]])
    return np.add.reduceat(values[sums.parts_of], sums.starts, axis=0)


def term_counts(texts: Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Length of each text in terms; then number of a known term, text and count for all that occur."""
    words = find_words(texts, lower=True, letters=IS_TERM)
    lengths = np.diff(words.bounds)
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[place] == words.hashes
    rows = np.repeat(np.arange(len(lengths)), lengths)[known]
    cells, counts = np.unique(place[known] * len(lengths) + rows, return_counts=True)
    return lengths, cells // max(len(lengths), 1), cells % max(len(lengths), 1), counts


def corpus_statistics(docs: DataFrame, text: str, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each of ``terms`` the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, total, holding = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                lengths, place, _, _ = term_counts(texts, terms)
                filled += int((lengths > 0).sum())
                total += int(lengths.sum())
                holding += np.bincount(place, minlength=len(terms))
        place = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.concatenate([[-2, -1], place]).astype(np.int64),
                               "n": np.concatenate([[filled, total], holding[place]]).astype(np.int64)})

    found = dict(map(tuple, docs.select(text).mapInArrow(count, "term long, n long")
                     .groupBy("term").agg(F.sum("n")).collect()))
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(k, 0) for k in range(len(terms))])


def best_of_block(docs: DataFrame, doc_id: str, text: str, block: list, best: int) -> DataFrame:
    """The ``best`` documents of every partition for each of a block of items."""
    column = pa.array([item[1] for item in block], pa.string())
    hashes = []
    for texts in text_slices(column):
        words = find_words(texts, lower=True, letters=IS_TERM)
        hashes += [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
    asked = [k for k, h in enumerate(hashes) if len(h)]
    schema = "item int, doc_id long, score long"
    if not asked:
        return docs.sparkSession.createDataFrame([], schema)
    terms = np.unique(np.concatenate([hashes[k] for k in asked]))
    sums = share_sums([np.searchsorted(terms, hashes[k]) for k in asked], len(terms))
    filled, total, holding = corpus_statistics(docs, text, terms)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in holding])
    numbers = np.array(asked)
    rows = max(1, CELLS_AT_ONCE // (len(terms) + sum(level.shape[1] for level in sums.levels)))

    def term_values(texts: Texts) -> np.ndarray:
        lengths, term, row, count = term_counts(texts, terms)
        # In Python's integers, since the product can pass 64 bits.
        norm = np.array([10 + 90 * n * filled // max(total, 1) for n in lengths.tolist()], np.int64)
        values = np.zeros((len(terms), len(lengths)), np.int64)
        values[term, row] = weights[term] * (10**9 * count // (1000 * count + 8 * norm[row]))
        return values

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        bar = np.ones(len(asked), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                ids = batch.column(0).slice(start, rows).to_numpy(zero_copy_only=False)
                for texts in text_slices(batch.column(1).slice(start, rows)):
                    scores = item_scores(term_values(texts), sums)
                    item, row = np.nonzero(scores >= bar[:, None])
                    kept = np.hstack([kept, [item, ids[texts.first + row], scores[item, row]]])
                    if kept.shape[1] > 4 * best * len(asked):
                        kept, bar = best_rows(kept, best, bar)
        item, ids, scores = best_rows(kept, best, bar)[0]
        yield pa.record_batch({"item": numbers[item].astype(np.int32), "doc_id": ids, "score": scores})

    named = docs.select(F.col(doc_id).cast("long").alias("id"), text).filter("id IS NOT NULL")
    return named.mapInArrow(search, schema)


def best_rows(kept: np.ndarray, best: int, bar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rows of every item, ties by id, and the score that further rows must reach."""
    kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
    first = np.searchsorted(kept[0], kept[0])
    kept = kept[:, np.arange(kept.shape[1]) - first < best]
    items, first, counts = np.unique(kept[0], return_index=True, return_counts=True)
    full, bar = counts == best, bar.copy()
    bar[items[full]] = kept[2, first[full] + best - 1]
    return kept, bar


def ranked_documents(items: DataFrame, docs: DataFrame, item_id: str = "item_id", item_text: str = "text",
                     doc_id: str = "doc_id", text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters A to Z, digits and all characters beyond ASCII, without regard to the case of
    A to Z. Documents with equal scores are ranked by id; those without a shared term are left out, so an
    item without terms, an empty table or null texts give no rows. Ids of documents must be whole numbers;
    documents without one count in the statistics but are not listed. Repeated items are each answered, and
    repeated documents each take a rank.

    Items are searched for in blocks of about ``ITEMS_AT_ONCE``. Each block, its terms and how many
    documents hold them reach all tasks; documents are read twice per block and never shuffled, and every
    partition sends on its ``best`` documents only.
    """
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    id_type = items.schema["item_id"].dataType.simpleString()
    answers = [items.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")]
    for k in range(blocks):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k
        block = [tuple(row) for row in items.filter(part).collect()]
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = best_of_block(docs, doc_id, text, block, best).withColumn(
            "rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        names = items.sparkSession.createDataFrame(
            [(n, row[0]) for n, row in enumerate(block)], f"item int, item_id {id_type}")
        answers.append(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return functools.reduce(DataFrame.unionByName, answers)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_documents(read(spark, folder, "benchmark"), read(spark, folder, "documents"))
