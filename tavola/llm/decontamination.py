"""Search for benchmark items in whole documents, small edits included.

An edit destroys at most eight of an item's eight-byte grams, so a passage within the item's
budget of edits shares a known number of them with it, and all lie within a narrow band of
diagonals (offset in the text minus offset in the item). Grams are counted in overlapping bands;
those that reach the number are aligned with the item inside the band. Grams that many items have, such as
those of a common opening, are left out of the count as long as the others can decide. Letter case of A to Z and
the kind and length of white space make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tavola.llm.tables import read
from tavola.llm.words import IS_WORD, Texts, mixed, ranges, text_slices

GRAM = 8
SHORT = 10
EDIT_PERCENT = 8
BLOCK_BYTES = 2_000_000
FILTER_BITS = 20
ALIGNED_AT_ONCE = 64
# A gram is common when it occurs more often than this in a block of the benchmark.
COMMON_GRAM = 32

PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[~IS_WORD] = 32


def plain(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in lower case with single blanks, where each text begins in them, and their old places."""
    data = PLAIN[texts.data]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    kept[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
    places = np.flatnonzero(kept)
    return data[places], np.searchsorted(places, texts.offsets), places


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the eight bytes from each position on."""
    n = len(data) - GRAM + 1
    return mixed(np.ndarray(n, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()) if n > 0 else np.zeros(0, np.uint64)


class Items:
    """Benchmark items with an index of their grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        cleaned = [" ".join(text.split()) for text in texts]
        data, bounds, _ = plain(next(text_slices(pa.array(cleaned, pa.string()), 1 << 40)))
        self.ids, self.data, self.starts, self.sizes = np.array(ids, np.int64), data, bounds[:-1], np.diff(bounds)
        self.budgets = np.minimum(self.sizes * EDIT_PERCENT // 100, np.maximum(self.sizes - SHORT, 0) // SHORT)
        counts = np.where(self.sizes < SHORT, 0, self.sizes - GRAM + 1)
        self.least = counts - GRAM * self.budgets
        at = ranges(self.starts, counts)
        hashes, item = gram_hashes(data)[at], np.repeat(np.arange(len(ids)), counts)
        used = np.flatnonzero(~self.spare(hashes, item))
        order = used[np.argsort(hashes[used])]
        self.hashes, self.item = hashes[order], item[order]
        self.offset = (at - np.repeat(self.starts, counts))[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def spare(self, hashes: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which grams need no look-up: the most common ones of each item, of which a match has to share at least
        one other gram all the same. Lowers the number of grams that matches share accordingly."""
        _, gram, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        often = counts[gram]
        order = np.lexsort((-often, item))
        rank = np.empty(len(item), np.int64)
        rank[order] = np.arange(len(item)) - np.searchsorted(item, item[order])
        spare = (often > COMMON_GRAM) & (rank < self.least[item] - 1)
        self.least = self.least - np.bincount(item[spare], minlength=len(self.least))
        return spare

    def short_matches(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and last byte of items too short for grams, where they stand as whole words."""
        blank = np.concatenate([[True], data == 32, [True]])
        edges = np.zeros(len(data) + 1, bool)
        edges[bounds] = True
        starts = np.flatnonzero((blank[:-1] | edges) & ~blank[1:])
        found = []
        for size in np.unique(self.sizes[(self.sizes > 0) & (self.sizes < SHORT)]).tolist():
            at = starts[starts + size <= len(data)]
            at = at[blank[at + size + 1] | edges[at + size]]
            text = np.searchsorted(bounds, at, "right") - 1
            at, text = at[at + size <= bounds[text + 1]], text[at + size <= bounds[text + 1]]
            here = data[at[:, None] + np.arange(size)]
            for item in np.flatnonzero(self.sizes == size):
                same = (here == self.data[self.starts[item] : self.starts[item] + size]).all(1)
                found.append((text[same], np.full(same.sum(), item), at[same] + size - 1))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3

    def regions(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and first diagonal of each band with enough common grams."""
        hashes = gram_hashes(data)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        at, entries = np.repeat(at, high - low), ranges(low, high - low)
        text, item = np.searchsorted(bounds, at, "right") - 1, self.item[entries]
        inside = at + GRAM <= bounds[text + 1]
        text, item, diagonal = text[inside], item[inside], (at - bounds[text] - self.offset[entries])[inside]
        width = self.budgets[item] + 1
        band = diagonal // width
        text, item, width, band = (np.concatenate(x) for x in ((text, text), (item, item), (width, width), (band, band - 1)))
        keys, first, counts = np.unique((text * len(self.ids) + item << 28) + band + (1 << 20), return_index=True, return_counts=True)
        first = first[counts >= self.least[item[first]]]
        return text[first], item[first], (band * width)[first]

    def aligned(self, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each item into part of its text within the band, and where it ends."""
        width = 2 * int(self.budgets[item].max()) + 2
        steps = np.arange(width)
        row = np.zeros((len(item), width), np.int32)
        fewest, ends = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
        for k in range(int(self.sizes[item].max())):
            at = bounds[text][:, None] + diagonal[:, None] + k + steps
            inside = (at >= bounds[text][:, None]) & (at < bounds[text + 1][:, None])
            letters = self.data[np.minimum(self.starts[item] + k, len(self.data) - 1)]
            other = ~inside | (data[np.clip(at, 0, len(data) - 1)] != letters[:, None])
            new = row + other
            new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
            row = np.minimum.accumulate(new - steps, axis=1) + steps
            done = self.sizes[item] == k + 1
            fewest[done] = row[done].min(1)
            ends[done] = np.clip(at[done, row[done].argmin(1)], 0, len(data) - 1)
        return fewest, ends

    def search(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Text, item, edits and last byte of what is within an item's budget."""
        data, bounds, places = plain(texts)
        row, item, ends = self.short_matches(data, bounds)
        if len(row):
            yield row, self.ids[item], np.zeros(len(row), np.int64), places[ends] + 1 - texts.offsets[row]
        text, item, diagonal = self.regions(data, bounds)
        for first in range(0, len(text), ALIGNED_AT_ONCE):
            part = slice(first, first + ALIGNED_AT_ONCE)
            edits, ends = self.aligned(data, bounds, text[part], item[part], diagonal[part])
            good = edits <= self.budgets[item[part]]
            row = text[part][good]
            yield row, self.ids[item[part][good]], edits[good], places[ends[good]] + 1 - texts.offsets[row]


def item_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(id_column, text_column).dropna().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """List which documents hold which benchmark items.

    Returns ``id``, ``item_id``, ``edits`` (fewest in one occurrence) and ``end_byte`` (where an
    occurrence with so few edits ends in the UTF-8 text), one row for each document and item.
    Items may differ by ``EDIT_PERCENT`` percent of their characters, but items under 20
    bytes only match as they are, and under 10 only as whole words. Null texts and items hold nothing. The
    benchmark is searched for in blocks of bounded size, each in one pass over the documents.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, item_id long, edits long, end_byte long"
    context = docs.sparkSession.sparkContext

    def found(block: tuple[list[int], list[str]]) -> DataFrame:
        shared = context.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(*shared.value)
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for texts in text_slices(batch.column(1)):
                    for row, *values in items.search(texts):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[texts.first + row]), *map(pa.array, values)], ["id", "item_id", "edits", "end_byte"])

        return docs.mapInArrow(search, schema)

    parts = [found(block) for block in item_blocks(benchmark, item_column, item_text_column)]
    if not parts:
        return docs.sparkSession.createDataFrame([], schema)
    best = reduce(DataFrame.unionByName, parts).groupBy("id", "item_id").agg(F.min(F.struct("edits", "end_byte")).alias("best"))
    return best.select("id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_benchmark_items(read(spark, folder, "documents"), read(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item.

    Null texts hold none. Repeated rows are each judged. Rows without a ``doc_id`` stay, as nothing found can
    refer to them.
    """
    return docs.join(find_benchmark_items(docs, benchmark).select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
