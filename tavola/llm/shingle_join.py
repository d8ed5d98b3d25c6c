"""Similarity join of documents on their sets of word shingles.

Documents with equal sets form one class, and one of each class goes on. Minimum hashes, three at
a time, bring together what may be similar; at a similarity of 0.75 a pair misses all 40 meetings
with a chance of 4e-10, above it far less. Those that meet are told apart by one byte of each of
their 120 minimum hashes before anything is connected, so texts that share no more than a page
header form no group. The sets of each group are then compared in tiles: sorted by size, a set
meets only those of a size that could still reach the threshold; bitmaps of hashed shingles bound
the overlap from above by their bit counts; and what passes is decided by intersecting the sorted
sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tavola.llm.components import components
from tavola.llm.tables import one_row_per_id, read
from tavola.llm.words import Words, find_words, mixed, text_slices, window_hashes, windows_inside
from tavola.session import checkpoint_root

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_HASHES = 40, 3
# Two texts may be similar when this many of their minimum hashes agree: 90 are expected at 0.75,
# and fewer than 60 have a chance of 1e-9.
LEAST_AGREEING = 60
# A tile holds at most about this many sets and shingles from each of its two sides.
TILE_SETS, TILE_SHINGLES = 2000, 2_000_000

MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 62, BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    hashes = window_hashes(words.hashes, length)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= length:
            found = np.sort(hashes[first : last - length + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            yield window_hashes(words.hashes[first:last], last - first) if last > first else hashes[:0]


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, size, two checksums of the set, one key for each meeting, a byte of each minimum hash)."""
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            sets = list(shingle_sets(find_words(texts, lower=True)))
            sizes = np.array([len(x) for x in sets], np.int64)
            flat = np.concatenate(sets)
            full = sizes > 0
            at = (np.cumsum(sizes) - sizes)[full]
            sums = np.zeros((2, len(sets)), np.uint64)
            keys = np.zeros((len(sets), BANDS), np.uint64)
            marks = np.zeros((len(sets), len(MULTIPLIERS)), np.uint8)
            if len(at):
                sums[0, full] = np.add.reduceat(flat, at)
                sums[1, full] = np.add.reduceat(mixed(flat), at)
                for band in range(BANDS):
                    key = np.full(len(at), band, np.uint64)
                    for k in range(band * BAND_HASHES, (band + 1) * BAND_HASHES):
                        least = np.minimum.reduceat(flat * MULTIPLIERS[k], at)
                        marks[full, k] = mixed(least) & np.uint64(255)
                        key = mixed(key + least)
                    keys[full, band] = key
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(full * BANDS)]), pa.int32()), pa.array(keys[full].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(sets)), pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists,
                 pa.array([row.tobytes() for row in marks], pa.binary())],
                ["id", "size", "sum1", "sum2", "keys", "marks"])


def packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, tiles, id, copies, text) to the same without the text, but with the sorted set as bytes."""
    for batch in batches:
        for texts in text_slices(batch.column(4)):
            sets = [x.tobytes() for x in shingle_sets(find_words(texts, lower=True))]
            kept = [batch.column(k).slice(texts.first, len(sets)) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sets, pa.binary())], ["grp", "tiles", "id", "copies", "shingles"])


def in_tiles(rows: DataFrame) -> DataFrame:
    """Deal the rows of each ``grp`` to ``tiles`` sides, and bring every two sides together in one place.

    Adds ``side``, and ``x`` and ``y`` for the two sides that meet; rows of one place come one after the other.
    """
    sides = rows.withColumn("side", F.pmod(F.xxhash64("id"), "tiles").cast("long"))
    sides = sides.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles").cast("long") - 1)))
    place = ["grp", "x", "y"]
    return sides.withColumns({"x": F.least("side", "other"), "y": F.greatest("side", "other")}).drop(
        "tiles", "other").repartition(*place).sortWithinPartitions(*place)


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows as tables that cut no tile, with the row at which each tile begins, and the end."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        places = np.stack([batch.column(name).to_numpy() for name in ("grp", "x", "y")], axis=1)
        begins = np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1
        if last is not None and (places[0] != last).any():
            begins = np.append(0, begins)
        last = places[-1]
        if len(begins):
            held.append(batch.slice(0, begins[-1]))
            yield tile_bounds(held)
            held = [batch.slice(begins[-1])]
        else:
            held.append(batch)
    if held:
        yield tile_bounds(held)


def tile_bounds(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    places = np.stack([table[name].to_numpy() for name in ("grp", "x", "y")], axis=1)
    return table, np.concatenate([[0], np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1, [len(places)]])


def likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect those texts of each meeting whose minimum hashes mostly agree."""
    for table, bounds in whole_tiles(batches):
        ids = table["id"].to_numpy()
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(len(ids), -1)
        heads = np.repeat(bounds[:-1], np.diff(bounds))
        near = (marks == marks[heads]).sum(1) >= LEAST_AGREEING
        links = [(heads[near], np.flatnonzero(near))]
        far = np.add.reduceat(~near, bounds[:-1], dtype=np.int64)
        for first, end in zip(bounds[:-1][(far > 0) & (np.diff(bounds) > 2)], bounds[1:][(far > 0) & (np.diff(bounds) > 2)]):
            rows = np.arange(first, end)
            seeds, left = rows[near[first:end]][1:].tolist(), rows[~near[first:end]]
            while len(left):
                if not seeds:
                    seeds, left = [left[0]], left[1:]
                seed = seeds.pop()
                close = (marks[left] == marks[seed]).sum(1) >= LEAST_AGREEING
                links.append((np.full(close.sum(), seed), left[close]))
                seeds += left[close].tolist()
                left = left[~close]
        a, b = (ids[np.concatenate(x)] for x in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits for each set, at least twice as many as the median set has members."""
    width = 1 << int(np.clip(np.ceil(np.log2(2 * np.median([len(x) for x in sets]) + 1)), 8, 13))
    bits = np.zeros((len(sets), width), bool)
    for row, members in zip(bits, sets):
        row[(members % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def links_in_tile(sets: list[np.ndarray], side: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Number of documents linked with each set of a tile, and links that connect all that are connected in it.

    Where ``side`` holds two values, only pairs across the sides are compared. A set counts as
    often as it has ``copies``.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    side, copies, sets = side[order], copies[order], [sets[k] for k in order]
    sizes = np.array([len(x) for x in sets])
    at = np.append(0, np.cumsum(sizes))
    shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
    inside = np.zeros(len(shingles), np.uint8)
    maps, group, links, linked = bitmaps(sets), np.arange(len(sets)), [], np.zeros(len(sets), np.int64)
    two_sides = side.min() != side.max()
    for k in range(len(sets)):
        rest = np.arange(k + 1, np.searchsorted(sizes, 100 * sizes[k] // percent, "right"))
        if two_sides:
            rest = rest[side[rest] != side[k]]
        need = -(-percent * (sizes[k] + sizes[rest]) // (100 + percent))
        most = np.minimum(
            sizes[k] - np.bitwise_count(maps[k] & ~maps[rest]).sum(1, np.int64),
            sizes[rest] - np.bitwise_count(maps[rest] & ~maps[k]).sum(1, np.int64))
        rest, need = rest[most >= need], need[most >= need]
        if not len(rest):
            continue
        first, end = rest[0], rest[-1] + 1
        inside[flat[at[k] : at[k + 1]]] = 1
        common = np.add.reduceat(inside[flat[at[first] : at[end]]], at[first:end] - at[first], dtype=np.int64)
        inside[flat[at[k] : at[k + 1]]] = 0
        rest = rest[common[rest - first] >= need]
        linked[k] += copies[rest].sum()
        linked[rest] += copies[k]
        for other in rest[group[rest] != group[k]].tolist():
            if group[other] != group[k]:
                group[group == group[other]] = group[k]
                links.append((int(order[k]), int(order[other])))
    counts = np.empty_like(linked)
    counts[order] = linked
    return counts, links


def exact_links(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tiles of sets to (a, b, null) for links that connect them, and (id, id, number of linked documents)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_tiles(batches):
            ids, side, copies = (table[name].to_numpy() for name in ("id", "side", "copies"))
            shingles, rows = table["shingles"], []
            for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in shingles.slice(first, end - first)]
                counts, links = links_in_tile(sets, side[first:end], copies[first:end], percent)
                rows += [(ids[first + a], ids[first + b], None) for a, b in links]
                rows += [(ids[first + k], ids[first + k], counts[k]) for k in np.flatnonzero(counts)]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["a", "b", "n"])
    return compare


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """Give each document the size of its shingle set, its group of similar documents and its number of links.

    Returns ``id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and
    ``n_links`` (other documents linked directly, copies included) for every row. Two documents are
    linked when their sets' intersection is at least ``percent`` percent of their union; for less
    than 75, more pairs are missed. Null and blank texts have an empty set and stay alone; an empty
    table gives an empty result, and other columns are not read. Ids must be unique integers.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = docs.mapInArrow(sketches, "id long, size long, sum1 long, sum2 long, keys array<long>, marks binary").checkpoint()
    same = ["size", "sum1", "sum2"]
    classes = found.where("size > 0").groupBy(same).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = found.join(classes.select("first"), F.col("id") == F.col("first")).select("id", "keys", "marks")

    meetings = firsts.select("id", F.explode("keys").alias("grp"))
    shared = meetings.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1")
    meetings = meetings.join(shared, "grp").select("grp", F.ceil(F.col("n") / TILE_SETS).alias("tiles"), "id")
    meetings = in_tiles(meetings.join(firsts.select("id", "marks"), "id"))
    candidates = components(meetings.mapInArrow(likely_links, "a long, b long"))

    members = candidates.join(classes, F.col("id") == F.col("first")).select(F.col("component").alias("grp"), "id", "copies", "size")
    tiles = F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("size") / TILE_SHINGLES)).alias("tiles")
    members = members.join(members.groupBy("grp").agg(tiles), "grp").join(docs, "id").select("grp", "tiles", "id", "copies", "text")
    members = in_tiles(members.mapInArrow(packed_sets, "grp long, tiles long, id long, copies long, shingles binary"))
    links = members.mapInArrow(exact_links(percent), "a long, b long, n long").checkpoint()

    counts = links.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = classes.join(counts, "first", "left").join(components(links), F.col("first") == F.col("id"), "left").select(
        *same, F.coalesce("component", "first").alias("component"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    return found.select("id", *same).join(groups, same, "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count, near-duplicate group and number of links of every document."""
    return similar_documents(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and all columns.

    Of rows that share a ``doc_id`` one stays. Null and blank texts are similar to nothing. Documents whose ``doc_id`` is null are rejected, whatever their text: nothing could refer to them.
    """
    docs = one_row_per_id(docs.where("doc_id is not null"))
    kept = similar_documents(docs).where("id = component_id").select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi")
