"""Near-duplicate vectors by search in a pruned neighbour graph.

A sample of the vectors are pivots, and each vector belongs to the shards of its nearest few, so
shards overlap. Each shard links its vectors to near ones, of which pruning leaves those that no
other neighbour leads to. The lists that a vector has in several shards are united. Every vector
then searches its shards: greedily from the medoid, and from what is near enough on through
neighbours that are. Links are checked in double precision. Samples of vectors are compared with
all others, until they have links enough to measure the share found; if it is too low, the overlap
is widened. Where links are too rare for that, the widest overlap is taken. If even that misses
links, all vectors are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tavola.llm.components import components
from tavola.llm.tables import read
from tavola.llm.words import mixed
from tavola.session import checkpoint_root

COSINE = 0.9
SHARD_VECTORS = 1500
MOST_PIVOTS = 4096
OVERLAPS = (3, 6, 12)
# Vectors compared with all others at first and at most, and the links that must be among theirs.
AUDITED, MOST_AUDITED, LEAST_LINKS = 512, 8192, 200
LEAST_RECALL = 0.97
POOL, DEGREE, SPREAD = 64, 24, 1.2
BEAM, SLACK = 24, 0.1
QUERIES_AT_ONCE = 512
# So few vectors of a length are compared in one go.
FEW_VECTORS = 256


def unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, vector) to (id, dimensions, unit vector as doubles in bytes), unusable vectors left out."""
    for batch in batches:
        ids, vectors = [], []
        for key, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            if values.is_valid and not values.values.null_count and len(values.values):
                vector = values.values.to_numpy().astype(np.float64)
                length = np.abs(vector).max()
                if np.isfinite(length) and length > 0:
                    vector = vector / length
                    ids.append(key)
                    vectors.append(vector / np.linalg.norm(vector))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(x) for x in vectors], pa.int32()), pa.array([x.tobytes() for x in vectors], pa.binary())],
            ["id", "dimensions", "vector"])


def matrix(vectors: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def pruned_neighbours(vectors: np.ndarray, first: int, last: int) -> list[np.ndarray]:
    """For some of the vectors, near ones such that none is much nearer to another one kept.

    Where that leaves few, as around the centre of a tight group, the nearest others fill the list.
    """
    near = vectors[first:last] @ vectors.T
    near[np.arange(last - first), np.arange(first, last)] = -2
    pool = min(POOL, len(vectors) - 1)
    found = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
    found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
    far = 1 - np.take_along_axis(near, found, 1)
    between = 1 - np.einsum("ncd,nkd->nck", vectors[found], vectors[found])
    open_, kept = np.ones(found.shape, bool), np.zeros(found.shape, bool)
    for k in range(pool):
        kept[:, k] = open_[:, k] & (kept.sum(1) < DEGREE)
        open_ &= ~(kept[:, k, None] & (SPREAD * between[:, k] <= far))
    kept |= ~kept & (np.cumsum(~kept, axis=1) <= DEGREE - kept.sum(1)[:, None])
    return [found[k][kept[k]] for k in range(last - first)]


def near_pairs(vectors: np.ndarray, graph: np.ndarray, cosine: float) -> Iterator[np.ndarray]:
    """Pairs of near vectors that a search of the graph finds. ``graph`` has a row of neighbours
    for each vector, filled up with the vector itself."""
    medoid = int((vectors @ vectors.mean(0)).argmax())
    for first in range(0, len(vectors), QUERIES_AT_ONCE):
        own = np.arange(first, min(first + QUERIES_AT_ONCE, len(vectors)))
        rows = np.arange(len(own))
        seen = np.zeros((len(own), len(vectors)), bool)
        seen[rows, medoid] = seen[rows, own] = True
        beam = np.stack([np.full(len(own), medoid), own], 1)
        near = np.stack([vectors[own] @ vectors[medoid], np.ones(len(own))], 1)
        opened = np.zeros(beam.shape, bool)
        while not opened.all():
            at = np.where(opened, -2, near).argmax(1)
            opened[rows, at] = True
            others = graph[beam[rows, at]]
            cosines = np.einsum("qd,qnd->qn", vectors[own], vectors[others])
            cosines[seen[rows[:, None], others]] = -2
            seen[rows[:, None], others] = True
            beam, near = np.hstack([beam, others]), np.hstack([near, cosines])
            opened = np.hstack([opened, cosines == -2])
            best = np.argsort(-near, axis=1, kind="stable")[:, :BEAM]
            beam, near, opened = (np.take_along_axis(x, best, 1) for x in (beam, near, opened))
        query, column = np.nonzero(near >= cosine - SLACK)
        other = beam[query, column]
        seen[:] = False
        seen[query, other] = True
        while len(query):
            linked = np.einsum("nd,nd->n", vectors[own[query]], vectors[other]) >= cosine
            yield np.stack([own[query[linked]], other[linked]], 1)
            pairs = np.unique(np.repeat(query, graph.shape[1]) * len(vectors) + graph[other].ravel())
            query, other = np.divmod(pairs, len(vectors))
            new = ~seen[query, other]
            query, other = query[new], other[new]
            seen[query, other] = True
            close = np.einsum("nd,nd->n", vectors[own[query]], vectors[other]) >= cosine - SLACK
            query, other = query[close], other[close]


def neighbour_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """The pruned neighbours of every vector of a shard."""
    ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
    lists = []
    if len(ids) > 1:
        for first in range(0, len(ids), 256):
            lists += [ids[x] for x in pruned_neighbours(vectors, first, min(first + 256, len(ids)))]
    return pd.DataFrame({"id": ids[: len(lists)], "near": lists})


def two_way_graph(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """A row of neighbours for each of n vectors, filled up with the vector itself.

    Edges also lead back, up to ``DEGREE`` for each vector; vectors that few edges lead to come
    first, in another order each time, so that a search can reach them all.
    """
    shuffled = mixed((start * n + end).astype(np.uint64))
    order = np.lexsort((shuffled, np.bincount(end, minlength=n)[start], end))
    back = end[order]
    few = np.arange(len(back)) - np.searchsorted(back, back) < DEGREE
    start, end = np.append(start, back[few]), np.append(end, start[order][few])
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    place = np.arange(len(start)) - np.searchsorted(start, start)
    graph = np.repeat(np.arange(n)[:, None], place.max(initial=0) + 1, 1)
    graph[start, place] = end
    return graph


def searched_shard(cosine: float):
    """Links between the vectors of a shard, each from the smaller id to the larger."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
        near = [x if x is not None else ids[:0] for x in rows["near"]]
        start, end = np.repeat(np.arange(len(ids)), [len(x) for x in near]), np.concatenate(near).astype(np.int64)
        at = np.minimum(np.searchsorted(ids, end), len(ids) - 1)
        here = ids[at] == end
        graph = two_way_graph(start[here], at[here], len(ids))
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *near_pairs(vectors, graph, cosine)])
        pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return search


def shards(vectors: DataFrame, pivots: np.ndarray, overlap: int) -> DataFrame:
    """One row for each vector and each of its nearest pivots."""
    pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                near = matrix(part.column(1).to_pylist()) @ pivots.value.T
                k = min(overlap, near.shape[1])
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                rows = pa.array(np.repeat(np.arange(len(part)), k))
                yield pa.RecordBatch.from_arrays([pa.array(best.ravel()), part.column(0).take(rows), part.column(1).take(rows)], ["shard", "id", "vector"])

    return vectors.select("id", "vector").mapInArrow(assign, "shard long, id long, vector binary")


def exact_links(vectors: DataFrame, queries: list, cosine: float) -> DataFrame:
    """All links of a bounded set of vectors, by comparing them with every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast((np.array([x["id"] for x in queries]), matrix([x["vector"] for x in queries])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, wanted = shared.value
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                ids = part.column(0).to_numpy()
                row, query = np.nonzero(matrix(part.column(1).to_pylist()) @ wanted.T >= cosine)
                row, query = (x[ids[row] != own[query]] for x in (row, query))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[row], own[query])), pa.array(np.maximum(ids[row], own[query]))], ["a", "b"])

    return vectors.select("id", "vector").mapInArrow(compare, "a long, b long").distinct()


def audited_links(vectors: DataFrame, cosine: float) -> tuple[DataFrame, int]:
    """All links of a sample of vectors, which grows until it has enough of them, and their number."""
    queries = vectors.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(MOST_AUDITED).collect()
    truth, first, last = None, 0, AUDITED
    while True:
        found = exact_links(vectors, queries[first:last], cosine)
        truth = (found if truth is None else truth.unionByName(found).distinct()).checkpoint()
        n = truth.count()
        if n >= LEAST_LINKS or last >= len(queries):
            return truth, n
        first, last = last, 4 * last


def all_links(vectors: DataFrame, n: int, cosine: float) -> DataFrame:
    """All links of n vectors, by comparing each with every other."""
    blocks = -(-n // MOST_AUDITED)
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks))
    found = [exact_links(vectors, vectors.where(block == k).collect(), cosine).checkpoint() for k in range(blocks)]
    return reduce(DataFrame.unionByName, found).distinct().checkpoint()


def find_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links ``a`` < ``b`` between distinct unit vectors (``id``, ``vector``), searched with more
    and more overlap until the audited share of links is reached, and else by comparing all."""
    n = vectors.count()
    by_hash = vectors.orderBy(F.xxhash64("id"), "id")
    if n < 2:
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    truth, known = audited_links(vectors, cosine)
    if n <= MOST_AUDITED and known < LEAST_LINKS:
        return truth  # every vector was compared
    pivots = matrix([x["vector"] for x in by_hash.limit(min(MOST_PIVOTS, -(-n // SHARD_VECTORS))).collect()])
    for overlap in OVERLAPS if known >= LEAST_LINKS else OVERLAPS[-1:]:
        placed = shards(vectors, pivots, overlap).checkpoint()
        lists = placed.groupBy("shard").applyInPandas(neighbour_lists, "id long, near array<long>")
        united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        links = placed.join(united, "id", "left").groupBy("shard").applyInPandas(searched_shard(cosine), "a long, b long").distinct().checkpoint()
        if truth.join(links, ["a", "b"], "left_anti").count() <= (1 - LEAST_RECALL) * known:
            return links
        if overlap >= len(pivots):
            break
    return all_links(vectors, n, cosine)


def compared(cosine: float):
    """All links between a few vectors, each from the smaller id to the larger."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
        a, b = np.nonzero((vectors @ vectors.T >= cosine) & (ids[:, None] < ids))
        return pd.DataFrame({"a": ids[a], "b": ids[b]})
    return compare


def links_within_lengths(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links between vectors of the same length (``dimensions``), for every length."""
    common = [r["dimensions"] for r in vectors.groupBy("dimensions").count().where(F.col("count") > FEW_VECTORS).collect()]
    few = vectors.where(~F.col("dimensions").isin(common)).groupBy("dimensions").applyInPandas(compared(cosine), "a long, b long").checkpoint()
    return reduce(DataFrame.unionByName, [find_links(vectors.where(F.col("dimensions") == length), cosine) for length in common], few)


def link_near_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group what is linked.

    Returns ``id``, ``n_links`` (other vectors linked directly) and ``component_id`` (the smallest
    id reachable by links) for every row. Equal vectors are searched for once. Only vectors
    of the same length can link, and those that are null, empty or zero, or hold a null or a value
    that is not finite, link with nothing. Other columns are not read. Ids must be unique integers.
    """
    checkpoint_root(table.sparkSession)
    table = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = table.mapInArrow(unit_vectors, "id long, dimensions int, vector binary").checkpoint()
    distinct = usable.groupBy("dimensions", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()

    links = links_within_lengths(distinct, cosine)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = distinct.select(F.col("id").alias("b"), "copies")
    counts = both.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("linked"))
    groups = distinct.join(counts, "id", "left").join(components(links), "id", "left").select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = usable.join(groups, "vector").select("id", "n_links", "component_id")
    return table.select("id").join(found, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near vectors and group of every embedding, and which one of a group to keep."""
    return link_near_vectors(read(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
