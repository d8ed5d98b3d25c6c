"""How differently the sources of a language write: term shares compared between all its sources.

The index behind it is built in one pass. Each task collects terms in memory and, when enough have come
together, hands on a run of postings sorted by term. Spark deals the runs to hash shards of the terms and
merges them there in order, so no task holds a vocabulary, and rare terms go before anything else is done.
Most terms are missing from most sources: what two sources without a term differ by is the same for all
such terms, so it is counted once and corrected for the terms that one or both of them have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.llm.tables import read
from tavola.llm.words import IS_LETTER, find_words, text_slices
from tavola.session import checkpointed

LEAST_DOCUMENTS = 10
BEST_TERMS = 10
SCALE = 1_000_000_000
RUN_TERMS = 2_000_000
PAIRS_AT_ONCE = 4_000_000

GROUP = ["lang", "source"]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def postings(docs: DataFrame) -> DataFrame:
    """Runs of postings from ``lang``, ``source`` and ``text``: occurrences of a ``term`` and documents with
    it in a part of a source. A posting without a term counts the documents of that part."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = Run()
        for batch in batches:
            groups = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], GROUP)
            for texts in text_slices(batch.column(2)):
                n = len(texts.offsets) - 1
                run.add(groups.slice(texts.first, n).to_pylist(), texts)
                if run.size > RUN_TERMS:
                    yield run.postings()
                    run = Run()
        yield run.postings()

    return docs.mapInArrow(index, "lang string, source string, term string, n long, docs long")


class Run:
    """Postings in memory: for every slice of texts its groups, hashes of terms, counts and documents."""

    def __init__(self) -> None:
        self.size, self.groups, self.terms, self.parts = 0, {}, {}, []

    def add(self, groups: list[dict], texts) -> None:
        numbers = np.array([self.groups.setdefault((g["lang"], g["source"]), len(self.groups)) for g in groups])
        words = find_words(texts, lower=True, letters=IS_LETTER)
        rows = np.repeat(np.arange(len(groups)), np.diff(words.bounds))
        # Once per document, then once per group.
        order = np.lexsort((rows, words.hashes))
        h, r = words.hashes[order], rows[order]
        new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (r[1:] != r[:-1])]))[: len(h)]
        counts = np.diff(np.concatenate([new, [len(h)]]))
        self.parts.append((h[new], numbers[r[new]], counts, np.ones(len(new), np.int64)))
        self.parts.append((np.zeros(len(groups), np.uint64), numbers, np.zeros(len(groups), np.int64),
                           np.ones(len(groups), np.int64)))
        hashes, first = np.unique(h, return_index=True)
        data = texts.data.tobytes()
        for key, k in zip(hashes.tolist(), order[first].tolist()):
            if key not in self.terms:
                self.terms[key] = data[words.starts[k] : words.ends[k]].decode().translate(LOWER)
        self.size += len(new)

    def postings(self) -> pa.RecordBatch:
        """The run, summed per group and term and sorted by term."""
        columns = [np.concatenate(c) for c in zip(*self.parts)] if self.parts else [np.zeros(0, np.int64)] * 4
        order = np.lexsort((columns[1], columns[0]))
        h, g, n, d = (c[order] for c in columns)
        new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (g[1:] != g[:-1])]))[: len(h)]
        if len(new):
            n, d = np.add.reduceat(n, new), np.add.reduceat(d, new)
        langs, sources = (pa.array(names, pa.string()) for names in zip(*self.groups)) if self.groups else (
            pa.array([], pa.string()), pa.array([], pa.string()))
        rows = pa.record_batch({
            "lang": langs.take(pa.array(g[new], pa.int64())), "source": sources.take(pa.array(g[new], pa.int64())),
            "term": pa.array([self.terms.get(k) for k in h[new].tolist()], pa.string()),
            "n": pa.array(n, pa.int64()), "docs": pa.array(d, pa.int64())})
        return rows.sort_by("term")


def share(count: Column | int, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, in exact whole numbers."""
    count = (F.lit(count) if isinstance(count, int) else count).cast("decimal(20,0)")
    counts = (count + 2) * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", counts, F.col(total) + 2 * F.col(terms))


def differs(p: Column, q: Column) -> Column:
    """The squared difference of two shares by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def together(kept: DataFrame) -> DataFrame:
    """Correction for the terms that two sources both have, per pair of numbered sources ``a`` < ``b``.

    ``kept`` has a list ``held`` per term with the number, share and share without occurrences (``p0``) of
    each source that has it. Tasks add up pairs in memory and pass them on when there are many.
    """

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            number, p, p0 = (np.asarray(c) for c in lists.flatten().flatten())
            starts = np.asarray(lists.offsets)[:-1] - lists.offsets[0].as_py()
            sizes, sums = np.asarray(lists.value_lengths()), []
            for size in np.unique(sizes[sizes > 1]):
                a, b = np.triu_indices(size, 1)
                chosen = starts[sizes == size]
                step = max(1, PAIRS_AT_ONCE // len(a))
                for k in range(0, len(chosen), step):
                    x = (chosen[k : k + step, None] + a).ravel()
                    y = (chosen[k : k + step, None] + b).ravel()
                    value = f(p[x], p[y]) - f(p[x], p0[y]) - f(p0[x], p[y]) + f(p0[x], p0[y])
                    sums.append(add_up(number[x], number[y], value))
            if sums:
                a, b, value = add_up(*(np.concatenate(c) for c in zip(*sums)))
                yield pa.record_batch({"a": a, "b": b, "value": value})

    def f(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def add_up(a: np.ndarray, b: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((b, a))
        a, b, value = a[order], b[order], value[order]
        new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        return a[new], b[new], np.add.reduceat(value, new)

    return kept.select("held").mapInArrow(correct, "a long, b long, value long").groupBy("a", "b").agg(
        F.sum("value").alias("value"))


def source_differences(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                       least: int = LEAST_DOCUMENTS, best: int = BEST_TERMS) -> DataFrame:
    """Compare every source of a language with its other sources and with the language as a whole.

    Terms are runs of letters A to Z and characters beyond ASCII, without regard to the case of A to Z; those
    in fewer than ``least`` documents of their language are left out. Shares are smoothed and in billionths,
    and two shares p and q differ by (p - q)² / (p + q), rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` every other source
    with the sum over all terms, in part ``term`` the ``best`` terms that the source uses more than its language.
    Equal values are ranked by ``item``. Nulls count as empty. A language without kept terms has pairs of value
    0, one with a single source no pairs; an empty table gives no rows. Repeated rows count each.
    """
    empty = F.lit("")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), empty).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    # One shuffle deals the runs to shards; there they are merged in order of terms.
    runs = postings(rows).repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    merged = runs.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    index = checkpointed(merged.withColumn("in_lang", in_lang).filter(
        F.col("term").isNull() | (F.col("in_lang") >= least)).select("lang", "term", "source", "n"))

    kept = index.filter("term IS NOT NULL")
    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = (index.select(*GROUP).distinct().join(totals, GROUP, "left").join(sizes, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    numbered = checkpointed(groups.withColumn("p0", F.when(F.col("terms") > 0, share(0, "total", "terms")))
                            .withColumn("number", F.xxhash64(*GROUP)))

    shares = kept.join(numbered, GROUP).withColumn("p", share(F.col("n"), "total", "terms"))
    in_language = kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    terms = shares.join(in_language, ["lang", "term"]).withColumn(
        "q", share(F.col("lang_n"), "lang_total", "terms")).filter("p > q").select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), differs(F.col("p"), F.col("q")).alias("value"))

    both = together(shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(
        F.struct("number", "p", "p0"))).alias("held")))
    other = numbered.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("p0").alias("q0"))
    pairs = numbered.join(other, "lang").filter(F.col("number") != F.col("b"))
    # Terms that only one of the two has depend on nothing but its count there.
    alone = shares.groupBy("lang", "number", "p", "p0").agg(F.count(F.lit(1)).alias("times")).join(
        other, "lang").filter(F.col("number") != F.col("b"))
    excess = differs(F.col("p"), F.col("q0")) - differs(F.col("p0"), F.col("q0"))
    alone = alone.groupBy(F.col("number").alias("a"), "b").agg(F.sum(F.col("times") * excess).alias("value"))
    corrections = alone.unionByName(both)
    corrections = corrections.unionByName(corrections.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    corrections = corrections.groupBy(F.col("a").alias("number"), "b").agg(F.sum("value").alias("correction"))
    value = F.coalesce(F.col("terms") * differs(F.col("p0"), F.col("q0")) + F.coalesce("correction", F.lit(0)), F.lit(0))
    pairs = pairs.join(corrections, ["number", "b"], "left").select(
        *GROUP, F.lit("pair").alias("part"), "item", value.alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).filter(F.col("rank") <= best))


def document_source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language in the documents differ."""
    return source_differences(read(spark, folder, "documents"))
