"""Filter of URLs by rules, and by character models learned from what the rules decide.

A rule allows or blocks a host, its subdomains and the paths below a prefix; the longest fitting
rule decides. For other URLs, two character models give their likelihoods, one learned from all
allowed URLs and one from all blocked ones. A character is predicted from up to four before it,
each longer context falling back on the next shorter one. The mean difference of the log
likelihoods per character is compared with the value that best tells allowed from blocked URLs,
each scored as if it had not been learned from. The counts of all character sequences stay
distributed; each batch of URLs is joined to those that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tavola.llm.tables import read
from tavola.llm.words import Texts, text_slices
from tavola.session import checkpoint_root

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
ORDERS = 5
# URLs of a batch, as a power of two.
BATCH_BITS = 14
FALLBACK = 4.0
STEPS = 1000


def events(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every character and the end of each text: the text, and for each order the codes of
    the context with and without the character. A code holds the characters themselves."""
    sizes = np.diff(texts.offsets)
    row = np.repeat(np.arange(len(sizes)), sizes + ORDERS)
    data = np.zeros(len(row) + 1, np.uint64)
    data[np.arange(len(texts.data)) + ORDERS * (np.repeat(np.arange(len(sizes)), sizes) + 1)] = texts.data
    starts = np.cumsum(sizes + ORDERS) - sizes
    at = np.arange(ORDERS, len(data))
    owner = np.searchsorted(starts, at, "right") - 1
    ended = at - starts[owner] <= sizes[owner]
    at, owner = at[ended], owner[ended]
    codes, gram, context = [], data[at], np.zeros(len(at), np.uint64)
    for order in range(1, ORDERS + 1):
        for kind, code in enumerate((gram, context)):
            codes.append((code + np.uint64((2 * order + kind) << 48)).astype(np.int64))
        before = data[at - order] << np.uint64(8 * order)
        gram, context = gram + before, context + before
    return owner, np.stack(codes[::2]), np.stack(codes[1::2]), sizes + 1


def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(batch, label, url) to (batch, code, its number in blocked and in allowed URLs), for every code in a part of a batch."""
    for rows in batches:
        numbers = rows.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for first, last in zip(bounds[:-1], bounds[1:]):
            part = rows.slice(first, last - first)
            labels = part.column(1).to_numpy()
            for texts in text_slices(part.column(2)):
                owner, grams, contexts, _ = events(texts)
                own = labels[texts.first + owner]
                for codes in (*grams, *contexts):
                    found, at = np.unique(codes, return_inverse=True)
                    counts = [pa.array(np.bincount(at[own == label], minlength=len(found))) for label in (0, 1)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), numbers[first])), pa.array(found), *counts], ["batch", "code", "blocked", "allowed"])


def likelihoods(counts: np.ndarray, grams: np.ndarray, contexts: np.ndarray, without: np.ndarray) -> np.ndarray:
    """Log likelihood of each event, as if ``without`` fewer like it had been counted."""
    chance = np.full(grams.shape[1], 1 / 256)
    for gram, context in zip(grams, contexts):
        seen, all_ = (np.maximum(counts[places] - without, 0) for places in (gram, context))
        chance = (np.minimum(seen, all_) + FALLBACK * chance) / (all_ + FALLBACK)
    return np.log(chance)


def score_batch(urls: pa.Table, counted: pa.Table) -> pa.Table:
    """The URLs of a batch with their scores, from the counts of their codes in all URLs."""
    counted = counted.sort_by("code")
    codes = np.append(counted["code"].to_numpy(), np.iinfo(np.int64).max)
    blocked, allowed = (np.append(counted[name].to_numpy(), 0) for name in ("blocked", "allowed"))
    labels, scores = urls["label"].to_numpy(), [np.zeros(0)]

    def places(wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(codes, wanted)
        return np.where(codes[at] == wanted, at, len(codes) - 1)  # codes of no ruled URL are left out

    for texts in text_slices(pc.cast(urls["url"], pa.string()).combine_chunks()):
        owner, grams, contexts, sizes = events(texts)
        own, grams, contexts = labels[texts.first + owner], places(grams), places(contexts)
        better = likelihoods(allowed, grams, contexts, own == 1) - likelihoods(blocked, grams, contexts, own == 0)
        scores.append(np.bincount(owner, better, len(sizes)) / sizes)
    return urls.select(["id", "host", "path", "rule", "ruled"]).append_column("score", pa.array(np.concatenate(scores)))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}")
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def filter_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """Allow or block every URL.

    Returns ``id``, ``host``, ``path``, ``rule`` (null where none fits), ``score`` (mean difference
    of log likelihoods per character; higher is more like allowed URLs) and ``verdict`` for every
    row. Null counts as an empty URL, and one without ``://`` has neither host nor path. Where
    the rules allow no URL or block none, all scores are 0 and what no rule decides is allowed.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    url = F.coalesce(F.col(url_column), F.lit(""))
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    pages = pages.select(F.col(id_column).cast("long").alias("id"), url.alias("url"), F.translate(F.regexp_extract(url, parts, 1), upper, lower).alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
    pages = pages.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for item in rules.items() for x in item)) if rules else F.lit(None)
    ruled = F.element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string")
    pages = pages.withColumn("ruled", ruled).withColumn("label", F.coalesce((F.col("ruled") == "allow").cast("int"), F.lit(-1)))

    pages = pages.withColumn("batch", F.shiftright(F.monotonically_increasing_id(), BATCH_BITS)).checkpoint()

    labels = {r["label"] for r in pages.select("label").distinct().collect()}
    if {0, 1} <= labels:
        parts = pages.select("batch", "label", "url").mapInArrow(count_codes, "batch long, code long, blocked long, allowed long")
        same = Window.partitionBy("code")
        counted = parts.select("batch", "code", *(F.sum(name).over(same).alias(name) for name in ("blocked", "allowed"))).where("blocked + allowed > 0")
        scored = pages.groupBy("batch").cogroup(counted.groupBy("batch")).applyInArrow(
            score_batch, "id long, host string, path string, rule string, ruled string, score double").checkpoint()
    else:
        scored = pages.select("id", "host", "path", "rule", "ruled", F.lit(0.0).alias("score"))
    return scored.withColumn("verdict", F.coalesce("ruled", F.when(F.col("score") >= best_limit(scored), "allow").otherwise("block"))).drop("ruled")


def best_limit(scored: DataFrame) -> float:
    """The score that best tells allowed from blocked URLs, both weighing the same."""
    step = F.greatest(F.lit(-STEPS), F.least(F.lit(STEPS), F.floor(F.col("score") * 100))).alias("step")
    steps = scored.where("ruled is not null").groupBy(step).agg(F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    counts = np.zeros((2, 2 * STEPS + 2))
    for at, allowed, blocked in steps.collect():
        counts[:, at + STEPS] = allowed, blocked
    if not counts.any(1).all():
        return 0.0
    lost, caught = (np.append(0, np.cumsum(x)[:-1]) / x.sum() for x in counts)
    return float(np.argmax(caught - lost) - STEPS) / 100


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return filter_urls(read(spark, folder, "pages")).withColumnRenamed("id", "page_id")
