"""Language of texts from several kinds of evidence, combined by Bayes' rule.

Character triples give the likelihood of the whole text in each language, and under none of them.
The language that the markup declares, and a language or country code in the address, are each
right with a known chance. How common a language is on a host is its prior: the host's own counts
are smoothed with those of its domain, and these with those of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tavola.llm.decontamination import plain
from tavola.llm.tables import read
from tavola.llm.words import Texts, text_slices

# Of each language.
SAMPLE_TEXTS = 1000
SLOT_BITS = 14
OTHER = "other"
DECLARED_RIGHT, ADDRESS_RIGHT = 0.95, 0.9
SMOOTHING = 10.0
LEAST_CHANCE = 0.5
# A host with more than one in so many texts is common, so there are fewer common hosts than this.
COMMON_HOSTS = 1000
# Evidence of neighbouring triples overlaps, so each counts for a third.
TRIPLE_WEIGHT = 1 / 3

IS_LETTER = np.zeros(256, bool)
IS_LETTER[128:] = IS_LETTER[65:91] = IS_LETTER[97:123] = True

COUNTRY_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "en": "en"}


def letters_only(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The words' letters in lower case, with single blanks for all else, and where each text begins."""
    return plain(texts._replace(data=np.where(IS_LETTER, np.arange(256, dtype=np.uint8), np.uint8(32))[texts.data]))[:2]


def triples(data: np.ndarray) -> np.ndarray:
    """Slot of the three bytes that end at each place."""
    codes = data.astype(np.uint32)
    codes[1:] += data[:-1].astype(np.uint32) << 8
    codes[2:] += data[:-2].astype(np.uint32) << 16
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


def example_texts(labelled: DataFrame, sample: int) -> DataFrame:
    """``lang`` and ``text`` of up to ``sample`` texts of every language, those with the smallest hashes of their ids."""
    known = labelled.where("lang is not null and text is not null")
    hashed = known.select("lang", "id", F.xxhash64("id").alias("hash"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    # Of a common language, only twice the needed share of the hashes is sorted.
    counts = hashed.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("n"), F.min("hash").alias("least"))
    low = (F.col("hash") == F.col("least")) | ((F.col("hash") / 2.0**64 + 0.5) * F.col("n") < 2 * sample + 100)
    chosen = hashed.join(F.broadcast(counts), (F.col("lang") == F.col("of")) & low).select("lang", "id")
    chosen = chosen.withColumn("place", first).where(F.col("place") <= sample)
    chosen = F.broadcast(chosen.select(F.col("lang").alias("of"), F.col("id").alias("key")).distinct())
    found = known.join(chosen, (F.col("lang") == F.col("of")) & F.col("id").eqNullSafe(F.col("key")), "left_semi")
    return found.withColumn("place", first).where(F.col("place") <= sample).select("lang", "text")  # ids can repeat


def count_triples(examples: pa.Table) -> pa.Table:
    """Number of triples in each slot, in the texts of one language."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for texts in text_slices(examples["text"].combine_chunks()):
        counts += np.bincount(triples(letters_only(texts)[0]), minlength=1 << SLOT_BITS)
    return pa.table({"lang": examples["lang"][:1], "counts": pa.array([counts], pa.list_(pa.int64()))})


def language_models(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Log likelihood of each slot in each language, and in none: all slots alike."""
    counted = sorted(examples.groupBy("lang").applyInArrow(count_triples, "lang string, counts array<long>").toLocalIterator())
    rows = [np.array(counts) + 0.05 for _, counts in counted]
    rows = [np.log(counts / counts.sum()) for counts in rows]
    rows.append(np.full(1 << SLOT_BITS, -SLOT_BITS * np.log(2)))
    return [*(name for name, _ in counted), OTHER], np.array(rows)


def code_language(code: Column) -> Column:
    """Language of a country or language code, or null."""
    return F.element_at(F.create_map(*(F.lit(x) for item in COUNTRY_LANGUAGES.items() for x in item)), F.lower(code))


def identify_languages(texts: DataFrame, labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Find the most likely language of every text.

    ``texts`` has ``id``, ``text``, ``declared`` (a language code), ``address`` (another one, from
    the address) and ``host``; each of them can be null, which is no evidence. ``labelled`` has
    ``id``, ``text`` and ``lang``; every language in it is known, however rare, and at most
    ``sample`` texts of each, those with the smallest hashes of their ids, teach its character
    model. Returns ``id``, ``lang`` (``other`` for text like
    none of the languages), ``chance`` and ``accepted``: whether the text has letters, and one of
    the languages is more likely than not. Ids need not be unique.
    """
    spark = texts.sparkSession
    names, tables = language_models(example_texts(labelled, sample))
    models = spark.sparkContext.broadcast(tables)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(4)):
                data, bounds = letters_only(part)
                slots = triples(data)
                full = np.flatnonzero(np.diff(bounds))
                sums = np.zeros((len(bounds) - 1, len(models.value)))
                letters = np.zeros(len(sums), bool)
                if len(full):
                    for k, table in enumerate(models.value):
                        sums[full, k] = np.add.reduceat(table[slots], bounds[full])
                    letters[full] = np.logical_or.reduceat(data != 32, bounds[full])
                likely = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1) * len(models.value), pa.int32()), pa.array(sums.ravel() * TRIPLE_WEIGHT))
                rows = batch.slice(part.first, len(sums))
                yield pa.RecordBatch.from_arrays([*(rows.column(k) for k in range(4)), pa.array(letters), likely], ["id", "declared", "address", "host", "letters", "likely"])

    kind = texts.schema["id"].dataType.simpleString()
    scored = texts.select("id", "declared", "address", "host", "text").mapInArrow(
        score, f"id {kind}, declared string, address string, host string, letters boolean, likely array<double>").checkpoint()

    evidence = [F.get("likely", F.lit(k)) + told("declared", name, names, DECLARED_RIGHT) + told("address", name, names, ADDRESS_RIGHT) for k, name in enumerate(names)]
    scored = scored.withColumn("evidence", F.array(*evidence)).withColumn("host", F.lower(F.coalesce("host", F.lit(""))))
    scored = scored.withColumn("first", F.array_position("evidence", F.array_max("evidence")).cast("int"))
    priors = host_priors(scored, len(names))
    common = F.broadcast(priors.where("common"))
    scored = scored.join(common, "host").unionByName(scored.join(common, "host", "left_anti").join(priors, "host"))
    joint = F.zip_with("evidence", "prior", lambda x, prior: x + F.log(prior))
    scored = scored.withColumn("joint", joint).withColumn("most", F.array_max("joint"))
    chance = 1 / F.aggregate("joint", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("most")))
    lang = F.get(F.array(*map(F.lit, names)), F.array_position("joint", F.col("most")).cast("int") - 1)
    return scored.select("id", lang.alias("lang"), chance.alias("chance"), "letters").select(
        "id", "lang", "chance", (F.col("letters") & (F.col("lang") != OTHER) & (F.col("chance") >= LEAST_CHANCE)).alias("accepted"))


def told(column: str, name: str, names: list[str], right: float) -> Column:
    """Log likelihood of a stated language if ``name`` is the true one. Regions and scripts, as in ``pt-BR``,
    make no difference."""
    wrong = (1 - right) / max(len(names) - 1, 1)
    stated, plain = F.lower(F.regexp_extract(column, "^[a-zA-Z]+", 0)), [n.lower().replace("_", "-").split("-")[0] for n in names]
    return F.when(stated.isin(plain), F.when(stated == plain[names.index(name)], F.lit(float(np.log(right)))).otherwise(float(np.log(wrong)))).otherwise(0.0)


def host_priors(scored: DataFrame, n: int) -> DataFrame:
    """Share of each language on every host, from counts of the likeliest languages of texts with letters.

    Also tells which hosts are ``common``; joins with those need no shuffle.
    """
    domain = F.substring_index("host", ".", -2)
    tallies = [F.count_if(F.col("letters") & (F.col("first") == k + 1)).cast("double").alias(f"n{k}") for k in range(n)]
    hosts = scored.groupBy("host").agg(*tallies, F.count("*").alias("texts")).withColumn("domain", domain)
    sums = [F.sum(f"n{k}").alias(f"n{k}") for k in range(n)] + [F.sum("texts").alias("texts")]
    domains = hosts.groupBy("domain").agg(*sums)
    *everywhere, texts = domains.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0.0)) for k in range(n)], F.coalesce(F.sum("texts"), F.lit(0))).first()
    overall = F.array(*[F.lit((x + SMOOTHING / n) / (sum(everywhere) + SMOOTHING)) for x in everywhere])

    def smoothed(counts: Column, prior: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, prior, lambda x, p: (x + SMOOTHING * p) / (total + SMOOTHING))

    counts = F.array(*[F.col(f"n{k}") for k in range(n)])
    domains = domains.select("domain", smoothed(counts, overall).alias("above"))
    return hosts.join(domains, "domain").select(
        "host", smoothed(counts, F.col("above")).alias("prior"), (F.col("texts") * COMMON_HOSTS > texts).alias("common"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language, address code and host of web pages."""
    markup = "(?is)<(script|style)\\b.*?</\\1>|<!--.*?-->|<[^>]*>"
    ending, folder = F.regexp_extract("url", "(?s)^.*?://[^/?#]*\\.([a-zA-Z]{2})(?:[:/?#]|$)", 1), F.regexp_extract("url", "(?s)^.*?://[^/?#]*/([a-zA-Z]{2})/", 1)
    return pages.select(
        "page_id", F.regexp_replace("html", markup, " ").alias("text"), F.regexp_extract("html", "(?is)<html[^>]*\\slang=[\"']?([a-z]+)", 1).alias("declared"),
        F.coalesce(code_language(ending), code_language(folder)).alias("address"), F.regexp_extract("url", "(?s)^.*?://([^/?#:]*)", 1).alias("host"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """The same of documents: what they declare, and their source in the place of a host."""
    return docs.select(F.col("doc_id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("address"), F.col("source").alias("host"))


def labelled_texts(docs: DataFrame) -> DataFrame:
    """Documents as examples of their languages."""
    return docs.select(F.col("doc_id").alias("id"), "text", "lang")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and of every web page; the other one's id is null."""
    docs = read(spark, folder, "documents")
    both = document_evidence(docs).unionByName(page_evidence(read(spark, folder, "pages")), allowMissingColumns=True)
    both = both.withColumn("id", F.struct("doc_id", "page_id"))
    return identify_languages(both, labelled_texts(docs)).select("id.doc_id", "id.page_id", "lang", "chance", "accepted")


def in_known_language(docs: DataFrame) -> DataFrame:
    """Keep the documents in one of the languages of the others.

    Documents whose ``doc_id`` is null are rejected, whatever their text: nothing could refer to them.
    """
    found = identify_languages(document_evidence(docs).withColumnRenamed("doc_id", "id"), labelled_texts(docs))
    return docs.join(found.where("accepted").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
