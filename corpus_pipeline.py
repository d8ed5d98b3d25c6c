"""Preparation of a training corpus: five stages from raw documents to tokens.

Each stage works on all that the one before it kept. ``run`` writes the result of every stage to
the shared folder of the session and reads it again, so a lost executor costs no more than part of
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.llm.byte_pairs import tokenized
from tavola.llm.decontamination import without_benchmark_items
from tavola.llm.languages import in_known_language
from tavola.llm.repeated_passages import without_repeated_passages
from tavola.llm.shingle_join import one_of_each_group
from tavola.llm.tables import read
from tavola.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language of the corpus."""
    return in_known_language(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return without_repeated_passages(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_items(docs, read(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their token ids."""
    return tokenized(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_similar_documents),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
