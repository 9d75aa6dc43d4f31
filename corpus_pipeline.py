"""Turn raw documents into a training corpus, stage by stage.

Every stage takes the documents that the one before it kept and returns documents with the
same columns; the last one adds each document's shard.

1. language: documents without a clear language go.
2. near duplicates: of each group of near-copies the one with the smallest id stays.
3. benchmark: documents that hold a passage of a test item go.
4. mix: sources are brought to their target weights, documents repeated or left out.
5. shards: every document gets its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.llm import decontamination, language, mixing, placement, shingle_join
from nearfield.session import Scratch
from nearfield.sources.tables import read_table

SHARDS = [f"shard-{k:03d}" for k in range(128)]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which at least half the words are in one language."""
    return language.in_known_language(docs, language.fit(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return shingle_join.without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of test items."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard."""
    return placement.place(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", remove_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    scratch = Scratch(spark, "corpus")
    docs, before = read_table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        docs, path = scratch.write(stage(spark, docs, tables_dir))
        if before:
            scratch.remove(before)
        before = path
    return docs
