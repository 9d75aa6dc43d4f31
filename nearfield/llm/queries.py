"""The corpus operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm import (
    decontamination,
    language,
    mixing,
    personal_data,
    placement,
    resampling,
    shingle_join,
    token_alignment,
    toxicity,
    url_filter,
    vector_graph,
)
from nearfield.sources.tables import read_table

SHARDS = [f"shard-{k:03d}" for k in range(128)]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits its URL and the verdict."""
    return url_filter.judge_pages(read_table(spark, tables_dir, "pages"))


def _fold(parts: int) -> Column:
    """A document's part out of ``parts``, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability to be toxic and the sentences that cause it.  The model
    learns from two thirds of the labels; ``held_out`` marks the documents of the rest."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(3) == 1
    model = toxicity.fit(docs.filter(~held_out), read_table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.judge(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
                                              "sentences")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language.  The model learns from three quarters of the documents;
    ``held_out`` marks the rest."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(4) == 2
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log weight against documents labelled as good, and whether the
    sample keeps it."""
    good = read_table(spark, tables_dir, "labels").filter("quality = 1")
    return resampling.resample(read_table(spark, tables_dir, "documents"), good)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near-copies and the smallest id of its group."""
    return vector_graph.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a test item, with the item and the alignment's score."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"),
                                 read_table(spark, tables_dir, "benchmark"))


def placed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, with all its columns, and its shard."""
    return placement.place(read_table(spark, tables_dir, "documents"), SHARDS)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest id of its
    near-duplicate group."""
    return shingle_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and how many of its words the mix takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).withColumn("taken", F.col("size")
                                                                             * F.col("repeats"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece tokenizer line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(read_table(spark, tables_dir, "documents"),
                                           os.path.join(folder, "byte_bpe_50k.json"),
                                           os.path.join(folder, "piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: what the strict rules find, counted and hashed, and
    all spans with those that the model adds."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.digest(personal_data.find(docs, personal_data.fit(docs)))
