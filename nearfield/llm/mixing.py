"""Mix sources to target weights without repeating any source too often.

Every source gets a share of the total size by its weight.  A source whose share would
need more than ``max_epochs`` passes over its documents is held at that many, and the
excess is shared among the others by weight, until no source is above its limit.

A source that needs 2.3 passes takes every document twice and three tenths of its size a
third time.  The extra documents are those that come first in a seeded random order, up
to the point where the source reaches its target to within half a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfield.session import Scratch

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
_PILES = 4096
# Up to this many sources their targets are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (``source_size, weight`` and other columns, one row per source) with its
    ``target``.

    A source is held at its limit exactly when its limit is below its part of what the
    sources with a lower limit per weight leave over, so one pass in the order of limit
    per weight finds all sources that are held, and the level of the rest.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    ranked = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(ranked), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ranked), F.lit(0))))
    return (sizes.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level")))
                        .over(everything))
            .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit)).drop("level"))


def _measured(docs: DataFrame, seed: int, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with each document's size and its place in the seeded random order."""
    return (docs.withColumn("__size", word_count(F.col(text_col)))
            .withColumn("__draw", F.xxhash64(F.lit(seed), F.col(id_col), "__size"))
            .withColumn("__pile", F.shiftrightunsigned("__draw", 52).cast("int")))


def _plan(measured: DataFrame, weights: tuple[int, ...], max_epochs: float, scratch: Scratch) -> DataFrame:
    """One row per source: its ``source_size`` and ``target``, the ``whole`` passes over it,
    and the place in the random order (``cut, last``) up to which documents are taken once more."""
    piles = scratch.keep(measured.groupBy("source", "__pile").agg(F.sum("__size").alias("size")))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(position, F.lit(len(weights))) + 1).cast("int"))
    sources = scratch.keep(
        targets(piles.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight),
                max_epochs)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    # The pile in which a source reaches its target, and what is missing when that pile begins.
    ahead = Window.partitionBy("source").orderBy("__pile").rowsBetween(Window.unboundedPreceding, 0)
    cuts = scratch.keep(piles.withColumn("upto", F.sum("size").over(ahead)).alias("p")
                        .join(sources.alias("s"), F.expr("p.source <=> s.source"))
                        .filter("upto > rest and upto - size <= rest")
                        .select("p.source", F.col("__pile").alias("cut"),
                                (F.col("rest") - F.col("upto") + F.col("size")).alias("missing")))
    # Only that pile, a four-thousandth of the source, is put in exact order.
    order = Window.partitionBy("source").orderBy("__draw").rowsBetween(Window.unboundedPreceding, 0)
    last = (measured.alias("m").join(_small(cuts).alias("c"), F.expr("m.source <=> c.source and m.__pile = c.cut"))
            .groupBy("m.source", "__draw", "missing").agg(F.sum("__size").alias("size"))
            .withColumn("upto", F.sum("size").over(order))
            .filter(F.col("upto") - F.col("size") / 2 <= F.col("missing"))
            .groupBy("source").agg(F.max("__draw").alias("last")))
    return scratch.keep(sources.alias("s").join(cuts.alias("c"), F.expr("s.source <=> c.source"), "left")
                        .join(last.alias("l"), F.expr("s.source <=> l.source"), "left")
                        .select("s.source", "source_size", "target", "whole", "cut", "last"))


def _small(sources: DataFrame) -> DataFrame:
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def _taken(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """``measured`` with its source's figures and ``repeats``."""
    extra = (F.col("__size") > 0) & ((F.col("__pile") < F.col("cut"))
                                     | ((F.col("__pile") == F.col("cut")) & (F.col("__draw") <= F.col("last"))))
    named = _small(plan).withColumnRenamed("source", "__source")
    return (measured.join(named, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
            .withColumn("repeats", (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")).cast("int")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 17,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``source, size, source_size, target, repeats``.

    Sources in code point order, null last, take the ``weights`` in turn.  ``repeats`` says
    how often the mix takes the document, never more than ``max_epochs`` times.  The same
    rows and seed give the same mix.  Rows alike in id and size are taken equally often, and
    documents without words as often as there are whole passes over their source.  An empty
    table gives an empty mix.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    plain = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    measured = scratch.keep(_measured(plain, seed, "id", "text").drop("text"))
    return _taken(measured, _plan(measured, weights, max_epochs, scratch)).select(
        F.col("id").alias(id_col), "source", F.col("__size").alias("size"), "source_size", "target", "repeats")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
                    seed: int = 17,
                    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents of the mix, each as often as ``mix`` takes it, with the columns of
    ``docs``.  The texts are not shuffled."""
    scratch = Scratch(docs.sparkSession, "mix")
    plain = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    plan = _plan(scratch.keep(_measured(plain, seed, "id", "text").drop("text")), weights, max_epochs, scratch)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    measured = _measured(row.withColumn("source", F.col(f"row.`{source_col}`"))
                         .withColumn("id", F.col(f"row.`{id_col}`")),
                         seed, "id", f"row.`{text_col}`")
    return _taken(measured, plan).filter("repeats > 0").withColumn("time", F.explode(F.sequence(F.lit(1),
                                                                                                "repeats"))).select("row.*")
