"""Pick the documents that look like a target corpus, by importance resampling.

Words and word pairs are hashed into bins.  Their frequencies in trusted target texts and in
the whole raw corpus give two generative models, and the logarithm of their ratio, averaged
over a document's words and pairs, says how much more likely the target is to produce it.
The mean counts as ``STRENGTH`` observations, so that long texts are not judged by length.

Documents are then drawn without replacement with these weights: the sample consists of the
documents with the highest log weight plus Gumbel noise.  The noise is a hash of id and seed,
so the same corpus gives the same sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.histograms import hashed_counts
from nearfield.llm.words import Words, scan, sequence_codes, slices
from nearfield.session import Scratch

BINS = 1 << 16
STRENGTH = 100.0
# The default sample is as large as the number of documents that weigh no less than all but
# this part of further target documents, to which the model was not fitted.
ODD_TARGETS = 0.01
# Target documents that the target model is fitted to, at most.
TARGET_DOCS = 20_000
_SPLIT = 4_096
_SMALL = 10_000


def _bins(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all words and pairs, and the text of each."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    pairs = sequence_codes(words.code, 2)
    inside = text[1:] == text[:-1]
    codes = np.concatenate([words.code, pairs[inside]])
    return (codes % np.uint64(BINS)).astype(np.int64), np.concatenate([text, text[1:][inside]])


def _count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in slices(batch):
        yield _bins(scan(part.column("text")))[0]


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the bins' frequencies, smoothed by one observation per bin."""
    return np.log((target + 1) / (target.sum() + len(target))) - np.log((raw + 1) / (raw.sum() + len(raw)))


def log_weights(docs: DataFrame, ratio: np.ndarray, strength: float = STRENGTH) -> DataFrame:
    """``id, log_weight`` of every row of ``docs`` (``id, text``); null for a text without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                bins, text = _bins(scan(part.column("text")))
                count = np.bincount(text, minlength=part.num_rows)
                mean = np.bincount(text, ratio[bins], minlength=part.num_rows) / np.maximum(count, 1)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(strength * mean, mask=count == 0)],
                                                 ["id", "log_weight"])

    return docs.mapInArrow(score, "id bigint, log_weight double")


def kth_highest(keys: DataFrame, k: int) -> float:
    """The ``k``-th highest value of column ``key``.  The range that holds it is split again and
    again by counts, until few rows are left in it; only counts leave the cluster before."""
    low, high, count = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k >= count:
        return float("-inf") if low is None else low
    while count > _SMALL and high > low:
        part = F.least(F.floor((F.col("key") - low) / (high - low) * _SPLIT), F.lit(_SPLIT - 1))
        inside = keys.filter((F.col("key") >= low) & (F.col("key") <= high))
        for row in sorted(inside.groupBy(part.alias("part"))
                          .agg(F.count(F.lit(1)).alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"))
                          .collect(),
                          key=lambda r: -r.part):
            if k <= row.rows:
                low, high, count = row.low, row.high, row.rows
                break
            k -= row.rows
    if high == low:
        return low
    return keys.filter((F.col("key") >= low)
                       & (F.col("key") <= high)).orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]


def resample(docs: DataFrame, target_ids: DataFrame, share: float | None = None, seed: int = 11, id_col: str = "doc_id",
             text_col: str = "text", target_docs: int = TARGET_DOCS, strength: float = STRENGTH) -> DataFrame:
    """``<id_col>, log_weight, kept`` for every row of ``docs``; ``kept`` marks the sample, which
    holds ``share`` of the documents that have words (default: see ``ODD_TARGETS``).

    ``target_ids`` names the documents of the target corpus in column ``id_col``; a sample of at
    most ``target_docs`` of them is used.  Texts without words have no weight and are never kept.
    Rows alike in id and text share their fate.  Without target documents the default sample is empty.
    """
    scratch = Scratch(docs.sparkSession, "resample")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = (target_ids.select(F.col(id_col).cast("bigint").alias("id")).filter("id is not null").distinct()
              .orderBy(F.xxhash64("id", F.lit("target")), "id").limit(target_docs))
    fitted = F.pmod(F.xxhash64("id", F.lit("fitted")), F.lit(4)) > 0 if share is None else F.lit(True)
    target = hashed_counts(texts.join(F.broadcast(chosen.filter(fitted)), "id").select("text"), _count, BINS)
    ratio = log_ratio(target, hashed_counts(texts.select("text"), _count, BINS))
    # Uniform in (0, 1), never 0 or 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12) + 0.5) / float(1 << 52)
    keys = scratch.keep(log_weights(texts, ratio, strength)
                        .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))))
    if share is None:
        least = keys.join(F.broadcast(chosen.filter(~fitted)), "id").agg(F.percentile_approx("log_weight", ODD_TARGETS, 10_000)).first()[0]
        wanted = keys.filter(F.col("log_weight") >= F.lit(least)).count() if least is not None else 0
    else:
        wanted = round(share * keys.agg(F.count("key")).first()[0])
    threshold = kth_highest(keys, wanted) if wanted else float("inf")
    return keys.select(F.col("id").alias(id_col), "log_weight", F.coalesce(F.col("key") >= threshold, F.lit(False))
                       .alias("kept"))
