"""Toxicity of documents and the sentences that cause it, by multiple-instance learning.

Labels exist for whole documents only.  A document is toxic if at least one sentence is:
its probability is the noisy-or of its sentences' probabilities, 1 - product(1 - p).  Each
sentence is scored by a logistic model over its hashed words and their first letters, which
catch the forms of one stem, and the weights are trained
so that the noisy-or fits the documents' labels; sentences are never labelled.  The trained
model then points out the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.words import NO_LETTER, Words, mix, scan, sentence_of, sequence_codes, slices, text_bytes

# Bounds of the training sample: documents per label, and characters per document.
DOCS_PER_LABEL = 2_000
MAX_TRAINING_CHARS = 20_000
_BINS = 1 << 18
_LONGEST_STEM = 6
_STEPS = 300
# Likelihood ratio that a feature needs, and the penalty on the squares of the weights.
EVIDENCE = 11.0
SHRINK = 0.005
_SHORT = 8
_SPANS = "array<struct<start: bigint, length: bigint, score: double>>"


@dataclass
class Model:
    """Weights of the hashed features and the score of a sentence without any."""

    weights: np.ndarray
    base: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The features of each distinct word, a row of hashed numbers, and each word's row.
    A word has itself and its first 3, 4, 5 and 6 bytes as features."""
    _, index, row = np.unique(words.code, return_index=True, return_inverse=True)
    start, size = words.start[index], words.end[index] - words.start[index]
    padded = np.concatenate([words.data, np.zeros(_LONGEST_STEM, np.uint8)])
    found, stem = [words.code[index]], np.zeros(len(index), dtype=np.uint64)
    for k in range(_LONGEST_STEM):
        stem = (stem << np.uint64(8)) | np.where(size > k, padded[start + k], 0).astype(np.uint64)
        if k >= 2:
            found.append(mix(stem + np.uint64(k << 56)))
    return (np.stack(found, axis=1) % np.uint64(_BINS)).astype(np.int64), row


def _one_minus(score: np.ndarray) -> np.ndarray:
    """log(1 - p) of sentences with the given scores."""
    return -np.logaddexp(0, score)


def _passages(words: Words) -> np.ndarray:
    """The number of each word's sentence, where very short sentences that begin within the
    same ``_SHORT`` words of a text count as one."""
    sentence = sentence_of(words)
    if not len(sentence):
        return sentence
    opening = np.flatnonzero(np.diff(sentence, prepend=-1))
    text = np.searchsorted(words.first, opening, side="right") - 1
    block = (opening - words.first[text]) // _SHORT
    fresh = np.ones(len(opening), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (block[1:] != block[:-1])
    return (np.cumsum(fresh) - 1)[sentence]


def _owners(words: Words, sentence: np.ndarray) -> np.ndarray:
    """The text that each sentence belongs to."""
    return np.searchsorted(words.first, np.flatnonzero(np.diff(sentence, prepend=-1)), side="right") - 1


def _distinct(words: Words) -> np.ndarray:
    """Texts that aren't near copies of an earlier one, so that a text counts once as evidence."""
    runs = sequence_codes(words.code, 3)
    seen: set[tuple[int, int]] = set()
    kept = []
    for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        own = runs[a: max(a + 1, b - 2)] if b > a else runs[:0]
        prints = {(salt, int(mix(own + np.uint64(salt)).min())) for salt in range(1, 5)} if len(own) else set()
        if not prints & seen:
            kept.append(k)
        seen |= prints
    return np.array(kept, dtype=np.int64)


def _once(sentence: np.ndarray, row: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Of the marked words, one of each kind per sentence: repeating a word adds nothing."""
    return marked[np.unique(np.stack([sentence[marked], row[marked]]), axis=1, return_index=True)[1]]


def train(texts: list[str], toxic: list[int], clean_weight: float = 1.0) -> Model:
    """Fit the sentence weights to document labels by gradient steps on the likelihood.

    ``clean_weight`` makes up for a sample in which documents without toxicity are rarer, or
    more frequent, than in the corpus.
    """
    kept = _distinct(scan(pa.array(texts, pa.large_string()), NO_LETTER))
    words = scan(pa.array([texts[k] for k in kept], pa.large_string()), NO_LETTER)
    wanted = np.array(toxic, dtype=bool)[kept]
    if not len(words.code) or wanted.all() or not wanted.any():
        return Model(np.zeros(_BINS, np.float32), -5.0)
    features, row = _features(words)
    text = np.repeat(np.arange(len(kept)), np.diff(words.first))

    # Only features with clear evidence take part: those found in toxic documents more often
    # than chance explains (a likelihood ratio test).
    pairs = np.unique(text.astype(np.int64) * len(features) + row)
    doc, own = pairs // len(features), pairs % len(features)
    pairs = np.unique((doc[:, None] * _BINS + features[own]).ravel())
    doc, feature = pairs // _BINS, pairs % _BINS
    with_it = np.bincount(feature, minlength=_BINS).astype(float)
    toxic_with_it = np.bincount(feature, wanted[doc], minlength=_BINS)
    share, rate = toxic_with_it / np.maximum(with_it, 1), wanted.mean()
    ratio = 2 * (toxic_with_it * np.log(np.maximum(share, 1e-9) / rate)
                 + (with_it - toxic_with_it) * np.log(np.maximum(1 - share, 1e-9) / (1 - rate)))
    used = np.flatnonzero((ratio > EVIDENCE) & (share > rate))

    # Sentences without such a feature all score the same and are only counted.
    place = np.full(_BINS, len(used))
    place[used] = np.arange(len(used))
    bins = place[features]
    sentence = _passages(words)
    owner = _owners(words, sentence)
    marked = _once(sentence, row, np.flatnonzero((bins < len(used)).any(axis=1)[row]))
    some, local = np.unique(sentence[marked], return_inverse=True)
    bins = bins[row[marked]]
    plain = np.bincount(owner, minlength=len(kept)) - np.bincount(owner[some], minlength=len(kept))
    weights, base = np.zeros(len(used) + 1), -5.0
    square, base_square = np.full(len(used) + 1, 1.0), 1.0
    for _ in range(_STEPS):
        score = np.bincount(local, weights[bins].sum(axis=1), minlength=len(some)) + base
        clean = np.bincount(owner[some], _one_minus(score), minlength=len(kept)) + plain * _one_minus(np.array(base))
        # How much a higher sentence score would help its document's label.
        help_ = np.where(wanted, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), -clean_weight)
        gain = help_[owner[some]] * np.exp(-np.logaddexp(0, -score))
        gradient = np.bincount(bins.ravel(), np.repeat(gain[local], bins.shape[1]), minlength=len(used)
                               + 1) - SHRINK * weights
        base_gradient = gain.sum() + (help_ * plain).sum() / (1 + np.exp(-base))
        square += gradient ** 2
        base_square += base_gradient ** 2
        weights += gradient / np.sqrt(square)
        weights[-1] = 0
        base += 0.5 * base_gradient / np.sqrt(base_square)
    full = np.zeros(_BINS, dtype=np.float32)
    full[used] = weights[:-1]
    return Model(full, float(base))


def score_sentences(words: Words, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's probability; each sentence's probability; the sentence of each word."""
    sentence = _passages(words)
    if not len(sentence):
        return np.zeros(len(words.first) - 1), np.zeros(0), sentence
    features, row = _features(words)
    value = model.weights[features].sum(axis=1)
    marked = _once(sentence, row, np.flatnonzero((value != 0)[row]))
    score = np.bincount(sentence[marked], value[row[marked]], minlength=sentence[-1] + 1) + model.base
    clean = np.bincount(_owners(words, sentence), _one_minus(score), minlength=len(words.first) - 1)
    return -np.expm1(clean), np.exp(-np.logaddexp(0, -score)), sentence


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        docs_per_label: int = DOCS_PER_LABEL, max_chars: int = MAX_TRAINING_CHARS) -> Model:
    """A model trained on at most ``docs_per_label`` documents of each label, with at most
    ``max_chars`` characters.  ``labels`` has 0 or 1 per id; null ids and labels do not count."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col)
                          .alias("label")).filter("id is not null and label in (0, 1)")
    order = F.xxhash64("id", F.lit("training"))
    chosen = [known.filter(F.col("label") == k).orderBy(order, "id").limit(docs_per_label) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col)
                        .alias("text")).filter(F.length("text") <= max_chars)
    # The sample's size is bounded, so it can be sent to every task that reads the texts.
    rows = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").collect()
    rows.sort(key=lambda r: (r.id, r.text))
    total = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    taken = [min(docs_per_label, total.get(k, 0)) or 1 for k in (0, 1)]
    weight = (total.get(0, 1) / taken[0]) / (total.get(1, 1) / taken[1])
    return train([r.text for r in rows], [r.label for r in rows], weight)


def judge(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
          sentence_score: float = 0.5) -> DataFrame:
    """``<id_col>, score, sentences`` for every row.

    ``score`` is the document's probability to be toxic; a text without words (null, empty) has
    0.  ``sentences`` lists the offending ones: ``start`` (from 1) and ``length`` in characters,
    from the first to the last letter, and ``score``.
    """
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = scan(part.column("text"), NO_LETTER)
                offsets = text_bytes(part.column("text"))[1]
                chance, each, sentence = score_sentences(words, model)
                found: list[list] = [[] for _ in range(part.num_rows)]
                for k in np.flatnonzero(each >= sentence_score):
                    first, last = np.searchsorted(sentence, k), np.searchsorted(sentence, k, side="right") - 1
                    text = int(np.searchsorted(words.first, first, side="right")) - 1
                    whole = part.column("text")[text].as_py().encode()
                    # Bytes of the batch turned into characters of the text.
                    begin, end = int(words.start[first] - offsets[text]), int(words.end[last] - offsets[text])
                    found[text].append({"start": len(whole[:begin].decode()) + 1,
                                        "length": len(whole[begin:end].decode()), "score": float(each[k])})
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(chance),
                                                  pa.array(found, pa.list_(span))], ["id", "score", "sentences"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, sentences {_SPANS}").withColumnRenamed("id", id_col)
