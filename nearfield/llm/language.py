"""Language of every word, and so of every document, by a conditional random field.

A linear chain over the words of a sentence gives each word a language.  A word's own
evidence is the sum of learned weights of its hashed features: the word itself, its first
and last letters, and its letter triples.  Learned transition weights say how likely the
language stays or changes from word to word, so a text that switches between languages is
labelled piece by piece.  The forward-backward algorithm gives each word's probabilities;
a document's language is the one with the most words in expectation.

Training needs documents with a known language only: pieces of documents in different
languages are spliced into sentences whose word labels are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.words import NO_LETTER, Words, mix, scan, sentence_of, slices

UNKNOWN = "und"
# Bounds of the training sample: documents per language, and characters per document.
DOCS_PER_LANGUAGE = 400
MAX_TRAINING_CHARS = 20_000
_BINS = 1 << 17
_CHAIN = 24
_STEPS = 240
_BATCH = 400


@dataclass
class Model:
    """Languages, feature weights, and start and transition weights (all in log space)."""

    languages: list[str]
    features: np.ndarray
    start: np.ndarray
    change: np.ndarray


def word_features(words: Words, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words, and for each feature the position of its word."""
    start, end = words.start[index], words.end[index]
    size = end - start
    owner = np.arange(len(index))
    padded = np.concatenate([words.data, np.zeros(4, np.uint8)])
    found, owners = [words.code[index]], [owner]
    head = [padded[start + k].astype(np.uint64) for k in range(3)]
    tail = [padded[np.maximum(end - 1 - k, start)].astype(np.uint64) for k in range(3)]
    for kind, letters in ((1, head), (2, tail)):
        value = np.full(len(index), kind, dtype=np.uint64)
        for k, letter in enumerate(letters):
            value = value * np.uint64(257) + np.where(size > k, letter, np.uint64(256))
            if k:
                found.append(mix(value + np.uint64(k << 40)))
                owners.append(owner)
    triples = np.maximum(size - 2, 0)
    inner = np.repeat(owner, triples)
    at = np.repeat(start - (np.cumsum(triples) - triples), triples) + np.arange(triples.sum())
    found.append(mix(((padded[at].astype(np.uint64) << np.uint64(16))
                      | (padded[at + 1].astype(np.uint64) << np.uint64(8))
                      | padded[at + 2]) + np.uint64(3 << 48)))
    owners.append(inner)
    return (np.concatenate(found) % np.uint64(_BINS)).astype(np.int64), np.concatenate(owners)


def _sum_by(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(owner, values[:, k], minlength=size) for k in range(values.shape[1])], axis=1)


def forward_backward(evidence: np.ndarray, sizes: np.ndarray, start: np.ndarray,
                     change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``evidence`` holds the words' scores, chain after chain; ``sizes`` the chains' lengths.
    All chains advance together, the longest first, so a step costs one array operation.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    likely = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    step, longest = np.exp(change), int(sizes.max(initial=0))
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    ahead, behind = np.empty_like(likely), np.ones_like(likely)
    for t in range(longest):
        at = first[:active[t]] + t
        value = likely[at] * (np.exp(start) if t == 0 else ahead[at - 1] @ step)
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    transitions = np.zeros_like(step)
    for t in range(longest - 1, 0, -1):
        at = first[:active[t]] + t
        value = likely[at] * behind[at]
        back = value @ step.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
        before = ahead[at - 1]
        transitions += step * (before.T @ (value / np.maximum((before * back).sum(axis=1, keepdims=True), 1e-300)))
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), transitions


def train(texts: list[str], labels: list[str], seed: int = 5) -> Model:
    """Fit the model to documents of known language by stochastic gradient steps on the
    likelihood of spliced sentences."""
    languages = sorted(set(labels))
    words = scan(pa.array(texts, pa.large_string()), NO_LETTER)
    count = len(languages)
    model = Model(languages, np.zeros((_BINS, count)), np.zeros(count), np.zeros((count, count)))
    counts = np.diff(words.first)
    usable = np.flatnonzero(counts > 0)
    if count < 2 or not len(usable):
        return model
    label = np.searchsorted(languages, labels)
    _, index, word = np.unique(words.code, return_index=True, return_inverse=True)
    feature, owner = word_features(words, index)
    by_language = [usable[label[usable] == k] for k in range(count)]
    by_language = [docs if len(docs) else usable for docs in by_language]
    rng = np.random.default_rng(seed)
    squares = [np.full_like(x, 1e-6) for x in (model.features, model.start, model.change)]
    for _ in range(_STEPS):
        # Two pieces from documents of random languages; half of the chains never switch.
        docs = np.stack([[rng.choice(by_language[k]) for k in rng.integers(count, size=_BATCH)] for _ in range(2)])
        offset = (rng.random((2, _BATCH)) * np.maximum(counts[docs] - _CHAIN, 1)).astype(np.int64)
        switch = np.where(rng.random(_BATCH) < 0.5, _CHAIN, rng.integers(1, _CHAIN, size=_BATCH))
        place = np.arange(_CHAIN)
        piece = (place >= switch[:, None]).astype(np.int64)
        doc = docs[piece, np.arange(_BATCH)[:, None]]
        at = words.first[doc] + (offset[piece, np.arange(_BATCH)[:, None]] + place) % counts[doc]
        truth = label[doc]
        used, local = np.unique(word[at].ravel(), return_inverse=True)
        row = np.full(len(index), -1)
        row[used] = np.arange(len(used))
        mine = row[owner] >= 0
        f, o = feature[mine], row[owner[mine]]
        evidence = _sum_by(o, model.features[f], len(used))[local]
        chance, transitions = forward_backward(evidence, np.full(_BATCH, _CHAIN), model.start, model.change)
        wanted = np.eye(count)[truth]
        missing = wanted.reshape(-1, count) - chance
        seen = np.zeros((count, count))
        np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        gradients = (_sum_by(f, _sum_by(local, missing, len(used))[o], _BINS) / _BATCH,
                     (wanted[:, 0] - chance.reshape(_BATCH, _CHAIN, count)[:, 0]).mean(axis=0), (seen - transitions)
                     / _BATCH)
        for value, gradient, square in zip((model.features, model.start, model.change), gradients, squares):
            square += gradient ** 2
            value += 0.2 * gradient / np.sqrt(square)
    model.features = model.features.astype(np.float32)
    return model


def _label_texts(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected words of each text in each language, its number of words, and whether it has
    any letter."""
    words = scan(texts, NO_LETTER)
    counts = np.diff(words.first)
    if not len(words.code):
        return np.zeros((len(texts), len(model.languages))), counts, counts > 0
    _, index, word = np.unique(words.code, return_index=True, return_inverse=True)
    feature, owner = word_features(words, index)
    evidence = _sum_by(owner, model.features[feature], len(index))[word]
    chance, _ = forward_backward(evidence, np.bincount(sentence_of(words)), model.start, model.change)
    text = np.repeat(np.arange(len(texts)), counts)
    lettered = np.bincount(text, (words.data[words.start] < 128), minlength=len(texts)) > 0
    # Characters outside ASCII may be letters or not.
    for k in np.flatnonzero((counts > 0) & ~lettered):
        lettered[k] = any(c.isalpha() for c in texts[k].as_py())
    return _sum_by(text, chance, len(texts)), counts, lettered


def predict(texts: pa.Array, model: Model) -> tuple[pa.Array, pa.Array]:
    """Each text's language and the expected share of its words in it; ``und`` and 0 for a
    text without letters."""
    amount, counts, lettered = _label_texts(texts, model)
    best = amount.argmax(axis=1)
    score = np.where(lettered, amount[np.arange(len(best)), best] / np.maximum(counts, 1), 0.0)
    return pa.array([model.languages[k] if known else UNKNOWN for k, known in zip(best, lettered)],
                    pa.string()), pa.array(np.clip(score, 0, 1))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        docs_per_language: int = DOCS_PER_LANGUAGE, max_chars: int = MAX_TRAINING_CHARS) -> Model:
    """A model of all languages in ``docs``, trained on a sample of at most
    ``docs_per_language`` documents each, with at most ``max_chars`` characters."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col)
                        .alias("lang")).filter(
        (F.length("text") <= max_chars) & (F.length("text") > 0) & F.col("lang").isNotNull())
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return Model([UNKNOWN], np.zeros((_BINS, 1), np.float32), np.zeros(1), np.zeros((1, 1)))
    # A hash of the id picks about a quarter more than needed; the rest is cut off below.
    draw = F.pmod(F.xxhash64("id", F.lit("training")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[x for r in sizes
                           for x in (F.lit(r["lang"]), F.lit(1.25 * docs_per_language / r["count"]))])
    rows = known.filter(draw < share[F.col("lang")]).withColumn("draw", draw).collect()
    texts, labels, taken = [], [], dict.fromkeys([r["lang"] for r in sizes], 0)
    for row in sorted(rows, key=lambda r: (r.draw, r.text)):
        if taken[row.lang] < docs_per_language:
            taken[row.lang] += 1
            texts.append(row.text)
            labels.append(row.lang)
    return train(texts, labels)


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, lang_pred, score`` for every row: the language with the most words and its
    share of them.  Null texts and texts without letters are ``und`` with score 0."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("id"), *predict(part.column("text"), model)],
                                                 ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(label, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def in_known_language(docs: DataFrame, model: Model, min_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with at least ``min_score`` of their words in one language, with all
    their columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                language, score = predict(part.column(text_col), model)
                mask = (score.to_numpy() >= min_score) & (np.array(language.to_pylist()) != UNKNOWN)
                yield part.filter(pa.array(mask))

    return docs.mapInArrow(clean, docs.schema)
