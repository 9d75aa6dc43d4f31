"""Find passages of test items in training documents, edited copies included.

1. Every test item is cut into passages of about equal length, at most ``PASSAGE_WORDS``
   words, so that no short rest is judged on its own.
2. The pairs of neighbouring words in a passage are its seeds.  All documents are counted for
   them, and each passage drops its commonest ones: as many as leave at least one in every
   copy that scores enough with words replaced or missing, about a third.  A copy with words
   added is found too, unless they part more than two thirds of its pairs.
3. Around each seed in a document, the words that occur in the passage at all give an upper
   bound of the score.  Places whose bound is too low are left out, which loses nothing.
4. The others are compared with the passage by Smith-Waterman alignment over words: a match
   scores 1, a differing, missing or added word costs ``PENALTY``.  The score is the best
   alignment's sum over the passage's length, 1 for an exact copy.  The sum itself must
   reach ``min_words``: a few words in a row occur in clean documents too.

Test items of fewer than ``min_words`` words are searched for only on request, and then as
they stand.

The test items are taken in blocks of bounded size, each sent to all tasks in turn; the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.words import Words, scan, sequence_codes, slices

SEED_WORDS = 2
MIN_WORDS = 6
PASSAGE_WORDS = 128
PENALTY = 0.5
MIN_SCORE = 0.5
# Words of test items that are sent to the tasks at once.
BLOCK_WORDS = 1_000_000
_CELLS = 4_000_000
# Passages mark their words in a table of so many bits of the word code.
_MARK_BITS = 10


def _mark(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _MARK_BITS)).astype(np.int64)


def _spare_seeds(sizes: np.ndarray, min_score: float) -> np.ndarray:
    """How many seeds a passage of so many words can do without.  A copy that reaches ``min_score``
    with words replaced or missing differs in few enough places to keep one seed more than that."""
    broken = 2 * (1 - min_score) / (1 + PENALTY)
    return np.maximum(np.ceil(sizes * (1 - broken) - 1e-9).astype(np.int64) - 2, 0)


class Passages:
    """A block of test items: the words of each passage and the seeds that lead to it."""

    def __init__(self, items: list[tuple[int, np.ndarray]], min_words: int = MIN_WORDS,
                 short_items: bool = False) -> None:
        min_words = max(min_words, SEED_WORDS)
        parts = [(item, part) for item, codes in items if len(codes) >= min_words
                 for part in np.array_split(codes, -(-len(codes) // PASSAGE_WORDS))]
        self.min_words = min_words
        self.items = np.array([item for item, _ in parts], dtype=np.int64)
        self.sizes = np.array([len(codes) for _, codes in parts], dtype=np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.codes = np.concatenate([codes for _, codes in parts]) if parts else np.zeros(0, np.uint64)
        word_owner = np.repeat(np.arange(len(parts)), self.sizes)
        # One bit for each mark, eight to a byte.
        mark = _mark(self.codes)
        self.marks = np.zeros((len(parts), (1 << _MARK_BITS) // 8), dtype=np.uint8)
        np.bitwise_or.at(self.marks, (word_owner, mark >> 3), (1 << (mark & 7)).astype(np.uint8))
        at = np.arange(len(self.codes)) - self.first[word_owner]
        starts = np.flatnonzero(at + SEED_WORDS <= self.sizes[word_owner])
        self._index(sequence_codes(self.codes, SEED_WORDS)[starts], word_owner[starts], at[starts])
        # Items too short to align, by their number of words: hash of all words, and item.
        self.short = {}
        for size in range(1, min_words if short_items else 1):
            some = sorted((int(sequence_codes(codes, size)[0]), item) for item, codes in items if len(codes) == size)
            if some:
                self.short[size] = (np.array([code for code, _ in some], dtype=np.uint64),
                                    np.array([item for _, item in some], dtype=np.int64))

    def _index(self, seeds: np.ndarray, owner: np.ndarray, at: np.ndarray) -> None:
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.at = seeds[order], owner[order], at[order]
        self.known = np.zeros(1 << 16, dtype=bool)
        self.known[self.seeds >> np.uint64(48)] = True

    def keep_rare_seeds(self, places: np.ndarray, counts: np.ndarray, min_score: float) -> None:
        """Drop each passage's commonest seeds, as many as it can do without.  ``counts`` tells how
        often the seeds at ``places`` occur in the documents; each occurrence leads to all passages
        that hold the seed, so both numbers weigh."""
        often = np.zeros(len(self.seeds), dtype=np.int64)
        often[places] = counts
        first = np.searchsorted(self.seeds, self.seeds)
        shared = np.searchsorted(self.seeds, self.seeds, side="right") - first
        order = np.lexsort([self.seeds, -often[first] * shared, self.owner])
        owner = self.owner[order]
        rank = np.arange(len(order)) - np.searchsorted(owner, owner)
        kept = order[rank >= _spare_seeds(self.sizes, min_score)[owner]]
        self._index(self.seeds[kept], self.owner[kept], self.at[kept])

    def found(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where a text holds a seed: the text, the word and the first such seed."""
        runs = sequence_codes(words.code, SEED_WORDS)
        where = np.flatnonzero(self.known[runs >> np.uint64(48)])
        seed = np.searchsorted(self.seeds, runs[where])
        hit = seed < len(self.seeds)
        hit[hit] = self.seeds[seed[hit]] == runs[where[hit]]
        where, seed = where[hit], seed[hit]
        text = np.searchsorted(words.first, where, side="right") - 1
        inside = where + SEED_WORDS <= words.first[text + 1]
        return text[inside], where[inside], seed[inside]


def align(passages: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman over rows of word codes (0 fills up short rows and matches nothing):
    the best alignment's score for each pair of rows, and where it ends in the window."""
    width = windows.shape[1]
    ramp = np.arange(width, dtype=np.float32) * np.float32(PENALTY)
    above = np.zeros((len(windows), width + 1), dtype=np.float32)
    best = np.zeros(len(windows), dtype=np.float32)
    end = np.zeros(len(windows), dtype=np.int64)
    for k in range(passages.shape[1]):
        word = passages[:, k: k + 1]
        step = np.where((windows == word) & (word != 0), np.float32(1), np.float32(-PENALTY))
        row = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] - np.float32(PENALTY)), 0)
        # Added words in the window: a running maximum against the cost of the distance.
        row = np.maximum.accumulate(row + ramp, axis=1) - ramp
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
        above[:, 1:] = row
    return best, end


def _windows(places: np.ndarray, words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the window of each place begins, its word numbers, and which of them are in it."""
    doc, own, part = places
    sizes = passages.sizes[own]
    # A copy can have as many added words as the passage has words, before the seed or after it.
    begin = words.first[doc] + (part - 1) * sizes
    index = begin[:, None] + np.arange(4 * sizes.max())
    end = np.minimum(words.first[doc + 1], begin + 4 * sizes)
    valid = (index >= words.first[doc][:, None]) & (index < end[:, None])
    return begin, np.clip(index, 0, len(words.code) - 1), valid


def _places(words: Words, passages: Passages, min_score: float) -> np.ndarray:
    """Text, passage and stretch of the text, in passage lengths, where an alignment can
    reach ``min_score``."""
    text, at, seed = passages.found(words)
    # A seed may lead to several passages; they are taken in pieces of bounded size.
    many = np.searchsorted(passages.seeds, passages.seeds[seed], side="right") - seed
    before = np.cumsum(many) - many
    marks = _mark(words.code)
    kept = [np.zeros((3, 0), np.int64)]
    for lo in range(0, int(many.sum()), _CELLS // 4):
        pair = np.arange(lo, min(lo + _CELLS // 4, int(many.sum())))
        hit = np.searchsorted(before, pair, side="right") - 1
        which = seed[hit] + pair - before[hit]
        owner, doc = passages.owner[which], text[hit]
        stretch = (at[hit] - words.first[doc] - passages.at[which]) // passages.sizes[owner]
        places = _distinct(np.stack([doc, owner, stretch]))
        places = places[:, np.argsort(passages.sizes[places[1]], kind="stable")]
        step = _CELLS // (4 * PASSAGE_WORDS)
        for k in range(0, places.shape[1], step):
            some = places[:, k: k + step]
            _, index, valid = _windows(some, words, passages)
            mark = marks[index]
            known = (passages.marks[some[1][:, None], mark >> 3] >> (mark & 7) & 1).astype(bool) & valid
            # No alignment beats the best stretch in which every known word matches.
            total = np.cumsum(np.where(known, np.float32(1), np.float32(-PENALTY)), axis=1)
            lowest = np.minimum(np.minimum.accumulate(total, axis=1), 0)
            bound = (total - lowest).max(axis=1)
            kept.append(some[:, bound >= np.maximum(min_score * passages.sizes[some[1]] - 1e-6, passages.min_words)])
    return _distinct(np.concatenate(kept, axis=1))


def _distinct(places: np.ndarray) -> np.ndarray:
    places = places[:, np.lexsort(places)]
    new = np.ones(places.shape[1], dtype=bool)
    new[1:] = (places[:, 1:] != places[:, :-1]).any(axis=0)
    return places[:, new]


def _compare(words: Words, passages: Passages,
             min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, passage, score and end word of each alignment that reaches ``min_score``."""
    places = _places(words, passages, min_score)
    places = places[:, np.argsort(passages.sizes[places[1]], kind="stable")]
    score, end = np.zeros(places.shape[1]), np.zeros(places.shape[1], np.int64)
    enough = np.zeros(places.shape[1], dtype=bool)
    # A batch has the width of its longest passage.
    step = max(1, _CELLS // (4 * PASSAGE_WORDS * 8))
    for lo in range(0, places.shape[1], step):
        some = places[:, lo: lo + step]
        sizes = passages.sizes[some[1]]
        begin, index, valid = _windows(some, words, passages)
        wanted = np.zeros((len(sizes), int(sizes.max())), dtype=np.uint64)
        for k, o in enumerate(some[1]):
            wanted[k, :sizes[k]] = passages.codes[passages.first[o]: passages.first[o] + sizes[k]]
        best, last = align(wanted, np.where(valid, words.code[index], np.uint64(0)))
        score[lo: lo + step], end[lo: lo + step] = best / sizes, begin + last - words.first[some[0]]
        enough[lo: lo + step] = best >= passages.min_words
    kept = enough & (score >= min_score)
    return places[0][kept], places[1][kept], score[kept], end[kept]


def _as_they_stand(words: Words, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, item and end word of each short item all of whose words stand in a row."""
    for size, (codes, items) in passages.short.items():
        runs = sequence_codes(words.code, size)
        low = np.searchsorted(codes, runs)
        many = np.searchsorted(codes, runs, side="right") - low
        at = np.flatnonzero(many)
        text = np.searchsorted(words.first, at, side="right") - 1
        inside = at + size <= words.first[text + 1]
        at, text = at[inside], text[inside]
        times = many[at]
        # Several items may have the same words.
        which = np.repeat(low[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        yield np.repeat(text, times), items[which], np.repeat(at + size - 1 - words.first[text], times)


def _seed_counts(texts: DataFrame, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """How often each seed occurs in all texts; at most one row for each seed of the block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(passages.seeds), dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                seed = passages.found(scan(part.column("text")))[2]
                total += np.bincount(seed, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["seed", "n"])

    rows = texts.select("text").mapInArrow(count, "seed bigint, n bigint").groupBy("seed").agg(
        F.sum("n").alias("n")).toArrow()
    return rows["seed"].to_numpy(), rows["n"].to_numpy()


def _blocks(texts: DataFrame, benchmark: DataFrame, item_col: str, text_col: str, min_score: float,
            block_words: int, min_words: int, short_items: bool) -> Iterator[Passages]:
    """The test items in blocks that fit a task's memory, with the seeds that are rare in ``texts``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = scan(part.column("text"))
                codes = [words.code[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("item"), pa.array([len(c) for c in codes], pa.int64()),
                                                  pa.array([c.tobytes() for c in codes], pa.binary())],
                                                 ["item", "words", "codes"])

    items = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(text_col).cast("string")
                             .alias("text")).mapInArrow(
        encode, "item bigint, words bigint, codes binary").distinct()
    total = items.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    blocks = -(-total // block_words)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("codes"), F.lit(blocks)) == block).collect()
        # 0 fills up rows in the alignment, so it is no word.
        passages = Passages([(-1 if r.item is None else r.item,
                              np.maximum(np.frombuffer(r.codes, dtype=np.uint64), 1))
                             for r in sorted(rows, key=lambda r: (r.item is None, r.item or 0, r.codes))],
                            min_words, short_items)
        if len(passages.seeds):
            passages.keep_rare_seeds(*_seed_counts(texts, passages), min_score)
        if len(passages.seeds) or passages.short:
            yield passages


def _leaks(passages: Passages, min_score: float) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = scan(part.column("text"))
                text, passage, score, end = _compare(words, passages, min_score)
                for at, item, value, last in [(text, passages.items[passage], score, end)] + [
                        (at, item, np.ones(len(at)), last) for at, item, last in _as_they_stand(words, passages)]:
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(at)), pa.array(item),
                                                      pa.array(value), pa.array(last + 1)],
                                                     ["id", "item", "score", "end_word"])

    return find


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id",
          item_text_col: str = "text", min_score: float = MIN_SCORE, block_words: int = BLOCK_WORDS,
          min_words: int = MIN_WORDS, short_items: bool = False) -> DataFrame:
    """``<id_col>, <item_col>, score, end_word``: one row for each document and test item whose
    best alignment scores ``min_score`` or more; ``end_word`` is where it ends in the document.

    An alignment must match with a sum of ``min_words`` at least.  Shorter items cannot be told from
    common phrases; with ``short_items`` they are found where all their words stand in a row, else not
    at all.  Null texts hold nothing.  Items without an id are reported as item -1.  Repeated rows give
    one row.
    """
    found = docs.sparkSession.createDataFrame([], "id bigint, item bigint, score double, end_word bigint")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    for passages in _blocks(texts, benchmark, item_col, item_text_col, min_score, block_words, min_words,
                            short_items):
        found = found.unionByName(texts.mapInArrow(_leaks(passages, min_score), found.schema))
    return found.groupBy("id", "item").agg(F.max(F.struct("score", "end_word")).alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.score", "best.end_word")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", min_score: float = MIN_SCORE, block_words: int = BLOCK_WORDS,
                  min_words: int = MIN_WORDS, short_items: bool = False) -> DataFrame:
    """The rows of ``docs`` in which ``leaks`` finds no test item, with all their columns."""
    kept, texts = docs, docs.select(F.col(text_col).cast("string").alias("text"))
    for passages in _blocks(texts, benchmark, item_col, item_text_col, min_score, block_words, min_words,
                            short_items):

        def clean(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text_col):
                    words = scan(part.column(text_col))
                    mask = np.ones(part.num_rows, dtype=bool)
                    mask[_compare(words, passages, min_score)[0]] = False
                    for text, _, _ in _as_they_stand(words, passages):
                        mask[text] = False
                    yield part.filter(pa.array(mask))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
