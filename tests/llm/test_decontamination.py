"""Leaked test items are found, edited copies included, and clean documents are left alone."""

import random

import numpy as np
import pyarrow as pa

from nearfield.llm import decontamination
from nearfield.llm.words import scan


def plain_alignment(a, b, cost=decontamination.PENALTY):
    rows = [[0.0] * (len(b) + 1)]
    for x in a:
        rows.append([0.0])
        for j, y in enumerate(b, 1):
            rows[-1].append(max(0.0, rows[-2][j - 1] + (1 if x == y else -cost), rows[-2][j] - cost,
                                rows[-1][j - 1] - cost))
    return max(map(max, rows))


def test_alignment_matches_the_textbook_table():
    rng = np.random.default_rng(3)
    a, b = rng.integers(1, 5, size=(30, 12)).astype(np.uint64), rng.integers(1, 5, size=(30, 25)).astype(np.uint64)
    a[::3, 9:] = 0
    score, _ = decontamination.align(a, b)
    assert np.allclose(score, [plain_alignment([x for x in p if x], w) for p, w in zip(a.tolist(), b.tolist())])


def test_finds_copies_and_edits(spark, documents):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(3000)]
    items = [rng.choices(words, k=n) for n in (12, 30, 70, 400)] + [["one", "two"], []]
    docs, leaked = [], {}
    for i in range(120):
        body = rng.choices(words, k=rng.randrange(300)) + ["common", "phrase", "of", "all"]
        if i % 3 == 0:
            k = i // 3 % 4
            copy = list(items[k])
            for _ in range(len(copy) // 8):
                at = rng.randrange(len(copy))
                copy[at: at + 1] = rng.choice([[], ["new"], ["two", "new"]])
            body[5:5] = copy
            leaked[i] = k
        docs.append((i, " ".join(body)))
    docs += [(500, None), (501, "")]
    benchmark = spark.createDataFrame([(k, " ".join(w).upper()) for k, w in enumerate(items)] + [(9, None)],
                                      "item_id bigint, text string")
    for block_words in (10**6, 100):
        got = {(r.doc_id, r.item_id)
               for r in decontamination.leaks(documents(docs), benchmark, block_words=block_words).collect()}
        assert got == set(leaked.items())
    clean = decontamination.without_leaks(documents(docs), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, _ in docs if i not in leaked]


def test_finds_heavily_edited_copies(spark, documents):
    # Made-up items and copies: every fifth or fourth word is replaced, or a third of the words at random places.
    rng = random.Random(4)
    words = [f"w{k}" for k in range(500)]
    items = [rng.choices(words, k=n) for n in (15, 24, 40, 59) * 5]
    docs, wanted = [], set()
    for k, item in enumerate(items):
        size = len(item)
        for places in (range(4, size, 5), range(3, size, 4), rng.sample(range(size), size // 3)):
            copy = [f"new{at}" if at in places else word for at, word in enumerate(item)]
            body = rng.choices(words, k=100)
            body[50:50] = copy
            if plain_alignment(item, body) >= decontamination.MIN_SCORE * size:
                wanted.add((len(docs), k))
            docs.append((len(docs), " ".join(body)))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(documents(docs), benchmark).collect()}
    assert len(wanted) > 40 and got == wanted


def test_rare_seeds_lose_no_copy():
    # Made-up items in which a few words are very common, and copies with words replaced, missing or added.
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    weights = [1 / (k + 1) for k in range(400)]
    items = [rng.choices(words, weights, k=rng.randrange(6, 60)) for _ in range(300)]
    docs = []
    for item in items:
        edit = rng.choice([[], ["new"], ["w1", None]])
        copy = []
        for word in item:
            copy += [word] if rng.random() > 0.3 else [word if w is None else w for w in edit]
        docs.append(" ".join(rng.choices(words, weights, k=40) + copy + rng.choices(words, weights, k=40)))
    texts = scan(pa.array(docs))
    passages = decontamination.Passages([(k, scan(pa.array([" ".join(item)])).code) for k, item in enumerate(items)])

    def found():
        text, passage, *_ = decontamination._compare(texts, passages, decontamination.MIN_SCORE)
        return set(zip(text.tolist(), passage.tolist()))

    def places():
        seed = passages.found(texts)[2]
        return (np.searchsorted(passages.seeds, passages.seeds[seed], side="right") - seed).sum()

    every, before = found(), places()
    counts = np.bincount(passages.found(texts)[2], minlength=len(passages.seeds))
    passages.keep_rare_seeds(np.arange(len(counts)), counts, decontamination.MIN_SCORE)
    assert len(every) > 150 and found() == every
    assert places() < before / 3


def test_short_items_on_request(spark, documents):
    # Made-up items; two have the same words.
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "at the end"), (3, "AT THE END"), (4, "the very end"),
                                       (5, "")], "item_id bigint, text string")
    docs = documents([(1, "we met at the end of it"), (2, "paris"), (3, "look at"), (4, "the end"), (5, None)])
    assert decontamination.leaks(docs, benchmark).collect() == []
    got = {tuple(r) for r in decontamination.leaks(docs, benchmark, short_items=True).collect()}
    assert got == {(1, 2, 1.0, 5), (1, 3, 1.0, 5), (2, 1, 1.0, 1)}
    clean = decontamination.without_leaks(docs, benchmark, short_items=True)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5]


def test_few_common_words_are_no_leak(spark, documents):
    # Made-up items: one just longer than a passage, and short ones.
    long = [f"w{k}" for k in range(decontamination.PASSAGE_WORDS)] + ["at", "the", "end"]
    items = [" ".join(long), "at the end", "at the end of it all", "one two three four five six"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = documents([(1, "we met at the end of the road"), (2, "so " + " ".join(long) + " it was"),
                      (3, "count one two three four five six and stop"), (4, " ".join(long[70:]))])
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    assert got == {(2, 0), (3, 3), (4, 0)}
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [1]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.leaks(documents([(1, "a b c d")]), none).collect() == []
    assert decontamination.without_leaks(documents([(1, "a b c d")]), none).count() == 1
    assert decontamination.leaks(documents([]), spark.createDataFrame([(1, "a b c d")], none.schema)).collect() == []
