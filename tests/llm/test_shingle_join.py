"""The exact near-duplicate join against a comparison of all pairs."""

import random
import re

import pytest

from nearfield.llm import shingle_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_corpus(seed):
    """Invented word salad with exact copies, copies edited to various degrees, texts that
    only share a passage, and short, blank and missing texts."""
    rng = random.Random(seed)
    words = ["w%d" % k for k in range(400)]
    passage = rng.choices(words, k=40)
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 5, 9, 60, 200]))
        texts.append(base)
        for _ in range(rng.randrange(8)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    texts += [rng.choices(words, k=15) + passage for _ in range(10)]
    out = [" ".join(t) for t in texts] + ["", None, " \n\t", "One", "one", "ONE two", "É a b c d e f",
                                          "é a b c d e f"]
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("seed, block_rows", [(1, 1000), (2, 1000), (3, 3), (5, 2)])
def test_matches_all_pairs(documents, seed, block_rows):
    rows = made_up_corpus(seed)
    got = shingle_join.near_duplicates(documents(rows), block_rows=block_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows)


def test_empty_table_and_missing_ids(documents):
    assert shingle_join.near_duplicates(documents([])).collect() == []
    got = shingle_join.near_duplicates(documents([(None, "a b c"), (2, "a b c"), (3, "a b c"), (3, "x y")])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got if r.doc_id) == [(2, 1, 2), (3, 1, 2),
                                                                                              (3, 1, 3)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_one_of_each_group_stays(documents):
    rows = made_up_corpus(4)
    kept = shingle_join.without_near_duplicates(documents(rows).withColumnRenamed("source", "id"))
    assert kept.columns == ["doc_id", "text", "lang", "id", "n_chars"]
    groups = brute(rows)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in groups if groups[i][1] == i]


def test_repeated_ids_lose_no_group(documents):
    rows = [(1, "a b c"), (2, "a b c"), (2, "x y"), (3, "p q"), (3, "p q"), (None, "a b c")]
    kept = shingle_join.without_near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a b c"), (1, "a b c"), (2, "a b c"), (2, "x y"),
                                                             (3, "p q")]


def test_a_crowd_of_near_copies(documents):
    # Invented: one text and copies of it, edited so much that most link with few others.
    rng = random.Random(9)
    base = ["w%d" % k for k in range(120)]
    rows = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = "new%d" % rng.randrange(10**6)
        rows.append((i, " ".join(copy)))
    got = shingle_join.near_duplicates(documents(rows), block_rows=20).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows)
