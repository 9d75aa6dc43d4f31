"""Held-out accuracy of the trained text models, and their results on odd texts."""

import random

import numpy as np
import pytest

from nearfield.llm import language, resampling, toxicity

# Invented languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["krz", "ach", "ung", "ost"], "cc": ["ñu", "é", "ción", "ra"]}


def sentence(rng, lang, words=8):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words)) + "."


def test_language(documents):
    rng = random.Random(2)
    rows = [(i, " ".join(sentence(rng, lang) for _ in range(4)), lang) for i,
            lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    model = language.fit(documents([r for r in rows if r[0] % 3]))
    switched = (sentence(rng, "aa", 30)[:-1] + " " + sentence(rng, "bb", 10))
    odd = [(900, None), (901, ""), (902, "12 — 34 …!"), (903, switched), (None, "balomi"), (904, "x" * 100_000)]
    got = language.identify(documents(rows + odd), model).collect()
    by_id = {r.doc_id: r for r in got}
    held = [i for i, _, _ in rows if i % 3 == 0]
    assert sum(by_id[i].lang_pred == rows[i][2] for i in held) >= 0.98 * len(held)
    assert [(by_id[k].lang_pred, by_id[k].score) for k in (900, 901, 902)] == [("und", 0.0)] * 3
    assert by_id[903].lang_pred == "aa" and 0.6 < by_id[903].score < 0.9
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    kept = language.in_known_language(documents(rows + odd), model)
    assert {900, 901, 902}.isdisjoint(r.doc_id for r in kept.collect())
    nothing = language.fit(documents([]))
    assert language.identify(documents([(1, "abc")]), nothing).count() == 1


def test_forward_backward_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    sizes, start, change = np.array([3, 1, 4]), rng.normal(size=2), rng.normal(size=(2, 2))
    evidence = rng.normal(size=(8, 2))
    chance, _ = language.forward_backward(evidence, sizes, start, change)
    first = 0
    for size in sizes:
        total, each = 0.0, np.zeros((size, 2))
        for code in range(2 ** size):
            labels = [code >> k & 1 for k in range(size)]
            weight = np.exp(start[labels[0]] + sum(change[a, b] for a, b in zip(labels, labels[1:]))
                            + sum(evidence[first + k, x] for k, x in enumerate(labels)))
            total += weight
            each[np.arange(size), labels] += weight
        assert np.allclose(chance[first: first + size], each / total)
        first += size


def test_toxicity_and_its_sentence(spark, documents):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        lines = [sentence(rng, "aa", 9) for _ in range(rng.randrange(1, 12))]
        toxic = i % 4 == 0
        if toxic:
            # A made-up insult with changing endings.
            lines[rng.randrange(len(lines))] = f"é {sentence(rng, 'aa',
                                                             9)[:-1]} grumpf{rng.choice(['', 'en', 'er'])}."
        rows.append((i, " ".join(lines)))
        labels.append((i, int(toxic)))
    marks = spark.createDataFrame(labels + [(None, 1), (1, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(documents([r for r in rows if r[0] % 3]), marks.filter("doc_id % 3 != 0 or doc_id is null"))
    got = {r.doc_id: r for r in toxicity.judge(documents(rows + [(900, None), (901, "")]), model).collect()}
    held = [i for i in range(600) if i % 3 == 0]
    assert sum((got[i].score >= 0.7) == (i % 4 == 0) for i in held) >= 0.98 * len(held)
    assert got[900].score == got[901].score == 0 and got[900].sentences == []
    spans = [rows[i][1][s.start - 1: s.start - 1 + s.length] for i in held for s in got[i].sentences if i % 4 == 0]
    assert spans and all("grumpf" in s for s in spans)


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_resampling(documents, share):
    rng = random.Random(4)
    rows = [(i, " ".join(sentence(rng, "aa" if i % 2 else "bb") for _ in range(5)))
            for i in range(400)] + [(900, None), (901, " ")]
    docs = documents(rows)
    got = resampling.resample(docs, docs.filter("doc_id % 4 = 1"), share=share).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert len(got) == len(rows) and len(kept) == round(share * 400) and kept.isdisjoint({900, 901})
    if share == 0.5:
        assert sum(i % 2 for i in kept) >= 0.97 * len(kept)
        assert kept == {r.doc_id
                        for r in resampling.resample(docs.repartition(5), docs.filter("doc_id % 4 = 1"), share=share)
                        .collect() if r.kept}


def test_default_sample_keeps_what_looks_like_the_target(documents):
    rng = random.Random(5)
    docs = documents([(i, " ".join(sentence(rng, "bb" if i % 5 == 0 else "aa") for _ in range(8))) for i in range(500)])
    kept = {r.doc_id for r in resampling.resample(docs, docs.filter("doc_id % 5 = 1")).collect() if r.kept}
    assert len(kept) >= 380 and sum(i % 5 == 0 for i in kept) <= 2


def test_kth_highest(spark):
    values = [float(x % 1000) for x in range(30_000)]
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 31, 15_000, 29_999, 30_000):
        assert resampling.kth_highest(keys, k) == sorted(values, reverse=True)[k - 1]
    assert resampling.resample(spark.createDataFrame([], "doc_id bigint, text string"),
                               keys.selectExpr("bigint(key) as doc_id")).collect() == []
