"""Personal data: the strict rules against plain patterns, the model against respelled data.

All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from nearfield.llm import boosting, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id bigint, text string"


def luhn(digits):
    total = 0
    for k, d in enumerate(digits[::-1]):
        n = int(d) * (2 if k % 2 else 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text):
    def passes(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, *m.span()) for _, _, kind, m in sorted(
        ((m.start(), k, kind, m) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text)
         if passes(kind, m.group())), key=lambda s: s[:2])]


def card(rng, length=16):
    digits = "".join(rng.choice("0123456789") for _ in range(length - 1))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def test_strict_rules():
    rng = random.Random(4)
    for alphabet in ("a1@.-é", "0123. ", "12345- 67890", "+1() -.5x", "a@.12+ -"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
            assert personal_data.strict_spans(text) == plain_spans(text), text
    for text in (card(rng), f"x{card(rng, 12)}y", f"{card(rng)} {card(rng)}", "256.1.1.1 0255.1.1.1", "+1 (599) 555-3756"):
        assert personal_data.strict_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 10**6, "1" * 10**6, "1." * 10**6, "a@" * 10**6, "+1 " * 10**6, "a at " * 10**5,
                                  "1 " * 10**6, "x@y.org " * 10**4])
def test_long_texts_take_linear_time(text):
    spans = personal_data.strict_spans(text)
    assert sum(kind == "email" for kind, _, _ in spans) == text.count("x@y.org")
    personal_data.proposals(text)


def made_up_texts(rng, count, respelled):
    """Texts with one piece of data each, and whether it is personal."""
    words = "green river seven house later market under window paper".split()
    out = []
    for _ in range(count):
        a, b, c = rng.randint(200, 999), rng.randint(200, 999), rng.randint(1000, 9999)
        ip = [str(rng.randint(1, 255)) for _ in range(4)]
        number = card(rng)
        if respelled:
            data = rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", "[.]".join(ip), "ann.lee at host7 dot example dot com",
                               ".".join(number[k:k + 4] for k in range(0, 16, 4))])
            decoy = rng.choice([f"2024-0{rng.randint(1, 9)}-11", f"{rng.randint(1, 9)}.{b}.{a} euros", f"{c}.{b}.{c}.{a}",
                                f"{words[a % 9]} at {words[b % 9]}.{words[c % 9]}"])
        else:
            data = rng.choice([f"+1 ({a}) {b}-{c}", ".".join(ip), f"user{c}@host7.example.com", number])
            decoy = str(rng.randint(10**9, 10**11))
        personal = rng.random() < 0.6
        lead, tail = (" ".join(rng.choices(words, k=8)) for _ in range(2))
        out.append((f"{lead} {data if personal else decoy} {tail}", personal))
    return out


def test_respelled_data(spark):
    texts = made_up_texts(random.Random(1), 1500, respelled=False)
    model = personal_data.fit(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts)], SCHEMA))
    held_out = made_up_texts(random.Random(2), 600, respelled=True)
    found = [bool(personal_data.all_spans(t, model)) for t, _ in held_out]
    right = sum(f for f, (_, personal) in zip(found, held_out) if personal)
    assert right >= 0.9 * sum(personal for _, personal in held_out)
    assert sum(found) - right <= 0.03 * sum(not personal for _, personal in held_out)


def test_a_single_text_teaches_the_model(spark):
    """The only text with personal data counts, however many others there are."""
    text = ". ".join(t for t, _ in made_up_texts(random.Random(1), 1500, respelled=False))
    others = spark.range(2_000_000).selectExpr("id AS doc_id", "'green river' AS text")
    model = personal_data.fit(others.union(spark.createDataFrame([(-1, text)], SCHEMA)))
    held_out = [t for t, personal in made_up_texts(random.Random(2), 300, respelled=True) if personal]
    assert sum(bool(personal_data.all_spans(t, model)) for t in held_out) >= 0.8 * len(held_out)


def test_every_span_to_learn_from_counts_once_per_text(spark):
    texts = [t for t, _ in made_up_texts(random.Random(3), 200, respelled=False)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts + texts[:50] + [None, ""])], SCHEMA)
    codes = docs.filter("text > ''").selectExpr("text", "xxhash64(text) AS code").distinct().collect()
    labels = [(row, label) for t, code in codes for label, row in personal_data.training_rows(t, code)]
    got = {bytes(r.row): (r.wrong, r.right) for r in personal_data.training_counts(docs).collect()}
    assert got == {row: (labels.count((row, 0)), labels.count((row, 1))) for row, _ in labels}


def test_trees_are_the_same_from_one_table_or_many_parts(spark, monkeypatch):
    rng = random.Random(5)
    rows = {bytes(rng.choices(range(40), k=3)): rng.randint(1, 9) for _ in range(600)}
    counts = spark.createDataFrame([(bytearray(r), n * (r[0] <= r[1]), n * (r[0] > r[1])) for r, n in rows.items()],
                                   "row binary, wrong bigint, right bigint")
    near = boosting.fit(counts, trees=8)
    monkeypatch.setattr(boosting, "FEW_ROWS", 0)
    monkeypatch.setattr(boosting, "_CHUNK_ROWS", 20)
    spread = boosting.fit(counts, trees=8)
    for name in ("start", "features", "cuts", "values"):
        assert np.array_equal(getattr(near, name), getattr(spread, name))
    chance = near.probability(boosting.as_rows(list(rows)))
    assert sum((c > 0.5) == (r[0] > r[1]) for c, r in zip(chance.tolist(), rows)) >= 0.9 * len(rows)
    assert boosting.fit(counts.filter("right = 0")) is None and boosting.fit(counts.filter("false")) is None


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "write ünï to a@b.cd or 10.0.0.1"), (3, "write ünï to a@b.cd or 10.0.0.1"), (None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS spans")
    model = personal_data.fit(docs)
    got = personal_data.digest(personal_data.find(docs, model)).collect()
    digest = lambda told: hashlib.sha256(told.encode()).hexdigest()
    told = "email:13:19,ip:23:31"
    assert sorted(map(tuple, got), key=str) == sorted(
        [(i, 0, 0, 0, 0, digest(""), "") for i in (1, 2, None)] + [(3, 1, 1, 0, 0, digest(told), told)] * 2, key=str)
    assert [r.text for r in personal_data.redact(docs, model).collect()] == [
        None, "", *["write ünï to [EMAIL] or [IP]"] * 2, "x"]
    none = docs.filter("false")
    assert personal_data.find(none, personal_data.fit(none)).collect() == []
