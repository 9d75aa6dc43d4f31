"""Find personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

1. Strict rules find data in the usual spelling.  What they find always counts.
2. Generators propose everything that may be personal data in another spelling ("name at host
   dot org", 10[.]0[.]0[.]1, phone numbers without a country code).  Spans may overlap, also
   between kinds.
3. Boosted trees score a proposal by its format and context.  They learn from what the rules
   find in all texts, as it stands and respelled, against numbers that cannot be personal data
   and dates, amounts and ids put into the same places.
4. Each kind gets the lowest threshold at which at least ``PRECISION`` of what passes is right,
   where every span is judged by trees fitted without it.  Of overlapping spans that pass the
   likeliest counts.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.llm import boosting
from nearfield.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99
# Thresholds are multiples of one part in this many.
_STEPS = 1 << 12
# To set them, the spans are parted into this many folds, each judged by what the others teach.
_FOLDS = 3

Span = tuple[str, int, int]

_AT = re.compile("@")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A number's digits are taken whole, so that long runs of digits are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser spellings: an address with its signs written out, and digits with any separators.
_SPELLED_AT = re.compile(r" ?(?:[\[({] ?[Aa][Tt] ?[\])}]|@) ?| (?:at|AT) ")
_SPELLED_DOMAIN = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?| (?:dot|DOT) )[\w-]{2,63})+")
_TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "it", "uk", "eu", "ch", "at", "nl"}
_NUMBERS = re.compile(r"[+(]{0,2}[0-9](?:[ ().\[\]/_-]{0,3}[0-9])+")
_WORD = re.compile(r"[^\W\d_]+")
# Words that announce each kind of data.
_ANNOUNCING = {
    "email": {"email", "mail", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "client", "adresse"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "karte", "tarjeta", "carte"},
    "phone": {"phone", "tel", "telephone", "call", "fax", "mobile", "telefon", "llame"},
}


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for at in _AT.finditer(text):
        start = at.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at.end()) if start < at.start() else None
        if domain:
            free = domain.end()
            yield start, free


def strict_spans(text: str) -> list[Span]:
    """Data in its usual spelling: per kind the leftmost matches that do not overlap and pass
    the kind's test, by start and kind."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                                                                   for p in m.group().split("."))]
    for kind, pattern, least, most in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _digits(m.group())
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def proposals(text: str) -> list[Span]:
    """Everything that may be personal data in some spelling; spans may overlap."""
    found = []
    for at in _SPELLED_AT.finditer(text):
        start = at.start()
        while start > max(0, at.start() - 64) and text[start - 1] in _LOCAL:
            start -= 1
        domain = _SPELLED_DOMAIN.match(text, at.end()) if start < at.start() else None
        if domain:
            found.append(("email", start, domain.end()))
    for m in _NUMBERS.finditer(text):
        # The whole run, and its parts between blanks.
        parts = {m.span()} | {(m.start() + p.start(), m.start() + p.end()) for p in re.finditer(r"[^ ]+", m.group())}
        for lo, hi in sorted(parts):
            digits = sum("0" <= c <= "9" for c in text[lo:hi])
            groups = len(re.findall("[0-9]+", text[lo:hi]))
            found += [(kind, lo, hi) for kind, fits in (
                ("ip", groups == 4 and digits <= 12), ("card", 12 <= digits <= 19), ("phone", 7 <= digits <= 15)) if fits]
    return found


def features(text: str, span: Span) -> bytes:
    """A span's format and context as numbers up to 255."""
    kind, lo, hi = span
    inside, before, after = text[lo:hi], text[max(0, lo - 40):lo], text[hi:hi + 40]
    groups, digits = re.findall("[0-9]+", inside), _digits(inside)
    sizes = [len(g) for g in groups] or [0]
    told = {w.lower() for w in _WORD.findall(before)[-4:]}
    return bytes(min(255, n) for n in (
        KINDS.index(kind), len(inside), len(digits), len(groups), max(sizes), min(sizes), sizes[-1], sizes[0],
        len(set(re.sub(r"[\w]", "", inside))), "+" in inside, "(" in inside, "." in inside, " " in inside, "/" in inside,
        "dot" in inside.lower(),
        bool(digits) and passes_luhn(digits), max(int(g[:9]) for g in groups or ["0"]) <= 255,
        len(re.split(r"\W+", inside)), re.split(r"\W+", inside)[-1].lower() in _TOP_DOMAINS, inside[-1:].isalpha(), before[-1:].isalnum(), after[:1].isalnum(),
        before[-1:] in set("=\"'#$:/-."), sum(c.isdigit() for c in before[-15:] + after[:15]),
        bool(told & _ANNOUNCING[kind]), bool(told & set().union(*(v for k, v in _ANNOUNCING.items() if k != kind)))))


class Cover:
    """The parts of a text that spans cover."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, lo, hi in spans:
            if self.ends and lo < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], hi)
            else:
                self.starts.append(lo)
                self.ends.append(hi)

    def free(self, lo: int, hi: int) -> bool:
        return bisect_right(self.ends, lo) == bisect_left(self.starts, hi)

    def add(self, lo: int, hi: int) -> None:
        """Cover a free part."""
        place = bisect_left(self.starts, lo)
        self.starts.insert(place, lo)
        self.ends.insert(place, hi)


def _respell(kind: str, data: str, text: str, rng: random.Random) -> str:
    """The same data in a spelling that the strict rules miss; half of the addresses get other names."""
    if kind == "email":
        at, dot = rng.choice([(" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", ".")])
        local, domain = data.split("@")
        if rng.random() < 0.5:
            names = [w.lower() for w in _WORD.findall(text[:400]) if w.isascii()] or ["a"]
            local = rng.choice([".", "_", ""]).join(rng.choices(names, k=rng.randint(1, 2)))
            domain = ".".join(rng.choices(names, k=rng.randint(1, 2)) + [rng.choice(sorted(_TOP_DOMAINS))])
        return local + at + domain.replace(".", dot)
    if kind == "ip":
        return data.replace(".", rng.choice(["[.]", "(.)", " . "]))
    digits = _digits(data)
    if kind == "card":
        return rng.choice([".", "_", "/", "  "]).join(digits[k:k + 4] for k in range(0, len(digits), 4))
    own = digits[-10:]
    return rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(own[:-7], own[-7:-4], own[-4:])


def _decoy(kind: str, text: str, rng: random.Random) -> str:
    """What is no personal data: for addresses, words around "at" without a blank after the full
    stop; else a date, a time, an amount, a version or an id."""
    n = rng.randrange
    if kind == "email":
        words = _WORD.findall(text[:400]) or ["a"]
        return "{} at {}.{}".format(*(rng.choice(words) for _ in range(3)))
    year, month, day = n(1900, 2100), n(1, 13), n(1, 29)
    return rng.choice([
        f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}",
        f"{year}-{month:02}-{day:02} {n(24):02}", f"{year}{month:02}{day:02}", f"{year}-{year + n(1, 9)}",
        f"{n(10**6, 10**9)}.{n(100):02}", f"{n(1000)}.{n(1000):03}.{n(1000):03}", f"{n(20)}.{n(20)}.{n(300, 9999)}.{n(10)}",
        str(n(10 ** 6, 10 ** 18)), f"{n(10**4)} {n(10**4)} {n(10**4)}", f"{n(99)}-{n(10**4)}-{n(10**6)}",
        ".".join(str(n(10 ** n(1, 6))) for _ in range(n(3, 6)))])


def training_rows(text: str, seed: int) -> Iterator[tuple[int, bytes]]:
    """Label and features of spans to learn from.

    Right: what the strict rules find, as it stands and respelled in its place.  Wrong:
    proposals of other places that fail the test of their kind, and decoys.
    """
    rng, strict = random.Random(seed), strict_spans(text)
    for kind, lo, hi in strict:
        yield 1, features(text, (kind, lo, hi))
        for label, words in ((1, _respell(kind, text[lo:hi], text, rng)), (0, _decoy(kind, text, rng)), (0, _decoy(kind, text, rng))):
            # Announcing words come with respelled data now and then, whatever the corpus holds.
            lead = rng.choice(sorted(_ANNOUNCING[kind])) + " " if rng.random() < 0.3 else ""
            start = f"{text[max(0, lo - 60):lo]}{lead}"
            around = f"{start}{words}{text[hi:hi + 60]}"
            made = (len(start), len(start) + len(words))
            for k, *span in proposals(around):
                if tuple(span) == made if label else span[0] < made[1] and made[0] < span[1]:
                    yield int(label and k == kind), features(around, (k, *span))
    taken = Cover(strict)
    for kind, lo, hi in proposals(text):
        if taken.free(lo, hi) and not _plausible(kind, text[lo:hi]):
            yield 0, features(text, (kind, lo, hi))


def _plausible(kind: str, data: str) -> bool:
    """Whether data may well be of its kind, so that it must not be learnt from as wrong."""
    digits, groups = _digits(data), re.findall("[0-9]+", data)
    return {"email": True, "ip": all(int(g[:9]) <= 255 for g in groups), "card": passes_luhn(digits),
            "phone": len(groups) >= 3 and 10 <= len(digits) <= 13}[kind]


@dataclass
class Model:
    """The fitted trees and the threshold of every kind; above 1, no proposal of the kind counts."""

    trees: boosting.Trees | None
    thresholds: dict[str, float]


def _passing(trees: boosting.Trees) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """How many spans have each probability, by label and kind."""

    def measure(rows: np.ndarray, times: np.ndarray) -> np.ndarray:
        cells = rows[:, 0].astype(np.int64) * (_STEPS + 1) + (trees.probability(rows) * _STEPS).astype(np.int64)
        return np.stack([np.bincount(cells, t, minlength=len(KINDS) * (_STEPS + 1)) for t in times]).reshape(
            2, len(KINDS), -1)

    return measure


def thresholds(wrong: np.ndarray, right: np.ndarray, precision: float) -> dict[str, float]:
    """For each kind the lowest probability from which on at least ``precision`` of the spans are
    right, from how many wrong and right ones have each probability."""
    out = {}
    for kind, bad, good in zip(KINDS, wrong, right):
        # Sums from each probability up.
        above, right_above = [n[::-1].cumsum()[::-1] for n in (bad + good, good)]
        steps = np.flatnonzero((bad + good > 0) & (right_above >= precision * above))
        out[kind] = max(0.5, float(steps[0]) / _STEPS) if len(steps) else 2.0
    return out


def training_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row, wrong, right``: the distinct features of all spans to learn from, and how often each
    is wrong and right.  Copies of a text count once."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                told = [(code, label, row, times)
                        for text, code in zip(*[part.column(c).to_pylist() for c in ("text", "code")])
                        for (label, row), times in Counter(training_rows(text, code)).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t[k] for t in told], kind) for k, kind in enumerate(
                        (pa.int64(), pa.int32(), pa.binary(), pa.int64()))], ["code", "label", "row", "times"])

    texts = docs.filter(F.col(text_col).rlike("[0-9@]")).select(
        F.col(text_col).alias("text"), F.xxhash64(text_col).alias("code"))
    spans = texts.mapInArrow(learn, "code bigint, label int, row binary, times bigint").distinct()
    return spans.groupBy("row").agg(*[F.sum(F.when(F.col("label") == y, F.col("times")).otherwise(0)).alias(name)
                                      for y, name in enumerate(("wrong", "right"))])


def fit(docs: DataFrame, text_col: str = "text", precision: float = PRECISION, seed: int = 11) -> Model:
    """Learn from every text of ``docs``; no labels are needed.  Without any personal data in
    them the model adds nothing to the strict rules."""
    counts = training_counts(docs, text_col).persist(StorageLevel.MEMORY_AND_DISK)
    fold = F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(_FOLDS))
    trees, found = boosting.fit(counts), np.zeros((2, len(KINDS), _STEPS + 1))
    for k in range(_FOLDS if trees else 0):
        if others := boosting.fit(counts.filter(fold != k)):
            found += boosting.total(boosting.chunks(counts.filter(fold == k)), _passing(others))
    counts.unpersist()
    return Model(trees, thresholds(*found, precision))


def _added(text: str, strict: list[Span], model: Model) -> list[Span]:
    """Proposals that pass, the likeliest first, where nothing was found before."""
    taken, out = Cover(strict), []
    free = [s for s in proposals(text) if taken.free(s[1], s[2])] if model.trees else []
    if free:
        chance = model.trees.probability(boosting.as_rows([features(text, s) for s in free]))
        for k in np.argsort(-chance, kind="stable"):
            kind, lo, hi = free[k]
            if chance[k] >= model.thresholds[kind] and taken.free(lo, hi):
                taken.add(lo, hi)
                out.append(free[k])
    return out


def all_spans(text: str | None, model: Model) -> list[tuple[str, int, int, bool]]:
    """Strict and added spans by start and kind, with whether they are strict."""
    strict = strict_spans(text or "")
    spans = [(*s, True) for s in strict] + [(*s, False) for s in _added(text or "", strict, model)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _find(model: Model) -> Callable:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [[dict(zip(("kind", "start", "end", "strict"), s)) for s in all_spans(text, model)]
                         for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kind)], ["id", "spans"])

    return run


def find(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, spans`` for every row: ``kind``, ``start`` and ``end`` (exclusive, in characters
    from 0) and whether a strict rule found it, by start and kind.

    Strict spans of different kinds may overlap.  Null and empty texts have none; repeated rows
    and ids each get their row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " \
             "spans array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>"
    return rows.mapInArrow(_find(model), schema).withColumnRenamed("id", id_col)


def _redacted(text: str | None, model: Model) -> str | None:
    if text is None:
        return None
    out, done = [], 0
    for kind, lo, hi, _ in all_spans(text, model):
        if lo >= done:
            out += [text[done:lo], f"[{kind.upper()}]"]
        done = max(done, hi)
    return "".join(out) + text[done:]


def redact(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind, as in ``[EMAIL]``; overlapping spans become
    the first one's kind.  Null texts stay null."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                texts = [_redacted(t, model) for t in part.column(place).to_pylist()]
                yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document the number of strict spans of each kind, their hash, and all spans as text."""
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(id_col, *map(count, KINDS), F.sha2(_written(strict), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
