"""Align the tokens of two tokenizers, a byte-level one (A) and one of sentence pieces (B).

1. Documents are shuffled by their full text, so every distinct text is tokenised and aligned
   once, whatever the number of its copies.
2. Both tokenizers cover the same bytes.  Where a token of A and one of B end together, the text
   is cut into groups, and the two tokens are linked.
3. Links are counted over the corpus, each as often as its text has copies.  Of two tokens that
   end together one is the end of the other, so all pairs that can ever be linked have a slot in
   a table whose size the two vocabularies fix, about a million.  Only that table reaches the
   driver and the tasks.
4. Every text sums the counts of its links, and its documents get the sums.

A space is put before each text, as B does itself.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearfield.llm.words import slices
from nearfield.operators.components import HOT_SHARE, SPLIT_ROWS, join_split
from nearfield.session import Scratch

# How byte-level vocabularies cut a text before they merge bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder fails on runs of white space of a million characters.
_LONG_GAP = re.compile(r"(?<!\s)\s{100000}")
_MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others for characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


@dataclass
class Vocabulary:
    """The bytes and lengths of every token id, and the ids' decimal digits."""

    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.size = np.array([len(t) for t in self.tokens], dtype=np.int64)
        # Digits end before the last column, which is left for a separator.
        self.digits = np.array([list(f"{k:>7} ".replace(" ", "\0").encode()) for k in range(len(self.tokens))],
                               dtype=np.uint8)


class Tokenizers:
    """Both tokenizers and the table of the pairs that they can link."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        model, alphabet = json.loads(byte_level), _byte_alphabet()
        special = {t["id"] for t in model["added_tokens"]}
        ids = model["model"]["vocab"]
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["model"]["merges"]]
        if any(ids[m] != 256 + k for k, m in enumerate(merges)):
            raise ValueError("the byte-level vocabulary must number its tokens in the order of its merges")
        known = {k: bytes(alphabet[c] for c in token) for token, k in ids.items() if k not in special}
        self.fast = tiktoken.Encoding("byte level", pat_str=_PATTERN, special_tokens={},
                                      mergeable_ranks={t: k for k, t in known.items()})
        self.slow = Tokenizer.from_str(byte_level)
        self.slow.encode_special_tokens = True
        self.a = Vocabulary([known.get(k, b"") for k in range(max(known) + 1)])

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        marks = [self.pieces.is_control(k) or self.pieces.is_unknown(k) for k in range(self.pieces.get_piece_size())]
        self.b = Vocabulary([
            b"" if mark else bytes([int(self.pieces.id_to_piece(k)[3:5], 16)]) if self.pieces.is_byte(k)
            else self.pieces.id_to_piece(k).replace("▁", " ").encode() for k, mark in enumerate(marks)])
        # A byte may have two ids in B: the piece of that character and that of the byte.
        self.is_byte = np.array([self.pieces.is_byte(k) for k in range(len(marks))], dtype=np.int64)
        self.start_a = np.cumsum(2 * self.a.size) - 2 * self.a.size
        self.start_b = int(2 * self.a.size.sum()) + np.cumsum(self.b.size) - self.b.size
        self.slots = int(self.start_b[-1] + self.b.size[-1])

    def encode(self, texts: list[str]) -> tuple[list, list]:
        spaced = [" " + t for t in texts]
        first = [self.slow.encode(t, add_special_tokens=False).ids if len(t) > 100_000 and _LONG_GAP.search(t)
                 else self.fast.encode_ordinary(t) for t in spaced]
        return first, self.pieces.encode(texts, num_threads=1)

    def slot(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slots of pairs that end together: found by the longer token and the shorter one's length."""
        size_a, size_b = self.a.size[a], self.b.size[b]
        return np.where(size_b <= size_a, self.start_a[a] + 2 * (size_b - 1) + self.is_byte[b],
                        self.start_b[b] + size_a - 1)


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    """A worker keeps its tokenizers from one task to the next."""
    return Tokenizers(byte_level, pieces)


@dataclass
class Aligned:
    """The aligned tokens of some texts, joined: ``a`` and ``b`` are ids, ``last_a`` and ``last_b``
    say where a group ends, and text ``t`` owns the tokens from ``cut_a[t]`` and ``cut_b[t]`` on."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray


def align(both: Tokenizers, texts: list[str]) -> Aligned:
    """The alignment of ``texts``; those that either tokenizer writes in other bytes have no tokens."""
    first, second = both.encode(texts)
    spelled = [(" " + t).encode() for t in texts]
    kept = [b"".join(map(both.a.tokens.__getitem__, x)) == s and b"".join(map(both.b.tokens.__getitem__, y)) == s
            for s, x, y in zip(spelled, first, second)]

    def joined(lists: list) -> tuple[np.ndarray, np.ndarray]:
        arrays = [np.array(x if keep else [], np.int32) for x, keep in zip(lists, kept)]
        return np.concatenate([np.zeros(0, np.int32), *arrays]), np.cumsum([0, *map(len, arrays)])

    (a, cut_a), (b, cut_b) = joined(first), joined(second)
    end_a, end_b = np.cumsum(both.a.size[a]), np.cumsum(both.b.size[b])
    ends = np.zeros((2, (int(end_a[-1]) if len(end_a) else 0) + 1), dtype=bool)
    ends[0, end_a] = ends[1, end_b] = True
    return Aligned(a, b, ends[1, end_a], ends[0, end_b], cut_a, cut_b)


def written_groups(both: Tokenizers, x: Aligned) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2``: the ids of A, then those of B."""
    from_a = np.append(0, np.flatnonzero(x.last_a) + 1)
    from_b = np.append(0, np.flatnonzero(x.last_b) + 1)
    out = np.zeros((len(x.a) + len(x.b), both.a.digits.shape[1]), dtype=np.uint8)
    for ids, digits, last, place, close in (
            (x.a, both.a.digits, x.last_a, from_b[np.cumsum(x.last_a) - x.last_a], b"|"),
            (x.b, both.b.digits, x.last_b, from_a[np.cumsum(x.last_b) - x.last_b + 1], b";")):
        rows = np.arange(len(ids)) + place
        out[rows] = digits[ids]
        out[rows, -1] = np.where(last, close[0], ord(","))
    used = out != 0
    cuts = np.append(0, np.cumsum(used.sum(axis=1)))[x.cut_a + x.cut_b]
    text = out[used].tobytes()
    return [text[lo: max(lo, hi - 1)] for lo, hi in zip(cuts[:-1], cuts[1:])]


def _align_batches(byte_level: str, pieces: bytes):
    """Per distinct text its key, sizes, groups' hash and links, as slots of the pair table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(byte_level, pieces)
        for batch in batches:
            for part in slices(batch):
                x = align(both, part.column("text").to_pylist())
                links = both.slot(x.a[x.last_a], x.b[x.last_b]).astype(np.int32)
                ends = np.append(0, np.cumsum(x.last_a))[x.cut_a]
                hashes = [hashlib.sha256(g).hexdigest() if g else "" for g in written_groups(both, x)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("rows"), pa.array(np.diff(x.cut_a), pa.int64()),
                     pa.array(np.diff(x.cut_b), pa.int64()), pa.array(np.diff(ends), pa.int64()),
                     pa.array(hashes, pa.string()),
                     pa.array([links[lo:hi].tobytes() for lo, hi in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["key", "rows", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return run


def _count_links(slots: int):
    """The counts of one task's links, each as often as its text has copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(slots, dtype=np.int64)
        for batch in batches:
            for links, copies in zip(batch.column("links"), batch.column("rows").to_numpy()):
                found = np.frombuffer(links.as_buffer(), dtype=np.int32)
                if len(found) * 20 > slots:
                    totals += np.bincount(found, minlength=slots) * copies
                else:
                    np.add.at(totals, found, copies)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used])], ["slot", "count"])

    return run


def _sum_links(counts: np.ndarray, best: np.ndarray):
    """``n_links``, ``n_best`` and ``count_sum`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in batch.column("links")]
            sums = [[len(x) for x in lists], [int(best[x].sum()) for x in lists], [int(counts[x].sum()) for x in lists]]
            plain = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*plain.columns, *[pa.array(s, pa.int64()) for s in sums]],
                                             [*plain.schema.names, "n_links", "n_best", "count_sum"])

    return run


def pair_counts(both: Tokenizers, texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each slot's pair is linked, and whether that is the most for its token of B."""
    counts, best = np.zeros(both.slots, dtype=np.int64), np.zeros(both.slots, dtype=bool)
    told = (texts.select("rows", "links").mapInArrow(_count_links(both.slots), "slot int, count bigint")
            .groupBy("slot").agg(F.sum("count").alias("count")).toArrow())
    slot = told.column("slot").to_numpy()
    counts[slot] = told.column("count").to_numpy()
    token = piece_of(both, slot)
    most = np.zeros(len(both.b.tokens), dtype=np.int64)
    np.maximum.at(most, token, counts[slot])
    best[slot] = counts[slot] == most[token]
    return counts, best


def piece_of(both: Tokenizers, slot: np.ndarray) -> np.ndarray:
    """The ids of B in the given slots."""
    out = np.searchsorted(both.start_b, slot, side="right") - 1
    inside = np.flatnonzero(slot < both.start_b[0])
    by_bytes = {(t, int(k)): i for i, (t, k) in enumerate(zip(both.b.tokens, both.is_byte)) if t}
    # Of tokens with no bytes and the next one, which start together, the last is meant.
    longer = np.searchsorted(both.start_a, slot[inside], side="right") - 1
    place = slot[inside] - both.start_a[longer]
    out[inside] = [by_bytes[both.a.tokens[a][len(both.a.tokens[a]) - p // 2 - 1:], p % 2]
                   for a, p in zip(longer.tolist(), place.tolist())]
    return out


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``<id_col>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row.

    ``n_a`` and ``n_b`` count tokens.  ``count_sum`` adds up how often the pairs of the
    document's links are linked in the corpus; ``n_best`` counts the links whose pair is, ties
    included, the commonest of its token of B.  ``groups_sha256`` hashes the groups.

    ``byte_level_path`` is a ``tokenizers`` file, ``pieces_path`` a ``sentencepiece`` model; both
    are read here and sent to the tasks.  Special tokens in a text are plain text.  Null and
    empty texts, and texts that a tokenizer does not write back in the same bytes, have no
    tokens: zeros and an empty ``groups_sha256``.  Repeated rows and ids each get their row.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    with open(byte_level_path, encoding="utf-8") as one, open(pieces_path, "rb") as two:
        files = one.read(), two.read()
    both = _tokenizers(*files)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    has_text = F.coalesce(F.length("text") > 0, F.lit(False))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = scratch.keep(
        rows.filter(has_text).groupBy("text").agg(F.count(F.lit(1)).alias("rows")).select(key, "rows", "text")
        .mapInArrow(_align_batches(*files), "key binary, rows bigint, n_a bigint, n_b bigint, n_groups bigint, "
                                            "groups_sha256 string, links binary"))
    measured = scratch.keep(texts.mapInArrow(
        _sum_links(*pair_counts(both, texts)),
        "key binary, rows bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, n_links bigint, "
        "n_best bigint, count_sum bigint"))
    keyed = rows.filter(has_text).select("id", key)
    zeros = [F.lit(0).cast("bigint").alias(c) for c in _MEASURES]
    limit = max(SPLIT_ROWS, measured.count() // HOT_SHARE)
    told = join_split(keyed, measured, "key", limit).select("id", *_MEASURES, "groups_sha256")
    without = rows.filter(~has_text).select("id", *zeros, F.lit("").alias("groups_sha256"))
    return told.unionByName(without).withColumnRenamed("id", id_col)
