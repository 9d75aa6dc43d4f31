"""Whole texts as arrays of hashed words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased.  Texts arrive in Arrow batches inside
Spark tasks; one call hashes all words of a batch with array operations, in pieces
of bounded memory however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# For runs of letters: bytes of characters outside ASCII count as letters.
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[65:91] = NO_LETTER[97:123] = NO_LETTER[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_STOP = np.zeros(256, dtype=bool)
_STOP[[ord("."), ord("?"), ord("!"), ord("\n")]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE_BYTES = 1 << 19
# Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20


@dataclass
class Words:
    """Words of ``n`` texts in order: word ``i`` is ``data[start[i]:end[i]]`` with hash
    ``code[i]``; text ``t`` owns words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def mix(codes: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit codes, so that any of their bits can be used."""
    x = codes.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_TABLE = _PowerTable()


def _hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span: a polynomial in the base, from differences of running sums."""
    out = np.empty(len(start), dtype=np.uint64)
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + _PIECE_BYTES, side="right")))
        origin, stop = int(start[lo]), int(end[hi - 1])
        up, down = _TABLE.upto(stop - origin + 1)
        sums = np.zeros(stop - origin + 1, dtype=np.uint64)
        np.cumsum((data[origin:stop].astype(np.uint64) + np.uint64(1)) * up[: stop - origin], out=sums[1:])
        a, b = start[lo:hi] - origin, end[lo:hi] - origin
        out[lo:hi] = (sums[b] - sums[a]) * down[a]
        lo = hi
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts joined, and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]: offsets[-1]] if raw is not None and len(raw) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def scan(texts: pa.Array, breaks: np.ndarray = _BREAK) -> Words:
    """All words of an array of texts; ``breaks`` marks the bytes that end a word."""
    if not len(texts):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(0, np.uint64), np.zeros(1, np.int64))
    data, offsets = text_bytes(texts)
    inside = ~breaks[data]
    edges = offsets[offsets < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    lowered = _LOWER[data]
    return Words(lowered, start, end, _hash_spans(lowered, start, end), np.searchsorted(start, offsets))


def sentence_of(words: Words) -> np.ndarray:
    """The number of each word's sentence, rising over all texts.  A sentence ends at a full
    stop, question or exclamation mark, line feed, or with its text."""
    if not len(words.start):
        return np.zeros(0, dtype=np.int64)
    stops = np.flatnonzero(_STOP[words.data])
    seen = np.searchsorted(stops, words.start)
    fresh = np.zeros(len(seen), dtype=bool)
    fresh[1:] = seen[1:] != seen[:-1]
    opening = words.first[:-1]
    fresh[opening[opening < len(seen)]] = True
    fresh[0] = False
    return np.cumsum(fresh)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """A batch cut into slices of about ``SLICE_BYTES`` of text, at least one row each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def sequence_codes(code: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` successive words (runs may cross texts; callers pick)."""
    if len(code) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(code) - n + 1, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + code[k: len(code) - n + 1 + k]
    return mix(total)


def shingle_sets(words: Words, n: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct ``n``-word shingles; a shorter text is one shingle, an
    empty one none."""
    runs = sequence_codes(words.code, n)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= n:
            found = np.sort(runs[a: b - n + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        elif b > a:
            out.append(sequence_codes(words.code[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
