"""Pairs of rows for array operations inside a task, taken a bounded number at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAIRS = 2_000_000


def pairs_in_ranges(lo: np.ndarray, hi: np.ndarray, at_once: int = PAIRS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``k, j`` for every ``j`` with ``lo[k] <= j < hi[k]``: about ``at_once`` pairs at a time, and
    all of one ``k`` together."""
    ends = np.cumsum(hi - lo)
    start = done = 0
    while start < len(lo):
        end = max(start + 1, int(np.searchsorted(ends, done + at_once, side="right")))
        sizes = hi[start:end] - lo[start:end]
        k = np.repeat(np.arange(start, end), sizes)
        yield k, np.arange(len(k)) + np.repeat(lo[start:end] - (ends[start:end] - sizes - done), sizes)
        start, done = end, int(ends[end - 1])
