"""Gradient boosted trees over tables of small numbers, fitted by summing histograms.

Every level of a tree asks one question of all rows, so a tree is a short list of
questions and a table of values for their answers.  To choose a question, tasks add up
histograms of their rows; only these sums reach the caller, however many rows there are.
A table of a few thousand rows is quicker summed by the caller, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

_CUTS, _PRIOR = 24, 1.0
_CHUNK_ROWS = 1 << 14
# Tables of at most this many distinct rows are summed by the caller.
FEW_ROWS = _CHUNK_ROWS
# Slopes are rounded to one part in this many, so that sums are exact in any order.
_UNIT = 1 << 20


@dataclass
class Trees:
    """Questions ``row[feature] > cut`` of every tree, and the values of their joint answers."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """How likely each row's label is 1."""
        score = np.full(len(rows), self.start)
        for features, cuts, values in zip(self.features, self.cuts, self.values):
            score += values[_answers(rows, features, cuts)]
        return 1 / (1 + np.exp(-score))


def _answers(rows: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return ((rows[:, features] > cuts) << np.arange(len(cuts))).sum(axis=1)


def as_rows(packed: list[bytes]) -> np.ndarray:
    """Rows of one byte a feature as an array."""
    return np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(len(packed), -1)


def chunks(counts: DataFrame) -> RDD:
    """``row, wrong, right`` as pairs of arrays: rows, and how often each has label 0 and 1."""

    def pack(part: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while some := list(islice(part, _CHUNK_ROWS)):
            yield as_rows([r.row for r in some]), np.array([[r.wrong for r in some], [r.right for r in some]])

    # Few tasks, as each sends its sums to the caller.
    tasks = 1 + counts.count() // (8 * _CHUNK_ROWS)
    return counts.select("row", "wrong", "right").coalesce(tasks).rdd.mapPartitions(pack)


def total(parts: RDD | list, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | int:
    """The sum of ``measure(rows, times)`` over all chunks; 0 if there are none."""

    def add_up(part: Iterable) -> list:
        return [sum(measure(*chunk) for chunk in part)]

    return sum(add_up(parts) if isinstance(parts, list) else parts.mapPartitions(add_up).collect())


def _values_seen(rows: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each feature has each value, by label."""
    return np.stack([[np.bincount(column, t, minlength=256) for column in rows.T] for t in times])


def _slopes(model: Trees, features: np.ndarray, cuts: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Slope and bend of the log loss by answers so far, feature and its value."""

    def measure(rows: np.ndarray, times: np.ndarray) -> np.ndarray:
        chance, n, width = model.probability(rows), times.sum(axis=0), rows.shape[1]
        cells = ((_answers(rows, features, cuts)[:, None] * width + np.arange(width)) * _CUTS + rows).ravel()
        return np.stack([np.bincount(cells, np.repeat(np.rint(w * _UNIT), width), minlength=(width * _CUTS) << len(cuts))
                         for w in (times[1] - n * chance, n * chance * (1 - chance))]).reshape(2, -1, width, _CUTS)

    return measure


def fit(counts: DataFrame, trees: int = 60, depth: int = 4, rate: float = 0.3) -> Trees | None:
    """Trees that lower the log loss step by step, or none unless both labels occur.

    ``counts`` has distinct rows of one byte a feature in ``row``, and in ``wrong`` and
    ``right`` how often each has label 0 and 1.
    """
    raw, few = chunks(counts), counts.count() <= FEW_ROWS
    seen = total(raw, _values_seen)
    wrong, right = seen[:, 0].sum(axis=1) if np.ndim(seen) else (0, 0)
    if not wrong or not right:
        return None
    steps = np.floor(np.linspace(0, 1, _CUTS) * (wrong + right - 1))
    cuts = [np.unique(np.searchsorted(reach, steps, side="right")) for reach in seen.sum(axis=0).cumsum(axis=1)]
    # While fitting, a value stands for its place among the cuts.
    places = np.stack([np.searchsorted(c, np.arange(256)) for c in cuts]).astype(np.uint8)
    parts = raw.map(lambda chunk: (places[np.arange(len(places)), chunk[0]], chunk[1]))
    parts = parts.collect() if few else parts.persist(StorageLevel.MEMORY_AND_DISK)
    none = np.zeros((0, depth), dtype=np.int64)
    share = (right + 1) / (wrong + right + 2)
    model = Trees(float(np.log(share / (1 - share))), none, none, np.zeros((0, 1 << depth)))
    for _ in range(trees):
        asked = np.zeros((2, 0), dtype=np.int64)
        for _ in range(depth):
            sums = total(parts, _slopes(model, *asked)) / _UNIT
            up = sums.cumsum(axis=3)
            down = up[..., -1:] - up
            gain = (up[0] ** 2 / (up[1] + _PRIOR) + down[0] ** 2 / (down[1] + _PRIOR)).sum(axis=0)
            _, k, cut = max((float(g.max()), k, int(g.argmax())) for k, g in enumerate(gain))
            asked = np.append(asked, [[k], [cut]], axis=1)
        slope, bend = np.concatenate([up[:, :, k, cut], down[:, :, k, cut]], axis=1)
        model = Trees(model.start, np.vstack([model.features, asked[0]]), np.vstack([model.cuts, asked[1]]),
                      np.vstack([model.values, rate * slope / (bend + _PRIOR)]))
    if not few:
        parts.unpersist()
    model.cuts = np.array([[cuts[k][cut] for k, cut in zip(*tree)] for tree in zip(model.features, model.cuts)])
    return model
