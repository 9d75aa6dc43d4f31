"""Hashed counts over a whole corpus, kept in a histogram of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CELLS = 4096


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = np.frombuffer(counts.as_buffer(), dtype=np.int64)
            totals[part] = totals[part] + found if part in totals else found
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()),
                                      pa.array([v.tobytes() for v in totals.values()], pa.binary())],
                                     ["part", "counts"])


def hashed_counts(docs: DataFrame, bins_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  size: int) -> np.ndarray:
    """How often each of ``size`` bins occurs in all rows of ``docs``.

    ``bins_of`` turns a batch into arrays of bin numbers.  Each task adds up its own rows,
    the partial histograms are summed by ranges of bins, and only the ``size`` totals
    reach the caller, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // _CELLS) * _CELLS, dtype=np.int64)
        for batch in batches:
            for bins in bins_of(batch):
                total += np.bincount(bins, minlength=len(total))
        ranges = total.reshape(-1, _CELLS)
        full = np.flatnonzero(ranges.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()),
                                          pa.array([ranges[k].tobytes() for k in full], pa.binary())],
                                         ["part", "counts"])

    schema = "part bigint, counts binary"
    summed = docs.mapInArrow(count, schema).repartition("part").mapInArrow(_add_up, schema)
    out = np.zeros(-(-size // _CELLS) * _CELLS, dtype=np.int64)
    for row in summed.collect():
        out[row.part * _CELLS: (row.part + 1) * _CELLS] = np.frombuffer(row.counts, dtype=np.int64)
    return out[:size]
