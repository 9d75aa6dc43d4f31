"""Grid definitions, the contact radius and the skew policy shared by all operators."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Contact radius of the legacy jobs, in planar units; a distance of exactly 6 is no contact.
RADIUS = 6.0


@dataclass(frozen=True)
class LegacyGrid:
    """The legacy row-major grid: square cells of ``cell_size`` units, numbered from 1.

    ``extent`` only fixes how many cells make one row (2000 for 5-unit cells over
    10000 units); points at or beyond it spill into the next row's ids.
    """

    cell_size: float = 5.0
    extent: float = 10000.0

    @property
    def cells_per_row(self) -> int:
        return int(math.ceil(self.extent / self.cell_size))


# The grid of the legacy jobs: 5-unit cells, 10000 units per row.
LEGACY_GRID = LegacyGrid()


@dataclass(frozen=True)
class SkewPolicy:
    """Explicit splitting of crowded cells in the distance join.

    Without a policy (``skew=None``, the default) both sides are keyed and shuffled
    once by cell and joined; adaptive execution measures the shuffled partitions and
    splits any skewed one at runtime (``spark.sql.adaptive.skewJoin.enabled``),
    which costs nothing when no cell is crowded.

    With a policy, the work of every cell is counted before the join: a cell with more
    than ``rows_per_task`` people rows or source copies, or more than ``pairs_per_task``
    pairs of them, is split into slices of either side.  Every people slice meets every
    source slice of the cell in a task of its own, and identical rows are merged into
    weights after the shuffle.  Counting is one more pass over the two coordinate
    columns.  Adaptive execution measures bytes only, so use a policy where small cells
    hold very many pairs, or where adaptive execution is off.
    """

    rows_per_task: int = 200_000
    pairs_per_task: int = 2_000_000_000


# The explicit policy for inputs with very crowded cells, and for the static side
# of streams, which is planned once and then reused by every micro-batch.
HOT_CELLS = SkewPolicy()
