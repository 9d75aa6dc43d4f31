"""Column expressions for positions, cells and distances.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearfield.config import LegacyGrid

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a finite double; false for null, NaN and both infinities.

    Spark orders NaN above +Infinity, so the two bounds also reject NaN, and a
    null compares to null, which a filter treats as false.
    """
    return (c > F.lit(-_INF)) & (c < F.lit(_INF))


def finite_position(x: Column, y: Column) -> Column:
    return is_finite(x) & is_finite(y)


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in double precision: sqrt(dx*dx + dy*dy)."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


# Beyond this a legacy row number times the cells per row no longer fits 64 bits.
MAX_LEGACY_ROWS = 1e15
# Up to here cell edges are computed much more finely than the margins of the exact search.
MAX_FINE_POSITION = 1e9


def legacy_cell(x: Column, y: Column, grid: LegacyGrid) -> Column:
    """Legacy cell id: floor(x / w) + 1 + cells_per_row * floor(y / w).

    Null when either coordinate is null, NaN or infinite, or so large that the cell's id
    does not fit 64 bits.
    """
    w = F.lit(grid.cell_size)
    placed = finite_position(x, y) & (F.abs(x / w) < MAX_LEGACY_ROWS) & (F.abs(y / w) < MAX_LEGACY_ROWS)
    # Outside the range the arithmetic gets zeros, as Spark may evaluate it for every row.
    column, row = [F.floor(F.when(placed, v / w).otherwise(0.0)) for v in (x, y)]
    return F.when(placed, (column + F.lit(1) + F.lit(grid.cells_per_row) * row).cast("bigint"))


def exact_width(radius: float) -> float:
    """Cell width of the exact search: just over the radius, so a contact never
    lies more than one cell away on either axis."""
    return radius * (1.0 + 1e-9)


def cell_index(v: Column, width: float) -> Column:
    """The cell of a coordinate.  Coordinates beyond 2**61 cells share the outermost one, which
    keeps the neighbours' numbers within 64 bits."""
    most = float(1 << 61)
    return F.floor(F.greatest(F.least(v / F.lit(width), F.lit(most)), F.lit(-most))).cast("bigint")


def exact_cell_index(v: Column, radius: float) -> Column:
    return cell_index(v, exact_width(radius))


def gap_to_interval(v: Column, index: Column, width: float) -> Column:
    """Distance from ``v`` to the interval [index * width, (index + 1) * width); 0 for positions
    so large that the interval's edges are rounded."""
    lo = index.cast("double") * F.lit(width)
    hi = (index + 1).cast("double") * F.lit(width)
    return F.when(F.abs(v) > MAX_FINE_POSITION, 0.0).otherwise(F.greatest(F.lit(0.0), lo - v, v - hi))
