"""The legacy grid: cell ids for people, search copies for sources, and per-cell views.

People sit in one cell each.  A source is copied into its own cell and the eight
around it, found by shifting the source's coordinates by one cell width; like the
legacy search, a source with x < w never looks left and one with y < w never looks
down.  Rows whose position is null, NaN or infinite sit in no cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.config import LEGACY_GRID, LegacyGrid
from nearfield.functions.geometry import finite_position, legacy_cell

# The nine offsets of a source's search, in cell widths, as (column shift, row shift).
NEIGHBOUR_OFFSETS = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]


def assign_cells(people: DataFrame, grid: LegacyGrid = LEGACY_GRID) -> DataFrame:
    """``pid, x, y, cell`` for every people row; cell is null for a non-finite position."""
    return people.select("pid", "x", "y", legacy_cell(F.col("x"), F.col("y"), grid).alias("cell"))


def _offsets(grid: LegacyGrid) -> Column:
    w = grid.cell_size
    return F.array(*[F.struct(F.lit(a * w).alias("dx"), F.lit(b * w).alias("dy")) for a, b in NEIGHBOUR_OFFSETS])


def expand_cells(sources: DataFrame, grid: LegacyGrid = LEGACY_GRID, extra: tuple[str, ...] = ()) -> DataFrame:
    """``pid, x, y, cell``: one row per cell a source row searches (9, 6 or 4 of them).

    The shifted point is rounded to a double before its cell is taken, as in the
    legacy search; a source whose position is not finite, or too large for a cell number, gives no rows.
    """
    w = grid.cell_size
    x, y = F.col("x"), F.col("y")
    shifted = (
        sources.filter(finite_position(x, y))
        .select("pid", "x", "y", *extra, F.explode(_offsets(grid)).alias("o"))
        .filter(((F.col("o.dx") >= 0) | (x >= F.lit(w))) & ((F.col("o.dy") >= 0) | (y >= F.lit(w))))
    )
    cell = legacy_cell(x + F.col("o.dx"), y + F.col("o.dy"), grid)
    return shifted.select("pid", "x", "y", *extra, cell.alias("cell")).filter("cell is not null")


def tagged_union(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID) -> DataFrame:
    """People rows (``is_source`` false) stacked on source copies (true): ``cell, is_source, pid, x, y``."""
    p = assign_cells(people, grid).select("cell", F.lit(False).alias("is_source"), "pid", "x", "y")
    s = expand_cells(sources, grid).select("cell", F.lit(True).alias("is_source"), "pid", "x", "y")
    return p.unionByName(s)


def _placed(people: DataFrame, sources: DataFrame, grid: LegacyGrid) -> DataFrame:
    return tagged_union(people, sources, grid).filter(F.col("cell").isNotNull())


def cell_members(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID) -> DataFrame:
    """``cell, people, sources``: each role's ``(pid, x, y)`` in a cell, sorted, empty when absent.

    This is the one view that gathers a whole cell into one row, so its size per
    row grows with the most crowded cell; the joins never build on it.
    """
    member = F.struct("pid", "x", "y")
    return _placed(people, sources, grid).groupBy("cell").agg(
        F.sort_array(F.collect_list(F.when(~F.col("is_source"), member))).alias("people"),
        F.sort_array(F.collect_list(F.when(F.col("is_source"), member))).alias("sources"),
    )


def cell_load(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID) -> DataFrame:
    """``cell, people, source_copies, pairs``: how much distance work each cell holds."""
    counts = _placed(people, sources, grid).groupBy("cell").agg(
        F.count_if(~F.col("is_source")).alias("people"),
        F.count_if(F.col("is_source")).alias("source_copies"),
    )
    return counts.withColumn("pairs", F.col("people") * F.col("source_copies"))


def shared_cells(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID) -> DataFrame:
    """Distinct cells holding at least one people row and one source copy."""
    occupied = assign_cells(people, grid).filter(F.col("cell").isNotNull()).select("cell").distinct()
    searched = expand_cells(sources, grid).select("cell").distinct()
    return occupied.join(searched, "cell", "left_semi")
