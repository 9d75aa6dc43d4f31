"""Audits of the legacy grid against the exact search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.config import LEGACY_GRID, RADIUS, LegacyGrid, SkewPolicy
from nearfield.operators.grid import NEIGHBOUR_OFFSETS
from nearfield.operators.join import exact_search, join_pairs, one_row_per_pair, prepare


def legacy_reach(px: Column, py: Column, sx: Column, sy: Column, grid: LegacyGrid = LEGACY_GRID) -> Column:
    """True when the legacy search from source (sx, sy) reaches the cell of (px, py).

    Meant for pairs of finite positions, as exact contacts are, so the cell ids
    need no guard against null, NaN or infinite coordinates."""
    w = grid.cell_size
    target = _cell_of_finite(px, py, grid)
    reached = F.lit(False)
    for a, b in NEIGHBOUR_OFFSETS:
        hit = _cell_of_finite(sx + F.lit(a * w), sy + F.lit(b * w), grid) == target
        if a < 0:
            hit = hit & (sx >= F.lit(w))
        if b < 0:
            hit = hit & (sy >= F.lit(w))
        reached = reached | hit
    return reached


def _cell_of_finite(x: Column, y: Column, grid: LegacyGrid) -> Column:
    w = F.lit(grid.cell_size)
    return F.floor(x / w) + F.lit(1) + F.lit(grid.cells_per_row) * F.floor(y / w)


def _exact_pairs(people: DataFrame, sources: DataFrame, radius: float, grid: LegacyGrid,
                 skew: SkewPolicy | None, one_row_each: bool = False) -> DataFrame:
    sides = prepare(people, sources, exact_search(radius), skew=skew)
    pairs = join_pairs(sides, radius)
    if one_row_each:
        pairs = one_row_per_pair(sides, pairs)
    return pairs.withColumn("grid_found", legacy_reach(F.col("px"), F.col("py"), F.col("sx"), F.col("sy"), grid))


def grid_missed_contacts(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                         grid: LegacyGrid = LEGACY_GRID, skew: SkewPolicy | None = None) -> DataFrame:
    """``source_id, pid, dist, source_x, source_y, x, y``: exact contacts the legacy
    search never compares (one row per pair of rows)."""
    missed = _exact_pairs(people, sources, radius, grid, skew, one_row_each=True).filter(~F.col("grid_found"))
    return missed.select(
        "source_id", "pid", "dist", F.col("sx").alias("source_x"), F.col("sy").alias("source_y"),
        F.col("px").alias("x"), F.col("py").alias("y"))


def grid_loss_summary(people: DataFrame, sources: DataFrame, radius: float = RADIUS, grid: LegacyGrid = LEGACY_GRID,
                      skew: SkewPolicy | None = None) -> DataFrame:
    """One row: ``exact_pairs, grid_pairs, missed_pairs, exact_at_risk, grid_at_risk``.

    One exact join serves both searches: each exact pair is marked with whether the
    legacy search reaches it, then everything is summed per person and once more
    globally."""
    pairs = _exact_pairs(people, sources, radius, grid, skew)
    n = F.col("pw") * F.col("sw")
    per_person = pairs.groupBy("pid").agg(
        F.sum(n).alias("e"), F.sum(F.when(F.col("grid_found"), n).otherwise(F.lit(0))).alias("g"))
    totals = per_person.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("exact_pairs"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("grid_pairs"),
        F.count(F.lit(1)).alias("exact_at_risk"),
        F.count_if(F.col("g") > 0).alias("grid_at_risk"))
    return totals.select("exact_pairs", "grid_pairs",
                         (F.col("exact_pairs") - F.col("grid_pairs")).alias("missed_pairs"),
                         "exact_at_risk", "grid_at_risk")
