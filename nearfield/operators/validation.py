"""Validation reports on the point tables: repeated ids, unusable and out-of-range positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.config import LEGACY_GRID, LegacyGrid
from nearfield.functions.geometry import finite_position


def repeated_ids(points: DataFrame) -> DataFrame:
    """``pid, rows, positions`` for ids on two or more rows.

    Positions are counted by grouping on (pid, x, y) first: Spark's grouping treats
    null as equal to null, NaN as equal to NaN and 0 as equal to -0, and the first
    step merges on the map side, so even one id on a third of the rows stays cheap."""
    per_position = points.groupBy("pid", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    return (per_position.groupBy("pid")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("positions"))
            .filter(F.col("rows") > 1))


def invalid_coordinates(people: DataFrame, sources: DataFrame) -> DataFrame:
    """``input, pid, x, y`` for rows whose x or y is null, NaN or infinite."""

    def bad(df: DataFrame, name: str) -> DataFrame:
        return df.filter(~F.coalesce(finite_position(F.col("x"), F.col("y")), F.lit(False))).select(
            F.lit(name).alias("input"), "pid", "x", "y")

    return bad(people, "people").unionByName(bad(sources, "infected"))


def out_of_extent_points(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID) -> DataFrame:
    """``input, pid, x, y, side`` for finite rows west of 0, south of 0 or at or beyond
    the grid's extent in x, where the legacy search clips or wraps cells."""
    x, y = F.col("x"), F.col("y")
    side = (F.when(x < 0, F.lit("west")).when(x >= F.lit(grid.extent), F.lit("east"))
            .when(y < 0, F.lit("south")))

    def outside(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(finite_position(x, y))
                .select(F.lit(name).alias("input"), "pid", "x", "y", side.alias("side"))
                .filter(F.col("side").isNotNull()))

    return outside(people, "people").unionByName(outside(sources, "infected"))
