"""Contact queries: who is at risk, and how many contacts each source has.

``grid=LEGACY_GRID`` reproduces the legacy one-ring search on 5-unit cells, misses
included; ``grid=None`` (the default where it is allowed) is the exact search.
Every function takes ``people`` and ``sources`` DataFrames with ``pid, x, y``.
Counts are of rows: repeated people rows and repeated source rows each add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.config import LEGACY_GRID, RADIUS, LegacyGrid, SkewPolicy
from nearfield.functions.geometry import finite_position
from nearfield.operators.join import (
    Search,
    join_pairs,
    join_semi,
    legacy_search,
    one_row_per_pair,
    prepare,
    search_for,
    finite_sources,
)


def candidate_pairs(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID,
                    skew: SkewPolicy | None = None) -> DataFrame:
    """``cell, source_id, pid, dist`` for every (source copy, people row) sharing a cell,
    at any distance.  Its size is people times copies per cell, so it is an audit
    view; the contact queries below never build it."""
    sides = prepare(people, sources, legacy_search(grid), skew=skew)
    return one_row_per_pair(sides, join_pairs(sides, None)).select(
        F.col("k0").alias("cell"), "source_id", "pid", "dist")


def distance_join(people: DataFrame, sources: DataFrame, radius: float = RADIUS, grid: LegacyGrid | None = None,
                  skew: SkewPolicy | None = None) -> DataFrame:
    """``source_id, pid, dist`` for every (source row, people row) closer than ``radius``.

    Repeated rows multiply pairs.  With a grid, only pairs its search reaches."""
    sides = prepare(people, sources, search_for(radius, grid), skew=skew)
    return one_row_per_pair(sides, join_pairs(sides, radius)).select("source_id", "pid", "dist")


def at_risk(people: DataFrame, sources: DataFrame, radius: float = RADIUS, grid: LegacyGrid | None = None,
            skew: SkewPolicy | None = None) -> DataFrame:
    """Distinct ``pid`` of people with at least one row closer than ``radius`` to a source."""
    sides = prepare(people, sources, search_for(radius, grid), skew=skew)
    return join_semi(sides, radius).select("pid").distinct()


def at_risk_per_cell(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID, radius: float = RADIUS,
                     skew: SkewPolicy | None = None) -> DataFrame:
    """``pid`` once per distinct (cell, pid) at risk in the legacy grid, as the legacy
    final at-risk job wrote them: an id recurs once per cell it is at risk in."""
    sides = prepare(people, sources, legacy_search(grid), skew=skew)
    return join_semi(sides, radius).select("k0", "pid").distinct().select("pid")


def _source_ids(sources: DataFrame) -> DataFrame:
    return sources.select(F.col("pid").alias("source_id"))


def with_zero_counts(ids: DataFrame, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Sum ``pw * sw`` of ``pairs`` per key, with 0 for every key of ``ids`` that has
    no pair.  One aggregation over both, partially merged on the map side, instead of
    an aggregation followed by an outer join."""
    zeros = ids.select(*keys, F.lit(0).cast("bigint").alias("_n"))
    hits = pairs.select(*keys, (F.col("pw") * F.col("sw")).cast("bigint").alias("_n"))
    return zeros.unionByName(hits).groupBy(*keys).agg(F.sum("_n").alias("contacts"))


def _pair_rows(people: DataFrame, sources: DataFrame, radius: float, grid: LegacyGrid | None,
               skew: SkewPolicy | None) -> DataFrame:
    sides = prepare(people, sources, search_for(radius, grid), people_cols=(), skew=skew)
    return join_pairs(sides, radius)


def contact_counts(people: DataFrame, sources: DataFrame, radius: float = RADIUS, grid: LegacyGrid | None = None,
                   skew: SkewPolicy | None = None) -> DataFrame:
    """``source_id, contacts`` for every distinct source id, zeros included.

    Counted over all rows with that id, people rows counted (not distinct ids)."""
    return with_zero_counts(_source_ids(sources), _pair_rows(people, sources, radius, grid, skew), ["source_id"])


def contact_counts_distinct_sources(people: DataFrame, sources: DataFrame, grid: LegacyGrid | None = LEGACY_GRID,
                                    radius: float = RADIUS, skew: SkewPolicy | None = None) -> DataFrame:
    """Contact counts after identical source rows (same pid, x, y) are merged into one,
    which is what the legacy final job reports when a source file lists rows twice."""
    return contact_counts(people, sources.dropDuplicates(["pid", "x", "y"]), radius, grid, skew)


def occupied_contact_counts(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID,
                            radius: float = RADIUS, skew: SkewPolicy | None = None) -> DataFrame:
    """``source_id, contacts`` only for ids whose searched cells hold at least one person.

    Which ids qualify is a semi join of source copies against occupied cells, so no
    pair is built just to find out that a cell is occupied."""
    search = legacy_search(grid)
    sides = prepare(people, sources, search, people_cols=(), skew=skew)
    occupied = sides.people.select(*search.keys).distinct()
    reached = (search.copies(finite_sources(sources))
               .join(occupied, list(search.keys), "left_semi")
               .select("source_id"))
    return with_zero_counts(reached, join_pairs(sides, radius), ["source_id"])


def cell_contact_counts(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID,
                        radius: float = RADIUS, skew: SkewPolicy | None = None) -> DataFrame:
    """``cell, source_id, contacts``: the legacy per-cell partial counts, zeros kept for
    every cell a source id searches."""
    search = legacy_search(grid)
    sides = prepare(people, sources, search, people_cols=(), skew=skew)
    pairs = join_pairs(sides, radius).withColumnRenamed("k0", "cell")
    searched = search.copies(finite_sources(sources)).select(F.col("k0").alias("cell"), "source_id")
    return with_zero_counts(searched, pairs, ["cell", "source_id"])


def legacy_last_row_contact_counts(people: DataFrame, sources: DataFrame, grid: LegacyGrid = LEGACY_GRID,
                                   radius: float = RADIUS, skew: SkewPolicy | None = None) -> DataFrame:
    """The legacy final count, bit for bit, when one source id has several rows.

    The legacy job reset a source id's counter at each of its rows inside a cell, so
    within one cell only the id's last row counted.  ``sources`` tells the rows' order in a
    column ``position`` (see ``read_infected_in_order``).  Per (cell, id) the last copy is
    kept, its contacts in that cell are counted, and the cells are summed; every id appears,
    0 if none.
    """
    ordered = sources.select("pid", "x", "y", F.col("position").alias("_pos"))
    search = legacy_search(grid)
    copies = search.copies(ordered.filter(finite_position(F.col("x"), F.col("y")))
                           .select(F.col("pid").alias("source_id"), F.col("x").alias("sx"),
                                   F.col("y").alias("sy"), "_pos"))
    last = (copies.groupBy("k0", "source_id")
            .agg(F.max_by(F.struct("sx", "sy"), F.col("_pos")).alias("_last"))
            .select("k0", "source_id", F.col("_last.sx").alias("x"), F.col("_last.sy").alias("y")))
    # Each winning copy searches exactly its own cell.
    single = _single_cell_search(search)
    sides = prepare(people, last.select(F.col("source_id").alias("pid"), "x", "y", F.col("k0").alias("_cell")),
                    single, people_cols=(), source_cols=("_cell",), skew=skew)
    return with_zero_counts(_source_ids(sources), join_pairs(sides, radius), ["source_id"])


def _single_cell_search(search: Search) -> Search:
    """A search where each source row already names the one cell it searches."""

    def copies(src: DataFrame) -> DataFrame:
        return src.withColumn("k0", F.col("_cell"))

    return Search(search.keys, search.person_keys, copies, "legacy-own-cell")
