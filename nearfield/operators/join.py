"""Distance joins between people and sources, keyed by grid cells.

Spark has no spatial join: a bare ``distance < r`` condition has no equality key
and would plan a nested-loop join.  Here both sides get cell keys, so the join is an
equi-join on the cell with the distance test as its residual condition:

* a person gets the key of the one cell it sits in;
* a source is copied into every cell it must search (its own and the neighbours).

Each (source copy, person) pair therefore meets exactly once.  Two searches are
offered.  :func:`legacy_search` reproduces the legacy 5-unit grid, including the
contacts it misses.  :func:`exact_search` uses cells just wider than the radius and
all neighbours that can hold a point within it, so it finds every contact at any
radius.

Scale measures built in:

* each side is shuffled once, by the cell keys, and the distance test is the
  join's residual condition, so no pair outside a shared cell is ever formed;
* crowded cells are split across tasks: by default adaptive execution splits
  skewed shuffle partitions at runtime; with a :class:`nearfield.config.SkewPolicy`
  a hot cell's people are dealt into ``a`` slices and its source copies into ``b``
  slices, each of the ``a * b`` slice pairs is joined by its own task, and
  identical rows are merged and carried as weights (``pw``, ``sw``).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.config import LEGACY_GRID, RADIUS, LegacyGrid, SkewPolicy
from nearfield.functions.geometry import (
    distance,
    exact_cell_index,
    exact_width,
    finite_position,
    gap_to_interval,
    legacy_cell,
)
from nearfield.operators.grid import NEIGHBOUR_OFFSETS
from nearfield.session import Scratch, broadcast_if_small


@dataclass(frozen=True)
class Search:
    """How the two sides are keyed: ``person_keys`` for a person's cell and
    ``copies`` to expand sources (columns ``sx, sy``) into the cells they search."""

    keys: tuple[str, ...]
    person_keys: Callable[[Column, Column], list[Column]]
    copies: Callable[[DataFrame], DataFrame]
    label: str


def legacy_search(grid: LegacyGrid = LEGACY_GRID) -> Search:
    """The legacy one-ring search on ``grid``: 5-unit cells with low-edge clipping."""
    w = grid.cell_size

    def person_keys(x: Column, y: Column) -> list[Column]:
        return [legacy_cell(x, y, grid)]

    def copies(src: DataFrame) -> DataFrame:
        sx, sy = F.col("sx"), F.col("sy")
        offsets = F.array(*[F.struct(F.lit(a * w).alias("dx"), F.lit(b * w).alias("dy"))
                            for a, b in NEIGHBOUR_OFFSETS])
        out = src.withColumn("_o", F.explode(offsets)).filter(
            ((F.col("_o.dx") >= 0) | (sx >= F.lit(w))) & ((F.col("_o.dy") >= 0) | (sy >= F.lit(w))))
        return out.withColumn("k0", legacy_cell(sx + F.col("_o.dx"), sy + F.col("_o.dy"),
                                                grid)).drop("_o").filter("k0 is not null")

    return Search(("k0",), person_keys, copies, "legacy")


def exact_search(radius: float = RADIUS) -> Search:
    """A search that finds every pair closer than ``radius``.

    Cells are a hair wider than the radius, so a contact lies in the source's cell or
    one of its eight neighbours; neighbours whose nearest edge is already farther than
    the radius are skipped (about one in ten), with a small margin for rounding.
    """
    w = exact_width(radius)
    reach = radius * (1.0 + 1e-6)

    def person_keys(x: Column, y: Column) -> list[Column]:
        return [exact_cell_index(x, radius), exact_cell_index(y, radius)]

    def copies(src: DataFrame) -> DataFrame:
        sx, sy = F.col("sx"), F.col("sy")
        offsets = F.array(*[F.struct(F.lit(a).alias("i"), F.lit(b).alias("j")) for a, b in NEIGHBOUR_OFFSETS])
        out = (src.withColumn("_cx", exact_cell_index(sx, radius))
               .withColumn("_cy", exact_cell_index(sy, radius))
               .withColumn("_o", F.explode(offsets))
               .withColumn("k0", F.col("_cx") + F.col("_o.i"))
               .withColumn("k1", F.col("_cy") + F.col("_o.j")))
        gx = gap_to_interval(sx, F.col("k0"), w)
        gy = gap_to_interval(sy, F.col("k1"), w)
        return out.filter(gx * gx + gy * gy < F.lit(reach * reach)).drop("_cx", "_cy", "_o")

    return Search(("k0", "k1"), person_keys, copies, "exact")


def search_for(radius: float, grid: LegacyGrid | None) -> Search:
    """``legacy_search(grid)`` when a grid is given, else ``exact_search(radius)``."""
    return legacy_search(grid) if grid is not None else exact_search(radius)


def _people_keyed(people: DataFrame, search: Search, people_cols: tuple[str, ...]) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    keys = search.person_keys(x, y)
    return people.filter(finite_position(x, y)).select(
        *[k.alias(name) for k, name in zip(keys, search.keys)],
        *people_cols, x.alias("px"), y.alias("py"))


def finite_sources(sources: DataFrame, source_cols: tuple[str, ...] = ()) -> DataFrame:
    """Source rows with a finite position, as ``source_id, sx, sy`` and extra columns."""
    x, y = F.col("x"), F.col("y")
    return sources.filter(finite_position(x, y)).select(
        F.col("pid").alias("source_id"), x.alias("sx"), y.alias("sy"), *source_cols)


def slice_plan(people_keyed: DataFrame, copies: DataFrame, keys: tuple[str, ...], skew: SkewPolicy) -> DataFrame:
    """Cells to split, with ``a`` people slices and ``b`` source slices each, from exact
    counts of both sides."""
    rows = F.lit(float(skew.rows_per_task))
    counts = (people_keyed.select(*keys, F.lit(1).alias("p"), F.lit(0).alias("c"))
              .unionByName(copies.select(*keys, F.lit(0).alias("p"), F.lit(1).alias("c")))
              .groupBy(*keys).agg(F.sum("p").alias("p"), F.sum("c").alias("c")))
    b = F.greatest(F.lit(1), F.ceil(F.col("c") / rows))
    by_pairs = F.ceil(F.col("p").cast("double") * F.col("c") / F.col("b") / F.lit(float(skew.pairs_per_task)))
    return (counts.withColumn("b", b.cast("int"))
            .withColumn("a", F.greatest(F.lit(1), F.ceil(F.col("p") / rows), F.least(F.col("p"), by_pairs))
                        .cast("int"))
            .filter((F.col("a") > 1) | (F.col("b") > 1)).select(*keys, "a", "b"))


def deal(df: DataFrame, plan: DataFrame | None, keys: tuple[str, ...], own: str, other: str,
          nonce_cols: list[str]) -> DataFrame:
    """Give each row its slice on its own side and replicate it to every slice of the
    other side.  Cells that are not in ``plan`` keep slice 0 on both sides."""
    if plan is None:
        return df.withColumn("si", F.lit(0)).withColumn("sj", F.lit(0))
    # ``own``/``other`` name the plan's slice counts for this side and the other.
    joined = df.join(plan, list(keys), "left")
    n_own = F.coalesce(F.col(own), F.lit(1))
    n_other = F.coalesce(F.col(other), F.lit(1))
    nonce = F.xxhash64(*[F.col(c) for c in nonce_cols], F.monotonically_increasing_id())
    mine = F.when(n_own > 1, F.pmod(nonce, n_own.cast("bigint")).cast("int")).otherwise(F.lit(0))
    theirs = F.explode(F.sequence(F.lit(0), n_other - 1))
    own_col, other_col = ("si", "sj") if own == "a" else ("sj", "si")
    return joined.withColumn(own_col, mine).withColumn(other_col, theirs).drop("a", "b")


@dataclass
class Sides:
    """Both sides keyed, ready to join: ``people`` has the join keys, the people
    columns and ``px, py, pw``; ``copies`` has the join keys, ``source_id, sx, sy,
    sw`` and the source columns.  ``pw`` and ``sw`` count the identical rows a row
    stands for; they are the literal 1 unless ``weighted``."""

    people: DataFrame
    copies: DataFrame
    join_keys: tuple[str, ...]
    search: Search
    weighted: bool = False


def prepare(people: DataFrame, sources: DataFrame, search: Search, *,
            people_cols: tuple[str, ...] = ("pid",), source_cols: tuple[str, ...] = (),
            skew: SkewPolicy | None = None) -> Sides:
    """Key people by their cell and copy sources into the cells they search.

    Without a skew policy the join keys are the cell keys alone: each side is
    shuffled once by them, and adaptive execution splits skewed partitions.  A
    join on the cell keys leaves its output partitioned by cell, so a later
    per-cell step needs no shuffle of its own.  With a policy, see
    :class:`nearfield.config.SkewPolicy`."""
    keys = search.keys
    p = _people_keyed(people, search, people_cols)
    c = search.copies(finite_sources(sources, source_cols))
    if skew is None:
        return Sides(p.withColumn("pw", F.lit(1).cast("bigint")), c.withColumn("sw", F.lit(1).cast("bigint")),
                     keys, search)
    plan = broadcast_if_small(Scratch(people.sparkSession, "slices").keep(slice_plan(p, c, keys, skew)))
    p = deal(p, plan, keys, "a", "b", ["px", "py"])
    c = deal(c, plan, keys, "b", "a", ["sx", "sy"])
    join_keys = (*keys, "si", "sj")
    # One shuffle per side, by the join key; identical rows merge in place after it
    # (a crowded cell is already split, so no task merges more than its slice) and
    # the join reuses the partitioning without another exchange.
    p = (p.repartition(*join_keys)
         .groupBy(*join_keys, *people_cols, "px", "py")
         .agg(F.count(F.lit(1)).alias("pw")))
    c = (c.repartition(*join_keys)
         .groupBy(*join_keys, "source_id", "sx", "sy", *source_cols)
         .agg(F.count(F.lit(1)).alias("sw")))
    return Sides(p, c, join_keys, search, weighted=True)


def _rename_copy_keys(sides: Sides) -> DataFrame:
    """The copies, ready to join.  Spark estimates their size from the source files, without the
    nine copies of each row, and would broadcast millions of them; so both sides are shuffled."""
    return sides.copies.select(*[F.col(k).alias(f"c_{k}") for k in sides.join_keys],
                               *[c for c in sides.copies.columns if c not in sides.join_keys]).hint("merge")


def _condition(sides: Sides, radius: float | None) -> Column:
    cond = None
    for k in sides.join_keys:
        term = F.col(k) == F.col(f"c_{k}")
        cond = term if cond is None else cond & term
    if radius is not None:
        cond = cond & (distance(F.col("px"), F.col("py"), F.col("sx"), F.col("sy")) < F.lit(radius))
    return cond


def join_pairs(sides: Sides, radius: float | None) -> DataFrame:
    """Weighted pairs: the people columns, ``source_id, sx, sy, sw``, source columns and
    ``dist``.  ``radius=None`` keeps every pair that shares a cell (candidates)."""
    c = _rename_copy_keys(sides)
    joined = sides.people.join(c, _condition(sides, radius), "inner")
    return joined.drop(*[f"c_{k}" for k in sides.join_keys]).withColumn(
        "dist", distance(F.col("px"), F.col("py"), F.col("sx"), F.col("sy")))


def join_semi(sides: Sides, radius: float) -> DataFrame:
    """People rows (weighted) with at least one source copy closer than ``radius``."""
    c = _rename_copy_keys(sides)
    return sides.people.join(c, _condition(sides, radius), "left_semi")


def explode_weights(df: DataFrame, weight: Column) -> DataFrame:
    """Repeat each row ``weight`` times, turning merged rows back into one row each."""
    return df.withColumn("_rep", F.explode(F.sequence(F.lit(1), weight.cast("bigint")))).drop("_rep")


def one_row_per_pair(sides: Sides, pairs: DataFrame) -> DataFrame:
    """Pairs of :func:`join_pairs` as one row per pair of input rows."""
    return explode_weights(pairs, F.col("pw") * F.col("sw")) if sides.weighted else pairs
