"""Contact clusters: connected components of ids linked by closeness.

Two ids are linked when a row of one and a row of the other (people or sources)
lie closer than the radius.  Building every close pair would be quadratic in a
crowded place, so no step does:

* the plane is cut into tiles, and points just short of a tile are copied into it, so
  that every close pair shares a tile.  Each tile is clustered on its own
  (:func:`cluster_points`), which ties every id to the smallest one around it;
* most ids then hang on a single other one and need no more than its cluster.  Only the
  others, seen in several places or tiles, go through ``components.connected_components``.

Tiles with very many points, and those so far out that cell edges are rounded, are linked by
joins over all tasks instead (:func:`link_edges`):

* cells are ``radius / sqrt(2)`` wide (a hair less), so any two points in one cell
  are closer than the radius: every id in a cell is linked to the cell's smallest
  id, a star instead of a clique;
* beyond a billion units from the origin, where cell edges are rounded, only equal positions
  share a cell, and different ones are compared by the blocks that they reach;
* two cells up to two apart are linked when at least one point of the first has a
  point of the second within the radius, found with a semi join that stops at the
  first match per point; their smallest ids are then linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.config import RADIUS
from nearfield.functions.geometry import MAX_FINE_POSITION, cell_index, distance, finite_position, gap_to_interval
from nearfield.functions.ranges import pairs_in_ranges
from nearfield.operators.components import HOT_SHARE, SPLIT_ROWS, connected_components, join_split
from nearfield.operators.spacetime import SPACE, place, reach
from nearfield.session import Scratch, broadcast_if_small

# Forward neighbour offsets within two cells: every unordered pair of distinct
# cells is compared once.
FORWARD_OFFSETS = [(i, j) for i in range(-2, 3) for j in range(-2, 3) if (j > 0) or (j == 0 and i > 0)]

# A tile is this many radii wide.  One with more points than CROWDED is not left to a single task.
TILE_RADII = 50
CROWDED = 100_000
TILE = ("tx", "ty")
# Tiles are clustered together up to about this many points.
_POINTS = 100_000


def _cluster_cell(v: Column, width: float) -> Column:
    """The cell of a coordinate.  Far out, where cell edges are rounded, every position gets a
    cell of its own, so that only equal positions share one."""
    own = F.xxhash64(v).bitwiseOR(F.lit(1 << 61)).bitwiseAND(F.lit((1 << 62) - 1))
    return F.when(F.abs(v) > MAX_FINE_POSITION, own).otherwise(cell_index(v, width))


def _with_cells(pts: DataFrame, width: float) -> DataFrame:
    return (pts.select("pid", "x", "y",
                    _cluster_cell(F.col("x"), width).alias("cx"), _cluster_cell(F.col("y"), width).alias("cy"))
            .distinct())


def link_edges(points: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Undirected edges ``(u, v)``, u > v, between ids whose components must merge; ``points`` are
    ``pid, x, y`` with finite positions."""
    width = radius / math.sqrt(2.0) * (1.0 - 1e-9)
    # The distinct points feed four branches below; written once, they are scanned and
    # de-duplicated once, not four times.
    pts = Scratch(points.sparkSession, "cluster-points").keep(_with_cells(points, width))
    reps = pts.groupBy("cx", "cy").agg(F.min("pid").alias("rep"))
    members = pts.select("cx", "cy", "pid").distinct().join(reps, ["cx", "cy"]).filter(F.col("pid") != F.col("rep"))
    star_edges = members.select(F.col("pid").alias("u"), F.col("rep").alias("v"))

    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in FORWARD_OFFSETS])
    probes = (pts.select(F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("cx").alias("acx"),
                         F.col("cy").alias("acy"))
              .distinct()
              .withColumn("o", F.explode(offsets))
              .withColumn("tcx", F.col("acx") + F.col("o.i"))
              .withColumn("tcy", F.col("acy") + F.col("o.j")))
    gx = gap_to_interval(F.col("ax"), F.col("tcx"), width)
    gy = gap_to_interval(F.col("ay"), F.col("tcy"), width)
    probes = probes.filter(gx * gx + gy * gy < F.lit(radius * radius * (1.0 + 1e-6))).drop("o")
    targets = pts.select(F.col("cx").alias("bcx"), F.col("cy").alias("bcy"), F.col("x").alias("bx"),
                         F.col("y").alias("by")).distinct()
    cond = ((F.col("tcx") == F.col("bcx")) & (F.col("tcy") == F.col("bcy"))
            & (distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")) < F.lit(radius)))
    linked_cells = probes.join(targets, cond, "left_semi").select("acx", "acy", "tcx", "tcy").distinct()
    cell_edges = (linked_cells
                  .join(reps.select(F.col("cx").alias("acx"), F.col("cy").alias("acy"), F.col("rep").alias("ra")),
                        ["acx", "acy"])
                  .join(reps.select(F.col("cx").alias("tcx"), F.col("cy").alias("tcy"), F.col("rep").alias("rb")),
                        ["tcx", "tcy"])
                  .filter(F.col("ra") != F.col("rb"))
                  .select(F.greatest("ra", "rb").alias("u"), F.least("ra", "rb").alias("v")))
    return star_edges.unionByName(cell_edges).unionByName(_far_edges(pts, radius)).distinct()


def _far_edges(pts: DataFrame, radius: float) -> DataFrame:
    """Links between different positions of which one lies beyond the reach of fine cells."""
    x, y = F.col("x"), F.col("y")
    outside = pts.filter(F.greatest(F.abs(x), F.abs(y)) > MAX_FINE_POSITION - 2 * radius)
    spots = outside.groupBy("x", "y").agg(F.min("pid").alias("pid"))
    near = reach(spots, radius).select(F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("pid").alias("u"), *SPACE)
    return (place(spots, radius).join(near, list(SPACE))
            .filter((F.col("pid") != F.col("u")) & (distance(x, y, F.col("ax"), F.col("ay")) < F.lit(radius)))
            .select(F.greatest("pid", "u").alias("u"), F.least("pid", "u").alias("v")))


def _roots(size: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The smallest node that links ``u[k]`` to ``v[k]`` join to each of the nodes below ``size``."""
    root = np.arange(size)
    while len(u):
        low = np.minimum(root[u], root[v])
        np.minimum.at(root, root[u], low)
        np.minimum.at(root, root[v], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[u] != root[v]
        u, v = u[apart], v[apart]
    return root


def cluster_points(pid: np.ndarray, x: np.ndarray, y: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """``u, v``: every id that these points link to a smaller one, and the smallest one linked to it.

    Points of one cell are all close.  Two cells need one close pair between them."""
    ids, node = np.unique(pid, return_inverse=True)
    width = radius / math.sqrt(2.0) * (1.0 - 1e-6)
    cx, cy = [np.floor(c / width).astype(np.int64) for c in (x, y)]
    rows = int(cy.max() - cy.min()) + 5
    key = (cx - cx.min()) * rows + cy - cy.min()
    order = np.argsort(key, kind="stable")
    x, y, node = x[order], y[order], node[order]
    cells, first, place, held = np.unique(key[order], return_index=True, return_inverse=True, return_counts=True)
    u, v = [node], [node[first[place]]]
    for i, j in FORWARD_OFFSETS:
        beside = np.minimum(np.searchsorted(cells, cells + i * rows + j), len(cells) - 1)
        some = np.flatnonzero((cells[beside] == cells + i * rows + j)[place])
        other = beside[place[some]]
        for k, b in pairs_in_ranges(first[other], first[other] + held[other]):
            dx, dy = x[some[k]] - x[b], y[some[k]] - y[b]
            linked = np.unique(place[some[k[np.sqrt(dx * dx + dy * dy) < radius]]])
            u.append(node[first[linked]])
            v.append(node[first[beside[linked]]])
    root = _roots(len(ids), np.concatenate(u), np.concatenate(v))
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]


def _tile_edges(placed: DataFrame, radius: float) -> DataFrame:
    """``u, v`` of :func:`cluster_points` for points in tiles, a few whole tiles at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(part: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cluster_points(*part, radius)], ["u", "v"])

        kept: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append([c.to_numpy() for c in batch.columns])
            if sum(len(k[0]) for k in kept) >= _POINTS:
                pid, x, y, tx, ty = map(np.concatenate, zip(*kept))
                # The last tile may go on in the next batch.
                whole = int(np.argmax((tx == tx[-1]) & (ty == ty[-1])))
                if whole:
                    yield edges([pid[:whole], x[:whole], y[:whole]])
                kept = [[c[whole:] for c in (pid, x, y, tx, ty)]]
        if kept:
            yield edges([np.concatenate(c) for c in zip(*kept)][:3])

    return placed.repartition(*TILE).sortWithinPartitions(*TILE).select("pid", "x", "y", *TILE).mapInArrow(
        run, "u bigint, v bigint")


def _edges(people: DataFrame, sources: DataFrame, radius: float, crowded: int) -> DataFrame:
    """Undirected edges ``u > v`` between ids whose components must merge."""
    width, margin = TILE_RADII * radius, F.lit(radius * (1 + 1e-6))
    pts = people.select("pid", "x", "y").unionByName(sources.select("pid", "x", "y")).filter(
        finite_position(F.col("x"), F.col("y")))
    placed = pts
    for name, v in zip(TILE, (F.col("x"), F.col("y"))):
        placed = placed.withColumn(name, F.explode(F.sequence(cell_index(v, width), cell_index(v + margin, width))))
    far = F.greatest(*[F.abs(F.col(t)) for t in TILE]) > int(MAX_FINE_POSITION / width) - 2
    apart = Scratch(people.sparkSession, "crowded-tiles").keep(
        placed.groupBy(*TILE).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > crowded) | far).select(*TILE))
    if apart.isEmpty():
        return _tile_edges(placed, radius)
    apart = broadcast_if_small(apart)
    return _tile_edges(placed.join(apart, list(TILE), "left_anti"), radius).unionByName(
        link_edges(placed.join(apart, list(TILE), "left_semi").select("pid", "x", "y"), radius))


def contact_clusters(people: DataFrame, sources: DataFrame, radius: float = RADIUS,
                     split_rows: int = SPLIT_ROWS, crowded: int = CROWDED) -> DataFrame:
    """``pid, cluster_id, cluster_size`` for every id in a cluster of two or more ids;
    the cluster id is the cluster's smallest id."""
    scratch = Scratch(people.sparkSession, "clusters")
    edges = scratch.keep(_edges(people, sources, radius, crowded))
    # An id that hangs on one other id, and that none hangs on, shares its cluster.
    ends = edges.select(F.col("u").alias("pid"), F.col("v").alias("head")).unionByName(
        edges.select(F.col("v").alias("pid"), F.lit(None).cast("bigint").alias("head")).distinct())
    hanging = scratch.keep(ends.groupBy("pid").agg(F.min("head").alias("head"), F.max("head").alias("last"),
                                                   F.max(F.col("head").isNull()).alias("held"))
                           .filter("head = last and not held").select("pid", "head"))
    knots = connected_components(edges.join(hanging.select(F.col("pid").alias("u")), "u", "left_anti"), split_rows)
    limit = max(split_rows, edges.count() // HOT_SHARE)
    heads = scratch.keep(hanging.groupBy("head").agg(F.count(F.lit(1)).alias("hung"))
                         .join(knots.withColumnRenamed("node", "head"), "head", "full")
                         .select("head", F.coalesce("hung", F.lit(0)).alias("hung"), F.coalesce("root", "head").alias("root")))
    sizes = heads.groupBy("root").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("hung") + 1).alias("cluster_size"))
    sized = scratch.keep(join_split(heads, sizes, "root", limit))
    told = [F.col("root").alias("cluster_id"), "cluster_size"]
    return sized.select(F.col("head").alias("pid"), *told).unionByName(
        join_split(hanging, sized.filter("hung > 0").withColumnRenamed("hung", "rows"), "head", limit).select("pid", *told))
