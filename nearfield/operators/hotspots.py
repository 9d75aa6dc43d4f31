"""Density clusters of reports in space and time.

Two reports are near if they are closer than the radius and at most some minutes apart.  A
report near enough others is dense; dense reports linked by chains of near ones form a hotspot,
which also takes in every report near one of them.

* Small cells, narrow enough that all reports in one are near each other, settle crowds without
  comparing them: in a cell with enough reports each is dense, and all are linked to the cell's
  first.  Only reports of thinly filled cells count their neighbours, one by one.
* Two cells are linked if a dense report of one is near a dense one of the other.
* Blocks in which crowds would meet are split over several tasks, from exact counts.  The other
  comparisons have few reports on one side, so they grow in proportion to the reports.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.config import HOT_CELLS, RADIUS, SkewPolicy
from nearfield.functions.geometry import MAX_FINE_POSITION, cell_index, distance, finite_position
from nearfield.operators.components import connected_components
from nearfield.operators.spacetime import SPACE_TIME, place_in_time, reach_in_time, split_crowded
from nearfield.session import Scratch

MIN_NEIGHBOURS = 5


def near_pairs(left: DataFrame, right: DataFrame, radius: float, gap: int, skew: SkewPolicy | None = None,
               how: str = "inner", wanted: Column | None = None) -> DataFrame:
    """Pairs of near rows (``id, x, y, at`` and more).  The columns of ``left`` get the prefix
    ``a_``, those of ``right``, which are copied into the blocks that they reach, ``b_``.

    ``how="left_semi"`` gives the near rows of ``left`` alone, ``"right_semi"`` those of ``right``,
    which may repeat."""
    named = lambda rows, side: rows.select(*[F.col(c).alias(f"{side}_{c}") for c in rows.columns])
    placed = place_in_time(named(left, "a"), radius, gap, "a_x", "a_y", "a_at")
    copied, keys = reach_in_time(named(right, "b"), radius, gap, "b_x", "b_y", "b_at"), SPACE_TIME
    if skew:
        placed, copied, keys = split_crowded(placed, copied, keys, skew)
    copied = copied.select("*", *[F.col(k).alias(f"to_{k}") for k in keys]).drop(*keys)
    near = ((F.abs(F.col("a_at") - F.col("b_at")) <= gap)
            & (distance(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y")) < radius))
    if wanted is not None:
        near = near & wanted
    for key in keys:
        near = near & (F.col(key) == F.col(f"to_{key}"))
    joined = copied.join(placed, near, "left_semi") if how == "right_semi" else placed.join(copied, near, how)
    return joined.drop(*keys, *[f"to_{k}" for k in keys])


def _with_cell(rows: DataFrame, radius: float, gap: int) -> DataFrame:
    """``rows`` with the small ``cell`` they share with rows that are surely near."""
    width = radius / math.sqrt(2) * (1 - 1e-9)
    # Far out, where cell edges are rounded, only equal coordinates share a cell.
    side = lambda v: F.struct(F.when(F.abs(v) > MAX_FINE_POSITION, v).alias("far"),
                              F.when(F.abs(v) <= MAX_FINE_POSITION, cell_index(v, width)).alias("near"))
    return rows.withColumn("cell", F.struct(side(F.col("x")).alias("x"), side(F.col("y")).alias("y"),
                                            F.floor(F.col("at") / gap).alias("at")))


def meeting_points(reports: DataFrame, sources: DataFrame, radius: float, gap: int,
                   skew: SkewPolicy | None) -> DataFrame:
    """``id, pid, x, y, at`` of the reports near one of somebody else, where one of both is a
    source.  Equal reports are one, with the smallest ``arrival_no`` as id."""
    once = (reports.filter(finite_position(F.col("x"), F.col("y")) & F.col("seen_at").isNotNull())
            .groupBy("pid", "x", "y", F.unix_micros("seen_at").alias("at")).agg(F.min("arrival_no").alias("id")))
    ids = sources.select("pid").distinct().withColumn("source", F.lit(True))
    marked = Scratch(reports.sparkSession, "reports").keep(
        once.join(ids, "pid", "left").withColumn("source", F.coalesce("source", F.lit(False))))
    infected, others = marked.filter("source"), F.col("a_pid") != F.col("b_pid")
    met = near_pairs(marked, infected, radius, gap, skew, "left_semi", others)
    # Sources that only met people who are no source themselves.  The sources are copied here too, as
    # they are the few.
    meeting = near_pairs(marked.filter("NOT source"), infected, radius, gap, skew, "right_semi", others)
    columns = lambda side: [F.col(f"{side}_{c}").alias(c) for c in ("id", "pid", "x", "y", "at")]
    return met.select(*columns("a")).unionByName(meeting.select(*columns("b"))).distinct()


def encounter_hotspots(reports: DataFrame, sources: DataFrame, radius: float = RADIUS, minutes: int = 15,
                       neighbours: int = MIN_NEIGHBOURS, skew: SkewPolicy | None = HOT_CELLS) -> DataFrame:
    """``hotspot_id, x, y, started_at, ended_at, points, people``: where and when meetings with
    sources cluster.

    The id is the smallest ``arrival_no`` of the hotspot's dense reports.  A report on the edge
    of several hotspots counts in each.
    """
    gap, scratch = minutes * 60_000_000, Scratch(reports.sparkSession, "hotspots")
    points = scratch.keep(_with_cell(meeting_points(reports, sources, radius, gap, skew), radius, gap))
    crowd = scratch.keep(points.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > neighbours))
    thin = points.join(crowd, "cell", "left_anti").select("id", "x", "y", "at")
    counted = (near_pairs(points.select("id", "x", "y", "at"), thin, radius, gap, wanted=F.col("a_id") != F.col("b_id"))
               .groupBy(F.col("b_id").alias("id")).agg(F.count(F.lit(1)).alias("near")).filter(F.col("near") >= neighbours))
    dense = scratch.keep(points.join(crowd, "cell", "left_semi")
                         .unionByName(points.join(counted, "id", "left_semi").select(*points.columns)))

    first = dense.groupBy("cell").agg(F.min("id").alias("first"))
    heads = scratch.keep(dense.join(first, "cell"))
    ends = heads.select("id", "x", "y", "at", "first")
    between = (near_pairs(ends, ends, radius, gap, skew, wanted=F.col("a_first") < F.col("b_first"))
               .select(F.col("b_first").alias("u"), F.col("a_first").alias("v")).distinct())
    roots = connected_components(between)
    inside = scratch.keep(heads.join(roots.withColumnRenamed("node", "first"), "first", "left")
                          .withColumn("hotspot_id", F.coalesce("root", "first")).select("hotspot_id", "id", "pid", "x", "y", "at"))
    edge = near_pairs(inside.select("hotspot_id", "x", "y", "at"),
                      points.join(inside, "id", "left_anti").select("id", "pid", "x", "y", "at"), radius, gap)
    members = inside.unionByName(edge.select(F.col("a_hotspot_id").alias("hotspot_id"),
                                             *[F.col(f"b_{c}").alias(c) for c in ("id", "pid", "x", "y", "at")]).distinct())
    # People are counted by way of one row per person, so a large hotspot is merged on the map side.
    people = members.groupBy("hotspot_id", "pid").agg(F.sum("x").alias("x"), F.sum("y").alias("y"), F.min("at").alias("first"),
                                                      F.max("at").alias("last"), F.count(F.lit(1)).alias("points"))
    return people.groupBy("hotspot_id").agg(
        (F.sum("x") / F.sum("points")).alias("x"), (F.sum("y") / F.sum("points")).alias("y"),
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("people"))
