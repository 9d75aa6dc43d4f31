"""The nearest source of every person, at any distance.

A pyramid of cells is searched from the top: cells double in width from level to level, down to
small ones, and only cells with people or sources exist.  Each cell with people keeps the cells
that may hold its nearest source: those that begin no farther away than the best one ends, by
the bounds of the points in them.  One level down, both are replaced by the cells inside them and the test is
repeated, so the ring that is searched fits each cell: narrow beside a source, wide in empty
country.  At the bottom people meet the sources of the few cells that are left.

Whole cells are compared, never all people with all sources, and no radius needs to be guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfield.functions.geometry import cell_index, distance, finite_position
from nearfield.session import Scratch

# Width of the smallest cells.
CELL = 32.0
# At the top of the pyramid each cell with people looks at this many cells with sources at most.
START_CELLS = 256
# People meet the sources near their cell in lists of this length at most.
LIST_LENGTH = 1000
_BOX = [(f"{c}{end}", c, find) for c in ("x", "y") for end, find in (("0", F.min), ("1", F.max))]


def _up(cell: str, levels: int) -> Column:
    return F.call_function("shiftright", F.col(cell), F.lit(levels))


def _cells(points: DataFrame) -> DataFrame:
    """The smallest cells that hold points, with the bounds ``x0, x1, y0, y1`` of these."""
    return points.groupBy("x", "y").agg(*[find(f"at_{c}").alias(name) for name, c, find in _BOX])


def _level(cells: DataFrame, side: str, levels: int) -> DataFrame:
    """The cells some levels up, with the cells above them as ``up_<side>x, up_<side>y``."""
    upper = cells.groupBy(_up("x", levels).alias(f"{side}x"), _up("y", levels).alias(f"{side}y")).agg(
        *[find(name).alias(f"{side}{name}") for name, _, find in _BOX])
    return upper.select("*", *[_up(f"{side}{c}", 1).alias(f"up_{side}{c}") for c in ("x", "y")])


def _possible(pairs: DataFrame) -> DataFrame:
    """Of each cell with people the cells with sources that may hold a nearest source."""
    near, far = F.lit(0.0), F.lit(0.0)
    for c in ("x", "y"):
        ahead, behind = F.col(f"p{c}0") - F.col(f"s{c}1"), F.col(f"s{c}0") - F.col(f"p{c}1")
        low = F.greatest(ahead, behind, F.lit(0.0))
        high = F.greatest(F.abs(F.col(f"p{c}1") - F.col(f"s{c}0")), F.abs(F.col(f"s{c}1") - F.col(f"p{c}0")))
        near, far = near + low * low, far + high * high
    best = F.min("far").over(Window.partitionBy("px", "py"))
    return (pairs.select("px", "py", "sx", "sy", near.alias("near"), far.alias("far")).withColumn("best", best)
            .filter(F.col("near") <= F.col("best") * (1 + 1e-12)).select("px", "py", "sx", "sy"))


def _in_lists(near: DataFrame) -> DataFrame:
    """The sources that people of a cell may be nearest to, in lists of at most `LIST_LENGTH`.  A
    person's row meets a few lists instead of every source, so no pairs have to be sorted."""
    number = F.row_number().over(Window.partitionBy("px", "py").orderBy("source_id"))
    return (near.withColumn("part", F.floor((number - 1) / F.lit(LIST_LENGTH))).groupBy("px", "py", "part")
            .agg(F.collect_list(F.struct("source_id", "to_x", "to_y")).alias("sources")))


def nearest_source(people: DataFrame, sources: DataFrame) -> DataFrame:
    """``pid, source_id, dist``: for every person with a finite position, the source nearest to any
    of their rows; among equally near ones the smallest id.  Without such a source the result is
    empty."""
    scratch = Scratch(people.sparkSession, "nearest")
    x, y = F.col("x"), F.col("y")
    celled = lambda rows: (rows.filter(finite_position(x, y))
                           .select("pid", x.alias("at_x"), y.alias("at_y"), cell_index(x, CELL).alias("x"), cell_index(y, CELL).alias("y")))
    # Repeated rows of a person change nothing, and of sources at one position only the smallest id
    # can be the answer.
    whom = celled(people)
    where = celled(sources).groupBy("at_x", "at_y", "x", "y").agg(F.min("pid").alias("pid"))
    cells = {"p": scratch.keep(_cells(whom)), "s": scratch.keep(_cells(where))}
    if cells["s"].isEmpty():
        return whom.select("pid", F.col("pid").alias("source_id"), F.lit(0.0).alias("dist")).limit(0)
    # The search starts where at most `START_CELLS` cells hold all sources.
    widest = cells["s"].agg(F.max(F.greatest(F.abs("x"), F.abs("y"))).alias("most")).first().most or 0
    levels = (cells["s"].withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(int(widest).bit_length()))))
              .groupBy("level", *[F.call_function("shiftright", F.col(c), F.col("level")).alias(c) for c in ("x", "y")])
              .agg(F.count(F.lit(1))).groupBy("level").count().filter(F.col("count") <= START_CELLS)
              .agg(F.min("level").alias("level")).first().level or 0)
    first = _level(cells["s"], "s", levels)
    known = F.array(*[F.struct(F.lit(r.sx).alias("sx"), F.lit(r.sy).alias("sy")) for r in first.select("sx", "sy").collect()])
    top = _level(cells["p"], "p", levels).withColumn("s", F.explode(known)).select("*", "s.sx", "s.sy")
    left, path = scratch.write(_possible(top.join(first, ["sx", "sy"])))
    for up in reversed(range(levels)):
        upper = left.select(*[F.col(c).alias(f"up_{c}") for c in left.columns])
        inside = (upper.join(_level(cells["p"], "p", up), ["up_px", "up_py"])
                  .join(_level(cells["s"], "s", up), ["up_sx", "up_sy"]))
        before, (left, path) = path, scratch.write(_possible(inside))
        scratch.remove(before)
    near = where.select(F.col("pid").alias("source_id"), F.col("x").alias("sx"), F.col("y").alias("sy"),
                        F.col("at_x").alias("to_x"), F.col("at_y").alias("to_y"))
    found = F.array_min(F.transform("sources", lambda s: F.struct(
        distance(F.col("at_x"), F.col("at_y"), s.to_x, s.to_y).alias("dist"), s.source_id.alias("source_id"))))
    pairs = (whom.withColumnsRenamed({"x": "px", "y": "py"}).join(_in_lists(left.join(near, ["sx", "sy"])), ["px", "py"])
             .select("pid", found.alias("found")))
    return pairs.groupBy("pid").agg(F.min("found").alias("found")).select("pid", "found.source_id", "found.dist")
