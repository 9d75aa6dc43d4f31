"""Cells that get smaller where people crowd: a quadtree built from counts.

Rows are counted once, in the smallest cells; the counts of each level are summed from the level
below, so no task holds the cells of all levels.  A cell is kept if it is small enough to be left
whole and the cell above it is not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.functions.geometry import cell_index, finite_position
from nearfield.session import Scratch, broadcast_if_small

SMALLEST = 5.0
TOP_LEVEL = 11
MOST_PEOPLE = 1000


def _above(cells: DataFrame) -> DataFrame:
    """The cells one level up, with the sums of the cells in them."""
    up = [F.call_function("shiftright", F.col(c), F.lit(1)).alias(c) for c in ("cell_x", "cell_y")]
    return cells.groupBy(*up).agg(F.sum("people").alias("people"), F.sum("infected").alias("infected"))


def adaptive_cells(people: DataFrame, sources: DataFrame, most_people: int = MOST_PEOPLE,
                   top_level: int = TOP_LEVEL, smallest: float = SMALLEST) -> DataFrame:
    """``level, cell_x, cell_y, people, infected``: the cells that hold at least one row.

    A cell of level L is ``smallest * 2**L`` wide.  A cell with more than ``most_people`` people
    is split into four, down to level 0.  Repeated rows each count.
    """
    x, y = F.col("x"), F.col("y")
    rows = (people.select("x", "y", F.lit(1).alias("p"), F.lit(0).alias("i"))
            .unionByName(sources.select("x", "y", F.lit(0).alias("p"), F.lit(1).alias("i"))).filter(finite_position(x, y)))
    scratch, level = Scratch(people.sparkSession, "adaptive-cells"), F.col("level")
    levels = [scratch.keep(rows.groupBy(cell_index(x, smallest).alias("cell_x"), cell_index(y, smallest).alias("cell_y"))
                           .agg(F.sum("p").alias("people"), F.sum("i").alias("infected")))]
    for _ in range(top_level):
        levels.append(scratch.keep(_above(levels[-1])))
    cells = scratch.keep(reduce(DataFrame.unionByName,
                                [c.select(F.lit(k).alias("level"), "*") for k, c in enumerate(levels)]))
    whole = cells.filter((level == 0) | (F.col("people") <= most_people))
    split = (cells.filter((level > 0) & (F.col("people") > most_people))
             .select((level - 1).alias("level"), F.col("cell_x").alias("up_x"), F.col("cell_y").alias("up_y")))
    below = (whole.filter(level < top_level).withColumn("up_x", F.call_function("shiftright", "cell_x", F.lit(1)))
             .withColumn("up_y", F.call_function("shiftright", "cell_y", F.lit(1)))
             .join(broadcast_if_small(split), ["level", "up_x", "up_y"], "left_semi"))
    return whole.filter(level == top_level).unionByName(below.select(*whole.columns))
