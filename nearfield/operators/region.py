"""Position reports stored by place, so that questions about one area read few files.

The reports are sorted along a curve that visits nearby cells one after the other, so each file
holds a compact area.  An index keeps every file's bounds, and a question reads only the files
whose bounds meet its area.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.config import RADIUS
from nearfield.functions.geometry import cell_index, finite_position
from nearfield.operators.join import exact_search, join_pairs, prepare

ROWS_PER_FILE = 1_000_000
# Width of the curve's cells.  Positions beyond a billion cells share the outermost ones.
_CELL = 25.0
# Masks that spread the lower 32 bits of a number to every second bit, step by step.
_SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
           (1, 0x5555555555555555)]


@dataclass(frozen=True)
class Area:
    """``west <= x < east`` and ``south <= y < north``."""

    west: float
    east: float
    south: float
    north: float

    def holds(self, x: Column, y: Column) -> Column:
        return (x >= self.west) & (x < self.east) & (y >= self.south) & (y < self.north)


def curve_place(x: Column, y: Column) -> Column:
    """The place of a position's cell on the curve: the bits of its two numbers in turn."""

    def spread(v: Column) -> Column:
        most = 1 << 30
        bits = F.greatest(F.least(cell_index(v, _CELL), F.lit(most - 1)), F.lit(-most)) + most
        for by, mask in _SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, by)).bitwiseAND(F.lit(mask))
        return bits

    return spread(x).bitwiseOR(F.shiftleft(spread(y), 1))


def store_by_place(reports: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``reports`` and their index to the new folders ``path/reports`` and ``path/files``.
    Reports without a finite position are stored too, in no file's bounds."""
    files = max(1, -(-reports.count() // rows_per_file))
    placed = finite_position(F.col("x"), F.col("y"))
    # The arrival number splits a crowded cell over several files.
    (reports.withColumn("place", F.when(placed, curve_place(F.col("x"), F.col("y"))))
     .repartitionByRange(files, "place", "arrival_no").sortWithinPartitions("place", "arrival_no").drop("place")
     .write.parquet(f"{path}/reports"))
    stored = reports.sparkSession.read.parquet(f"{path}/reports")
    bounds = [f(F.when(placed, F.col(c))).alias(f"{name}_{c}") for c in ("x", "y") for name, f in (("least", F.min), ("most", F.max))]
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*bounds).write.parquet(f"{path}/files")


def reports_in(spark: SparkSession, path: str, area: Area) -> DataFrame:
    """The stored reports of ``area``, read from the files that can hold some."""
    index = spark.read.parquet(f"{path}/files")
    meets = ((F.col("most_x") >= area.west) & (F.col("least_x") < area.east)
             & (F.col("most_y") >= area.south) & (F.col("least_y") < area.north))
    files = [r.file for r in index.filter(meets).select("file").collect()]
    whole = spark.read.parquet(f"{path}/reports")
    found = spark.read.schema(whole.schema).parquet(*files) if files else whole.limit(0)
    return found.filter(area.holds(F.col("x"), F.col("y")))


def region_contacts(reports: DataFrame, sources: DataFrame, radius: float = RADIUS) -> DataFrame:
    """``pid, reports, first_seen_at, last_seen_at, contacts`` for everyone in ``reports``: how often
    and when they were seen, and how many pairs of a source and a report are closer than
    ``radius``."""
    pairs = join_pairs(prepare(reports, sources, exact_search(radius)), radius)
    rows = reports.select("pid", "seen_at", F.lit(1).alias("report"), F.lit(0).alias("contact")).unionByName(
        pairs.select("pid", F.lit(None).cast("timestamp").alias("seen_at"), F.lit(0).alias("report"), F.lit(1).alias("contact")))
    return rows.groupBy("pid").agg(F.sum("report").alias("reports"), F.min("seen_at").alias("first_seen_at"),
                                   F.max("seen_at").alias("last_seen_at"), F.sum("contact").alias("contacts"))
