"""Where each source was last seen before it was reported: an as-of join in time.

Reports and sources of an id are stacked and put in order of time.  So that one very common id
does not end up in one task, this is done hour by hour; a source without a report earlier in
its own hour takes the last one of the hours before, of which only one row an hour is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfield.functions.geometry import finite_position
from nearfield.session import Scratch

_HOUR = 3_600_000_000
_FOUND = ("seen_at", "arrival_no", "x", "y")


def position_at_report(sources: DataFrame, reports: DataFrame) -> DataFrame:
    """``source_id, reported_at, arrival_no, seen_at, x, y``, one row per row of ``sources``.

    The position is that of the id's report with the latest ``seen_at`` at or before
    ``reported_at``, of equal ones the one that arrived last.  Reports without a time or a
    finite position are passed over.  Without a report the last four columns are null.
    """
    scratch = Scratch(sources.sparkSession, "last-seen")
    asked = sources.select("pid", F.col("reported_at").alias("asked_at")).filter("asked_at IS NOT NULL")
    known = (reports.filter(finite_position(F.col("x"), F.col("y")) & F.col("seen_at").isNotNull())
             .join(asked.select("pid").distinct(), "pid", "left_semi").select("pid", F.struct(*_FOUND).alias("seen")))
    rows = (known.withColumn("at", F.unix_micros("seen.seen_at"))
            .unionByName(asked.withColumn("at", F.unix_micros("asked_at")), allowMissingColumns=True)
            .withColumn("hour", F.floor(F.col("at") / _HOUR)))
    # At equal times reports come first, by arrival.
    in_order = Window.partitionBy("pid", "hour").orderBy("at", F.col("seen").isNull(), "seen.arrival_no")
    placed = scratch.keep(rows.withColumn("found", F.last("seen", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0))))

    hours = placed.groupBy("pid", "hour").agg(
        F.max("found").alias("latest"), F.max((F.col("seen").isNull() & F.col("found").isNull())).alias("open"))
    before = F.last("latest", ignorenulls=True).over(
        Window.partitionBy("pid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    earlier = hours.withColumn("before", before).filter("open").select("pid", "hour", "before")
    told = placed.filter("seen IS NULL").select("pid", "hour", "asked_at", "found")
    both = told.filter("found IS NOT NULL").unionByName(
        told.filter("found IS NULL").drop("found").join(earlier.withColumnRenamed("before", "found"), ["pid", "hour"]))
    never = sources.filter("reported_at IS NULL").select("pid", F.col("reported_at").alias("asked_at"))
    return both.drop("hour").unionByName(never, allowMissingColumns=True).select(
        F.col("pid").alias("source_id"), F.col("asked_at").alias("reported_at"), "found.arrival_no", "found.seen_at",
        "found.x", "found.y")
