"""How many people the cases of any period put at risk, from one stored summary per day.

A summary is a HyperLogLog sketch of the people in contact with the day's sources: about 8 KB at
most, however many they are.  Sketches of several days merge without counting anyone twice, so
every period is answered from the stored summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfield.config import RADIUS
from nearfield.functions.days import utc_day
from nearfield.operators.join import exact_search, join_pairs, prepare

# 2**14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def summarise_days(people: DataFrame, sources: DataFrame, radius: float = RADIUS) -> DataFrame:
    """``day, people``: for every UTC day with a reported source a sketch of the distinct people
    ids closer than ``radius`` to the day's sources."""
    dated = sources.withColumn("day", utc_day(F.col("reported_at"))).filter("day IS NOT NULL")
    pairs = join_pairs(prepare(people, dated, exact_search(radius), source_cols=("day",)), radius)
    # A day without contacts has an empty sketch.
    rows = pairs.select("day", "pid").unionByName(dated.select("day", F.lit(None).cast("bigint").alias("pid")))
    return rows.groupBy("day").agg(F.hll_sketch_agg("pid", SKETCH_BITS).alias("people"))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Add summaries to the table at ``path``, one folder per day.  Nothing stored is rewritten;
    sources that arrive late for a day add a further summary to it."""
    summaries.repartition("day").write.mode("append").partitionBy("day").parquet(path)


def people_in_periods(stored: DataFrame) -> DataFrame:
    """``first_day, last_day, people_estimate`` for every period between two stored days."""
    days = stored.groupBy(F.col("day").cast("date").alias("last_day")).agg(F.hll_union_agg("people").alias("people"))
    last = days.agg(F.max("last_day")).first()[0]
    if last is None:
        return days.selectExpr("last_day AS first_day", "last_day", "CAST(NULL AS DOUBLE) AS people_estimate")
    # Each period adds one day's sketch to the period that ends a day earlier.
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    pairs = days.select(F.col("last_day").alias("first_day"), F.explode(F.sequence("last_day", F.lit(last))).alias("last_day"))
    merged = F.hll_union_agg("people").over(so_far)
    return pairs.join(days, "last_day").select("first_day", "last_day",
                                               F.hll_sketch_estimate(merged).cast("double").alias("people_estimate"))
