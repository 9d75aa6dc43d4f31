"""A keyed at-risk table maintained by merging in newly reported sources.

The table holds one row per exposed person id: ``pid, exposures, first_day``.  A merge adds a
batch's exposures and keeps the earlier first day, so the final table does not depend on the
order batches arrive in.

A folder keeps two things.  ``sources`` is a log of the source rows that were taken in, one
batch for each stretch of ``MERGE_DAYS`` reporting days; what it does not hold yet is new,
however old its day, so a source that is reported late still counts, and counts once.
``at_risk`` has one version of the table per merged batch; readers take the last one.  Batches are
logged before they are merged, so a run that fails is finished by the next one.  The people are
searched once per run, however many batches it catches up on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.config import RADIUS
from nearfield.functions.days import utc_day
from nearfield.operators.join import exact_search, join_pairs, prepare
from nearfield.plans.table_queries import EXACT_CTES_SQL
from nearfield.session import scratch_path, staging_folder
from nearfield.sources.batches import BatchTable
from nearfield.sources.tables import read_people, read_table

TABLE_SCHEMA = "pid BIGINT, exposures BIGINT, first_day DATE"
# Repeated source rows are one row with their number.
LOG_SCHEMA = "pid BIGINT, x DOUBLE, y DOUBLE, reported_at TIMESTAMP, copies BIGINT, batch BIGINT"
MERGE_DAYS = 7


def batch_exposures(people: DataFrame, sources: DataFrame, radius: float = RADIUS) -> DataFrame:
    """``batch, pid, exposures, first_day`` for the people whom each batch of ``sources`` (``LOG_SCHEMA``)
    puts at risk."""
    dated = sources.withColumn("day", utc_day(F.col("reported_at")))
    pairs = join_pairs(prepare(people, dated, exact_search(radius), source_cols=("day", "copies", "batch")), radius)
    return pairs.groupBy("batch", "pid").agg(F.sum("copies").alias("exposures"), F.min("day").alias("first_day"))


def merge(table: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``table`` by pid: exposures add up, the earlier first day wins."""
    t, d = table.alias("t"), delta.alias("d")
    return t.join(d, F.col("t.pid") == F.col("d.pid"), "full").select(
        F.coalesce(F.col("t.pid"), F.col("d.pid")).alias("pid"),
        (F.coalesce(F.col("t.exposures"), F.lit(0)) + F.coalesce(F.col("d.exposures"), F.lit(0)))
        .cast("bigint").alias("exposures"),
        F.least(F.col("t.first_day"), F.col("d.first_day")).alias("first_day"))


def _log_new_sources(infected: DataFrame, log: BatchTable) -> None:
    """Add the rows of ``infected`` that the log does not hold yet, in batches of ``MERGE_DAYS`` days."""
    row = ["pid", "x", "y", "reported_at"]
    rows = infected.select(*row, F.lit(1).cast("bigint").alias("copies")).unionByName(
        log.read().select(*row, (-F.col("copies")).alias("copies")))
    new = rows.groupBy(*row).agg(F.sum("copies").alias("copies")).filter("copies > 0").withColumn(
        "stretch", F.floor(F.unix_date(utc_day(F.col("reported_at"))) / MERGE_DAYS))
    with staging_folder(infected.sparkSession, "new-sources") as staged:
        new.write.parquet(staged)
        new = infected.sparkSession.read.schema(new.schema).parquet(staged)
        # One row per stretch of days; rows without a day are a batch of their own.
        stretches = [r.stretch for r in new.select("stretch").distinct().orderBy("stretch").collect()]
        for batch, stretch in enumerate(stretches, max(log.batches(), default=0) + 1):
            log.write(new.filter(F.col("stretch").eqNullSafe(F.lit(stretch))).select(
                *row, "copies", F.lit(batch).cast("bigint").alias("batch")), batch)


def merge_new_sources(people: DataFrame, infected: DataFrame, table_dir: str, radius: float = RADIUS) -> DataFrame:
    """Merge the rows of ``infected`` (``pid, x, y, reported_at``) that the table under ``table_dir``
    does not count yet, batch by batch, and return the table.

    Rows that are no longer in ``infected`` stay counted.
    """
    spark = people.sparkSession
    log, table = BatchTable(spark, f"{table_dir}/sources", LOG_SCHEMA), BatchTable(spark, f"{table_dir}/at_risk",
                                                                                  TABLE_SCHEMA)
    _log_new_sources(infected, log)
    merged = max(table.batches(), default=0)
    waiting = [batch for batch in log.batches() if batch > merged]
    if waiting:
        with staging_folder(spark, "exposures") as staged:
            exposures = batch_exposures(people, log.read().filter(F.col("batch") > merged), radius)
            exposures.write.parquet(staged)
            exposures = spark.read.schema(exposures.schema).parquet(staged)
            for batch in waiting:
                table.write(merge(table.latest(), exposures.filter(F.col("batch") == batch).drop("batch")), batch)
                table.drop_replaced()
    return table.latest()


def at_risk_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The at-risk table after merging the sources of the infected table, a week at a time."""
    return merge_new_sources(read_people(spark, tables_dir), read_infected_with_time(spark, tables_dir),
                             scratch_path(spark, "at-risk-upsert"))


def read_infected_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "infected").select("pid", "x", "y", "reported_at")


AT_RISK_UPSERT_SQL = f"""
WITH {EXACT_CTES_SQL.replace("fs AS (SELECT pid, x, y FROM infected",
                             "fs AS (SELECT pid, x, y, reported_at FROM infected")
                    .replace("fs.y AS source_y,", "fs.y AS source_y, fs.reported_at,")}
SELECT pid, count(*) AS exposures, min(CAST(timezone('UTC', reported_at) AS DATE)) AS first_day
FROM ex GROUP BY pid
"""
