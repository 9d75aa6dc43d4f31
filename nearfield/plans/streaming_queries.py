"""Streaming queries over a folder of tables, run to completion.

Each function streams one table's files through the matching streaming job with a
checkpoint under the shared checkpoint folder, waits until every available file is
processed (``availableNow``), and returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.plans.table_queries import AT_RISK_EXACT_SQL, CONTACT_COUNTS_EXACT_SQL
from nearfield.session import scratch_path
from nearfield.sources.lines import parse_points_lenient, quarantine, read_lines
from nearfield.sources.tables import (
    INFECTED,
    INFECTED_LINES,
    INFECTED_SCHEMA,
    LINES_SCHEMA,
    PEOPLE,
    PEOPLE_LINES,
    PEOPLE_SCHEMA,
    points,
    read_infected,
    read_people,
    table_path,
    watch_pattern,
)
from nearfield.streaming import contacts as streams


def streaming_contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact contact counts per source id, kept current as infected rows stream in."""
    work = scratch_path(spark, "streaming-contact-counts")
    side = streams.prepare_static(read_people(spark, tables_dir))
    stream = spark.readStream.schema(INFECTED_SCHEMA).parquet(watch_pattern(tables_dir, INFECTED))
    query = streams.start_contact_counts(points(stream), side, f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    side.release()
    return streams.current_counts(spark, f"{work}/counts")


STREAMING_CONTACT_COUNTS_SQL = CONTACT_COUNTS_EXACT_SQL


def streaming_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposed person ids, each appended once, as infected rows stream in."""
    work = scratch_path(spark, "streaming-at-risk")
    side = streams.prepare_static(read_people(spark, tables_dir))
    stream = spark.readStream.schema(INFECTED_SCHEMA).parquet(watch_pattern(tables_dir, INFECTED))
    query = streams.start_at_risk(points(stream), side, f"{work}/at_risk", f"{work}/checkpoint")
    query.awaitTermination()
    side.release()
    return streams.exposed_ids(spark, f"{work}/at_risk")


STREAMING_AT_RISK_SQL = AT_RISK_EXACT_SQL


def streaming_exposure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per streamed position report within 6 units of a source."""
    work = scratch_path(spark, "streaming-alerts")
    stream = spark.readStream.schema(PEOPLE_SCHEMA).parquet(watch_pattern(tables_dir, PEOPLE))
    static = streams.prepare_static_sources(read_infected(spark, tables_dir))
    query = streams.start_exposure_alerts(stream, static, f"{work}/alerts", f"{work}/checkpoint")
    query.awaitTermination()
    return streams.exposure_alerts(spark, f"{work}/alerts")


STREAMING_EXPOSURE_ALERTS_SQL = """
WITH reports AS (SELECT row_number() OVER () AS rid, pid, x, y, seen_at FROM people),
fs AS (SELECT x, y FROM infected WHERE isfinite(x) AND isfinite(y)),
hits AS (
  SELECT r.rid, count(*) AS contacts FROM reports r JOIN fs
    ON r.x > fs.x - 6.001 AND r.x < fs.x + 6.001 AND r.y > fs.y - 6.001 AND r.y < fs.y + 6.001
  WHERE isfinite(r.x) AND isfinite(r.y)
    AND sqrt((r.x - fs.x) * (r.x - fs.x) + (r.y - fs.y) * (r.y - fs.y)) < 6
  GROUP BY r.rid)
SELECT pid, x, y, seen_at, contacts FROM reports JOIN hits USING (rid)
"""


def streaming_validated_contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts per good source id as source text lines stream in; bad lines of
    both inputs go to a quarantine table."""
    work = scratch_path(spark, "streaming-validated-counts")
    people_lines = read_lines(spark, table_path(tables_dir, PEOPLE_LINES), "parquet")
    side = streams.prepare_static(parse_points_lenient(people_lines))
    quarantine(people_lines, PEOPLE_LINES).write.mode("errorifexists").parquet(f"{work}/quarantine_people")
    stream = spark.readStream.schema(LINES_SCHEMA).parquet(watch_pattern(tables_dir, INFECTED_LINES))
    q_counts, q_bad = streams.start_validated_contact_counts(
        stream, side, f"{work}/counts", f"{work}/quarantine_sources", f"{work}/checkpoint")
    q_counts.awaitTermination()
    q_bad.awaitTermination()
    side.release()
    return streams.current_counts(spark, f"{work}/counts")
