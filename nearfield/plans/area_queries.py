"""Queries that look at people and sources over whole areas and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.operators import adaptive, infection, nearest, periods
from nearfield.session import scratch_path
from nearfield.sources.tables import INFECTED, PEOPLE, read_infected, read_people, read_table


def nearest_source_any_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest infected person of everyone, however far away."""
    return nearest.nearest_source(read_people(spark, tables_dir), read_infected(spark, tables_dir))


NEAREST_SOURCE_ANY_DISTANCE_SQL = """
WITH p AS (SELECT DISTINCT pid, x, y FROM people WHERE isfinite(x) AND isfinite(y)),
s AS (SELECT x, y, min(pid) AS pid FROM infected WHERE isfinite(x) AND isfinite(y) GROUP BY x, y),
d AS (SELECT p.pid, s.pid AS source_id, sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS dist FROM p, s)
SELECT pid, min({'dist': dist, 'source_id': source_id}).source_id AS source_id, min(dist) AS dist FROM d GROUP BY pid
"""


def contacts_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many people the cases of every period put at risk, from one stored summary a day."""
    store = scratch_path(spark, "day-summaries")
    periods.store_summaries(periods.summarise_days(read_table(spark, tables_dir, PEOPLE),
                                                   read_table(spark, tables_dir, INFECTED)), store)
    return periods.people_in_periods(spark.read.parquet(store))


def adaptive_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People and infected people in cells that get smaller where people crowd."""
    return adaptive.adaptive_cells(read_people(spark, tables_dir), read_infected(spark, tables_dir))


ADAPTIVE_CELLS_SQL = """
WITH r AS (SELECT x, y, 1 AS p, 0 AS i FROM people UNION ALL SELECT x, y, 0, 1 FROM infected),
c AS (SELECT l AS level, floor(x / (5 * 2 ** l))::BIGINT AS cell_x, floor(y / (5 * 2 ** l))::BIGINT AS cell_y,
    sum(p)::BIGINT AS people, sum(i)::BIGINT AS infected
  FROM r, generate_series(0, 11) t(l) WHERE isfinite(x) AND isfinite(y) GROUP BY ALL)
SELECT c.level::INT AS level, c.cell_x, c.cell_y, c.people, c.infected
FROM c LEFT JOIN c up ON up.level = c.level + 1 AND up.cell_x = c.cell_x >> 1 AND up.cell_y = c.cell_y >> 1
WHERE (c.level = 0 OR c.people <= 1000) AND (c.level = 11 OR up.people > 1000)
"""


def infection_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who probably infected whom, back to the first case of each outbreak."""
    return infection.infection_trees(read_table(spark, tables_dir, INFECTED))


INFECTION_TREES_SQL = """
WITH RECURSIVE f AS (SELECT pid, min(reported_at) AS first FROM infected GROUP BY pid),
r AS (SELECT DISTINCT pid, x, y, first FROM infected JOIN f USING (pid) WHERE isfinite(x) AND isfinite(y)),
near AS (SELECT a.pid, b.pid AS other, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
  FROM r a JOIN r b ON b.x > a.x - 6.001 AND b.x < a.x + 6.001 AND a.pid <> b.pid
    AND epoch_us(a.first) - epoch_us(b.first) BETWEEN 1 AND 336 * 3600000000),
best AS (SELECT pid, other FROM near WHERE dist < 6 QUALIFY row_number() OVER (PARTITION BY pid ORDER BY dist, other) = 1),
links AS MATERIALIZED (SELECT f.pid, other AS infector_id FROM f LEFT JOIN best USING (pid)),
chains AS (SELECT pid, pid AS index_case, 0 AS generation FROM links WHERE infector_id IS NULL
  UNION ALL SELECT l.pid, index_case, generation + 1 FROM chains c JOIN links l ON l.infector_id = c.pid)
SELECT pid, infector_id, index_case, generation, (SELECT count(*) FROM links o WHERE o.infector_id = l.pid) AS infected_others
FROM links l JOIN chains USING (pid)
"""
