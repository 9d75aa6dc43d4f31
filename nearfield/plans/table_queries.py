"""Queries over a folder of parquet tables (``people``, ``infected``, ``people_lines``,
``infected_lines``), one function per query taking ``(spark, tables_dir)``.

Next to most queries is a reference SQL text (``*_SQL``) that states the same
result over the same tables for DuckDB; the tests compare the two.  Queries whose
result is approximate or not fixed row for row have no reference SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.config import LEGACY_GRID
from nearfield.operators import audit, clusters, contacts, exposure, grid, validation
from nearfield.functions.days import utc_day
from nearfield.functions.geometry import exact_width
from nearfield.sources.tables import INFECTED, PEOPLE, read_infected, read_infected_in_order, read_people, read_table

# Common table expressions of the reference SQL.  ``p``: finite people rows in
# their legacy cell; ``s``: source copies in the cells they search; ``cand``:
# pairs sharing a cell; ``ex``: exact contacts (a band join, then the distance).
LEGACY_CTES_SQL = """
p AS (
  SELECT pid, x, y, CAST(floor(x / 5) + 1 + 2000 * floor(y / 5) AS BIGINT) AS cell
  FROM people WHERE isfinite(x) AND isfinite(y)),
s AS (
  SELECT pid, x, y, CAST(floor((x + dx) / 5) + 1 + 2000 * floor((y + dy) / 5) AS BIGINT) AS cell
  FROM infected
  CROSS JOIN (VALUES (CAST(-5 AS DOUBLE)), (CAST(0 AS DOUBLE)), (CAST(5 AS DOUBLE))) AS ox(dx)
  CROSS JOIN (VALUES (CAST(-5 AS DOUBLE)), (CAST(0 AS DOUBLE)), (CAST(5 AS DOUBLE))) AS oy(dy)
  WHERE isfinite(x) AND isfinite(y) AND (dx >= 0 OR x >= 5) AND (dy >= 0 OR y >= 5)),
cand AS (
  SELECT s.cell, s.pid AS source_id, p.pid,
         sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS dist
  FROM s JOIN p ON s.cell = p.cell)
"""

EXACT_CTES_SQL = """
fp AS (SELECT pid, x, y FROM people WHERE isfinite(x) AND isfinite(y)),
fs AS (SELECT pid, x, y FROM infected WHERE isfinite(x) AND isfinite(y)),
ex AS (
  SELECT fs.pid AS source_id, fp.pid, fp.x, fp.y, fs.x AS source_x, fs.y AS source_y,
         sqrt((fp.x - fs.x) * (fp.x - fs.x) + (fp.y - fs.y) * (fp.y - fs.y)) AS dist
  FROM fs JOIN fp
    ON fp.x > fs.x - 6.001 AND fp.x < fs.x + 6.001 AND fp.y > fs.y - 6.001 AND fp.y < fs.y + 6.001
  WHERE sqrt((fp.x - fs.x) * (fp.x - fs.x) + (fp.y - fs.y) * (fp.y - fs.y)) < 6)
"""


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_people(spark, tables_dir), read_infected(spark, tables_dir)


# --- Legacy grid operators ---------------------------------------------------

ASSIGN_CELLS_SQL = """
SELECT pid, x, y,
       CASE WHEN isfinite(x) AND isfinite(y)
            THEN CAST(floor(x / 5) + 1 + 2000 * floor(y / 5) AS BIGINT) END AS cell
FROM people
"""


def assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every people row with its legacy cell."""
    return grid.assign_cells(read_people(spark, tables_dir), LEGACY_GRID)


EXPAND_CELLS_SQL = f"WITH {LEGACY_CTES_SQL} SELECT pid, x, y, cell FROM s"


def expand_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row copied into the legacy cells it searches."""
    return grid.expand_cells(read_infected(spark, tables_dir), LEGACY_GRID)


TAGGED_UNION_SQL = f"""
WITH {LEGACY_CTES_SQL}
SELECT CASE WHEN isfinite(x) AND isfinite(y)
            THEN CAST(floor(x / 5) + 1 + 2000 * floor(y / 5) AS BIGINT) END AS cell,
       false AS is_source, pid, x, y
FROM people
UNION ALL
SELECT cell, true, pid, x, y FROM s
"""


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-tagged people stacked on source copies, marked by role."""
    return grid.tagged_union(*_tables(spark, tables_dir), LEGACY_GRID)


CELL_MEMBERS_SQL = f"""
WITH {LEGACY_CTES_SQL},
tagged AS (SELECT cell, false AS is_source, pid, x, y FROM p UNION ALL SELECT cell, true, pid, x, y FROM s)
SELECT cell,
       coalesce(list({{'pid': pid, 'x': x, 'y': y}} ORDER BY pid, x, y) FILTER (WHERE NOT is_source), []) AS people,
       coalesce(list({{'pid': pid, 'x': x, 'y': y}} ORDER BY pid, x, y) FILTER (WHERE is_source), []) AS sources
FROM tagged GROUP BY cell
"""


def cell_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's people and source copies as sorted lists."""
    return grid.cell_members(*_tables(spark, tables_dir), LEGACY_GRID)


SHARED_CELLS_SQL = f"WITH {LEGACY_CTES_SQL} SELECT cell FROM p INTERSECT SELECT cell FROM s"


def shared_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells holding both a person and a source copy."""
    return grid.shared_cells(*_tables(spark, tables_dir), LEGACY_GRID)


CELL_LOAD_SQL = f"""
WITH {LEGACY_CTES_SQL},
np AS (SELECT cell, count(*) AS people FROM p GROUP BY cell),
ns AS (SELECT cell, count(*) AS source_copies FROM s GROUP BY cell)
SELECT coalesce(np.cell, ns.cell) AS cell, coalesce(people, 0) AS people,
       coalesce(source_copies, 0) AS source_copies,
       coalesce(people, 0) * coalesce(source_copies, 0) AS pairs
FROM np FULL JOIN ns ON np.cell = ns.cell
"""


def cell_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, source copies and candidate pairs per legacy cell."""
    return grid.cell_load(*_tables(spark, tables_dir), LEGACY_GRID)


CANDIDATE_PAIRS_SQL = f"WITH {LEGACY_CTES_SQL} SELECT cell, source_id, pid, dist FROM cand"


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (source copy, person) pair sharing a legacy cell, with its distance."""
    return contacts.candidate_pairs(*_tables(spark, tables_dir), LEGACY_GRID)


# --- Legacy grid queries -----------------------------------------------------

DISTANCE_JOIN_SQL = f"WITH {LEGACY_CTES_SQL} SELECT source_id, pid, dist FROM cand WHERE dist < 6"


def distance_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts under 6 units that the legacy grid search finds."""
    return contacts.distance_join(*_tables(spark, tables_dir), grid=LEGACY_GRID)


AT_RISK_PER_CELL_SQL = f"WITH {LEGACY_CTES_SQL} SELECT pid FROM cand WHERE dist < 6 GROUP BY cell, pid"


def at_risk_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-risk ids once per legacy cell they are at risk in."""
    return contacts.at_risk_per_cell(*_tables(spark, tables_dir), LEGACY_GRID)


AT_RISK_SQL = f"WITH {LEGACY_CTES_SQL} SELECT DISTINCT pid FROM cand WHERE dist < 6"


def at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids in legacy grid contact with a source."""
    return contacts.at_risk(*_tables(spark, tables_dir), grid=LEGACY_GRID)


CELL_CONTACT_COUNTS_SQL = f"""
WITH {LEGACY_CTES_SQL},
copies AS (SELECT DISTINCT cell, pid AS source_id FROM s),
hits AS (SELECT cell, source_id, count(*) AS contacts FROM cand WHERE dist < 6 GROUP BY cell, source_id)
SELECT copies.cell, copies.source_id, coalesce(hits.contacts, 0) AS contacts
FROM copies LEFT JOIN hits ON copies.cell = hits.cell AND copies.source_id = hits.source_id
"""


def cell_contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (cell, source id) partial contact counts, zeros kept."""
    return contacts.cell_contact_counts(*_tables(spark, tables_dir), LEGACY_GRID)


_GRID_COUNTS_BODY_SQL = """
ids AS (SELECT DISTINCT pid AS source_id FROM infected),
hits AS (SELECT source_id, count(*) AS contacts FROM cand WHERE dist < 6 GROUP BY source_id)
SELECT ids.source_id, coalesce(hits.contacts, 0) AS contacts
FROM ids LEFT JOIN hits ON ids.source_id = hits.source_id
"""

CONTACT_COUNTS_SQL = f"WITH {LEGACY_CTES_SQL}, {_GRID_COUNTS_BODY_SQL}"


def contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy grid contact counts for every source id, zeros included."""
    return contacts.contact_counts(*_tables(spark, tables_dir), grid=LEGACY_GRID)


OCCUPIED_CONTACT_COUNTS_SQL = f"""
WITH {LEGACY_CTES_SQL}
SELECT source_id, count(*) FILTER (WHERE dist < 6) AS contacts FROM cand GROUP BY source_id
"""


def occupied_contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy grid contact counts for sources whose searched cells hold a person."""
    return contacts.occupied_contact_counts(*_tables(spark, tables_dir), LEGACY_GRID)


CONTACT_COUNTS_DISTINCT_SOURCES_SQL = (
    "WITH " + LEGACY_CTES_SQL.replace("FROM infected\n", "FROM (SELECT DISTINCT pid, x, y FROM infected)\n")
    + ", " + _GRID_COUNTS_BODY_SQL)


def contact_counts_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy grid contact counts with identical source rows merged first."""
    return contacts.contact_counts_distinct_sources(*_tables(spark, tables_dir), LEGACY_GRID)


def legacy_last_row_contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy final counts where an id's last row in a cell overwrites its others."""
    return contacts.legacy_last_row_contact_counts(read_people(spark, tables_dir),
                                                   read_infected_in_order(spark, tables_dir), LEGACY_GRID)


# --- Exact queries -----------------------------------------------------------

DISTANCE_JOIN_EXACT_SQL = f"WITH {EXACT_CTES_SQL} SELECT source_id, pid, dist FROM ex"


def distance_join_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source-person pair closer than 6 units."""
    return contacts.distance_join(*_tables(spark, tables_dir), radius=6.0, grid=None)


DISTANCE_JOIN_RADIUS_10_SQL = (f"WITH {EXACT_CTES_SQL} SELECT source_id, pid, dist FROM ex"
                               .replace("6.001", "10.001").replace("< 6)", "< 10)"))


def distance_join_radius_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source-person pair closer than 10 units."""
    return contacts.distance_join(*_tables(spark, tables_dir), radius=10.0, grid=None)


AT_RISK_EXACT_SQL = f"WITH {EXACT_CTES_SQL} SELECT DISTINCT pid FROM ex"


def at_risk_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids of people closer than 6 units to a source."""
    return contacts.at_risk(*_tables(spark, tables_dir), radius=6.0, grid=None)


CONTACT_COUNTS_EXACT_SQL = f"""
WITH {EXACT_CTES_SQL},
ids AS (SELECT DISTINCT pid AS source_id FROM infected),
hits AS (SELECT source_id, count(*) AS contacts FROM ex GROUP BY source_id)
SELECT ids.source_id, coalesce(hits.contacts, 0) AS contacts
FROM ids LEFT JOIN hits ON ids.source_id = hits.source_id
"""


def contact_counts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact contact counts for every source id, zeros included."""
    return contacts.contact_counts(*_tables(spark, tables_dir), radius=6.0, grid=None)


_REACHED_SQL = """
CAST(floor(ex.x / 5) + 1 + 2000 * floor(ex.y / 5) AS BIGINT) IN (
  SELECT CAST(floor((ex.source_x + dx) / 5) + 1 + 2000 * floor((ex.source_y + dy) / 5) AS BIGINT)
  FROM (VALUES (CAST(-5 AS DOUBLE)), (CAST(0 AS DOUBLE)), (CAST(5 AS DOUBLE))) AS ox(dx),
       (VALUES (CAST(-5 AS DOUBLE)), (CAST(0 AS DOUBLE)), (CAST(5 AS DOUBLE))) AS oy(dy)
  WHERE (dx >= 0 OR ex.source_x >= 5) AND (dy >= 0 OR ex.source_y >= 5))
"""

GRID_MISSED_CONTACTS_SQL = f"""
WITH {EXACT_CTES_SQL}
SELECT source_id, pid, dist, source_x, source_y, x, y FROM ex WHERE NOT ({_REACHED_SQL})
"""


def grid_missed_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact contacts the legacy grid search never compares."""
    return audit.grid_missed_contacts(*_tables(spark, tables_dir))


GRID_LOSS_SUMMARY_SQL = f"""
WITH {EXACT_CTES_SQL},
marked AS (SELECT pid, {_REACHED_SQL} AS found FROM ex)
SELECT count(*) AS exact_pairs, count(*) FILTER (WHERE found) AS grid_pairs,
       count(*) FILTER (WHERE NOT found) AS missed_pairs,
       count(DISTINCT pid) AS exact_at_risk, count(DISTINCT pid) FILTER (WHERE found) AS grid_at_risk
FROM marked
"""


def grid_loss_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy grid against exact search: pairs and at-risk people found by each."""
    return audit.grid_loss_summary(*_tables(spark, tables_dir))


EXPOSURES_PER_PERSON_SQL = f"""
WITH {EXACT_CTES_SQL}
SELECT pid, count(*) AS exposures, count(DISTINCT source_id) AS sources, min(dist) AS min_dist
FROM ex GROUP BY pid
"""


def exposures_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts, distinct sources and closest distance per exposed person."""
    return exposure.exposures_per_person(*_tables(spark, tables_dir))


PEOPLE_WITHOUT_CONTACT_SQL = f"""
WITH {EXACT_CTES_SQL}
SELECT DISTINCT pid FROM people WHERE pid NOT IN (SELECT pid FROM ex)
"""


def people_without_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People ids with no row closer than 6 units to any source."""
    return exposure.people_without_contact(*_tables(spark, tables_dir))


NEAREST_SOURCE_SQL = f"""
WITH {EXACT_CTES_SQL}
SELECT pid, source_id, dist FROM (
  SELECT pid, source_id, dist, row_number() OVER (PARTITION BY pid ORDER BY dist, source_id) AS rn FROM ex)
WHERE rn = 1
"""


def nearest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exposed person's closest source."""
    return exposure.nearest_source(*_tables(spark, tables_dir))


TOP_CONTACT_SOURCES_SQL = f"""
WITH counts AS ({CONTACT_COUNTS_EXACT_SQL})
SELECT row_number() OVER (ORDER BY contacts DESC, source_id) AS rank, source_id, contacts
FROM counts ORDER BY contacts DESC, source_id LIMIT 20
"""


def top_contact_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 source ids with most exact contacts, ranked."""
    return exposure.top_contact_sources(*_tables(spark, tables_dir))


CONTACT_COUNT_DISTRIBUTION_SQL = f"""
WITH counts AS ({CONTACT_COUNTS_EXACT_SQL})
SELECT contacts, count(*) AS sources FROM counts GROUP BY contacts
"""


def contact_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many source ids have each exact contact count."""
    return exposure.contact_count_distribution(*_tables(spark, tables_dir))


SECOND_DEGREE_AT_RISK_SQL = f"""
WITH {EXACT_CTES_SQL},
first_rows AS (SELECT DISTINCT x, y FROM ex),
first_ids AS (SELECT DISTINCT pid FROM ex),
near AS (
  SELECT DISTINCT fp.pid FROM fp JOIN first_rows f
    ON fp.x > f.x - 6.001 AND fp.x < f.x + 6.001 AND fp.y > f.y - 6.001 AND fp.y < f.y + 6.001
  WHERE sqrt((fp.x - f.x) * (fp.x - f.x) + (fp.y - f.y) * (fp.y - f.y)) < 6)
SELECT pid FROM near WHERE pid NOT IN (SELECT pid FROM first_ids)
"""


def second_degree_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People close to an at-risk person who are not at risk themselves."""
    return exposure.second_degree_at_risk(*_tables(spark, tables_dir))


DAILY_NEW_AT_RISK_SQL = f"""
WITH {EXACT_CTES_SQL.replace("fs AS (SELECT pid, x, y FROM infected",
                             "fs AS (SELECT pid, x, y, reported_at FROM infected")
                    .replace("fs.y AS source_y,", "fs.y AS source_y, fs.reported_at,")},
first_day AS (SELECT pid, min(CAST(timezone('UTC', reported_at) AS DATE)) AS day FROM ex GROUP BY pid)
SELECT day, count(*) AS new_at_risk FROM first_day GROUP BY day
"""


def daily_new_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People first put at risk on each UTC reporting day of the sources."""
    sources = read_table(spark, tables_dir, INFECTED).select(
        "pid", "x", "y", utc_day(F.col("reported_at")).alias("day"))
    return exposure.daily_new_at_risk(read_people(spark, tables_dir), sources)


RECENT_CONTACT_COUNTS_SQL = f"""
WITH {EXACT_CTES_SQL.replace("fs AS (SELECT pid, x, y FROM infected",
                             "fs AS (SELECT pid, x, y, reported_at FROM infected")
                    .replace("fp AS (SELECT pid, x, y FROM people", "fp AS (SELECT pid, x, y, seen_at FROM people")
                    .replace("fs.y AS source_y,", "fs.y AS source_y, fs.reported_at, fp.seen_at,")},
ids AS (SELECT DISTINCT pid AS source_id FROM infected),
hits AS (
  SELECT source_id, count(*) AS contacts FROM ex
  WHERE seen_at <= reported_at AND seen_at >= reported_at - INTERVAL 14 DAY
  GROUP BY source_id)
SELECT ids.source_id, coalesce(hits.contacts, 0) AS contacts
FROM ids LEFT JOIN hits ON ids.source_id = hits.source_id
"""


def recent_contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact contacts per source id of people seen in the 14 days up to its report."""
    people = read_table(spark, tables_dir, PEOPLE).select("pid", "x", "y", "seen_at")
    sources = read_table(spark, tables_dir, INFECTED).select("pid", "x", "y", "reported_at")
    return exposure.recent_contact_counts(people, sources)


_EXACT_WIDTH = exact_width(6.0)
_EXACT_REACH2 = (6.0 * (1.0 + 1e-6)) ** 2

CELL_LOAD_EXACT_SQL = f"""
WITH fp AS (SELECT x, y FROM people WHERE isfinite(x) AND isfinite(y)),
fs AS (SELECT x, y FROM infected WHERE isfinite(x) AND isfinite(y)),
np AS (
  SELECT CAST(floor(x / CAST('{_EXACT_WIDTH!r}' AS DOUBLE)) AS BIGINT) AS cx,
         CAST(floor(y / CAST('{_EXACT_WIDTH!r}' AS DOUBLE)) AS BIGINT) AS cy, count(*) AS people
  FROM fp GROUP BY ALL),
shifted AS (
  SELECT x, y, CAST(floor(x / CAST('{_EXACT_WIDTH!r}' AS DOUBLE)) AS BIGINT) + i AS cx,
         CAST(floor(y / CAST('{_EXACT_WIDTH!r}' AS DOUBLE)) AS BIGINT) + j AS cy
  FROM fs, (VALUES (-1), (0), (1)) AS oi(i), (VALUES (-1), (0), (1)) AS oj(j)),
gaps AS (
  SELECT cx, cy,
         greatest(0.0, CAST(cx AS DOUBLE) * CAST('{_EXACT_WIDTH!r}' AS DOUBLE) - x,
                  x - CAST(cx + 1 AS DOUBLE) * CAST('{_EXACT_WIDTH!r}' AS DOUBLE)) AS gx,
         greatest(0.0, CAST(cy AS DOUBLE) * CAST('{_EXACT_WIDTH!r}' AS DOUBLE) - y,
                  y - CAST(cy + 1 AS DOUBLE) * CAST('{_EXACT_WIDTH!r}' AS DOUBLE)) AS gy
  FROM shifted),
nc AS (
  SELECT cx, cy, count(*) AS source_copies FROM gaps
  WHERE gx * gx + gy * gy < CAST('{_EXACT_REACH2!r}' AS DOUBLE) GROUP BY ALL)
SELECT coalesce(np.cx, nc.cx) AS cx, coalesce(np.cy, nc.cy) AS cy, coalesce(people, 0) AS people,
       coalesce(source_copies, 0) AS source_copies, coalesce(people, 0) * coalesce(source_copies, 0) AS pairs
FROM np FULL JOIN nc ON np.cx = nc.cx AND np.cy = nc.cy
"""


def cell_load_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People, source copies and candidate pairs per cell of the exact search."""
    return exposure.cell_load_exact(*_tables(spark, tables_dir))


NEAREST_SOURCES_K_SQL = f"""
WITH {EXACT_CTES_SQL},
per_source AS (SELECT pid, source_id, min(dist) AS dist FROM ex GROUP BY pid, source_id),
ranked AS (
  SELECT pid, row_number() OVER (PARTITION BY pid ORDER BY dist, source_id) AS rank, source_id, dist
  FROM per_source)
SELECT pid, rank, source_id, dist FROM ranked WHERE rank <= 3
"""


def nearest_sources_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exposed person's three nearest distinct source ids."""
    return exposure.nearest_sources_k(*_tables(spark, tables_dir), k=3)


CONTACT_COUNTS_BY_RADIUS_SQL = f"""
WITH {EXACT_CTES_SQL.replace("6.001", "10.001").replace("< 6)", "< 10)")},
ids AS (SELECT DISTINCT pid AS source_id FROM infected),
radii AS (SELECT CAST(r AS DOUBLE) AS radius FROM (VALUES (2), (4), (6), (10)) AS t(r)),
hits AS (
  SELECT source_id, radius, count(*) AS contacts FROM ex JOIN radii ON ex.dist < radii.radius
  GROUP BY source_id, radius)
SELECT ids.source_id, radii.radius, coalesce(hits.contacts, 0) AS contacts
FROM ids CROSS JOIN radii
LEFT JOIN hits ON hits.source_id = ids.source_id AND hits.radius = radii.radius
"""


def contact_counts_by_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact contacts per source id at radii 2, 4, 6 and 10, from one join."""
    return exposure.contact_counts_by_radius(*_tables(spark, tables_dir))


def approx_at_risk_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct at-risk people (within 5%)."""
    return exposure.approx_at_risk_count(*_tables(spark, tables_dir))


def approx_contact_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of exact contacts per source id."""
    return exposure.approx_contact_quantiles(*_tables(spark, tables_dir))


def contact_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of ids linked by chains of closeness under 6 units."""
    return clusters.contact_clusters(*_tables(spark, tables_dir))


# --- Validation reports --------------------------------------------------------

_REPEATED_SQL = """
WITH per_position AS (
  SELECT pid, CASE WHEN x = 0 THEN 0.0 ELSE x END AS x, CASE WHEN y = 0 THEN 0.0 ELSE y END AS y, count(*) AS n
  FROM {table} GROUP BY ALL)
SELECT pid, sum(n) AS "rows", count(*) AS positions FROM per_position GROUP BY pid HAVING sum(n) > 1
"""
REPEATED_PERSON_IDS_SQL = _REPEATED_SQL.format(table="people")
REPEATED_SOURCE_IDS_SQL = _REPEATED_SQL.format(table="infected")


def repeated_person_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People ids on more than one row, with rows and distinct positions."""
    return validation.repeated_ids(read_people(spark, tables_dir))


def repeated_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids on more than one row, with rows and distinct positions."""
    return validation.repeated_ids(read_infected(spark, tables_dir))


INVALID_COORDINATES_SQL = """
SELECT 'people' AS input, pid, x, y FROM people WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)
UNION ALL
SELECT 'infected', pid, x, y FROM infected WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)
"""


def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose position is null, NaN or infinite."""
    return validation.invalid_coordinates(*_tables(spark, tables_dir))


OUT_OF_EXTENT_POINTS_SQL = """
WITH rows AS (SELECT 'people' AS input, pid, x, y FROM people UNION ALL SELECT 'infected', pid, x, y FROM infected)
SELECT input, pid, x, y,
       CASE WHEN x < 0 THEN 'west' WHEN x >= 10000 THEN 'east' ELSE 'south' END AS side
FROM rows WHERE isfinite(x) AND isfinite(y) AND (x < 0 OR y < 0 OR x >= 10000)
"""


def out_of_extent_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finite positions outside the legacy grid's range."""
    return validation.out_of_extent_points(*_tables(spark, tables_dir))
