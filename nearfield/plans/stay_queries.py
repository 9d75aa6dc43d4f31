"""Queries over the stays of a panel of people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearfield.operators import stays
from nearfield.sources.tables import read_table

STAYS = "stays"


def shared_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was at the same place as an infected person at the same time, and from when to when."""
    return stays.shared_stays(read_table(spark, tables_dir, STAYS), read_table(spark, tables_dir, "infected"))


_STAYS_SQL = """
s AS (SELECT pid, x, y, arrived_at, left_at FROM stays WHERE isfinite(x) AND isfinite(y) AND arrived_at < left_at),
o AS (SELECT a.pid AS a, b.pid AS b, greatest(a.arrived_at, b.arrived_at) AS started_at, least(a.left_at, b.left_at) AS ended_at
  FROM s a JOIN s b ON b.x > a.x - 6.001 AND b.x < a.x + 6.001 AND a.pid <> b.pid
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 6
    AND greatest(a.arrived_at, b.arrived_at) < least(a.left_at, b.left_at))
"""

SHARED_STAYS_SQL = f"""
WITH {_STAYS_SQL}
SELECT a AS source_id, b AS pid, started_at, ended_at FROM o WHERE a IN (SELECT pid FROM infected)
"""


def household_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who meet, and whether on most of the days on which both are followed."""
    return stays.household_contacts(read_table(spark, tables_dir, STAYS))


_HOUSEHOLDS_SQL = f"""{_STAYS_SQL},
met AS (SELECT a, b, count(DISTINCT day) AS days_met FROM (SELECT a, b,
    unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY)) AS day FROM o WHERE a < b) GROUP BY a, b),
days AS (SELECT DISTINCT pid, unnest(generate_series(arrived_at::DATE, left_at::DATE, INTERVAL 1 DAY)) AS day FROM s),
pairs AS (SELECT a AS pid_a, b AS pid_b, days_met, (SELECT count(*) FROM days p JOIN days q ON p.day = q.day
    WHERE p.pid = a AND q.pid = b) AS days_both FROM met),
households AS (SELECT *, days_met >= 3 AND 2 * days_met > days_both AS household FROM pairs)
"""

HOUSEHOLD_CONTACTS_SQL = f"WITH {_HOUSEHOLDS_SQL} SELECT * FROM households"


def household_attack_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often infection is followed by a case, among household and among chance contacts."""
    return stays.household_attack_rates(read_table(spark, tables_dir, STAYS), read_table(spark, tables_dir, "infected"))


HOUSEHOLD_ATTACK_RATES_SQL = f"""
WITH {_HOUSEHOLDS_SQL},
f AS (SELECT pid, min(reported_at) AS first FROM infected GROUP BY pid),
ways AS (SELECT pid_a AS source, pid_b AS contact, household FROM households
  UNION ALL SELECT pid_b, pid_a, household FROM households),
n AS (SELECT household, count(*) AS contacts,
    count(*) FILTER (epoch_us(c.first) - epoch_us(f.first) BETWEEN 1 AND 336 * 3600000000) AS cases
  FROM ways JOIN f ON f.pid = source LEFT JOIN f c ON c.pid = contact GROUP BY household)
SELECT kind, coalesce(contacts, 0) AS contacts, coalesce(cases, 0) AS secondary_cases,
  CASE WHEN contacts > 0 THEN cases / contacts END AS attack_rate
FROM (VALUES ('household', true), ('chance', false)) k(kind, h) LEFT JOIN n ON n.household = k.h
"""
