"""Queries over the log of position reports and the log of case changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import hotspots, last_seen, meetings, region
from nearfield.operators.contacts import contact_counts
from nearfield.operators.join import exact_search, join_pairs, prepare
from nearfield.session import Scratch, scratch_path
from nearfield.sources.tables import read_infected, read_people, read_table, watch_pattern
from nearfield.streaming import cases, contacts
from nearfield.streaming.meetings import start_meetings

REPORTS = "position_reports"
CHANGES = "case_changes"


def encounter_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who met an infected person, when and for how long."""
    return meetings.encounter_episodes(read_table(spark, tables_dir, REPORTS),
                                       read_table(spark, tables_dir, "infected"))


_MEETINGS_SQL = """
r AS (SELECT pid, x, y, seen_at FROM position_reports WHERE isfinite(x) AND isfinite(y) AND seen_at IS NOT NULL),
met AS (SELECT a.pid AS source_id, b.pid, greatest(a.seen_at, b.seen_at) AS met_at
  FROM (SELECT * FROM r WHERE pid IN (SELECT pid FROM infected)) a JOIN r b
    ON b.x > a.x - 6.001 AND b.x < a.x + 6.001 AND a.pid <> b.pid
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 6
    AND abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= 900000000)
"""

ENCOUNTER_EPISODES_SQL = f"""
WITH {_MEETINGS_SQL},
marked AS (SELECT *, CASE WHEN epoch_us(met_at) - epoch_us(lag(met_at) OVER w) <= 900000000 THEN 0 ELSE 1 END AS fresh
  FROM met WINDOW w AS (PARTITION BY source_id, pid ORDER BY met_at)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY source_id, pid ORDER BY met_at ROWS UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT source_id, pid, min(met_at) AS started_at, max(met_at) AS ended_at, count(*) AS meetings
FROM numbered GROUP BY source_id, pid, episode
"""


def exposure_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone linked to an infected person by meetings in the order they happened."""
    return meetings.exposure_chains(read_table(spark, tables_dir, REPORTS), read_table(spark, tables_dir, "infected"))


def late_report_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts per source id without and with the reports that arrived over an hour late."""
    late = F.unix_micros("batch_at") - F.unix_micros("seen_at") > 3_600_000_000
    reports = read_table(spark, tables_dir, REPORTS).select("pid", "x", "y", F.coalesce(late, F.lit(False))
                                                            .cast("int").alias("late"))
    sources = read_infected(spark, tables_dir)
    pairs = join_pairs(prepare(reports, sources, exact_search(), people_cols=("late",)), 6.0)
    zeros = sources.select(F.col("pid").alias("source_id"), F.lit(0).alias("one"), F.lit(0).alias("late"))
    sums = (zeros.unionByName(pairs.select("source_id", F.lit(1).alias("one"), "late"))
            .groupBy("source_id").agg(F.sum("one").alias("all_contacts"), F.sum("late").alias("added")))
    return sums.select("source_id", (F.col("all_contacts") - F.col("added")).alias("on_time_contacts"),
                       "all_contacts", "added")


LATE_REPORT_EFFECT_SQL = """
WITH pairs AS (SELECT s.pid, coalesce(epoch_us(r.batch_at) - epoch_us(r.seen_at) > 3600000000, false) AS late
  FROM infected s JOIN position_reports r ON r.x > s.x - 6.001 AND r.x < s.x + 6.001
  WHERE isfinite(s.x) AND isfinite(s.y) AND isfinite(r.x) AND isfinite(r.y)
    AND sqrt((r.x - s.x) * (r.x - s.x) + (r.y - s.y) * (r.y - s.y)) < 6)
SELECT i.pid AS source_id, count(p.pid) FILTER (NOT p.late) AS on_time_contacts, count(p.pid) AS all_contacts,
  count(p.pid) FILTER (p.late) AS added
FROM (SELECT DISTINCT pid FROM infected) i LEFT JOIN pairs p ON p.pid = i.pid GROUP BY i.pid
"""


def secondary_attack_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source id, its distinct contacts and the share that became cases within 14 days."""
    infected = read_table(spark, tables_dir, "infected")
    pairs = join_pairs(prepare(read_people(spark, tables_dir), read_infected(spark, tables_dir), exact_search()), 6.0)
    met = pairs.filter("source_id != pid").select("source_id", "pid").distinct()
    first = Scratch(spark, "first-reports").keep(infected.groupBy("pid").agg(F.min("reported_at").alias("first")))
    later = F.unix_micros("contact_first") - F.unix_micros("first")
    case = F.coalesce((later > 0) & (later <= 14 * 86_400_000_000), F.lit(False))
    # Contacts get their own first report, then are summed per source.
    cases_ = met.join(first.withColumnRenamed("first", "contact_first"), "pid", "left").join(
        first.select(F.col("pid").alias("source_id"), "first"), "source_id").select("source_id", F.lit(1)
                                                                                    .alias("one"), case.cast("int")
                                                                                    .alias("case"))
    zeros = first.select(F.col("pid").alias("source_id"), F.lit(0).alias("one"), F.lit(0).alias("case"))
    sums = zeros.unionByName(cases_).groupBy("source_id").agg(F.sum("one").alias("contacts"), F.sum("case")
                                                              .alias("secondary_cases"))
    return sums.withColumn("attack_rate", F.when(F.col("contacts") > 0, F.col("secondary_cases") / F.col("contacts")))


SECONDARY_ATTACK_RATE_SQL = """
WITH f AS (SELECT pid, min(reported_at) AS first FROM infected GROUP BY pid),
met AS (SELECT DISTINCT s.pid AS source_id, p.pid FROM infected s JOIN people p
    ON p.x > s.x - 6.001 AND p.x < s.x + 6.001 AND p.pid <> s.pid
  WHERE isfinite(s.x) AND isfinite(s.y) AND isfinite(p.x) AND isfinite(p.y)
    AND sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) < 6),
n AS (SELECT f.pid AS source_id, count(met.pid) AS contacts,
    count(met.pid) FILTER (c.first > f.first AND epoch_us(c.first) - epoch_us(f.first) <= 14 * 86400000000) AS secondary_cases
  FROM f LEFT JOIN met ON met.source_id = f.pid LEFT JOIN f c ON c.pid = met.pid GROUP BY f.pid)
SELECT *, CASE WHEN contacts > 0 THEN secondary_cases / contacts END AS attack_rate FROM n
"""


def corrected_contact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of each current source, kept from the log of case changes."""
    work = scratch_path(spark, "case-changes")
    changes = spark.readStream.schema(cases.CHANGES_SCHEMA).parquet(watch_pattern(tables_dir, CHANGES))
    cases.start_current_cases(changes, f"{work}/cases", f"{work}/checkpoint").awaitTermination()
    return contact_counts(read_people(spark, tables_dir), cases.current_sources(spark, f"{work}/cases"))


CORRECTED_CONTACT_COUNTS_SQL = """
WITH last AS (SELECT * FROM case_changes QUALIFY row_number() OVER (PARTITION BY pid ORDER BY change_no DESC) = 1),
s AS (SELECT * FROM last WHERE coalesce(lower(trim(status)), '') <> 'withdrawn'),
hits AS (SELECT s.pid FROM s JOIN people p ON p.x > s.x - 6.001 AND p.x < s.x + 6.001
  WHERE isfinite(s.x) AND isfinite(s.y) AND isfinite(p.x) AND isfinite(p.y)
    AND sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) < 6)
SELECT s.pid AS source_id, count(hits.pid) AS contacts FROM s LEFT JOIN hits ON hits.pid = s.pid GROUP BY s.pid
"""


def streaming_hourly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports near a source per hour, as they stream in, late ones in their own hour."""
    work = scratch_path(spark, "hourly-alerts")
    reports = spark.readStream.schema(contacts.REPORTS_SCHEMA).parquet(watch_pattern(tables_dir, REPORTS))
    static = contacts.prepare_static_sources(read_infected(spark, tables_dir))
    contacts.start_hourly_alerts(reports, static, f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    return contacts.hourly_alerts(spark, f"{work}/alerts")


STREAMING_HOURLY_ALERTS_SQL = """
SELECT to_timestamp(epoch_us(seen_at) // 3600000000 * 3600) AS window_start, count(*) AS alerts
FROM position_reports r
WHERE isfinite(x) AND isfinite(y) AND epoch_us(batch_at) - epoch_us(seen_at) BETWEEN 0 AND 72 * 3600000000
  AND EXISTS (SELECT 1 FROM infected s WHERE isfinite(s.x) AND isfinite(s.y) AND s.x > r.x - 6.001 AND s.x < r.x + 6.001
    AND sqrt((r.x - s.x) * (r.x - s.x) + (r.y - s.y) * (r.y - s.y)) < 6)
GROUP BY 1
"""


def encounter_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when meetings with infected people cluster."""
    return hotspots.encounter_hotspots(read_table(spark, tables_dir, REPORTS), read_table(spark, tables_dir, "infected"))


ENCOUNTER_HOTSPOTS_SQL = """
WITH RECURSIVE r AS (SELECT pid, x, y, seen_at, min(arrival_no) AS id, pid IN (SELECT pid FROM infected) AS source
  FROM position_reports WHERE isfinite(x) AND isfinite(y) AND seen_at IS NOT NULL GROUP BY pid, x, y, seen_at),
near AS MATERIALIZED (SELECT a.id AS a, b.id AS b, a.pid <> b.pid AND (a.source OR b.source) AS meeting
  FROM r a JOIN r b ON b.x > a.x - 6.001 AND b.x < a.x + 6.001 AND a.id <> b.id
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 6
    AND abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= 900000000),
points AS MATERIALIZED (SELECT DISTINCT a AS id FROM near WHERE meeting),
links AS MATERIALIZED (SELECT a, b FROM near WHERE a IN (FROM points) AND b IN (FROM points)),
dense AS MATERIALIZED (SELECT a AS id FROM links GROUP BY a HAVING count(*) >= 5),
reached AS (SELECT id AS root, id FROM dense
  UNION SELECT root, b FROM reached JOIN links ON a = id WHERE b IN (FROM dense) AND b > root),
cores AS MATERIALIZED (SELECT id, min(root) AS hotspot_id FROM reached GROUP BY id),
members AS (SELECT hotspot_id, id FROM cores UNION SELECT hotspot_id, b FROM cores JOIN links ON a = id WHERE b NOT IN (FROM dense))
SELECT hotspot_id, avg(x) AS x, avg(y) AS y, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS points,
  count(DISTINCT pid) AS people
FROM members JOIN r USING (id) GROUP BY hotspot_id
"""


def position_at_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each infected person was last seen before the case was reported."""
    return last_seen.position_at_report(read_table(spark, tables_dir, "infected"), read_table(spark, tables_dir, REPORTS))


POSITION_AT_REPORT_SQL = """
WITH i AS (SELECT row_number() OVER () AS row, pid, reported_at FROM infected),
found AS (SELECT i.row, r.* FROM i JOIN position_reports r ON r.pid = i.pid AND r.seen_at <= i.reported_at
  WHERE isfinite(x) AND isfinite(y) QUALIFY row_number() OVER (PARTITION BY i.row ORDER BY seen_at DESC, arrival_no DESC) = 1)
SELECT i.pid AS source_id, reported_at, arrival_no, seen_at, x, y FROM i LEFT JOIN found USING (row)
"""


CITY_CENTRE = region.Area(200, 400, 200, 400)


def region_contacts(spark: SparkSession, tables_dir: str, area: region.Area = CITY_CENTRE) -> DataFrame:
    """Who was in an area, when, and how often close to an infected person."""
    store = scratch_path(spark, "reports-by-place")
    region.store_by_place(read_table(spark, tables_dir, REPORTS), store)
    return region.region_contacts(region.reports_in(spark, store, area), read_infected(spark, tables_dir))


REGION_CONTACTS_SQL = """
WITH r AS (SELECT * FROM position_reports WHERE x >= 200 AND x < 400 AND y >= 200 AND y < 400),
n AS (SELECT r.pid, count(*) AS contacts FROM r JOIN infected s ON s.x > r.x - 6.001 AND s.x < r.x + 6.001
  WHERE isfinite(s.x) AND isfinite(s.y) AND sqrt((r.x - s.x) * (r.x - s.x) + (r.y - s.y) * (r.y - s.y)) < 6 GROUP BY r.pid)
SELECT pid, count(*) AS reports, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at, coalesce(any_value(contacts), 0) AS contacts
FROM r LEFT JOIN n USING (pid) GROUP BY pid
"""


def streaming_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meeting with an infected person, written as soon as both reports have streamed in."""
    work = scratch_path(spark, "meetings")
    reports = spark.readStream.schema(contacts.REPORTS_SCHEMA).parquet(watch_pattern(tables_dir, REPORTS))
    start_meetings(reports, read_infected(spark, tables_dir), f"{work}/met", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/met")


STREAMING_MEETINGS_SQL = """
WITH r AS (SELECT *, pid IN (SELECT pid FROM infected) AS source FROM position_reports
  WHERE isfinite(x) AND isfinite(y) AND epoch_us(batch_at) - epoch_us(seen_at) BETWEEN 0 AND 72 * 3600000000)
SELECT a.pid AS source_id, a.arrival_no AS source_arrival_no, b.pid, b.arrival_no, greatest(a.seen_at, b.seen_at) AS met_at
FROM r a JOIN r b ON b.x > a.x - 6.001 AND b.x < a.x + 6.001 AND a.pid <> b.pid
WHERE a.source AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 6
  AND abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= 900000000
"""
