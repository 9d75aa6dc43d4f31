"""The daily at-risk upsert: one row per exposed person, independent of batch order."""

import datetime

from pyspark.sql import functions as F

from brute import exact_pairs
from nearfield.functions.days import utc_day
from nearfield.operators import exposure
from nearfield.plans import upsert

PEOPLE = [(1, 100, 100), (2, 103, 104), (3, 50, 50), (1, 51, 50), (4, 500, 500)]
# (pid, x, y, reported_at): two days, one row reported late at night UTC, one null.
INFECTED = [
    (100, 101.0, 100.0, datetime.datetime(2026, 2, 3, 23, 30)),
    (101, 50.0, 52.0, datetime.datetime(2026, 2, 2, 8, 0)),
    (102, 100.0, 101.0, None),
    (103, 52.0, 50.0, datetime.datetime(2026, 2, 5, 0, 15)),
]


def expected():
    out = {}
    for pid, x, y, ts in INFECTED:
        day = ts.date() if ts else None
        for _, person, _ in exact_pairs(PEOPLE, [(pid, x, y)]):
            n, first = out.get(person, (0, None))
            if day is not None and (first is None or day < first):
                first = day
            out[person] = (n + 1, first)
    return sorted((p, n, d) for p, (n, d) in out.items())


def infected_df(spark):
    return spark.createDataFrame(INFECTED, "pid BIGINT, x DOUBLE, y DOUBLE, reported_at TIMESTAMP")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_days_in_one_run(spark, points, fresh_dir):
    assert rows(upsert.merge_new_sources(points(PEOPLE), infected_df(spark), fresh_dir + "/table")) == expected()


def test_days_in_separate_runs(spark, points, fresh_dir):
    people, table = points(PEOPLE), fresh_dir + "/table"
    days = [infected_df(spark).filter(c)
            for c in ("day(reported_at) = 5", "reported_at is null", "day(reported_at) in (2, 3)")]
    upsert.merge_new_sources(people, days[0], table)
    upsert.merge_new_sources(people, days[1], table)
    partial = rows(upsert.merge_new_sources(people, days[1].unionByName(days[0]), table))
    assert partial != expected()
    assert rows(upsert.merge_new_sources(people, infected_df(spark), table)) == expected()
    # Everything is covered now: another run changes nothing.
    assert rows(upsert.merge_new_sources(people, infected_df(spark), table)) == expected()


def test_late_and_repeated_sources_count_once(spark, points, fresh_dir):
    people, table, infected = points(PEOPLE), fresh_dir + "/table", infected_df(spark)
    # Source 101 was reported on a day that is merged before it arrives.
    other = spark.createDataFrame([(104, 9.0, 9.0, INFECTED[1][3])], infected.schema)
    upsert.merge_new_sources(people, infected.filter("pid != 101").unionByName(other), table)
    assert rows(upsert.merge_new_sources(people, infected, table)) == expected()
    # The same row a second time is one more exposure for each of its contacts.
    twice = infected.unionByName(infected.filter("pid = 101"))
    again = {r["pid"]: r["exposures"] for r in upsert.merge_new_sources(people, twice, table).collect()}
    once = {person: n for person, n, _ in expected()}
    of_101 = [person for _, person, _ in exact_pairs(PEOPLE, [(101, 50.0, 52.0)])]
    assert of_101 and again == {person: n + of_101.count(person) for person, n in once.items()}


def test_unfinished_run_is_finished(spark, points, fresh_dir):
    table, infected = fresh_dir + "/table", infected_df(spark)
    log = upsert.BatchTable(spark, table + "/sources", upsert.LOG_SCHEMA)
    upsert._log_new_sources(infected, log)
    # Null times and the days from 2 to 5 February, which two stretches of seven days share.
    assert len(log.batches()) >= 2
    assert rows(upsert.merge_new_sources(points(PEOPLE), infected, table)) == expected()


def test_no_sources_or_no_contacts(spark, points, fresh_dir):
    assert rows(upsert.merge_new_sources(points(PEOPLE), infected_df(spark).limit(0), fresh_dir + "/a")) == []
    assert rows(upsert.merge_new_sources(points([(1, 9000, 9000)]), infected_df(spark), fresh_dir + "/b")) == []


def test_daily_new_at_risk(spark, points):
    src = infected_df(spark).select("pid", "x", "y", utc_day(F.col("reported_at")).alias("day"))
    got = sorted(((r["day"] or datetime.date.min), r["new_at_risk"])
                 for r in exposure.daily_new_at_risk(points(PEOPLE), src).collect())
    per_day = {}
    for _, _, day in expected():
        per_day[day] = per_day.get(day, 0) + 1
    assert got == sorted(((d or datetime.date.min), n) for d, n in per_day.items())


def test_utc_day_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(datetime.datetime(2026, 2, 3, 23, 30, tzinfo=datetime.timezone.utc),)],
                                   "t TIMESTAMP")
        assert df.select(utc_day(F.col("t")).alias("d")).collect()[0]["d"] == datetime.date(2026, 2, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_recent_contact_counts(spark):
    day = datetime.datetime
    people = [(1, 100.0, 100.0, day(2026, 2, 10, 12)), (2, 101.0, 100.0, day(2026, 2, 1, 11, 59)),
              (3, 100.0, 102.0, None), (4, 102.0, 102.0, day(2026, 2, 15, 12, 0, 1)),
              (5, 103.0, 100.0, day(2026, 2, 1, 12)), (6, 500.0, 500.0, day(2026, 2, 10))]
    sources = [(100, 100.0, 100.0, day(2026, 2, 15, 12)), (101, 500.0, 505.0, day(2026, 2, 11)),
               (102, 101.0, 101.0, None)]
    p = spark.createDataFrame(people, "pid BIGINT, x DOUBLE, y DOUBLE, seen_at TIMESTAMP")
    s = spark.createDataFrame(sources, "pid BIGINT, x DOUBLE, y DOUBLE, reported_at TIMESTAMP")
    got = {r["source_id"]: r["contacts"] for r in exposure.recent_contact_counts(p, s).collect()}
    # Source 100: person 1 (5 days before) and person 5 (exactly 14 days before) count;
    # person 2 is a minute too early, person 3 has no time, person 4 is after the report.
    # Source 101 is exactly 5 away from person 6 and reported a day later; source 102 has no time.
    assert got == {100: 2, 101: 1, 102: 0}
