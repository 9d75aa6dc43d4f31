"""Hotspots, stays, nearest sources, last positions, areas and periods against plain Python.

All rows are made up for the tests."""

import datetime
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nearfield.config import SkewPolicy
from nearfield.operators import adaptive, hotspots, infection, last_seen, nearest, periods, region, stays
from nearfield.streaming.meetings import start_meetings

START = datetime.datetime(2026, 2, 2)
REPORTS = "arrival_no BIGINT, pid BIGINT, x DOUBLE, y DOUBLE, seen_at TIMESTAMP"
STAYS = "pid BIGINT, x DOUBLE, y DOUBLE, arrived_at TIMESTAMP, left_at TIMESTAMP"


def minutes(n):
    return datetime.timedelta(minutes=n)


def near(a, b):
    return math.dist(a[2:4], b[2:4]) < 6 and abs(a[4] - b[4]) <= minutes(15)


def plain_hotspots(rows, sources):
    once = {}
    for r in sorted(rows):
        once.setdefault(r[1:], r)
    rows = list(once.values())
    points = [a for a in rows if any(near(a, b) and a[1] != b[1] and {a[1], b[1]} & sources for b in rows)]
    close = {a[0]: [b for b in points if b[0] != a[0] and near(a, b)] for a in points}
    dense = {a[0] for a in points if len(close[a[0]]) >= 5}
    root = {}
    for i in sorted(dense):
        waiting = [i]
        while waiting:
            k = waiting.pop()
            if k not in root:
                root[k] = i
                waiting += [b[0] for b in close[k] if b[0] in dense]
    members = defaultdict(set)
    for a in points:
        for r in {root[a[0]]} if a[0] in dense else {root[b[0]] for b in close[a[0]] if b[0] in dense}:
            members[r].add(a)
    return {r: (len(m), len({a[1] for a in m}), min(a[4] for a in m), max(a[4] for a in m)) for r, m in members.items()}


@pytest.mark.parametrize("skew", [None, SkewPolicy(rows_per_task=7, pairs_per_task=20)])
def test_hotspots(spark, skew):
    rng, rows = random.Random(5), []
    for k in range(700):
        # A third of all reports come from one crowded corner.
        size = 9 if k % 3 == 0 else 90
        rows.append((k, rng.randrange(60), float(rng.randrange(size)), rng.random() * size,
                     START + minutes(rng.randrange(0, 60 if size == 9 else 240, 5))))
    rows += [(1000 + k, *r[1:]) for k, r in enumerate(rows[:20])]
    rows += [(1500 + 10 * g + k, k, 500.0 + 100 * g + k % 2, 3.0, START + minutes(k)) for g in range(4) for k in range(4 + g)]
    far = 3e9
    rows += [(2000 + k, k, far + k % 3, -far, START) for k in range(8)]
    bad = [(3000, 1, None, 1.0, START), (3001, 1, math.nan, 1.0, START), (3002, 1, 1.0, 1.0, None)]
    sources = {1, 2, 3, 30}
    got = hotspots.encounter_hotspots(spark.createDataFrame(rows + bad, REPORTS),
                                      spark.createDataFrame([(s,) for s in sources] * 2, "pid BIGINT"), skew=skew).collect()
    assert {r.hotspot_id: (r.points, r.people, r.started_at, r.ended_at) for r in got} == plain_hotspots(rows, sources)
    assert len(got) > 3


def overlap(a, b):
    since, until = max(a[3], b[3]), min(a[4], b[4])
    return (since, until) if a[0] != b[0] and math.dist(a[1:3], b[1:3]) < 6 and since < until else None


def made_up_stays(rng, count):
    rows = []
    for _ in range(count):
        since = START + minutes(rng.randrange(0, 60 * 24 * 20, 30))
        # From half an hour to years.
        until = since + minutes(rng.choice([30, 30, 120, 240, 1440, 32 * 60, 64 * 60, 600_000, 3_000_000]))
        rows.append((rng.randrange(14), float(rng.randrange(30)), float(rng.randrange(12)), since, until))
    return rows + rows[:5]


def test_stays(spark):
    rows = made_up_stays(random.Random(8), 150)
    bad = [(1, None, 1.0, START, START + minutes(9)), (1, 1.0, 1.0, START, START), (1, 1.0, 1.0, None, START),
           (2, 1.0, 1.0, START + minutes(5), START)]
    table = spark.createDataFrame(rows + bad, STAYS)
    found = [(a[0], b[0], *o) for a in rows for b in rows for o in [overlap(a, b)] if o]
    got = stays.shared_stays(table, spark.createDataFrame([(3,), (4,), (3,)], "pid BIGINT")).collect()
    assert Counter(map(tuple, got)) == Counter(f for f in found if f[0] in (3, 4))

    days = lambda since, until: {since.date() + datetime.timedelta(k) for k in range((until.date() - since.date()).days + 1)}
    met, covered = defaultdict(set), defaultdict(set)
    for a, b, *when in found:
        met[min(a, b), max(a, b)] |= days(*when)
    for r in rows:
        covered[r[0]] |= days(*r[3:])
    wanted = {pair: (len(m), len(covered[pair[0]] & covered[pair[1]])) for pair, m in met.items()}
    got = stays.household_contacts(table).collect()
    assert {(r.pid_a, r.pid_b): (r.days_met, r.days_both) for r in got} == wanted
    assert all(r.household == (r.days_met >= 3 and 2 * r.days_met > r.days_both) for r in got)


def test_near_rows_of_the_copied_side(spark):
    # Row 2 is near both rows of the left side, across the edges of blocks; row 3 is near none.
    schema = "id BIGINT, x DOUBLE, y DOUBLE, at BIGINT"
    left = spark.createDataFrame([(0, 11.0, 0.0, 0), (1, 13.0, 0.0, 9)], schema)
    right = spark.createDataFrame([(2, 12.0, 1.0, 5), (3, 19.0, 0.0, 5)], schema)
    got = hotspots.near_pairs(left, right, 6.0, 10, how="right_semi")
    assert got.columns == ["b_id", "b_x", "b_y", "b_at"] and {r.b_id for r in got.collect()} == {2}


def test_nearest_source_anywhere(spark, points):
    rng = random.Random(3)
    spots = [(rng.uniform(-1, 1) * 10 ** rng.randint(0, 6), rng.uniform(-1, 1) * 10 ** rng.randint(0, 6)) for _ in range(300)]
    people = [(k % 200, *spot) for k, spot in enumerate(spots)] + [(900, 1e12, -1e12), (901, None, 1), (902, math.inf, 1), (903, 4, 4)]
    sources = [(k, *spot) for k, spot in enumerate(spots[::9])] + [(70, 4, 8), (60, 4, 0), (80, -1e12, 5), (81, math.nan, 5)]
    wanted = {}
    for pid, x, y in people:
        if x is not None and math.isfinite(x):
            best = min((math.sqrt((x - a) ** 2 + (y - b) ** 2), s) for s, a, b in sources if math.isfinite(a))
            wanted[pid] = min(best, wanted.get(pid, best))
    got = nearest.nearest_source(points(people), points(sources)).collect()
    assert {r.pid: (r.dist, r.source_id) for r in got} == wanted
    assert nearest.nearest_source(points(people), points([(1, None, 1)])).collect() == []


def rows_of_last_join(node):
    """How many rows the join nearest to the result gave, from a plan that was run."""
    if "Join" in node.nodeName():
        return node.metrics().apply("numOutputRows").value()
    return rows_of_last_join(node.children().apply(0))


@pytest.mark.parametrize("length, lists", [(1000, 1), (7, 6)])
def test_people_meet_lists_of_sources(spark, points, monkeypatch, length, lists):
    monkeypatch.setattr(nearest, "LIST_LENGTH", length, raising=False)
    monkeypatch.setattr(nearest, "CELL", 1024.0)
    rng = random.Random(8)
    people = [(k, rng.randrange(60), rng.randrange(60)) for k in range(300)]
    # Forty sources at different places, many of them equally far from someone.
    sources = [(1000 - k, 7 * (k % 8), 9 * (k // 8)) for k in range(40)]
    adaptive_before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = nearest.nearest_source(points(people), points(sources))
        got = {r.pid: (r.dist, r.source_id) for r in found.collect()}
        joined = rows_of_last_join(found._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive_before)
    assert got == {p: min((math.sqrt((x - a) ** 2 + (y - b) ** 2), s) for s, a, b in sources) for p, x, y in people}
    assert joined == 300 * lists


def test_last_position_of_a_very_common_id(spark):
    rng = random.Random(6)
    reports = [(k, 7 if k % 3 else rng.randrange(9), rng.choice([1.0, 2.0, None, math.inf]), 3.0,
                rng.choice([None, START + minutes(rng.randrange(0, 3000, 20))])) for k in range(500)]
    asked = [(rng.choice([7, rng.randrange(12)]), rng.choice([None, START + minutes(rng.randrange(-100, 5000, 20))]))
             for _ in range(120)]
    wanted = []
    for pid, at in asked:
        known = [r for r in reports if at and r[1] == pid and r[4] and r[4] <= at and r[2] and math.isfinite(r[2])]
        last = max(known, key=lambda r: (r[4], r[0]), default=(None,) * 5)
        wanted.append((pid, at, last[0], last[4], last[2], last[3]))
    got = last_seen.position_at_report(spark.createDataFrame(asked, "pid BIGINT, reported_at TIMESTAMP"),
                                       spark.createDataFrame(reports, REPORTS)).collect()
    assert Counter(map(tuple, got)) == Counter(wanted)


def test_adaptive_cells_keep_their_limit(points):
    rng = random.Random(2)
    people = [(k, rng.uniform(-300, 300), rng.uniform(-300, 300)) for k in range(800)] + [(k, 7, 7) for k in range(60)]
    rows = adaptive.adaptive_cells(points(people), points(people[::7]), most_people=20, top_level=6).collect()
    assert all(r.level == 0 or r.people <= 20 for r in rows)
    inside = lambda r, x, y: (x // (5 * 2 ** r.level), y // (5 * 2 ** r.level)) == (r.cell_x, r.cell_y)
    assert all(sum(inside(r, x, y) for r in rows) == 1 for _, x, y in people)
    assert (sum(r.people for r in rows), sum(r.infected for r in rows)) == (len(people), len(people[::7]))


def test_areas_read_few_files(spark, fresh_dir, points):
    rng = random.Random(9)
    rows = [(k, k % 40, rng.uniform(0, 2000), rng.uniform(0, 2000), START + minutes(k)) for k in range(4000)]
    rows += [(5000 + k, 1, 150.0, 150.0, None) for k in range(1000)] + [(9000, 2, None, 1.0, START)]
    region.store_by_place(spark.createDataFrame(rows, REPORTS), fresh_dir, rows_per_file=200)
    assert spark.read.parquet(f"{fresh_dir}/reports").count() == len(rows)
    area = region.Area(100, 300, 100, 200)
    found = region.reports_in(spark, fresh_dir, area)
    assert sorted(r.arrival_no for r in found.collect()) == sorted(
        r[0] for r in rows if r[2] is not None and 100 <= r[2] < 300 and 100 <= r[3] < 200)
    assert len(found.inputFiles()) <= 12
    assert region.reports_in(spark, fresh_dir, region.Area(9000, 9001, 0, 1)).collect() == []
    # Cut in two, the parts add up.
    sources = points([(k, 10 * k, 150) for k in range(40)])
    count = lambda a: Counter({(r.pid, c): r[c] for r in region.region_contacts(region.reports_in(spark, fresh_dir, a), sources)
                               .collect() for c in ("reports", "contacts")})
    assert count(area) == count(region.Area(100, 170, 100, 200)) + count(region.Area(170, 300, 100, 200))


def test_periods_from_stored_days(spark, fresh_dir):
    rng = random.Random(1)
    people = [(rng.randrange(6000), rng.uniform(0, 300), rng.uniform(0, 300)) for _ in range(9000)]
    cases = [(k, rng.uniform(0, 300), rng.uniform(0, 300), START + datetime.timedelta(days=rng.choice([0, 1, 3, 4, 8])))
             for k in range(400)] + [(1, -900.0, 1.0, START + datetime.timedelta(days=2)), (2, 1.0, 1.0, None)]
    people_table = spark.createDataFrame(people, "pid BIGINT, x DOUBLE, y DOUBLE")
    table = spark.createDataFrame(cases, "pid BIGINT, x DOUBLE, y DOUBLE, reported_at TIMESTAMP")
    store, late = f"{fresh_dir}/days", F.col("reported_at") >= F.lit(START + datetime.timedelta(days=4))
    periods.store_summaries(periods.summarise_days(people_table, table.filter(~late)), store)
    files = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(store)
                     for f in names if f.endswith("parquet")}
    stored = files()
    periods.store_summaries(periods.summarise_days(people_table, table.filter(late)), store)
    assert len(stored) == 4 and stored.items() <= files().items() and len(files()) == 6
    exposed = defaultdict(set)
    for _, x, y, at in cases:
        if at:
            exposed[at.date()] |= {p for p, a, b in people if math.dist((x, y), (a, b)) < 6}
    got = periods.people_in_periods(spark.read.parquet(store)).collect()
    assert len(got) == 6 * 7 // 2
    for first, last, estimate in got:
        true = len(set().union(*(p for d, p in exposed.items() if first <= d <= last)))
        assert abs(estimate - true) <= 0.05 * true


def test_streamed_meetings_survive_a_restart(spark, fresh_dir):
    rng, rows = random.Random(4), []
    for batch in range(6):
        at = START + datetime.timedelta(days=2 * batch)
        for _ in range(60):
            late = minutes(rng.choice([0, 5, 10, 15, 20, 72 * 60, 72 * 60 + 1, 48 * 60]))
            rows.append((len(rows), at, rng.randrange(12), float(rng.randrange(12)), 1.0, at - late))
    schema = "arrival_no BIGINT, batch_at TIMESTAMP, pid BIGINT, x DOUBLE, y DOUBLE, seen_at TIMESTAMP"
    sources = spark.createDataFrame([(1,), (2,)], "pid BIGINT")
    for half in (rows[:180], rows[180:]):
        for k in range(0, 180, 60):
            spark.createDataFrame(half[k:k + 60], schema).coalesce(1).write.mode("append").parquet(f"{fresh_dir}/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{fresh_dir}/in")
        query = start_meetings(stream, sources, f"{fresh_dir}/out", f"{fresh_dir}/checkpoint")
        query.awaitTermination()
    # Reports that nothing can meet any more have left the state.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 8 * 2 * 60 * 4
    good = [r for r in rows if r[1] - r[5] <= minutes(72 * 60)]
    wanted = [(a[2], a[0], b[2], b[0], max(a[5], b[5])) for a in good for b in good
              if a[2] in (1, 2) and a[2] != b[2] and abs(a[3] - b[3]) < 6 and abs(a[5] - b[5]) <= minutes(15)]
    assert Counter(map(tuple, spark.read.parquet(f"{fresh_dir}/out").collect())) == Counter(wanted)


def test_streamed_meetings_across_tiles(spark, fresh_dir):
    """Reports keep to one state row per tile, and a pair near a corner of tiles is written once."""
    rng, rows = random.Random(5), []
    for k in range(600):
        at = START + datetime.timedelta(days=k // 300)
        place = [rng.choice([0, 300]) + rng.uniform(-9, 9) for _ in range(2)]
        rows.append((k, at, rng.randrange(40), *place, at - minutes(rng.randrange(60))))
    schema = "arrival_no BIGINT, batch_at TIMESTAMP, pid BIGINT, x DOUBLE, y DOUBLE, seen_at TIMESTAMP"
    sources = spark.createDataFrame([(p,) for p in range(10)], "pid BIGINT")
    for day in (rows[:300], rows[300:]):
        spark.createDataFrame(day, schema).coalesce(1).write.mode("append").parquet(f"{fresh_dir}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{fresh_dir}/in")
    query = start_meetings(stream, sources, f"{fresh_dir}/out", f"{fresh_dir}/checkpoint")
    query.awaitTermination()
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 9
    wanted = [(a[2], a[0], b[2], b[0], max(a[5], b[5])) for a in rows for b in rows
              if a[2] < 10 and a[2] != b[2] and math.dist(a[3:5], b[3:5]) < 6 and abs(a[5] - b[5]) <= minutes(15)]
    assert Counter(map(tuple, spark.read.parquet(f"{fresh_dir}/out").collect())) == Counter(wanted)


def test_long_chains_of_infection(spark):
    # One case a day along a street, each near the next; two rows have no report time.
    rows = [(100 + k, 5.0 * k, 0.0, START + datetime.timedelta(days=k)) for k in range(21)]
    rows += [(100, 0.0, 0.0, None), (300, 1.0, 1.0, None), (400, 0.0, 3.0, START + datetime.timedelta(days=15))]
    got = {r.pid: tuple(r)[1:] for r in infection.infection_trees(
        spark.createDataFrame(rows, "pid BIGINT, x DOUBLE, y DOUBLE, reported_at TIMESTAMP")).collect()}
    assert got[100] == (None, 100, 0, 1) and got[300] == (None, 300, 0, 0)
    # Case 100 was reported too early to have infected 400, but 101 was not.
    assert got[400] == (101, 100, 2, 0)
    assert all(got[100 + k] == (99 + k, 100, k, 0 if k == 20 else 2 if k == 1 else 1) for k in range(1, 21))
