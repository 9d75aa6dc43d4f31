"""Repeated ids, rounding at a cell edge, non-finite positions and empty inputs."""

import math

from pyspark.sql import functions as F

from nearfield.config import LEGACY_GRID
from nearfield.operators import contacts
from nearfield.operators.clusters import contact_clusters
from nearfield.operators.grid import assign_cells

NAN, INF = math.nan, math.inf
REPEATED_PERSON = [(1, 101, 101), (1, 102, 102), (1, 99, 99)]


def ids(df):
    return sorted(r["pid"] for r in df.collect())


def counts(df):
    return sorted((r["source_id"], r["contacts"]) for r in df.collect())


def test_repeated_person(points):
    people, sources = points(REPEATED_PERSON), points([(100, 100, 100)])
    assert ids(contacts.at_risk_per_cell(people, sources, LEGACY_GRID)) == [1, 1]
    assert ids(contacts.at_risk(people, sources, grid=LEGACY_GRID)) == [1]
    assert counts(contacts.contact_counts(people, sources, grid=LEGACY_GRID)) == [(100, 3)]


def test_repeated_source_rows_add_up(points):
    people, sources = points(REPEATED_PERSON), points([(100, 100, 100), (100, 100, 100)])
    assert counts(contacts.contact_counts(people, sources, grid=LEGACY_GRID)) == [(100, 6)]
    assert counts(contacts.contact_counts_distinct_sources(people, sources, LEGACY_GRID)) == [(100, 3)]
    assert counts(contacts.legacy_last_row_contact_counts(people, in_order(sources), LEGACY_GRID)) == [(100, 3)]


def in_order(sources):
    return sources.coalesce(1).withColumn("position", F.monotonically_increasing_id())


def test_last_row_in_a_cell_overwrites(points):
    # Two rows of source 100 in the same cell: only the row read last counts there.
    people = points([(1, 101, 101), (2, 108, 101)])
    sources = points([(100, 102, 101), (100, 103, 103)]).coalesce(1)
    got = counts(contacts.legacy_last_row_contact_counts(people, in_order(sources), LEGACY_GRID))
    # Row (103, 103) is last; from it person 1 is 4.47 away and person 2 is 5.39 away.
    assert got == [(100, 2)]
    # Rows in different cells each count in their own cells.
    people = points([(1, 101, 101), (2, 121, 121)])
    sources = points([(100, 100, 100), (100, 120, 120)])
    assert counts(contacts.legacy_last_row_contact_counts(people, in_order(sources), LEGACY_GRID)) == [(100, 2)]


def test_rounding_skips_a_column(points):
    people, sources = points([(1, 7, 50)]), points([(100, 4.999999999999999, 50)])
    assert counts(contacts.contact_counts(people, sources, grid=LEGACY_GRID)) == [(100, 0)]
    assert counts(contacts.contact_counts(people, sources, grid=None)) == [(100, 1)]


def test_non_finite_sources_never_match(points):
    people, sources = points([(1, 1, 1)]), points([(100, NAN, 1), (101, INF, 1), (102, None, 1)])
    for g in (LEGACY_GRID, None):
        assert ids(contacts.at_risk(people, sources, grid=g)) == []
        assert counts(contacts.contact_counts(people, sources, grid=g)) == [(100, 0), (101, 0), (102, 0)]


def test_non_finite_people_never_match(points):
    people = points([(1, NAN, 1), (2, -INF, 1), (3, 1, INF), (4, None, 1), (5, 1, 1)])
    sources = points([(100, 1, 1)])
    assert ids(contacts.at_risk(people, sources, grid=None)) == [5]
    assert ids(contacts.at_risk(people, sources, grid=LEGACY_GRID)) == [5]


def test_no_people(points):
    people, sources = points([]), points([(100, 1, 1)])
    assert ids(contacts.at_risk(people, sources, grid=LEGACY_GRID)) == []
    assert counts(contacts.occupied_contact_counts(people, sources, LEGACY_GRID)) == []
    assert counts(contacts.contact_counts(people, sources, grid=LEGACY_GRID)) == [(100, 0)]


def test_no_sources(points):
    people, sources = points([(1, 1, 1)]), points([])
    assert ids(contacts.at_risk_per_cell(people, sources, LEGACY_GRID)) == []
    assert counts(contacts.contact_counts(people, sources, grid=None)) == []


def test_self_match(points):
    people, sources = points([(5, 10, 10)]), points([(5, 10, 10)])
    assert counts(contacts.contact_counts(people, sources, grid=LEGACY_GRID)) == [(5, 1)]


def test_same_frame_on_both_sides(points):
    both = points([(1, 0, 0), (2, 3, 0), (3, 50, 50)])
    assert counts(contacts.contact_counts(both, both, grid=None)) == [(1, 2), (2, 2), (3, 1)]


def test_last_row_rule_on_the_smallest_tables(spark, data_dir):
    """The legacy final count replayed in plain Python over the real tables, in file
    order: per cell, a source id's last row reaching the cell is the one counted."""
    import os
    from collections import defaultdict

    import pyarrow.parquet as pq

    from brute import dist, finite, legacy_cell, legacy_reached
    from nearfield.sources.tables import read_infected_in_order, read_people

    folder = os.path.join(data_dir, "sf0.001")

    def rows(name):
        t = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=["pid", "x", "y"]).to_pylist()
        return [(r["pid"], r["x"], r["y"]) for r in t]

    people, sources = rows("people"), rows("infected")
    by_cell = defaultdict(list)
    for pid, x, y in people:
        if finite(x, y):
            by_cell[legacy_cell(x, y)].append((x, y))
    last = {}
    for sid, x, y in sources:
        if finite(x, y):
            for cell in legacy_reached(x, y):
                last[(cell, sid)] = (x, y)
    expected = {sid: 0 for sid, _, _ in sources}
    for (cell, sid), (sx, sy) in last.items():
        expected[sid] += sum(1 for px, py in by_cell.get(cell, []) if dist(px, py, sx, sy) < 6)
    got = {r["source_id"]: r["contacts"] for r in
           contacts.legacy_last_row_contact_counts(read_people(spark, folder), read_infected_in_order(spark, folder),
                                                   LEGACY_GRID).collect()}
    assert got == expected


def test_last_row_is_taken_in_file_order(spark, points, fresh_dir):
    # Spark reads the larger second file first; its row is still the last one.
    points([(100, 102, 101)]).coalesce(1).write.parquet(fresh_dir + "/a")
    points([(200 + i, 5000 + i, 5000) for i in range(20_000)]
           + [(100, 103, 103)]).coalesce(1).write.parquet(fresh_dir + "/b")
    import glob
    import os

    from nearfield.sources.tables import read_infected_in_order

    os.mkdir(fresh_dir + "/infected.parquet")
    for name in "ab":
        os.link(glob.glob(f"{fresh_dir}/{name}/part-*")[0], f"{fresh_dir}/infected.parquet/{name}.parquet")
    people, sources = points([(1, 101, 101), (2, 108, 101)]), read_infected_in_order(spark, fresh_dir)
    got = dict(counts(contacts.legacy_last_row_contact_counts(people, sources, LEGACY_GRID)))
    assert got[100] == 2


def test_very_large_coordinates(points):
    far = [(1, 1e17, 5), (2, 1e30, -1e30), (3, 1e308, 0), (4, -1e30, 1e17), (5, 1e12, 1e12), (6, 1, 1)]
    sources = [(100 + p, x, y) for p, x, y in far] + [(200, 1e12 + 5, 1e12), (201, 1e12 + 7, 1e12)]
    got = counts(contacts.contact_counts(points(far), points(sources)))
    assert got == [(101, 1), (102, 1), (103, 1), (104, 1), (105, 1), (106, 1), (200, 1), (201, 0)]
    for grid in (LEGACY_GRID, None):
        assert 6 in ids(contacts.at_risk(points(far), points(sources), grid=grid))
    assert [r["cell"] for r in assign_cells(points(far[1:3])).collect()] == [None, None]
    clusters = contact_clusters(points(far), points(sources[:6])).collect()
    assert sorted((r["pid"], r["cluster_id"]) for r in clusters) == sorted([(p, p) for p, _, _ in far]
                                                                           + [(100 + p, p) for p, _, _ in far])
