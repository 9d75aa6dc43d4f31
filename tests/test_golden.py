"""The hand-checked cases: ordinary contacts, the strict radius, the legacy grid's
missed contacts, low-edge clipping, wrapped cells at the extent and self-matches."""

import pytest

from nearfield.config import LEGACY_GRID
from nearfield.operators import contacts, grid

PEOPLE = [(1, 103, 104), (2, 100, 100), (3, 206, 200), (4, 310, 300), (5, 409, 409),
          (6, 2, 2), (7, -1, 1), (8, 10001, 600), (9, 1, 707), (108, 800, 800)]
SOURCES = [(100, 100, 100), (101, 104, 104), (102, 200, 200), (103, 304.5, 300), (104, 400, 400),
           (105, 500, 500), (106, 1, 1), (107, 9999, 600), (108, 800, 800), (109, 9999, 700), (110, 1, 900)]

COPIES = {100: 9, 101: 9, 102: 9, 103: 9, 104: 9, 105: 9, 106: 4, 107: 9, 108: 9, 109: 9, 110: 6}
GRID_COUNTS = {100: 2, 101: 2, 102: 0, 103: 0, 104: 0, 105: 0, 106: 1, 107: 1, 108: 1, 109: 0, 110: 0}
EXACT_COUNTS = {100: 2, 101: 2, 102: 0, 103: 1, 104: 0, 105: 0, 106: 2, 107: 1, 108: 1, 109: 0, 110: 0}
OCCUPIED_COUNTS = {100: 2, 101: 2, 102: 0, 104: 0, 106: 1, 107: 1, 108: 1, 109: 0}


@pytest.fixture
def golden(points):
    return points(PEOPLE), points(SOURCES)


def as_dict(df, key="source_id", value="contacts"):
    return {r[key]: r[value] for r in df.collect()}


def test_assign_cells(golden):
    people, _ = golden
    cells = {r["pid"]: r["cell"] for r in grid.assign_cells(people, LEGACY_GRID).collect()}
    assert cells[2] == 20 + 1 + 2000 * 20
    assert cells[7] == -1 + 1 + 2000 * 0
    assert cells[9] == 282001
    # x = 10001 lies past the extent and spills into the next row's ids.
    assert cells[8] == 2000 + 1 + 2000 * 120


def test_expand_cells_copies_and_clipping(golden):
    _, sources = golden
    rows = grid.expand_cells(sources, LEGACY_GRID).groupBy("pid").count().collect()
    assert {r["pid"]: r["count"] for r in rows} == COPIES


def test_wrapped_cell_is_searched(golden):
    _, sources = golden
    cells = {r["cell"] for r in grid.expand_cells(sources, LEGACY_GRID).filter("pid = 109").collect()}
    assert 282001 in cells


def test_tagged_union_rows(golden):
    people, sources = golden
    df = grid.tagged_union(people, sources, LEGACY_GRID)
    assert df.columns == ["cell", "is_source", "pid", "x", "y"]
    assert df.filter("NOT is_source").count() == len(PEOPLE)
    assert df.filter("is_source").count() == sum(COPIES.values())


def test_cell_members_lists_roles(golden):
    people, sources = golden
    rows = {r["cell"]: r for r in grid.cell_members(people, sources, LEGACY_GRID).collect()}
    own = rows[20 + 1 + 2000 * 20]
    assert [m["pid"] for m in own["people"]] == [1, 2]
    assert [m["pid"] for m in own["sources"]] == [100, 101]
    # One-sided cells are kept with an empty list for the missing role.
    assert any(len(r["people"]) == 0 for r in rows.values())
    assert any(len(r["sources"]) == 0 for r in rows.values())


def test_shared_cells(golden):
    people, sources = golden
    shared = {r["cell"] for r in grid.shared_cells(people, sources, LEGACY_GRID).collect()}
    p_cells = {r["cell"] for r in grid.assign_cells(people, LEGACY_GRID).collect()}
    s_cells = {r["cell"] for r in grid.expand_cells(sources, LEGACY_GRID).collect()}
    assert shared == p_cells & s_cells


def test_cell_load(golden):
    people, sources = golden
    rows = grid.cell_load(people, sources, LEGACY_GRID).collect()
    assert sum(r["people"] for r in rows) == len(PEOPLE)
    assert sum(r["source_copies"] for r in rows) == sum(COPIES.values())
    assert all(r["pairs"] == r["people"] * r["source_copies"] for r in rows)


def test_grid_contact_counts(golden):
    assert as_dict(contacts.contact_counts(*golden, grid=LEGACY_GRID)) == GRID_COUNTS


def test_exact_contact_counts(golden):
    assert as_dict(contacts.contact_counts(*golden, grid=None)) == EXACT_COUNTS


def test_occupied_contact_counts(golden):
    assert as_dict(contacts.occupied_contact_counts(*golden, LEGACY_GRID)) == OCCUPIED_COUNTS


def test_at_risk_grid_and_exact(golden):
    grid_ids = sorted(r["pid"] for r in contacts.at_risk(*golden, grid=LEGACY_GRID).collect())
    exact_ids = sorted(r["pid"] for r in contacts.at_risk(*golden, grid=None).collect())
    assert grid_ids == [1, 2, 6, 8, 108]
    assert exact_ids == [1, 2, 4, 6, 7, 8, 108]


def test_at_risk_per_cell(golden):
    ids = sorted(r["pid"] for r in contacts.at_risk_per_cell(*golden, LEGACY_GRID).collect())
    assert ids == [1, 2, 6, 8, 108]


def test_strict_radius(points):
    people, sources = points([(3, 206, 200)]), points([(102, 200, 200)])
    assert contacts.distance_join(people, sources, grid=None).count() == 0
    assert contacts.distance_join(people, sources, radius=6.0000001, grid=None).count() == 1


def test_candidate_pairs_include_far_pairs(golden):
    rows = contacts.candidate_pairs(*golden, LEGACY_GRID).collect()
    pairs = {(r["source_id"], r["pid"]) for r in rows}
    assert (109, 9) in pairs
    assert (104, 5) in pairs
    assert all((r["dist"] < 6) == ((r["source_id"], r["pid"]) in {
        (100, 1), (100, 2), (101, 1), (101, 2), (106, 6), (107, 8), (108, 108)}) for r in rows)


def test_cell_contact_counts_keep_zero_cells(golden):
    rows = contacts.cell_contact_counts(*golden, LEGACY_GRID).collect()
    assert len(rows) == sum(COPIES.values())
    per_source = {}
    for r in rows:
        per_source[r["source_id"]] = per_source.get(r["source_id"], 0) + r["contacts"]
    assert per_source == GRID_COUNTS
