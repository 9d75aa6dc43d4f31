"""Seeded property tests: the exact search equals a brute-force join at any radius,
the legacy search equals a brute-force statement of its rules, and neither depends
on how crowded cells are split or how the inputs are partitioned."""

import random

import pytest

from brute import counts, exact_pairs, grid_pairs, rounded
from nearfield.config import LEGACY_GRID, SkewPolicy
from nearfield.operators import contacts

# Splits any cell with more than a handful of rows, so the slicing path runs even
# on small inputs; the sample fraction of 1 sees every row.
TINY_TASKS = SkewPolicy(rows_per_task=3, pairs_per_task=20)


def random_points(seed, n, first_id, lo=-30.0, hi=120.0, crowd=0.3):
    """Points mixing whole numbers, two-decimal values, a dense crowd and repeats."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.3:
            x, y = float(rng.randint(int(lo), int(hi))), float(rng.randint(int(lo), int(hi)))
        elif kind < 0.3 + crowd:
            x, y = round(40 + rng.random() * 6, 2), round(40 + rng.random() * 6, 2)
        else:
            x, y = round(rng.uniform(lo, hi), 2), round(rng.uniform(lo, hi), 2)
        rows.append((first_id + rng.randint(0, n // 2), x, y))
    rows += rows[: n // 20]
    return rows


@pytest.fixture(scope="module")
def sample_rows():
    return random_points(1, 400, 1), random_points(2, 80, 10_000)


@pytest.mark.parametrize("radius", [6.0, 2.5, 10.0, 13.7])
def test_exact_equals_brute_force(points, sample_rows, radius):
    people, sources = sample_rows
    got = contacts.distance_join(points(people), points(sources), radius=radius, grid=None)
    assert rounded(got.collect()) == rounded(exact_pairs(people, sources, radius))


def test_grid_equals_its_rules(points, sample_rows):
    people, sources = sample_rows
    got = contacts.distance_join(points(people), points(sources), grid=LEGACY_GRID)
    assert rounded(got.collect()) == rounded(grid_pairs(people, sources))


def test_grid_pairs_are_exact_pairs(sample_rows):
    people, sources = sample_rows
    grid = rounded(grid_pairs(people, sources))
    exact = rounded(exact_pairs(people, sources))
    assert not (grid - exact)


def test_grid_misses_nothing_on_whole_non_negative_points(points):
    rng = random.Random(5)
    people = [(i, float(rng.randint(0, 60)), float(rng.randint(0, 60))) for i in range(300)]
    sources = [(1000 + i, float(rng.randint(0, 60)), float(rng.randint(0, 60))) for i in range(40)]
    grid = contacts.distance_join(points(people), points(sources), grid=LEGACY_GRID).collect()
    exact = contacts.distance_join(points(people), points(sources), grid=None).collect()
    assert rounded(grid) == rounded(exact)


@pytest.mark.parametrize("grid", [LEGACY_GRID, None], ids=["grid", "exact"])
def test_counts_sum_to_pairs(points, sample_rows, grid):
    people, sources = sample_rows
    p, s = points(people), points(sources)
    total = sum(r["contacts"] for r in contacts.contact_counts(p, s, grid=grid).collect())
    assert total == contacts.distance_join(p, s, grid=grid).count()


@pytest.mark.parametrize("grid", [LEGACY_GRID, None], ids=["grid", "exact"])
def test_split_cells_give_the_same_answer(points, sample_rows, grid):
    people, sources = sample_rows
    p, s = points(people), points(sources)
    split = contacts.distance_join(p, s, grid=grid, skew=TINY_TASKS).collect()
    plain = contacts.distance_join(p, s, grid=grid, skew=None).collect()
    assert rounded(split) == rounded(plain)
    expected = counts(sources, exact_pairs(people, sources) if grid is None else grid_pairs(people, sources))
    got = {r["source_id"]: r["contacts"] for r in contacts.contact_counts(p, s, grid=grid, skew=TINY_TASKS).collect()}
    assert got == expected


def test_split_cells_semi_join(points, sample_rows):
    people, sources = sample_rows
    p, s = points(people), points(sources)
    expected = sorted({pid for _, pid, _ in exact_pairs(people, sources)})
    got = sorted(r["pid"] for r in contacts.at_risk(p, s, grid=None, skew=TINY_TASKS).collect())
    assert got == expected


def test_partitioning_does_not_change_results(points, sample_rows):
    people, sources = sample_rows
    a = contacts.contact_counts(points(people).repartition(7), points(sources).repartition(3), grid=None)
    b = contacts.contact_counts(points(people).coalesce(1), points(sources).coalesce(1), grid=None)
    assert sorted(a.collect()) == sorted(b.collect())


def test_one_id_on_a_third_of_rows(points):
    """A placeholder id on a third of the rows, many of them at one spot."""
    rng = random.Random(9)
    people = [(i, round(rng.uniform(0, 80), 2), round(rng.uniform(0, 80), 2)) for i in range(200)]
    people += [(999, 40.0, 40.0)] * 60 + [(999, round(rng.uniform(0, 80), 2), 40.0) for _ in range(40)]
    sources = [(5000 + i, round(rng.uniform(0, 80), 2), round(rng.uniform(0, 80), 2)) for i in range(30)]
    sources += [(5000, 41.0, 41.0)] * 10
    p, s = points(people), points(sources)
    got = {r["source_id"]: r["contacts"] for r in contacts.contact_counts(p, s, grid=None, skew=TINY_TASKS).collect()}
    assert got == counts(sources, exact_pairs(people, sources))
