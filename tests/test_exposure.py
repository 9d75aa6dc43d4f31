"""Exposure reports, the approximate summaries and the grid audit, against brute force."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brute import counts, exact_pairs, grid_pairs, rounded
from nearfield.config import SkewPolicy
from nearfield.operators import audit, exposure

TINY = SkewPolicy(rows_per_task=3, pairs_per_task=20)


def make_rows(seed, n, first_id, spread=70.0):
    rng = random.Random(seed)
    rows = [(first_id + rng.randint(0, n // 2), round(rng.uniform(0, spread), 2), round(rng.uniform(0, spread), 2))
            for _ in range(n)]
    return rows + rows[:5] + [(first_id, math.nan, 1.0), (first_id + 1, None, 2.0)]


@pytest.fixture(scope="module")
def rows():
    return make_rows(11, 300, 1), make_rows(12, 60, 5000)


@pytest.fixture
def frames(points, rows):
    return points(rows[0]), points(rows[1])


def test_exposures_per_person(frames, rows):
    people, sources = rows
    pairs = exact_pairs(people, sources)
    per = defaultdict(lambda: [0, set(), math.inf])
    for sid, pid, d in pairs:
        per[pid][0] += 1
        per[pid][1].add(sid)
        per[pid][2] = min(per[pid][2], d)
    expected = rounded((pid, n, len(s), d) for pid, (n, s, d) in per.items())
    assert rounded(exposure.exposures_per_person(*frames).collect()) == expected


def test_nearest_source(frames, rows):
    best = {}
    for sid, pid, d in exact_pairs(*rows):
        if pid not in best or (d, sid) < best[pid]:
            best[pid] = (d, sid)
    expected = rounded((pid, sid, d) for pid, (d, sid) in best.items())
    assert rounded(exposure.nearest_source(*frames).collect()) == expected


def test_top_contact_sources(frames, rows):
    c = counts(rows[1], exact_pairs(*rows))
    order = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    expected = [(i + 1, sid, n) for i, (sid, n) in enumerate(order)]
    got = sorted(tuple(r) for r in exposure.top_contact_sources(*frames).collect())
    assert got == expected


def test_contact_count_distribution(frames, rows):
    c = counts(rows[1], exact_pairs(*rows))
    hist = defaultdict(int)
    for n in c.values():
        hist[n] += 1
    assert dict(tuple(r) for r in exposure.contact_count_distribution(*frames).collect()) == dict(hist)


def test_people_without_contact(frames, rows):
    exposed = {pid for _, pid, _ in exact_pairs(*rows)}
    expected = sorted({pid for pid, _, _ in rows[0]} - exposed)
    assert sorted(r["pid"] for r in exposure.people_without_contact(*frames).collect()) == expected


def test_second_degree_at_risk(frames, rows):
    people, sources = rows
    first_rows = [(0, px, py) for pid, px, py in people
                  if exact_pairs([(pid, px, py)], sources)]
    first_ids = {pid for _, pid, _ in exact_pairs(people, sources)}
    near_first = {pid for _, pid, _ in exact_pairs(people, first_rows)}
    got = sorted(r["pid"] for r in exposure.second_degree_at_risk(*frames).collect())
    assert got == sorted(near_first - first_ids)
    assert got


def test_approx_at_risk_count_within_five_percent(frames, rows):
    n = len({pid for _, pid, _ in exact_pairs(*rows)})
    est = exposure.approx_at_risk_count(*frames).collect()[0]["at_risk_estimate"]
    assert abs(est - n) <= 0.05 * n


def test_approx_at_risk_count_is_zero_without_contacts(points):
    est = exposure.approx_at_risk_count(points([(1, 0, 0)]), points([(2, 100, 100)])).collect()
    assert est[0]["at_risk_estimate"] == 0


def test_approx_contact_quantiles_rank_error(frames, rows):
    values = sorted(counts(rows[1], exact_pairs(*rows)).values())
    n = len(values)
    got = {r["q"]: r["contacts"] for r in exposure.approx_contact_quantiles(*frames).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        positions = [i + 1 for i, c in enumerate(values) if c == v]
        assert positions, f"{v} is not one of the counts"
        assert min(abs(r - q * n) for r in positions) <= 0.01 * n + 1


def test_grid_missed_contacts(points):
    people = points([(4, 310, 300), (7, -1, 1), (6, 2, 2)])
    sources = points([(103, 304.5, 300), (106, 1, 1)])
    got = sorted((r["source_id"], r["pid"]) for r in audit.grid_missed_contacts(people, sources).collect())
    assert got == [(103, 4), (106, 7)]


def test_grid_loss_summary(frames, rows):
    exact = exact_pairs(*rows)
    grid = grid_pairs(*rows)
    row = audit.grid_loss_summary(*frames).collect()[0].asDict()
    assert row == {"exact_pairs": len(exact), "grid_pairs": len(grid), "missed_pairs": len(exact) - len(grid),
                   "exact_at_risk": len({p for _, p, _ in exact}), "grid_at_risk": len({p for _, p, _ in grid})}


def test_cell_load_exact_counts_the_joins_candidates(frames, rows):
    from nearfield.operators import contacts
    from nearfield.operators.join import exact_search, prepare

    load = exposure.cell_load_exact(*frames).collect()
    people = [r for r in rows[0] if r[1] is not None and math.isfinite(r[1]) and math.isfinite(r[2])]
    assert sum(r["people"] for r in load) == len(people)
    assert all(r["pairs"] == r["people"] * r["source_copies"] for r in load)
    sides = prepare(*frames, exact_search(6.0))
    candidates = sides.people.join(sides.copies.withColumnRenamed("k0", "c0").withColumnRenamed("k1", "c1"),
                                   (F.col("k0") == F.col("c0")) & (F.col("k1") == F.col("c1"))).count()
    assert sum(r["pairs"] for r in load) == candidates
    assert contacts.distance_join(*frames, grid=None).count() <= candidates


@pytest.mark.parametrize("salts", [1, 4, 64])
def test_nearest_sources_k(frames, rows, salts):
    best = {}
    for sid, pid, d in exact_pairs(*rows):
        best[(pid, sid)] = min(d, best.get((pid, sid), math.inf))
    per_pid = defaultdict(list)
    for (pid, sid), d in best.items():
        per_pid[pid].append((d, sid))
    expected = []
    for pid, lst in per_pid.items():
        for rank, (d, sid) in enumerate(sorted(lst)[:3], start=1):
            expected.append((pid, rank, sid, d))
    got = exposure.nearest_sources_k(*frames, k=3, salts=salts).collect()
    assert rounded(got) == rounded(expected)


def test_contact_counts_by_radius(frames, rows):
    people, sources = rows
    expected = set()
    for r in (2.0, 4.0, 6.0, 10.0):
        for sid, n in counts(sources, exact_pairs(people, sources, r)).items():
            expected.add((sid, r, n))
    got = {tuple(r) for r in exposure.contact_counts_by_radius(*frames).collect()}
    assert got == expected
    split = {tuple(r) for r in exposure.contact_counts_by_radius(*frames, skew=TINY).collect()}
    assert split == expected


def test_approximations_on_real_tables(spark, data_dir):
    """Accuracy bounds on the sf0.01 tables: the estimate within 5% of the exact
    distinct count, each quantile a present value within 1% of its rank."""
    import os

    from nearfield.operators import contacts
    from nearfield.sources.tables import read_infected, read_people

    folder = os.path.join(data_dir, "sf0.01")
    people, sources = read_people(spark, folder), read_infected(spark, folder)
    n = contacts.at_risk(people, sources, grid=None).count()
    est = exposure.approx_at_risk_count(people, sources).collect()[0]["at_risk_estimate"]
    assert n > 0 and abs(est - n) <= 0.05 * n
    values = sorted(r["contacts"] for r in contacts.contact_counts(people, sources, grid=None).collect())
    total = len(values)
    for row in exposure.approx_contact_quantiles(people, sources).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == row["contacts"]]
        assert positions
        assert min(abs(p - row["q"] * total) for p in positions) <= 0.01 * total
