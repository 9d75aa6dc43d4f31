"""Contact clusters and connected components against a union-find over all close pairs."""

import math
import os
import random

import numpy as np

from brute import components, dist, finite
from nearfield.functions.ranges import pairs_in_ranges
from nearfield.operators import clusters
from nearfield.operators.components import connected_components


def expected_clusters(rows):
    nodes = {pid for pid, x, y in rows if finite(x, y)}
    pts = [(pid, x, y) for pid, x, y in rows if finite(x, y)]
    edges = [(a[0], b[0]) for i, a in enumerate(pts) for b in pts[i + 1:]
             if a[0] != b[0] and dist(a[1], a[2], b[1], b[2]) < 6]
    root = components(nodes, edges)
    size = {}
    for r in root.values():
        size[r] = size.get(r, 0) + 1
    return sorted((n, r, size[r]) for n, r in root.items() if size[r] > 1)


def test_clusters_match_union_find(points):
    rng = random.Random(21)
    people = [(rng.randint(1, 150), round(rng.uniform(0, 120), 2), round(rng.uniform(0, 120), 2)) for _ in range(220)]
    people += [(999, round(rng.uniform(0, 120), 2), round(rng.uniform(0, 120), 2)) for _ in range(8)]
    people += [(500, math.nan, 1.0), (501, None, 3.0), (502, 60.0, 60.0), (503, 66.0, 60.0)]
    sources = [(rng.randint(2000, 2040), round(rng.uniform(0, 120), 2), round(rng.uniform(0, 120), 2))
               for _ in range(40)]
    got = sorted(tuple(r) for r in clusters.contact_clusters(points(people), points(sources)).collect())
    assert got == expected_clusters(people + sources)


def test_exactly_six_apart_is_no_link(points):
    people = points([(1, 0, 0), (2, 6, 0), (3, 20, 20), (4, 20, 25.99)])
    got = sorted(tuple(r) for r in clusters.contact_clusters(people, points([])).collect())
    assert got == [(3, 3, 2), (4, 3, 2)]


def test_long_chain_converges(spark):
    n = 150
    edges = spark.createDataFrame([(i + 1, i) for i in range(n)], "u BIGINT, v BIGINT")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(n + 1)}


def test_components_with_a_hot_node(spark):
    # Node 0 touches half of all nodes; split lookups must not change the answer.
    edges = [(i, 0) for i in range(1, 200)] + [(1000 + i, 1000 + i + 1) for i in range(50)]
    df = spark.createDataFrame(edges, "u BIGINT, v BIGINT")
    got = {r["node"]: r["root"] for r in
           connected_components(df, split_rows=10).collect()}
    nodes = {a for e in edges for a in e}
    assert got == components(nodes, edges)


def test_clusters_on_the_smallest_tables(spark, data_dir):
    """The real tables (placeholder id, repeated ids, non-finite rows included)
    against a union-find over every pair of finite rows."""
    import numpy as np
    import pyarrow.parquet as pq

    from nearfield.sources.tables import read_infected, read_people

    folder = os.path.join(data_dir, "sf0.001")
    cols = ["pid", "x", "y"]
    tables = [pq.read_table(os.path.join(folder, f"{t}.parquet"), columns=cols) for t in ("people", "infected")]
    pid = np.concatenate([t.column("pid").to_numpy() for t in tables])
    x = np.concatenate([t.column("x").to_numpy(zero_copy_only=False) for t in tables]).astype(float)
    y = np.concatenate([t.column("y").to_numpy(zero_copy_only=False) for t in tables]).astype(float)
    ok = np.isfinite(x) & np.isfinite(y)
    pid, x, y = pid[ok], x[ok], y[ok]
    edges = []
    for i in range(len(pid)):
        dx, dy = x[i + 1:] - x[i], y[i + 1:] - y[i]
        close = np.nonzero(np.sqrt(dx * dx + dy * dy) < 6)[0] + i + 1
        edges += [(int(pid[i]), int(pid[j])) for j in close if pid[j] != pid[i]]
    root = components({int(p) for p in pid}, edges)
    size = {}
    for r in root.values():
        size[r] = size.get(r, 0) + 1
    expected = sorted((n, r, size[r]) for n, r in root.items() if size[r] > 1)
    got = sorted(tuple(r) for r in clusters.contact_clusters(read_people(spark, folder),
                                                             read_infected(spark, folder)).collect())
    assert got == expected


def test_links_far_from_the_origin(points):
    people = points([(1, 2e9, 0), (2, 2e9 + 1, 0), (3, 2e9 + 6, 0), (4, 2e9 + 12.5, 0), (5, 1e9 - 1, 5), (6, 1e9 + 2, 5),
                     (7, 2e9, 0), (8, -1e17, 3), (9, -1e17, 3)])
    got = clusters.contact_clusters(people, points([(10, 1e9 + 7, 5)])).collect()
    assert {r.pid: r.cluster_id for r in got} == {1: 1, 2: 1, 3: 1, 7: 1, 5: 5, 6: 5, 10: 5, 8: 8, 9: 8}


def test_crowded_tiles_and_dense_cells(points):
    rng = random.Random(22)
    people = [(rng.randint(1, 400), round(rng.gauss(300, 25), 1), round(rng.gauss(300, 25), 1)) for _ in range(300)]
    people += [(rng.randint(500, 900), round(rng.uniform(0, 600), 1), round(rng.uniform(0, 600), 1)) for _ in range(300)]
    for crowded in (50, 10**6):
        got = clusters.contact_clusters(points(people), points([]), crowded=crowded).collect()
        assert sorted(map(tuple, got)) == expected_clusters(people)


def test_clusters_of_points_in_one_task(monkeypatch):
    monkeypatch.setattr(clusters, "pairs_in_ranges", lambda lo, hi: pairs_in_ranges(lo, hi, at_once=7))
    rng = random.Random(23)
    for size in (1, 2, 40, 200):
        rows = [(rng.randint(1, 150), rng.uniform(-70, 70), rng.uniform(-70, 70)) for _ in range(size)]
        u, v = clusters.cluster_points(*map(np.array, zip(*rows)), 6.0)
        assert sorted(zip(u.tolist(), v.tolist())) == [(n, r) for n, r, _ in expected_clusters(rows) if n != r]


def test_only_ids_seen_in_several_places_go_through_rounds(points, monkeypatch):
    """Every round writes and shuffles its edges, so pairs that stand alone must not be in them."""
    seen = []

    def counted(edges, *more):
        seen.append(edges.count())
        return connected_components(edges, *more)

    monkeypatch.setattr(clusters, "connected_components", counted)
    people = [(2 * k + i, 20 * (k % 40) + 3 * i, 20 * (k // 40)) for k in range(1000) for i in range(2)]
    assert len(clusters.contact_clusters(points(people), points([(0, 790, 490), (1999, 790, 490)])).collect()) == 2000
    assert seen[0] < 100
