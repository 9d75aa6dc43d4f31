"""Linked vectors against a comparison of all pairs."""

import math
from collections import Counter

import numpy as np

from nearfield.llm import vector_graph

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute(rows, min_cosine=0.98):
    good = {}
    for i, v, label in rows:
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            x = np.array(v, dtype=np.float32).astype(float)
            good[i] = (label, x / np.linalg.norm(x))
    links = {i: {k for k in good if i in good and k != i and good[k][0] == good[i][0] and len(good[k][1])
                 == len(good[i][1])
                 and good[k][1] @ good[i][1] >= min_cosine} for i, _, _ in rows}
    out = {}
    for i in sorted(links):
        if i not in out:
            group, waiting = {i}, [i]
            while waiting:
                new = links[waiting.pop()] - group
                group |= new
                waiting += new
            out |= {k: min(group) for k in group}
    return {i: (len(links[i]), out[i], out[i] == i) for i in links}


def crowd(rng, count=260, dims=24):
    """Invented vectors: lone ones, near-copies in groups of different size, equal vectors."""
    rows = []
    while len(rows) < count:
        base = rng.normal(size=dims)
        for _ in range(int(rng.choice([1, 1, 1, 2, 5, 40]))):
            rows.append((base + rng.normal(size=dims) * rng.choice([0, 0.05, 0.15])).tolist())
    return [(i, v, int(rng.integers(3))) for i, v in enumerate(rows)]


def check(spark, rows, **options):
    got = vector_graph.linked_vectors(spark.createDataFrame(rows, SCHEMA), **options).collect()
    assert len(got) == len(rows)
    found, wanted = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}, brute(rows)
    total = sum(n for n, _, _ in wanted.values())
    assert sum(min(found[i][0], wanted[i][0]) for i in wanted) >= 0.95 * total
    assert all(found[i][0] <= wanted[i][0] for i in wanted)
    return found, wanted


def test_one_shard_and_many(spark):
    rows = crowd(np.random.default_rng(1))
    found, wanted = check(spark, rows)
    assert found == wanted
    check(spark, rows, shard_rows=30)


def test_two_sets_of_centres(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "MAX_CENTRES", 8)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    first, second = centres = vector_graph.fit_centres(vectors, 60)
    assert (len(first), len(second)) == (8, 8)
    sums = (first[:, None] + second).reshape(64, -1)
    apart = np.linalg.norm(vectors[:, None] - sums, axis=2)
    assert (vector_graph.nearest_centres(vectors, centres, 64)[:, 0] == apart.argmin(axis=1)).all()
    # Looking near a few centres of the first set only finds the nearest sum or one hardly farther.
    home = vector_graph.nearest_centres(vectors, centres, 2)[:, 0]
    assert np.bincount(home, minlength=64).max() < 3000 / 8
    assert (apart[np.arange(3000), home] <= apart.min(axis=1) + 0.3).mean() > 0.95
    check(spark, crowd(rng, count=1200), shard_rows=40)


def test_links_and_groups_agree(spark):
    # Many small shards, so that near-copies often have different homes.
    rows = crowd(np.random.default_rng(7), count=1500, dims=12)
    found, _ = check(spark, rows, shard_rows=20)
    size = Counter(root for _, root, _ in found.values())
    assert all((links > 0) == (size[root] > 1) for links, root, _ in found.values())


def test_odd_rows(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(1, one, 0), (2, [2.0, 4.0, 6.0], 0), (3, one, 1), (4, one, None), (5, None, 0), (6, [0.0, 0.0, 0.0], 0),
            (7, [1.0, None, 3.0], 0), (8, [1.0, float("nan"), 3.0], 0), (9, [float("inf"), 2.0, 3.0], 0), (10, [], 0),
            (11, [1.0, 2.0], 0), (12, one, 0)]
    found, wanted = check(spark, rows)
    assert found == wanted
    assert vector_graph.linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_audit_draws_until_nodes_have_links(spark, monkeypatch):
    # Made-up vectors: 60 lone ones and one pair.
    monkeypatch.setattr(vector_graph, "AUDITED", 10)
    vectors = np.vstack([np.eye(61), np.eye(61)[:1] + 0.001])
    rows = [("a", 61, bytearray(v.tobytes()), 1, k) for k, v in enumerate(vectors)]
    nodes = spark.createDataFrame(rows, "label string, size int, vector binary, copies bigint, node bigint")
    truth = vector_graph.audited_links(nodes, 0.98)
    assert {k: n for k, n in truth.items() if n} == {0: 1, 61: 1}


def test_small_groups_count_beside_a_crowd():
    truth = {0: 1000, 1: 1, 2: 1, 3: 0}
    assert vector_graph.recalls(truth, {0: 1000}) == (1000 / 1002, 1 / 3)
