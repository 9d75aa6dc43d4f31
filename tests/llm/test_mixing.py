"""Targets against repeated clamping, and the mix against its targets."""

import random
from collections import defaultdict

import pytest

from nearfield.llm import mixing


def clamp_until_feasible(sizes, weights, most=3.0):
    total, held = sum(sizes.values()), set()
    while True:
        free = sum(weights[s] for s in sizes if s not in held)
        rest = total - sum(most * sizes[s] for s in held)
        targets = {s: most * sizes[s] if s in held else rest * weights[s] / free for s in sizes}
        over = {s for s in sizes if s not in held and targets[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return targets
        held |= over


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_takes(documents, seed):
    rng = random.Random(seed)
    sources = ["b", "a", None, "é", "Z", "tiny"]
    rows = [(i, "word " * rng.randrange(40), None, "tiny" if i < 2 else rng.choice(sources[:5])) for i in range(600)]
    docs = documents(rows)
    got = mixing.mix(docs).collect()
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = clamp_until_feasible(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
        assert 0 <= r.repeats <= 3
        taken[r.source] += r.size * r.repeats
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= 40
    assert sorted(got) == sorted(mixing.mix(docs.repartition(7)).collect())
    counts = defaultdict(int)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        counts[r.doc_id] += 1
    assert counts == {r.doc_id: r.repeats for r in got if r.repeats}


def test_odd_tables(documents):
    assert mixing.mix(documents([])).collect() == []
    assert mixing.mixed_documents(documents([])).collect() == []
    got = mixing.mix(documents([(None, None), (1, ""), (1, " ")])).collect()
    assert [(r["size"], r.target, r.repeats) for r in got] == [(0, 0.0, 0)] * 3
