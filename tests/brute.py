"""Brute-force statements of the contact rules in plain Python, for small inputs.

Every pair of rows is compared, so these are quadratic and serve only as the
expected side of the tests.
"""

import math
from collections import Counter

RADIUS = 6.0
WIDTH = 5.0
PER_ROW = 2000


def finite(x, y):
    return x is not None and y is not None and math.isfinite(x) and math.isfinite(y)


def dist(px, py, sx, sy):
    dx, dy = px - sx, py - sy
    return math.sqrt(dx * dx + dy * dy)


def legacy_cell(x, y):
    return math.floor(x / WIDTH) + 1 + PER_ROW * math.floor(y / WIDTH)


def legacy_reached(sx, sy):
    """The legacy cells a source at (sx, sy) searches."""
    cells = set()
    for a in (-WIDTH, 0.0, WIDTH):
        for b in (-WIDTH, 0.0, WIDTH):
            if a < 0 and sx < WIDTH:
                continue
            if b < 0 and sy < WIDTH:
                continue
            cells.add(legacy_cell(sx + a, sy + b))
    return cells


def exact_pairs(people, sources, radius=RADIUS):
    """Multiset of (source_id, pid, dist) over every pair of finite rows closer than radius."""
    out = []
    for sid, sx, sy in sources:
        if not finite(sx, sy):
            continue
        for pid, px, py in people:
            if finite(px, py):
                d = dist(px, py, sx, sy)
                if d < radius:
                    out.append((sid, pid, d))
    return out


def grid_pairs(people, sources, radius=RADIUS):
    """Pairs the legacy one-ring search on 5-unit cells finds."""
    out = []
    for sid, sx, sy in sources:
        if not finite(sx, sy):
            continue
        reached = legacy_reached(sx, sy)
        for pid, px, py in people:
            if finite(px, py) and legacy_cell(px, py) in reached:
                d = dist(px, py, sx, sy)
                if d < radius:
                    out.append((sid, pid, d))
    return out


def counts(sources, pairs):
    """Contacts per distinct source id, zeros included."""
    c = Counter(s for s, _, _ in pairs)
    return {sid: c.get(sid, 0) for sid, _, _ in sources}


def components(nodes, edges):
    """Smallest node of each node's component, by union-find."""
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    roots = {n: find(n) for n in nodes}
    low = {}
    for n, r in roots.items():
        low[r] = min(low.get(r, n), n)
    return {n: low[r] for n, r in roots.items()}


def rounded(rows, digits=9):
    """Multiset of rows with floats rounded, for comparing with Spark's output."""
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, digits)
        return v
    return Counter(tuple(norm(v) for v in r) for r in rows)
