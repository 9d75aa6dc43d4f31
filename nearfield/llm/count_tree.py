"""An R-tree over count vectors, searched by an upper bound of set overlap.

The elements of each set are hashed into groups, and the number of elements per group
makes the set a point.  Two sets share at most the sum over groups of the smaller
count.  A tree node keeps the largest count per group of the points below it, so the
same sum bounds the overlap with every set under the node, and whole branches that
cannot reach the needed overlap are skipped.
"""

from __future__ import annotations

import numpy as np

GROUPS = 256
_FANOUT = 32


def group_counts(members: np.ndarray) -> np.ndarray:
    """Elements per group of one set of 64-bit codes."""
    return np.bincount((members >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS).astype(np.uint32)


class CountTree:
    """Points are packed in order of size, then of their fullest direction, ``_FANOUT`` to a leaf.

    ``percent``: two sets of sizes a and b match when 100 * overlap >= percent * union,
    so their overlap must reach percent * (a + b) / (100 + percent).
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        self.percent = percent
        if counts.size and counts.max() < 1 << 16:
            counts = counts.astype(np.uint16)
        self.counts, self.sizes = counts, sizes.astype(np.int64)
        self.alive = np.ones(len(sizes), dtype=bool)
        spread = counts.astype(np.float32).var(axis=0).argmax() if len(sizes) else 0
        slab = np.argsort(np.argsort(self.sizes, kind="stable"), kind="stable") // (_FANOUT * _FANOUT)
        order = np.lexsort((counts[:, spread], slab))
        self.levels = []
        groups = [order[i: i + _FANOUT] for i in range(0, len(order), _FANOUT)]
        upper = [counts[g].max(axis=0) for g in groups]
        least, most = [self.sizes[g].min() for g in groups], [self.sizes[g].max() for g in groups]
        self.levels.append((np.array(upper), np.array(least), np.array(most), groups))
        while len(self.levels[-1][3]) > _FANOUT:
            upper, least, most, groups = self.levels[-1]
            above = [np.arange(i, min(i + _FANOUT, len(groups))) for i in range(0, len(groups), _FANOUT)]
            self.levels.append((np.array([upper[g].max(axis=0) for g in above]),
                                np.array([least[g].min() for g in above]),
                                np.array([most[g].max() for g in above]), above))

    def _reachable(self, point: np.ndarray, size: int, upper: np.ndarray, least: np.ndarray,
                   most: np.ndarray) -> np.ndarray:
        fits = (self.percent * least <= 100 * size) & (100 * most >= self.percent * size)
        found = np.flatnonzero(fits)
        shared = np.minimum(upper[found], point).sum(axis=1, dtype=np.int64)
        return found[(100 + self.percent) * shared >= self.percent * (size + least[found])]

    def search(self, index: int) -> np.ndarray:
        """Living points whose overlap with point ``index`` may be large enough."""
        point, size = self.counts[index], int(self.sizes[index])
        nodes = None
        for upper, least, most, below in reversed(self.levels):
            nodes = np.arange(len(below)) if nodes is None else nodes
            kept = nodes[self._reachable(point, size, upper[nodes], least[nodes], most[nodes])]
            nodes = np.concatenate([below[k] for k in kept]) if len(kept) else np.zeros(0, dtype=np.int64)
        nodes = nodes[self.alive[nodes]]
        return nodes[self._reachable(point, size, self.counts[nodes], self.sizes[nodes], self.sizes[nodes])]


def linked_groups(tree: CountTree, verify=None) -> np.ndarray:
    """For each point the first point of its group, where groups are the connected
    components of the match relation.  A found point leaves the tree at once, so members
    of a group are never all compared with each other; every point is still compared
    with all points outside its group that the bound admits, so no link is missed.

    ``verify(index, candidates)`` keeps the true matches; without it the bound decides.
    """
    root = np.full(len(tree.sizes), -1, dtype=np.int64)
    for first in range(len(root)):
        if root[first] >= 0:
            continue
        root[first] = first
        tree.alive[first] = False
        waiting = [first]
        while waiting:
            index = waiting.pop()
            found = tree.search(index)
            if verify is not None and len(found):
                found = verify(index, found)
            root[found] = first
            tree.alive[found] = False
            waiting.extend(found.tolist())
    return root
