"""Near-duplicate vectors through a pruned neighbour graph.

1. Equal vectors of one label become a single node with a count.
2. Nodes are dealt to the shards of their nearest cluster centres, several each, so that
   shards overlap.  Where more than ``MAX_CENTRES`` are needed, each is the sum of a centre and of
   one from a second set, fitted to what the first leaves over; so shards keep their size as the
   vectors grow, up to a million shards.  Each shard links its nodes into a graph: from the nearest and some
   random nodes, robust pruning keeps those that no kept neighbour already stands for, so
   every node has few edges, in varied directions.
3. The edge lists that a node got in its shards are united.
4. Each node is searched for in its home shard: greedily from the shard's medoid and its own
   edges, then on from every node in range until no new one turns up.  Found pairs are
   verified in double precision.
5. The result is audited: nodes are drawn and compared with all others until enough of them
   have links.  If too few of these were found, in all or for the average node, the work is
   repeated with more overlap.

A shard above ``SHARD_ROWS`` is cut into chunks, and each two chunks meet in a task of their
own, so a crowd of near-copies never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.operators.components import connected_components
from nearfield.session import Scratch

MIN_COSINE = 0.98
# The recall that the search aims at, and the least that it may return.
MIN_RECALL = 0.95
LEAST_RECALL = 0.9
SHARD_ROWS = 2_000
# Bounds: vectors that the centres are fitted to, centres of each set, nodes that the audit compares at
# once, such blocks, and nodes with links that are enough.
SAMPLE = 20_000
MAX_CENTRES = 1_024
AUDITED = 200
AUDIT_BLOCKS = 10
ENOUGH_LINKED = 50
_NODE = "label string, size int, vector binary, copies bigint, node bigint"
_NEAR, _FAR, _DEGREE, _BEAM, _BLOCK = 32, 16, 16, 24, 256


def _read(batch: pa.RecordBatch | pa.Table, column: str = "vector") -> np.ndarray:
    """Unit vectors of one length."""
    raw = np.frombuffer(b"".join(batch.column(column).to_pylist()), dtype=np.float64).reshape(batch.num_rows, -1)
    # Scaling by the largest component first keeps the squares of very large or small ones finite.
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, dtype=np.float64) for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"),
                                          pa.array([len(v) for v in vectors], pa.int32()),
                                          pa.array([v.tobytes() for v in vectors], pa.binary())],
                                         ["id", "label", "size", "vector"])


def cluster_centres(vectors: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """Centres by a few rounds of spherical k-means."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.permutation(len(vectors))[:count]]
    for _ in range(6):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _leftover_centres(left: np.ndarray, count: int, seed: int = 5) -> np.ndarray:
    """Centres by a few rounds of k-means, for vectors of any length."""
    centres = left[np.random.default_rng(seed).permutation(len(left))[:count]]
    for _ in range(6):
        nearest = ((centres ** 2).sum(axis=1) - 2 * left @ centres.T).argmin(axis=1)
        sums, members = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))[:, None]
        np.add.at(sums, nearest, left)
        centres = np.where(members > 0, sums / np.maximum(members, 1), centres)
    return centres


def fit_centres(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray | None]:
    """At least ``count`` centres, or as many as the vectors allow: one set, or two whose sums they are."""
    if count <= MAX_CENTRES:
        return cluster_centres(vectors, count), None
    first = cluster_centres(vectors, MAX_CENTRES)
    left = vectors - first[(vectors @ first.T).argmax(axis=1)]
    return first, _leftover_centres(left, min(MAX_CENTRES, -(-count // len(first))))


def nearest_centres(vectors: np.ndarray, centres: tuple[np.ndarray, np.ndarray | None], count: int) -> np.ndarray:
    """The numbers of each vector's nearest centres, nearest first."""
    first, second = centres
    order = np.argsort(-(vectors @ first.T), axis=1, kind="stable")[:, :count]
    if second is None:
        return order
    found = []
    step = max(1, 4_000_000 // (order.shape[1] * max(second.shape)))
    for lo in range(0, len(vectors), step):
        near = order[lo: lo + step]
        left = vectors[lo: lo + step, None] - first[near]
        apart = (left ** 2).sum(axis=2)[:, :, None] - 2 * left @ second.T + (second ** 2).sum(axis=1)
        best = np.argsort(apart.reshape(len(near), -1), axis=1, kind="stable")[:, :count]
        found.append(np.take_along_axis(near, best // len(second), axis=1) * len(second) + best % len(second))
    return np.concatenate(found)


def _deal(centres: dict[int, tuple[np.ndarray, np.ndarray | None]], overlap: int) -> Callable:
    """Copies each node to the shards of its nearest centres; the first is its home."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                order = nearest_centres(_read(part), centres[int(size)], overlap)
                rows = pa.array(np.repeat(np.arange(part.num_rows), order.shape[1]))
                order = order.astype(np.int32)
                places = pa.array([p.tobytes() for p in order], pa.binary())
                yield pa.RecordBatch.from_arrays([*[c.take(rows) for c in part.columns], pa.array(order.ravel()),
                                                  pa.array(np.repeat(order[:, 0], order.shape[1])), places.take(rows)],
                                                 [*part.schema.names, "centre", "home", "places"])

    return deal


def prune(vectors: np.ndarray, candidates: np.ndarray, degree: int, slack: float = 1.2) -> np.ndarray:
    """Robust pruning of every node's candidate list at once: take the nearest candidate left,
    drop those that are nearer to it than to the node by the factor ``slack``, and repeat."""
    own = np.arange(len(vectors))
    near = np.einsum("nd,ncd->nc", vectors, vectors[candidates])
    far = np.sqrt(np.maximum(2 - 2 * near, 0))
    far[candidates == own[:, None]] = np.inf
    kept = np.full((len(vectors), degree), -1)
    for k in range(degree):
        pick = far.argmin(axis=1)
        open_ = np.isfinite(far[own, pick])
        chosen = candidates[own, pick]
        kept[open_, k] = chosen[open_]
        between = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,ncd->nc", vectors[chosen], vectors[candidates]), 0))
        far[(slack * between <= far) & open_[:, None]] = np.inf
        far[own, pick] = np.inf
    return kept


def _build(group: pa.Table) -> pa.Table:
    """Each node's edges in one shard, both ways."""
    ids, vectors = group.column("node").to_numpy(), _read(group).astype(np.float32)
    count = len(ids)
    if count < 2:
        return pa.table({"node": pa.array([], pa.int64()), "near": pa.array([], pa.list_(pa.int64()))})
    nearest = []
    for lo in range(0, count, 1024):
        alike = vectors[lo: lo + 1024] @ vectors.T
        alike[np.arange(len(alike)), np.arange(lo, lo + len(alike))] = -2
        top = min(_NEAR, count - 1)
        nearest.append(np.argpartition(-alike, top - 1, axis=1)[:, :top])
    random = np.random.default_rng(count).integers(count, size=(count, _FAR))
    kept = np.concatenate([prune(vectors, np.concatenate(nearest), _DEGREE), prune(vectors, random, _DEGREE // 2)],
                          axis=1)
    start = np.repeat(np.arange(count), kept.shape[1])[kept.ravel() >= 0]
    end = kept.ravel()[kept.ravel() >= 0]
    edges = np.unique(np.concatenate([start * count + end, end * count + start]))
    start, end = edges // count, edges % count
    cuts = np.searchsorted(start, np.arange(count + 1))
    return pa.table({"node": pa.array(ids),
                     "near": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids[end]))})


def range_search(vectors: np.ndarray, edges: tuple[np.ndarray, np.ndarray], medoid: int, queries: np.ndarray,
                 min_cosine: float) -> np.ndarray:
    """For each query node, which nodes the graph search finds in range.

    ``edges`` has the first edge of every node and the edges' ends.  All queries advance
    together: each step follows the edges of the best node that a query has not yet used.
    """
    cuts, ends = edges
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors)), dtype=bool)
    alike = np.full((len(queries), len(vectors)), -2, dtype=np.float32)

    def visit(row: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score the neighbours of (query row, node) pairs that are new to the query."""
        count = cuts[node + 1] - cuts[node]
        row = np.repeat(row, count)
        to = ends[np.repeat(cuts[node] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        pair = np.unique((row * len(vectors) + to)[~seen[row, to]])
        row, to = pair // len(vectors), pair % len(vectors)
        seen[row, to] = True
        for lo in range(0, len(row), 200_000):
            part = slice(lo, lo + 200_000)
            alike[row[part], to[part]] = np.einsum("nd,nd->n", vectors[queries[row[part]]], vectors[to[part]])
        return row, to

    for first in (np.full(len(queries), medoid), queries):
        seen[rows, first] = True
        alike[rows, first] = np.einsum("nd,nd->n", vectors[queries], vectors[first])
    left = alike.copy()
    for _ in range(_BEAM):
        best = left.argmax(axis=1)
        going = left[rows, best] > -2
        left[rows, best] = -2
        row, to = visit(rows[going], best[going])
        left[row, to] = alike[row, to]
        if not going.any():
            break
    # From everything in range, or nearly so, go on until nothing new is in range.
    margin = min_cosine - 0.02
    row, to = np.nonzero(alike >= margin)
    while len(row):
        row, to = visit(row, to)
        inside = alike[row, to] >= margin
        row, to = row[inside], to[inside]
    return alike >= min_cosine - 1e-4


def _search(min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    def search(group: pa.Table) -> pa.Table:
        group = group.take(pa.array(np.argsort(group.column("node").to_numpy(), kind="stable")))
        ids, exact = group.column("node").to_numpy(), _read(group)
        vectors, copies = exact.astype(np.float32), group.column("copies").to_numpy()
        own, across = group.column("own").to_numpy(), group.column("i").to_numpy() != group.column("j").to_numpy()
        lists = group.column("near").combine_chunks()
        sizes = np.array([0 if x is None else len(x) for x in lists.to_pylist()])
        ends = np.concatenate([np.zeros(0, np.int64), *[np.array(x, dtype=np.int64) for x in lists.to_pylist() if x]])
        place = np.minimum(np.searchsorted(ids, ends), len(ids) - 1)
        here = ids[place] == ends
        start = np.repeat(np.arange(len(ids)), sizes)[here]
        cuts, ends = np.searchsorted(start, np.arange(len(ids) + 1)), place[here]
        medoid = int((vectors @ vectors.mean(axis=0)).argmax())
        home, centre = group.column("home").to_numpy(), group.column("centre")[0].as_py()
        places = np.frombuffer(b"".join(group.column("places").to_pylist()), dtype=np.int32).reshape(len(ids), -1)
        queries, linked = np.flatnonzero(home == centre), np.zeros((len(ids), len(ids)), dtype=bool)
        for lo in range(0, len(queries), _BLOCK):
            block = queries[lo: lo + _BLOCK]
            row, to = np.nonzero(range_search(vectors, (cuts, ends), medoid, block, min_cosine))
            row = block[row]
            true = (np.einsum("nd,nd->n", exact[row], exact[to]) >= min_cosine) & (row != to)
            # Two chunks meet to compare one with the other; each chunk meets itself elsewhere.
            true &= ~across[to] | (own[row] != own[to])
            # Where both are in each other's home shard, the pair belongs to the first of the two.
            true &= (home[to] >= centre) | ~(places[row] == home[to][:, None]).any(axis=1)
            linked[row[true], to[true]] = True
        # A link found from either end counts for both.
        linked |= linked.T.copy()
        links, root = linked @ copies, np.arange(len(ids))
        for k in np.flatnonzero(links):
            labels = np.unique(root[np.append(np.flatnonzero(linked[k]), k)])
            if len(labels) > 1:
                root[np.isin(root, labels)] = labels[0]
        told = np.flatnonzero(links)
        return pa.table({"node": ids[told], "links": links[told], "root": ids[root[told]]})

    return search


def _true_links(wanted: list, min_cosine: float) -> Callable:
    """Counts the links of the audited nodes in every batch of all nodes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, size = np.array(batch.column("label").to_pylist()), batch.column("size").to_numpy()
            for row in wanted:
                same = (label == row.label) & (size == row.size)
                if same.any():
                    part = batch.filter(pa.array(same))
                    query = _read(pa.table({"vector": [row.vector]}))[0]
                    near = (_read(part) @ query >= min_cosine) & (part.column("node").to_numpy() != row.node)
                    yield pa.RecordBatch.from_arrays([pa.array([row.node]),
                                                      pa.array([int(part.column("copies").to_numpy()[near].sum())])],
                                                     ["node", "links"])

    return count


def audited_links(nodes: DataFrame, min_cosine: float) -> dict[int, int]:
    """True link counts of randomly drawn nodes, in blocks until enough nodes have links."""
    drawn = nodes.orderBy(F.xxhash64("node", F.lit("audit")), "node").limit(AUDITED * AUDIT_BLOCKS).collect()
    truth: dict[int, int] = {}
    for lo in range(0, len(drawn), AUDITED):
        counted = nodes.mapInArrow(_true_links(drawn[lo: lo + AUDITED], min_cosine), "node bigint, links bigint")
        truth |= {r.node: r.links for r in counted.groupBy("node").agg(F.sum("links").alias("links")).collect()}
        if sum(n > 0 for n in truth.values()) >= ENOUGH_LINKED:
            break
    return truth


def recalls(truth: dict[int, int], seen: dict[int, int]) -> tuple[float, float]:
    """The found share of all true links, and the average of each linked node's found share."""
    found = {k: min(n, seen.get(k, 0)) for k, n in truth.items() if n}
    if not found:
        return 1.0, 1.0
    return sum(found.values()) / sum(truth.values()), sum(n / truth[k] for k, n in found.items()) / len(found)


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label",
                   min_cosine: float = MIN_COSINE, min_recall: float = MIN_RECALL,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``<id_col>, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors of equal label and length link when their cosine is ``min_cosine`` or more.  Rows
    whose label or vector is null, and vectors that are zero or hold a null or non-finite
    component, link with nothing.  Repeated ids are compared row by row; a row without an id
    links with nothing.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vectors")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    able = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    packed = scratch.keep(rows.filter(able).mapInArrow(_pack, "id bigint, label string, size int, vector binary"))
    nodes = scratch.keep(packed.groupBy("label", "size", "vector")
                         .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
                         .withColumn("node", F.xxhash64("label", "vector")))

    sizes = nodes.groupBy("size").agg(F.count(F.lit(1)).alias("rows")).collect()
    centres = {}
    for size, count in sizes:
        sample = nodes.filter(F.col("size") == size).orderBy(F.xxhash64("node"),
                                                             "node").limit(SAMPLE).select("vector").toArrow()
        centres[size] = fit_centres(_read(sample), -(-count // shard_rows))
    truth = audited_links(nodes, min_cosine)

    overlap = 2
    while True:
        dealt = nodes.drop("least").mapInArrow(_deal(centres, overlap),
                                               f"{_NODE}, centre int, home int, places binary")
        shards = scratch.keep(_in_shards(scratch.keep(dealt), shard_rows))
        key = ["label", "size", "centre", "i", "j"]
        edges = shards.groupBy(*key).applyInArrow(_build, "node bigint, near array<bigint>")
        united = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        found = scratch.keep(shards.join(united, "node", "left").groupBy(*key)
                             .applyInArrow(_search(min_cosine), "node bigint, links bigint, root bigint"))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        seen = {r.node: r.links
                for r in links.join(F.broadcast(spark.createDataFrame([(k,) for k in truth], "node bigint")), "node")
                .collect()}
        recall = min(recalls(truth, seen))
        if recall >= min_recall:
            break
        if overlap >= max((len(a) * (1 if b is None else len(b)) for a, b in centres.values()), default=0):
            if recall < LEAST_RECALL:
                raise RuntimeError(f"the graph search found only {recall:.0%} of the audited links")
            break
        overlap *= 2

    roots = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    told = scratch.keep(nodes.join(links, "node", "left").join(roots, "node", "left")
                        .filter("links > 0 or copies > 1")
                        .select("label", "size", "vector", "least",
                                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                                F.coalesce("root", "node").alias("group")))
    told = told.join(told.groupBy("group").agg(F.min("least").alias("root")), "group")
    linked = packed.join(scratch.keep(told.drop("group", "least")), ["label", "size", "vector"], "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "id").alias("root"))
    unusable = rows.filter(~F.coalesce(able, F.lit(False))).select("id", F.lit(0).cast("bigint").alias("links"),
                                                                   F.col("id").alias("root"))
    return linked.unionByName(unusable).select(F.col("id").alias(id_col), F.col("links").alias("n_links"),
                                               F.col("root").alias("component_id"),
                                            F.col("id").eqNullSafe(F.col("root")).alias("kept"))


def _in_shards(dealt: DataFrame, shard_rows: int) -> DataFrame:
    """``dealt`` with the groups (``i, j``) in which each node takes part.  A shard above
    ``shard_rows`` is cut into chunks; every chunk meets itself and each other one."""
    key = ["label", "size", "centre"]
    chunks = dealt.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / F.lit(2.0 * shard_rows)).cast("int").alias("chunks"))
    return (dealt.join(chunks, key).withColumn("own", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("other", "chunks"))
