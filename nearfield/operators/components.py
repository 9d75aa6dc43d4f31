"""Connected components of a graph held as an edge table.

Alternating large-star / small-star rounds after Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): they finish in O(log^2 n) rounds
whatever the diameter.  Every round's edges are written to the shared scratch folder,
so lineage stays one round long and a lost executor repeats at most that round; the
previous round's files are removed once the next one is written.

One node may hold a large share of all edges.  The aggregate that finds each node's
smallest neighbour also counts its edges, and the edges of a node above the limit are
spread over several tasks for the lookup that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.session import Scratch

# A node is split when it holds more than this many edges, or more than the
# 1 / HOT_SHARE part of all edges where that is larger.  Fewer than 2 * HOT_SHARE
# nodes can be above that limit, which bounds the table of split nodes.
SPLIT_ROWS = 200_000
HOT_SHARE = 5_000


def join_split(big: DataFrame, lookup: DataFrame, key: str, limit: int) -> DataFrame:
    """``big`` joined to ``lookup``, which has one row per ``key`` and counts the key's
    rows of ``big`` in ``rows``.  Keys with more than ``limit`` rows are dealt over
    ``rows / limit`` tasks.  The caller picks ``limit`` as a fixed share of all rows, so
    the table of split keys has a fixed largest size and is safe to broadcast."""
    parts = F.ceil(F.col("rows") / F.lit(limit)).cast("int")
    hot = lookup.filter(F.col("rows") > limit).select(key, parts.alias("parts"))
    dealt = (big.join(F.broadcast(hot), key, "left")
             .withColumn("part", F.pmod(F.xxhash64(*big.columns), F.coalesce("parts", F.lit(1))).cast("int"))
             .drop("parts"))
    copies = lookup.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("rows")
    return dealt.join(copies, [key, "part"]).drop("part")


def _lookup(edges: DataFrame, lookup: DataFrame, total: int, limit: int) -> DataFrame:
    """``edges`` joined to ``lookup`` by ``u``; among ``total`` edges up to ``limit`` no node needs
    splitting."""
    return edges.join(lookup.drop("rows"), "u") if total <= limit else join_split(edges, lookup, "u", limit)


def _smallest(edges: DataFrame) -> DataFrame:
    """``u, m, rows``: the smallest of a node and its neighbours, and its edge count."""
    return edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("rows")).select(
        "u", F.least("m", "u").alias("m"), "rows")


def _large_star(edges: DataFrame, total: int, limit: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = _lookup(both.filter("v > u"), _smallest(both), total, limit)
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, total: int, limit: int) -> DataFrame:
    lowest = _smallest(edges)
    moved = _lookup(edges, lowest, total, limit).select(F.greatest("v", "m").alias("u"), F.least("v", "m")
                                                         .alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).filter("u != v").distinct()


def _tangled(edges: DataFrame) -> int:
    """How many nodes keep the edges ``u > v`` from being stars around the smallest nodes: those
    with two smaller neighbours, or with a smaller and a larger one."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger")).filter(
        "smaller + larger > 1 and smaller > 0").count()


def connected_components(edges: DataFrame, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """``node, root``: the smallest node of its component, for every node with an edge.

    ``edges`` has columns ``u, v`` (undirected, repeated edges and loops allowed, edges
    with a null end ignored).  Rounds go on until every component is a star around its
    smallest node; edges that are so from the start need none.
    """
    scratch = Scratch(edges.sparkSession, "components")
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(
        F.col("u") != F.col("v"))
    current, path = scratch.write(oriented.distinct())
    if _tangled(current):
        # Rounds never add edges.
        total = current.count()
        limit = max(split_rows, total // HOT_SHARE)
        while True:
            following, next_path = scratch.write(_small_star(_large_star(current, total, limit), total, limit))
            scratch.remove(path)
            current, path = following, next_path
            if not _tangled(current):
                break
    # Every edge now joins a node to its component's smallest node.
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return leaves.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
