"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document's set holds its distinct five-word shingles.  Two documents link when
``100 * intersection >= percent * union``; documents connected by links form a group.

1. Every text becomes a 64-bit code of its whole set, the set's size and a vector of
   counts per hashed group.  Documents with equal codes are one node from here on, so
   exact copies cost nothing further (two different sets share a code with probability
   2**-64).
2. Linked sets share at least one of the first ``size - ceil(percent * size) + 1``
   shingles in any common order.  The order starts with shingles that are rare in the
   corpus, judged by a histogram of fixed size, so a passage found in many documents
   brings hardly any of them together.
3. The sets that share such a shingle form a block.  Blocks with the same members are
   kept once.  In each block an R-tree over the count vectors finds the sets whose
   overlap may be large enough (``count_tree``).
4. Sets connected in this way are fetched once and compared exactly.

A crowd of more than ``BLOCK_ROWS`` near-copies never meets in one task, nor does every
pair of its parts.  Some members are compared with all others, which usually connects nearly
all of them; after that only those outside the crowd's largest connected part need more
comparisons, as a link within that part changes nothing (``_link_crowds``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.count_tree import GROUPS, CountTree, group_counts, linked_groups
from nearfield.llm.histograms import hashed_counts
from nearfield.llm.words import mix, scan, shingle_sets, slices
from nearfield.operators.components import connected_components
from nearfield.session import Scratch, broadcast_if_small

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_ROWS = 4_000
# Shingles of a crowd's members that one task takes at most, on average.
_TASK_SHINGLES = 4_000_000
# Up to this many candidate sets (four numbers each) are sent to every task that reads
# the texts; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
_RARITY_BITS = 20


def _set_code(members: np.ndarray) -> int:
    """A 64-bit code of a whole set, the same for equal sets."""
    total = int(np.bitwise_xor.reduce(mix(members ^ np.uint64(0x5851F42D4C957F2D)))) + int(members.sum(dtype=np.uint64)) + len(members)
    return int(mix(np.array([total % (1 << 64)], dtype=np.uint64)).view(np.int64)[0])


def _bins(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _RARITY_BITS)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(scan(part.column("text")), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([_set_code(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([group_counts(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["id", "node", "size", "counts"])


def _rare_first(frequency: np.ndarray, percent: int) -> Callable:
    """Emits each distinct set's leading shingles, rare ones first."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for members in shingle_sets(scan(part.column("text")), SHINGLE_WORDS):
                    if not len(members) or (node := _set_code(members)) in done:
                        continue
                    done.add(node)
                    lead = len(members) - -(-percent * len(members) // 100) + 1
                    order = np.argsort(frequency[_bins(members)], kind="stable")
                    keys.append(members[order[:lead]])
                    nodes.append(np.full(lead, node))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                                  pa.array(np.concatenate(nodes))], ["key", "node"])

    return emit


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows whose key occurs with another node too, from rows sorted by key and
    node.  One row is carried from batch to batch, so a key may have any number of rows."""
    key, node, paired = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        keys = np.concatenate([key, batch.column(0).to_numpy()])
        nodes = np.concatenate([node, batch.column(1).to_numpy()])
        if not len(keys):
            continue
        fresh = np.ones(len(keys), dtype=bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes = keys[fresh], nodes[fresh]
        same = keys[1:] == keys[:-1]
        shared = np.zeros(len(keys), dtype=bool)
        shared[1:] |= same
        shared[:-1] |= same
        shared[0] |= paired
        # The last row waits, as its partner may open the next batch.
        key, node, paired = keys[-1:], nodes[-1:], bool(shared[-1])
        yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][shared[:-1]]), pa.array(nodes[:-1][shared[:-1]])],
                                         ["key", "node"])
    if paired:
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(node)], ["key", "node"])


def _star(nodes: np.ndarray, root: np.ndarray) -> pa.Table:
    """Edges from every member of a group to the group's smallest node."""
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(least, root, nodes)
    least = least[root]
    away = nodes != least
    return pa.table({"u": pa.array(nodes[away], pa.int64()), "v": pa.array(least[away], pa.int64())})


def _tree(group: pa.Table, percent: int) -> tuple[CountTree, np.ndarray]:
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), dtype=np.uint32).reshape(-1, GROUPS)
    return CountTree(counts, group.column("size").to_numpy(), percent), group.column("node").to_numpy()


def _candidates(percent: int) -> Callable[[pa.Table], pa.Table]:
    def join(group: pa.Table) -> pa.Table:
        tree, nodes = _tree(group, percent)
        return _star(nodes, linked_groups(tree))

    return join


def _verified(percent: int) -> Callable[[pa.Table], pa.Table]:
    def join(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, dtype=np.uint64) for x in group.column("members").to_pylist()]
        group = group.append_column("counts", pa.array([group_counts(s).tobytes() for s in sets], pa.binary()))
        tree, nodes = _tree(group, percent)

        def verify(index: int, found: np.ndarray) -> np.ndarray:
            mine = sets[index]
            shared = np.array([np.count_nonzero(mine[np.minimum(np.searchsorted(mine, sets[k]), len(mine) - 1)]
                                                == sets[k])
                               for k in found])
            return found[100 * shared >= percent * (len(mine) + tree.sizes[found] - shared)]

        return _star(nodes, linked_groups(tree, verify))

    return join


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = shingle_sets(scan(part.column("text")), SHINGLE_WORDS)
            # A repeated id brings rows with other texts along.
            own = pa.array([bool(len(s)) and _set_code(s) == n for s,
                            n in zip(sets, part.column("node").to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([part.column("node"), part.column("block"), part.column("chunks"),
                                              pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["node", "block", "chunks", "size", "members"]).filter(own)


def _link_crowds(sets: DataFrame, scratch: Scratch, percent: int, block_rows: int) -> DataFrame:
    """Edges ``u, v`` that connect each block of ``sets`` just as all links between its members do.

    In every round about ``block_rows`` members, the pivots, meet all others, dealt over as many
    tasks as the block has ``chunks``.  Pivots are then done.  Of the others, those in the
    largest connected part need no comparison with each other, so the next pivots are taken from
    outside it, until no member is left there.
    """
    edges = sets.select(F.col("node").alias("u"), F.col("node").alias("v")).limit(0)
    waiting = scratch.keep(sets.select("block", "chunks", "node", F.col("node").alias("root")))
    for turn in count():
        parts = waiting.groupBy("block", "root").agg(F.count(F.lit(1)).alias("rows"))
        largest = scratch.keep(parts.groupBy("block").agg(
            F.max(F.struct("rows", "root")).alias("largest"), F.sum("rows").alias("rows"))
                               .filter("largest.rows < rows"))
        if largest.isEmpty():
            return edges
        share = F.lit(float(block_rows)) / (F.col("rows") - F.col("largest.rows"))
        draw = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        state = scratch.keep(waiting.join(broadcast_if_small(largest), "block").select(
            "block", "chunks", "node", ((F.col("root") != F.col("largest.root")) & (draw < share)).alias("pivot")))
        own = F.array(F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
        dealt = state.withColumn("part", F.explode(F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("chunks") - 1))
                                                   .otherwise(own)))
        found = (dealt.select("block", "part", "node").join(sets.select("node", "size", "members"), "node")
                 .groupBy("block", "part").applyInArrow(_verified(percent), "u bigint, v bigint"))
        edges = scratch.keep(edges.unionByName(found))
        waiting = scratch.keep(state.filter(~F.col("pivot")).join(connected_components(edges), "node", "left").select(
            "block", "chunks", "node", F.coalesce("root", "node").alias("root")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``<id_col>, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id of the document's group, itself included.  Texts
    without words (null, empty, blank) have no shingles and link with nothing; a text of
    fewer than five words is one shingle.  Rows without an id keep a null
    ``component_id`` and link with nothing.  Repeated ids are compared row by row.  Other
    columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = scratch.keep(texts.mapInArrow(_describe, "id bigint, node bigint, size bigint, counts binary"))
    known = texts.filter("id is not null").select("text")

    def rarity(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            yield _bins(np.concatenate([np.zeros(0, np.uint64),
                                        *shingle_sets(scan(part.column("text")), SHINGLE_WORDS)]))

    frequency = hashed_counts(known, rarity, 1 << _RARITY_BITS)
    shared, shared_path = scratch.write(
        known.mapInArrow(_rare_first(frequency, percent), "key bigint, node bigint")
        .repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared_only, "key bigint, node bigint"))

    # One shingle stands for all that bring the same sets together.
    lists = (shared.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("node")).alias("a"),
                                       F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"))
             .groupBy("rows", "a", "b").agg(F.min("key").alias("key")).select("key", "rows"))
    blocks = shared.join(lists, "key").withColumnRenamed("key", "block")
    points = (described.filter("node is not null and id is not null").groupBy("node")
              .agg(F.min("id").alias("id"), F.max("size").alias("size"), F.max("counts").alias("counts")))
    maybe = (blocks.filter(F.col("rows") <= block_rows).join(points.select("node", "size", "counts"), "node")
             .groupBy("block").applyInArrow(_candidates(percent), "u bigint, v bigint"))
    # Crowds go on whole: each member is tied to the shingle they share.
    crowds = blocks.filter(F.col("rows") > block_rows).select(F.col("node").alias("u"), F.col("block").alias("v"))
    groups = scratch.keep(connected_components(maybe.unionByName(crowds))
                          .join(points.select("node", "id", "size"), "node")
                          .select("node", "id", "size", F.col("root").alias("block")))
    rows, shingles = F.count(F.lit(1)), F.sum("size")
    chunks = F.when((rows <= block_rows) & (shingles <= _TASK_SHINGLES), 1).otherwise(
        F.greatest(F.lit(2), F.ceil(rows / F.lit(block_rows)), F.ceil(shingles / F.lit(_TASK_SHINGLES)))).cast("int")
    wanted = scratch.keep(groups.join(groups.groupBy("block").agg(chunks.alias("chunks")), "block")
                          .select("id", "node", "block", "chunks"))

    def fetch(part: DataFrame) -> DataFrame:
        """The sets of some nodes, from one document each."""
        return (texts.join(broadcast_if_small(part, BROADCAST_ROWS), "id").select("node", "block", "chunks", "text")
                .mapInArrow(_fetch, "node bigint, block bigint, chunks int, size bigint, members binary"))

    links = fetch(wanted.filter("chunks = 1")).groupBy("block").applyInArrow(_verified(percent), "u bigint, v bigint")
    large = wanted.filter("chunks > 1")
    if not large.isEmpty():
        links = links.unionByName(_link_crowds(scratch.keep(fetch(large).dropDuplicates(["node"])), scratch, percent,
                                               block_rows))
    linked = scratch.keep(connected_components(links))
    scratch.remove(shared_path)

    copies = described.filter("node is not null and id is not null").groupBy("node").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    classes = copies.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = classes.groupBy("root").agg(F.min("least").alias("component"), F.sum("copies").alias("members"))
    labels = scratch.keep(classes.select("node", "root").join(least.filter("members > 1"), "root")
                          .select("node", "component"))
    return (described.select("id", "node", "size").join(labels, "node", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id, and with
    all rows that link with nothing; columns stay as they are.

    Ids should be unique.  Where one is repeated, its rows go only if all of them are
    superfluous, and of those that stay with equal texts one is kept.  Rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, percent)
    ids = Scratch(docs.sparkSession, "duplicates").keep(
        groups.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
        .agg(F.min((F.col("component_id") != F.col(id_col)).cast("int")).alias("superfluous"), F.count(F.lit(1))
             .alias("rows")))
    extra, again = ids.filter("superfluous = 1"), ids.filter("superfluous = 0 and rows > 1")
    extra = broadcast_if_small(extra, BROADCAST_ROWS)
    kept = docs.join(extra, docs[id_col] == extra["id"], "left_anti")
    if again.isEmpty():
        return kept
    repeated = kept.join(again, docs[id_col] == again["id"], "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(again, docs[id_col] == again["id"], "left_anti").unionByName(repeated)
