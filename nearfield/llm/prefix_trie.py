"""A prefix trie of conversations: which openings they share, and what sharing them saves.

A node at depth d stands for one sequence of d turns; its members are the conversations that
begin with it.  Every node has an owner, its smallest member, so owner and depth name it.

1. A turn becomes an id of 20 bytes.  A conversation is cut into blocks of ``WIDTH`` turns,
   one column a position, keyed by the node that the block before it ends in.
2. ROLLUP over the position columns makes all prefixes of all blocks at once, however long a
   conversation is; ``grouping_id`` tells a prefix's depth.
3. The nodes of one owner form a chain down its conversation.  What the chain holds is added to
   the owner's blocks, and a second ROLLUP sums it over the members of every node.  Less the
   chain's part above the node, that is the sum over the node's subtree.  So subtrees are summed
   without walking the trie level by level.

Only ids are aggregated, merged on the map side; no text leaves the task that reads it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfield.llm.mixing import word_count
from nearfield.operators.components import HOT_SHARE, SPLIT_ROWS, join_split
from nearfield.session import Scratch

# Turns in a block.
WIDTH = 8
_TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]
# The ids of a node's conversations are joined in ranges of this many ids before they are hashed.
_RANGE_BITS = 10


@dataclass
class Trie:
    """``nodes`` has one row per node: ``node`` (its key), ``conv_id`` (its owner), ``depth``,
    ``parent_conv_id`` (the parent's owner), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``.  ``ends`` has the node that each conversation ends in."""

    nodes: DataFrame
    ends: DataFrame


def turn_id(role: Column, text: Column) -> Column:
    """A hash of role and text, and the number of the text's words, as 20 bytes."""
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.unhex(F.concat(digest, F.lpad(F.hex(word_count(text)), 8, "0")))


def _words(turn: Column) -> Column:
    return F.conv(F.substring(F.hex(turn), 33, 8), 16, 10).cast("bigint")


def _after(turns: list[Column]) -> list[Column]:
    """The key of the node that ``turns`` (null past the last) lead to from a block's start."""
    return [F.col(key).bitwiseXOR(F.xxhash64(F.lit(seed), "block", *turns)) for seed, key in enumerate(("k1", "k2"))]


def _blocks(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str,
            text_col: str) -> DataFrame:
    """``conv, block, k1, k2, t1 ... t8, length``: every conversation in blocks of turn ids, each
    with the key of the node it starts from.  A conversation without turns has one empty block."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"),
                        role.alias("role"), F.substring(text, 1, 32).alias("opening"), turn_id(role, text).alias("id"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("bigint").alias("conv")),
                                allowMissingColumns=True)
    # A row without a turn comes first and counts nothing.
    conv = Window.partitionBy("conv")
    in_order = conv.orderBy(F.col("id").isNotNull(), "turn", "role", "opening", "id")
    place = F.count("id").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - 1
    starts = ((F.col("place") >= 0) & (F.col("place") % WIDTH == 0)) | ((F.col("length") == 0) & (F.col("row") == 1))
    cut = (rows.filter("conv IS NOT NULL")
           .select("conv", place.alias("place"), F.row_number().over(in_order).alias("row"),
                   F.count("id").over(conv).alias("length"),
                   *[F.lead("id", k).over(in_order).alias(name) for k, name in enumerate(_TURNS)])
           .filter(starts).withColumn("block", F.floor(F.greatest("place", F.lit(0)) / WIDTH)))
    before = conv.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.coalesce(F.bit_xor(F.xxhash64(F.lit(seed), "block", *_TURNS)).over(before), F.lit(0)).alias(key)
            for seed, key in enumerate(("k1", "k2"))]
    return cut.select("conv", "block", *keys, *_TURNS, "length")


def _prefixes(blocks: DataFrame) -> DataFrame:
    """One row per node, with ``saved`` and ``leaves`` summed over its members."""
    positions = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(f"""
        SELECT block, k1, k2, {positions}, {WIDTH} - bit_count(grouping_id()) AS used, min(conv) AS owner,
               count(*) AS n_convs, max(length) AS longest, sum(saved) AS saved, sum(leaves) AS leaves
        FROM {{blocks}} GROUP BY block, k1, k2, ROLLUP ({positions})""", blocks=blocks)
    last = F.element_at(F.array(*_TURNS), F.greatest("used", F.lit(1)))
    above = [F.when(F.col("used") > k, F.col(name)) for k, name in enumerate(_TURNS, 1)]
    key = lambda turns, least: F.struct(*[F.when(F.col("used") > least, after).otherwise(F.col(start)).alias(start)
                                          for after, start in zip(_after(turns), ("k1", "k2"))])
    # A block's empty prefix is the last node of the block before, but for the root.
    return (rolled.filter(F.when(F.col("used") > 0, last.isNotNull()).otherwise(F.col("block") == 0))
            .select(key([F.col(t) for t in _TURNS], 0).alias("node"),
                    F.when((F.col("block") > 0) | (F.col("used") > 0), key(above, 1)).alias("parent"),
                    (F.col("block") * WIDTH + F.col("used")).alias("depth"), "owner", "n_convs",
                    ((F.col("n_convs") - 1) * F.when(F.col("used") > 0, _words(last)).otherwise(0)).alias("own_saved"),
                    (F.col("longest") == F.col("block") * WIDTH + F.col("used")).cast("bigint").alias("leaf"),
                    "saved", "leaves"))


def build(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
          turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations in ``turns``.

    ``conversations`` may list ids of conversations, those without any turn included; these
    end in the root.  Turns follow ``turn_col``, null first; equal turns follow role and text,
    and repeated rows stay.  A null role or text is empty.  Rows without a conversation id
    belong to no conversation and are left out.  Without conversations the trie has no node.
    ``saved_tokens`` of a node sums, over its subtree, the words of each node's last turn for
    every member but one.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    blocks = scratch.keep(_blocks(turns, conversations, conv_col, turn_col, role_col, text_col))
    zero = F.lit(0).cast("bigint")
    owned = (_prefixes(blocks.withColumn("saved", zero).withColumn("leaves", zero)).groupBy("owner")
             .agg(F.sum("own_saved").alias("saved"), F.sum("leaf").alias("leaves")).withColumnRenamed("owner", "conv"))
    chain = Window.partitionBy("owner").orderBy("depth")
    above = F.coalesce(F.sum("own_saved").over(chain.rowsBetween(Window.unboundedPreceding, -1)), zero)
    nodes = scratch.keep(
        _prefixes(blocks.join(owned, "conv", "left")).withColumn("saved_tokens", F.col("saved") - above)
        .withColumn("heads_chain", F.row_number().over(chain) == 1)
        .select("node", "parent", "owner", "depth", "heads_chain", "n_convs", "leaves", "saved_tokens"))

    # A node's parent has the same owner, unless the node heads its owner's chain.
    children = scratch.keep(nodes.filter("parent IS NOT NULL").groupBy("parent").agg(F.count(F.lit(1)).alias("rows")))
    parents = children.join(nodes.select(F.col("node").alias("parent"), F.col("owner").alias("parent_owner")), "parent")
    heads = nodes.filter("heads_chain AND parent IS NOT NULL")
    limit = max(SPLIT_ROWS, heads.count() // HOT_SHARE)
    told = (join_split(heads, parents, "parent", limit).select(*nodes.columns, "parent_owner")
            .unionByName(nodes.filter("NOT heads_chain OR parent IS NULL")
                         .withColumn("parent_owner", F.when(F.col("parent").isNotNull(), F.col("owner")))))
    full = (told.join(children.select(F.col("parent").alias("node"), "rows"), "node", "left")
            .select("node", F.col("owner").alias(conv_col), "depth", F.col("parent_owner").alias(f"parent_{conv_col}"),
                    "n_convs", F.coalesce("rows", zero).alias("n_children"), F.col("leaves").alias("n_leaves"),
                    "saved_tokens"))
    last = blocks.filter(F.col("block") == F.floor(F.greatest(F.col("length") - 1, zero) / WIDTH))
    end = F.struct(*[F.when(F.col("length") > 0, after).otherwise(zero).alias(name)
                     for after, name in zip(_after([F.col(t) for t in _TURNS]), ("k1", "k2"))])
    return Trie(full, last.select(F.col("conv").alias(conv_col), end.alias("node")))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's joined ids, whose parts arrive in order."""
    current, state = None, None
    for batch in batches:
        done = []
        for node, part in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                state.update(b"," + part.encode())
            else:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(part.encode())
        yield _hashes(done, batch.schema.field("node").type)
    if state:
        yield _hashes([(current, state.hexdigest())], batch.schema.field("node").type)


def _hashes(rows: list[tuple[dict, str]], node: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], node), pa.array([h for _, h in rows], pa.string())],
                                      ["node", "ends_sha256"])


def digest(trie: Trie, conv_col: str = "conv_id") -> DataFrame:
    """The nodes with ``ends_sha256``: a hash of the ids, rising and joined by commas, of the
    conversations that end in the node."""
    ids = F.array_sort(F.collect_list(conv_col)).cast("array<string>")
    parts = (trie.ends.groupBy("node", F.shiftright(conv_col, _RANGE_BITS).alias("part"))
             .agg(F.array_join(ids, ",").alias("ids")))
    hashes = (parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
              .mapInArrow(_hash_lists, "node struct<k1: bigint, k2: bigint>, ends_sha256 string"))
    return (trie.nodes.join(hashes, "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("node"))
