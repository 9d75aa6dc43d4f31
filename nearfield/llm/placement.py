"""Stable placement of documents on shards through a lookup table.

Every shard has its own order of preference over the slots of a table of prime size, a
permutation given by an offset and a step.  The shards take turns, each claiming the
first slot of its order that is still free, until the table is full; so every shard owns
an equal number of slots to within one.  When a shard joins or leaves, few other slots
change owner.  The table has a fixed size, so it is broadcast, and each document finds
its shard with one hash and one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _number(name: str, use: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{use}:{name}".encode()).digest()[:8], "big")


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of each slot's owner.

    ``slots`` must be a prime number, at least as large as the number of shards; about a
    hundred slots for each shard keep the shares even after shards change.  The order of
    ``shards`` matters only for who claims first.
    """
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the table size must be a prime number, not {slots}")
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most one for each slot")
    starts = [(_number(s, "offset") % slots, _number(s, "step") % (slots - 1) + 1) for s in shards]
    owner = [-1] * slots
    turn = [0] * len(shards)
    left = slots
    while left:
        for k, (offset, step) in enumerate(starts):
            while True:
                slot = (offset + turn[k] * step) % slots
                turn[k] += 1
                if owner[slot] < 0:
                    break
            owner[slot] = k
            left -= 1
            if not left:
                break
    return owner


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with its shard's name in column ``shard`` (which replaces one of that name).

    Rows with the same key share a shard.  Rows without a key are dealt by the hash of all
    their columns.  No row is moved: placing needs no shuffle.
    """
    owner = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame(list(enumerate(owner)), "slot int, owner int").select(
        F.col("slot").alias("__slot"), F.element_at(F.array(*map(F.lit, shards)), F.col("owner")
                                                    + 1).alias("__shard"))
    code = F.when(F.col(key).isNotNull(),
                  F.xxhash64(F.col(key))).otherwise(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    return (docs.withColumn("__slot", F.pmod(code, F.lit(slots)).cast("int"))
            .join(F.broadcast(table), "__slot").withColumn("shard", F.col("__shard")).drop("__slot", "__shard"))


def write_shards(placed: DataFrame, path: str, key: str = "doc_id", files_per_shard: int = 8) -> None:
    """Write one folder of Parquet files per shard, ``files_per_shard`` files at most in each,
    so that no shard is written by a single task."""
    file = F.pmod(F.xxhash64(F.col(key), F.lit("file")), F.lit(files_per_shard))
    placed.repartition("shard", file).write.partitionBy("shard").parquet(path)
