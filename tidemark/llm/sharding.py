"""Stable sharding with a permutation-filled lookup table.

Each shard has its own permutation of the slots of a prime-sized table. The shards take
turns claiming their next free slot, so every shard owns nearly the same number of slots,
and adding or removing a shard moves few others. A document's shard is then one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# A prime, large against the number of shards.
TABLE_SLOTS = 65537


def lookup_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The position in ``shards`` of the shard that owns each slot (``slots`` is prime)."""
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be at least one shard and no more shards than slots")
    steps, at = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    free = slots
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + steps[i]) % slots
            owner[at[i]] = i
            free -= 1
            if not free:
                return owner


def _owners(docs: DataFrame, shards: Sequence[str], slots: int) -> DataFrame:
    """The lookup table as rows (``slot``, ``shard``), to be broadcast."""
    owners = ",".join(map(str, lookup_table(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    return F.broadcast(docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "_owner"))
                       .select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard")))


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def place(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """``key``, ``slot`` and ``shard`` for every row of ``docs``. Rows with equal keys, null
    among them, share a shard. Only the key column is read."""
    table = _owners(docs, shards, slots)
    keys = docs.select(key, _slot(F.col(key), slots).alias("_slot"))
    return keys.join(table, F.col("_slot") == table["slot"]).select(key, "slot", "shard")


def write_shards(docs: DataFrame, shards: Sequence[str], path: str, key: str = "doc_id", folder: str = "shard") -> None:
    """Write ``docs`` under ``path``, one folder ``shard=<name>`` per shard. Every row looks up
    its own shard, so nothing is shuffled: every task adds a file to each shard's folder. If
    ``docs`` has a column named like ``folder``, underscores are added to the folders' name."""
    while folder.lower() in map(str.lower, docs.columns):
        folder += "_"
    table = _owners(docs, shards, TABLE_SLOTS)
    placed = docs.join(table, _slot(docs[key], TABLE_SLOTS) == table["slot"])
    placed.select(*(docs[c] for c in docs.columns), table["shard"].alias(folder)).write.partitionBy(folder).parquet(path)
