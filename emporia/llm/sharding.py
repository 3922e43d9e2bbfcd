"""Stable placement of rows on equal shards by a lookup table.

The table has a prime number of slots. Every shard prefers them in its own
order, a permutation made from its name; the shards take turns, each claiming
its next free slot, until none is left. Slots are therefore dealt evenly (counts
differ by at most one), and adding or removing a shard moves few of the others'
slots. A row's key hashes to a slot, so placing it is one lookup in a broadcast
table of ``SLOTS`` rows, whatever the size of the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot. ``slots`` must be prime and not below the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots or any(slots % i == 0 for i in range(2, int(slots**0.5) + 1)):
        raise ValueError("shards must be distinct, at least one, and no more than a prime number of slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, left = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            left -= 1
            if not left:
                return owner


def place(docs: DataFrame, shards: list[str], key: str | Column = "doc_id", spread: str | Column | None = None, slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` (int) and ``shard`` (name), by the hash of ``key``.

    Rows with equal keys share a shard. Rows without a key are placed by
    ``spread``, if given, so that they don't all meet in one. Repeated rows are
    all kept; columns named ``slot`` or ``shard`` are replaced.
    """
    key = F.col(key) if isinstance(key, str) else key
    hashed = F.xxhash64(key.cast("string"))
    if spread is not None:
        hashed = F.when(key.isNull(), F.xxhash64(spread)).otherwise(hashed)
    spark = docs.sparkSession
    names = F.split(F.lit("\n".join(shards)), "\n")
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[placed[c] for c in placed.columns], "shard")
