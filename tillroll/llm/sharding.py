"""Dealing documents out to shards that may come and go."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the lookup table. A prime, and some hundred times the number of shards, so
#: that shards differ by under 1 % in their number of slots.
SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The owner of each slot, as an index into ``shards``.

    Each shard prefers the slots in an order of its own: a start and a step drawn from
    its name, which visit every slot since the number of slots is prime. The shards take
    turns and claim their next free slot. A shard that leaves or joins therefore moves
    little beyond its own share.
    """
    if not _is_prime(slots):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    draws = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in draws]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in draws]
    owners, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owners[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owners[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owners


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot int, shard string``: the lookup table as a DataFrame of ``slots`` rows."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return (
        spark.range(1)
        .select(F.posexplode(owners).alias("slot", "owner"))
        .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    )


def assign_shards(
    rows: DataFrame, key_cols: list[str], shards: list[str], slots: int = SLOTS
) -> DataFrame:
    """The key columns of every row with its ``slot`` and ``shard``.

    A key hashes to a slot and the slot names the shard. The table has ``slots`` short
    rows however many rows there are to place, so it is broadcast, and no row is
    shuffled. Equal keys share a shard; pass columns that tell rows apart to spread a
    frequent key. Nulls hash like any value, so rows without a key share one shard.
    """
    keys = [F.col(c) for c in key_cols]
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    placed = rows.select(F.struct(*keys).alias("key"), slot.alias("slot"))
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, slots)), "slot").select("key.*", "slot", "shard")
