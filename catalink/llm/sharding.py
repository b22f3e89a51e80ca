"""Places rows on shards through a permutation-filled lookup table.

Every shard prefers the table's slots in an order of its own: it starts at a
hashed slot and goes on in hashed steps, which visit every slot because their
number is prime. The shards take turns claiming their next free slot until the
table is full. Shards then own equally many slots, give or take one, and when a
shard leaves, few slots of the others change hands.

A row's key is hashed to a slot, and the table names the shard. The table has a
fixed number of slots, so each task holds it whole and placement takes constant
time. Only column functions are used.

Results for special rows: a null key is a key like any other; rows with equal
keys go to the same shard; an empty table gives an empty result; existing
columns with the same names are replaced.
"""

from __future__ import annotations

import zlib
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # a prime, much larger than the number of shards
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, and no more than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, isqrt(slots) + 1)):
        raise ValueError("slots must be a prime, so that every shard can reach every slot")
    at = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    table, free = [-1] * slots, slots
    while free:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            free -= 1
            if not free:
                break
    return table


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key; null keys share one."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0null"))), F.lit(slots)).cast("int")


def placed(rows: DataFrame, key: str, shards: list[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``."""
    # As text the table is one literal, which the optimizer parses once for the whole query.
    table = F.split(F.lit(",".join(shards[i] for i in lookup_table(shards, slots))), ",")
    return rows.withColumn("slot", slot_of(F.col(key), slots)).withColumn("shard", F.get(table, F.col("slot")))
