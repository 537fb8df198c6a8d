"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size.
The shards take turns, and each claims the first slot on its list that is still free,
until the table is full. Slots are then shared evenly to within one, and adding or
removing a shard moves few documents. A document's hash names its slot, so placement is
one look-up in a table that is small whatever the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

#: Slots of the table: a prime, well over a hundred per shard.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def fill_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The index of each slot's shard."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime above 2")
    draws = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    places = [int.from_bytes(d[:8], "big") % slots for d in draws]
    steps = [int.from_bytes(d[8:], "big") % (slots - 1) + 1 for d in draws]
    table, free = [-1] * slots, slots
    while free:
        for shard, step in enumerate(steps):
            while table[places[shard]] >= 0:
                places[shard] = (places[shard] + step) % slots
            table[places[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place_on_shards(docs: DataFrame, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS, key: str = "doc_id") -> DataFrame:
    """doc_id, slot and shard of every row. Equal keys share a slot; a null key has one too."""
    table = docs.sparkSession.range(1).select(F.posexplode(F.split(
        F.lit(",".join(shards[i] for i in fill_table(shards, slots))), ",")).alias("slot", "shard"))
    # ``slots`` rows whatever the data, so the table goes to every task.
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return (docs.select("doc_id", slot.alias("slot")).join(F.broadcast(table), "slot").select("doc_id", "slot", "shard"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    return place_on_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
