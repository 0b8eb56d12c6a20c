"""Placing records on shards through a permutation-filled lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each of ``size`` slots the position in ``shards`` of the shard that holds it.

    Each shard prefers the slots in an order of its own: a start and a step,
    both hashes of its name, which reach every slot because ``size`` is prime.
    The shards take turns, each claiming its next slot that is still free, so
    their shares differ by one slot at most. When a shard comes or goes, the
    others keep nearly all their slots. Raises ValueError for repeated names,
    for no shard, for more shards than slots and for a size that isn't prime.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need different names, and no more than there are slots")
    if size < 2 or any(size % i == 0 for i in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"{size} isn't prime")
    wish = [xxh64_intdigest(name, 1) % size for name in shards]
    step = [xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    table = [-1] * size
    for claimed in range(size):
        shard = claimed % len(shards)
        while table[wish[shard]] >= 0:
            wish[shard] = (wish[shard] + step[shard]) % size
        table[wish[shard]] = shard
    return table


def place(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``(key, slot, shard)`` for every row: its key's slot by hash and the shard that holds the slot.

    The table has ``size`` rows whatever the data, so it is broadcast and each
    row is placed by one lookup, without a shuffle. Null keys share a slot, and
    so do repeated ones; use a key that identifies records to spread evenly.
    """
    table = lookup_table(shards, size)
    slots = rows.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(",".join(shards[i].replace(",", "\x00") for i in table)), ",")).alias("slot", "shard"))
    slots = slots.select("slot", F.replace("shard", F.lit("\x00"), F.lit(",")).alias("shard"))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    return rows.select(F.col(key).alias("key"), slot.alias("slot")).join(F.broadcast(slots), "slot").select(
        F.col("key").alias(key), "slot", "shard")


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 256) -> DataFrame:
    """The shard of every document, out of ``shards`` of equal share."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return place(docs, "doc_id", [f"shard-{i:04d}" for i in range(shards)])
