"""Stable placement of rows on shards through a lookup table filled by permutations.

Every shard orders the slots of a prime-sized table in its own way, and shards take turns
claiming their next free slot until the table is full.  Shares therefore differ by one slot at most, and
adding or removing a shard moves few keys between the others.  The finished table is one
small broadcast relation: placing a row is one hash and one lookup, whatever the number of
shards.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.frames import other_columns
from tallyward.sources.tables import read_table

TABLE_SIZE = 65_537
"""Slots of the lookup table: a prime, a hundred times more than the shards it serves."""


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard index of every slot.

    A shard's preference order is ``offset + k * step`` modulo the prime ``size``, with offset
    and step drawn from its name, so it visits every slot once.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one a slot")
    if size < 3 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be a prime above 2")
    digests = [hashlib.sha256(name.encode("utf-8")).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``slot, shard`` for every slot of :func:`fill_table`.

    The table travels as one binary value of fixed-width shard numbers that Spark cuts up by slot.
    """
    width = len(str(len(shards) - 1))
    packed = F.lit("".join(str(s).zfill(width) for s in fill_table(shards, size)).encode("ascii"))
    number = F.substring(packed, F.col("id") * width + 1, F.lit(width)).cast("string").cast("int")
    names = F.array(*[F.lit(s) for s in shards])
    return spark.range(size).select(F.col("id").alias("slot"), F.get(names, number).alias("shard"))


def assign_shards(df: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with ``slot`` and ``shard``: rows with equal keys share a shard.

    The lookup table has ``size`` rows whatever the input, so it is always broadcast and rows
    stay where they are.  Null keys share one slot.  Columns of ``df`` named like an output are
    replaced.  Choose a key with many values: all rows of one value go to one shard.
    """
    kept = other_columns(df, ["slot", "shard"])
    hashed = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).alias("slot")
    rows = df.select(*kept, hashed)
    return rows.join(F.broadcast(lookup_table(df.sparkSession, shards, size)), "slot") \
        .select(*kept, "slot", "shard")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """The shard of every document, by its id, over ``shards`` numbered shards."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return assign_shards(read_table(spark, folder, "documents").select("doc_id"), "doc_id", names)
