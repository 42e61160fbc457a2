"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming their next free slot. Shards get
equally many slots (one more or less), and when a shard joins or leaves, few
slots change hands. A row is placed by the slot its key hashes to.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for every slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"slots must be prime: {slots}")
    place = [zlib.crc32(f"{name}/first".encode()) % slots for name in shards]
    stride = [zlib.crc32(f"{name}/stride".encode()) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + stride[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
    return owner


def table_frame(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows ``slot, shard``: ``slots`` rows whatever the data."""
    return spark.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, slots))], "slot int, shard string")


def assign_shards(rows: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add the columns ``slot`` and ``shard``, by the hash of the key columns.

    Rows with equal keys share a shard; a null key is a value like any other.
    Key by what is unique to a row, such as its id: a column of which one
    value holds many rows would fill one shard. Columns of these names that the
    input has already are replaced.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    placed = rows.drop("shard").withColumn("slot", slot)
    return placed.join(F.broadcast(table_frame(rows.sparkSession, shards, slots)), "slot").select(
        *[c for c in placed.columns if c != "slot"], "slot", "shard")
