"""Sharding by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime
size. The shards take turns, and each claims its next preferred slot that is
still free, until the table is full. All shards get the same number of slots up
to one, and adding or removing a shard moves few slots between the others. A
row's shard is one lookup by the hash of its key.

Defined cases: rows with equal keys, nulls included, share a shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambon.session import scratch_path, shuffle_files_removed

#: A prime number far above the number of shards.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most as many as slots")
    position, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        position.append(int.from_bytes(digest[:8], "little") % slots)
        step.append(int.from_bytes(digest[8:], "little") % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + step[shard]) % slots
            owner[position[shard]] = shard
            free -= 1
    return owner


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """`rows` with `slot` and `shard`; the broadcast table has `slots` rows at
    any size of the data."""
    owners = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))]
    table = rows.sparkSession.createDataFrame(owners, "slot int, shard string")
    keyed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), "slot").select(*keyed.columns, "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """One folder per shard. Spark divides a shard that is much larger than the
    others, as one with a very frequent key is, over several tasks and files."""
    placed.hint("rebalance", "shard").write.mode("errorifexists").partitionBy("shard").parquet(path)


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document to one of 256 shards; the place of each document, as
    read from the shards' files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = place(docs, "doc_id", [f"shard-{n:05d}" for n in range(256)])
    path = scratch_path(spark, "shards")
    with shuffle_files_removed(spark):
        write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path).select("doc_id", "slot", "shard")
