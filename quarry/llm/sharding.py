"""Even and stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size.  The
shards take turns claiming their next free slot, so each ends up with the same number of
slots to within one, and adding or removing a shard moves few of the others' slots.  A row's
key hashes to a slot, whose owner is its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.tables import load_table

SLOTS = 65_537  # prime, and large beside the number of shards


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position in ``shards`` of its owner.  ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must be distinct, at least one and no more than there are slots")
    if any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: the number must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % max(1, slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def assign_shards(df: DataFrame, key: str, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with ``slot`` and ``shard`` added (replacing columns of these names).

    The lookup table has ``slots`` rows whatever the data, so it is broadcast: no row of
    ``df`` is shuffled.  Equal keys go to one shard; null keys all have the same slot.
    """
    owners = [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, slots))]
    table = df.sparkSession.createDataFrame(owners, "slot int, shard string")
    rows = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c != "slot"], "slot", "shard")


def write_shards(df: DataFrame, key: str, shards: Sequence[str], path: str) -> DataFrame:
    """Write whole rows to one folder per shard below ``path``; returns what was written.

    Rows of a shard are brought together, so that it has few files; a shard that is large for
    one task is split over several.
    """
    placed = assign_shards(df, key, shards)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards_job(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """Write all documents by shard; the shard and the length in bytes of every one written."""
    docs = load_table(spark, folder, "documents")
    names = [f"shard-{i:05d}" for i in range(shards)]
    written = write_shards(docs, "doc_id", names, work_path(spark, "document-shards"))
    return written.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "slot", "shard")
