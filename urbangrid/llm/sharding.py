"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table. The
shards take turns, each claiming its next free slot, until the table is full. All
shards then hold almost the same number of slots, and adding or removing a shard moves
few others. A document's hash picks a slot, which names its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime; with 256 shards each holds 256 slots or one fewer.
SLOTS = 65_537


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shard names must differ and number between 1 and the slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: the table size must be prime")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        start, step = (int.from_bytes(digest[k:k + 8], "big") for k in (0, 8))
        orders.append([start % slots, step % (slots - 1) + 1])
    owner = [-1] * slots
    for turn in range(slots):
        order = orders[turn % len(shards)]
        while owner[order[0]] >= 0:
            order[0] = (order[0] + order[1]) % slots
        owner[order[0]] = turn % len(shards)
    return owner


def place_on_shards(docs: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",),
                    slots: int = SLOTS) -> DataFrame:
    """All rows and columns of ``docs`` with the index of their shard in ``shard``.

    Rows with equal ``keys`` share a shard, so repeated rows stay together; nulls are
    keys like any other. To spread a key that holds much of the table, name further
    columns in ``keys``. An existing column ``shard`` is replaced. The table of ``slots``
    rows is broadcast; the documents are not shuffled.
    """
    table = docs.sparkSession.createDataFrame(
        list(enumerate(claim_slots(shards, slots))), "slot long, owner int")
    rows = docs.drop("shard").select(F.struct("*").alias("row"))
    slot = F.pmod(F.xxhash64(*[F.col("row")[key] for key in keys]), F.lit(slots))
    return rows.join(F.broadcast(table), slot == F.col("slot")).select(
        "row.*", F.col("owner").alias("shard"))


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder per shard, each in ``files_per_shard`` files dealt by row."""
    part = F.pmod(F.xxhash64(*placed.columns), F.lit(files_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
