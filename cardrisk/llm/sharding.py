"""Place documents on shards through a permutation-filled lookup table.

The table has a prime number of slots. Every shard has its own order of preference
over them, and shards take turns to claim their next free slot, a heavier shard
more often. A document's key is hashed to a slot, so it is placed in constant time,
shards get their shares to within a slot, and when a shard goes few other
documents move. Whole documents are written to a folder for each shard.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def lookup_table(shards: dict[str, float], slots: int = SLOTS) -> list[str]:
    """The shard of each slot. ``shards`` gives names and weights above 0; ``slots`` must be prime."""
    if not shards or min(shards.values()) <= 0 or len(shards) > slots:
        raise ValueError("name at least one shard, each with a weight above 0, and no more shards than slots")
    names = sorted(shards)
    orders = []
    for name in names:
        start, step = (xxhash.xxh3_64_intdigest(name, seed=s) for s in (0, 1))
        orders.append(iter((start % slots + np.arange(slots) * (step % (slots - 1) + 1)) % slots))
    table: list[str | None] = [None] * slots
    heaviest, turns, free = max(shards.values()), dict.fromkeys(names, 0.0), slots
    while free:
        for name, order in zip(names, orders):
            turns[name] += shards[name] / heaviest
            if turns[name] < 1 - 1e-9 or not free:
                continue
            turns[name] -= 1
            table[next(slot for slot in order if table[slot] is None)] = name
            free -= 1
    return table


def placed(docs: DataFrame, shards: dict[str, float], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` (int) and ``shard`` (string) to ``docs``, in place of columns of these names.

    Rows with equal keys share a shard; null keys go by a fixed hash of their own. The
    table that is sent to all executors has ``slots`` rows, whatever the data.
    """
    rows = list(enumerate(lookup_table(shards, slots)))
    table = docs.sparkSession.createDataFrame(rows, "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int")
    own = docs.drop("slot", "shard") if key not in ("slot", "shard") else docs.drop({"slot": "shard", "shard": "slot"}[key])
    return own.withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *(F.col(f"`{c}`") for c in own.columns if c not in ("slot", "shard")), "slot", "shard"
    )


def stored(docs: DataFrame, shards: dict[str, float], path: str, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Write whole rows of ``docs`` below ``path``, a folder for each shard, and read them with their placement.

    Tasks take equal ranges of shards and slots: a small shard is one file or two, a large one several.
    """
    rows = placed(docs, shards, key, slots)
    rows.repartitionByRange("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)
