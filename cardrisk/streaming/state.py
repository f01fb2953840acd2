"""What a stream knows about each transaction, kept so that later rows can correct it.

The state holds one version of each txn_id: the newest or the oldest arrival. It is
split into parts by a hash of txn_id. A batch writes the parts it touches anew, beside
the old ones, and then a list that says which batch wrote each part last. That list is
one small file, so writing it switches all readers at once; a batch that stops earlier
changes nothing, and a reader keeps the files it began with.

Each batch also leaves its changes: the version counted before and the one counted now.
Totals follow them by taking the old contribution back and adding the new one, so rows
may come late, again or in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.sources.tables import CARD_TXNS_SCHEMA, TXN_COLUMNS

#: Parts of the state. Spark writes a large part as several files.
PARTS = 64


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception:
        return spark.createDataFrame([], schema)


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The last batch whose state is complete."""
    return read_or_empty(spark, f"{root}/parts", "part int, writer bigint, batch bigint").agg(F.max("batch")).first()[0]


def _writers(spark: SparkSession, root: str) -> dict[int, int]:
    """Which batch wrote each part last."""
    batch = last_batch(spark, root)
    if batch is None:
        return {}
    return {r["part"]: r["writer"] for r in spark.read.parquet(f"{root}/parts/batch={batch}").collect() if r["part"] is not None}


def _rows(spark: SparkSession, root: str, writers: dict[int, int]) -> DataFrame:
    paths = [f"{root}/rows/batch={writer}/part={part}" for part, writer in writers.items()]
    return spark.read.schema(CARD_TXNS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CARD_TXNS_SCHEMA)


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The counted version of each txn_id after the last complete batch."""
    return _rows(spark, root, _writers(spark, root))


def changes_since(spark: SparkSession, root: str, batch: int | None) -> DataFrame:
    """All changes of the complete batches after ``batch``, or of all of them."""
    last = last_batch(spark, root)
    return spark.read.parquet(f"{root}/changes").filter((F.col("batch") > (-1 if batch is None else batch)) & (F.col("batch") <= last))


def merge_batch(root: str, batch: DataFrame, batch_id: int, newest: bool, then: Callable[[DataFrame, int | None], None] | None = None) -> None:
    """Bring the state up to date with ``batch``; the newest arrival of a txn_id counts, or else the oldest.

    ``then`` gets the changes (structs ``before``, null for a new txn_id, and ``after``)
    and the number of the batch before, and writes what depends on them. The batch
    counts only once that is done. A batch that is replayed after its end does nothing.
    """
    spark = batch.sparkSession
    previous = last_batch(spark, root)
    if previous is not None and previous >= batch_id:
        return
    arrival = F.col("ingested_at").desc() if newest else F.col("ingested_at").asc()
    own = Window.partitionBy("txn_id").orderBy(arrival)
    part = F.pmod(F.xxhash64("txn_id"), F.lit(PARTS)).cast("int")
    arrived = batch.select(*TXN_COLUMNS, F.row_number().over(own).alias("n")).filter("n = 1").drop("n")
    writers = _writers(spark, root)
    touched = [r[0] for r in batch.select(part).distinct().collect()]  # PARTS at most
    old = _rows(spark, root, {p: w for p, w in writers.items() if p in touched})
    held = old.select(F.col("txn_id").alias("_id"), F.struct(*TXN_COLUMNS).alias("before"))
    seen = F.col("before.ingested_at")
    better = F.col("ingested_at") > seen if newest else F.col("ingested_at") < seen
    changes = (
        arrived.join(held, F.col("txn_id") == F.col("_id"), "left")
        .filter(F.col("_id").isNull() | better)
        .select("before", F.struct(*TXN_COLUMNS).alias("after"))
    )
    changes.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
    changes = spark.read.schema(changes.schema).parquet(f"{root}/changes/batch={batch_id}")
    changed = [r[0] for r in changes.select(F.pmod(F.xxhash64("after.txn_id"), F.lit(PARTS)).cast("int")).distinct().collect()]
    if changed:
        ids = changes.select(F.col("after.txn_id").alias("txn_id"))
        kept = _rows(spark, root, {p: w for p, w in writers.items() if p in changed}).join(ids, "txn_id", "left_anti")
        rows = kept.select(*TXN_COLUMNS).unionByName(changes.select("after.*")).withColumn("part", part)
        rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{root}/rows/batch={batch_id}")
    if then is not None:
        then(changes, previous)
    listed = [(p, w) for p, w in {**writers, **dict.fromkeys(changed, batch_id)}.items()] or [(None, None)]
    listing = spark.createDataFrame(listed, "part int, writer bigint").coalesce(1)
    listing.write.mode("overwrite").parquet(f"{root}/parts/batch={batch_id}")


def signed(changes: DataFrame) -> DataFrame:
    """The versions counted now with ``sign`` 1, and those they replace with -1."""
    now = changes.select("after.*", F.lit(1).alias("sign"))
    return now.unionByName(changes.filter("before IS NOT NULL").select("before.*", F.lit(-1).alias("sign")))


def add_totals(root: str, name: str, delta: DataFrame, batch_id: int, previous: int | None, keys: list[str], rows: str) -> None:
    """Add ``delta`` (``keys`` and sums) to the totals of the batch before; groups whose count ``rows`` is 0 go."""
    total = delta
    if previous is not None:
        total = delta.sparkSession.read.schema(delta.schema).parquet(f"{root}/{name}/batch={previous}").unionByName(delta)
    sums: list[Column] = [F.sum(c).alias(c) for c in delta.columns if c not in keys]
    total = total.groupBy(*keys).agg(*sums).filter(F.col(rows) != 0)
    total.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")


def read_totals(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The totals after the last complete batch."""
    batch = last_batch(spark, root)
    return spark.createDataFrame([], schema) if batch is None else spark.read.schema(schema).parquet(f"{root}/{name}/batch={batch}")
