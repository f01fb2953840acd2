"""Seeded, partition-independent splits of labelled transactions.

Each row gets a uniform key from a seeded hash of its txn_id. Exact per-class
ranks of that key are computed without a per-class window: the key's top bits
cut each class into 1024 equally likely ranges, a small table of per-range
counts gives each range's offset, and rows are ranked only inside their range.
A class holding most rows is therefore still spread over 1024 tasks. A split needs no
rank but that of each class's last test row, so it only ranks the range that row is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 10


def seeded_key(seed: int, column: str = "txn_id"):
    """A uniform 64-bit key whose signed order is the hash's unsigned order."""
    h = F.xxhash64(F.lit(seed), F.col(column))
    return h.bitwiseXOR(F.lit(-(2**63)).cast("bigint"))


def _in_ranges(rows: DataFrame, class_col: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``_key`` and ``_range``, and the size, offset and class size of each class's ranges."""
    keyed = rows.withColumn("_key", seeded_key(seed)).withColumn(
        "_range", F.shiftright(F.col("_key"), 64 - RANGE_BITS)
    )
    sizes = keyed.groupBy(class_col, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(class_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(class_col)
    offsets = sizes.select(
        class_col,
        "_range",
        "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_class_size"),
    )
    return keyed, offsets


def _inside(class_col: str) -> Column:
    return F.row_number().over(Window.partitionBy(class_col, "_range").orderBy("_key", "txn_id"))


def class_ranks(rows: DataFrame, class_col: str, seed: int) -> DataFrame:
    """Add ``_rank`` (1-based, by seeded key then txn_id) and ``_class_size`` per class."""
    keyed, offsets = _in_ranges(rows, class_col, seed)
    ranked = keyed.join(F.broadcast(offsets.drop("_n")), [class_col, "_range"]).withColumn(
        "_rank", F.col("_offset") + _inside(class_col)
    )
    return ranked.drop("_key", "_range", "_offset")


def last_test_rows(labelled: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Per class ``_last``: key and txn_id of the last of its round(test_size * m) test rows."""
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    keyed, offsets = _in_ranges(labelled.select("txn_id", label), label, seed)
    left = F.floor(F.col("_class_size") * F.lit(test_size) + F.lit(0.5)) - F.col("_offset")
    ends = offsets.select(label, "_range", "_n", left.alias("_left")).filter("_left BETWEEN 1 AND _n")
    ranked = keyed.join(F.broadcast(ends), [label, "_range"]).withColumn("_rank", _inside(label))
    return ranked.filter("_rank = _left").select(label, F.struct("_key", "txn_id").alias("_last"))


def mark_test_rows(rows: DataFrame, last: DataFrame, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Add ``is_test``: 1 up to the class's ``last`` test row, 0 after it, null without a label."""
    tested = F.struct(seeded_key(seed).alias("_key"), "txn_id") <= F.col("_last")
    is_test = F.when(F.col(label).isNotNull(), F.when(tested, 1).otherwise(0))
    return rows.join(F.broadcast(last), label, "left").withColumn("is_test", is_test.cast("int")).drop("_last")


def stratified_split(labelled: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Add ``is_test``: per class the round(test_size * m) rows with the smallest keys.

    Rows stay where they are; copies of a txn_id fall on the same side."""
    last = last_test_rows(labelled, test_size, seed, label)
    return mark_test_rows(labelled.filter(F.col(label).isNotNull()), last, seed, label)


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Add ``fold`` 1..k: ranks dealt round-robin, so per-class fold sizes differ by at most 1."""
    ranked = class_ranks(labelled, label, seed)
    return ranked.withColumn("fold", (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int")).drop(
        "_rank", "_class_size"
    )
