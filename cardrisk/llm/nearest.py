"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a set of pivots, the nearest
first. Vectors that lie close together see them in a similar order, so candidates
are ranked by the footrule distance, read from an inverted file for each pivot: how
far the pivots stand from their places in the query's order. The best of them are
compared by their true distance.

Vectors are indexed in blocks; each block answers blocks of queries on its own and
hands on its nearest few. So memory is bounded at any size, and no vector is sent
to the driver but a bounded sample from which the pivots are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.storage import written

PIVOTS = 128
#: Vectors in a block, queries in a block, and the share of a block that is reranked.
BLOCK, QUERIES, RERANKED = 20_000, 20_000, 0.1


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null, not zero, every component a finite number."""
    value = F.col(vector)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(value) > 0) & F.forall(value, finite) & F.exists(value, lambda x: x != 0), F.lit(False))


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, the place of every pivot in its order, the nearest pivot having place 0."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(np.argsort(far, axis=1, kind="stable"), axis=1).astype(np.int16)


class PermutationIndex:
    """Inverted files of one block: for each pivot, its place in the order of every vector."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        self.count = len(vectors)
        self.files = np.ascontiguousarray(places(vectors, pivots).T)

    def candidates(self, place: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` vectors of least footrule distance; those in earlier rows first where it ties.

        Files are read from the query's nearest pivot on.
        """
        if most >= self.count:
            return np.arange(self.count)
        distance = np.zeros(self.count, np.int16 if len(self.files) <= 128 else np.int32)
        for pivot in np.argsort(place):
            distance += np.abs(self.files[pivot] - place[pivot])
        return np.argpartition(distance.astype(np.int64) * self.count + np.arange(self.count), most - 1)[:most]


def nearest(vectors: DataFrame, queries: Column, k: int = 10, vector: str = "embedding", seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``queries`` selects: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    vec_id. A query is no candidate for itself: rows with its vec_id are left out. Rows
    without a vec_id or a usable vector, and vectors of another length than most, take
    no part. Of several vectors with one vec_id, the first in their order counts.
    """
    schema = "query_id bigint, vec_id bigint, score double"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col(vector).alias("v"), queries.alias("q"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable("v"))
    once = rows.groupBy("vec_id").agg(F.min("v").alias("v"), F.bool_or("q").alias("q"))
    rows = written(once, "vectors").withColumn("v", F.col("v").cast("array<double>"))
    widths = {r["w"]: r["n"] for r in rows.groupBy(F.size("v").alias("w")).agg(F.count("*").alias("n")).collect()}
    if not widths:
        return vectors.sparkSession.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    width = max(widths, key=lambda w: (widths[w], w))
    rows, count = rows.filter(F.size("v") == width), widths[width]
    sample = rows.select("v").distinct().orderBy(F.xxhash64("v", F.lit(seed))).limit(PIVOTS).collect()
    pivots = np.array([r["v"] for r in sample])
    asking = rows.filter("q")
    blocks = math.ceil(count / BLOCK)
    query_blocks = max(1, math.ceil(asking.count() / QUERIES))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("vec_id", "v", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = asking.select("vec_id", "v", dealt(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(wanted):
            own = own.sort_values("vec_id", kind="stable")
            ids, data = own["vec_id"].to_numpy(), np.array(own["v"].tolist())
            index = PermutationIndex(data, pivots)
            most = max(50 * k, math.ceil(RERANKED * len(data)))
            asked_for = np.array(wanted["v"].tolist())
            for query, target, place in zip(wanted["vec_id"], asked_for, places(asked_for, pivots)):
                found = index.candidates(place, most)
                found = found[ids[found] != query]
                far = np.sqrt(((data[found] - target) ** 2).sum(axis=1))
                best = np.lexsort((ids[found], far))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found][best], "score": far[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "query_block"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, schema)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
