"""Nearest neighbours against comparing all vectors: recall, exact distances, ties and unusable rows."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cardrisk.llm import nearest


def exact(rows, queries, k):
    ids, data = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    out = {}
    for q in queries:
        far = np.sqrt(((data - data[ids == q][0]) ** 2).sum(axis=1))
        far[ids == q] = np.inf
        best = np.lexsort((ids, far))[:k]
        out[q] = [(int(ids[i]), far[i]) for i in best if far[i] < np.inf]
    return out


def test_recall_on_given_vectors(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    df = spark.read.parquet(path)
    want = exact([(r.vec_id, r.embedding) for r in df.collect()], [r.vec_id for r in df.filter("vec_id % 100 = 0").collect()], 10)
    got = {}
    for r in nearest.nearest(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    known = {(q, i): d for q in want for i, d in want[q]}
    assert all(known.get((q, i), d) == d for q in got for i, d in got[q])


def test_ties_and_unusable_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(700, 0, -1)] + [(0, [1.0, 2.0]), (900, [1.0, 3.0]), (901, [3.0, 2.0])]
    odd = [(1000, None), (1001, [0.0, 0.0]), (1002, [nan, 1.0]), (1003, [inf, 1.0]), (1004, [None, 1.0]), (1005, []), (None, [1.0, 2.0]), (1006, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest.nearest(df, F.col("vec_id").isin(0, 900, 1001, 1006)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, i, 0.0) for i in range(1, 11)] + [(900, i, 1.0) for i in range(10)]
    few = nearest.nearest(df.filter("vec_id in (900, 901, 1000)"), F.col("vec_id") == 900).collect()
    assert [(r.vec_id, r["rank"]) for r in few] == [(901, 1)]
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(30)] * 3 + [(0, [50.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(i, i, float(i)) for i in range(1, 11)]


def test_recall_over_several_full_blocks(spark):
    """Vectors without any structure are the hardest case: each has thousands of others nearly as close as its nearest."""
    data = np.random.default_rng(3).normal(size=(45_000, 64))
    data = (data / np.linalg.norm(data, axis=1, keepdims=True)).astype(np.float32)
    df = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(data)), "embedding": list(data)}))
    want = exact(list(enumerate(data)), range(0, len(data), 500), 10)
    got = nearest.nearest(df, F.col("vec_id") % 500 == 0).collect()
    hits = sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in got)
    assert len(got) == 10 * len(want) and hits >= 0.95 * len(got)
