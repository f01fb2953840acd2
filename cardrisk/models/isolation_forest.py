"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

* Sample: each tree gets ``psi = min(256, n)`` distinct rows, which depend on
  the seed and the tree's number alone. So the first trees of a large forest are
  those of a smaller one. The sample is bounded (at most ``trees * psi`` rows).
* Grow: ``groupBy(tree).applyInPandas`` grows every tree in its own task, with
  a generator seeded by (seed, tree). A node splits on a random non-constant
  feature at a uniform point between its minimum and maximum, down to depth
  ``ceil(log2 psi)``. The result is a node table of at most
  ``trees * (2 psi - 1)`` rows.
* Score: the node table is broadcast and ``mapInPandas`` walks all trees with
  NumPy, once for all rows of a task that lie between the same split points. Path
  length is leaf depth plus ``c(leaf size)``; the anomaly score is
  ``2 ** (-mean path / c(psi))``.
* Cut: rows score as anomalies above the ``1 - contamination`` quantile of
  the training scores; ``decision_value = cut - anomaly_score``.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks receive this module's functions by value, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path_length(m):
    """c(m): mean path length of an unsuccessful search in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def grow_tree(points: np.ndarray, rng: np.random.Generator, depth_limit: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size, depth) of one isolation tree."""
    nodes: list[list] = []
    stack = [(np.arange(len(points)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        sub = points[idx]
        if depth >= depth_limit or len(idx) <= 1:
            nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
            continue
        f = int(rng.choice(varying))
        split = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < split
        nodes.append([node_id, f, split, -1, -1, len(idx), depth])
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


def pack_forest(nodes: pd.DataFrame) -> dict:
    """All trees packed into flat NumPy arrays (a plain dict, cheap to broadcast)."""
    nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    counts = nodes.groupby("tree").size().sort_index()
    offsets = np.concatenate([[0], np.cumsum(counts.to_numpy())[:-1]])
    base = np.repeat(offsets, counts.to_numpy())
    return {
        "offsets": offsets.astype(np.int64),
        "feature": nodes["feature"].to_numpy(np.int64),
        "threshold": nodes["threshold"].to_numpy(float),
        "left": np.where(nodes["left"] >= 0, nodes["left"] + base, -1).astype(np.int64),
        "right": np.where(nodes["right"] >= 0, nodes["right"] + base, -1).astype(np.int64),
        "leaf_term": nodes["depth"].to_numpy(float) + average_path_length(nodes["size"].to_numpy()),
        "max_depth": int(nodes["depth"].max()),
        "n_trees": int(len(counts)),
    }


def mean_paths(forest: dict, x: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """For each of ``sizes``, ascending, the mean isolation path length of each row of ``x`` over so many first trees.

    All trees are walked level by level; a leaf leads to itself.
    """
    feature, threshold, leaf_term = forest["feature"], forest["threshold"], forest["leaf_term"]
    leaf, here = feature < 0, np.arange(len(feature))
    child = np.stack([np.where(leaf, here, forest["right"]), np.where(leaf, here, forest["left"])], axis=1).ravel()
    feature = np.where(leaf, 0, feature)
    values, rows = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    total, means = np.zeros(len(x)), []
    for tree, start in enumerate(forest["offsets"], 1):
        at = np.full(len(x), start, dtype=np.int64)
        for _ in range(forest["max_depth"]):
            at = child.take(2 * at + (values.take(rows + feature.take(at)) < threshold.take(at)))
        total += leaf_term.take(at)
        means += [total / tree for size in sizes if size == tree]
    return means


def mean_path(forest: dict, x: np.ndarray) -> np.ndarray:
    """Mean isolation path length of each row of ``x`` over all trees."""
    return mean_paths(forest, x, [forest["n_trees"]])[0]


class PathFinder:
    """Gives what ``mean_paths`` does, but walks the trees only for rows unlike all earlier ones.

    Trees compare a value with split points only, so rows whose values lie between the
    same ones (a cell) take the same paths.
    """

    #: Cells whose paths are kept, which bounds a task's memory.
    KEPT = 1 << 20

    def __init__(self, forest: dict, sizes: list[int], features: int):
        self.forest, self.sizes = forest, sizes
        inner = forest["feature"] >= 0
        self.splits = [np.unique(forest["threshold"][inner & (forest["feature"] == f)]) for f in range(features)]
        self.numbered = math.prod(len(s) + 1 for s in self.splits) < 2**63
        self._forget()

    def _forget(self) -> None:
        self.cells, self.paths = np.empty(0, np.int64), np.empty((len(self.sizes), 0))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """One row of mean paths for each of the sizes."""
        if not self.numbered:
            return np.stack(mean_paths(self.forest, x, self.sizes))
        cell = np.zeros(len(x), np.int64)
        for f, splits in enumerate(self.splits):
            cell = cell * (len(splits) + 1) + np.searchsorted(splits, x[:, f], side="right")
        own, first, at = np.unique(cell, return_index=True, return_inverse=True)
        new = ~np.isin(own, self.cells, assume_unique=True)
        if new.any():
            if len(self.cells) > self.KEPT:
                self._forget()
                new[:] = True
            cells = np.concatenate([self.cells, own[new]])
            paths = np.concatenate([self.paths, np.stack(mean_paths(self.forest, x[first[new]], self.sizes))], axis=1)
            order = np.argsort(cells, kind="stable")
            self.cells, self.paths = cells[order], paths[:, order]
        return self.paths[:, np.searchsorted(self.cells, own)[at]]


@dataclass
class IsolationForestModel:
    nodes: pd.DataFrame
    psi: int
    cut: float
    contamination: float
    feature_cols: list[str]

    def score(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Add anomaly_score, decision_value and predicted_fraud to rows with all features present."""
        keep = keep or ["txn_id"]
        spark = df.sparkSession
        packed = spark.sparkContext.broadcast(pack_forest(self.nodes))
        norm = float(average_path_length([self.psi])[0]) or 1.0
        cut, cols = float(self.cut), list(self.feature_cols)
        out_schema = T.StructType(
            [f for f in df.select(*keep).schema.fields]
            + [
                T.StructField("anomaly_score", T.DoubleType()),
                T.StructField("decision_value", T.DoubleType()),
                T.StructField("predicted_fraud", T.IntegerType()),
            ]
        )

        def run(batches):
            forest = packed.value
            paths = PathFinder(forest, [forest["n_trees"]], len(cols))
            for pdf in batches:
                s = np.power(2.0, -paths(pdf[cols].to_numpy(dtype=float))[0] / norm)
                out = pdf[keep].copy()
                out["anomaly_score"] = s
                out["decision_value"] = cut - s
                out["predicted_fraud"] = (s > cut).astype("int32")
                yield out

        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        return df.filter(present).select(*keep, *cols).mapInPandas(run, out_schema)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).write.mode("overwrite").parquet(f"{path}/nodes")
        meta = {"psi": self.psi, "cut": self.cut, "contamination": self.contamination, "feature_cols": self.feature_cols}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        return cls(nodes=nodes, psi=meta["psi"], cut=meta["cut"], contamination=meta["contamination"],
                   feature_cols=meta["feature_cols"])


def _sample(rows: DataFrame, n: int, trees: int, psi: int, seed: int) -> DataFrame:
    """For each tree the ``psi`` rows with the smallest hashes of (seed, tree, txn_id).

    Only hashes below a cut that some more than ``psi`` of ``n`` rows pass are ranked.
    """
    share = min(1.0, (2 * psi + 100) / n)
    cut = min(int(share * 2**64) - 2**63, 2**63 - 1)
    key = lambda tree: F.xxhash64(F.lit(seed), tree, F.col("txn_id"))
    # A plain filter of exploded rows is compiled; a function over an array is not, and takes many times as long.
    drawn = rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).filter(key(F.col("tree")) <= F.lit(cut))
    first = Window.partitionBy("tree").orderBy(key(F.col("tree")), "txn_id")
    return drawn.withColumn("_k", F.row_number().over(first)).filter(F.col("_k") <= psi).drop("_k")


def fit_isolation_forest(
    rows: DataFrame,
    feature_cols: list[str],
    n_trees: int = 100,
    contamination: float = 0.05,
    max_samples: int = 256,
    seed: int = 42,
    quantile_accuracy: int = 100000,
) -> IsolationForestModel:
    """Fit on ``rows`` (txn_id plus numeric ``feature_cols``, rows with a null feature ignored)."""
    if not 0.0 < contamination <= 0.5:
        raise ValueError("contamination must lie in (0, 0.5]")
    present = F.lit(True)
    for c in feature_cols:
        present = present & F.col(c).isNotNull()
    usable = rows.filter(present).select("txn_id", *feature_cols)
    n = usable.count()
    if n == 0:
        raise ValueError("no rows with all features present")
    psi = min(max_samples, n)
    depth_limit = int(math.ceil(math.log2(max(psi, 2))))
    sample = _sample(usable, n, n_trees, psi, seed)
    cols = list(feature_cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("txn_id")
        rng = np.random.default_rng([seed, tree])
        nodes = grow_tree(pdf[cols].to_numpy(dtype=float), rng, depth_limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32", "right": "int32",
                           "size": "int32", "depth": "int32"})

    nodes = sample.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    model = IsolationForestModel(nodes=nodes, psi=psi, cut=0.0, contamination=contamination, feature_cols=cols)
    scored = model.score(usable)
    cut = scored.agg(F.percentile_approx("anomaly_score", 1.0 - contamination, quantile_accuracy).alias("q")).first()["q"]
    model.cut = float(cut)
    return model
