"""Random forest classifier on Spark whose training time hardly grows with the number of rows.

* Bins: each feature is cut into at most ``max_bins`` bins, between its values if it
  has few, else at quantiles. Trees split between bins only, so rows in the same bins
  are alike to them and are counted per cell (a combination of bins) in one pass.
* Grow: each tree draws its rows with replacement: a cell of n rows gets a Poisson(n)
  weight, the sum of n draws. ``mapInPandas`` grows every tree in its own task, level by level, by the largest gain in Gini impurity among the features tried at a
  node. Two leaves that predict the same class are merged.
* Score: all trees are walked once for each cell that occurs, and rows take their cell's
  probability, the trees' mean share of class 1.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.storage import written

# Tasks receive this module's functions by value, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = (
    "tree int, node int, feature int, last_left_bin int, left int, right int, share double, weight double, gain double"
)
#: Nodes whose splits are compared at once, which bounds a task's memory.
CHUNK = 8192


def bin_edges(rows: DataFrame, cols: list[str], max_bins: int) -> list[list[float]]:
    """For each column the values at which a new bin begins, at most ``max_bins - 1``."""
    probs = [i / max_bins for i in range(1, max_bins)]
    stats = rows.agg(*[F.approx_count_distinct(c, 0.01).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    few = [i for i in range(len(cols)) if stats[f"n{i}"] <= 1.1 * max_bins]
    values = rows.agg(F.lit(0), *[F.sort_array(F.collect_set(cols[i])).alias(f"v{i}") for i in few]).first()
    # Quantiles cost most, and features with few values need none.
    many = [i for i in range(len(cols)) if i not in few or len(values[f"v{i}"]) > max_bins]
    cut = rows.agg(F.lit(0), *[F.percentile_approx(cols[i], probs, 100000).alias(f"q{i}") for i in many]).first()
    edges = []
    for i in range(len(cols)):
        if i in many:
            cuts = sorted(set(cut[f"q{i}"]))
        else:
            held = values[f"v{i}"]
            cuts = [(a + b) / 2 for a, b in zip(held, held[1:])]
        edges.append([float(c) for c in cuts if math.isfinite(c)] or [0.0])
    return edges


def _gini(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Gini impurity times the weight."""
    return 2 * zeros * ones / np.maximum(zeros + ones, 1)


def best_splits(bins: np.ndarray, at: np.ndarray, zeros: np.ndarray, ones: np.ndarray, nodes: int, tried: np.ndarray) -> tuple:
    """(feature, last bin to the left, gain) for nodes 0..nodes-1 that cells ``at`` belong to; ``tried`` marks features."""
    width = int(bins.max()) + 1
    best = np.full(nodes, 0.0), np.full(nodes, -1), np.full(nodes, -1)
    for f in range(bins.shape[1]):
        place = at * width + bins[:, f]
        left = [np.bincount(place, w, nodes * width).reshape(nodes, width).cumsum(axis=1) for w in (zeros, ones)]
        whole = [side[:, -1:] for side in left]
        gain = _gini(*whole) - _gini(*left) - _gini(*(w - side for w, side in zip(whole, left)))
        cut = gain.argmax(axis=1)
        gain = np.where(tried[:, f], gain[np.arange(nodes), cut], 0.0)
        better = gain > best[0] + 1e-9
        for held, new in zip(best, (gain, f, cut)):
            held[better] = new[better] if isinstance(new, np.ndarray) else new
    return best[1], best[2], best[0]


def grow_tree(bins: np.ndarray, zeros: np.ndarray, ones: np.ndarray, rng: np.random.Generator, max_depth: int, tries: int) -> dict:
    """The nodes of one tree, parents before children, as arrays named like the columns of the node table."""
    names = ["feature", "last_left_bin", "left", "right", "share", "weight", "gain"]
    levels, start, count, at = [], 0, 1, np.zeros(len(bins), np.int64)
    for depth in range(max_depth + 1):
        weight = np.bincount(at, zeros + ones, count)
        share = np.bincount(at, ones, count) / np.maximum(weight, 1)
        feature, cut, gain = np.full(count, -1), np.full(count, -1), np.zeros(count)
        if depth < max_depth:
            order = np.argsort(at, kind="stable")
            bins, zeros, ones, at = bins[order], zeros[order], ones[order], at[order]
            tried = rng.random((count, bins.shape[1])).argsort(axis=1) < tries
            for first in range(0, count, CHUNK):
                last = min(first + CHUNK, count)
                own = slice(*np.searchsorted(at, [first, last]))
                found = best_splits(bins[own], at[own] - first, zeros[own], ones[own], last - first, tried[first:last])
                feature[first:last], cut[first:last], gain[first:last] = found
        split = feature >= 0
        left = np.where(split, start + count + 2 * (np.cumsum(split) - 1), -1)
        levels.append(dict(zip(names, (feature, cut, left, np.where(split, left + 1, -1), share, weight, gain))))
        start += count
        count = 2 * int(split.sum())
        if not count:
            break
        keep = split[at]
        bins, zeros, ones, at = bins[keep], zeros[keep], ones[keep], at[keep]
        right = bins[np.arange(len(at)), feature[at]] > cut[at]
        at = left[at] - start + right
    tree = {n: np.concatenate([level[n] for level in levels]) for n in names}
    ends = np.cumsum([len(level["feature"]) for level in levels])
    for first, last in reversed(list(zip([0, *ends], ends))):  # from the deepest level up
        own = first + np.flatnonzero(tree["feature"][first:last] >= 0)
        left, right = tree["left"][own], tree["right"][own]
        leaves = (tree["feature"][left] < 0) & (tree["feature"][right] < 0)
        tree["feature"][own[leaves & ((tree["share"][left] > 0.5) == (tree["share"][right] > 0.5))]] = -1
    return tree


def leaf_shares(nodes: pd.DataFrame, bins: np.ndarray) -> np.ndarray:
    """The share of class 1 in the leaf of one tree that each row of ``bins`` falls into."""
    nodes = nodes.set_index("node")
    held = nodes.reindex(range(int(nodes.index.max()) + 1), fill_value=-1)
    feature, cut, left, right = (held[c].to_numpy() for c in ("feature", "last_left_bin", "left", "right"))
    at = np.zeros(len(bins), np.int64)
    moving = np.arange(len(bins)) if feature[0] >= 0 else np.empty(0, np.int64)
    while len(moving):
        now = at[moving]
        at[moving] = np.where(bins[moving, feature[now]] <= cut[now], left[now], right[now])
        moving = moving[feature[at[moving]] >= 0]
    return held["share"].to_numpy()[at]


@dataclass
class RandomForestModel:
    encoder: PipelineModel
    feature_cols: list[str]
    edges: list[list[float]]
    nodes: DataFrame

    def cells(self, encoded: DataFrame) -> DataFrame:
        """``encoded`` with ``cell``: the numbers of its bins as one number."""
        names = [f"_bin{i}" for i in range(len(self.edges))]
        splits = [[-math.inf, *e, math.inf] for e in self.edges]
        binned = Bucketizer(
            splitsArray=splits, inputCols=self.feature_cols, outputCols=names, handleInvalid="keep"
        ).transform(encoded)
        cell = F.lit(0).cast("bigint")
        for name, width in zip(names, self._widths()):
            cell = cell * F.lit(width) + F.col(name).cast("bigint")
        return binned.withColumn("cell", cell).drop(*names)

    def _widths(self) -> list[int]:
        return [len(e) + 2 for e in self.edges]  # the last bin is for values that are no number

    def bins(self, cells: np.ndarray) -> np.ndarray:
        return np.stack(np.unravel_index(cells, self._widths()), axis=1).astype(np.int16)

    def predict(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` and the probability of class 1 for ``rows``."""
        placed = self.cells(self.encoder.transform(rows)).select(*keep, "cell")
        cells = placed.select("cell").distinct().toPandas()["cell"].to_numpy(np.int64)
        held = rows.sparkSession.sparkContext.broadcast((cells, self.bins(cells)))

        def walk(nodes: pd.DataFrame) -> pd.DataFrame:
            own, bins = held.value
            return pd.DataFrame({"cell": own, "share": leaf_shares(nodes, bins)})

        # The node table is small, and Spark would put all its trees into one task if their number weren't given.
        trees = self.nodes.repartition(self.nodes.select("tree").distinct().count(), "tree")
        shares = trees.groupBy("tree").applyInPandas(walk, "cell bigint, share double")
        means = shares.groupBy("cell").agg(F.avg("share").alias("probability"))
        return placed.join(means, "cell").select(*keep, "probability")

    def importances(self) -> list[float]:
        """Impurity importance per feature: each tree's gains as shares of their sum, averaged over the trees."""
        gains = self.nodes.filter("feature >= 0").groupBy("tree", "feature").agg(F.sum("gain").alias("gain")).toPandas()
        gains["gain"] /= gains.groupby("tree")["gain"].transform("sum")
        total = gains.groupby("feature")["gain"].sum().reindex(range(len(self.feature_cols)), fill_value=0.0)
        return [float(v) for v in total / (total.sum() or 1.0)]

    def save(self, path: str) -> None:
        self.encoder.write().overwrite().save(f"{path}/encoder")
        self.nodes.write.mode("overwrite").parquet(f"{path}/nodes")
        meta = json.dumps({"feature_cols": self.feature_cols, "edges": self.edges})
        self.nodes.sparkSession.createDataFrame([(meta,)], "meta string").write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RandomForestModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(PipelineModel.load(f"{path}/encoder"), meta["feature_cols"], meta["edges"], spark.read.parquet(f"{path}/nodes"))


def fit_forest(
    rows: DataFrame, encoder: PipelineModel, cols: list[str], label: str, n_trees: int, max_depth: int, max_bins: int, seed: int
) -> RandomForestModel:
    """Fit on ``rows``, which ``encoder`` gives the numeric columns ``cols``; at each node sqrt(features) are tried."""
    encoded = encoder.transform(rows).select(*cols, F.col(label).cast("int").alias("label")).persist()
    model = RandomForestModel(encoder, list(cols), bin_edges(encoded, cols, max_bins), encoded)
    ones = F.sum("label")
    counts = model.cells(encoded).groupBy("cell").agg((F.count("*") - ones).alias("zeros"), ones.alias("ones")).toPandas()
    encoded.unpersist()
    counts = counts.sort_values("cell")
    bins = model.bins(counts["cell"].to_numpy(np.int64))
    spark = rows.sparkSession
    held = spark.sparkContext.broadcast((bins, counts["zeros"].to_numpy(np.int64), counts["ones"].to_numpy(np.int64)))
    tries = math.ceil(math.sqrt(len(cols)))

    def grow(tree: int) -> pd.DataFrame:
        rng = np.random.default_rng([seed, tree])
        bins, *counts = held.value
        zeros, ones = (rng.poisson(c).astype(float) for c in counts)
        drawn = zeros + ones > 0
        nodes = pd.DataFrame(grow_tree(bins[drawn], zeros[drawn], ones[drawn], rng, max_depth, tries))
        # Only nodes that can be reached are kept: merged leaves leave others behind.
        reached = np.zeros(len(nodes), bool)
        level = np.array([0])
        while len(level):
            reached[level] = True
            inner = level[nodes["feature"].to_numpy()[level] >= 0]
            level = np.concatenate([nodes[side].to_numpy()[inner] for side in ("left", "right")])
        nodes.insert(0, "node", np.arange(len(nodes)))
        nodes.insert(0, "tree", tree)
        return nodes[reached]

    def grow_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for numbers in batches:
            yield from map(grow, numbers["id"].tolist())

    numbers = spark.range(n_trees, numPartitions=n_trees)  # a task for each tree
    model.nodes = written(numbers.mapInPandas(grow_all, NODE_SCHEMA), "forest-nodes")
    return model
