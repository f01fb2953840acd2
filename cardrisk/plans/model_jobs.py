"""Model jobs: fit, score, save, reload, select and explain the fraud models."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.llm.storage import written
from cardrisk.models import isolation_forest as iforest
from cardrisk.models.prepare import FEATURE_NAMES, feature_columns, fit_encoder
from cardrisk.models.supervised import fit_logistic, fit_random_forest, importances, predict_probability
from cardrisk.operators import metrics, sampling
from cardrisk.plans.inputs import current
from cardrisk.session import job_path
from cardrisk.sinks.tables import write_table

FEATURES = feature_columns()
#: Model rows take few bytes each, and far more time to fit and score than to read.
ROWS_PER_FILE = 100_000


def split_labelled(cur: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """txn_id -> is_test for labelled rows (stratified, seeded)."""
    labelled = cur.filter(F.col("is_fraud").isNotNull()).select("txn_id", "is_fraud")
    return sampling.stratified_split(labelled, test_size, seed).select("txn_id", "is_test")


def model_rows(cur: DataFrame) -> DataFrame:
    """What the models read of each current row, written once: fitting passes over it many times."""
    return written(cur.select("txn_id", "is_fraud", *FEATURE_NAMES), "model-rows", ROWS_PER_FILE)


def split_rows(cur: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``model_rows`` with ``is_test`` (stratified, seeded), which is null for rows without a label."""
    rows = model_rows(cur)
    last = written(sampling.last_test_rows(rows.filter("is_fraud IS NOT NULL"), test_size, seed), "last-test-rows")
    return sampling.mark_test_rows(rows, last, seed)


def _training_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("is_test = 0 AND amount IS NOT NULL")


def _with_unscored(scored: DataFrame, rows: DataFrame) -> DataFrame:
    """``scored`` and those of ``rows`` that have no amount, whose scores are null."""
    known = [c for c in scored.columns if c in rows.columns]
    return scored.unionByName(rows.filter("amount IS NULL").select(*known), allowMissingColumns=True)


def _supervised_scores(rows: DataFrame, model: PipelineModel) -> DataFrame:
    scored = _with_unscored(predict_probability(model, rows, ["txn_id", "is_test"]), rows)
    return scored.select("txn_id", "probability", "predicted_fraud", "is_test")


def logistic_regression_scores(spark: SparkSession, base_dir: str, c: float = 1.0, test_size: float = 0.2,
                               seed: int = 42, out: str | None = None) -> DataFrame:
    """Fit L2 logistic regression on the stratified training split; score every current row; save the model."""
    rows = split_rows(current(spark, base_dir), test_size, seed)
    model = fit_logistic(_training_rows(rows), fit_encoder(rows), c=c)
    model.write().overwrite().save(out or job_path(spark, base_dir, "models", "logistic_regression"))
    return _supervised_scores(rows, model)


def random_forest_scores(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 42,
                         out: str | None = None) -> DataFrame:
    rows = split_rows(current(spark, base_dir), test_size, seed)
    model = fit_random_forest(_training_rows(rows), fit_encoder(rows), seed=seed)
    model.save(out or job_path(spark, base_dir, "models", "random_forest"))
    return _supervised_scores(rows, model)


def isolation_forest_scores(spark: SparkSession, base_dir: str, contamination: float = 0.05, n_trees: int = 100,
                            seed: int = 42, out: str | None = None) -> DataFrame:
    """Fit the isolation forest on all current rows; mark the most isolated share; save the forest."""
    cur = model_rows(current(spark, base_dir))
    rows = cur.filter(F.col("amount").isNotNull())
    encoder = fit_encoder(rows)
    encoded = encoder.transform(rows)
    forest = iforest.fit_isolation_forest(encoded, FEATURES, n_trees, contamination, seed=seed)
    target = out or job_path(spark, base_dir, "models", "isolation_forest")
    encoder.write().overwrite().save(f"{target}/encoder")
    forest.save(spark, f"{target}/forest")
    return _with_unscored(forest.score(encoded), cur)


def feature_importance(spark: SparkSession, base_dir: str, top_n: int = 10, seed: int = 42) -> DataFrame:
    """Top features per model: |coefficient| (logistic), impurity (forest), 1.0 each (isolation forest)."""
    table = split_rows(current(spark, base_dir), 0.2, seed)
    train, encoder = _training_rows(table), fit_encoder(table)
    # Either fit is a series of short jobs, which leave cores idle when they run alone.
    with ThreadPoolExecutor(2) as pool:
        logistic = pool.submit(fit_logistic, train, encoder)
        forest = pool.submit(fit_random_forest, train, encoder, seed=seed)
        rows = [("logistic_regression", n, v) for n, v in importances(logistic.result())]
        rows += [("random_forest", n, v) for n, v in importances(forest.result())]
    rows += [("isolation_forest", n, 1.0) for n in FEATURE_NAMES]
    table = spark.createDataFrame(rows, "model_name string, feature string, importance double")
    from pyspark.sql import Window

    order = Window.partitionBy("model_name").orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = table.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= top_n)
    return ranked.select("model_name", "rank", "feature", "importance")


def _auc(rows: DataFrame) -> DataFrame:
    return metrics.curve_areas(rows).select("run_id", "roc_auc")


def cross_validate(spark: SparkSession, base_dir: str, k: int = 5, c: float = 1.0, seed: int = 42) -> DataFrame:
    """Stratified k-fold ROC AUC of the L2 logistic regression; mean and population std on every row."""
    cur = model_rows(current(spark, base_dir))
    data = written(sampling.stratified_folds(cur.filter("is_fraud IS NOT NULL"), k, seed), "folds")
    encoder = fit_encoder(cur)
    scored = None
    for fold in range(1, k + 1):
        model = fit_logistic(data.filter((F.col("fold") != fold) & F.col("amount").isNotNull()), encoder, c=c)
        found = predict_probability(model, data.filter(F.col("fold") == fold), keep=["fold", "is_fraud"])
        found = found.select(F.col("fold").alias("run_id"), F.col("is_fraud").alias("label"), F.col("probability").alias("score"))
        scored = found if scored is None else scored.unionByName(found)
    areas = {r["run_id"]: r["roc_auc"] for r in _auc(written(scored, "fold-scores")).collect()}
    sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
    results = [(fold, sizes.get(fold, 0), areas.get(fold)) for fold in range(1, k + 1)]
    aucs = np.array([r[2] for r in results if r[2] is not None], dtype=float)
    mean, std = (float(aucs.mean()), float(aucs.std())) if len(aucs) else (None, None)
    return spark.createDataFrame(
        [(f, n, a, mean, std) for f, n, a in results],
        "fold int, test_rows bigint, roc_auc double, mean_auc double, std_auc double",
    )


CONTAMINATION_GRID = [0.01, 0.0575, 0.105, 0.1525, 0.2]
TREE_GRID = [50, 87, 125, 162, 200]


def tune_isolation_forest(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Grid over contamination x trees, scored by -|flagged share - contamination|.

    One 200-tree forest is grown; the five tree counts are its first trees,
    scored in one pass, and each contamination is a cut of those scores.
    """
    rows = model_rows(current(spark, base_dir)).filter(F.col("amount").isNotNull())
    encoder = fit_encoder(rows)
    encoded = encoder.transform(rows).select("txn_id", *FEATURES)
    forest = iforest.fit_isolation_forest(encoded, FEATURES, max(TREE_GRID), 0.05, seed=seed)
    packed = spark.sparkContext.broadcast(iforest.pack_forest(forest.nodes))
    norm = float(iforest.average_path_length([forest.psi])[0]) or 1.0
    cols = list(FEATURES)
    schema = T.StructType([T.StructField(f"s{k}", T.DoubleType()) for k in TREE_GRID])

    finder = iforest.PathFinder

    def run(batches):
        import pandas as pd

        paths = finder(packed.value, grid, len(cols))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            yield pd.DataFrame({f"s{k}": np.power(2.0, -path / norm) for k, path in zip(grid, paths(x))})

    grid = list(TREE_GRID)

    scores = encoded.mapInPandas(run, schema).persist()
    probs = [1.0 - c for c in CONTAMINATION_GRID]
    cuts = scores.agg(*[F.percentile_approx(f"s{k}", probs, 100000).alias(f"q{k}") for k in TREE_GRID]).first()
    rates = scores.agg(
        *[
            F.avg(F.when(F.col(f"s{k}") > F.lit(float(cuts[f"q{k}"][i])), 1.0).otherwise(0.0)).alias(f"r{k}_{i}")
            for k in TREE_GRID
            for i in range(len(CONTAMINATION_GRID))
        ]
    ).first()
    scores.unpersist()
    grid = []
    for i, c in enumerate(CONTAMINATION_GRID):
        for k in TREE_GRID:
            rate = float(rates[f"r{k}_{i}"])
            grid.append([c, k, rate, -abs(rate - c)])
    best = max(range(len(grid)), key=lambda j: (grid[j][3], -j))
    out = [(c, k, r, o, 1 if j == best else 0) for j, (c, k, r, o) in enumerate(grid)]
    return spark.createDataFrame(out, "contamination double, n_estimators int, flag_rate double, objective double, is_best int")


def train_and_score(spark: SparkSession, base_dir: str, feed: DataFrame | None = None, out: str | None = None,
                    contamination: float = 0.05, n_trees: int = 100, c: float = 1.0, test_size: float = 0.2,
                    seed: int = 42) -> DataFrame:
    """Fit the isolation forest and the logistic regression, score every current row,
    combine the flags, and write the scored table, the models and their test metrics."""
    cur = current(spark, base_dir) if feed is None else feed
    root = out or job_path(spark, base_dir, "models", "train_and_score")
    table = split_rows(cur, test_size, seed)
    lr = fit_logistic(_training_rows(table), c=c)
    rows = table.filter(F.col("amount").isNotNull())
    encoder = fit_encoder(rows)  # the forest learns from all rows, and so do its codes
    forest = iforest.fit_isolation_forest(encoder.transform(rows), FEATURES, n_trees, contamination, seed=seed)
    lr.write().overwrite().save(f"{root}/logistic_regression")
    encoder.write().overwrite().save(f"{root}/encoder")
    forest.save(spark, f"{root}/isolation_forest")
    meta = {"model_type": "isolation_forest+logistic_regression", "feature_names": FEATURE_NAMES,
            "contamination": contamination, "n_estimators": n_trees, "c": c, "test_size": test_size, "seed": seed}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{root}/meta")
    scored = write_table(score_rows(table, SavedModels(encoder, lr, forest)), f"{root}/scored")
    _write_test_metrics(scored, table, f"{root}/test_metrics")
    return scored


class SavedModels:
    """The fitted encoder, logistic regression pipeline and isolation forest of one training run."""

    def __init__(self, encoder: PipelineModel, lr: PipelineModel, forest: iforest.IsolationForestModel):
        self.encoder, self.lr, self.forest = encoder, lr, forest

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "SavedModels":
        try:
            meta = spark.read.json(f"{root}/meta").first()
        except Exception as exc:
            raise FileNotFoundError(f"no fitted model saved under {root}") from exc
        if meta is None:
            raise FileNotFoundError(f"no fitted model saved under {root}")
        return cls(
            PipelineModel.load(f"{root}/encoder"),
            PipelineModel.load(f"{root}/logistic_regression"),
            iforest.IsolationForestModel.load(spark, f"{root}/isolation_forest"),
        )


def score_rows(rows: DataFrame, models: SavedModels) -> DataFrame:
    """if_prediction, lr_probability, is_test, predicted_fraud (either flags) and risk_score per row.

    Both models score a row in one pass; ``is_test`` is null unless ``rows`` have it.
    """
    if "is_test" not in rows.columns:
        rows = rows.withColumn("is_test", F.lit(None).cast("int"))
    rows = rows.select("txn_id", "is_test", *FEATURE_NAMES)
    lr = predict_probability(models.lr, rows, keep=rows.columns).withColumnsRenamed(
        {"probability": "lr_probability", "predicted_fraud": "lr_flag"}
    )
    own = ["txn_id", "is_test", "lr_probability", "lr_flag"]
    both = models.forest.score(models.encoder.transform(lr), keep=own).withColumnRenamed("predicted_fraud", "if_prediction")
    return _with_unscored(both, rows).select(
        "txn_id",
        "if_prediction",
        "lr_probability",
        "is_test",
        F.greatest("if_prediction", "lr_flag").cast("int").alias("predicted_fraud"),
        F.col("lr_probability").alias("risk_score"),
    )


def _write_test_metrics(scored: DataFrame, cur: DataFrame, path: str) -> None:
    test = scored.filter(F.col("is_test") == 1).join(cur.select("txn_id", "is_fraud"), "txn_id")
    rows = test.select(
        "txn_id", F.col("is_fraud").alias("label"),
        F.struct(
            F.lit("logistic_regression").alias("m"), F.when(F.col("lr_probability") >= 0.5, 1).otherwise(0).alias("p"),
            F.col("lr_probability").alias("s"),
        ).alias("lr"),
        F.struct(
            F.lit("isolation_forest").alias("m"), F.col("if_prediction").alias("p"), F.col("if_prediction").cast("double").alias("s")
        ).alias("iforest"),
    ).filter(F.col("lr.s").isNotNull())
    long = rows.select("txn_id", "label", F.explode(F.array("lr", "iforest")).alias("e")).select(
        F.col("e.m").alias("run_id"), "txn_id", "label", F.col("e.p").alias("predicted"), F.col("e.s").alias("score")
    )
    acc = metrics.class_metrics(metrics.confusion_counts(long)).select("run_id", "accuracy")
    report = acc.join(_auc(long), "run_id", "left").withColumnRenamed("run_id", "model")
    report.write.mode("overwrite").parquet(path)


def score_new_transactions(spark: SparkSession, cur: DataFrame, model_root: str, scored_path: str) -> DataFrame:
    """Score current rows missing from the scored table with the saved models and append them.

    Only txn_ids absent from the table are scored, so a rerun (or a rerun after a
    failed attempt, whose files are never committed) adds no duplicates.
    """
    models = SavedModels.load(spark, model_root)
    existing = spark.read.parquet(scored_path).select("txn_id")
    new_rows = cur.join(existing, "txn_id", "left_anti")
    fresh = score_rows(new_rows, models)
    fresh.write.mode("append").parquet(scored_path)
    return spark.read.parquet(scored_path)
