"""Model jobs and requested reports find the current transactions once, however often they read them."""

import datetime as dt
import tempfile
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.models import isolation_forest as iforest
from cardrisk.operators.ensembles import ensemble_probability, ensemble_vote
from cardrisk.plans import model_jobs, report_exports
from cardrisk.sources import tables

JOBS = ["train_and_score", "feature_importance", "cross_validate"]


@pytest.mark.parametrize("job", JOBS)
def test_models_find_current_rows_once(spark, monkeypatch, job):
    rows = spark.range(600).selectExpr(
        "id AS txn_id", "CASE WHEN id % 50 > 0 THEN double(id * 7919 % 601) END AS amount", "string(id % 4) AS merchant_category",
        "string(id % 3) AS card_type", "'here' AS location", "CASE WHEN id % 40 > 0 THEN int(id * 7919 % 601 > 400) END AS is_fraud",
    )
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    monkeypatch.setattr(model_jobs, "current", lambda *_: rows.mapInPandas(count, rows.schema))
    found = getattr(model_jobs, job)(spark, tempfile.mkdtemp(prefix="feed-")).collect()
    assert found and seen.value == 600


def test_importances_fit_both_models_at_a_time(spark, monkeypatch):
    rows = spark.range(200).selectExpr(
        "id AS txn_id", "double(id * 7919 % 601) AS amount", "string(id % 4) AS merchant_category", "'gold' AS card_type",
        "'here' AS location", "int(id * 7919 % 601 > 400) AS is_fraud",
    )
    both = threading.Barrier(2, timeout=60)
    for name in ("fit_logistic", "fit_random_forest"):
        fit = getattr(model_jobs, name)
        monkeypatch.setattr(model_jobs, name, lambda *args, fit=fit, **more: both.wait() >= 0 and fit(*args, **more))
    monkeypatch.setattr(model_jobs, "current", lambda *_: rows)
    found = model_jobs.feature_importance(spark, tempfile.mkdtemp(prefix="feed-")).collect()
    assert {r.model_name for r in found} == {"logistic_regression", "random_forest", "isolation_forest"}


def test_splitting_leaves_rows_where_they_are(spark):
    rows = spark.range(1000).selectExpr(
        "id AS txn_id", "double(id) AS amount", "'food' AS merchant_category", "'gold' AS card_type", "'here' AS location",
        "CASE WHEN id % 10 > 0 THEN int(id % 10 > 7) END AS is_fraud",
    )
    split = model_jobs.split_rows(rows)
    assert "Exchange hashpartitioning" not in split._jdf.queryExecution().toString()
    found = {(r.is_fraud, r.is_test): r["count"] for r in split.groupBy("is_fraud", "is_test").count().collect()}
    assert found == {(0, 1): 140, (0, 0): 560, (1, 1): 40, (1, 0): 160, (None, None): 100}


def test_requested_reports_share_the_current_rows(spark, monkeypatch):
    base, day = tempfile.mkdtemp(prefix="requests-"), dt.date(2026, 5, 1)
    at = dt.datetime(2026, 5, 1, 12)
    card = [(i, f"u{i % 3}", float(i), at, "food", "shop", "gold", "here", i % 2, at) for i in range(20)]
    spark.createDataFrame(card, tables.CARD_TXNS_SCHEMA).write.parquet(f"{base}/card_txns.parquet")
    spark.createDataFrame([("run", i, 0, 0.5, None, 1) for i in range(20)], tables.RISK_SCORES_SCHEMA).write.parquet(f"{base}/risk_scores.parquet")
    asked = [(i, kind, day, None, "run", "CSV", at) for i, kind in enumerate(["Executive Summary", "User Analysis", "no such report"])]
    schema = "request_id bigint, report_type string, start_date date, end_date date, run_id string, export_format string, requested_at timestamp_ntz"
    spark.createDataFrame(asked, schema).write.parquet(f"{base}/report_requests.parquet")
    calls, current = [], report_exports.current
    monkeypatch.setattr(report_exports, "current", lambda *args: calls.append(args) or current(*args))
    found = report_exports.run_report_requests(spark, base).orderBy("request_id").collect()
    assert [r.status for r in found] == ["done", "done", "unknown report type"] and len(calls) == 1
    assert spark.read.parquet(f"{found[0].path}/sections/executive_summary").count() == 1


def test_rows_between_the_same_splits_are_walked_once(monkeypatch):
    import pandas as pd

    rng = np.random.default_rng(4)
    nodes = [(tree, *node) for tree in range(6) for node in iforest.grow_tree(rng.normal(size=(64, 3)), rng, 6)]
    forest = iforest.pack_forest(pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"]))
    points = rng.normal(size=(500, 3))
    points[0] = np.nan
    points[1, 0] = forest["threshold"][0]
    want, walked, walk = iforest.mean_paths(forest, points, [2, 6]), [], iforest.mean_paths
    monkeypatch.setattr(iforest, "mean_paths", lambda forest, x, sizes: walked.append(len(x)) or walk(forest, x, sizes))
    paths = iforest.PathFinder(forest, [2, 6], 3)
    for part in (slice(0, 300), slice(200, 500), slice(0, 500)):
        assert (paths(points[part]) == np.stack(want)[:, part]).all()
    assert sum(walked) <= 500


def test_ensembles_keep_numbers_only(spark):
    runs = {"a": 1.0, "b": 2.0}
    rows = [("a", 1, 1, 0.9), ("a", 1, 1, 0.9), ("b", 1, 0, 0.3), ("a", 2, 1, None), ("b", 3, None, None), ("c", 4, 1, 1.0)]
    scores = spark.createDataFrame(rows, "run_id string, txn_id bigint, predicted_fraud int, probability double")
    mean = {r[0]: r[1] for r in ensemble_probability(scores, runs).collect()}
    assert mean == {1: pytest.approx(0.5), 2: 1.0, 3: None}
    votes = ensemble_vote(scores, runs)
    assert {r[0]: r[1] for r in votes.collect()} == {1: 0, 2: 1, 3: None}
    # One shuffle; a comparison of whole rows would need another.
    assert votes.groupBy().agg(F.count("*"))._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
