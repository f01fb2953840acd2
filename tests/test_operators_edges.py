"""Edge cases of single operators on small rows built here (all values made up for the tests)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardrisk.functions.columns import amount_category, five_bin, is_night, is_risky_hour, risk_band
from cardrisk.operators import ensembles, metrics, risk, sampling
from cardrisk.sources.tables import CARD_TXNS_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def txn(spark, rows):
    """rows: dicts with any card_txns columns; the rest are null."""
    full = [tuple(r.get(f.name) for f in CARD_TXNS_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, CARD_TXNS_SCHEMA)


def by_id(df, col):
    return {r["txn_id"]: r[col] for r in df.collect()}


def test_hour_flags_bands_and_classes(spark):
    hours = [5, 6, 7, 21, 22, 23]
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, h, 0),) for h in hours], "t timestamp_ntz")
    out = df.select(is_night("t").alias("n"), is_risky_hour("t").alias("r")).collect()
    assert [r["n"] for r in out] == [1, 1, 0, 0, 1, 1]
    assert [r["r"] for r in out] == [1, 0, 0, 0, 0, 1]
    scores = spark.createDataFrame([(None,), (0.19,), (0.2,), (0.4,), (0.6,), (0.8,)], "s double")
    assert [r[0] for r in scores.select(risk_band("s")).collect()] == ["Very Low", "Very Low", "Low", "Medium", "High", "Very High"]
    amounts = spark.createDataFrame([(0.0,), (50.0,), (50.01,), (1000.0,), (1000.01,)], "a double")
    assert [r[0] for r in amounts.select(amount_category("a")).collect()] == [None, "very_low", "low", "high", "very_high"]
    bins = spark.createDataFrame([(0.0,), (20.0,), (20.01,), (100.0,)], "a double")
    assert [r[0] for r in bins.select(five_bin("a", F.lit(0.0), F.lit(100.0))).collect()] == [0, 0, 1, 4]


def test_activity_days_counts_whole_periods(spark):
    rows = [
        {"txn_id": 1, "user_id": "u", "amount": 1.0, "timestamp": dt.datetime(2026, 3, 2, 23, 0)},
        {"txn_id": 2, "user_id": "u", "amount": 1.0, "timestamp": dt.datetime(2026, 3, 3, 1, 0)},
    ]
    r = risk.user_features(txn(spark, rows)).first()
    assert r["activity_days"] == 0 and r["avg_transactions_per_day"] == 2.0


def test_anomaly_probability_and_votes(spark):
    run = spark.createDataFrame([(1, -0.2), (2, 0.0), (3, 0.2)], "txn_id long, decision_value double")
    got = by_id(ensembles.anomaly_probability(run), "anomaly_probability")
    assert [got[i] for i in (1, 2, 3)] == [1.0, 0.5, 0.0]
    same = spark.createDataFrame([(1, 0.3), (2, 0.3)], "txn_id long, decision_value double")
    assert set(by_id(ensembles.anomaly_probability(same), "anomaly_probability").values()) == {0.5}
    scores = spark.createDataFrame(
        [("a", 1, 1, None), ("b", 1, 0, None)], "run_id string, txn_id long, predicted_fraud int, probability double"
    )
    assert ensembles.ensemble_vote(scores, {"a": 1.0, "b": 1.0}).first()["ensemble_prediction"] == 1
    assert ensembles.ensemble_vote(scores, {"a": 1.0, "b": 2.0}).first()["ensemble_prediction"] == 0


def test_curve_areas_on_four_rows(spark):
    rows = spark.createDataFrame(
        [("r", 1, 0, 0, 0.1), ("r", 2, 0, 0, 0.4), ("r", 3, 1, 0, 0.35), ("r", 4, 1, 1, 0.8)],
        "run_id string, txn_id long, label int, predicted int, score double",
    )
    a = metrics.curve_areas(rows).first()
    assert a["roc_auc"] == pytest.approx(0.75)
    assert a["pr_auc"] == pytest.approx(0.7917, abs=1e-4)


def test_stratified_split_is_exact_and_partition_free(spark):
    df = spark.range(5000).select(F.col("id").alias("txn_id"), F.when(F.col("id") % 37 == 0, 1).otherwise(0).alias("is_fraud"))
    a = sampling.stratified_split(df, 0.2, 42)
    b = sampling.stratified_split(df.repartition(13), 0.2, 42)
    counts = {r["is_fraud"]: r["n"] for r in a.filter("is_test = 1").groupBy("is_fraud").agg(F.count("*").alias("n")).collect()}
    m1 = df.filter("is_fraud = 1").count()
    assert abs(counts[1] - 0.2 * m1) <= 1 and abs(counts[0] - 0.2 * (5000 - m1)) <= 1
    assert sorted(by_id(a, "is_test").items()) == sorted(by_id(b, "is_test").items())
    folds = sampling.stratified_folds(df, 5, 42).groupBy("is_fraud", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r["is_fraud"] == label]
        assert max(sizes) - min(sizes) <= 1


def test_sample_is_exact_and_partition_free(spark):
    df = spark.range(3000).select(F.col("id").alias("txn_id"), F.lit(1.0).alias("amount"), F.lit(0.5).alias("risk_score"))
    a = {r["txn_id"] for r in risk.sample_amount_risk(df, 100, 7).collect()}
    b = {r["txn_id"] for r in risk.sample_amount_risk(df.repartition(9), 100, 7).collect()}
    assert len(a) == 100 and a == b
    assert risk.sample_amount_risk(df.limit(10), 100, 7).count() == 10
