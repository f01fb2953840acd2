"""Model properties and stream-equals-batch checks."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardrisk.models import isolation_forest as iforest
from cardrisk.operators import analytics, uploads
from cardrisk.operators.current import current_transactions
from cardrisk.plans import feature_jobs, inputs, model_jobs
from cardrisk.sources import tables
from cardrisk.streaming import feed, state
from conftest import assert_same_rows, spark_rows


def test_isolation_forest_flags_planted_outliers_and_reloads(spark):
    rng = np.random.default_rng(3)
    normal = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, size=(3000, 2)))]
    planted = [(10_000 + i, 40.0 + i, -40.0 - i) for i in range(5)]
    df = spark.createDataFrame(normal + planted, "txn_id long, a double, b double")
    model = iforest.fit_isolation_forest(df, ["a", "b"], n_trees=50, contamination=0.05, seed=1)
    scored = model.score(df).persist()
    share = scored.agg(F.avg("predicted_fraud")).first()[0]
    assert abs(share - 0.05) <= 0.01
    lo, hi = scored.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert 0.0 <= lo <= hi <= 1.0
    top = [r["txn_id"] for r in scored.orderBy(F.col("anomaly_score").desc()).limit(5).collect()]
    assert set(top) == {10_000 + i for i in range(5)}
    path = tempfile.mkdtemp(prefix="forest-")
    model.save(spark, path)
    again = iforest.IsolationForestModel.load(spark, path).score(df)
    a = {r["txn_id"]: r["anomaly_score"] for r in scored.collect()}
    b = {r["txn_id"]: r["anomaly_score"] for r in again.collect()}
    assert a == pytest.approx(b)


def test_upload_parsing_rules(spark):
    # Made-up upload lines covering the accepted and rejected layouts.
    texts = [
        (" 12.5 ", "2026-03-05 10:00:00"), ("1,234.00", "2026-03-05T10:00:00"), ("$45.00", "2026-03-05 10:00"),
        ("-12.50", "03/05/2026 10:00"), ("abc", "2026-02-30 10:00:00"), ("1e400", "yesterday"), ("NA", ""),
    ]
    df = spark.createDataFrame(texts, "a string, t string")
    out = df.select(
        uploads.parse_amount(uploads.present("a")).alias("amount"), uploads.parse_timestamp(uploads.present("t")).alias("ts")
    ).collect()
    assert [r["amount"] for r in out] == [12.5, None, None, -12.5, None, None, None]
    assert [r["ts"] is not None for r in out] == [True, True, True, False, False, False, False]


@pytest.fixture()
def stream_spark(spark):
    old = spark.conf.get("spark.cardrisk.outputDir")
    spark.conf.set("spark.cardrisk.outputDir", tempfile.mkdtemp(prefix="streams-"))
    yield spark
    spark.conf.set("spark.cardrisk.outputDir", old)


def test_streams_equal_batch_and_restart_adds_nothing(stream_spark, sf001):
    spark = stream_spark
    raw = tables.card_txns(spark, sf001)
    earliest = Window.partitionBy("txn_id").orderBy("ingested_at")
    first = raw.withColumn("_rn", F.row_number().over(earliest)).filter("_rn = 1").drop("_rn")
    want = {r["txn_date"]: (r["transaction_count"], r["fraud_count"]) for r in
            first.filter(F.col("timestamp").isNotNull()).groupBy(F.to_date("timestamp").alias("txn_date")).agg(
                F.count("*").alias("transaction_count"), F.count(F.when(F.col("is_fraud") == 1, 1)).alias("fraud_count")
            ).collect()}
    for _ in range(2):
        got = {r["txn_date"]: (r["transaction_count"], r["fraud_count"]) for r in feed.stream_daily_kpis(spark, sf001).collect()}
        assert got == want
    ingested = feed.stream_ingest_feed(spark, sf001)
    assert ingested.count() == raw.dropDuplicates().count()
    assert feed.stream_ingest_feed(spark, sf001).count() == ingested.count()
    cur = feed.upsert_current_transactions(spark, sf001)
    assert cur.count() == current_transactions(raw).count()
    assert cur.exceptAll(current_transactions(raw)).count() == 0


def test_merging_is_order_free(spark, sf001):
    raw = tables.card_txns(spark, sf001)
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=5)
    tables_of = []
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2, 1]):  # the last one merges a part twice
        root = tempfile.mkdtemp(prefix="state-")
        for number, i in enumerate(order):
            state.merge_batch(root, parts[i], number, newest=True)
        state.merge_batch(root, parts[0], 1, newest=True)  # replayed after its end
        tables_of.append(state.read_state(spark, root))
    forward, backward, twice = tables_of
    assert forward.exceptAll(backward).count() == 0 and backward.exceptAll(forward).count() == 0
    assert forward.exceptAll(twice).count() == 0 and forward.count() == current_transactions(raw).count()


def test_alert_view_edges(spark):
    as_of = dt.datetime(2026, 5, 20, 12, 0)
    rows = [(1, as_of - dt.timedelta(minutes=60)), (2, as_of - dt.timedelta(minutes=59)), (3, as_of + dt.timedelta(minutes=1))]
    df = spark.createDataFrame(
        [(i, "u", 1.0, "grocery", t, 1, 0.9) for i, t in rows],
        "txn_id long, user_id string, amount double, merchant_category string, timestamp timestamp_ntz, predicted_fraud int, risk_score double",
    )
    got = sorted(r["txn_id"] for r in analytics.recent_alerts(df, "2026-05-20 12:00:00").collect())
    assert got == [2, 3]


def test_test_data_dir_is_set():
    assert os.environ["TEST_DATA_DIR"]


def totals(rows, column):
    """Per value of ``column``: rows, amount and frauds."""
    found = rows.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count("*"), F.coalesce(F.sum("amount"), F.lit(0.0)), F.count(F.when(F.col("is_fraud") == 1, 1))
    )
    return {str(r[0]): pytest.approx(tuple(r)[1:]) for r in found.collect()}


def test_streams_equal_batch_whatever_comes_first(stream_spark, sf001):
    """The feed arrives in three steps, the oldest rows last, with a restart between the steps."""
    spark = stream_spark
    base = tempfile.mkdtemp(prefix="feed-")
    rows = tables.card_txns(spark, sf001)
    flags = tables.risk_scores(spark, sf001)
    flags.write.parquet(f"{base}/risk_scores.parquet")
    for low, high in (("2026-04-20", "2026-05-10"), ("2026-05-10", "2027-01-01"), ("2000-01-01", "2026-04-20")):
        part = rows.filter((F.col("ingested_at") >= F.lit(low).cast("timestamp_ntz")) & (F.col("ingested_at") < F.lit(high).cast("timestamp_ntz")))
        part.write.mode("append").parquet(f"{base}/card_txns.parquet")
        written = feed.stream_ingest_feed(spark, base)
        newest = feed.stream_current_snapshot(spark, base)
        live = feed.stream_live_totals(spark, base)
        daily = feed.stream_daily_kpis(spark, base)
        windows = feed.stream_alert_counts(spark, base)
    assert written.count() == rows.dropDuplicates(["txn_id", "ingested_at"]).count()
    now = current_transactions(rows)
    assert newest.count() == now.count() and newest.exceptAll(now).count() == 0

    earliest = Window.partitionBy("txn_id").orderBy("ingested_at")
    first = rows.withColumn("n", F.row_number().over(earliest)).filter("n = 1").withColumn("day", F.to_date("timestamp")).cache()
    assert {str(r[0]): tuple(r)[1:4] for r in daily.collect()} == totals(first, "day")
    flagged = flags.filter("run_id = 'run_20260529_logreg' and predicted_fraud = 1").select("txn_id").distinct()
    want = first.filter("timestamp is not null").join(flagged, "txn_id").groupBy(F.window("timestamp", "1 hour", "5 minutes").alias("w")).count()
    assert {r.window_start: r.flagged_count for r in windows.collect()} == {r.w.start: r["count"] for r in want.collect()}

    now = now.withColumns({"date": F.to_date("timestamp"), "hour": F.hour("timestamp"), "all": F.lit("all")}).cache()
    held = live.collect()
    for name in ("all", "date", "hour", "merchant_category"):
        got = {r.value: (r.transaction_count, r.total_amount, r.fraud_count) for r in held if r.breakdown == name}
        assert got == totals(now, name)
    assert sum(r.labelled_count for r in held if r.breakdown == "all") == now.filter("is_fraud is not null").count()


def test_late_first_version_replaces_an_alert(stream_spark, sf001, monkeypatch):
    """Invented rows: the version that was sent first comes last, with an amount that raises no alert."""
    spark = stream_spark
    base, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="model-")
    schema = tables.CARD_TXNS_SCHEMA
    spark.createDataFrame([('{"feature_names": []}',)], "meta string").write.mode("overwrite").json(f"{root}/meta")
    monkeypatch.setattr(model_jobs.SavedModels, "load", classmethod(lambda cls, spark, root: None))
    over = F.when(F.col("amount") > 100, 1).otherwise(0)
    monkeypatch.setattr(model_jobs, "score_rows", lambda rows, models: rows.select("txn_id", F.lit(0.9).alias("risk_score"), over.alias("predicted_fraud")))
    at = lambda hour: dt.datetime(2026, 5, 1, hour)
    steps = [[(1, 500.0, 5), (2, 300.0, 5), (3, 1.0, 5)], [(1, 20.0, 2), (3, 700.0, 3), (2, 1.0, 9)]]
    for rows in steps:
        values = [(i, "u", amount, at(1), "grocery", None, None, None, 0, at(hour)) for i, amount, hour in rows]
        spark.createDataFrame(values, schema).write.mode("append").parquet(f"{base}/card_txns.parquet")
        alerts = sorted((r.txn_id, r.amount) for r in feed.stream_alerts(spark, base, root).collect())
    assert alerts == [(2, 300.0), (3, 700.0)]


def test_batch_jobs_read_the_snapshot(stream_spark, sf001):
    spark = stream_spark
    want = feature_jobs.extract_features(spark, sf001)
    spark.conf.set(inputs.CURRENT_ROWS_KEY, "snapshot")
    try:
        got = feature_jobs.extract_features(spark, sf001)
    finally:
        spark.conf.unset(inputs.CURRENT_ROWS_KEY)
    assert "card_txns.parquet" not in "".join(got.inputFiles())
    assert_same_rows(spark_rows(got)[1], spark_rows(want)[1])


def test_logistic_regression_ranks_held_out_frauds(spark, sf001):
    scores = model_jobs.logistic_regression_scores(spark, sf001).filter("is_test = 1 and probability is not null")
    labels = current_transactions(tables.card_txns(spark, sf001)).select("txn_id", F.col("is_fraud").cast("double").alias("label"))
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scores.join(labels, "txn_id"))
    assert area >= 0.75
