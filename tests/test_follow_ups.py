"""Summaries, id index and saved models against plain versions, with a feed that arrives in steps."""

import math
import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardrisk.operators.current import current_transactions
from cardrisk.operators.uploads import type_uploads
from cardrisk.plans import saved_models
from cardrisk.sources import tables
from cardrisk.streaming import day_summaries, id_index
from conftest import data_dir


@pytest.fixture(scope="module")
def stepwise(spark, sf001):
    """A folder whose feed arrived in three steps, the oldest rows last, and what the jobs returned after the last one."""
    base = tempfile.mkdtemp(prefix="feed-")
    rows = tables.card_txns(spark, sf001)
    tables.report_requests(spark, sf001).write.parquet(f"{base}/report_requests.parquet")
    for low, high in (("2026-04-20", "2026-05-10"), ("2026-05-10", "2027-01-01"), ("2000-01-01", "2026-04-20")):
        part = rows.filter((F.col("ingested_at") >= F.lit(low).cast("timestamp_ntz")) & (F.col("ingested_at") < F.lit(high).cast("timestamp_ntz")))
        part.write.mode("append").parquet(f"{base}/card_txns.parquet")
        profiles = day_summaries.date_range_profile(spark, base)
        found = id_index.id_search_index(spark, base, ("000012", "SER_00", "_0", "7", "%", "", None, "user_000000000", "21"))
    return rows, profiles.collect(), found.collect()


def check_profiles(rows, requests, profiles):
    now = current_transactions(rows).filter("timestamp IS NOT NULL").withColumn("day", F.to_date("timestamp")).toPandas()
    asked = {r.request_id: r for r in requests.collect()}
    assert {r.request_id for r in profiles} == asked.keys() and len(profiles) == len(asked)
    for r in profiles:
        ask = asked[r.request_id]
        own = now[(now.day >= ask.start_date) & ((now.day <= ask.end_date) if ask.end_date else True)]
        amounts = sorted(own.amount.dropna())
        n = len(amounts)
        assert r.amount_count == n
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert (value is None) == (n == 0)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert n == 0 or min(abs(i - math.ceil(q * n)) for i in ranks) <= 0.01 * n + 1
        for got, users in ((r.user_count, own.user_id), (r.fraud_user_count, own.user_id[own.is_fraud == 1])):
            assert abs(got - users.nunique()) <= max(1, 0.05 * users.nunique()) and (got == 0 or users.nunique())


def test_range_profiles_after_late_rows(spark, sf001, stepwise):
    rows, profiles, _ = stepwise
    check_profiles(rows, tables.report_requests(spark, sf001), profiles)


def test_range_profiles_with_odd_rows(spark):
    odd = data_dir("odd")
    requests = tables.report_requests(spark, odd).dropDuplicates(["request_id"])
    check_profiles(tables.card_txns(spark, odd), requests, day_summaries.date_range_profile(spark, odd).collect())


def test_id_index_equals_comparing_every_id(stepwise):
    rows, _, found = stepwise
    now = current_transactions(rows).toPandas()
    counts = {("transaction", str(i)): 1 for i in now.txn_id} | {("user", u): n for u, n in now.user_id.value_counts().items()}
    texts = ("000012", "SER_00", "_0", "7", "%", "user_000000000", "21")
    want = {(t, *key): n for t in texts for key, n in counts.items() if t.lower() in key[1].lower()}
    assert len(found) == len(want) and {(r.search_text, r.id_type, r.id): r.transaction_count for r in found} == want


@pytest.fixture(scope="module")
def explained(spark, sf001):
    return saved_models.explain_alerts(spark, sf001, min_probability=0.05).toPandas()


def test_contributions_add_up_to_the_score(explained):
    rest = []
    for _, own in explained.groupby("txn_id"):
        own = own.sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4] and set(own.feature) == {"amount", "merchant_category", "card_type", "location"}
        assert list(own.contribution) == sorted(own.contribution, reverse=True)
        p = own.probability.iloc[0]
        rest.append(math.log(p / (1 - p)) - own.contribution.sum())
    assert len(rest) > 20 and max(rest) - min(rest) < 1e-6 and explained.probability.min() >= 0.05


def test_uploads_are_screened_by_the_saved_models(spark, sf001, explained):
    lines = type_uploads(tables.txn_uploads(spark, sf001))
    got = saved_models.screen_uploads(spark, sf001).cache()
    assert got.count() == lines.count() == got.select("upload_id", "line_no").distinct().count()
    assert got.filter("(amount IS NULL) <> (risk_score IS NULL) OR (amount IS NULL) <> (predicted_fraud IS NULL)").count() == 0
    labelled = got.join(lines.select("upload_id", "line_no", F.col("is_fraud").cast("double").alias("label")), ["upload_id", "line_no"])
    area = BinaryClassificationEvaluator(rawPredictionCol="risk_score").evaluate(labelled.filter("label IS NOT NULL AND amount IS NOT NULL"))
    assert area >= 0.75


def test_unseen_texts_score_as_missing_ones(spark, sf001, explained):
    """Made-up lines: a place that no training row has scores like no place at all."""
    models = saved_models.saved_or_trained(spark, sf001)
    rows = [("a", 1, "u", 900.0, "travel", "credit", "No such place"), ("a", 2, "u", 900.0, "travel", "credit", None), ("a", 3, "u", None, None, None, None)]
    schema = "upload_id string, line_no int, user_id string, amount double, merchant_category string, card_type string, location string"
    one, two, three = saved_models.screened(spark.createDataFrame(rows, schema), models).orderBy("line_no").collect()
    assert one.risk_score == two.risk_score and one.predicted_fraud == two.predicted_fraud
    assert three.risk_score is None and three.predicted_fraud is None
