"""Dashboard and risk-analysis jobs over the stored tables.

Each job takes a session and the folder holding the tables, and returns a lazy
DataFrame. Scored jobs use run ``run_20260529_logreg`` unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import analytics, risk
from cardrisk.operators.current import DEFAULT_RUN, attach_scores, run_rows
from cardrisk.functions.columns import risk_score_of
from cardrisk.plans.inputs import current, scored
from cardrisk.sources import tables

# A moment inside the data's time span used as the default for the alert view.
DEFAULT_ALERT_AS_OF = "2026-05-20 12:00:00"


def dashboard_filter(spark: SparkSession, base_dir: str, start_date=None, end_date=None,
                     min_amount=None, max_amount=None, categories=None, run_id: str = DEFAULT_RUN) -> DataFrame:
    return analytics.dashboard_filter(scored(spark, base_dir, run_id), start_date, end_date, min_amount, max_amount, categories)


def filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.filter_domains(current(spark, base_dir))


def flagged_transactions(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return analytics.flagged_transactions(scored(spark, base_dir, run_id))


def kpi_summary(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return analytics.kpi_summary(scored(spark, base_dir, run_id))


def fraud_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.fraud_overview(current(spark, base_dir))


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_volume(current(spark, base_dir))


def daily_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_fraud(current(spark, base_dir))


def hourly_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.hourly_fraud(current(spark, base_dir))


def category_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.category_fraud(current(spark, base_dir))


def category_summary(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return analytics.category_summary(scored(spark, base_dir, run_id))


def fraud_by_amount_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.fraud_by_amount_bin(current(spark, base_dir))


def category_amount_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.category_amount_heatmap(current(spark, base_dir))


def risk_heatmap(spark: SparkSession, base_dir: str, x=None, y=None, min_rows: int = 5) -> DataFrame:
    return analytics.risk_heatmap(current(spark, base_dir), x, y, min_rows)


def amount_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    return analytics.amount_histogram(current(spark, base_dir), bins)


def risk_histogram(spark: SparkSession, base_dir: str, bins: int = 20, run_id: str = DEFAULT_RUN) -> DataFrame:
    return analytics.risk_histogram(scored(spark, base_dir, run_id), bins)


def recent_alerts(spark: SparkSession, base_dir: str, as_of=DEFAULT_ALERT_AS_OF, lookback_minutes: int = 60,
                  run_id: str = DEFAULT_RUN) -> DataFrame:
    return analytics.recent_alerts(scored(spark, base_dir, run_id), as_of, lookback_minutes)


def threshold_alerts(spark: SparkSession, base_dir: str, fraud_threshold: float = 0.5,
                     amount_threshold: float = 1000.0, run_id: str = DEFAULT_RUN) -> DataFrame:
    run = run_rows(tables.risk_scores(spark, base_dir), run_id).select(
        "txn_id", risk_score_of("probability", "predicted_fraud").alias("risk_score")
    )
    return analytics.threshold_alerts(current(spark, base_dir), run, fraud_threshold, amount_threshold)


def rule_risk_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rule_risk_levels(current(spark, base_dir))


def attach_scores_job(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return attach_scores(current(spark, base_dir), tables.risk_scores(spark, base_dir), run_id)


def risk_overview(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.risk_overview(scored(spark, base_dir, run_id))


def risk_distribution(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.risk_distribution(scored(spark, base_dir, run_id))


def risk_by_category(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.risk_by_category(scored(spark, base_dir, run_id))


def risk_by_hour(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.risk_by_hour(scored(spark, base_dir, run_id))


def risk_by_weekday(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.risk_by_weekday(scored(spark, base_dir, run_id))


def user_risk_profiles(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.user_risk_profiles(scored(spark, base_dir, run_id))


def user_risk_distribution(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.user_risk_distribution(scored(spark, base_dir, run_id))


def top_risky_users(spark: SparkSession, base_dir: str, n: int = 20, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.top_risky_users(scored(spark, base_dir, run_id), n)


def search_users(spark: SparkSession, base_dir: str, pattern: str = "user_0+1", run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.search_users(scored(spark, base_dir, run_id), pattern)


def top_transactions(spark: SparkSession, base_dir: str, pattern: str | None = None, min_risk: float = 0.0,
                     sort_by: str = "risk_score", n: int = 50, run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.top_transactions(scored(spark, base_dir, run_id), pattern, min_risk, sort_by, n)


def sample_amount_risk(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 42,
                       run_id: str = DEFAULT_RUN) -> DataFrame:
    return risk.sample_amount_risk(scored(spark, base_dir, run_id), n, seed)


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.user_features(current(spark, base_dir))


def user_fraud_stats(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return risk.user_fraud_stats(current(spark, base_dir, start_date, end_date))


def user_activity_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    return risk.user_activity_histogram(current(spark, base_dir), bins)


def top_users(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return risk.top_users(current(spark, base_dir), n)


def user_drilldown(spark: SparkSession, base_dir: str, user_id: str = "user_000000000") -> DataFrame:
    summary, _ = risk.user_drilldown(current(spark, base_dir), user_id)
    return summary


def user_drilldown_rows(spark: SparkSession, base_dir: str, user_id: str = "user_000000000") -> DataFrame:
    _, rows = risk.user_drilldown(current(spark, base_dir), user_id)
    return rows


def preview_transactions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return risk.preview(current(spark, base_dir), n)


def find_transaction(spark: SparkSession, base_dir: str, text: str = "0042") -> DataFrame:
    return risk.find_transaction(current(spark, base_dir), text)


def high_risk_rows(spark: SparkSession, base_dir: str, min_risk: float = 0.5, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Scored rows at or above ``min_risk`` with the columns of the high-risk export."""
    rows = scored(spark, base_dir, run_id).filter(F.col("risk_score") >= F.lit(float(min_risk)))
    return rows.select(
        "txn_id", "user_id", "amount", "timestamp", "merchant_category", "merchant_name",
        "card_type", "location", "is_fraud", "predicted_fraud", "risk_score",
    )
