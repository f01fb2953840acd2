"""Report-section jobs over an optional calendar-date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import reports
from cardrisk.operators.current import DEFAULT_RUN
from cardrisk.plans.inputs import current, scored

# Fixed moment stamped on summaries when the caller gives none, so reruns are identical.
DEFAULT_GENERATED_AT = "2026-06-01 00:00:00"


def executive_summary(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return reports.executive_summary(current(spark, base_dir, start_date, end_date))


def peak_risk(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return reports.peak_risk(current(spark, base_dir, start_date, end_date))


def describe_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.describe_amount(current(spark, base_dir))


def describe_amount_by_fraud(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return reports.describe_amount_by_fraud(scored(spark, base_dir, run_id))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.correlation_matrix(current(spark, base_dir))


def daily_stats(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return reports.daily_stats(current(spark, base_dir, start_date, end_date))


def describe_daily_stats(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return reports.describe_daily_stats(current(spark, base_dir, start_date, end_date))


def hourly_stats(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return reports.hourly_stats(current(spark, base_dir, start_date, end_date))


def report_summary(spark: SparkSession, base_dir: str, report_type: str = "Executive Summary",
                   generated_at=DEFAULT_GENERATED_AT, start_date=None, end_date=None) -> DataFrame:
    return reports.report_summary(current(spark, base_dir, start_date, end_date), report_type, generated_at)
