"""Feature, cleaning, upload and evaluation jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import encoding, ensembles, features, metrics, monitoring, patterns, quality, sampling, uploads
from cardrisk.operators.current import DEFAULT_RUN, IFOREST_RUN, run_rows
from cardrisk.plans.inputs import current
from cardrisk.session import job_path
from cardrisk.sinks.tables import write_table
from cardrisk.sources import tables
from cardrisk.sources.csv_files import read_csv_uploads


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.time_features(current(spark, base_dir))


def amount_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.amount_features(current(spark, base_dir))


def amount_tail_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.amount_tail_flags(current(spark, base_dir))


def zscore_anomalies(spark: SparkSession, base_dir: str, columns=None, threshold: float = 3.0) -> DataFrame:
    return features.zscore_anomalies(current(spark, base_dir), columns, threshold)


def extract_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.extract_features(current(spark, base_dir))


def risk_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.risk_features(current(spark, base_dir))


def transaction_velocity(spark: SparkSession, base_dir: str, window_minutes: int = 60) -> DataFrame:
    return features.transaction_velocity(current(spark, base_dir), window_minutes)


def user_velocity_profile(spark: SparkSession, base_dir: str, window_minutes: int = 60, burst_threshold: int = 2) -> DataFrame:
    """Per user the spread of 60-minute velocity and the bursts that point to card testing."""
    return patterns.user_velocity_profile(current(spark, base_dir), window_minutes, burst_threshold)


def compromised_merchants(spark: SparkSession, base_dir: str, lookback_days: int = 30, min_users: int = 5) -> DataFrame:
    """Merchants that many users visited shortly before their first fraud."""
    return patterns.compromised_merchants(current(spark, base_dir), lookback_days, min_users)


def label_encode(spark: SparkSession, base_dir: str, column: str = "merchant_category") -> DataFrame:
    return encoding.label_encode(current(spark, base_dir), column)


def scale_features(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return encoding.scale_columns(current(spark, base_dir), columns)


def stratified_split(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    labelled = current(spark, base_dir).filter(F.col("is_fraud").isNotNull()).select("txn_id", "is_fraud")
    return sampling.stratified_split(labelled, test_size, seed)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoding.approx_amount_quantiles(current(spark, base_dir))


def approx_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoding.approx_daily_users(current(spark, base_dir))


def profile_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_transactions(tables.card_txns(spark, base_dir))


def drop_missing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.drop_missing(tables.card_txns(spark, base_dir))


def drop_missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows the drop-missing option removes (input, kept, removed)."""
    return quality.missing_row_report(tables.card_txns(spark, base_dir))


def impute_mean_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.impute_mean_mode(tables.card_txns(spark, base_dir))


def impute_median_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.impute_median_mode(tables.card_txns(spark, base_dir))


def dedupe_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_transactions(tables.card_txns(spark, base_dir))


def normalize_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.normalize_amount(tables.card_txns(spark, base_dir))


def clean_transactions(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Clean the feed and write it; returns the written table."""
    target = out or job_path(spark, base_dir, "tables", "clean_transactions")
    return write_table(quality.clean_transactions(tables.card_txns(spark, base_dir)), target)


def ingest_uploads(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Type the uploaded lines and write them; the per-file issue counts are written
    beside them and never block loading."""
    raw = tables.txn_uploads(spark, base_dir)
    root = out or job_path(spark, base_dir, "tables")
    write_table(uploads.validate_uploads(raw), f"{root}/upload_issues")
    return write_table(uploads.type_uploads(raw), f"{root}/typed_uploads")


def import_csv_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a folder of uploaded CSV files, each by its own header, and write the typed rows."""
    lines = read_csv_uploads(spark, folder).withColumn("line_no", F.lit(None).cast("int"))
    return write_table(uploads.type_uploads(lines).drop("line_no"), out or job_path(spark, folder, "tables", "imported_csv"))


def validate_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return uploads.validate_uploads(tables.txn_uploads(spark, base_dir))


def _eval_rows(spark: SparkSession, base_dir: str, run_id: str | None) -> DataFrame:
    return metrics.evaluation_rows(current(spark, base_dir), tables.risk_scores(spark, base_dir), run_id)


def confusion_matrix(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return metrics.confusion_matrix(_eval_rows(spark, base_dir, run_id))


def classification_report(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return metrics.classification_report(_eval_rows(spark, base_dir, run_id))


def roc_curve(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return metrics.roc_curve(_eval_rows(spark, base_dir, run_id))


def roc_auc(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return metrics.curve_areas(_eval_rows(spark, base_dir, run_id)).select("run_id", "roc_auc")


def pr_auc(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return metrics.curve_areas(_eval_rows(spark, base_dir, run_id)).select("run_id", "pr_auc")


def _run_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.risk_scores(spark, base_dir).select("run_id").distinct()


def evaluate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.evaluate_runs(_eval_rows(spark, base_dir, None), _run_ids(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.compare_models(_eval_rows(spark, base_dir, None), _run_ids(spark, base_dir))


def threshold_tradeoff(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Frauds and fraud money caught, and false alarms, at every alert threshold of one run."""
    scores = tables.risk_scores(spark, base_dir)
    tested = metrics.evaluation_rows(current(spark, base_dir), scores, run_id, keep=("amount", "probability"))
    return monitoring.threshold_tradeoff(tested.withColumn("risk_score", F.coalesce("probability", "predicted")))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each week's transactions have moved from those each model run was trained on."""
    return monitoring.feature_drift(current(spark, base_dir), tables.model_runs(spark, base_dir))


def detection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.detection_summary(current(spark, base_dir), tables.risk_scores(spark, base_dir))


def anomaly_probability(spark: SparkSession, base_dir: str, run_id: str = IFOREST_RUN) -> DataFrame:
    return ensembles.anomaly_probability(run_rows(tables.risk_scores(spark, base_dir), run_id))


def ensemble_any(spark: SparkSession, base_dir: str) -> DataFrame:
    return ensembles.ensemble_any(tables.risk_scores(spark, base_dir))


def ensemble_vote(spark: SparkSession, base_dir: str, weights=None) -> DataFrame:
    return ensembles.ensemble_vote(tables.risk_scores(spark, base_dir), weights)


def ensemble_probability(spark: SparkSession, base_dir: str, weights=None) -> DataFrame:
    return ensembles.ensemble_probability(tables.risk_scores(spark, base_dir), weights)
