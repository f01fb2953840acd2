"""Exported reports, dashboard and risk-analysis snapshots, requested reports and the feature table.

A report is a set of sections (small aggregate tables) plus its transaction
rows. Each job writes its sections under one folder and returns a table of
what it wrote (section, rows, path). The scored input of a snapshot is
persisted once and reused by all its sections, then released.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import risk_band
from cardrisk.models.prepare import prepare_features as prepare_model_features
from cardrisk.operators import analytics, features, metrics, quality, reports, risk
from cardrisk.operators.current import DEFAULT_RUN, date_range_filter, scored_transactions
from cardrisk.plans.inputs import current, scored
from cardrisk.plans.report_jobs import DEFAULT_GENERATED_AT
from cardrisk.session import job_path
from cardrisk.sinks.reports import export_report, export_report_csv, export_report_json
from cardrisk.sinks.tables import write_csv, write_table
from cardrisk.sources import tables

REPORT_COLUMNS = ["txn_id", "user_id", "amount", "timestamp", "merchant_category", "merchant_name", "card_type",
                  "location", "is_fraud"]
REPORTS_AT_ONCE = 4
MANIFEST_SCHEMA = "section string, rows bigint, path string"


def _manifest(spark: SparkSession, written: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(written, MANIFEST_SCHEMA)


def _write_sections(spark: SparkSession, root: str, sections: dict[str, DataFrame]) -> list[tuple[str, int, str]]:
    out = []
    for name, df in sections.items():
        path = f"{root}/{name}"
        table = write_table(df, path)
        out.append((name, table.count(), path))
    return out


def export_high_risk_csv(spark: SparkSession, base_dir: str, min_risk: float = 0.5, run_id: str = DEFAULT_RUN,
                         out: str | None = None) -> DataFrame:
    """Scored rows with risk_score >= min_risk, written as CSV with a header row."""
    from cardrisk.plans.dashboard import high_risk_rows

    rows = high_risk_rows(spark, base_dir, min_risk, run_id)
    write_csv(rows, out or job_path(spark, base_dir, "exports", "high_risk"))
    return rows


def export_report_csv_job(spark: SparkSession, base_dir: str, start_date=None, end_date=None,
                          report_type: str = "Executive Summary", generated_at=DEFAULT_GENERATED_AT,
                          out: str | None = None) -> DataFrame:
    cur = current(spark, base_dir, start_date, end_date)
    summary = reports.report_summary(cur, report_type, generated_at)
    rows = cur.select(*REPORT_COLUMNS)
    export_report_csv(summary, rows, out or job_path(spark, base_dir, "exports", "report_csv"))
    return rows


def export_report_json_job(spark: SparkSession, base_dir: str, start_date=None, end_date=None,
                           report_type: str = "Executive Summary", generated_at=DEFAULT_GENERATED_AT,
                           out: str | None = None) -> DataFrame:
    cur = current(spark, base_dir, start_date, end_date)
    summary = reports.report_summary(cur, report_type, generated_at)
    rows = cur.select(*REPORT_COLUMNS)
    export_report_json(summary, rows, out or job_path(spark, base_dir, "exports", "report_json"))
    return rows


# Report builders: (current rows in range, scored rows in range, current rows of all dates) -> named sections.
def _executive_sections(cur: DataFrame, sc: DataFrame, whole: DataFrame, spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "executive_summary": reports.executive_summary(cur),
        "peak_risk": reports.peak_risk(cur),
        "daily_fraud": analytics.daily_fraud(cur),
        "category_fraud": analytics.category_fraud(cur),
    }


def _detailed_sections(cur: DataFrame, sc: DataFrame, whole: DataFrame, spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "describe_amount": reports.describe_amount(cur),
        "describe_amount_by_fraud": reports.describe_amount_by_fraud(sc),
        "hourly_fraud": analytics.hourly_fraud(cur),
        "correlation_matrix": reports.correlation_matrix(cur),
    }


_IMPORTANCE_CACHE: dict[str, DataFrame] = {}


def _model_sections(cur: DataFrame, sc: DataFrame, whole: DataFrame, spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    from cardrisk.plans.model_jobs import feature_importance

    importance = _IMPORTANCE_CACHE.get(base_dir)
    if importance is None:
        importance = feature_importance(spark, base_dir)
    return {
        "detection_summary": metrics.detection_summary(whole, tables.risk_scores(spark, base_dir)),
        "feature_importance": importance,
    }


def _user_sections(cur: DataFrame, sc: DataFrame, whole: DataFrame, spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "user_fraud_stats": risk.user_fraud_stats(cur),
        "top_users": risk.top_users(cur),
        "user_activity_histogram": risk.user_activity_histogram(cur),
    }


def _time_sections(cur: DataFrame, sc: DataFrame, whole: DataFrame, spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "daily_stats": reports.daily_stats(cur),
        "describe_daily_stats": reports.describe_daily_stats(cur),
        "hourly_stats": reports.hourly_stats(cur),
    }


REPORT_TYPES: dict[str, Callable] = {
    "Executive Summary": _executive_sections,
    "Detailed Analysis": _detailed_sections,
    "Model Performance": _model_sections,
    "User Analysis": _user_sections,
    "Time-based Analysis": _time_sections,
}


def canonical_report_type(name: str | None) -> str | None:
    if name is None:
        return None
    folded = {k.lower(): k for k in REPORT_TYPES}
    return folded.get(name.strip().lower())


def build_report(spark: SparkSession, base_dir: str, report_type: str, start_date=None, end_date=None,
                 run_id: str = DEFAULT_RUN, export_format: str = "CSV", generated_at=DEFAULT_GENERATED_AT,
                 out: str | None = None, whole: DataFrame | None = None) -> DataFrame:
    """Build one report type over a date range, export it and return its manifest.

    ``whole`` are the current rows of all dates, if the caller has them."""
    kind = canonical_report_type(report_type)
    if kind is None:
        raise ValueError(f"unknown report type {report_type!r}")
    root = out or job_path(spark, base_dir, "reports", kind.lower().replace(" ", "_").replace("-", "_"))
    whole = current(spark, base_dir) if whole is None else whole
    cur = date_range_filter(whole, start_date, end_date).persist()
    sc = scored_transactions(cur, tables.risk_scores(spark, base_dir), run_id)
    try:
        written = _write_sections(spark, f"{root}/sections", REPORT_TYPES[kind](cur, sc, whole, spark, base_dir))
        summary = reports.report_summary(cur, kind, generated_at)
        export_report(summary, cur.select(*REPORT_COLUMNS), f"{root}/export", export_format)
        written.append(("export", cur.count(), f"{root}/export"))
    finally:
        cur.unpersist()
    return _manifest(spark, written)


def executive_summary_report(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return build_report(spark, base_dir, "Executive Summary", start_date, end_date)


def detailed_analysis_report(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return build_report(spark, base_dir, "Detailed Analysis", start_date, end_date)


def model_performance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_report(spark, base_dir, "Model Performance")


def user_analysis_report(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return build_report(spark, base_dir, "User Analysis", start_date, end_date)


def time_based_report(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    return build_report(spark, base_dir, "Time-based Analysis", start_date, end_date)


def run_report_requests(spark: SparkSession, base_dir: str, generated_at=None) -> DataFrame:
    """Run every requested report and report its outcome per request.

    The request table is a small control table (one row per request), so it
    is read on the driver; each report itself runs as Spark jobs. Requests
    submitted twice run once. An unknown type, an unsupported format, an
    unknown run or an end before the start is reported, not run.
    """
    requests = tables.report_requests(spark, base_dir).dropDuplicates(["request_id"]).orderBy("request_id").collect()
    known_runs = {r["run_id"] for r in tables.risk_scores(spark, base_dir).select("run_id").distinct().collect()}
    if any(canonical_report_type(r["report_type"]) == "Model Performance" for r in requests):
        from cardrisk.plans.model_jobs import feature_importance

        # Models are fitted once per run of the requests; every model report reuses the table.
        _IMPORTANCE_CACHE[base_dir] = write_table(
            feature_importance(spark, base_dir), job_path(spark, base_dir, "requests", "feature_importance")
        )
    # Every report reads the current rows from here instead of deduplicating the feed.
    whole = write_table(current(spark, base_dir), job_path(spark, base_dir, "requests", f"rows-{uuid.uuid4().hex}"))

    def run(req: Row) -> tuple:
        kind = canonical_report_type(req["report_type"])
        fmt = (req["export_format"] or "").upper()
        run_id = req["run_id"]
        path = job_path(spark, base_dir, "requests", f"request_id={req['request_id']}")
        if kind is None:
            status = "unknown report type"
        elif fmt not in ("CSV", "JSON"):
            status = "unsupported export format"
        elif req["end_date"] is not None and req["end_date"] < req["start_date"]:
            status = "end date before start date"
        elif kind in ("Detailed Analysis", "Model Performance") and run_id not in known_runs:
            status = "unknown model run"
        else:
            build_report(
                spark, base_dir, kind, req["start_date"], req["end_date"], run_id or DEFAULT_RUN, fmt,
                generated_at or req["requested_at"], out=path, whole=whole,
            )
            status = "done"
        return req["request_id"], req["report_type"], kind, fmt, status, path if status == "done" else None

    # Reports are many small jobs, so some are built at a time to keep all cores busy.
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        outcomes = list(pool.map(run, requests))
    _IMPORTANCE_CACHE.pop(base_dir, None)
    return spark.createDataFrame(
        outcomes, "request_id bigint, report_type string, built_type string, export_format string, status string, path string"
    )


def dashboard_snapshot(spark: SparkSession, base_dir: str, start_date=None, end_date=None, min_amount=None,
                       max_amount=None, categories=None, as_of="2026-05-20 12:00:00", run_id: str = DEFAULT_RUN,
                       out: str | None = None) -> DataFrame:
    """Filter the scored table once, then write headline figures, trends, breakdowns and alerts."""
    rows = analytics.dashboard_filter(scored(spark, base_dir, run_id), start_date, end_date, min_amount, max_amount,
                                      categories).persist()
    try:
        sections = {
            "kpi_summary": analytics.kpi_summary(rows),
            "daily_volume": analytics.daily_volume(rows),
            "daily_fraud": analytics.daily_fraud(rows),
            "hourly_fraud": analytics.hourly_fraud(rows),
            "category_summary": analytics.category_summary(rows),
            "fraud_by_amount_bin": analytics.fraud_by_amount_bin(rows),
            "category_amount_heatmap": analytics.category_amount_heatmap(rows),
            "recent_alerts": analytics.recent_alerts(rows, as_of),
        }
        written = _write_sections(spark, out or job_path(spark, base_dir, "dashboard"), sections)
    finally:
        rows.unpersist()
    return _manifest(spark, written)


def risk_analysis_snapshot(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN, min_risk: float = 0.5,
                           out: str | None = None) -> DataFrame:
    """Band the scored rows, profile and rank users and transactions, and export high-risk rows."""
    return analyse_risk(scored(spark, base_dir, run_id), out or job_path(spark, base_dir, "risk_analysis"), min_risk)


def risk_analysis_filter(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN, risk_levels: list[str] | None = None,
                         min_amount: float | None = None, user_id: str | None = None, out: str | None = None) -> DataFrame:
    """Select the scored rows of some risk bands, from an amount on and of one user, and analyse the risk of these alone.

    Without ``risk_levels``, ``min_amount`` or ``user_id`` that filter lets all rows
    pass, but a row without an amount never does. Returns the selected rows.
    """
    rows = risk.select_scored(scored(spark, base_dir, run_id), risk_levels, min_amount, user_id)
    analyse_risk(rows, out or job_path(spark, base_dir, "risk_analysis_filter"))
    return rows.select("txn_id", "user_id", "amount", "timestamp", "merchant_category", "predicted_fraud", "risk_score", "risk_category")


def analyse_risk(rows: DataFrame, root: str, min_risk: float = 0.5) -> DataFrame:
    """Write the whole risk analysis of scored rows below ``root`` and list what was written."""
    spark = rows.sparkSession
    rows = rows.withColumn("risk_category", risk_band("risk_score")).persist()
    try:
        sections = {
            "risk_overview": risk.risk_overview(rows),
            "risk_distribution": risk.risk_distribution(rows),
            "risk_by_category": risk.risk_by_category(rows),
            "risk_by_hour": risk.risk_by_hour(rows),
            "risk_by_weekday": risk.risk_by_weekday(rows),
            "user_risk_profiles": risk.user_risk_profiles(rows),
            "user_risk_distribution": risk.user_risk_distribution(rows),
            "top_risky_users": risk.top_risky_users(rows),
            "top_transactions": risk.top_transactions(rows),
        }
        written = _write_sections(spark, f"{root}/sections", sections)
        high = rows.filter(F.col("risk_score") >= F.lit(float(min_risk))).select(
            *REPORT_COLUMNS, "predicted_fraud", "risk_score"
        )
        write_csv(high, f"{root}/high_risk_csv")
        written.append(("high_risk_csv", high.count(), f"{root}/high_risk_csv"))
    finally:
        rows.unpersist()
    return _manifest(spark, written)


def build_feature_table(spark: SparkSession, base_dir: str, window_minutes: int = 60, out: str | None = None) -> DataFrame:
    """Cleaned current rows with all general, risk and velocity features, written as one table.

    The cleaned rows are written first: every feature reads them instead of deduplicating the feed."""
    cleaned = quality.clean_transactions(current(spark, base_dir))
    cur = write_table(cleaned, job_path(spark, base_dir, "tables", "clean_current"))
    general = features.extract_features(cur)
    riskf = features.risk_features(cur).drop("hour")
    velocity = features.transaction_velocity(cur, window_minutes)
    table = cur.join(general, "txn_id").join(riskf, "txn_id").join(velocity, "txn_id")
    return write_table(table, out or job_path(spark, base_dir, "tables", "features"))


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """txn_id, model feature values (amount and text codes) and label."""
    prepared = prepare_model_features(current(spark, base_dir))
    return prepared.select("txn_id", vector_to_array("features").alias("features"), "label")
