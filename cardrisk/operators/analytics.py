"""Dashboard aggregations over current or scored transactions.

Each function is one grouped aggregate (partial aggregation on the map side,
one shuffle on the grouping key) or a filter. Table-wide constants such as the
amount range are computed as a one-row aggregate and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import (
    count_if,
    equal_width_bin,
    five_bin,
    five_bin_label,
    hour_of,
    pct,
    ratio,
    sum_or_zero,
)

TXN_OUT = [
    "txn_id",
    "user_id",
    "amount",
    "timestamp",
    "merchant_category",
    "merchant_name",
    "card_type",
    "location",
    "is_fraud",
    "ingested_at",
]


def _labelled_fraud_aggs() -> list[Column]:
    return [
        count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        F.count("is_fraud").alias("total_count"),
    ]


def _with_rate_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_rate_pct", pct(F.col("fraud_count"), F.col("total_count")))


def amount_bounds(df: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: smallest and largest non-null amount."""
    return df.agg(F.min(amount).alias("_lo"), F.max(amount).alias("_hi"))


def with_amount_bin(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Add ``amount_bin`` 0..4: five right-closed equal-width bins over the observed range."""
    bounds = F.broadcast(amount_bounds(df, amount))
    return df.crossJoin(bounds).withColumn("amount_bin", five_bin(amount, "_lo", "_hi")).drop("_lo", "_hi")


def kpi_summary(scored: DataFrame) -> DataFrame:
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.avg("amount").alias("avg_amount"),
        sum_or_zero("amount").alias("total_amount"),
        count_if(F.col("predicted_fraud") == 1).alias("flagged_count"),
    )
    return agg.withColumn("flagged_pct", pct(F.col("flagged_count"), F.col("total_transactions")))


def fraud_overview(current: DataFrame) -> DataFrame:
    counts = current.filter(F.col("is_fraud").isNotNull()).groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    total = counts.agg(F.sum("transaction_count").alias("_labelled"))
    return counts.crossJoin(F.broadcast(total)).select(
        "is_fraud",
        F.when(F.col("is_fraud") == 0, "Normal").when(F.col("is_fraud") == 1, "Fraud").alias("label"),
        "transaction_count",
        ratio(F.col("transaction_count"), F.col("_labelled")).alias("share"),
    )


def daily_volume(current: DataFrame) -> DataFrame:
    return (
        current.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("txn_date"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), sum_or_zero("amount").alias("total_amount"))
    )


def daily_fraud(current: DataFrame) -> DataFrame:
    agg = (
        current.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("txn_date"))
        .agg(*_labelled_fraud_aggs())
    )
    return _with_rate_pct(agg)


def hourly_fraud(current: DataFrame) -> DataFrame:
    agg = (
        current.filter(F.col("timestamp").isNotNull())
        .groupBy(hour_of("timestamp").alias("hour"))
        .agg(*_labelled_fraud_aggs())
    )
    return _with_rate_pct(agg)


def category_fraud(current: DataFrame) -> DataFrame:
    agg = current.filter(F.col("merchant_category").isNotNull()).groupBy("merchant_category").agg(
        *_labelled_fraud_aggs()
    )
    return _with_rate_pct(agg)


def category_summary(scored: DataFrame) -> DataFrame:
    """Amount count, total and mean with the model's flagged count and rate, in one aggregate."""
    agg = scored.filter(F.col("merchant_category").isNotNull()).groupBy("merchant_category").agg(
        F.count("amount").alias("transaction_count"),
        sum_or_zero("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        count_if(F.col("predicted_fraud") == 1).alias("flagged_count"),
        F.count("predicted_fraud").alias("_predicted"),
    )
    return agg.withColumn("flagged_rate", ratio(F.col("flagged_count"), F.col("_predicted"))).drop("_predicted")


def fraud_by_amount_bin(current: DataFrame) -> DataFrame:
    """Exactly five rows; empty bins show 0, 0 and a null rate."""
    rows = with_amount_bin(current.filter(F.col("amount").isNotNull()).select("amount", "is_fraud"))
    agg = rows.groupBy("amount_bin").agg(
        F.count("is_fraud").alias("transaction_count"),
        count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    )
    bins = current.sparkSession.range(5).select(F.col("id").cast("int").alias("amount_bin"))
    out = F.broadcast(bins).join(agg, "amount_bin", "left")
    return out.select(
        "amount_bin",
        five_bin_label("amount_bin").alias("bin_label"),
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce("fraud_count", F.lit(0)).cast("bigint").alias("fraud_count"),
        pct(F.col("fraud_count"), F.col("transaction_count")).alias("fraud_rate_pct"),
    )


def category_amount_heatmap(current: DataFrame) -> DataFrame:
    """Fraud rate for every (category, amount bin) pair of the categories present."""
    base = current.filter(F.col("amount").isNotNull()).select("amount", "merchant_category", "is_fraud")
    rows = with_amount_bin(base).filter(F.col("merchant_category").isNotNull())
    cells = rows.groupBy("merchant_category", "amount_bin").agg(F.avg("is_fraud").alias("fraud_rate"))
    categories = rows.select("merchant_category").distinct()
    bins = current.sparkSession.range(5).select(F.col("id").cast("int").alias("amount_bin"))
    grid = categories.crossJoin(F.broadcast(bins))
    return grid.join(cells, ["merchant_category", "amount_bin"], "left").select(
        "merchant_category", "amount_bin", "fraud_rate"
    )


def risk_heatmap(
    current: DataFrame,
    x: str | Column | None = None,
    y: str | Column | None = None,
    min_rows: int = 5,
) -> DataFrame:
    """Fraud rate and count per (y, x) cell with at least ``min_rows`` labelled rows."""
    x_col = hour_of("timestamp") if x is None else (F.col(x) if isinstance(x, str) else x)
    y_col = F.col("merchant_category") if y is None else (F.col(y) if isinstance(y, str) else y)
    rows = current.select(
        y_col.cast("string").alias("y_value"), x_col.cast("string").alias("x_value"), "is_fraud"
    ).filter(F.col("is_fraud").isNotNull() & F.col("x_value").isNotNull() & F.col("y_value").isNotNull())
    cells = rows.groupBy("y_value", "x_value").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.avg("is_fraud").alias("fraud_rate")
    )
    return cells.filter(F.col("transaction_count") >= min_rows)


def amount_histogram(current: DataFrame, bins: int = 50) -> DataFrame:
    rows = current.filter(F.col("amount").isNotNull()).select("amount", "is_fraud")
    bounds = F.broadcast(amount_bounds(rows))
    binned = rows.crossJoin(bounds).withColumn("bin", equal_width_bin("amount", "_lo", "_hi", bins))
    agg = binned.groupBy("is_fraud", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("transaction_count"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return agg.select(
        "is_fraud",
        "bin",
        (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * width + width).alias("bin_hi"),
        "transaction_count",
    )


def unit_bin(score: str | Column, bins: int) -> Column:
    """Bin k of [k / bins, (k + 1) / bins) over [0, 1], the last bin also holding 1."""
    s = F.col(score) if isinstance(score, str) else score
    raw = F.floor(s * bins).cast("int")
    fixed = (
        F.when(s >= (raw + 1) / F.lit(float(bins)), raw + 1)
        .when(s < raw / F.lit(float(bins)), raw - 1)
        .otherwise(raw)
    )
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))


def risk_histogram(scored: DataFrame, bins: int = 20, high_mark: float = 0.8) -> DataFrame:
    agg = (
        scored.filter(F.col("risk_score").isNotNull())
        .groupBy(unit_bin("risk_score", bins).alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            count_if(F.col("risk_score") >= high_mark).alias("high_count"),
        )
    )
    all_bins = scored.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return F.broadcast(all_bins).join(agg, "bin", "left").select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_lo"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_hi"),
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce("high_count", F.lit(0)).cast("bigint").alias("high_count"),
    )


def filter_domains(current: DataFrame) -> DataFrame:
    """Bounds and distinct values a filter panel offers, as one row."""
    bounds = current.agg(
        F.min(F.to_date("timestamp")).alias("min_date"),
        F.max(F.to_date("timestamp")).alias("max_date"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("user_id").alias("user_count"),
    )
    cats = (
        current.filter(F.col("merchant_category").isNotNull())
        .select("merchant_category")
        .distinct()
        .agg(F.array_sort(F.collect_list("merchant_category")).alias("categories"))
    )
    return bounds.crossJoin(cats).select(
        "min_date", "max_date", "min_amount", "max_amount", "categories", "user_count"
    )


def dashboard_filter(
    scored: DataFrame,
    start_date=None,
    end_date=None,
    min_amount: float | None = None,
    max_amount: float | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Rows a dashboard shows. Open bounds default to the data's own range, so
    only null timestamps and amounts are removed by them."""
    cond = F.col("timestamp").isNotNull() & F.col("amount").isNotNull()
    if start_date is not None:
        cond = cond & (F.col("timestamp") >= F.lit(str(start_date)).cast("date").cast("timestamp_ntz"))
    if end_date is not None:
        cond = cond & (F.col("timestamp") < F.date_add(F.lit(str(end_date)).cast("date"), 1).cast("timestamp_ntz"))
    if min_amount is not None:
        cond = cond & (F.col("amount") >= F.lit(float(min_amount)))
    if max_amount is not None:
        cond = cond & (F.col("amount") <= F.lit(float(max_amount)))
    if categories:
        cond = cond & F.col("merchant_category").isin(list(categories))
    return scored.filter(cond).select(*TXN_OUT, "predicted_fraud", "risk_score")


def flagged_transactions(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("predicted_fraud") == 1).select(
        "txn_id", "user_id", "amount", "merchant_category", "timestamp", "risk_score"
    )


def recent_alerts(scored: DataFrame, as_of, lookback_minutes: int = 60) -> DataFrame:
    """Flagged rows with timestamp after ``as_of - lookback`` (no upper bound)."""
    start = F.lit(str(as_of)).cast("timestamp_ntz") - F.make_dt_interval(mins=F.lit(lookback_minutes))
    return scored.filter((F.col("predicted_fraud") == 1) & (F.col("timestamp") > start)).select(
        "txn_id", "user_id", "amount", "merchant_category", "timestamp", "risk_score"
    )


def threshold_alerts(
    current: DataFrame,
    run_scores: DataFrame,
    fraud_threshold: float = 0.5,
    amount_threshold: float = 1000.0,
) -> DataFrame:
    """Alert when the run's risk score or the amount reaches its threshold.

    ``run_scores`` holds one row per txn_id with ``risk_score``; transactions it
    does not score have a null score and can only alert on amount.
    """
    rows = current.join(run_scores.select("txn_id", "risk_score"), "txn_id", "left")
    by_score = F.coalesce(F.col("risk_score") >= fraud_threshold, F.lit(False))
    by_amount = F.coalesce(F.col("amount") >= amount_threshold, F.lit(False))
    return rows.filter(by_score | by_amount).select(
        "txn_id",
        "user_id",
        "amount",
        "risk_score",
        F.when(by_score & by_amount, "score_and_amount").when(by_score, "score").otherwise("amount").alias("reason"),
    )


def rule_risk_levels(current: DataFrame) -> DataFrame:
    """Rows per rule level; all three levels reported, zeros included."""
    agg = current.agg(
        count_if(F.col("is_fraud") == 1).alias("High"),
        count_if(~F.coalesce(F.col("is_fraud") == 1, F.lit(False)) & (F.col("amount") > 500)).alias("Medium"),
        count_if(~F.coalesce(F.col("is_fraud") == 1, F.lit(False)) & ~F.coalesce(F.col("amount") > 500, F.lit(False))).alias("Low"),
    )
    return agg.unpivot([], ["High", "Medium", "Low"], "risk_level", "transaction_count")
