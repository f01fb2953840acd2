"""Risk views: score bands, per-user profiles, rankings, search and sampling.

Per-user aggregates rely on map-side partial aggregation, so a card holder with
a large share of all rows still reaches the reducer as one partial row per
input partition. Rankings use ``orderBy(...).limit(n)``, which Spark runs as a
per-partition top-n followed by a merge of at most ``n`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import (
    count_if,
    day_name_of,
    equal_width_bin,
    hour_of,
    pct,
    risk_band,
    sum_or_zero,
    weekday_of,
)


def risk_overview(scored: DataFrame) -> DataFrame:
    flagged = F.col("predicted_fraud") == 1
    agg = scored.agg(
        F.avg("risk_score").alias("avg_risk_score"),
        count_if(flagged).alias("flagged_count"),
        F.count(F.lit(1)).alias("_rows"),
        F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0.0)).alias("flagged_amount"),
        F.count_distinct(F.when(flagged, F.col("user_id"))).alias("flagged_users"),
    )
    return agg.select(
        "avg_risk_score",
        "flagged_count",
        pct(F.col("flagged_count"), F.col("_rows")).alias("flagged_pct"),
        "flagged_amount",
        "flagged_users",
    )


def risk_distribution(scored: DataFrame) -> DataFrame:
    return scored.groupBy(risk_band("risk_score").alias("risk_category")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )


def risk_by_category(scored: DataFrame) -> DataFrame:
    return (
        scored.filter(F.col("merchant_category").isNotNull())
        .groupBy("merchant_category")
        .agg(F.avg("risk_score").alias("avg_risk_score"), F.count(F.lit(1)).alias("transaction_count"))
    )


def risk_by_hour(scored: DataFrame) -> DataFrame:
    return (
        scored.filter(F.col("timestamp").isNotNull())
        .groupBy(hour_of("timestamp").alias("hour"))
        .agg(F.avg("risk_score").alias("avg_risk_score"), F.count(F.lit(1)).alias("transaction_count"))
    )


def risk_by_weekday(scored: DataFrame) -> DataFrame:
    return (
        scored.filter(F.col("timestamp").isNotNull())
        .groupBy(weekday_of("timestamp").alias("day_of_week"), day_name_of("timestamp").alias("day_name"))
        .agg(F.avg("risk_score").alias("avg_risk_score"), F.count(F.lit(1)).alias("transaction_count"))
    )


def user_risk_profiles(scored: DataFrame) -> DataFrame:
    profiles = (
        scored.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.avg("risk_score").alias("avg_risk"),
            F.max("risk_score").alias("max_risk"),
            F.count(F.lit(1)).alias("transaction_count"),
            sum_or_zero("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            F.max("amount").alias("max_amount"),
            count_if(F.col("predicted_fraud") == 1).alias("fraud_count"),
        )
    )
    return profiles.withColumn("risk_level", risk_band("avg_risk"))


def user_risk_distribution(scored: DataFrame) -> DataFrame:
    per_user = (
        scored.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.avg("risk_score").alias("avg_risk"))
    )
    return per_user.groupBy(risk_band("avg_risk").alias("risk_level")).agg(F.count(F.lit(1)).alias("user_count"))


def ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with ``rank`` 1..n.

    ``order`` must end in a unique key. The limit runs as a distributed top-n;
    the ranking window then sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_risky_users(scored: DataFrame, n: int = 20) -> DataFrame:
    profiles = user_risk_profiles(scored)
    top = ranked_top(profiles, [F.col("avg_risk").desc(), F.col("user_id").asc()], n)
    return top.select(
        "rank",
        "user_id",
        "avg_risk",
        "max_risk",
        "transaction_count",
        "total_amount",
        "avg_amount",
        "max_amount",
        "fraud_count",
        "risk_level",
    )


def search_users(scored: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose user_id contains a case-insensitive match of ``pattern`` (Java regex)."""
    rows = scored
    if pattern:
        rows = rows.filter(F.col("user_id").rlike("(?i)" + pattern))
    return rows.select("txn_id", "user_id", "amount", "timestamp", "risk_score")


SORT_KEYS = ("risk_score", "amount", "timestamp")


def top_transactions(
    scored: DataFrame,
    pattern: str | None = None,
    min_risk: float = 0.0,
    sort_by: str = "risk_score",
    n: int = 50,
) -> DataFrame:
    if sort_by not in SORT_KEYS:
        raise ValueError(f"sort_by must be one of {SORT_KEYS}, got {sort_by!r}")
    rows = scored
    if pattern:
        rows = rows.filter(F.col("user_id").rlike("(?i)" + pattern))
    rows = rows.filter(F.col("risk_score") >= F.lit(float(min_risk)))
    top = ranked_top(rows, [F.col(sort_by).desc_nulls_last(), F.col("txn_id").asc()], n)
    return top.select(
        "rank", "txn_id", "user_id", "amount", "timestamp", "merchant_category", "risk_score", "predicted_fraud"
    )


def sample_amount_risk(scored: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, fixed by ``seed``.

    Rows are ranked by a seeded hash of txn_id, so the sample does not depend on
    partitioning, and the top-n runs distributed.
    """
    key = F.xxhash64(F.lit(seed), F.col("txn_id"))
    return scored.orderBy(key, F.col("txn_id")).limit(n).select("txn_id", "amount", "risk_score")


def user_features(current: DataFrame) -> DataFrame:
    """Per user behaviour aggregates."""
    micros_per_day = 86_400_000_000
    agg = (
        current.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("amount").alias("transaction_count"),
            sum_or_zero("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            F.stddev_samp("amount").alias("_std"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.count_distinct("merchant_category").alias("unique_merchants"),
            F.min("timestamp").alias("_first"),
            F.max("timestamp").alias("_last"),
        )
    )
    span = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last"))
    days = F.floor(span / F.lit(micros_per_day)).cast("int")
    return agg.select(
        "user_id",
        "transaction_count",
        "total_amount",
        "avg_amount",
        F.when(F.col("transaction_count") == 1, F.lit(0.0)).otherwise(F.col("_std")).alias("amount_std"),
        "min_amount",
        "max_amount",
        "unique_merchants",
        days.alias("activity_days"),
        (F.col("max_amount") - F.col("min_amount")).alias("amount_range"),
        (F.col("transaction_count") / (days + 1)).alias("avg_transactions_per_day"),
    )


def user_fraud_stats(current: DataFrame) -> DataFrame:
    return (
        current.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("amount").alias("transaction_count"),
            sum_or_zero("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            F.stddev_samp("amount").alias("amount_std"),
            count_if(F.col("is_fraud") == 1).alias("fraud_count"),
            F.avg("is_fraud").alias("fraud_rate"),
        )
    )


def user_activity_histogram(current: DataFrame, bins: int = 20) -> DataFrame:
    per_user = current.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("amount").alias("c"))
    bounds = per_user.agg(F.min("c").alias("_lo"), F.max("c").alias("_hi"))
    binned = per_user.crossJoin(F.broadcast(bounds)).withColumn("bin", equal_width_bin("c", "_lo", "_hi", bins))
    agg = binned.groupBy("bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("user_count"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return agg.select(
        "bin",
        (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * width + width).alias("bin_hi"),
        "user_count",
    )


def top_users(current: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` users by transaction count and by labelled fraud count."""
    per_user = (
        current.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("amount").alias("transaction_count"), count_if(F.col("is_fraud") == 1).alias("fraud_count"))
    )
    parts = []
    for metric in ("transaction_count", "fraud_count"):
        top = ranked_top(per_user, [F.col(metric).desc(), F.col("user_id").asc()], n)
        parts.append(top.select(F.lit(metric).alias("metric"), "rank", "user_id", F.col(metric).alias("value")))
    return parts[0].unionByName(parts[1])


def user_drilldown(current: DataFrame, user_id: str) -> tuple[DataFrame, DataFrame]:
    """One user's summary (no row when the user has none) and their fraud rows."""
    rows = current.filter(F.col("user_id") == F.lit(user_id))
    summary = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        sum_or_zero("amount").alias("total_amount"),
        count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    )
    summary = summary.withColumn("fraud_rate_pct", pct(F.col("fraud_count"), F.col("transaction_count")))
    return summary, rows.filter(F.col("is_fraud") == 1)


def preview(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest txn_id (a stable table order)."""
    if n not in (5, 10, 20, 50):
        raise ValueError("n must be one of 5, 10, 20 or 50")
    return current.orderBy("txn_id").limit(n)


def find_transaction(current: DataFrame, text: str) -> DataFrame:
    """The first row whose id contains ``text`` (literal, any case), with advice."""
    if not text:
        return current.limit(0).select(
            "txn_id", "user_id", "amount", "is_fraud", F.lit(None).cast("string").alias("advice")
        )
    hit = current.filter(F.lower(F.col("txn_id").cast("string")).contains(text.lower()))
    first = hit.orderBy("txn_id").limit(1)
    return first.select(
        "txn_id",
        "user_id",
        "amount",
        "is_fraud",
        F.when(F.col("is_fraud") == 1, "block").otherwise("approve").alias("advice"),
    )


def select_scored(rows: DataFrame, risk_levels: list[str] | None = None, min_amount: float | None = None, user_id: str | None = None) -> DataFrame:
    """Scored rows with an amount, of the given risk bands, from an amount on, and of one user; adds risk_category."""
    chosen = rows.withColumn("risk_category", risk_band("risk_score")).filter("amount IS NOT NULL")
    if risk_levels:
        chosen = chosen.filter(F.col("risk_category").isin(list(risk_levels)))
    if min_amount is not None:
        chosen = chosen.filter(F.col("amount") >= F.lit(float(min_amount)))
    return chosen if user_id is None else chosen.filter(F.col("user_id") == F.lit(user_id))
