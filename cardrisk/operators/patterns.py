"""Patterns of stolen cards: bursts of small tests by one user, and shops that victims have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.features import MICROS_PER_MINUTE, timed_velocity


def burst_counts(rows: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """(user_id, burst_count): unbroken runs of rows with ``fast`` set, in each user's order of ``us``.

    A run starts at a fast row that follows none. Rows are put in order within buckets
    of time. Each bucket then tells how many runs start inside it and how it begins and
    ends, and a run that goes on into the next bucket is counted once. So a user's rows
    never meet in one task, only the summaries of their buckets. Rows at the same
    instant have the same value.
    """
    placed = rows.withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_minutes * MICROS_PER_MINUTE)))
    inside = Window.partitionBy("user_id", "bucket").orderBy("us")
    buckets = (
        placed.withColumn("before", F.lag("fast").over(inside))
        .groupBy("user_id", "bucket")
        .agg(
            F.count_if(F.col("fast") & ~F.col("before")).alias("starts"),
            F.min_by("fast", "us").alias("opens"),
            F.max_by("fast", "us").alias("ends"),
        )
    )
    before = F.lag("ends", 1, False).over(Window.partitionBy("user_id").orderBy("bucket"))
    return (
        buckets.withColumn("new", F.when(F.col("opens") & ~before, 1).otherwise(0))
        .groupBy("user_id")
        .agg(F.sum(F.col("starts") + F.col("new")).alias("burst_count"))
    )


def user_velocity_profile(current: DataFrame, window_minutes: int = 60, burst_threshold: int = 2) -> DataFrame:
    """Per user the distribution of transactions in the window before each one, and the bursts above a threshold.

    Velocities are counted first, so percentiles need a user's distinct values only.
    """
    known = current.filter("user_id IS NOT NULL AND timestamp IS NOT NULL")
    rows = timed_velocity(known, window_minutes).select("user_id", F.col("_us").alias("us"), F.col("transaction_velocity").alias("v"))
    counts = rows.groupBy("user_id", "v").agg(F.count("*").alias("n"))
    profile = counts.groupBy("user_id").agg(
        F.sum("n").alias("transaction_count"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean_velocity"),
        F.percentile("v", 0.5, F.col("n")).alias("median_velocity"),
        F.percentile("v", 0.95, F.col("n")).alias("p95_velocity"),
        F.max("v").alias("max_velocity"),
        F.coalesce(F.sum(F.when(F.col("v") > burst_threshold, F.col("n"))), F.lit(0)).alias("burst_transactions"),
    )
    bursts = burst_counts(rows.withColumn("fast", F.col("v") > burst_threshold))
    return profile.join(bursts, "user_id").withColumn("has_burst", F.when(F.col("burst_count") > 0, 1).otherwise(0))


def compromised_merchants(current: DataFrame, lookback_days: int = 30, min_users: int = 5) -> DataFrame:
    """Merchants with at least ``min_users`` visitors, and how many of them had their first fraud soon after a visit.

    Visits are reduced to one row for each merchant and user before users are counted,
    so a merchant or a user with very many visits is spread over all tasks.
    """
    rows = current.select("user_id", "merchant_name", "timestamp", "is_fraud").filter("user_id IS NOT NULL AND timestamp IS NOT NULL")
    first = rows.filter("is_fraud = 1").groupBy("user_id").agg(F.min("timestamp").alias("first_fraud"))
    since = F.col("first_fraud") - F.make_dt_interval(days=F.lit(lookback_days))
    exposed = F.coalesce((F.col("timestamp") >= since) & (F.col("timestamp") < F.col("first_fraud")), F.lit(False))
    visitors = (
        rows.filter("merchant_name IS NOT NULL")
        .join(first, "user_id", "left")
        .groupBy("merchant_name", "user_id")
        .agg(F.max(exposed).alias("exposed"))
    )
    shops = visitors.groupBy("merchant_name").agg(F.count("*").alias("user_count"), F.count_if("exposed").alias("exposed_users"))
    return shops.filter(F.col("user_count") >= min_users).withColumn(
        "exposed_share", F.col("exposed_users") / F.col("user_count")
    )
