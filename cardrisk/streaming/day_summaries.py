"""Small summaries of each day, from which any range of dates is answered without the feed.

A summary holds mergeable sketches: of the amounts, for percentiles, and of the users
and the users with fraud, for distinct counts. When rows arrive or are corrected, only
the days they touch are summarised again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources import tables
from cardrisk.streaming import state
from cardrisk.streaming.feed import follow_feed

#: Size of the sketches: ranks are then off by about 0.2% of the rows, distinct counts by about 1%.
AMOUNT_K, USERS_LOG_K = 1600, 14
SUMMARY = "txn_date date, amount_count bigint, amounts binary, users binary, fraud_users binary"


def _summaries(rows: DataFrame) -> DataFrame:
    """One summary per txn_date of ``rows``."""
    user = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return rows.groupBy("txn_date").agg(
        F.count("amount").alias("amount_count"),
        F.kll_sketch_agg_double("amount", AMOUNT_K).alias("amounts"),
        F.hll_sketch_agg(user, USERS_LOG_K).alias("users"),
        F.hll_sketch_agg(F.when(F.col("is_fraud") == 1, user), USERS_LOG_K).alias("fraud_users"),
    )


def day_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary of each day with current transactions, brought up to date with the feed first."""
    root = follow_feed(spark, base_dir)
    path, schema = f"{root}/day_summaries", f"{SUMMARY}, batch bigint"
    done = state.read_or_empty(spark, path, schema).agg(F.max("batch")).first()[0]
    last = state.last_batch(spark, root)
    if last is not None and (done is None or done < last):
        dates = F.array(F.to_date("before.timestamp"), F.to_date("after.timestamp"))
        touched = state.changes_since(spark, root, done).select(F.explode(dates).alias("txn_date")).filter("txn_date IS NOT NULL").distinct()
        rows = state.read_state(spark, root).withColumn("txn_date", F.to_date("timestamp")).join(touched, "txn_date", "left_semi")
        # A day that lost its last row gets an empty summary, which replaces the old one.
        touched.join(_summaries(rows), "txn_date", "left").write.mode("overwrite").parquet(f"{path}/batch={last}")
    names = [c for c in state.read_or_empty(spark, path, schema).columns if c not in ("txn_date", "batch")]
    newest = F.max_by(F.struct(*names), "batch").alias("summary")
    days = state.read_or_empty(spark, path, schema).groupBy("txn_date").agg(newest)
    return days.select("txn_date", "summary.*").filter("users IS NOT NULL")


def range_profiles(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Amount quartiles and distinct users for each request_id of ``ranges``; a null end_date is open."""
    bounds = days.agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
    begin, end = F.greatest("start_date", "first"), F.least("end_date", "last")
    asked = ranges.crossJoin(F.broadcast(bounds)).filter(begin <= end).select("request_id", F.explode(F.sequence(begin, end)).alias("txn_date"))
    merged = asked.join(days, "txn_date").groupBy("request_id").agg(
        F.sum("amount_count").alias("amount_count"),
        F.kll_merge_agg_double("amounts").alias("amounts"),
        F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("fraud_users").alias("fraud_users"),
    )
    quantile = lambda q: F.when(F.col("amount_count") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q)))
    number = lambda value: F.coalesce(value, F.lit(0)).cast("bigint")
    return ranges.select("request_id").join(merged, "request_id", "left").select(
        "request_id",
        number(F.col("amount_count")).alias("amount_count"),
        *[quantile(q / 100).alias(f"q{q}") for q in (25, 50, 75)],
        number(F.hll_sketch_estimate("users")).alias("user_count"),
        number(F.hll_sketch_estimate("fraud_users")).alias("fraud_user_count"),
    )


def date_range_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount quartiles and distinct users for the date range of every report request."""
    requests = tables.report_requests(spark, base_dir).dropDuplicates(["request_id"])
    return range_profiles(day_summaries(spark, base_dir), requests.select("request_id", "start_date", "end_date"))
