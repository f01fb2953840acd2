"""Report aggregations: executive figures, descriptions, correlations, daily and hourly statistics.

Quartiles are exact, with linear interpolation between order statistics. Those of
amounts are picked from sorted ranges of values, so no task holds all of them;
``exact=False`` switches to ``percentile_approx``. Daily figures have one value a
day and use ``percentile``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import count_if, hour_of, pct, ratio, sum_or_zero, weekday_of
from cardrisk.operators.quantiles import exact_percentiles

DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "q25", "median", "q75", "max"]


def _quartiles(c: Column, exact: bool) -> Column:
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if exact:
        return F.percentile(c, probs)
    return F.percentile_approx(c, probs, 10000)


def describe_aggs(c: str | Column, exact: bool = True) -> list[Column]:
    """count, mean, sample std, min, max and quartiles of the non-null values of ``c``."""
    x = F.col(c) if isinstance(c, str) else c
    return [*_moments(x), _quartiles(x, exact).alias("_q")]


def _moments(x: Column) -> list[Column]:
    return [
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).cast("double").alias("min"),
        F.max(x).cast("double").alias("max"),
    ]


def _finish_describe(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
    )


def describe_amount(current: DataFrame, exact: bool = True) -> DataFrame:
    return _describe_amounts(current, [], exact)


def describe_amount_by_fraud(scored: DataFrame, exact: bool = True) -> DataFrame:
    rows = scored.filter(F.col("predicted_fraud").isNotNull() & F.col("amount").isNotNull())
    return _describe_amounts(rows, ["predicted_fraud"], exact)


def _describe_amounts(rows: DataFrame, keys: list[str], exact: bool) -> DataFrame:
    if not exact:
        return _finish_describe(rows.groupBy(*keys).agg(*describe_aggs("amount", exact)), keys)
    moments = rows.groupBy(*keys).agg(*_moments(F.col("amount")))
    quartiles = exact_percentiles(rows, "amount", [0.25, 0.5, 0.75], keys).withColumnRenamed("percentiles", "_q")
    return _finish_describe(moments.join(quartiles, keys) if keys else moments.crossJoin(quartiles), keys)


def executive_summary(current: DataFrame) -> DataFrame:
    fraud = F.col("is_fraud") == 1
    agg = current.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").alias("total_volume"),
        count_if(fraud).alias("fraud_count"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
        F.avg(F.when(fraud, F.col("amount"))).alias("avg_fraud_amount"),
        F.avg(F.when(F.col("is_fraud") == 0, F.col("amount"))).alias("avg_normal_amount"),
    )
    return agg.select(
        "total_transactions",
        "total_volume",
        "fraud_count",
        "fraud_amount",
        pct(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate_pct"),
        "avg_fraud_amount",
        "avg_normal_amount",
        F.when(
            F.col("avg_fraud_amount") > F.col("avg_normal_amount"),
            F.try_divide(F.col("avg_fraud_amount"), F.col("avg_normal_amount")),
        ).alias("amount_ratio"),
        F.when(F.col("total_volume") != 0, pct(F.col("fraud_amount"), F.col("total_volume"))).alias(
            "fraud_volume_share_pct"
        ),
    )


def peak_risk(current: DataFrame) -> DataFrame:
    """Category and hour with the highest labelled fraud rate; ties to the smallest key."""
    parts = []
    for dimension, key in (("merchant_category", F.col("merchant_category")), ("hour", hour_of("timestamp"))):
        rates = (
            current.filter(key.isNotNull())
            .groupBy(key.alias("_key"))
            .agg(F.avg("is_fraud").alias("_rate"))
            .filter(F.col("_rate").isNotNull())
        )
        best = rates.orderBy(F.col("_rate").desc(), F.col("_key").asc()).limit(1)
        parts.append(
            best.select(
                F.lit(dimension).alias("dimension"),
                F.col("_key").cast("string").alias("peak_value"),
                (F.col("_rate") * 100.0).alias("fraud_rate_pct"),
            )
        )
    return parts[0].unionByName(parts[1])


CORRELATION_COLUMNS = ["amount", "is_fraud", "hour", "day_of_week", "month"]


def correlation_matrix(current: DataFrame) -> DataFrame:
    """Pearson correlation for every ordered pair of the numeric columns, nulls dropped per pair.

    One aggregate computes the co-moments of all pairs; a constant column or
    fewer than two rows gives null instead of a division error.
    """
    rows = current.select(
        F.col("amount").cast("double").alias("amount"),
        F.col("is_fraud").cast("double").alias("is_fraud"),
        hour_of("timestamp").cast("double").alias("hour"),
        weekday_of("timestamp").cast("double").alias("day_of_week"),
        F.month("timestamp").cast("double").alias("month"),
    )
    cols = CORRELATION_COLUMNS
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            sxy = F.regr_sxy(F.col(b), F.col(a))
            sxx = F.regr_sxx(F.col(b), F.col(a))
            syy = F.regr_syy(F.col(b), F.col(a))
            n = F.regr_count(F.col(b), F.col(a))
            if a == b:
                value = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
            else:
                value = F.when((n >= 2) & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))
            aggs.append(value.alias(f"{a}|{b}"))
    wide = rows.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}|{b}" if i <= j else f"{b}|{a}"
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"`{key}`").alias("corr")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.col_a", "e.col_b", "e.corr")


def daily_stats(current: DataFrame) -> DataFrame:
    agg = (
        current.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("txn_date"))
        .agg(
            F.count("amount").alias("transaction_count"),
            sum_or_zero("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        )
    )
    return agg.withColumn("fraud_rate", ratio(F.col("fraud_count"), F.col("transaction_count")))


DAILY_MEASURES = ["transaction_count", "total_amount", "avg_amount", "fraud_count", "fraud_rate"]


def describe_daily_stats(current: DataFrame, exact: bool = True) -> DataFrame:
    """Describe each daily measure over the days where it is non-null."""
    daily = daily_stats(current).select(*[F.col(m).cast("double").alias(m) for m in DAILY_MEASURES])
    long = daily.unpivot([], DAILY_MEASURES, "metric", "value").filter(F.col("value").isNotNull())
    agg = long.groupBy("metric").agg(*describe_aggs("value", exact))
    return _finish_describe(agg, ["metric"])


def hourly_stats(current: DataFrame) -> DataFrame:
    return (
        current.filter(F.col("timestamp").isNotNull())
        .groupBy(hour_of("timestamp").alias("hour"))
        .agg(
            F.count("amount").alias("transaction_count"),
            F.avg("amount").alias("avg_amount"),
            F.avg("is_fraud").alias("fraud_rate"),
        )
    )


SUMMARY_FIELDS = [
    "report_type",
    "generated_at",
    "total_transactions",
    "date_range",
    "fraud_detected",
    "fraud_rate",
    "total_amount",
    "average_amount",
]


def report_summary(current: DataFrame, report_type: str, generated_at) -> DataFrame:
    """The one-row summary heading every exported report."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    agg = current.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        count_if(F.col("is_fraud") == 1).alias("fraud_detected"),
        sum_or_zero("amount").alias("total_amount"),
        F.avg("amount").alias("average_amount"),
    )
    return agg.select(
        F.lit(report_type).alias("report_type"),
        F.lit(str(generated_at)).cast("timestamp_ntz").alias("generated_at"),
        "total_transactions",
        F.concat(F.date_format("_first", fmt), F.lit(" to "), F.date_format("_last", fmt)).alias("date_range"),
        "fraud_detected",
        ratio(F.col("fraud_detected"), F.col("total_transactions")).alias("fraud_rate"),
        "total_amount",
        "average_amount",
    )
