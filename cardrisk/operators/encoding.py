"""Ordinal text codes, standardization and approximate summaries for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NULL_TEXT = "nan"


def text_of(column: str):
    """The column as text, a null as 'nan'."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_TEXT))


def code_table(df: DataFrame, column: str, ranges: int = 256) -> DataFrame:
    """(value text, code): code = number of distinct texts sorting before it (binary order).

    The distinct texts are cut into ranges at a bounded sample of them. Each range is
    sorted on its own and starts at the size of all earlier ranges (a table with one
    row per range), so no task sees more than one range, however many texts there are.
    """
    distinct = df.select(text_of(column).alias("_text")).distinct()
    sample = [r[0] for r in distinct.orderBy(F.xxhash64("_text"), "_text").limit(16 * ranges).collect()]
    sample.sort(key=str.encode)
    cuts = F.array(*[F.lit(text) for text in sample[:: max(1, len(sample) // ranges)]]).cast("array<string>")
    ranged = distinct.withColumn("_range", F.size(F.filter(cuts, lambda cut: cut <= F.col("_text"))))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_range").orderBy("_text")
    return ranged.join(F.broadcast(offsets), "_range").select(
        F.col("_text").alias("value"), (F.col("_off") + F.row_number().over(inside) - 1).cast("int").alias("code")
    )


def label_encode(df: DataFrame, column: str = "merchant_category") -> DataFrame:
    """txn_id -> ordinal code of the column's text (null as 'nan')."""
    codes = code_table(df, column)
    rows = df.select("txn_id", text_of(column).alias("value"))
    return rows.join(codes, "value", "left").select("txn_id", "code")


def scale_columns(df: DataFrame, columns: list[str] | None = None, fit_rows: DataFrame | None = None) -> DataFrame:
    """txn_id and <column>_scaled = (x - mean) / population std learned on ``fit_rows``.

    0 where the std is 0, null where x is null.
    """
    columns = columns or ["amount"]
    fit = df if fit_rows is None else fit_rows
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_pop(c).alias(f"_s{i}")]
    stats = F.broadcast(fit.agg(*aggs))
    outs = []
    for i, c in enumerate(columns):
        x, m, s = F.col(c), F.col(f"_m{i}"), F.col(f"_s{i}")
        outs.append(
            F.when(x.isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise((x - m) / s).alias(f"{c}_scaled")
        )
    return df.crossJoin(stats).select("txn_id", *outs)


QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_amount_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact count and approximate amount percentiles (rank error about n / accuracy)."""
    agg = (
        current.filter(F.col("merchant_category").isNotNull() & F.col("amount").isNotNull())
        .groupBy("merchant_category")
        .agg(F.count("amount").alias("n_amounts"), F.percentile_approx("amount", QUANTILES, accuracy).alias("_q"))
    )
    names = ["q05", "q25", "q50", "q75", "q95"]
    return agg.select("merchant_category", "n_amounts", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_daily_users(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimates of distinct active users and users with labelled fraud."""
    return (
        current.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("txn_date"))
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users"),
            F.approx_count_distinct(F.when(F.col("is_fraud") == 1, F.col("user_id")), rsd).cast("double").alias("fraud_users"),
        )
    )
