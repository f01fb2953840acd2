"""Combining stored model runs per transaction, and scaling isolation-forest decisions.

Scores are grouped once by txn_id, with one value for each member run, so each
combination is one shuffle regardless of how many runs take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.current import IFOREST_RUN, DEFAULT_RUN

DEFAULT_MEMBERS = (IFOREST_RUN, DEFAULT_RUN)


def member_values(scores: DataFrame, members, value: Column) -> DataFrame:
    """Per txn_id of the member runs ``value`` of each run, in columns m0, m1, ...

    Rows written twice are equal, so the largest value is that of either: tasks hold a
    number for each run and no rows to compare.
    """
    of_run = [F.max(F.when(F.col("run_id") == run, value)).alias(f"m{i}") for i, run in enumerate(members)]
    return scores.filter(F.col("run_id").isin(list(members))).groupBy("txn_id").agg(*of_run)


def weighted_mean(weights: list[float]) -> Column:
    """The mean of the columns m0, m1, ... without nulls; null when there is none."""
    values = [(F.col(f"m{i}"), F.lit(float(w))) for i, w in enumerate(weights)]
    total = sum((F.coalesce(w * v, F.lit(0.0)) for v, w in values), F.lit(0.0))
    return F.try_divide(total, sum((F.when(v.isNotNull(), w).otherwise(0.0) for v, w in values), F.lit(0.0)))


def ensemble_any(scores: DataFrame, members=DEFAULT_MEMBERS) -> DataFrame:
    """1 when some member flagged the row, 0 when all non-null votes are 0, null without votes."""
    rows = scores.filter(F.col("run_id").isin(list(members)))
    return rows.groupBy("txn_id").agg(F.max("predicted_fraud").cast("int").alias("any_flag"))


def ensemble_vote(scores: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted majority of the members' 0/1 decisions (>= 0.5 gives 1)."""
    weights = weights or {m: 1.0 for m in DEFAULT_MEMBERS}
    mean = weighted_mean(list(weights.values()))
    rows = member_values(scores, weights, F.col("predicted_fraud"))
    return rows.select("txn_id", F.when(mean >= 0.5, 1).when(mean.isNotNull(), 0).cast("int").alias("ensemble_prediction"))


def ensemble_probability(scores: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted mean of the members' probabilities (a decision stands in for a missing probability)."""
    weights = weights or {m: 1.0 for m in DEFAULT_MEMBERS}
    rows = member_values(scores, weights, F.coalesce("probability", F.col("predicted_fraud").cast("double")))
    return rows.select("txn_id", weighted_mean(list(weights.values())).alias("ensemble_probability"))


def anomaly_probability(run: DataFrame, value: str = "decision_value") -> DataFrame:
    """(hi - d) / (hi - lo) over the run's decision values; 0.5 for all when hi = lo."""
    bounds = F.broadcast(run.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")))
    d = F.col(value)
    prob = (
        F.when(d.isNull(), F.lit(None).cast("double"))
        .when(F.col("_hi") == F.col("_lo"), F.lit(0.5))
        .otherwise((F.col("_hi") - d) / (F.col("_hi") - F.col("_lo")))
    )
    return run.crossJoin(bounds).select("txn_id", prob.alias("anomaly_probability"))
