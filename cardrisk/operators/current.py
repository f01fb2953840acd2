"""Current state of the card feed and of stored model runs.

The feed delivers some transactions more than once: exact copies, and later
versions with one field corrected. Almost every analysis runs over the current
rows: per txn_id, the row with the latest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import risk_band, risk_score_of

DEFAULT_RUN = "run_20260529_logreg"
IFOREST_RUN = "run_20260529_iforest"


def current_transactions(feed: DataFrame) -> DataFrame:
    """One row per txn_id: the version with the latest ``ingested_at``.

    Planned as one hash shuffle on txn_id and a per-partition sort; Spark turns
    the ``rn = 1`` filter into a window group limit, so copies are also trimmed
    before the shuffle. Columns that later steps do not read are pruned down to
    the scan. txn_id is near-unique, so no key is hot here.
    """
    w = Window.partitionBy("txn_id").orderBy(F.col("ingested_at").desc())
    return feed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def run_rows(scores: DataFrame, run_id: str) -> DataFrame:
    """Rows of one model run, written-twice rows counted once."""
    return scores.filter(F.col("run_id") == F.lit(run_id)).dropDuplicates(["txn_id"])


def scored_transactions(current: DataFrame, scores: DataFrame, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Current rows inner-joined to one run's scores, with ``risk_score``.

    ``risk_score`` is the run's probability, else its 0/1 decision, else 0.
    Both sides are already hash-partitioned on txn_id, so the join adds no
    further shuffle.
    """
    run = run_rows(scores, run_id).select(
        "txn_id", "predicted_fraud", "probability", "decision_value", "is_test"
    )
    return current.join(run, "txn_id", "inner").withColumn(
        "risk_score", risk_score_of("probability", "predicted_fraud")
    )


def attach_scores(current: DataFrame, scores: DataFrame, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Prediction, risk score and risk band of one run for each current row it scored."""
    return scored_transactions(current, scores, run_id).select(
        "txn_id", "predicted_fraud", "risk_score", risk_band("risk_score").alias("risk_category")
    )


def date_range_filter(df: DataFrame, start_date=None, end_date=None, ts: str = "timestamp") -> DataFrame:
    """Keep rows whose timestamp's calendar date is in [start_date, end_date].

    Written as a comparison on the raw timestamp so it can reach the scan.
    With both ends open every row is kept, null timestamps included.
    """
    if start_date is None and end_date is None:
        return df
    cond = F.col(ts).isNotNull()
    if start_date is not None:
        cond = cond & (F.col(ts) >= F.lit(str(start_date)).cast("date").cast("timestamp_ntz"))
    if end_date is not None:
        end_excl = F.date_add(F.lit(str(end_date)).cast("date"), 1).cast("timestamp_ntz")
        cond = cond & (F.col(ts) < end_excl)
    return df.filter(cond)
