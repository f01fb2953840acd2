"""What tells a team when to trust figures, move an alert threshold or train a model anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import amount_category, count_if

#: Columns whose values are compared over time; amounts by their class.
WATCHED = ["amount", "merchant_category", "card_type", "location"]


def threshold_tradeoff(scored: DataFrame) -> DataFrame:
    """For thresholds 0.00 to 1.00: rows flagged, frauds and fraud money caught and missed, and false alarms.

    ``scored`` has amount, label and risk_score. Rows are counted once for the highest
    threshold they reach; sums over these 102 groups give every threshold's figures.
    """
    score = F.col("risk_score")
    near = F.floor(score * 100)
    # The product may be off by one step; the thresholds themselves are exact quotients.
    reached = F.when((near + 1) / 100.0 <= score, near + 1).when(near / 100.0 > score, near - 1).otherwise(near)
    fraud = F.col("label") == 1
    groups = scored.groupBy(F.least(F.greatest(reached, F.lit(-1)), F.lit(100)).alias("step")).agg(
        F.count("*").alias("n"), count_if(fraud).alias("frauds"), F.sum(F.when(fraud, F.col("amount"))).alias("money")
    )
    steps = scored.sparkSession.range(-1, 101).withColumnRenamed("id", "step").join(groups, "step", "left")
    reaching = Window.orderBy("step").rowsBetween(0, Window.unboundedFollowing)
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, rows: F.coalesce(F.sum(column).over(rows), F.lit(0))
    figures = steps.select(
        "step",
        total("n", reaching).alias("flagged_count"),
        total("frauds", reaching).alias("caught_frauds"),
        total("frauds", below).alias("missed"),
        total("money", reaching).cast("double").alias("caught_amount"),
        total("money", below).cast("double").alias("missed_amount"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    caught = F.col("caught_frauds")
    return figures.filter("step >= 0").select(
        (F.col("step") / 100.0).alias("threshold"),
        "flagged_count",
        "caught_frauds",
        (F.col("flagged_count") - caught).alias("false_alarms"),
        share(caught, F.col("flagged_count")).alias("precision"),
        share(caught, caught + F.col("missed")).alias("recall"),
        "caught_amount",
        "missed_amount",
    )


def feature_drift(current: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model run, feature and week: how far the week's new rows lie from those before the training.

    ``drift`` is half the summed difference of the shares of all values. The rows are
    counted once for all runs: by value, week and the trainings that had taken place.
    """
    cuts = runs.agg(F.sort_array(F.collect_set("trained_at")).alias("cuts"))
    value_of = lambda name: amount_category(name) if name == "amount" else F.col(name)
    values = F.array(*[F.struct(F.lit(name).alias("feature"), value_of(name).alias("value")) for name in WATCHED])
    rows = current.filter("timestamp IS NOT NULL").crossJoin(F.broadcast(cuts)).select(
        F.date_trunc("week", "timestamp").cast("date").alias("week_start"),
        F.size(F.filter("cuts", lambda cut: cut <= F.col("timestamp"))).alias("trainings"),
        F.inline(values),
    )
    # A null is a value like any other, told from all texts by their leading sign.
    value = F.coalesce(F.concat(F.lit("="), "value"), F.lit("")).alias("value")
    counts = rows.groupBy("feature", value, "week_start", "trainings").agg(F.count("*").alias("n"))
    names = F.coalesce("feature_names", F.array(*map(F.lit, WATCHED)))
    watched = runs.crossJoin(F.broadcast(cuts)).select(
        "run_id", F.array_position("cuts", F.col("trained_at")).alias("place"), F.explode(F.array_distinct(names)).alias("feature")
    )
    placed = counts.join(F.broadcast(watched), "feature")
    keys = ["run_id", "feature"]
    old = placed.filter("trainings < place").groupBy(*keys, "value").agg(F.sum("n").alias("old_n"))
    new = placed.filter("trainings >= place").groupBy(*keys, "value", "week_start").agg(F.sum("n").alias("new_n"))
    old_rows = old.groupBy(*keys).agg(F.sum("old_n").alias("old_rows"))
    new_rows = new.groupBy(*keys, "week_start").agg(F.sum("new_n").alias("new_rows"))
    before = F.coalesce("old_n", F.lit(0)) / F.col("old_rows")
    # Values that a week lacks differ by their whole old share: by 1 in all, less the old shares of the values it has.
    change = F.sum(F.abs(F.col("new_n") / F.col("new_rows") - before) - before)
    return (
        new.join(old, [*keys, "value"], "left")
        .join(new_rows, [*keys, "week_start"])
        .join(old_rows, keys, "left")
        .groupBy(*keys, "week_start", "new_rows")
        .agg(F.greatest((change + 1) / 2, F.when(change.isNotNull(), 0.0)).alias("drift"))
        .select(*keys, "week_start", "new_rows", "drift")
    )


def restated_fraud_figures(versions: DataFrame) -> DataFrame:
    """Each day's fraud figures at the end of every date on which one of its rows came or was replaced.

    ``versions`` has each version of each transaction, with ``until``: when the next one
    arrived. A version adds to its day on arrival and is taken back when it is replaced.
    """
    dated = versions.filter("timestamp IS NOT NULL").withColumn("txn_date", F.to_date("timestamp"))
    columns = ["txn_date", "is_fraud", "amount"]
    came = dated.select(*columns, F.to_date("ingested_at").alias("as_of_date"), F.lit(1).alias("sign"))
    went = dated.filter("until IS NOT NULL").select(*columns, F.to_date("until").alias("as_of_date"), F.lit(-1).alias("sign"))
    fraud, sign = F.col("is_fraud") == 1, F.col("sign")
    signs = lambda condition: F.sum(F.when(condition, sign).otherwise(0))
    changes = came.unionByName(went).groupBy("txn_date", "as_of_date").agg(
        F.sum("sign").alias("transaction_count"),
        signs(F.col("is_fraud").isNotNull()).alias("labelled_count"),
        signs(fraud).alias("fraud_count"),
        signs(fraud & F.col("amount").isNotNull()).alias("amounts"),
        F.coalesce(F.sum(F.when(fraud, sign * F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    so_far = Window.partitionBy("txn_date").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.sum(name).over(so_far)
    return changes.select(
        "txn_date",
        "as_of_date",
        *[total(name).alias(name) for name in ("transaction_count", "labelled_count", "fraud_count")],
        # What is left of sums that cancel out is only rounding.
        F.when(total("amounts") == 0, 0.0).otherwise(total("fraud_amount")).alias("fraud_amount"),
    )
