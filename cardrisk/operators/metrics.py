"""Evaluation of stored model runs: confusion counts, per-class report, ROC and PR curves and areas.

Curves need running sums over scores sorted in descending order. A global
``Window.orderBy`` would put every distinct score in one task, so the sort key
is cut into score ranges at approximate quantiles: each range is ordered in its
own task and offset by the totals of all higher ranges (one small table of
per-range totals, broadcast).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import count_if

SCORE_RANGES = 256


def evaluation_rows(current: DataFrame, scores: DataFrame, run_id: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled, predicted rows of each run's evaluation set.

    A run's rows (written-twice rows once) with is_test = 1, or with a null
    is_test, inner-joined to the current label. score = probability, else the
    negated isolation-forest decision value. ``keep`` names further columns: the amount or
    those of the stored scores.
    """
    runs = scores if run_id is None else scores.filter(F.col("run_id") == F.lit(run_id))
    runs = runs.dropDuplicates(["run_id", "txn_id"]).filter(
        (F.col("is_test") == 1) | F.col("is_test").isNull()
    )
    labels = current.select("txn_id", "is_fraud", "amount")
    rows = runs.join(labels, "txn_id", "inner").filter(
        F.col("is_fraud").isNotNull() & F.col("predicted_fraud").isNotNull()
    )
    return rows.select(
        "run_id",
        "txn_id",
        F.col("is_fraud").alias("label"),
        F.col("predicted_fraud").alias("predicted"),
        F.coalesce(F.col("probability"), -F.col("decision_value")).alias("score"),
        *keep,
    )


def confusion_counts(rows: DataFrame) -> DataFrame:
    """Per run: tp, fp, tn, fn."""
    y, p = F.col("label") == 1, F.col("predicted") == 1
    return rows.groupBy("run_id").agg(
        count_if(y & p).alias("tp"),
        count_if(~y & p).alias("fp"),
        count_if(~y & ~p).alias("tn"),
        count_if(y & ~p).alias("fn"),
    )


def _div0(n, d):
    """n / d with 0/0 (and anything over 0) read as 0."""
    return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion_matrix(rows: DataFrame) -> DataFrame:
    """Exactly four (actual, predicted, row_count) rows over all given rows."""
    c = confusion_counts(rows.withColumn("run_id", F.lit("all")))
    spark = rows.sparkSession
    cells = spark.createDataFrame([(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")], "actual int, predicted int, cell string")
    long = c.unpivot(["run_id"], ["tn", "fp", "fn", "tp"], "cell", "row_count")
    out = F.broadcast(cells).join(long, "cell", "left")
    return out.select("actual", "predicted", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def class_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision/recall/f1 for each class and supports."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    return counts.withColumns(
        {
            "total": total,
            "accuracy": _div0(tp + tn, total),
            "precision_1": _div0(tp, tp + fp),
            "recall_1": _div0(tp, tp + fn),
            "precision_0": _div0(tn, tn + fn),
            "recall_0": _div0(tn, tn + fp),
            "support_1": tp + fn,
            "support_0": tn + fp,
        }
    ).withColumns({"f1_1": _f1(F.col("precision_1"), F.col("recall_1")), "f1_0": _f1(F.col("precision_0"), F.col("recall_0"))})


def classification_report(rows: DataFrame) -> DataFrame:
    m = class_metrics(confusion_counts(rows.withColumn("run_id", F.lit("all"))))
    total = F.col("total")
    w0, w1 = _div0(F.col("support_0"), total), _div0(F.col("support_1"), total)

    def entry(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))

    p0, r0, f0, p1, r1, f1 = (F.col(c) for c in ("precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1"))
    entries = F.array(
        entry("0", p0, r0, f0, F.col("support_0")),
        entry("1", p1, r1, f1, F.col("support_1")),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        entry("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total),
        entry("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("accuracy"), total),
    )
    return m.select(F.explode(entries).alias("e")).select("e.*")


def _score_ranges(rows: DataFrame, ranges: int) -> list[float]:
    """Cut points of the score axis at approximate quantiles (a bounded list)."""
    probs = [i / ranges for i in range(1, ranges)]
    cut = rows.agg(F.percentile_approx("score", probs, 1000).alias("q")).first()["q"] or []
    return sorted({float(x) for x in cut if x is not None})


def cumulative_counts(rows: DataFrame, ranges: int = SCORE_RANGES) -> DataFrame:
    """Per run and distinct score (descending): pos, neg at the score, and the
    cumulative tp, fp of the rule score >= t, with the run's P and N."""
    counts = rows.filter(F.col("score").isNotNull()).groupBy("run_id", "score").agg(
        count_if(F.col("label") == 1).alias("pos"), count_if(F.col("label") == 0).alias("neg")
    )
    cuts = _score_ranges(counts, ranges)
    splits = [float("-inf")] + cuts + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_r").transform(counts)
    totals = bucketed.groupBy("run_id", "_r").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    higher = Window.partitionBy("run_id").orderBy(F.col("_r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("run_id")
    offsets = totals.select(
        "run_id",
        "_r",
        F.coalesce(F.sum("_rp").over(higher), F.lit(0)).alias("_off_p"),
        F.coalesce(F.sum("_rn").over(higher), F.lit(0)).alias("_off_n"),
        F.sum("_rp").over(whole).alias("P"),
        F.sum("_rn").over(whole).alias("N"),
    )
    within = Window.partitionBy("run_id", "_r").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = bucketed.join(F.broadcast(offsets), ["run_id", "_r"])
    return joined.select(
        "run_id",
        "score",
        "pos",
        "neg",
        (F.col("_off_p") + F.sum("pos").over(within)).alias("tp"),
        (F.col("_off_n") + F.sum("neg").over(within)).alias("fp"),
        "P",
        "N",
    )


def roc_curve(rows: DataFrame) -> DataFrame:
    """fpr and tpr of the rule score >= t for every distinct score, as shares of all
    actual negatives and positives (rows without a score included)."""
    totals = rows.agg(count_if(F.col("label") == 1).alias("P"), count_if(F.col("label") == 0).alias("N"))
    cum = cumulative_counts(rows).drop("P", "N").crossJoin(F.broadcast(totals))
    points = cum.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    start = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(points)


def curve_areas(rows: DataFrame) -> DataFrame:
    """Per run: ROC AUC (ties count half) and PR AUC (trapezoids from (0, 1))."""
    cum = cumulative_counts(rows)
    tp_prev = F.col("tp") - F.col("pos")
    fp_prev = F.col("fp") - F.col("neg")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    precision_prev = F.when(tp_prev + fp_prev == 0, F.lit(1.0)).otherwise(tp_prev / (tp_prev + fp_prev))
    recall_step = F.try_divide(F.col("pos").cast("double"), F.col("P").cast("double"))
    agg = cum.groupBy("run_id").agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("fp")) + 0.5 * F.col("pos") * F.col("neg")).alias("_wins"),
        F.sum(recall_step * (precision + precision_prev) / 2).alias("_pr"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return agg.select(
        "run_id",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_wins") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_pr")).alias("pr_auc"),
    )


def evaluate_runs(rows: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Per run: eval_rows, accuracy, precision, recall, f1 (class 1), ROC AUC, PR AUC."""
    m = class_metrics(confusion_counts(rows))
    areas = curve_areas(rows)
    out = run_ids.join(m, "run_id", "left").join(areas, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("eval_rows"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        F.coalesce("precision_1", F.lit(0.0)).alias("precision"),
        F.coalesce("recall_1", F.lit(0.0)).alias("recall"),
        F.coalesce("f1_1", F.lit(0.0)).alias("f1"),
        "roc_auc",
        "pr_auc",
    )


def compare_models(rows: DataFrame, run_ids: DataFrame) -> DataFrame:
    m = class_metrics(confusion_counts(rows))
    wide = run_ids.join(m, "run_id", "left").select(
        "run_id",
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        F.coalesce("precision_1", F.lit(0.0)).alias("precision"),
        F.coalesce("recall_1", F.lit(0.0)).alias("recall"),
        F.coalesce("f1_1", F.lit(0.0)).alias("f1"),
    )
    return wide.unpivot(["run_id"], ["accuracy", "precision", "recall", "f1"], "metric", "value")


def detection_summary(current: DataFrame, scores: DataFrame) -> DataFrame:
    """Per run: flagged share of all its rows; test accuracy and AUC for runs with a test split."""
    runs = scores.dropDuplicates(["run_id", "txn_id"])
    flagged = runs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        count_if(F.col("predicted_fraud") == 1).alias("flagged_count"),
        F.max("is_test").alias("_split"),
    )
    test = runs.filter(F.col("is_test") == 1).join(current.select("txn_id", "is_fraud"), "txn_id").filter(
        F.col("is_fraud").isNotNull() & F.col("predicted_fraud").isNotNull()
    )
    test = test.select(
        "run_id", "txn_id", F.col("is_fraud").alias("label"), F.col("predicted_fraud").alias("predicted"),
        F.col("probability").alias("score"),
    )
    acc = class_metrics(confusion_counts(test)).select("run_id", F.col("accuracy").alias("test_accuracy"))
    auc = curve_areas(test.filter(F.col("score").isNotNull())).select("run_id", F.col("roc_auc").alias("test_auc"))
    out = flagged.join(acc, "run_id", "left").join(auc, "run_id", "left")
    has_split = F.col("_split").isNotNull()
    return out.select(
        "run_id",
        "scored_rows",
        "flagged_count",
        (F.col("flagged_count") * 100.0 / F.col("scored_rows")).alias("flagged_pct"),
        F.when(has_split, F.col("test_accuracy")).alias("test_accuracy"),
        F.when(has_split, F.col("test_auc")).alias("test_auc"),
    )
