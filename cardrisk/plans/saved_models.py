"""Jobs that use the saved fraud models without training them again."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.models.prepare import FEATURE_NAMES, TEXT_FEATURES
from cardrisk.models.supervised import predict_probability
from cardrisk.operators.uploads import type_uploads
from cardrisk.plans.inputs import current
from cardrisk.plans.model_jobs import SavedModels, train_and_score
from cardrisk.session import job_path
from cardrisk.sinks.tables import write_table
from cardrisk.sources import tables


def saved_or_trained(spark: SparkSession, base_dir: str, root: str | None = None) -> SavedModels:
    """The models that ``train_and_score`` saved; it runs first when there are none."""
    root = root or job_path(spark, base_dir, "models", "train_and_score")
    try:
        return SavedModels.load(spark, root)
    except FileNotFoundError:
        train_and_score(spark, base_dir, out=root)
        return SavedModels.load(spark, root)


def explained_alerts(rows: DataFrame, model: PipelineModel, min_probability: float) -> DataFrame:
    """For each row of at least ``min_probability`` and each feature, what the feature adds to the log odds of fraud."""
    scored = model.transform(rows.filter("amount IS NOT NULL")).withColumn("p", vector_to_array("probability")[1])
    weights = F.array(*[F.lit(float(w)) for w in model.stages[-1].coefficients])
    added = F.zip_with(vector_to_array("features"), weights, lambda value, weight: value * weight)
    names = F.array(*map(F.lit, FEATURE_NAMES))
    # Sorted by falling contribution, then by name.
    parts = F.zip_with(added, names, lambda c, name: F.struct((-c).alias("order"), name.alias("feature"), c.alias("contribution")))
    alerts = scored.filter(F.col("p") >= min_probability).select("txn_id", "p", F.posexplode(F.array_sort(parts)).alias("at", "part"))
    return alerts.select(
        "txn_id", "part.feature", (F.col("at") + 1).cast("int").alias("rank"), "part.contribution", F.col("p").alias("probability")
    )


def explain_alerts(spark: SparkSession, base_dir: str, min_probability: float = 0.5, model_root: str | None = None) -> DataFrame:
    """Why each high-risk transaction is one: its features by what they add to the fraud score."""
    return explained_alerts(current(spark, base_dir), saved_or_trained(spark, base_dir, model_root).lr, min_probability)


def unseen_as_missing(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` without the texts that ``model`` has no code for, so that they count as missing ones."""
    texts, indexer = model.stages[:2]
    coded = indexer.transform(texts.transform(rows))
    known = {c: F.when(F.col(f"_{c}_code") < len(labels), F.col(c)) for c, labels in zip(TEXT_FEATURES, indexer.labelsArray)}
    return coded.withColumns(known).select(*rows.columns)


def screened(lines: DataFrame, models: SavedModels) -> DataFrame:
    """Typed upload lines with the fraud score and the decision of the saved models; null without an amount."""
    own = ["upload_id", "line_no", "user_id", "amount"]
    # The line travels beside the features, whose texts each model sees in its own way.
    whole = lines.select(F.struct(*own, *TEXT_FEATURES).alias("line"), *FEATURE_NAMES)
    scored = predict_probability(models.lr, unseen_as_missing(whole, models.lr), keep=["line"])
    scored = scored.select("line.*", F.col("probability").alias("risk_score"), F.col("predicted_fraud").alias("likely"))
    encoded = models.encoder.transform(unseen_as_missing(scored, models.encoder))
    flagged = models.forest.score(encoded, keep=[*own, "risk_score", "likely"])
    both = flagged.select(*own, "risk_score", F.greatest("predicted_fraud", "likely").cast("int").alias("predicted_fraud"))
    without = lines.filter("amount IS NULL").select(*own)
    return both.unionByName(without, allowMissingColumns=True)


def screen_uploads(spark: SparkSession, base_dir: str, out: str | None = None, model_root: str | None = None) -> DataFrame:
    """Score all uploaded lines with the saved models and write them."""
    lines = type_uploads(tables.txn_uploads(spark, base_dir))
    found = screened(lines, saved_or_trained(spark, base_dir, model_root))
    return write_table(found, out or job_path(spark, base_dir, "tables", "screened_uploads"))
