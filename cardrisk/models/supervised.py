"""Supervised fraud models: L2 logistic regression (MLlib) and random forest.

Logistic regression minimises C * sum(log loss) + ||w||^2 / 2, which is MLlib's
objective with ``regParam = 1 / (C * n_train)`` and no internal
standardization; inputs are standardized by a scaler fitted on the training
rows. l1 and elastic net map to ``elasticNetParam`` 1 and 0.5.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.models.prepare import FEATURE_NAMES, assembler, feature_columns, fit_encoder, fit_scaler
from cardrisk.models.random_forest import RandomForestModel, fit_forest

PENALTY_MIX = {"l2": 0.0, "l1": 1.0, "elasticnet": 0.5}


def fit_logistic(
    train: DataFrame,
    encoder: PipelineModel | None = None,
    c: float = 1.0,
    penalty: str = "l2",
    max_iter: int = 1000,
    names: list[str] | None = None,
) -> PipelineModel:
    """Encoder + scaler + logistic regression, all fitted on ``train`` (rows with a label and amount)."""
    names = names or FEATURE_NAMES
    encoder = encoder or fit_encoder(train)
    encoded = encoder.transform(train)
    scaler = fit_scaler(encoded, names)
    prepared = assembler("s_", names).transform(scaler.transform(encoded))
    n_train = prepared.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=PENALTY_MIX[penalty],
        standardization=False,
        maxIter=max_iter,
        tol=1e-10,
    )
    model = lr.fit(prepared.withColumn("label", F.col("is_fraud").cast("double")))
    return PipelineModel(stages=[*encoder.stages, scaler, assembler("s_", names), model])


def fit_random_forest(
    train: DataFrame,
    encoder: PipelineModel | None = None,
    n_trees: int = 100,
    max_depth: int = 30,
    max_bins: int = 64,
    seed: int = 42,
    names: list[str] | None = None,
) -> RandomForestModel:
    """Encoder + random forest (sqrt of the feature count per split)."""
    names = names or FEATURE_NAMES
    encoder = encoder or fit_encoder(train)
    return fit_forest(train, encoder, feature_columns(names), "is_fraud", n_trees, max_depth, max_bins, seed)


def predict_probability(model: PipelineModel | RandomForestModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """txn_id (and ``keep``), probability = P(fraud) and predicted_fraud = probability >= 0.5."""
    keep = keep or ["txn_id"]
    rows = rows.filter(F.col("amount").isNotNull())
    if isinstance(model, RandomForestModel):
        scored, p = model.predict(rows, keep), F.col("probability")
    else:
        scored, p = model.transform(rows), vector_to_array("probability")[1]
    return scored.select(*keep, p.alias("probability"), F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("predicted_fraud"))


def importances(model: PipelineModel | RandomForestModel, names: list[str] | None = None) -> list[tuple[str, float]]:
    """(feature, importance): |coefficient| on scaled inputs, or impurity importance."""
    names = names or FEATURE_NAMES
    if isinstance(model, RandomForestModel):
        values = model.importances()
    else:
        values = [abs(float(v)) for v in model.stages[-1].coefficients.toArray()]
    return list(zip(names, values))
