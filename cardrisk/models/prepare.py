"""Model inputs: amount plus ordinal codes of the merchant category, card type and location.

Text columns are coded 0..k-1 in sorted order of their distinct texts, a null
as the text 'nan' (``StringIndexer`` with ``alphabetAsc``; texts unseen at
fitting get code k). The fitted stages are ordinary MLlib stages, so encoders,
scaler and model save and load together as one ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["amount"]
TEXT_FEATURES = ["merchant_category", "card_type", "location"]
FEATURE_NAMES = NUMERIC_FEATURES + TEXT_FEATURES


def _text_sql(text_cols: list[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS STRING), 'nan') AS `_{c}_text`" for c in text_cols)
    return f"SELECT *, {parts} FROM __THIS__"


def _code_sql(numeric: list[str], text_cols: list[str]) -> str:
    """Plain double columns named after the features (no nominal metadata)."""
    nums = [f"CAST({c} AS DOUBLE) AS `f_{c}`" for c in numeric]
    codes = [f"CAST(`_{c}_code` AS DOUBLE) AS `f_{c}`" for c in text_cols]
    return "SELECT *, " + ", ".join(nums + codes) + " FROM __THIS__"


def fit_encoder(rows: DataFrame, numeric: list[str] | None = None, text_cols: list[str] | None = None) -> PipelineModel:
    """Fit the text codes on ``rows``; the model adds ``f_<name>`` double columns."""
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    text_cols = TEXT_FEATURES if text_cols is None else text_cols
    stages = [
        SQLTransformer(statement=_text_sql(text_cols)),
        StringIndexer(
            inputCols=[f"_{c}_text" for c in text_cols],
            outputCols=[f"_{c}_code" for c in text_cols],
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        SQLTransformer(statement=_code_sql(numeric, text_cols)),
    ]
    return Pipeline(stages=stages).fit(rows)


def feature_columns(names: list[str] | None = None) -> list[str]:
    return [f"f_{n}" for n in (names or FEATURE_NAMES)]


def fit_scaler(encoded: DataFrame, names: list[str] | None = None) -> SQLTransformer:
    """Standardization with the mean and population std of ``encoded`` (the training rows),
    frozen as literals in a saveable stage that adds ``s_<name>`` columns.

    Amounts go through a signed log first: a few of over a million would otherwise
    press all others into one spot."""
    cols = feature_columns(names)
    logged = lambda c: f"signum(`{c}`) * ln(1 + abs(`{c}`))" if c == "f_amount" else f"`{c}`"
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.expr(logged(c))).alias(f"m{i}"), F.stddev_pop(F.expr(logged(c))).alias(f"s{i}")]
    stats = encoded.agg(*aggs).first()
    exprs = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"] or 0.0, stats[f"s{i}"] or 0.0
        target = "s_" + c[2:]
        if s == 0:
            exprs.append(f"CASE WHEN `{c}` IS NULL THEN NULL ELSE 0.0D END AS `{target}`")
        else:
            exprs.append(f"({logged(c)} - CAST('{m!r}' AS DOUBLE)) / CAST('{s!r}' AS DOUBLE) AS `{target}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def assembler(prefix: str, names: list[str] | None = None, output: str = "features") -> VectorAssembler:
    cols = [f"{prefix}{n}" for n in (names or FEATURE_NAMES)]
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="keep")


def prepare_features(current: DataFrame, label: str = "is_fraud") -> DataFrame:
    """txn_id, the feature vector and the label, for rows with an amount.

    Ids, time, user and merchant name are left out; text columns are coded.
    """
    rows = current.filter(F.col("amount").isNotNull())
    encoder = fit_encoder(rows)
    encoded = encoder.transform(rows)
    return assembler("f_").transform(encoded).select("txn_id", "features", F.col(label).alias("label"))
