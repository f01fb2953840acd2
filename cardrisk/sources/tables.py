"""Readers for the transaction tables.

Each table is one Parquet dataset under a base folder. Readers are lazy scans,
so column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_COLUMNS = [
    "txn_id",
    "user_id",
    "amount",
    "timestamp",
    "merchant_category",
    "merchant_name",
    "card_type",
    "location",
    "is_fraud",
    "ingested_at",
]

# Fixed schema of the card feed; streams and CSV-free readers use it instead of inference.
CARD_TXNS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

UPLOAD_FIELDS = [
    "user_id",
    "amount",
    "timestamp",
    "merchant_category",
    "merchant_name",
    "card_type",
    "location",
    "is_fraud",
]

# Uploaded CSV lines: every field kept as the text in the file.
TXN_UPLOADS_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in UPLOAD_FIELDS]
)

RISK_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("predicted_fraud", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("decision_value", T.DoubleType()),
        T.StructField("is_test", T.IntegerType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def card_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The card feed as delivered: copies and later versions included."""
    return spark.read.schema(CARD_TXNS_SCHEMA).parquet(table_path(base_dir, "card_txns"))


def txn_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded CSV lines with the fixed all-text schema."""
    return spark.read.schema(TXN_UPLOADS_SCHEMA).parquet(table_path(base_dir, "txn_uploads"))


def risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(RISK_SCORES_SCHEMA).parquet(table_path(base_dir, "risk_scores"))


def model_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_runs")


def report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_requests")
