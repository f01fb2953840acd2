"""Typing and checking of uploaded CSV lines.

Uploaded files arrive as text: every field is kept as written. Typing applies
the CSV null tokens, parses amounts and timestamps strictly (unparseable values
become null) and never drops a line. The per-file check counts the issues an
upload review reports; issues never block loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import NULL_TOKENS, count_if
from cardrisk.sources.tables import UPLOAD_FIELDS

REQUIRED_FIELDS = ["user_id", "amount", "timestamp", "merchant_category"]

# A plain decimal number with an optional sign: no thousands separators, currency or exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The accepted timestamp layouts: date and time with seconds (space or 'T'), or minutes only.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:( |T)([0-9]{2}):([0-9]{2}):([0-9]{2})| ([0-9]{2}):([0-9]{2}))$"


def present(field: str | Column) -> Column:
    """The field's text, or null when it is null or a null token."""
    c = F.col(field) if isinstance(field, str) else field
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_amount(text: Column) -> Column:
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    ok = trimmed.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value)


def parse_timestamp(text: Column) -> Column:
    """Strict parse of the three accepted layouts to timestamp_ntz; impossible dates give null."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIMESTAMP_PATTERN, i)

    with_seconds = part(4) != ""
    hour = F.when(with_seconds, part(5)).otherwise(part(8)).cast("int")
    minute = F.when(with_seconds, part(6)).otherwise(part(9)).cast("int")
    second = F.when(with_seconds, part(7)).otherwise(F.lit("0")).cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(
        years=part(1).cast("int"), months=part(2).cast("int"), days=part(3).cast("int"),
        hours=hour, mins=minute, secs=second,
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN) & (second < 60), ts)


def parse_label(text: Column) -> Column:
    return F.when(text == "0", F.lit(0)).when(text == "1", F.lit(1)).cast("int")


def type_uploads(uploads: DataFrame) -> DataFrame:
    """One typed transaction row per uploaded line, repeated lines included."""
    p = {f: present(f) for f in UPLOAD_FIELDS}
    return uploads.select(
        "upload_id",
        "line_no",
        p["user_id"].alias("user_id"),
        parse_amount(p["amount"]).alias("amount"),
        parse_timestamp(p["timestamp"]).alias("timestamp"),
        p["merchant_category"].alias("merchant_category"),
        p["merchant_name"].alias("merchant_name"),
        p["card_type"].alias("card_type"),
        p["location"].alias("location"),
        parse_label(p["is_fraud"]).alias("is_fraud"),
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Per file: one row per missing required column, else the four issue counts."""
    p = {f: present(f) for f in UPLOAD_FIELDS}
    amount = parse_amount(p["amount"])
    null_cells = sum(F.when(p[f].isNull(), 1).otherwise(0) for f in UPLOAD_FIELDS)
    agg = uploads.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.count(p[f]).alias(f"_present_{f}") for f in REQUIRED_FIELDS],
        F.sum(null_cells).cast("bigint").alias("null_cells"),
        count_if(p["amount"].isNotNull() & amount.isNull()).alias("non_numeric_amount"),
        count_if(amount < 0).alias("negative_amount"),
        count_if(p["timestamp"].isNotNull() & parse_timestamp(p["timestamp"]).isNull()).alias("bad_timestamp"),
    )
    missing = [
        F.when(F.col(f"_present_{f}") == 0, F.struct(F.lit(f"missing_column:{f}").alias("check"), F.col("_lines").alias("violations")))
        for f in REQUIRED_FIELDS
    ]
    issues = [
        F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("violations"))
        for name in ("null_cells", "non_numeric_amount", "negative_amount", "bad_timestamp")
    ]
    missing_list = F.filter(F.array(*missing), lambda x: x.isNotNull())
    rows = F.when(F.size(missing_list) > 0, missing_list).otherwise(F.array(*issues))
    return agg.select("upload_id", F.explode(rows).alias("r")).select("upload_id", "r.check", "r.violations")
