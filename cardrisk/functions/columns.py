"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Flags are written as ``when(cond, 1).otherwise(0)`` so that a
null input gives 0 rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands of a score in [0, 1]: lower edges, highest first (each edge is inclusive).
RISK_BANDS = [(0.8, "Very High"), (0.6, "High"), (0.4, "Medium"), (0.2, "Low")]
RISK_BAND_LOWEST = "Very Low"

# Fixed amount classes: upper edges, each edge belongs to the lower class.
AMOUNT_CLASSES = [(50.0, "very_low"), (200.0, "low"), (500.0, "medium"), (1000.0, "high")]
AMOUNT_CLASS_TOP = "very_high"

# Labels of the five equal-width amount bins, lowest first.
AMOUNT_BIN_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]

# Text fields that count as missing in uploaded files (the usual CSV null tokens).
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, 0 where it is false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def risk_band(score: str | Column) -> Column:
    """Band of a risk score; null and anything below 0.2 is 'Very Low'."""
    s = col(score)
    expr = None
    for edge, label in RISK_BANDS:
        expr = F.when(s >= edge, F.lit(label)) if expr is None else expr.when(s >= edge, F.lit(label))
    return expr.otherwise(F.lit(RISK_BAND_LOWEST))


def risk_score_of(probability: str | Column, predicted: str | Column) -> Column:
    """A run's risk score: its probability, else its 0/1 decision, else 0."""
    return F.coalesce(col(probability), col(predicted).cast("double"), F.lit(0.0))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col(ts))


def hour_of(ts: str | Column) -> Column:
    return F.hour(col(ts)).cast("int")


def weekday_of(ts: str | Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(col(ts)).cast("int")


def day_name_of(ts: str | Column) -> Column:
    return F.date_format(col(ts), "EEEE")


def is_weekend(ts: str | Column) -> Column:
    return flag(weekday_of(ts) >= 5)


def is_night(ts: str | Column) -> Column:
    h = hour_of(ts)
    return flag((h >= 22) | (h <= 6))


def is_risky_hour(ts: str | Column) -> Column:
    h = hour_of(ts)
    return flag((h >= 23) | (h <= 5))


def amount_category(amount: str | Column) -> Column:
    """Fixed amount class; amounts at or below 0, and nulls, get null."""
    a = col(amount)
    expr = F.when(a <= 0, F.lit(None).cast("string"))
    for edge, label in AMOUNT_CLASSES:
        expr = expr.when(a <= edge, F.lit(label))
    return expr.when(a > AMOUNT_CLASSES[-1][0], F.lit(AMOUNT_CLASS_TOP))


def amount_log(amount: str | Column) -> Column:
    """ln(amount + 1); null at or below -1."""
    a = col(amount)
    return F.when(a > -1, F.log1p(a))


def five_bin(value: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Right-closed equal-width bin 0..4 over [lo, hi]: the number of inner edges
    strictly below the value. Every value falls in bin 2 when lo = hi."""
    v, lo_c, hi_c = col(value), col(lo), col(hi)
    width = (hi_c - lo_c) / 5.0
    below = sum(flag(lo_c + F.lit(i) * width < v) for i in range(1, 5))
    return F.when(v.isNull(), F.lit(None).cast("int")).when(lo_c == hi_c, F.lit(2)).otherwise(below.cast("int"))


def five_bin_label(bin_col: str | Column) -> Column:
    b = col(bin_col)
    expr = None
    for i, label in enumerate(AMOUNT_BIN_LABELS):
        expr = F.when(b == i, F.lit(label)) if expr is None else expr.when(b == i, F.lit(label))
    return expr


def equal_width_bin(value: str | Column, lo: str | Column, hi: str | Column, bins: int) -> Column:
    """floor((x - lo) / w) with w = (hi - lo) / bins, the maximum kept in the last
    bin; a single bin 0 when lo = hi."""
    v, lo_c, hi_c = col(value), col(lo), col(hi)
    width = (hi_c - lo_c) / F.lit(float(bins))
    raw = F.floor((v - lo_c) / width).cast("int")
    return F.when(v.isNull(), F.lit(None).cast("int")).when(lo_c == hi_c, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * n / d, null when d is 0 or null."""
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.sum(col(c)), F.lit(0.0))
