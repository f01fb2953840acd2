"""Writing tables and exports.

Writes overwrite their target, so a job that is re-run after a failure leaves
exactly one copy of its output. Rows are written in parallel (one file per
partition); nothing is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (overwrite) and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header row and no index column; nulls as empty fields, text with its outer spaces."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(**spaces).option("header", True).option("nullValue", "").option("emptyValue", '""').option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
    ).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; timestamps as 'yyyy-MM-dd HH:mm:ss' with any fraction."""
    df.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").option(
        "ignoreNullFields", False
    ).json(path)
