"""Written exports read back to the rows the jobs return."""

import os
import tempfile

from cardrisk.plans import report_exports
from cardrisk.sinks.tables import write_csv
from conftest import assert_same_rows, spark_rows


def test_high_risk_csv_reads_back(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "high_risk")
    rows = report_exports.export_high_risk_csv(spark, sf001, out=out)
    back = spark.read.schema(rows.schema).option("header", True).option("nullValue", "").csv(out)
    assert_same_rows(spark_rows(back)[1], spark_rows(rows)[1])


def test_report_json_reads_back(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "report")
    rows = report_exports.export_report_json_job(spark, sf001, "2026-04-01", "2026-04-07", out=out)
    back = spark.read.schema(rows.schema).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").json(f"{out}/data")
    assert_same_rows(spark_rows(back)[1], spark_rows(rows)[1])
    summary = spark.read.json(f"{out}/summary").collect()
    assert len(summary) == 1 and summary[0]["report_type"] == "Executive Summary"


def test_csv_keeps_spaces_quotes_and_backslashes(spark):
    # Texts made up for the test.
    df = spark.createDataFrame([(1, " New York "), (2, 'a "b", c'), (3, "back\\slash\\"), (4, None)], "id int, t string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_csv(df, out)
    back = spark.read.schema(df.schema).option("header", True).option("nullValue", "").csv(out)
    assert_same_rows(spark_rows(back)[1], spark_rows(df)[1])


def test_feature_table_is_clean_and_folders_keep_their_outputs(spark, sf001):
    table = report_exports.build_feature_table(spark, sf001)
    other = report_exports.build_feature_table(spark, os.path.join(os.path.dirname(sf001), "sf0.001"))
    assert table.filter("amount is null or amount < 0 or location is null").count() == 0
    assert 0 < other.count() < table.count()
