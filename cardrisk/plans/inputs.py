"""Inputs shared by the jobs: the current feed and one run's scored rows.

By default each job finds the current rows in the feed. With the setting
``spark.cardrisk.currentRows`` at ``snapshot``, jobs read the table that the stream of
the feed maintains, after bringing it up to date: no job then deduplicates the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators.current import DEFAULT_RUN, current_transactions, date_range_filter, scored_transactions
from cardrisk.sources import tables
from cardrisk.streaming.feed import upsert_current_transactions

CURRENT_ROWS_KEY = "spark.cardrisk.currentRows"


def current(spark: SparkSession, base_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Current feed rows, optionally limited to a calendar-date range."""
    if spark.conf.get(CURRENT_ROWS_KEY, "feed") == "snapshot":
        rows = upsert_current_transactions(spark, base_dir)
    else:
        rows = current_transactions(tables.card_txns(spark, base_dir))
    return date_range_filter(rows, start_date, end_date)


def scored(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN, start_date=None, end_date=None) -> DataFrame:
    """Current rows scored by one stored run, with ``risk_score``."""
    return scored_transactions(current(spark, base_dir, start_date, end_date), tables.risk_scores(spark, base_dir), run_id)
