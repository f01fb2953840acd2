"""Structured Streaming jobs over the card feed.

The feed is read with ``readStream`` and the fixed schema. Every job checkpoints
its progress; outputs are written per micro-batch under the batch id with
``overwrite``, so a batch replayed after a stop replaces its own earlier
attempt instead of adding to it. Each query runs with
``trigger(availableNow=True)``: it processes what has arrived and stops, which
is how a scheduler would run it; a long-running deployment swaps in
``processingTime``.

What each transaction contributed is kept in a table (see ``state``), so totals are
corrected when another version of it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.operators.current import DEFAULT_RUN, run_rows
from cardrisk.session import job_path
from cardrisk.sources.tables import CARD_TXNS_SCHEMA, TXN_COLUMNS
from cardrisk.streaming import state
from cardrisk.streaming.state import read_or_empty


def read_feed_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The card feed as a stream with its fixed schema, be the table one file or a folder of them.

    A pattern that only fits the table lets Spark take either."""
    reader = spark.readStream.schema(CARD_TXNS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/card_txns.parque[t]")


def stream_root(spark: SparkSession, job: str, base_dir: str) -> str:
    """Output and checkpoint folder of one job over one feed location."""
    return job_path(spark, base_dir, "streams", job)


def _run(stream: DataFrame, checkpoint: str, batch_fn) -> None:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(batch_fn).start().awaitTermination()


# --- stream_ingest_feed -------------------------------------------------------------------------


def stream_ingest_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append each distinct delivered row once to a table that survives restarts.

    Copies share (txn_id, ingested_at), so a batch is compared with the rows written
    earlier for its own arrival days, however late it comes.
    """
    root = stream_root(spark, "ingest_feed", base_dir)
    schema = f"{CARD_TXNS_SCHEMA.toDDL()}, arrival_day date, batch bigint"

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["txn_id", "ingested_at"]).withColumn("arrival_day", F.to_date("ingested_at")).persist()
        days = [r[0] for r in rows.select("arrival_day").distinct().collect()]
        known = read_or_empty(batch.sparkSession, f"{root}/table", schema)
        known = known.filter(F.col("arrival_day").isin(days) & (F.col("batch") != batch_id))
        fresh = rows.join(known.select("txn_id", "ingested_at"), ["txn_id", "ingested_at"], "left_anti")
        fresh.write.mode("overwrite").partitionBy("arrival_day").parquet(f"{root}/table/batch={batch_id}")
        rows.unpersist()

    _run(read_feed_stream(spark, base_dir), f"{root}/checkpoint", append)
    return read_or_empty(spark, f"{root}/table", schema).select(*TXN_COLUMNS)


# --- current transactions and live totals ----------------------------------------------------------

TOTALS_SCHEMA = (
    "breakdown string, value string, transaction_count bigint, total_amount double, labelled_count bigint, fraud_count bigint"
)


def _breakdown_totals(changes: DataFrame) -> DataFrame:
    """What the changes add to each total of the dashboard."""
    value = lambda name, text: F.struct(F.lit(name).alias("breakdown"), text.cast("string").alias("value"))
    groups = F.array(
        value("all", F.lit("all")),
        value("date", F.to_date("timestamp")),
        value("hour", F.hour("timestamp")),
        value("merchant_category", F.col("merchant_category")),
    )
    rows = state.signed(changes).select("amount", "is_fraud", "sign", F.inline(groups)).filter("value IS NOT NULL")
    return rows.groupBy("breakdown", "value").agg(
        F.sum("sign").alias("transaction_count"),
        F.coalesce(F.sum(F.col("sign") * F.col("amount")), F.lit(0.0)).alias("total_amount"),
        F.sum(F.when(F.col("is_fraud").isNotNull(), F.col("sign")).otherwise(0)).alias("labelled_count"),
        F.sum(F.when(F.col("is_fraud") == 1, F.col("sign")).otherwise(0)).alias("fraud_count"),
    )


def follow_feed(spark: SparkSession, base_dir: str) -> str:
    """Bring the current transactions and the totals over them up to date with the feed; returns their folder."""
    root = stream_root(spark, "current_transactions", base_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        def totals(changes: DataFrame, previous: int | None) -> None:
            state.add_totals(
                root, "totals", _breakdown_totals(changes), batch_id, previous, ["breakdown", "value"], "transaction_count"
            )

        state.merge_batch(root, batch, batch_id, newest=True, then=totals)

    _run(read_feed_stream(spark, base_dir), f"{root}/checkpoint", merge)
    return root


def upsert_current_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed into a table with the newest arrival of each txn_id, and read it."""
    return state.read_state(spark, follow_feed(spark, base_dir))


def stream_current_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot that batch jobs read in place of the feed (see ``plans.inputs``), brought up to date first."""
    return upsert_current_transactions(spark, base_dir)


def stream_live_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals over the current transactions: all, by day, by hour and by merchant category, corrections included."""
    return state.read_totals(spark, follow_feed(spark, base_dir), "totals", TOTALS_SCHEMA)


# --- stream_alerts --------------------------------------------------------------------------------

ROW_DEPENDENT_FEATURES = {"transaction_velocity", "minutes_since_last", "is_rapid_transaction", "location_frequency"}


def stream_alerts(spark: SparkSession, base_dir: str, model_root: str | None = None) -> DataFrame:
    """Score arriving transactions with the saved model and append the flagged ones as alerts."""
    import json

    from cardrisk.plans import model_jobs

    model_root = model_root or job_path(spark, base_dir, "models", "train_and_score")
    try:
        meta = json.loads(spark.read.json(f"{model_root}/meta").first()["meta"])
    except Exception:
        model_jobs.train_and_score(spark, base_dir, out=model_root)
        meta = json.loads(spark.read.json(f"{model_root}/meta").first()["meta"])
    needs_history = ROW_DEPENDENT_FEATURES & set(meta.get("feature_names") or [])
    if needs_history:
        raise ValueError(f"model uses features that need other rows and cannot score a stream: {sorted(needs_history)}")
    models = model_jobs.SavedModels.load(spark, model_root)
    root = stream_root(spark, "alerts", base_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        def alerts(changes: DataFrame, previous: int | None) -> None:
            now = changes.select("after.*", F.col("before").isNotNull().alias("replaces"))
            flags = model_jobs.score_rows(now, models).select("txn_id", "risk_score", "predicted_fraud")
            found = now.join(flags, "txn_id").withColumn("flagged", F.coalesce(F.col("predicted_fraud") == 1, F.lit(False)))
            # An alert of a version that no longer counts is taken back by a row that isn't flagged.
            found.filter("flagged OR replaces").select(
                "txn_id", "user_id", "amount", "timestamp", "risk_score", "flagged"
            ).write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")

        state.merge_batch(root, batch, batch_id, newest=False, then=alerts)

    _run(read_feed_stream(spark, base_dir), f"{root}/checkpoint", score)
    columns = "txn_id bigint, user_id string, amount double, timestamp timestamp_ntz, risk_score double, flagged boolean, batch bigint"
    last = Window.partitionBy("txn_id").orderBy(F.desc("batch"))
    found = read_or_empty(spark, f"{root}/alerts", columns).withColumn("n", F.row_number().over(last))
    return found.filter("n = 1 AND flagged").select("txn_id", "user_id", "amount", "timestamp", "risk_score")


# --- stream_alert_counts and stream_daily_kpis ----------------------------------------------------


def stream_alert_counts(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Flagged transactions per sliding one-hour window (every 5 minutes) of event time."""
    from cardrisk.sources import tables

    flags = run_rows(tables.risk_scores(spark, base_dir), run_id).filter(F.col("predicted_fraud") == 1).select("txn_id")
    root = stream_root(spark, f"alert_counts_{run_id}", base_dir)

    keys = ["window_start", "window_end"]

    def count(batch: DataFrame, batch_id: int) -> None:
        def totals(changes: DataFrame, previous: int | None) -> None:
            flagged = state.signed(changes).filter("timestamp IS NOT NULL").join(flags, "txn_id")
            windows = flagged.select("sign", F.window("timestamp", "1 hour", "5 minutes").alias("w"))
            delta = windows.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
                F.sum("sign").alias("flagged_count")
            )
            state.add_totals(root, "totals", delta, batch_id, previous, keys, "flagged_count")

        state.merge_batch(root, batch, batch_id, newest=False, then=totals)

    _run(read_feed_stream(spark, base_dir), f"{root}/checkpoint", count)
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, flagged_count bigint"
    return state.read_totals(spark, root, "totals", schema)


def stream_daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count, amount and labelled fraud, kept current as the feed arrives."""
    root = stream_root(spark, "daily_kpis", base_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        def totals(changes: DataFrame, previous: int | None) -> None:
            dated = state.signed(changes).filter("timestamp IS NOT NULL")
            delta = dated.groupBy(F.to_date("timestamp").alias("txn_date")).agg(
                F.sum("sign").alias("transaction_count"),
                F.coalesce(F.sum(F.col("sign") * F.col("amount")), F.lit(0.0)).alias("total_amount"),
                F.sum(F.when(F.col("is_fraud") == 1, F.col("sign")).otherwise(0)).alias("fraud_count"),
            )
            state.add_totals(root, "totals", delta, batch_id, previous, ["txn_date"], "transaction_count")

        state.merge_batch(root, batch, batch_id, newest=False, then=totals)

    _run(read_feed_stream(spark, base_dir), f"{root}/checkpoint", update)
    schema = "txn_date date, transaction_count bigint, total_amount double, fraud_count bigint"
    rate = F.col("fraud_count") * 100.0 / F.col("transaction_count")
    return state.read_totals(spark, root, "totals", schema).withColumn("fraud_rate_pct", rate)
