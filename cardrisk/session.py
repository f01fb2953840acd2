"""Session settings and shared storage locations.

Every job in this package is lazy and returns a DataFrame; the settings here
only describe how a session should behave (AQE, UTC, no UI) and where jobs that
write tables put them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry. AQE re-plans joins
# and coalesces small shuffle partitions; skew-join splitting handles the hot
# card holder that a per-user join would otherwise send to one task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "spark.cardrisk.outputDir"


def build_session(master: str | None = None, app_name: str = "cardrisk", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, models and exports.

    Taken from ``spark.cardrisk.outputDir`` when set, else a ``cardrisk``
    folder inside the shared checkpoint folder. Raises when neither is set,
    because a machine-local folder would not be visible to every executor.
    """
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(
            f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a shared folder before running jobs that write"
        )
    return shared.rstrip("/") + "/cardrisk"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def job_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Where a job over the tables of ``base_dir`` writes: each input folder has outputs of its own."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, *parts, tag)
