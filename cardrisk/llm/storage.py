"""Shared storage for intermediate tables and for files in formats of their own.

Everything goes through Spark's own readers and writers, so any file system that
the cluster can reach will do, and a lost executor costs only its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import checkpoint_dir

#: Lets Spark remove the shuffle files of a query at its end; else they stay until the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folders of the tables that :func:`written` made.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path for one run of a job, below ``spark.checkpoint.dir``.

    Only a local master may go without that setting: it then gets a temporary folder.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cardrisk-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str, per_file: int = 0) -> DataFrame:
    """``df`` written once to shared storage and read again: later steps don't recompute it.

    ``per_file`` limits the rows of a file. Spark deals out whole small files by their bytes,
    so short rows that take long to process need it to keep all cores busy.
    """
    spark = df.sparkSession
    path, before = shared_folder(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").option("maxRecordsPerFile", per_file).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`written` made, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def write_frames(frames: DataFrame, path: str, separator: bytes, per_file: int = 0) -> None:
    """Write the binary column of ``frames`` as files: each value, then ``separator``.

    Spark's text writer copies the bytes of a string as they are, which makes it a
    writer of binary files on every file system Spark knows. Rows keep their order
    within a partition; ``per_file`` limits how many of them one file gets.
    """
    (value,) = frames.columns
    (
        frames.select(F.col(value).cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", separator.decode("latin-1"))
        .option("maxRecordsPerFile", per_file)
        .text(path)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder, one row each: path and content."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
