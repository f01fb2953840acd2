"""From raw documents to token ids: filter, clean, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame, which
is written before the next stage reads it. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import line_dedup, mixing, pieces, quality_rules, similarity_join
from cardrisk.llm.jobs import piece_model
from cardrisk.llm.storage import discard, written
from cardrisk.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Each row is judged by its own text; one without text goes."""
    own = docs.select(F.struct("*").alias("row"), "text")
    # Written, as learning and judging both read the statistics.
    measured = written(quality_rules.with_statistics(own).drop("text"), "measured-documents")
    return quality_rules.judged(measured).filter("kept").select("row.*")


def unshared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; the first of them keeps these lines.

    A document that loses all its text this way is a copy of what others keep, and goes.
    """
    cleaned = line_dedup.drop_shared_lines(docs, keep_first=True)
    return cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Documents without an id can't be named as copies and all stay.
    """
    copies = similarity_join.link_classes(docs).groupBy("doc_id").agg(F.min("component_id").alias("first")).filter("first < doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the ids of their pieces in place of the text."""
    return pieces.encoded(docs, piece_model(None)).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unshared_lines),
    ("near duplicates", one_of_each),
    ("source mix", mixed_sources),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs, before = read_table(spark, base_dir, "documents"), []
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
        discard(*before)
        before = [docs]
    return docs
