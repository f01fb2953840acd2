"""The corpus jobs with their production settings: each takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import (
    benchmark_leaks,
    importance,
    lattice_lm,
    line_dedup,
    mixing,
    nearest,
    pieces,
    quality_rules,
    sharding,
    similarity_join,
    token_files,
    warc,
)
from cardrisk.llm.storage import shared_folder, written
from cardrisk.sources.tables import read_table


def without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many lines it has, how many it shares with nine others or more, and the rest's SHA-256."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the counts that the quality rules read, whether it fails outright, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    measured = written(quality_rules.with_statistics(docs).drop("text"), "rule-statistics")
    return quality_rules.judged(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many of its words, repeats counted, a mix of all sources by 5, 2 and 1 takes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mixing.plan(mixing.sizes(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken")
    )


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the size of its shingle set and the smallest doc_id among its near duplicates."""
    return similarity_join.link_classes(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list the records without their payload."""
    path = shared_folder(spark, "warc")
    warc.write_archives(read_table(spark, base_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("url", "payload")


def shard_placement(spark: SparkSession, base_dir: str, shards: int = 256) -> DataFrame:
    """Write all documents to shards of equal weight, by their ids, and list where each is stored."""
    names = {f"shard-{i:05d}": 1.0 for i in range(shards)}
    stored = sharding.stored(read_table(spark, base_dir, "documents"), names, shared_folder(spark, "shards"))
    return stored.select("doc_id", "source", "n_chars", "slot", "shard")


def token_id_files(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read the files back, and give each document's place and checksum.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    path = shared_folder(spark, "tokens")
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(read_table(spark, base_dir, "documents"), path, file)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_model(model: str | None) -> str:
    """The SentencePiece vocabulary to use: ``model``, or piece_bpe_32k.model in TOKENIZER_DIR."""
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Per document its piece ids, their number, and the text decoded from them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ids = pieces.encoded(docs, piece_model(model)).select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))
    # Written first, so that no worker encodes while another decodes beside it.
    return pieces.decoded(written(ids, "piece-ids"), piece_model(model))


def text_likelihoods(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Per document its log10 probability by the piece lattice and by word counts, learned from nine tenths of all documents."""
    return lattice_lm.scored(read_table(spark, base_dir, "documents"), piece_model(model))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors found for each vector whose id is divisible by 100."""
    return nearest.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many of its words lie in passages of ten words that benchmark items hold, and in which items."""
    docs, items = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    found = benchmark_leaks.leaks(docs, items, carried=["doc_id"]).withColumn("n_hit", benchmark_leaks.covered())
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_like_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenth of all documents that is drawn for its likeness to the benchmark texts, in ranks, among all documents."""
    docs, items = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return importance.resampled(docs, items).select("doc_id", "n_features", "weight", "score", "rank")
