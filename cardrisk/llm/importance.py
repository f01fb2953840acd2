"""Draw documents that resemble a target text collection: importance resampling on hashed word runs.

Texts are lower-cased (A-Z alone) and cut into words by an untrained pre-tokeniser,
which gives each word's place. A feature is a run of one to ``longest`` words, from the
place where its first word starts to the end of its last. Features fall into buckets by
their CRC-32. How much more frequent a bucket is in the target than in the corpus is
its gain, and a document weighs the mean gain of its features. Gumbel noise from the
document's id is added, and the highest sums are drawn: a weighted sample without
replacement that is the same on every run.

Null and empty texts have no features and weigh 0. A document without an id takes the
noise of an empty id. Rows with the same id and text get the same score and are ranked
one after the other; all rows count. Without any target text, rare buckets gain most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.storage import written
from cardrisk.llm.words import slices, text_bytes

#: What lies between words, once A-Z are lower case.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters that the pre-tokeniser takes at once; longer texts are cut between words.
PIECE = 1 << 18
#: Features whose buckets a task remembers.
KEPT_FEATURES = 300_000


class Buckets(dict):
    """The bucket of each feature, computed when first asked for."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= KEPT_FEATURES:
            self.clear()
        self[feature] = found = crc32(feature.encode()) % self.buckets
        return found


def word_places(text: str, splitter, gap: re.Pattern) -> list[tuple[int, int]]:
    """Start and end of each word of a lower-cased text, found piece by piece."""
    places, start = [], 0
    while start < len(text):
        cut = gap.search(text, start + PIECE)
        end = cut.end() if cut else len(text)
        found = splitter.pre_tokenize_str(text[start:end])
        places += [(start + a, start + b) for _, (a, b) in found] if start else [place for _, place in found]
        start = end
    return places


def featured(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words and the buckets of its features as 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex, pre_tokenizers

        splitter = pre_tokenizers.Split(Regex(GAP), "removed")
        gap, bucket = re.compile(GAP), Buckets(buckets)
        for batch in slices(batches, 200):
            counts, features = [], []
            for value in batch["text"]:
                text = value.as_py().lower().decode()
                places = word_places(text, splitter, gap)
                found = [bucket[text[a:b]] for a, b in places]
                for n in range(1, longest):
                    found += [bucket[gap.sub(" ", text[a:b])] for (a, _), (_, b) in zip(places, places[n:])]
                counts.append(len(places))
                features.append(np.array(found, dtype="<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(features, pa.binary())], ["doc_id", "n_words", "features"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(cut, f"doc_id {id_type}, n_words long, features binary")


def histogram(features: DataFrame, buckets: int) -> DataFrame:
    """How many features fall into each bucket that has some: bucket, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch["features"]:
                held += np.bincount(np.frombuffer(value.as_buffer(), dtype="<u4"), minlength=buckets)
        (some,) = np.nonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(held[some])], ["bucket", "n"])

    return features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Per bucket 1000 times the log of how much more frequent it is in the target, rounded down.

    Each histogram has at most one row for each bucket, whatever the size of its texts.
    """
    of = lambda side: F.coalesce(F.col(side), F.lit(0)).cast("double")
    both = (
        corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
        .join(corpus.withColumnRenamed("n", "s"), "bucket", "left")
        .join(target.withColumnRenamed("n", "t"), "bucket", "left")
        .select("bucket", of("s").alias("s"), of("t").alias("t"))
    )
    totals = both.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = (F.col("t") + 1) * (F.col("all_s") + buckets) / ((F.col("s") + 1) * (F.col("all_t") + buckets))
    rows = both.crossJoin(F.broadcast(totals)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))
    found = np.zeros(buckets, dtype=np.int64)
    for bucket, gain in rows.collect():
        found[bucket] = gain
    return found


def weighed(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of the row's features, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(value.as_buffer(), dtype="<u4") for value in batch["features"]]
            sizes = np.array([len(f) for f in held], dtype=np.int64)
            sums = np.array([gain[f].sum() for f in held], dtype=np.int64)
            weights = sums // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(sizes), pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"]
            )

    id_type = features.schema["doc_id"].dataType.simpleString()
    return features.mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths from the document's id and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... for the highest scores, null for rows that are not drawn.

    Rows of at least ``least_words`` words take part and ``percent`` of them are drawn,
    ties to the smaller doc_id. Scores are whole numbers within some ten thousand of
    each other, so their counts make a small table; it tells where each score's ranks
    start, and only rows of equal score are put in order. ``scored`` is read twice.
    """
    fit = F.col("n_words") >= least_words
    counts = scored.filter(fit).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "score",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy(F.lit(0))) * percent / 100).alias("drawn"),
    )
    placed = scored.join(F.broadcast(starts.filter("before < drawn")), "score", "left")
    some = fit & F.col("before").isNotNull()
    order = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "weight", "n_features")
    inside = placed.filter(some).withColumn("rank", F.col("before") + F.row_number().over(order))
    inside = inside.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    outside = placed.filter(~some).withColumn("rank", F.lit(None).cast("long"))
    return inside.unionByName(outside).drop("before", "drawn")


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Per document its n_words, n_features, weight, score and its rank in the draw, null if it isn't drawn.

    ``target`` has a column text. The texts of ``docs`` are read once; what is kept of
    them is a number for each feature.
    """
    features = written(featured(docs, longest, buckets), "importance-features")
    wanted = featured(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets)
    gain = gains(histogram(features, buckets), histogram(wanted, buckets), buckets)
    scored = weighed(features, gain).withColumn("score", F.col("weight") + noise(seed))
    return ranked(written(scored, "importance-scores"), percent, least_words)
