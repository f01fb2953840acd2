"""Score texts by a subword language model that counts every way to cut a word into pieces.

The pieces come from an existing SentencePiece vocabulary; their probabilities are
learned from how often its own segmentation uses them in the training documents.
A word's probability is the sum over all its segmentations, found by a forward
recursion in log space. No piece goes on over the start of a word, so a text's
probability is the product over its words and one end.

A plain word model is scored beside it. Its counts grow with the corpus: the most
frequent words are sent to all tasks, and the rest are looked up by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.pieces import _LITERAL, SPACE, Pieces, loaded
from cardrisk.llm.storage import written
from cardrisk.llm.words import slices, text_bytes

#: The end of a document among the words; no word holds a newline.
END = b"\n"
#: Words whose counts are sent to all tasks.
FREQUENT = 200_000
SMOOTHING = 0.1
#: Words whose counts or scores a process keeps.
KEPT_WORDS = 600_000
#: Probabilities below this one are found in logarithms.
SMALLEST = 1e-280


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in ten, by the CRC-32 of its id's text; rows without an id are held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(True))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word, A-Z in lower case, occurs, and how many documents end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"]
        )
        total: Counter = Counter()
        for batch in slices(batches, 500):
            texts = batch["text"].to_pylist()
            total.update(b" ".join(texts).lower().split())
            total[END] += len(texts)
            if len(total) > KEPT_WORDS:
                yield rows()
                total = Counter()
        if total:
            yield rows()

    parts = docs.select(text_bytes(text).alias("text")).mapInArrow(count, "word binary, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class Lattice:
    """Piece probabilities (natural logarithms by piece id) over a vocabulary."""

    def __init__(self, pieces: Pieces, weights: np.ndarray, end: float):
        self.end = end
        self.known = {p: float(weights[i]) for p, (score, (i,)) in pieces.known.items() if score > -1e6}
        # Beginnings of pieces that are none themselves: a walk goes on there and ends elsewhere.
        self.walk: dict[str, float | None] = {p[:i]: None for p in self.known for i in range(1, len(p))} | self.known
        self.bytes = [float(weights[i]) for i in pieces.bytes]
        self.chances = {p: None if w is None else math.exp(w) for p, w in self.walk.items()}
        self.words: dict[bytes, float] = {}

    def byte_weight(self, char: str) -> float:
        """Log probability of a character as its bytes."""
        return sum(self.bytes[b] for b in (b"\xe2\x96\x81" if char == _LITERAL else char.encode("utf-8", "surrogatepass")))

    def log_probability(self, text: str) -> float:
        """Log of the summed probability of all segmentations of one word with its space mark."""
        known, chance_of, size = self.known, self.chances.get, len(text)
        ways = [1.0] + [0.0] * size
        for start in range(size):
            reached = ways[start]
            for end in range(start + 1, size + 1):
                chance = chance_of(text[start:end], 0.0)
                if chance is not None:
                    if chance == 0.0:
                        break
                    ways[end] += reached * chance
            if text[start] not in known:
                ways[start + 1] += reached * math.exp(self.byte_weight(text[start]))
        return math.log(ways[size]) if ways[size] > SMALLEST else self.tiny_log_probability(text)

    def tiny_log_probability(self, text: str) -> float:
        """The same in logarithms all along, for long words, whose probability is too small for a number."""
        known, walk, size = self.known, self.walk, len(text)
        ways: list[list[float]] = [[0.0], *([] for _ in text)]
        for start, own in enumerate(ways):
            most = max(own)
            reached = most if len(own) == 1 else most + math.log(sum(math.exp(w - most) for w in own))
            for end in range(start + 1, size + 1):
                weight = walk.get(text[start:end], 0.0)
                if weight == 0.0:
                    break
                if weight is not None:
                    ways[end].append(reached + weight)
            if start < size and text[start] not in known:
                ways[start + 1].append(reached + self.byte_weight(text[start]))
        return reached

    def word(self, word: bytes) -> float:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            found = self.log_probability(SPACE + word.decode("utf-8", "replace").replace(SPACE, _LITERAL))
            self.words[word] = found
        return found


def piece_weights(counts: DataFrame, model: str) -> tuple[np.ndarray, float]:
    """(log probability of each piece, log probability of the end) from the vocabulary's own segmentation of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model)
        total = np.zeros(processor.vocab_size(), np.int64)
        for batch in slices(batches, 10_000):
            words, times = batch["word"].to_pylist(), batch["n"].to_numpy()
            found = processor.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
            flat = np.fromiter((i for ids in found for i in ids), np.int64)
            np.add.at(total, flat, np.repeat(times, [len(ids) for ids in found]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    rows = counts.filter(F.col("word") != F.lit(END)).mapInArrow(count, "piece bigint, n bigint")
    seen = np.zeros(len(loaded(model).text))
    for row in rows.groupBy("piece").agg(F.sum("n").alias("n")).collect():
        seen[row["piece"]] = row["n"]
    ends = counts.filter(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    total = seen.sum() + ends + SMOOTHING * (len(seen) + 1)
    return np.log((seen + SMOOTHING) / total), math.log((ends + SMOOTHING) / total)


@lru_cache(maxsize=1)
def _prepared(shared: Broadcast) -> tuple[dict[bytes, float], Lattice]:
    """Word scores and lattice from what all tasks were sent, once for each process."""
    frequent, norm, model, weights, end = shared.value
    return {w: math.log10((n + SMOOTHING) / norm) for w, n in frequent.items()}, Lattice(loaded(model), weights, end)


def scored(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Score each row of ``docs`` (doc_id and text) after learning from those that :func:`held_out` leaves.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by smoothed word counts) and
    score (log10 probability of the text by the piece lattice). A null text is empty.
    """
    docs = docs.select("doc_id", text_bytes(text).alias("text"))
    counts = written(word_counts(docs.filter(~held_out())), "word-counts")
    size = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    trained, norm = size["n"] or 0, (size["n"] or 0) + SMOOTHING * (size["v"] + 1)
    weights, end = piece_weights(counts, model)
    frequent = {bytes(r["word"]): r["n"] for r in counts.orderBy(F.desc("n")).limit(FREQUENT).collect()}
    ends = next((r["n"] for r in counts.filter(F.col("word") == F.lit(END)).collect()), 0)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, norm, model, weights, end))
    known_end, base_end = int(ends > 0), math.log10((ends + SMOOTHING) / norm)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_of, lattice = _prepared(shared)
        for batch in slices(batches, 500):
            rows, rest, times, ends_at = [], [], [], [0]
            for value in batch["text"].to_pylist():
                words = Counter(value.lower().split())
                tokens, known, base, total = 1, known_end, base_end, lattice.end
                for word, n in words.items():
                    tokens += n
                    total += n * lattice.word(word)
                    found = base_of.get(word)
                    if found is None:
                        rest.append(word)
                        times.append(n)
                    else:
                        known += n
                        base += n * found
                ends_at.append(len(rest))
                rows.append((tokens, known, base, total / math.log(10)))
            columns = [pa.array(c) for c in zip(*rows)]
            marks = np.fromiter(map(xxhash.xxh64_intdigest, rest), np.uint64, len(rest)).view(np.int64)
            pairs = pa.StructArray.from_arrays([pa.array(marks), pa.array(times, pa.int64())], ["mark", "times"])
            rare = pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, rare], names)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 10_000):
            marks = [xxhash.xxh64_intdigest(w) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(marks, np.uint64).view(np.int64)), batch["n"]], ["mark", "n"])

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.mapInArrow(
        score,
        f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double,"
        " rare array<struct<mark: bigint, times: bigint>>",
    )
    # Once written, a row's number stays: it tells rows with equal ids apart.
    rows = written(scores.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    seen = F.coalesce("n", F.lit(0))
    rare = (
        rows.select("row", F.explode("rare").alias("rare"))
        .select("row", "rare.*")
        .join(counts.mapInArrow(marked, "mark bigint, n bigint"), "mark", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("times") * F.log10((seen + SMOOTHING) / norm)).alias("base"),
        )
    )
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        "score",
    )
