"""Drop lines that many documents share, such as menus, notices and copied passages.

Two passes fill and use a pair of Bloom filters, so only lines that seem to occur
in several documents are shuffled. Those are counted exactly, by 128-bit digests,
and the documents that hold a frequent one are given the digests to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm import repeats
from cardrisk.llm.storage import written
from cardrisk.llm.words import slices, text_bytes


def line_keys(text: bytes) -> list[bytes]:
    """The key of each line: outer white space stripped, A-Z in lower case."""
    return [line.strip() for line in text.lower().split(b"\n")]


def shared_lines(docs: DataFrame, min_docs: int = 10, text: str = "text") -> DataFrame:
    """Digests of the line keys found in at least ``min_docs`` rows, and where: (doc_id, digest, first_id).

    ``first_id`` is the smallest doc_id that holds the line. Blank lines never count.
    """
    texts = docs.select("doc_id", text_bytes(text).alias("text"))

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        found = [xxhash.xxh3_64_intdigest(k) for t in batch["text"].to_pylist() for k in set(line_keys(t)) if k]
        return np.array(found, dtype=np.uint64)

    seen = repeats.build(texts.select("text"), hashes, repeats.filter_bits(docs.count(), 256, 28), probes=3)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, keys = [], []
            for i, value in enumerate(batch["text"].to_pylist()):
                own = [k for k in set(line_keys(value)) if k]
                keys += own
                rows += [i] * len(own)
            hit = np.flatnonzero(seen.repeated(np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)))
            digests = [xxhash.xxh3_128_digest(keys[i]) for i in hit]
            ids = batch["doc_id"].take(pa.array(np.array(rows, dtype=np.int64)[hit]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(digests, pa.binary())], ["doc_id", "digest"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = written(texts.mapInArrow(suspects, f"doc_id {id_type}, digest binary"), "suspected-lines")
    seen.release()
    counts = found.groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    # Written, so that Spark knows its size and can send a short list to all executors.
    frequent = written(counts.filter(F.col("n") >= min_docs).drop("n"), "frequent-lines")
    return found.join(frequent, "digest").select("doc_id", "digest", "first_id")


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, keep_first: bool = False, text: str = "text"
) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    Lines are compared by their key (see :func:`line_keys`) and counted once per row.
    The columns are kept; ``text`` holds the remaining lines, joined by a newline, and
    ``n_lines`` and ``n_dropped`` (long) are added, replacing columns of these names.
    With ``keep_first``, the document with the smallest doc_id keeps the first of its
    lines with that key. A null text counts as one empty line and becomes an empty
    text. Blank lines stay. Repeated rows and rows without a doc_id count as documents
    of their own and are cleaned like any other.
    """
    drops = (
        shared_lines(docs, min_docs, text)
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set(F.struct("digest", (F.col("doc_id") == F.col("first_id")).alias("first"))).alias("_drops"))
    )
    kept = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, lines, dropped = [], [], []
            for value, drop in zip(batch["_text"].to_pylist(), batch["_drops"].to_pylist()):
                own = value.split(b"\n")
                lines.append(len(own))
                if drop:
                    spare = {d["digest"]: keep_first and bool(d["first"]) for d in drop}
                    rest = []
                    for line, key in zip(own, line_keys(value)):
                        digest = xxhash.xxh3_128_digest(key)
                        if not key or digest not in spare:
                            rest.append(line)
                        elif spare[digest]:
                            spare[digest] = False
                            rest.append(line)
                    own = rest
                    value = b"\n".join(own)
                texts.append(value)
                dropped.append(lines[-1] - len(own))
            columns = [batch[f"c{i}"] for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(texts, pa.binary()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                names,
            )

    names = [*(f"c{i}" for i in range(len(kept))), "_text", "n_lines", "n_dropped"]
    own = docs.select(
        F.col("doc_id").alias("_id"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)), text_bytes(text).alias("_text")
    )
    joined = own.join(drops, own["_id"].eqNullSafe(drops["_id"]), "left").select(*names[:-2], "_drops")
    types = [docs.schema[c].dataType.simpleString() for c in kept]
    cleaned = joined.mapInArrow(
        clean, ", ".join(f"{n} {t}" for n, t in zip(names, [*types, "binary", "bigint", "bigint"]))
    )
    back = {c: F.col(f"c{i}").alias(c) for i, c in enumerate(kept)} | {text: F.col("_text").cast("string").alias(text)}
    order = [c for c in docs.columns if c in back]
    return cleaned.select(*(back[c] for c in order), "n_lines", "n_dropped")
