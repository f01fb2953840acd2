"""Token-id files: ids of all documents in doc_id order, Huffman coded in blocks.

A file is a sequence of blocks, each followed by a newline. A block holds whole
documents and can be decoded on its own:

    b"TKB1", then unsigned 64-bit little-endian counts: documents, tokens, bytes of
    the codebook, bytes of the codes
    per document: doc_id (signed 64 bit), ids (unsigned 64 bit), 1 byte: doc_id known
    codebook: zlib-packed code length of every id of the vocabulary, one byte each
    bit offset (unsigned 64 bit) of every 256th id, then the codes
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.llm import huffman
from cardrisk.llm.storage import read_files, write_frames, written
from cardrisk.llm.tokens import loaded
from cardrisk.llm.words import slices

MAGIC = b"TKB1"
BLOCK = 1 << 20


def pack_block(doc_ids: list, sizes: np.ndarray, ids: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> bytes:
    bits, checkpoints = huffman.encode(ids, lengths, code)
    book = zlib.compress(lengths.tobytes())
    return b"".join(
        [
            MAGIC,
            np.array([len(doc_ids), len(ids), len(book), len(bits)], "<u8").tobytes(),
            np.array([0 if i is None else i for i in doc_ids], "<i8").tobytes(),
            sizes.astype("<u8").tobytes(),
            bytes(i is not None for i in doc_ids),
            book,
            checkpoints.astype("<u8").tobytes(),
            bits,
        ]
    )


def blocks(content: bytes, decode: bool = True) -> Iterator[tuple[int, list, np.ndarray, np.ndarray | None]]:
    """(tokens, doc_ids, ids per document, ids or None) of each block of a file."""
    at, data = 0, memoryview(content)
    while at < len(data):
        if data[at : at + 4] != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        docs, tokens, book, coded = (int(n) for n in np.frombuffer(data, "<u8", 4, at + 4))
        at += 36
        checkpoints = -(-tokens // huffman.STRIDE)
        parts = []
        for size in (8 * docs, 8 * docs, docs, book, 8 * checkpoints, coded):
            parts.append(data[at : at + size])
            at += size
        at += 1
        known = np.frombuffer(parts[2], np.uint8)
        doc_ids = [int(i) if k else None for i, k in zip(np.frombuffer(parts[0], "<i8"), known)]
        ids = None
        if decode:
            lengths = np.frombuffer(zlib.decompress(parts[3]), np.uint8)
            ids = huffman.decode(bytes(parts[5]), np.frombuffer(parts[4], "<u8"), tokens, lengths)
        yield tokens, doc_ids, np.frombuffer(parts[1], "<u8").astype(np.int64), ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, per_file: int = 16) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text), add ``end_id`` to each, and write them below ``path``.

    A null text is empty. Rows without a doc_id come first; rows that repeat a doc_id
    stay next to each other. Counts over the whole corpus give one code for all files.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(tokenizer)
        if encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token files hold ids of up to 16 bits")
        for batch in slices(batches, 500):
            found = encoder.encode(batch["text"].to_pylist())
            # Ids of up to 16 bits, as Huffman codes of 16 bits need, take half the room.
            ids = [np.frombuffer(f + end, "<u4").astype("<u2", casting="unsafe").tobytes() for f in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in slices(batches):
            total += np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u2"), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    ids = written(texts.mapInArrow(encode, "doc_id bigint, ids binary"), "token-ids")
    counts = np.zeros(1 << 16, np.int64)
    for row in ids.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    lengths = huffman.code_lengths(counts)
    code = huffman.codes(lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, parts, size = [], [], 0
        done = lambda: pa.RecordBatch.from_pydict(
            {
                "block": [
                    pack_block(
                        doc_ids, np.array([len(p) // 2 for p in parts]), np.frombuffer(b"".join(parts), "<u2"), lengths, code
                    )
                ]
            }
        )
        for batch in slices(batches):
            for doc_id, own in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                doc_ids.append(doc_id)
                parts.append(own)
                size += len(own) // 2
                if size >= BLOCK:
                    yield done()
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield done()

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_frames(ordered.mapInArrow(pack, "block binary"), path, b"\n", per_file)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files below ``path``: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are unsigned 32-bit little-endian integers.
    """
    files = read_files(spark, path)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [sum(b[0] for b in blocks(c.as_py(), decode=False)) for c in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(tokens, pa.int64())], ["path", "tokens"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                before = 0
                for tokens, doc_ids, own, ids in blocks(content.as_py()):
                    ends = np.cumsum(own)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "path": [name] * len(doc_ids),
                            "doc_id": pa.array(doc_ids, pa.int64()),
                            "offset": before + ends - own,
                            "n_tokens": own,
                            "ids": [ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, own)],
                        }
                    )
                    before += tokens

    # One row for each file: their names are in doc_id order, those with more digits last.
    earlier = Window.orderBy(F.length("path"), "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(sizes, "path string, tokens bigint").select(
        "path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")
    )
    found = files.mapInArrow(unpack, "path string, doc_id bigint, offset bigint, n_tokens bigint, ids binary")
    return found.join(F.broadcast(starts), "path").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
