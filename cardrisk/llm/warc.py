"""Write pages as WARC archives and read archives back.

Each record is a gzip member of its own. Of pages with equal content, the one with
the smallest id is stored as a response and the others as revisits that refer to
it. Records hold an HTTP response, so a revisit still tells how long its page is.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.storage import read_files, write_frames
from cardrisk.llm.words import slices, text_bytes

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes that the reader inflates at a time.
STEP = 1 << 16


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writes it after "sha1:"."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record; with ``refers_to``, a revisit without the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}"]
    head += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Block-Digest: sha1:{digest_of(block)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(archive: bytes) -> Iterator[bytes]:
    """The contents of an archive's gzip members in order, inflated step by step."""
    at, size = 0, len(archive)
    while at < size:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if at >= size:
                raise ValueError("the archive ends inside a record")
            step = archive[at : at + STEP]
            parts.append(unpack.decompress(step))
            at += len(step) - len(unpack.unused_data)
        yield b"".join(parts)


def parsed(data: bytes) -> dict:
    """A record's headers and payload. Raises ValueError if a length or digest doesn't match."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    block = rest[:length]
    if not version.startswith("WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record is not framed by its length")
    http, _, payload = block.partition(b"\r\n\r\n")
    checks = [(headers["WARC-Block-Digest"], block)]
    if headers["WARC-Type"] == "response":
        checks.append((headers["WARC-Payload-Digest"], payload))
    for said, content in checks:
        if said != f"sha1:{digest_of(content)}":
            raise ValueError(f"a record's content doesn't match {said}")
    fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return headers | {"payload": payload, "payload_bytes": int(fields["Content-Length"])}


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, per_file: int = 2000) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives below ``path``.

    The payload is the html in UTF-8; null is empty. Equal payloads of at least
    ``min_bytes`` are stored once, with the smallest page_id; rows that repeat that
    page are responses too. A null url becomes about:blank. A row without a page_id
    is written as a response with an empty id.
    """
    pages = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    slim = pages.select("page_id", F.sha1("payload").alias("sha"), F.length("payload").alias("size"))
    slim = slim.filter((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    first = slim.groupBy("sha").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last")
    again = slim.join(first, "sha").filter("page_id > first")
    again = again.groupBy(F.col("page_id").alias("_id"), F.col("sha").alias("_sha")).agg(F.min("first").alias("first"))
    same = (F.col("page_id") == F.col("_id")) & (F.sha1("payload") == F.col("_sha"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [
                _member(record(row["page_id"], row["url"], row["payload"], digest_of(row["payload"]), row["first"]))
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    joined = pages.join(again, same, "left").select("page_id", "url", "payload", "first")
    # An empty gzip member between records is no content to any reader of gzip.
    write_frames(joined.mapInArrow(pack, "record binary"), path, _member(b""), per_file)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, checked against their lengths and digests.

    Columns: page_id, url, payload_bytes and payload_digest of the full payload,
    record_type (response or revisit), refers_to (null for responses) and payload
    (null for revisits).
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(urn[len("<urn:page:") : -1] or -1) if urn and urn != "<urn:page:>" else None
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for data in members(content.as_py()):
                    if not data:
                        continue
                    got = parsed(data)
                    revisit = got["WARC-Type"] == "revisit"
                    rows.append(
                        {
                            "page_id": number(got["WARC-Record-ID"]),
                            "url": got["WARC-Target-URI"],
                            "payload_bytes": got["payload_bytes"],
                            "payload_digest": got["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "record_type": got["WARC-Type"],
                            "refers_to": number(got.get("WARC-Refers-To")),
                            "payload": None if revisit else got["payload"],
                        }
                    )
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    long, text = pa.int64(), pa.string()
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = pa.schema(list(zip(names, [long, text, long, text, text, long, pa.binary()])))
    return read_files(spark, path).mapInArrow(
        unpack,
        "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary",
    )
