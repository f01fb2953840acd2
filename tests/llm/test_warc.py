"""WARC archives: exact round trips, standard gzip, and damage that must be found."""

import base64
import gzip
import hashlib
import os

import pytest

from cardrisk.llm import warc
from cardrisk.llm.storage import shared_folder


def test_round_trip_and_revisits(spark):
    # Pages made up for the test.
    pages = [(5, "http://a/b c\r\nX: y", "same"), (2, None, "same"), (9, "http://é", "same"), (1, "http://x", None), (3, "http://x", "")]
    pages += [(4, "http://x", "\r\n\r\nWARC/1.1\r\n\x1f"), (6, "u", "é" * 200_000), (None, "u", "same"), (2, None, "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    path = shared_folder(spark, "warc-test")
    warc.write_archives(df, path, per_file=2)
    rows = warc.read_archives(spark, path).collect()
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)
    first = {"same": 2, "": 1}
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        to = first.get(html or "", i)
        again = i is not None and to != i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i or 0, len(data), digest, "revisit" if again else "response", to if again else None))
    assert got == sorted(want)
    assert {r.payload.decode() for r in rows if r.payload is not None} == {h or "" for _, _, h in pages}
    files = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")]
    assert sum(gzip.open(f).read().count(b"WARC-Record-ID") for f in files) == len(pages)


def test_damage_is_found():
    data = warc.record(1, "http://x", b"payload", warc.digest_of(b"payload"))
    assert warc.parsed(data)["payload"] == b"payload"
    for bad in (data.replace(b"payload\r", b"payl0ad\r"), data[:-5], data.replace(b"HTTP/1.1", b"HTTP/1.0")):
        with pytest.raises(ValueError):
            warc.parsed(bad)
    with pytest.raises(ValueError):
        list(warc.members(gzip.compress(data)[:-9]))


def test_empty_table(spark):
    path = shared_folder(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
