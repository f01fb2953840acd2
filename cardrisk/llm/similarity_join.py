"""Find all documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

1. Shingles are compared in parts to find those that occur in one document only. With
   more than a quarter of such shingles a document can't link with any other; most
   documents of a corpus leave here.
2. The hash range of shingles is cut into more segments than two similar sets can
   differ in, so they agree on a whole segment (pigeonhole). Sets meet by the
   fingerprints of their segments, within a band of sizes.
3. Each set is compared with the most typical set it meets. Sets that hang together
   then are not compared again, so a large group of near copies doesn't cost all its
   pairs. Of the other meetings only those leave the join whose short sketches allow a
   link; they are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm import repeats
from cardrisk.llm.components import components
from cardrisk.llm.storage import discard, written
from cardrisk.llm.words import mixed, slices, text_bytes

SHINGLE = 5
#: Any odd number with bits all over: word hashes are random already.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Ratio of the largest to the smallest set in a band of sizes.
BAND = 1.25
#: Words of 64 bits in the short sketch that the join on fingerprints itself compares.
SHORT = 8


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, np.uint64)
    for k in range(width):
        total = total * FACTOR + hashes[k : k + last]
    return _distinct(mixed(total))


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def band_of(n: int) -> int:
    return int(np.log(n) / np.log(BAND) + 1e-9)


@lru_cache(maxsize=None)
def band_plan(band: int) -> tuple[int, int, int]:
    """(exact, loose, spare) for a band of sizes: how the hash range is cut, for pairs whose smaller set is in the band.

    Sets of a and b >= a shingles are similar only if b <= 4a/3, and then differ in at
    most (a + b) / 7 <= a / 3 shingles. An exact segment meets if the sets agree on it
    and so accounts for one difference if not; a loose one also meets if one shingle
    is missing on a side (one-deletion neighbourhood) and accounts for two. Together
    they account for ``spare`` more than the differences there can be, which makes up
    for segments that are empty. Loose segments write a fingerprint for each shingle,
    short exact ones meet by chance; the split with the least estimated cost is taken.
    """
    size = BAND ** (band + 0.5)
    differences = int(BAND ** (band + 1) + 1) // 3
    spare = differences // 6 + 1

    def cost(loose: int) -> float:
        exact = max(0, differences + spare - 2 * loose)
        mean = size / (exact + loose)
        by_chance = np.exp(-mean) * (1 + mean) * (exact + loose)
        return exact + loose * (1 + mean) + 6 * by_chance

    loose = min(range((differences + spare + 1) // 2 + 1), key=cost)
    return max(0, differences + spare - 2 * loose), loose, spare


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """What a set of shingles meets others by: at least one value in common with every similar set."""
    n, out = len(hashes), []
    parts = mixed(hashes)
    for band in range(band_of(-(-3 * n // 4)), band_of(n) + 1):
        exact, loose, spare = band_plan(band)
        count = exact + loose
        segment = ((parts >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        held = np.bincount(segment, minlength=count)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes[order], dtype=np.uint64)])
        ends = np.cumsum(held)
        sums = sums[ends] - sums[ends - held]
        salt = mixed(np.arange(count, dtype=np.uint64) + np.uint64(band << 32))
        is_loose = np.arange(count) >= exact
        # What a pair can't meet by when only segments that aren't empty count.
        weak = np.sum(np.where(is_loose, np.maximum(0, 2 - held), held == 0))
        removed = is_loose[segment]
        values = np.concatenate([sums, sums[segment[removed]] - hashes[removed]])
        salts = np.concatenate([salt, salt[segment[removed]]])
        if weak < spare:
            salts, values = salts[values != 0], values[values != 0]
        out.append(mixed(mixed(values) + salts))
    return _distinct(np.concatenate(out))


def sketch(hashes: np.ndarray, buckets: int = 0) -> bytes:
    """Parity of the number of shingles in each bucket, of which there are a power of two, at least 2n unless given.

    Two sketches differ in no more bits than the sets in shingles, which rules out most
    pairs at a small part of the sets' size.
    """
    buckets = buckets or 1 << max(6, int(2 * len(hashes) - 1).bit_length())
    counts = np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def sketches_differ(x: bytes, y: bytes) -> int:
    """In how many shingles two sets differ at least; the longer sketch is folded to the shorter one's length."""
    x, y = (np.frombuffer(v, np.uint8) for v in (x, y))
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def _sets(docs: DataFrame, text: str) -> DataFrame:
    """Per row doc_id, n_shingles, key (digest of the set) and, where a link is possible, the set and its sketches."""
    texts = docs.select("doc_id", text_bytes(text).alias("text"))
    own = lambda batch: [shingles(t) for t in batch["text"].to_pylist()]
    keys = lambda batch: [xxhash.xxh3_64_intdigest(t) for t in batch["text"].to_pylist()]

    def bounded(batch: pa.RecordBatch) -> tuple[list[int], list[int], list[np.ndarray]]:
        sets = own(batch)
        # Half of all shingles shows well enough how many a document has for itself.
        return keys(batch), [len(s) // 4 if len(s) else -1 for s in sets], [s[s & np.uint64(1) == 0] for s in sets]

    seen = repeats.in_company(texts.select("text"), bounded, docs.count(), 2048)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            sets = own(batch)
            sizes = np.array([len(s) for s in sets])
            linkable = (sizes > 0) & seen.repeated(np.array(keys(batch), np.uint64))
            held = [s.tobytes() if ok else None for s, ok in zip(sets, linkable)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array([h and xxhash.xxh3_128_digest(h) for h in held], pa.binary()),
                    pa.array([h and sketch(s) for h, s in zip(held, sets)], pa.binary()),
                    pa.array(
                        [h and np.frombuffer(sketch(s, 64 * SHORT), np.int64) for h, s in zip(held, sets)],
                        pa.list_(pa.int64()),
                    ),
                    pa.array(held, pa.binary()),
                ],
                ["doc_id", "n_shingles", "key", "sketch", "short", "shingles"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_shingles bigint, key binary, sketch binary, short array<bigint>, shingles binary"
    sets = written(texts.mapInArrow(compare, columns), "shingle-sets")
    seen.release()
    return sets


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets have a similarity of 0.75 or more."""

    def could(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, y, total = (batch[c].to_pylist() for c in ("x", "y", "total"))
            keep = [7 * sketches_differ(*row[:2]) <= row[2] for row in zip(x, y, total)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def are(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            keep = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= 75 * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def beside(found: DataFrame, column: str) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("n_shingles").alias("n"), F.col(column).alias("x"))
        right = sets.select(F.col("id").alias("b"), F.col("n_shingles").alias("m"), F.col(column).alias("y"))
        return found.join(left, "a").join(right, "b")

    kind = sets.schema["id"].dataType.simpleString()
    sized = beside(pairs, "sketch").filter("3 * greatest(n, m) <= 4 * least(n, m)")
    near = sized.select("a", "b", "x", "y", (F.col("n") + F.col("m")).alias("total")).mapInArrow(could, f"a {kind}, b {kind}")
    return beside(written(near, "near-pairs"), "shingles").select("a", "b", "x", "y").mapInArrow(are, f"a {kind}, b {kind}")


def link_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    Two documents link when 100 * common shingles >= 75 * all their shingles.
    ``component_id`` is the smallest doc_id reachable by links, the document's own
    included. Null, empty and blank texts have no shingles and link with nothing; a
    row without a doc_id links with nothing and has no component. Rows that share a
    doc_id are one document with several texts, any of which may link.
    """
    sets = _sets(docs, text)
    could = sets.filter("key is not null and doc_id is not null")
    copies = could.groupBy("key").agg(F.min("doc_id").alias("id"))
    member = written(could.select("doc_id", "key").join(copies, "key").select("doc_id", "id").distinct(), "copies")
    chosen = member.filter("doc_id = id").select("id").distinct()
    distinct = written(
        could.join(chosen, could["doc_id"] == chosen["id"])
        .select("id", "key", "n_shingles", "sketch", "short", "shingles")
        .dropDuplicates(["id", "key"])
        .drop("key"),
        "distinct-sets",
    )
    # The sets of all documents take more room than any other table here; from now on only their sizes are read.
    sizes = written(sets.select("doc_id", "n_shingles"), "set-sizes")
    discard(sets)
    # Other documents may stand for some texts of a document that has several; it links with them.
    several = member.groupBy("doc_id").agg(F.min("id").alias("b"), F.max("id").alias("last")).filter("b < last").drop("last")
    own = member.join(several, "doc_id").filter("id > b").select(F.col("id").alias("a"), "b")

    marks_of = lambda batch: [fingerprints(np.frombuffer(s, np.uint64)) for s in batch["shingles"].to_pylist()]
    all_marks = lambda batch: np.concatenate([np.concatenate(marks_of(part)) for part in slices([batch], 200)])
    shared = repeats.build(
        distinct.select("shingles"), all_marks, repeats.filter_bits(distinct.count(), 4096, 28), probes=1
    )

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            found = marks_of(batch)
            rows, marks = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
            meets = shared.repeated(marks)
            alone = np.bincount(rows[~meets], minlength=len(found))
            rows = rows[meets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks[meets].view(np.int64)), batch["id"].take(pa.array(rows)), pa.array(alone[rows], pa.int64())],
                ["mark", "id", "alone"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    posts = written(distinct.select("id", "shingles").mapInArrow(post, f"mark bigint, id {kind}, alone bigint"), "fingerprints")
    shared.release()
    # The head of a meeting is the set with the fewest fingerprints of its own: the text that the others are copies of.
    heads = posts.groupBy("mark").agg(F.min_by("id", "alone").alias("head"), F.min("id").alias("first"), F.max("id").alias("last"))
    # Written before the join, which Spark can then split where very many sets share a fingerprint.
    heads = written(heads.filter("first < last").select("mark", "head"), "heads")
    met = written(posts.select("mark", "id").join(heads, "mark"), "meetings")
    discard(posts, heads)
    # Most sets in a group of near copies link with the head they have most in common with ...
    nearest = (
        met.filter("id <> head")
        .groupBy("id", "head")
        .agg(F.count("*").alias("n"))
        .groupBy(F.col("id").alias("a"))
        .agg(F.max(F.struct("n", "head"))["head"].alias("b"))
    )
    links = written(_similar(nearest, distinct).unionByName(own), "links")
    groups = written(components(links), "groups")
    # ... and only sets of different groups that share a fingerprint are left to compare, first by their short sketches.
    component = F.coalesce("component", "id")
    placed = met.select("mark", "id").join(groups, "id", "left")
    apart = placed.groupBy("mark").agg(F.min(component).alias("low"), F.max(component).alias("high")).filter("low < high")
    apart = written(apart.select("mark"), "open-marks")
    open_ = met.select("mark", "id").join(apart, "mark").join(groups, "id", "left").withColumn("component", component)
    open_ = open_.join(distinct.select("id", "n_shingles", "short"), "id")
    open_ = written(open_, "open-meetings")
    one, other = open_.alias("one"), open_.alias("other")
    differ = sum(F.bit_count(F.col("one.short")[k].bitwiseXOR(F.col("other.short")[k])) for k in range(SHORT))
    pairs = one.join(
        other,
        F.expr("one.mark = other.mark and one.id < other.id and one.component <> other.component")
        & (7 * differ <= F.col("one.n_shingles") + F.col("other.n_shingles")),
    )
    more = _similar(pairs.select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct(), distinct)
    groups = components(links.unionByName(more))
    discard(distinct, met, apart, open_, links)
    classes = member.join(groups, "id", "left").groupBy(F.col("doc_id").alias("_id")).agg(F.min(component).alias("component_id"))
    return sizes.join(classes, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
