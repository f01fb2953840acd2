"""Which hashes occur more than once in a corpus: a pair of Bloom filters.

One filter holds what was seen once, the other what was seen again. Each task
fills both for its own rows; merging them moves a position that two tasks saw
into the second filter. The second filter never misses a repeated hash. It can
name some unique ones, the more the fuller it is, so callers confirm what it finds.

Where a corpus has more hashes than a shared filter can tell apart, :func:`in_company`
compares them in parts, each in a task of its own, and shares only a filter of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from cardrisk.llm.storage import written
from cardrisk.llm.words import mixed, slices

#: Hashes that a task holds before it hands on their positions.
BUFFER = 1 << 21
SEGMENT = 22


class RepeatFilter:
    """The filter of repeated hashes, of ``2 ** bits`` bits, shared with all executors."""

    def __init__(self, held: Broadcast, bits: int, probes: int):
        self.held, self.bits, self.probes = held, bits, probes

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, whether it may occur more than once in the corpus."""
        table = np.frombuffer(self.held.value, dtype=np.uint8)
        found = np.ones(len(hashes), dtype=bool)
        for probe in range(self.probes):
            at = _positions(hashes, probe, self.bits)
            found &= (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def release(self) -> None:
        """Free the filter everywhere, once the table that was made with it is written."""
        self.held.destroy()


def filter_bits(rows: int, per_row: int, largest: int) -> int:
    """log2 of the filter's size: some bits for each expected hash, within a fixed bound.

    Beyond the bound the filter lets more unique hashes pass, which costs time and
    changes no result.
    """
    return int(min(largest, max(SEGMENT, np.ceil(np.log2(max(1, rows * per_row))))))


def _positions(hashes: np.ndarray, probe: int, bits: int) -> np.ndarray:
    again = mixed(hashes + np.uint64(probe * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) if probe else hashes
    return again >> np.uint64(64 - bits)


def build(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], bits: int, probes: int) -> RepeatFilter:
    """Fill the filters from ``df``. ``hashes_of`` gives the 64-bit hashes of a batch, those
    of one document without repeats."""

    def positions(hashes: np.ndarray) -> np.ndarray:
        at = np.concatenate([_positions(hashes, p, bits) for p in range(probes)])
        if probes > 1:  # the first probe keeps the order of the hashes
            at.sort()
        return at[np.append(True, at[1:] != at[:-1])] if len(at) else at

    def rows(hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes = np.sort(hashes)
        again = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
        once, twice = (positions(h) for h in (hashes, again))
        segments = np.arange(1 << (bits - SEGMENT), dtype=np.uint64) << np.uint64(SEGMENT)
        cuts = [np.append(np.searchsorted(at, segments), len(at)) for at in (once, twice)]
        once, twice = ((at & np.uint64((1 << SEGMENT) - 1)).astype(np.uint32) for at in (once, twice))
        for k in range(len(segments)):
            (a, b), (c, d) = (cut[k : k + 2] for cut in cuts)
            if b > a:
                yield pa.RecordBatch.from_pydict(
                    {"segment": pa.array([k], pa.int32()), "once": [once[a:b].tobytes()], "twice": [twice[c:d].tobytes()]}
                )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(hashes_of(batch))
            n += len(held[-1])
            if n >= BUFFER:
                yield from rows(np.concatenate(held))
                held, n = [], 0
        if n:
            yield from rows(np.concatenate(held))

    def packed(segment: int, flags: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(flags, bitorder="little").tobytes()
        return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [bits]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] != current:
                    if current is not None:
                        yield packed(current, twice)
                    current, once, twice = row["segment"], np.zeros(1 << SEGMENT, bool), np.zeros(1 << SEGMENT, bool)
                at = np.frombuffer(row["once"], dtype=np.uint32)
                twice[at[once[at]]] = True
                twice[np.frombuffer(row["twice"], dtype=np.uint32)] = True
                once[at] = True
        if current is not None:
            yield packed(current, twice)

    parts = (
        df.mapInArrow(fill, "segment int, once binary, twice binary")
        .repartition(1 << (bits - SEGMENT), "segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merge, "segment int, bits binary")
    )
    table = bytearray(1 << (bits - 3))
    for part in written(parts, "repeat-filter").toLocalIterator():  # the driver holds one segment besides the filter
        start = part["segment"] << (SEGMENT - 3)
        table[start : start + len(part["bits"])] = part["bits"]
    return RepeatFilter(df.sparkSession.sparkContext.broadcast(table), bits, probes)


def _packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as the bytes of their steps, all lowest ones first, which Spark compresses well."""
    return np.diff(ascending.astype(np.uint32), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(held: bytes) -> np.ndarray:
    steps = np.frombuffer(held, np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint32).ravel(), dtype=np.int64)


def in_company(
    df: DataFrame, sets_of: Callable[[pa.RecordBatch], tuple[list[int], list[int], list[np.ndarray]]], rows: int, per_row: int
) -> RepeatFilter:
    """A filter of those texts that share enough of their hashes with the rest of the corpus.

    ``sets_of`` gives for each text of a batch a key, the most hashes that it may have for
    itself, and its distinct hashes. The filter holds the keys of all texts within their
    bound and a few others. The table of positions has ``per_row`` bits for each of the
    ``rows`` texts. No task or executor holds more than a segment of it, so it stays as
    sparse for a large corpus as for a small one.
    """
    bits, low = filter_bits(rows, per_row, 44), np.uint64(0xFFFF)
    segments = np.arange((1 << (bits - SEGMENT)) + 1, dtype=np.uint64) << np.uint64(SEGMENT)
    inside = np.uint64((1 << SEGMENT) - 1)

    def block(number: int, held: list[tuple]) -> pa.RecordBatch:
        keys, bounds, sets = ([v for part in column for v in part] for column in zip(*held))
        owners = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(s) for s in sets])
        at = np.sort(np.concatenate(sets) & ~low | owners)
        owners, at = (at & low).astype(np.uint16), at >> np.uint64(64 - bits)
        first = np.append(True, at[1:] != at[:-1])[: len(at)]
        single = first & np.append(first[1:], True)[: len(at)]
        once, twice, owners = at[single], at[first & ~single], owners[single]
        cuts, others = np.searchsorted(once, segments), np.searchsorted(twice, segments)
        once, twice = once & inside, twice & inside
        count = len(segments) - 1
        texts = [None] * count
        texts[number % count] = np.array(keys, np.uint64).tobytes() + np.array(bounds, np.int64).tobytes()
        return pa.RecordBatch.from_pydict(
            {
                "segment": pa.array(range(count), pa.int32()),
                "block": pa.array([number] * count, pa.int64()),
                "once": [_packed(once[a:b]) for a, b in zip(cuts, cuts[1:])],
                "owners": [owners[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                "twice": [_packed(twice[a:b]) for a, b in zip(others, others[1:])],
                "texts": pa.array(texts, pa.binary()),
            }
        )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, n, texts = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in slices(batches, 500):
            held.append(sets_of(batch))
            n, texts = n + sum(map(len, held[-1][2])), texts + batch.num_rows
            if n >= BUFFER or texts > int(low) - 500:
                yield block(number, held)
                number, held, n, texts = number + 1, [], 0, 0
        if held:
            yield block(number, held)

    def groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[dict]]:
        for _, found in groupby((row for batch in batches for row in batch.to_pylist()), lambda row: row[column]):
            yield list(found)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in groups(batches, "segment"):
            once, twice = np.zeros(1 << SEGMENT, bool), np.zeros(1 << SEGMENT, bool)
            places = [_unpacked(row["once"]) for row in found]
            for row, at in zip(found, places):
                twice[at[once[at]]] = True
                twice[_unpacked(row["twice"])] = True
                once[at] = True
            alone = [np.sort(np.frombuffer(row["owners"], np.uint16)[~twice[at]]) for row, at in zip(found, places)]
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([row["block"] for row in found], pa.int64()),
                    "alone": [_packed(a) for a in alone],
                    "texts": pa.array([row["texts"] for row in found], pa.binary()),
                }
            )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in groups(batches, "block"):
            (texts,) = (row["texts"] for row in found if row["texts"] is not None)
            keys, bounds = np.frombuffer(texts, np.uint64).reshape(2, -1)
            alone = np.bincount(np.concatenate([_unpacked(row["alone"]) for row in found]), minlength=len(keys))
            yield pa.RecordBatch.from_pydict({"keys": [keys[alone <= bounds.view(np.int64)].tobytes()]})

    met = (
        df.mapInArrow(fill, "segment int, block bigint, once binary, owners binary, twice binary, texts binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(meet, "block bigint, alone binary, texts binary")
    )
    judged = met.repartition("block").sortWithinPartitions("block").mapInArrow(judge, "keys binary")
    size = filter_bits(rows, 16, 28)
    table = np.zeros(1 << (size - 3), np.uint8)
    for part in written(judged, "texts-in-company").toLocalIterator():
        at = _positions(np.frombuffer(part["keys"], np.uint64), 0, size)
        np.bitwise_or.at(table, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    return RepeatFilter(df.sparkSession.sparkContext.broadcast(table.tobytes()), size, 1)
