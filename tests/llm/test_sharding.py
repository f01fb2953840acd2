"""Shares of the lookup table, how little moves when a shard goes, and placement of odd keys."""

from collections import Counter

from cardrisk.llm import jobs, sharding
from cardrisk.llm.sharding import lookup_table, placed
from cardrisk.llm.storage import shared_folder


def test_shares_follow_weights_and_little_moves():
    shards = {f"shard-{i}": 1.0 + (i == 0) for i in range(9)}
    table = lookup_table(shards, 10_007)
    counts = Counter(table)
    assert abs(counts["shard-0"] - 2 * counts["shard-1"]) <= 3
    assert max(v for k, v in counts.items() if k != "shard-0") - min(counts.values()) <= 1
    less = lookup_table({k: v for k, v in shards.items() if k != "shard-4"}, 10_007)
    moved = sum(a != b for a, b in zip(table, less) if a != "shard-4")
    assert moved < 0.15 * len(table)


def test_placement(spark):
    shards = dict.fromkeys("abc", 1.0)
    docs = spark.createDataFrame([(i, "x", "y") for i in [*range(3000), None, 7]], "doc_id long, shard string, Text string")
    rows = placed(docs, shards, slots=1009).collect()
    table = lookup_table(shards, 1009)
    assert len(rows) == 3002 and all(r.shard == table[r.slot] for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1
    assert min(Counter(r.shard for r in rows).values()) > 850
    assert placed(docs.limit(0), shards, slots=1009).count() == 0


def test_whole_documents_are_stored_by_shard(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "shards")
    monkeypatch.setattr(jobs, "shared_folder", lambda *_: path)
    docs = spark.createDataFrame(
        [(i, f"text {i}", "en", "web", 6) for i in [*range(500), None, 7]],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.shard_placement(spark, str(tmp_path), shards=5).collect()
    table = lookup_table({f"shard-{i:05d}": 1.0 for i in range(5)})
    assert len(rows) == 502 and all(r.shard == table[r.slot] for r in rows)
    for shard in {r.shard for r in rows}:
        own = spark.read.parquet(f"{path}/shard={shard}").collect()
        assert Counter(r.doc_id for r in own) == Counter(r.doc_id for r in rows if r.shard == shard)
        assert all(r.text == f"text {r.doc_id}" for r in own)
    assert sharding.stored(docs.limit(0), {"a": 1.0}, shared_folder(spark, "shards")).count() == 0
