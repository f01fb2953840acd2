"""Mixing: targets against a plain water-filling, and what the plan takes against the targets."""

import pytest

from cardrisk.llm import mixing


def plain_targets(sizes, weights, cap):
    """Share by weight, cut at the caps, share the excess among the others, until nothing is over."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > cap * sizes[s]}
        if not over:
            return out | share
        for s in over:
            out[s] = cap * sizes[s]
            left -= out[s]
        open_ -= over
    return out


def test_targets_and_takings(spark):
    rows = [(i, src, n) for i, (src, n) in enumerate(
        [("a", 1 + i % 50) for i in range(300)] + [("b", 40)] * 200 + [("Z", 7)] * 20 + [(None, 3)] * 50 + [("é", 9)] * 900 + [("0", 0)] * 3
    )]
    sized = spark.createDataFrame([(*r, 0.1 + r[0] % 9 / 10) for r in rows], "doc_id long, source string, size long, quality double")
    got = mixing.plan(sized.repartition(3)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    want = plain_targets(sizes, (5, 2, 1), 3)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == ({size} if size else {0})
        assert all(r.target == pytest.approx(want[source]) for r in own)
        assert abs(sum(r.times * r["size"] for r in own) - want[source]) <= max(r["size"] for r in own)
        assert max(r.times for r in own) - min(r.times for r in own) <= 1 and max(r.times for r in own) <= 3
    again = {r.doc_id: r.times for r in mixing.plan(sized).collect()}
    assert again == {r.doc_id: r.times for r in got}


def test_better_documents_are_taken_more_often(spark):
    sized = spark.range(6000).selectExpr(
        "id as doc_id", "if(id < 4000, 'a', 'b') as source", "10L as size", "if(id % 2 = 0, 1.0d, 0.2d) as quality"
    )
    taken = {r.good: r.n for r in mixing.plan(sized, weights=(1, 1.7)).filter("source = 'a'").groupBy((sized.doc_id % 2 == 0).alias("good")).sum("times").toDF("good", "n").collect()}
    assert taken[True] > 1.5 * taken[False]


def test_mixed_repeats_rows_and_keeps_columns(spark):
    # Texts made up for the test.
    rows = [(i, "word " * 20, "a", "x") for i in range(10)] + [(i, "word " * 20, "b", "x") for i in range(10, 100)]
    rows += [(None, None, None, "x"), (100, "", "c", None), (5, "word " * 20, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    assert sum(r.source == "a" for r in out.collect()) == 33
    assert mixing.mixed(docs.limit(0)).count() == 0
