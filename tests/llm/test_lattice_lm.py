"""The piece lattice against summing all segmentations, and the word model against a plain count."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import lattice_lm
from cardrisk.llm.pieces import Pieces

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_lattice_sums_all_segmentations():
    pieces = Pieces(FILE)
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces.text))))
    lattice = lattice_lm.Lattice(pieces, weights, -1.0)

    def total(text):
        ways = (text[:n] for n in range(1, len(text) + 1))
        return sum(math.exp(lattice.known[w]) * total(text[len(w) :]) for w in ways if w in lattice.known) if text else 1.0

    for word in ["▁the", "▁stations", "▁é,x"]:
        assert lattice.log_probability(word) == pytest.approx(math.log(total(word)))
    assert math.isfinite(lattice.log_probability("▁" + "\U0001f600ab" * 3000))


def test_only_tiny_probabilities_need_logarithms(monkeypatch):
    pieces = Pieces(FILE)
    weights = np.log(np.random.default_rng(2).dirichlet(np.ones(len(pieces.text))))
    lattice, words = lattice_lm.Lattice(pieces, weights, -1.0), ["▁the", "▁é,x", "▁\U0001f600\u2581q"]
    slow, long = [lattice.tiny_log_probability(w) for w in words], "▁" + "xq" * 400
    in_full, seen = lattice.tiny_log_probability(long), []
    monkeypatch.setattr(lattice, "tiny_log_probability", lambda text: seen.append(text) or in_full)
    assert [lattice.log_probability(w) for w in words] == pytest.approx(slow) and not seen
    assert lattice.log_probability(long) == in_full and seen == [long]


def test_word_model_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 5)
    # Texts made up for the test.
    texts = [None, "", "a b A\tc", "a a a z%d", "É é\x0bx\x1cy", "only-%d here", "w " * 20_000]
    rows = [(i, (texts[i % len(texts)] or "").replace("%d", str(i)) if texts[i % len(texts)] is not None else None) for i in range(60)]
    rows += [(None, "a q"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = lambda t: [*(w.decode() for w in (t or "").encode().lower().split()), None]
    out = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if not out(i) for w in words(t))
    norm = sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = [
        (i or -1, out(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), sum(counts.values()),
         pytest.approx(sum(math.log10((counts[w] + 0.1) / norm) for w in words(t))))
        for i, t in rows
    ]
    got = lattice_lm.scored(docs.repartition(5), FILE).collect()
    key = lambda r: (r[0], r[2])
    assert sorted([(r[0] or -1, *r[1:6]) for r in got], key=key) == sorted(want, key=key)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert lattice_lm.scored(docs.limit(0), FILE).count() == 0


def test_held_out_text_is_likelier_than_its_reverse(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    # Without an id the reversed texts are held out too.
    reverse = docs.filter(lattice_lm.held_out()).select(F.lit(None).cast("long").alias("doc_id"), F.reverse("text").alias("text"))
    rows = lattice_lm.scored(docs.unionAll(reverse), FILE).filter("held_out")
    mean = {r.own: r.score for r in rows.groupBy(F.col("doc_id").isNotNull().alias("own")).agg(F.avg("score").alias("score")).collect()}
    assert mean[True] > 0.7 * mean[False]
