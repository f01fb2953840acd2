import hashlib
import math
import re
from zlib import crc32

from cardrisk.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TARGET = ["the sea is blue and the sky is blue", "Ça va? 12 blue", None, "..."]


def features(text, longest):
    held = WORD.findall((text or "").encode().lower().decode())
    return held, [" ".join(held[i : i + n]) for n in range(1, longest + 1) for i in range(len(held) - n + 1)]


def expected(docs, percent, longest, buckets, least_words, seed):
    """The definition in plain Python: gains from bucket counts, mean gain, noise, then ranks."""
    counts = []
    for texts in ([t for _, t in docs], TARGET):
        held = [0] * buckets
        for text in texts:
            for feature in features(text, longest)[1]:
                held[crc32(feature.encode()) % buckets] += 1
        counts.append(held)
    s, t = counts
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for doc, text in docs:
        held, found = features(text, longest)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in found) // max(1, len(found))
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc, len(held), len(found), weight, score))
    fit = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0, r[3], r[2]))
    drawn = fit[: percent * len(fit) // 100]
    ranked = [(*r, i + 1) for i, r in enumerate(drawn)]
    for r in drawn:
        rows.remove(r)
    return sorted([*ranked, *((*r, None) for r in rows)], key=repr)


def test_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 40)  # texts are cut into pieces here as only giants are otherwise
    words = "The sea, is blue! une étoile — Çà et là; 42 ships sail on a sky of ink".split(" ")
    docs = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, i % 23 + 1))) for i in range(300)]
    docs += [(5, "the sea is blue " * 4), (5, "the sea is blue " * 4), (None, "the sky is blue " * 5), (900, None), (901, ""), (902, "?!")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    for longest in (1, 3):
        settings = {"percent": 30, "longest": longest, "buckets": 97, "least_words": 12, "seed": 7}
        rows = importance.resampled(df, target, **settings).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
        assert sorted(map(tuple, rows.collect()), key=repr) == expected(docs, **settings)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    target = spark.createDataFrame([("a b",)], "text string")
    assert importance.resampled(docs.limit(0), target).count() == 0
    assert importance.resampled(docs, target.limit(0), percent=100, least_words=1).first()["rank"] == 1
