"""The similarity join against comparing every pair."""

import random

import numpy as np

from cardrisk.llm import storage
from cardrisk.llm.similarity_join import link_classes, sketch, sketches_differ


def plain(rows):
    """Component of each row by comparing all sets; ids are unique."""
    sets = {}
    for i, text in rows:
        words = [w for w in (text or "").lower().replace("\n", " ").split(" ") if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_matches_comparing_every_pair(spark):
    # Texts made up for the test: groups of copies with more and more words changed, chained and shuffled.
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(400))
    shared = [word() for _ in range(60)]
    texts = [None, "", " \n ", "one", "ONE", "one two three", "a b c d e", "a b c d e f", "x " * 30, "x " * 31]
    for length in [6, 9, 14, 25, 40, 90, 200, 700]:
        base = [word() for _ in range(length)]
        for _ in range(9):
            texts.append(" ".join(base))
            for _ in range(rng.choice([0, 1, 1, 2, length // 60 + 1])):
                at = rng.randrange(len(base))
                base[at : at + rng.choice([0, 1, 1])] = [word()]
    texts += [" ".join([word() for _ in range(30)] + shared) for _ in range(12)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i + 7, t, "x") for i, t in rows], "doc_id long, text string, n_shingles string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_classes(docs.repartition(6)).collect()}
    assert got == plain([(i + 7, t) for i, t in rows])
    assert len({c for _, c in got.values()}) < len(rows) - 30


def test_rows_without_id_and_repeated_rows(spark):
    # Texts made up for the test.
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (3, "a b c d e f")]
    got = link_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (3, 3), (4, 3), (4, 3)]
    assert link_classes(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_documents_with_several_texts(spark):
    # Texts made up for the test: document 5 has a copy of 2's text and one that 9 nearly copies; 7 and 8 copy its third.
    words = lambda start: [f"w{k}" for k in range(start, start + 60)]
    first, second, third, other = (" ".join(words(s)) for s in (0, 100, 200, 300))
    near = " ".join(words(100)[:-1] + ["end"])
    rows = [(5, second), (5, first), (5, third), (2, first), (9, near), (7, third), (8, third), (3, other), (3, None)]
    got = link_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 2) for i in (2, 5, 7, 8, 9)} | {(3, 3)}


def test_many_near_copies_of_one_text(spark):
    # Made up for the test: one text with one word changed at each place in turn, and one half of it that links with nothing.
    base = [f"w{k}" for k in range(400)]
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(400)] * 5 + [" ".join(base[:200])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r.component_id: r["count"] for r in link_classes(docs).groupBy("component_id").count().collect()}
    assert counts == {0: 2000, 2000: 1}


def test_sets_and_shuffles_are_removed_once_used(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "checkpoint_dir", lambda spark: str(tmp_path))
    # Texts made up for the test.
    rows = [(i, " ".join(f"w{i // 2}-{k}" for k in range(60))) for i in range(40)]
    got = link_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, i // 2 * 2) for i in range(40)}
    left = {folder.name.rsplit("-", 1)[0] for folder in tmp_path.iterdir()}
    assert "set-sizes" in left and not left & {"shingle-sets", "distinct-sets", "fingerprints", "meetings", "open-meetings"}
    assert spark.conf.get(storage.SHUFFLE_CLEANUP) == "false"


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(2)
    for size in (1, 30, 33, 500):
        x = rng.integers(0, 1 << 63, size, np.uint64)
        y = np.concatenate([x[size // 8 :], rng.integers(0, 1 << 63, size // 4 + 1, np.uint64)])
        assert sketches_differ(sketch(x), sketch(y)) <= len(np.setxor1d(x, y))
