import re

from pyspark.sql import functions as F

from cardrisk.llm import benchmark_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Made up for the test: passages that recur in other texts with other case, marks and spacing.
ITEMS = [
    (1, "One two three four five six"),
    (2, "Überall wächst étoile 7 mal im Jahr"),
    (3, "short"),
    (4, "one TWO three, four!"),
    (4, "another text of the same item"),
    (None, "a passage without a number here"),
    (5, None),
    (6, "?!"),
]
DOCS = [
    (1, "He said: ONE two\nthree -- four five six seven."),
    (2, "nothing to see"),
    (3, None),
    (4, ""),
    (5, "über allem: überall wächst"),
    (5, "Überall WÄCHST étoile 7 mal im jahr und überall wächst étoile 7 mal"),
    (6, "Überall wächst étoile 7 mal. ü"),
    (7, "a short one"),
    (8, "a passage without a number here, a passage without a number"),
    (9, "one two three " * 3000 + "one two three four"),
    (None, "one two three four"),
    (None, "one two three four"),
]


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


def expected(width):
    windows = {}
    for item, text in ITEMS:
        held = words(text)
        size = min(width, len(held))
        for i in range(len(held) - size + 1 if held else 0):
            windows.setdefault(tuple(held[i : i + size]), set()).add(item)
    rows = []
    for doc, text in DOCS:
        held, hit, items = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(held) - len(window) + 1):
                if tuple(held[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= names - {None}
        rows.append((doc, len(held), len(hit), sorted(items)))
    return sorted(rows, key=repr)


def found(docs, items, width):
    rows = benchmark_leaks.leaks(docs, items, width, ["doc_id"]).withColumn("n_hit", benchmark_leaks.covered())
    return sorted(((r.doc.doc_id, r.n_words, r.n_hit, sorted(r.item_ids)) for r in rows.collect()), key=repr)


def test_equals_plain_search_with_any_number_of_blocks(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert found(docs, items, 4) == expected(4)
    monkeypatch.setattr(benchmark_leaks, "WINDOWS", 4)
    assert found(docs, items, 4) == expected(4)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert found(docs.limit(0), items, 4) == []
    assert {r[2] for r in found(docs, items.limit(0), 4)} == {0}


def test_cleaning_removes_spans_or_documents_and_keeps_other_columns(spark):
    rows = [
        (1, "- Keep this. One two three, four! And this?", "a"),
        (2, "one two three four now", "b"),
        (3, "Clean,  to the last\tmark …", "c"),
        (4, None, "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    items = spark.createDataFrame(ITEMS[3:4], "item_id long, text string")
    kept = {r.doc_id: (r.text, r.spans) for r in benchmark_leaks.cleaned(docs, items, 4).collect()}
    assert kept == {1: ("- Keep this. And this?", "a"), 3: (rows[2][1], "c"), 4: (None, "d")}
    assert benchmark_leaks.cleaned(docs, items, 4, most=1.0).filter(F.col("doc_id") == 2).first().text == "now"
