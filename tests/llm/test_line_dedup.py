"""Line dedup against a plain reading of its definition."""

import re
from collections import Counter

from cardrisk.llm.line_dedup import drop_shared_lines

STRIP = " \t\n\x0b\x0c\r"


def plain(rows, min_docs):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(STRIP))
    lines = [(text or "").split("\n") for _, text in rows]
    seen = Counter(k for own in lines for k in {key(x) for x in own} if k)
    return [(i, "\n".join(x for x in own if seen[key(x)] < min_docs), len(own)) for (i, _), own in zip(rows, lines)]


def test_matches_the_definition_on_odd_rows(spark):
    # Texts made up for the test.
    rows = [(i, f"Menu |  Home\nown line {i}\n\n\tSHARED É\r\nmenu |  home ") for i in range(12)]
    rows += [(i, f"shared É\nshared é\nown {i} \n") for i in range(12, 15)]
    rows += [(20, None), (21, ""), (22, "\n\n"), (None, "Menu |  home\nx"), (23, "x" * 300_000), (3, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = drop_shared_lines(docs, min_docs=10)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    same = lambda found: sorted(found, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert same((r.doc_id, r.text, r.n_lines) for r in got.collect()) == same(plain(rows, 10))


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(i, "a\nb%d\nA" % i, "n") for i in range(4)], "doc_id int, text string, n_lines string")
    rows = {r.doc_id: r.text for r in drop_shared_lines(docs, min_docs=2, keep_first=True).collect()}
    assert rows == {0: "a\nb0", 1: "b1", 2: "b2", 3: "b3"}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
