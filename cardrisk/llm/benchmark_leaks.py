"""Find and remove benchmark texts in a corpus: documents that share runs of words with test items.

Both sides are cut into words of digits, a-z after lower-casing A-Z, and all
characters beyond ASCII. Every run of ``width`` words of an item is a window; an item
with fewer words is one window. The hashes of all windows go to the tasks as a set,
each task looks up the windows of its documents there, and the few that pass are
compared word by word. A set holds at most ``WINDOWS`` hashes: a larger benchmark is
searched in blocks, with one pass over the documents for each.

Null and empty texts have no words: such documents have no spans, such items are never
found. Items with the same text are all found, rows with the same item_id count as one
item, and an item_id that is null finds spans without being listed. Repeated documents
are rows of their own. An empty table on either side leaves every document clean.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.storage import written

#: Windows looked up in one pass; their hashes take a few megabytes in each task.
WINDOWS = 100_000
#: What lies between two words of a text whose A-Z are lower case.
GAP = r"[\x00-/:-`{-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text column in order."""
    lowered = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, GAP), "")


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Each distinct window of the items: its words joined by spaces, their number, hash and the items that hold it."""
    cut = items.select("item_id", words_of("text").alias("words")).filter("size(words) > 0")
    cut = cut.withColumn("length", F.least(F.size("words"), F.lit(width)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    window = F.slice("words", F.col("start"), F.col("length"))
    return (
        cut.select("item_id", "words", "length", starts.alias("start"))
        .select("item_id", "length", F.array_join(window, " ").alias("window"), F.xxhash64(window).alias("hash"))
        .groupBy("window", "length", "hash")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _passing(hashes: dict[int, list[int]]) -> Column:
    """The windows of ``words`` whose hash is among ``hashes``, which has a list for each window length."""
    found = [
        f"transform(filter(if(size(words) >= {length}, sequence(1, size(words) - {length - 1}), array()),"
        f" i -> xxhash64(slice(words, i, {length})) IN ({', '.join(map(str, values))})),"
        f" i -> struct(i AS start, i + {length} AS stop, array_join(slice(words, i, {length}), ' ') AS window))"
        for length, values in hashes.items()
    ]
    return F.expr(f"concat({', '.join(found)})")


def leaks(docs: DataFrame, items: DataFrame, width: int = 10, carried: list[str] | None = None) -> DataFrame:
    """Per document the benchmark passages that it holds.

    Returns ``doc`` (a struct of the ``carried`` columns, by default all), ``n_words``,
    ``spans`` (place of the first word of each window found, from 1, and of the word
    after its last, in order) and ``item_ids`` (distinct, in no order).
    """
    windows = written(item_windows(items, width), "test-windows")
    blocks = max(1, -(-windows.count() // WINDOWS))
    doc = F.struct(*(F.col(f"`{c}`") for c in carried or docs.columns))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), doc.alias("doc"), "text")
    if blocks > 1:  # the numbers of the rows must be the same in each pass
        rows = written(rows, "numbered-documents")
    rows = rows.select("row", "doc", words_of("text").alias("words"))

    def entry(doc: Column, n_words: Column, start: Column, stop: Column, window: Column) -> Column:
        return F.struct(doc.alias("doc"), n_words.cast("long").alias("n_words"), start.alias("start"), stop.alias("stop"), window.alias("window"))

    no_doc = F.lit(None).cast(rows.schema["doc"].dataType)
    itself = F.array(entry(F.col("doc"), F.size("words"), F.lit(0), F.lit(0), F.lit(None).cast("string")))
    every = None
    for block in range(blocks):
        hashes: dict[int, list[int]] = {}
        for length, value in windows.filter(F.pmod("hash", F.lit(blocks)) == block).select("length", "hash").distinct().collect():
            hashes.setdefault(length, []).append(value)
        found = F.transform("found", lambda w: entry(no_doc, F.lit(None), w["start"], w["stop"], w["window"]))
        if block == 0:  # an entry for the document itself keeps it where nothing is found
            entries = F.concat(itself, found) if hashes else itself
        else:
            entries = found
        part = (rows.withColumn("found", _passing(hashes)) if hashes else rows).select("row", F.inline(entries))
        every = part if every is None else every.unionByName(part)
    matched = every.join(windows.select("window", "item_ids"), "window", "left").filter("n_words IS NOT NULL OR item_ids IS NOT NULL")
    return (
        matched.groupBy("row")
        .agg(
            F.first("doc", ignorenulls=True).alias("doc"),
            F.max("n_words").alias("n_words"),
            F.array_sort(F.collect_set(F.when(F.col("stop") > 0, F.struct("start", "stop")))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        )
        .drop("row")
    )


def covered(spans: str = "spans") -> Column:
    """How many words lie in at least one of the spans, which are in order."""
    step = "(a, s) -> named_struct('upto', greatest(a.upto, s.stop), 'n', a.n + greatest(0, s.stop - greatest(a.upto, s.start)))"
    return F.expr(f"aggregate({spans}, named_struct('upto', 0, 'n', 0), {step}).n").cast("long")


def cleaned(docs: DataFrame, items: DataFrame, width: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: their words go, each with what follows it up to the next word.

    Documents go whole if more than the share ``most`` of their words lies in such
    passages. Clean documents keep their text to the last character.
    """
    found = leaks(docs, items, width).withColumn("n_hit", covered())
    kept = found.filter(F.col("n_hit") <= most * F.col("n_words"))
    word = r"[^\x00-/:-@\[-`{-\x7F]+[\x00-/:-@\[-`{-\x7F]*"
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(f"(?s)({word})"), 1)
    lead = F.regexp_extract(F.col("doc.text"), r"^[\x00-/:-@\[-`{-\x7F]*", 0)
    outside = F.filter("pieces", lambda _, i: ~F.exists("spans", lambda s: (i + 1 >= s["start"]) & (i + 1 < s["stop"])))
    text = F.when(F.col("n_hit") == 0, F.col("doc.text")).otherwise(F.concat(lead, F.array_join(outside, "")))
    return kept.withColumn("pieces", pieces).select(
        *(text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns)
    )
