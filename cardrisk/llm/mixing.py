"""Mix sources to target weights: how often each document is taken so that every source nears its share.

A source that should give more words than it has repeats whole epochs; the rest is
a weighted sample without replacement. Each document gets an exponential key
divided by its quality weight, and the smallest keys are taken until the budget of
words is used up (Efraimidis and Spirakis). Only documents near the end of that
budget have to be put in order: keys are cut into ranges, whole ranges are summed,
and just the range in which the budget ends is sorted, so a source with most of
the corpus is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.storage import written
from cardrisk.llm.words import SPACE

#: Key ranges per source; one of them is sorted.
RANGES = 1 << 16


def word_count(text: str = "text") -> Column:
    """Words between white space; a null text has none."""
    words = F.split(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), f"{SPACE}+")
    return F.size(F.array_remove(words, "")).cast("long")


def letter_share(text: str = "text") -> Column:
    """A quality weight from 0.05 to 1: the share of letters and white space in the text."""
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rest = F.length(F.regexp_replace(value, r"[\p{L}\p{M}\s]+", ""))
    return F.greatest(F.lit(0.05), 1 - rest / F.greatest(F.length(value), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Per source its size and target; ``sizes`` has a row (source, source_size) for each.

    Sources in code-point order, null last, take the ``weights`` in turn and share the
    sum of all sizes by weight. None gets more than ``max_epochs`` times its size; what
    is over goes to the others by weight. So the target is min(cap, weight * level)
    with one level for all, found by filling sources in the order of cap / weight. The
    table has a row for each source of a mix, which one task can order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place, F.lit(len(weights))))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    filled = caps.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
    # The first source that stays under its cap sets the level of all later ones.
    common = F.min(F.when(F.col("fits"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return filled.withColumn("common", common).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")
    )


def plan(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """How often to take each document: adds source_size, target and times (long) to
    ``sized``, which has the columns doc_id, source, size and quality (above 0).

    The document at which a source's budget ends is taken if more than half of it fits,
    so the words taken miss the target by at most half a document. Keys depend on
    doc_id and ``seed`` alone: reruns agree, and rows with the same doc_id and quality
    are taken together. Documents without words are taken once per whole epoch.
    ``sized`` is read several times; pass a written table.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = F.pow(uniform, 1 / F.col("quality"))  # falls as the exponential key grows
    keyed = sized.withColumn("key", 1 - key).withColumn("range", F.floor(F.col("key") * RANGES))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    goals = (
        source_targets(sources, weights, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
    )
    own = lambda df: df["source"].eqNullSafe(goals["_source"])
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    goals = written(
        ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(goals, own(ranges))
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("_source", "source_size", "target", "epochs", "rest", "before", F.col("range").alias("end_range")),
        "mix-targets",
    )
    placed = keyed.join(goals, own(keyed), "left")
    up_to = Window.partitionBy("source", "range").orderBy("key", "doc_id")
    reached = F.col("before") + F.sum("size").over(up_to) - F.col("size") / 2
    inside = (F.col("range") < F.col("end_range")) | ((F.col("range") == F.col("end_range")) & (reached <= F.col("rest")))
    times = F.col("epochs") + F.when(inside & (F.col("size") > 0), 1).otherwise(0)
    return placed.select(
        *(c for c in sized.columns if c not in ("source_size", "target", "times")),
        F.coalesce("source_size", F.lit(0).cast("long")).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(times, F.lit(0)).cast("long").alias("times"),
    )


def sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """The table that :func:`plan` reads, written once: doc_id, source, size, quality."""
    return written(docs.select("doc_id", "source", word_count(text).alias("size"), letter_share(text).alias("quality")), "mix-sizes")


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row repeated as often as :func:`plan` takes it; rows it doesn't take are gone.

    Rows are matched by doc_id and source, nulls included, and keep their columns.
    """
    taken = plan(sizes(docs), **settings).filter("times > 0").groupBy(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source")
    ).agg(F.max("times").alias("_times"))
    match = docs["doc_id"].eqNullSafe(taken["_id"]) & docs["source"].eqNullSafe(taken["_source"])
    repeats = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return docs.join(taken, match).withColumn("_times", repeats).select(*(docs[c] for c in docs.columns))
