"""Quality rules as weak supervision: each rule votes or abstains, and their accuracies are learned.

A document is judged by what all rules say together instead of having to pass each
one. Votes are 1 (good), -1 (bad) or 0 (no opinion). Expectation-maximisation over
the counts of equal vote patterns, at most 3 ** rules of them, estimates how often
good and bad documents get each vote of each rule; the posterior probability that a
document is good then follows from its own votes. Everything is a column expression
or an aggregate, so no text leaves the JVM, and both passes read the corpus without
a shuffle of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.words import SPACE

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

#: rule: (votes bad if, votes good if) over the statistics of :func:`with_statistics`; between them it abstains.
RULES = {
    "length": ("n_words < 30", "n_words >= 100"),
    "word_length": ("word_chars not between 3 * n_words and 7 * n_words", "word_chars between 4 * n_words and 6 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "100 * n_symbols <= n_words"),
    "letters": ("100 * n_letters < 90 * word_chars", "100 * n_letters >= 95 * word_chars"),
    "repeated_lines": ("10 * n_dup_lines > 3 * n_lines", "10 * n_dup_lines <= n_lines"),
    "repeated_words": ("10 * n_repeat_words > 2 * n_words", "20 * n_repeat_words <= n_words"),
}
#: Where learning starts: the share of good documents, and how often a rule's vote is right, wrong or missing.
GOOD, RIGHT, WRONG = 0.8, 0.6, 0.1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, though ``use`` mentions it for every array element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of eight words that occurs again in the text."""

    def joined(hashes: Column, width: int) -> Column:
        """Each element hashed with the one ``width`` further on: it then stands for twice as many words."""
        return _bound(
            hashes, lambda h: F.zip_with(h, F.slice(h, width + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))
        )

    def windows(hashes: Column) -> Column:
        return _bound(
            joined(joined(joined(hashes, 1), 2), 4),
            lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        )

    def covered(starts: Column) -> Column:
        gap = lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, gap), F.lit(0), lambda total, x: total + x)

    def repeated(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bound(
            placed,
            lambda p: _bound(
                F.sort_array(
                    F.transform(
                        F.filter(
                            p,
                            lambda x, i: F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False))
                            | ((i > 0) & (x["h"] == F.get(p, F.greatest(i - 1, F.lit(0)))["h"])),
                        ),
                        lambda x: x["i"],
                    )
                ),
                covered,
            ),
        )

    count = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(repeated(found))
    return _bound(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _bound(windows(hashes), count))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the long columns that the rules read; a null text counts as empty.

    n_words: words between white space; word_chars: their code points; n_symbols:
    markup characters; n_letters: letters; n_lines: lines with a word; n_dup_lines:
    those equal to an earlier one; n_repeat_words: words in a repeated window of eight.
    """
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    words = F.array_remove(F.split(value, f"{SPACE}+"), "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{SPACE[1:-1]}]"))

    def measured(w: Column) -> Column:
        joined = F.array_join(w, "")
        return _bound(
            joined,
            lambda j: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(j).cast("long").alias("word_chars"),
                (F.length(j) - F.length(F.regexp_replace(j, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                F.length(F.regexp_replace(j, r"[^\p{L}\p{M}]+", "")).cast("long").alias("n_letters"),
                _repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        )

    by_line = _bound(
        lines,
        lambda own: F.struct(
            F.size(own).cast("long").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        ),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*kept, _bound(words, measured).alias("_by_word"), by_line.alias("_by_line")).select(
        *kept, *(F.col(f"{'_by_line' if 'line' in n else '_by_word'}.{n}") for n in names)
    )


#: Too short to judge, or mostly repetition.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def _votes(measured: DataFrame) -> DataFrame:
    """Add a column ``vote_<rule>`` for each rule: 1, -1 or 0."""
    return measured.withColumns(
        {f"vote_{r}": F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for r, (bad, good) in RULES.items()}
    )


def _log_odds(model: dict) -> Column:
    """Log-odds that a document is good: each vote counts by how much more often good documents get it than bad ones.

    A good vote never speaks against a document, and a bad one never for it.
    """
    total = F.lit(math.log(model["good"] / (1 - model["good"])))
    for rule in RULES:
        weight = {vote: math.log(model[rule][vote, 1] / model[rule][vote, 0]) for vote in (1, -1)}
        vote = F.col(f"vote_{rule}")
        total += F.when(vote == 1, max(0.0, weight[1])).when(vote == -1, min(0.0, weight[-1])).otherwise(0.0)
    return total


def fit(measured: DataFrame, steps: int = 30, prior: float = 20.0) -> dict:
    """Learn the share of good documents ("good"), and for each rule how often it gives
    a vote to good and to bad ones: ``model[rule][vote, 1 or 0]``.

    The values at the start also weigh in as ``prior`` made-up documents of each kind,
    so a rule that hardly votes keeps them. Documents that fail the base test aren't
    voted on and teach nothing.
    """
    names = [f"vote_{r}" for r in RULES]
    counts = _votes(measured.filter(f"NOT ({BASE_FAILED})")).groupBy(*names).agg(F.count("*").alias("n"))
    patterns = counts.sparkSession.createDataFrame(counts.collect(), counts.schema).coalesce(1)
    start = {(vote, good): RIGHT if (vote == 1) == (good == 1) else WRONG for vote in (1, -1) for good in (1, 0)}
    model = {"good": GOOD} | {rule: start for rule in RULES}
    for _ in range(steps):
        good = F.col("n") / (1 + F.exp(-_log_odds(model)))
        weights = {1: good, 0: F.col("n") - good}
        sums = patterns.agg(
            *(F.coalesce(F.sum(w), F.lit(0.0)).alias(f"all_{k}") for k, w in weights.items()),
            *(
                F.coalesce(F.sum(F.when(F.col(f"vote_{r}") == vote, weights[k])), F.lit(0.0)).alias(f"{r}_{vote}_{k}")
                for r in RULES
                for vote, k in start
            ),
        ).first()
        total = sums["all_1"] + sums["all_0"]
        model = {"good": (sums["all_1"] + GOOD * prior) / (total + prior)} | {
            r: {(vote, k): (sums[f"{r}_{vote}_{k}"] + p * prior) / (sums[f"all_{k}"] + prior) for (vote, k), p in start.items()}
            for r in RULES
        }
    return model


def judged(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to the rows of :func:`with_statistics`.

    ``base_failed``: under twenty words, or over 30% of the words in repeated windows.
    ``kept``: not ``base_failed``, and ``p_good`` at least ``threshold``. Each row is
    judged on its own text, so null ids and repeated rows need no care; columns of
    these names are replaced.
    """
    model = fit(measured)
    return (
        _votes(measured)
        .withColumns({"base_failed": F.expr(BASE_FAILED), "p_good": 1 / (1 + F.exp(-_log_odds(model)))})
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
        .drop(*(f"vote_{r}" for r in RULES))
    )
