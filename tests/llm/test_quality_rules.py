"""The rule statistics against a plain count, and the learned verdicts on labelled documents."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from cardrisk.llm import quality_rules


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    joined = "".join(words)
    return len(words), len(joined), len(re.findall(r"[#*$%&|<>]", joined)), len(lines) - len(set(lines)), len(inside)


def test_statistics_match_a_plain_count(spark):
    # Texts made up for the test.
    eight = "a b c d e f g h"
    texts = [None, "", " \n\t", "one", eight, f"{eight} {eight}", "x " * 40, f"{eight}\n\v{eight} i j\n\n{eight}\n{eight}"]
    texts += ["É#$ ö ü <b>|x|</b>\r\n" * 9, " a  b\x0c\x1cc ", "w1 w2 w3 w4 w5 w6 w7 w8 w9 " * 3 + "end", "long " * 50_000]
    texts[-1] = " ".join(f"w{i % 700}" for i in range(1500))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in quality_rules.with_statistics(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def learned(votes, steps=30, prior=20.0):
    """Posterior of being good for each row of votes, by plain expectation-maximisation."""
    start = {v: np.array([0.6 if (v == 1) == k else 0.1 for k in (True, False)]) for v in (1, -1)}
    rates, share = {v: np.tile(start[v], (votes.shape[1], 1)) for v in start}, 0.8
    for step in range(steps + 1):
        weight = {v: np.log(rates[v][:, 0] / rates[v][:, 1]) for v in rates}
        odds = np.log(share / (1 - share)) + (votes == 1) @ np.maximum(weight[1], 0) + (votes == -1) @ np.minimum(weight[-1], 0)
        good = 1 / (1 + np.exp(-odds))
        if step < steps:
            kinds = np.stack([good, 1 - good], axis=1)
            share = (good.sum() + 0.8 * prior) / (len(votes) + prior)
            rates = {v: ((votes == v).T @ kinds + prior * start[v]) / (kinds.sum(axis=0) + prior) for v in rates}
    return good


def test_verdicts_come_from_all_votes(spark):
    """Invented statistics: two of three kinds of defect together mark a bad document, each alone is common."""
    draw, rows = np.random.default_rng(3), []
    for i in range(3000):
        bad = draw.random() < 0.3
        symbols, letters, length = (draw.random() < (0.85 if bad else 0.1) for _ in range(3))
        chars = 1600 if length else 1000
        rows.append((i, bool(bad), 200, chars, 30 if symbols else 0, 0, 0, 10, int(chars * (0.8 if letters else 0.97))))
    names = ["doc_id", "bad", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters"]
    measured = spark.createDataFrame(rows, names)
    found = quality_rules.judged(measured).toPandas().sort_values("doc_id")
    held = quality_rules._votes(measured).orderBy("doc_id").toPandas()
    votes = held[[f"vote_{r}" for r in quality_rules.RULES]].to_numpy()
    assert np.allclose(found.p_good, learned(votes))
    right = (found.kept != found.bad).mean()
    single = [((votes[:, k] >= 0) != held.bad).mean() for k in range(votes.shape[1])]
    assert right > max(single) and right > 0.9


def test_verdicts_follow_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    measured = quality_rules.with_statistics(spark.read.parquet(f"{base}/documents.parquet")).drop("text").cache()
    rows = quality_rules.judged(measured).filter("not base_failed").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    share = {r.quality: r.kept for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judged(quality_rules.with_statistics(docs)).count() == 0
