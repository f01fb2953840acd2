"""Texts that share their hashes with others, however large the corpus."""

import numpy as np

from cardrisk.llm.repeats import in_company


def test_texts_alone_are_found_among_more_hashes_than_a_shared_filter_holds(spark):
    # Numbers as made-up texts: each has 40 hashes, of which it shares all, half or none with its neighbour.
    def described(batch):
        keys = [n * 0x9E3779B97F4A7C15 % 2**64 for n in batch["n"].to_pylist()]
        sets = []
        for n in batch["n"].to_pylist():
            shared = (40, 20, 0)[n // 2 % 3]
            own, common = (np.random.default_rng(seed).integers(0, 2**64, 40, np.uint64) for seed in (n, 10**6 + n // 2))
            sets.append(np.append(common[:shared], own[shared:]))
        return keys, [20] * len(keys), sets

    rows = spark.range(600).selectExpr("id AS n").repartition(7)
    found = in_company(rows, described, rows=1 << 19, per_row=2048)
    numbers = np.arange(600)
    held = found.repeated(numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    found.release()
    assert held[numbers // 2 % 3 < 2].all()
    assert held[numbers // 2 % 3 == 2].sum() < 5
