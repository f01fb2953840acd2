"""Percentiles, text codes and forest samples that don't depend on how rows are spread."""

import numpy as np
import pandas as pd

from cardrisk.models.isolation_forest import fit_isolation_forest
from cardrisk.operators.encoding import label_encode


def test_text_codes_do_not_rest_on_a_reused_exchange(spark):
    texts = [f"{chr(97 + i % 26)}é{i * 7919 % 6007}" for i in range(9000)] + [None, "", "Z"]
    df = spark.createDataFrame(list(enumerate(texts)), "txn_id long, merchant_category string")
    order = sorted({t if t is not None else "nan" for t in texts}, key=str.encode)
    expected = {t: i for i, t in enumerate(order)}
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.txn_id: r.code for r in label_encode(df.repartition(5)).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert got == {i: expected["nan" if t is None else t] for i, t in enumerate(texts)}
    assert label_encode(df.limit(0)).count() == 0


def test_first_trees_of_a_forest_are_those_of_a_smaller_one(spark):
    rng = np.random.default_rng(4)
    for n in (40, 300, 6000):
        points = pd.DataFrame({"txn_id": np.arange(n), "a": rng.normal(size=n), "b": rng.normal(size=n)})
        df = spark.createDataFrame(points)
        large, small = (fit_isolation_forest(df, ["a", "b"], n_trees=k, seed=9).nodes for k in (30, 8))
        order = ["tree", "node"]
        first = large[large["tree"] < 8].sort_values(order).reset_index(drop=True)
        pd.testing.assert_frame_equal(first, small.sort_values(order).reset_index(drop=True))
        assert large[large["node"] == 0]["size"].tolist() == [min(n, 256)] * 30
