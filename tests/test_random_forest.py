"""The random forest: same forest for any layout of the rows, few predictions that need many rows, reload."""

import tempfile

import numpy as np
from pyspark.sql import functions as F

from cardrisk.models.prepare import fit_encoder
from cardrisk.models.random_forest import RandomForestModel, grow_tree
from cardrisk.models.supervised import fit_random_forest, importances, predict_probability


def test_tree_separates_classes_and_counts_equal_rows_once():
    bins = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], np.int16)
    zeros, ones = np.array([5e6, 0, 0, 5e6]), np.array([0, 5e6, 5e6, 1.0])
    tree = grow_tree(bins, zeros, ones, np.random.default_rng(1), max_depth=30, tries=2)
    # The first split gains next to nothing; the tree still finds all four corners.
    assert sorted(np.round(tree["share"][tree["left"] < 0], 3)) == [0, 0, 1, 1]


def test_forest_learns_a_pattern_of_two_features_and_reloads(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("txn_id"),
        (F.col("id") % 97).cast("double").alias("amount"),
        F.when(F.col("id") % 3 == 0, "food").when(F.col("id") % 3 == 1, "fuel").alias("merchant_category"),
        F.lit("gold").alias("card_type"),
        F.lit(None).cast("string").alias("location"),
    ).withColumn("is_fraud", F.expr("int(amount > 60 and merchant_category = 'fuel')"))
    rows = rows.withColumn("is_fraud", F.coalesce("is_fraud", F.lit(0)))
    model = fit_random_forest(rows, fit_encoder(rows), n_trees=20)
    got = predict_probability(model, rows, ["txn_id", "is_fraud"])
    assert got.count() == 4000 and got.filter("predicted_fraud <> is_fraud").count() == 0
    weights = dict(importances(model))
    assert abs(sum(weights.values()) - 1) < 1e-9 and weights["card_type"] == weights["location"] == 0
    path = tempfile.mkdtemp(prefix="forest-")
    model.save(path)
    again = fit_random_forest(rows.repartition(5), fit_encoder(rows), n_trees=20)
    want = {r.txn_id: round(r.probability, 12) for r in got.collect()}
    for other in (RandomForestModel.load(spark, path), again):
        assert {r.txn_id: round(r.probability, 12) for r in predict_probability(other, rows).collect()} == want
