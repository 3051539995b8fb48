"""Model-based reports: shape and invariants on the landed sample."""

import os

from pyspark.sql import functions as F

from shoplake.plans import jobs


def test_propensity_beats_chance_on_held_out_days(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.conversion_propensity(spark, folder)
    held = scored.filter("holdout").select(
        F.col("propensity").alias("rawPrediction"),
        F.col("ordered_within_7d").cast("double").alias("label"))
    assert held.count() > 0
    auc = BinaryClassificationEvaluator().evaluate(held)
    assert auc > 0.6
