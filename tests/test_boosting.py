"""Per-round curves of a fitted GBT model: the mse of the staged predictions
equals Spark's own per-iteration loss, and the last stage equals the model's
predictions."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from mleval.operators.boosting import staged_predictions
from mleval.plans import boosting


def test_curve_loss_equals_staged_mse(spark, sf001, tracking_root):
    rows = boosting.gbt_boosting_curve_fit(spark, sf001, tracking_root, max_iter=6).collect()
    assert {(r.split, r.step) for r in rows} == {(s, i) for s in ("train", "validation") for i in range(6)}
    for r in rows:
        assert math.isclose(r.loss, r.mse, rel_tol=1e-9), (r.split, r.step)


def test_last_stage_equals_model_prediction(spark):
    data = spark.createDataFrame([(float(i), float(i % 7), float(i * i % 11)) for i in range(60)], "x double, z double, label double")
    data = VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(data)
    model = GBTRegressor(maxIter=4, maxDepth=2, seed=1).fit(data)
    staged = staged_predictions(model, model.transform(data))
    for r in staged.select("prediction", "staged").collect():
        assert len(r.staged) == 4 and math.isclose(r.staged[-1], r.prediction, rel_tol=1e-12, abs_tol=1e-12)
