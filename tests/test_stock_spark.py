"""The suites agree with Spark's own evaluators on generated data, metric by
metric, and the suite evaluator works inside Spark's CrossValidator."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    MultilabelClassificationEvaluator,
    RankingEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from mleval.operators.suite import evaluate


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def suite_values(df, family, **kw):
    rows = evaluate(df.withColumn("run_id", F.lit("r")), family, **kw).collect()
    return {(r.metric, r.label): r.value for r in rows}


@pytest.fixture(scope="module")
def rng():
    return random.Random(7)


def test_regression_matches_spark(spark, rng):
    rows = [(rng.gauss(10, 3), rng.gauss(10, 3), rng.choice([0.5, 1.0, 2.0])) for _ in range(300)]
    df = spark.createDataFrame(rows, "label double, prediction double, w double")
    for weight in (None, "w"):
        got = suite_values(df, "regression", weight=weight)
        for m in ("rmse", "mse", "r2", "mae", "var"):
            ev = RegressionEvaluator(metricName=m)
            if weight:
                ev.setWeightCol(weight)
            assert close(got[(m, None)], ev.evaluate(df)), (m, weight)


def test_binary_matches_spark_exact(spark, rng):
    rows = [(float(rng.random() < 0.4), round(rng.random(), 2), rng.choice([1.0, 2.0])) for _ in range(400)]
    df = spark.createDataFrame(rows, "label double, score double, w double")
    for weight in (None, "w"):
        got = suite_values(df, "binary", weight=weight)
        for m in ("areaUnderROC", "areaUnderPR"):
            ev = BinaryClassificationEvaluator(rawPredictionCol="score", metricName=m, numBins=0)
            if weight:
                ev.setWeightCol(weight)
            assert close(got[(m, None)], ev.evaluate(df)), (m, weight)


def test_multiclass_matches_spark(spark, rng):
    rows = []
    for _ in range(300):
        y = float(rng.randrange(4))
        p = y if rng.random() < 0.6 else float(rng.randrange(4))
        probs = [rng.random() + (2.0 if i == p else 0.0) for i in range(4)]
        total = sum(probs)
        rows.append((y, p, [x / total for x in probs], rng.choice([0.5, 1.0, 3.0])))
    df = spark.createDataFrame(rows, "label double, prediction double, probability array<double>, w double")
    vec = df.withColumn("probability", array_to_vector("probability"))
    for weight in (None, "w"):
        got = suite_values(df, "multiclass", probability="probability", weight=weight, beta=1.5)
        for m in ("f1", "accuracy", "weightedPrecision", "weightedRecall", "weightedTruePositiveRate",
                  "weightedFalsePositiveRate", "weightedFMeasure", "logLoss", "hammingLoss"):
            ev = MulticlassClassificationEvaluator(metricName=m, beta=1.5)
            if weight:
                ev.setWeightCol(weight)
            assert close(got[(m, None)], ev.evaluate(vec)), (m, weight)
        for m in ("truePositiveRateByLabel", "falsePositiveRateByLabel", "precisionByLabel", "recallByLabel", "fMeasureByLabel"):
            for label in (0.0, 1.0, 2.0, 3.0):
                ev = MulticlassClassificationEvaluator(metricName=m, metricLabel=label, beta=1.5)
                if weight:
                    ev.setWeightCol(weight)
                assert close(got[(m, label)], ev.evaluate(vec)), (m, label, weight)


def test_multilabel_matches_spark(spark, rng):
    rows = []
    for _ in range(200):
        y = sorted({float(rng.randrange(6)) for _ in range(rng.randrange(1, 4))})
        p = sorted({float(rng.randrange(6)) for _ in range(rng.randrange(0, 4))})
        rows.append((y, p))
    df = spark.createDataFrame(rows, "label array<double>, prediction array<double>")
    got = suite_values(df, "multilabel")
    for m in ("subsetAccuracy", "accuracy", "hammingLoss", "precision", "recall", "f1Measure",
              "microPrecision", "microRecall", "microF1Measure"):
        assert close(got[(m, None)], MultilabelClassificationEvaluator(metricName=m).evaluate(df)), m
    for m in ("precisionByLabel", "recallByLabel", "f1MeasureByLabel"):
        for label in sorted({x for r in rows for x in r[0]}):
            ev = MultilabelClassificationEvaluator(metricName=m, metricLabel=label)
            assert close(got[(m, label)], ev.evaluate(df)), (m, label)


def test_ranking_matches_spark(spark, rng):
    rows = []
    for _ in range(200):
        y = [float(rng.randrange(30)) for _ in range(rng.randrange(0, 5))]
        p = rng.sample([float(x) for x in range(30)], rng.randrange(0, 15))
        rows.append((y, p))
    df = spark.createDataFrame(rows, "label array<double>, prediction array<double>")
    for k in (1, 5, 10):
        got = suite_values(df, "ranking", k=k)
        for m in ("meanAveragePrecision", "meanAveragePrecisionAtK", "precisionAtK", "ndcgAtK", "recallAtK"):
            ev = RankingEvaluator(metricName=m, k=k)
            assert close(got[(m, None)], ev.evaluate(df.select(F.col("prediction"), F.col("label")))), (m, k)


def test_suite_evaluator_inside_cross_validator(spark, rng):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from mleval.operators.evaluator import SuiteEvaluator

    rows = [(float(i), 3.0 * i + rng.gauss(0, 1), i % 3) for i in range(90)]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(rows, "x double, label double, fold int"))
    lr = LinearRegression(solver="normal")
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 10.0]).build()
    ours = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=SuiteEvaluator(family="regression"), foldCol="fold").fit(df)
    stock = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(), foldCol="fold").fit(df)
    assert all(close(a, b) for a, b in zip(ours.avgMetrics, stock.avgMetrics))
    assert SuiteEvaluator(family="binary").isLargerBetter() and not SuiteEvaluator(family="regression").isLargerBetter()
