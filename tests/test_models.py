"""Spark ML model jobs: held-out quality, tracked runs, no leftover prepared
copies; the suite evaluator records its metrics under a run."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mleval.operators.evaluator import SuiteEvaluator
from mleval.sinks.store import TrackingStore


def leftovers(root):
    prepared = os.path.join(root, "prepared")
    return os.listdir(prepared) if os.path.isdir(prepared) else []


def test_suite_evaluator_records_under_run(spark, tracking_root):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (4.0, 5.0)], "label double, prediction double")
    value = SuiteEvaluator(family="regression", runId="run-a", trackingRoot=tracking_root).evaluate(df)
    store = TrackingStore(spark, tracking_root)
    metrics = {r.key: r.value for r in store.metrics().collect()}
    assert abs(metrics["eval/rmse"] - value) < 1e-12 and {"eval/mae", "eval/r2", "eval/var", "eval/mse"} <= set(metrics)
    params = {r.key: r.value_json for r in store.params().collect()}
    assert params["RegressionEvaluator.metricName"] == '"rmse"'


def test_suite_evaluator_records_the_settings_it_used(spark, tracking_root):
    df = spark.createDataFrame([(1.0, 0.9, 2.0), (0.0, 0.2, 1.0), (1.0, 0.1, 1.0)], "y double, p double, w double")
    SuiteEvaluator(
        family="binary", labelCol="y", predictionCol="p", weightCol="w", numBins=100, runId="run-b", trackingRoot=tracking_root
    ).evaluate(df)
    SuiteEvaluator(
        family="multiclass", labelCol="y", predictionCol="y", labelValues=[1.0, 5.0], beta=2.0, runId="run-c", trackingRoot=tracking_root
    ).evaluate(df)
    store = TrackingStore(spark, tracking_root)
    params = {(r.run_id, r.key.split(".")[1]): r.value_json for r in store.params().collect()}
    assert params["run-b", "labelCol"] == '"y"' and params["run-b", "weightCol"] == '"w"' and params["run-b", "numBins"] == "100"
    assert params["run-c", "beta"] == "2.0" and params["run-c", "labelValues"] == "[1.0, 5.0]"
    labels = {r.label for r in store.metrics(F.col("run_id") == "run-c").collect()}
    assert labels == {None, 1.0, 5.0}


def ridge(rows: list[tuple], penalty: float) -> np.ndarray:
    """Intercept and two coefficients from the normal equations."""
    data = np.array([(r["x"], r["z"], r["label"]) for r in rows])
    features, label = data[:, :2], data[:, 2]
    centred = features - features.mean(axis=0)
    moments = centred.T @ centred / len(data) + np.diag(penalty / label.std() * features.var(axis=0))
    slopes = np.linalg.solve(moments, centred.T @ (label - label.mean()) / len(data))
    return np.array([label.mean() - slopes @ features.mean(axis=0), *slopes])
