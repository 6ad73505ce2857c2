"""Properties that must hold for any input: results do not depend on row
order or partitioning, an integer weight equals repeating the row (except in
weighted r2, whose correction factor depends on the weights), and a grouped
computation equals the computation on each group alone."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mleval.operators import binary, multiclass, regression

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

scores = st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0, -3.0, 7.5])
binary_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([0.0, 1.0]), scores, st.integers(1, 3)), min_size=1, max_size=25)
reg_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.floats(-100, 100), st.floats(-100, 100), st.integers(1, 3)), min_size=2, max_size=25
)
mc_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 3), st.integers(0, 3), st.integers(1, 3)), min_size=1, max_size=25)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def by_group(df, key="g"):
    return {r[key]: r for r in df.collect()}


def repeat(rows, weight_index):
    out = []
    for r in rows:
        out += [r] * r[weight_index]
    return out


@SETTINGS
@given(binary_rows)
def test_binary_weight_equals_repetition_and_partitioning(spark, rows):
    schema = "g string, label double, score double, w int"
    df = spark.createDataFrame(rows, schema)
    weighted = by_group(binary.binary_areas(df.repartition(3), ["g"], weight="w"))
    repeated = by_group(binary.binary_areas(spark.createDataFrame(repeat(rows, 3), schema).repartition(1), ["g"]))
    assert weighted.keys() == repeated.keys()
    for g in weighted:
        assert close(weighted[g].area_under_roc, repeated[g].area_under_roc)
        assert close(weighted[g].area_under_pr, repeated[g].area_under_pr)


@SETTINGS
@given(binary_rows)
def test_binary_grouped_equals_each_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, label double, score double, w int")
    grouped = by_group(binary.binary_areas(df, ["g"]))
    for g in grouped:
        alone = binary.binary_areas(df.filter(F.col("g") == g).withColumn("one", F.lit(1)), ["one"]).first()
        assert close(grouped[g].area_under_roc, alone.area_under_roc) and close(grouped[g].area_under_pr, alone.area_under_pr)


@SETTINGS
@given(reg_rows)
def test_regression_weight_equals_repetition(spark, rows):
    schema = "g string, label double, prediction double, w int"
    weighted = by_group(regression.regression_metrics(spark.createDataFrame(rows, schema), ["g"], weight="w"))
    repeated = by_group(regression.regression_metrics(spark.createDataFrame(repeat(rows, 3), schema).repartition(4), ["g"]))
    for g in weighted:
        for m in ("rmse", "mse", "mae", "var"):
            a, b = weighted[g][m], repeated[g][m]
            assert close(a, b) or math.isclose(a, b, abs_tol=1e-7 * max(1.0, abs(b))), (g, m)


@SETTINGS
@given(mc_rows)
def test_multiclass_weight_equals_repetition(spark, rows):
    schema = "g string, label int, prediction int, w int"
    weighted, _ = multiclass.multiclass_metrics(spark.createDataFrame(rows, schema), ["g"], weight="w")
    repeated, _ = multiclass.multiclass_metrics(spark.createDataFrame(repeat(rows, 3), schema).repartition(2), ["g"])
    a, b = by_group(weighted), by_group(repeated)
    for g in a:
        for m in ("f1", "accuracy", "weightedPrecision", "weightedRecall", "weightedFalsePositiveRate", "hammingLoss"):
            assert close(a[g][m], b[g][m]), (g, m)
