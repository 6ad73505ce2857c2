"""Boosting history: per-round metric curves and their summaries.

Training callbacks replay the whole history of a metric every round: the
record of round r carries the values of rounds 0..r. `curve_from_records`
turns those records into one value per (run, split, metric, step): the value
at a step comes from the record with the greatest round whose history reaches
it, so a missing record loses nothing a later record carries. The history is
exploded once (work linear in the input) and reduced with a grouped `max`
over (round, value), partially aggregated on the map side.

`curve_from_model` computes the same kind of curve for a fitted Spark
gradient-boosted tree model: the prediction after round r is the weighted sum
of the first r + 1 trees, evaluated with the regression suite per round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mleval.operators.regression import regression_suite

# Metrics where a larger value is better; every other boosting metric
# (rmse, mae, logloss, error, ...) improves downwards.
LARGER_IS_BETTER = ("auc", "aucpr", "map", "ndcg", "pre")


def curve_from_records(records: DataFrame) -> DataFrame:
    """(run_id, split, metric, step, value) from replayed-history records."""
    exploded = records.select("run_id", "split", "metric", "round", F.posexplode("history").alias("step", "value"))
    agg = exploded.groupBy("run_id", "split", "metric", F.col("step").cast("long").alias("step")).agg(
        F.max(F.struct(F.col("round").alias("r"), F.col("value").alias("v"))).alias("__b")
    )
    return agg.select("run_id", "split", "metric", "step", F.col("__b.v").alias("value"))


def curve_summary(curve: DataFrame, by: Sequence[str] = ("run_id", "split", "metric")) -> DataFrame:
    """Per curve: rounds completed, last value, best step and best value.

    Best is the largest value for metrics in LARGER_IS_BETTER and the smallest
    otherwise, ties to the earliest step; NaN and null are never best.
    """
    by = list(by)
    larger = F.lower(F.col("metric")).isin(*LARGER_IS_BETTER)
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    key = F.when(larger, -F.col("value")).otherwise(F.col("value"))
    best = F.min(F.when(usable, F.struct(key.alias("k"), F.col("step").alias("s"), F.col("value").alias("v"))))
    agg = curve.groupBy(*by).agg(
        F.max("step").alias("__max_step"),
        F.max(F.struct(F.col("step").alias("s"), F.col("value").alias("v"))).alias("__last"),
        best.alias("__best"),
    )
    return agg.select(
        *by,
        (F.col("__max_step") + 1).cast("long").alias("rounds"),
        F.col("__last.v").alias("last_value"),
        F.col("__best.s").cast("long").alias("best_step"),
        F.col("__best.v").alias("best_value"),
    )


def staged_predictions(model, df: DataFrame, features: str = "features", prefix: str = "__tree") -> DataFrame:
    """Add `staged`: array whose element r is the model's prediction after
    round r (weighted sum of the first r + 1 trees). Each tree is applied as a
    Spark ML transform and added to the sum of the trees before it."""
    out, stages = df, []
    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        name = f"{prefix}{i}"
        out = tree.copy().setFeaturesCol(features).setPredictionCol(name).transform(out)
        own = F.lit(float(weight)) * F.col(name)
        out = out.withColumn(name, F.col(stages[-1]) + own if stages else own)
        stages.append(name)
    return out.withColumn("staged", F.array(*stages)).drop(*stages)


def curve_from_model(model, splits: dict[str, DataFrame], features: str = "features", label: str = "label") -> DataFrame:
    """Regression suite per (split, step) of a fitted GBT regressor:
    (split, step, rows, rmse, mse, r2, mae, var). All rounds of a split are
    evaluated in one aggregation, which copies no rows."""
    y = F.col(label).cast("double")
    suites = F.array(*[regression_suite(y, F.col("staged")[i]) for i in range(len(model.treeWeights))])
    curves = []
    for split, df in splits.items():
        steps = staged_predictions(model, df, features).agg(suites.alias("suites")).select(F.posexplode("suites").alias("step", "suite"))
        curves.append(steps.select(F.lit(split).alias("split"), F.col("step").cast("long").alias("step"), "suite.*"))
    return reduce(DataFrame.unionByName, curves).filter("rows > 0").drop("weight_sum")
