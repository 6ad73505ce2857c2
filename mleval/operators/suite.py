"""Whole metric suites in one plan, returned as long rows.

`evaluate` computes every metric of an evaluator family for every group in
one pass over the scored rows, and returns `(by..., key, metric, label, value)`: `label` is null except for
per-label metrics, and `key` is `<prefix><metric>` or
`<prefix><metric>:<label>` with the label written as a double. Ranking suites
also carry a bare `k` row holding the cut-off.

Per-label metrics expand over the labels present in each group's truth
column, or over a given label list; a given label that a group never has
yields a null value instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mleval.functions.keys import metric_key
from mleval.operators import binary, multiclass, multilabel, ranking, regression
from mleval.operators.joins import join_on

# Default objective of each evaluator family (what a bare `evaluate` returns).
DEFAULT_OBJECTIVE = {
    "regression": "rmse",
    "binary": "areaUnderROC",
    "multiclass": "f1",
    "multilabel": "f1Measure",
    "ranking": "meanAveragePrecision",
}
# Metrics for which a smaller value is better; larger is better for all others.
SMALLER_IS_BETTER = (
    "rmse",
    "mse",
    "mae",
    "logLoss",
    "hammingLoss",
    "weightedFalsePositiveRate",
    "falsePositiveRateByLabel",
)
# Spark ML evaluator class name of each family, used for settings keys.
EVALUATOR_CLASS = {
    "regression": "RegressionEvaluator",
    "binary": "BinaryClassificationEvaluator",
    "multiclass": "MulticlassClassificationEvaluator",
    "multilabel": "MultilabelClassificationEvaluator",
    "ranking": "RankingEvaluator",
}


def larger_is_better(metric: str) -> bool:
    return metric not in SMALLER_IS_BETTER


def _long(wide: DataFrame, by: Sequence[str], metrics: Sequence[str], prefix: str, label_col: str | None = None) -> DataFrame:
    """Unpivot metric columns into (by..., key, metric, label, value)."""
    label = F.col(label_col).cast("double") if label_col else F.lit(None).cast("double")
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    out = wide.select(*by, label.alias("label"), F.explode(entries).alias("__m"))
    out = out.select(*by, F.col("__m.metric").alias("metric"), "label", F.col("__m.value").alias("value"))
    key = metric_key(prefix, F.col("metric"), F.col("label") if label_col else None)
    return out.select(*by, key.alias("key"), "metric", "label", "value")


def expand_labels(per_label: DataFrame, groups: DataFrame, by: Sequence[str], labels: Sequence[float]) -> DataFrame:
    """Per-label rows for exactly the given labels: null metrics where a group
    lacks the label. The label list is expanded per group with `explode`."""
    given = F.array(*[F.lit(float(x)) for x in labels])
    grid = groups.select(*by).distinct().select(*by, F.explode(given).alias("label"))
    return join_on(grid, per_label, [*by, "label"], "left")


def evaluate(
    df: DataFrame,
    family: str,
    by: Sequence[str] = ("run_id",),
    prefix: str = "eval/",
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
    probability: str | None = None,
    weight: str | None = None,
    through_origin: bool = False,
    beta: float = 1.0,
    eps: float = 1e-15,
    k: int = 10,
    labels: Sequence[float] | None = None,
    num_bins: int = 0,
) -> DataFrame:
    """Every metric of `family` per group, as long rows. Rows must be valid.

    `num_bins` above 0 approximates the binary areas from so many thresholds."""
    by = list(by)
    if family == "regression":
        wide = regression.regression_metrics(df, by, label, prediction, weight, through_origin)
        return _long(wide, by, regression.METRICS, prefix)
    if family == "binary":
        wide = binary.binned_areas(df, by, label, score, num_bins, weight) if num_bins else binary.binary_areas(df, by, label, score, weight)
        wide = wide.withColumnRenamed("area_under_roc", "areaUnderROC").withColumnRenamed("area_under_pr", "areaUnderPR")
        return _long(wide, by, ("areaUnderROC", "areaUnderPR"), prefix)
    if family == "ranking":
        # The cut-off is one more entry of the same unpivot, under the bare key 'k'.
        wide = ranking.ranking_metrics(df, by, label, prediction, k).withColumn("k", F.lit(float(k)))
        out = _long(wide, by, (*ranking.METRICS, "k"), prefix)
        return out.withColumn("key", F.when(F.col("metric") == "k", F.lit("k")).otherwise(F.col("key")))
    if family == "multiclass":
        overall, per_label = multiclass.multiclass_metrics(df, by, label, prediction, probability, weight, beta, eps)
        names = [m for m in multiclass.METRICS if m not in multiclass.PER_LABEL]
        if probability is None:
            names.remove("logLoss")
        per_names = multiclass.PER_LABEL
    elif family == "multilabel":
        overall, per_label = multilabel.multilabel_metrics(df, by, label, prediction)
        names = [m for m in multilabel.METRICS if m not in multilabel.PER_LABEL]
        per_names = multilabel.PER_LABEL
    else:
        raise ValueError(f"unknown metric family {family!r}")
    if labels is not None:
        per_label = expand_labels(per_label, overall, by, labels)
    return _long(overall, by, names, prefix).unionByName(_long(per_label, by, per_names, prefix, "label"))


def objective(metrics_long: DataFrame, metric: str, label: float | None = None) -> DataFrame:
    """The chosen metric per group with its direction: (..., value, larger_is_better)."""
    rows = metrics_long.filter(F.col("metric") == metric)
    rows = rows.filter(F.col("label").isNull() if label is None else F.col("label") == float(label))
    return rows.withColumn("larger_is_better", F.lit(larger_is_better(metric)))


def evaluator_settings(family: str, **options) -> list[tuple[str, str]]:
    """Settings of a family's evaluator as ('<Evaluator>.<param>', JSON text),
    defaults included, the objective's `metricName` too."""
    import json

    defaults = {
        "regression": {"labelCol": "label", "predictionCol": "prediction", "metricName": "rmse", "throughOrigin": False},
        "binary": {"labelCol": "label", "rawPredictionCol": "score", "metricName": "areaUnderROC", "numBins": 0},
        "multiclass": {
            "labelCol": "label",
            "predictionCol": "prediction",
            "probabilityCol": "probability",
            "metricName": "f1",
            "beta": 1.0,
            "eps": 1e-15,
            "metricLabel": 0.0,
        },
        "multilabel": {"labelCol": "label", "predictionCol": "prediction", "metricName": "f1Measure", "metricLabel": 0.0},
        "ranking": {"labelCol": "label", "predictionCol": "prediction", "metricName": "meanAveragePrecision", "k": 10},
    }[family]
    values = {**defaults, **options}
    cls = EVALUATOR_CLASS[family]
    return [(f"{cls}.{name}", json.dumps(value)) for name, value in sorted(values.items())]
